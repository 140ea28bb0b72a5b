"""Vectorized 64-bit hashing of byte spans and word windows, and an index for hash joins."""

import numpy as np

HASH_DTYPE = np.uint64

# The odd constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = HASH_DTYPE(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = HASH_DTYPE(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = HASH_DTYPE(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], HASH_DTYPE)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    mixed = values ^ (values >> HASH_DTYPE(30))
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> HASH_DTYPE(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> HASH_DTYPE(31)
    return mixed


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding the end of the data."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` in 8-byte chunks."""
    chunks = sliding_uint64_view(data)
    lengths = ends - starts
    hash_sums = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) >> 3
        chunk_indices = positions_within_groups(counts) + 1
        offsets = np.repeat(starts[long_spans], counts) + 8 * chunk_indices
        tail_chunks = (
            chunks[offsets]
            & _LOW_BYTE_MASKS[
                np.minimum(np.repeat(ends[long_spans], counts) - offsets, 8)
            ]
        )
        chunk_hashes = mix64(
            tail_chunks + chunk_indices.astype(HASH_DTYPE) * GOLDEN_GAMMA
        )
        hash_sums[long_spans] += np.add.reduceat(
            chunk_hashes, np.cumsum(counts) - counts
        )
    return mix64(
        hash_sums + (lengths.astype(HASH_DTYPE) + HASH_DTYPE(1)) * GOLDEN_GAMMA
    )


def extend_rolling_hashes(
    rolling_hashes: np.ndarray, next_hashes: np.ndarray
) -> np.ndarray:
    """Extend each window's rolling hash by one word."""
    return rolling_hashes * GOLDEN_GAMMA + next_hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the polynomial hash of each sliding window of ``width`` values, by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    rolling_hashes = hashes[:n_windows]
    for offset in range(1, width):
        rolling_hashes = extend_rolling_hashes(
            rolling_hashes, hashes[offset : offset + n_windows]
        )
    return rolling_hashes


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. count - 1`` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_first)


class HashIndex:
    """The build side of an in-task hash join on 64-bit keys. Duplicate keys are allowed.

    A bitmap of the keys' leading bits filters out most probes before the binary search.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        n_bits = min(max(len(keys).bit_length() + 6, 12), 24)
        self._shift = HASH_DTYPE(64 - n_bits)
        self._occupied = np.zeros(1 << n_bits, bool)
        self._occupied[self._slots(keys)] = True

    def join(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe indices and key indices of all matching pairs."""
        candidates = np.flatnonzero(self._occupied[self._slots(probes)])
        starts = np.searchsorted(self._keys, probes[candidates], "left")
        counts = np.searchsorted(self._keys, probes[candidates], "right") - starts
        match_positions = np.repeat(starts, counts) + positions_within_groups(counts)
        return np.repeat(candidates, counts), self._order[match_positions]

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return (values >> self._shift).view(np.int64)
