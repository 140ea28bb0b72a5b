"""Vectorized tokenization and word hashing for batches of texts, with no per-word Python loop."""

import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellmood.llm.hashing import hash_spans, window_hashes


def byte_class(members: Iterable[int]) -> bytes:
    """Build a translation table that maps the member bytes to 1 and all others to 0."""
    member_set = set(members)
    return bytes(byte in member_set for byte in range(256))


NOT_WHITESPACE = byte_class(set(range(256)) - set(string.whitespace.encode()))
NOT_PUNCTUATION = byte_class(
    [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)
UTF8_CONTINUATION = byte_class(range(0x80, 0xC0))


def byte_mask(data: bytes, class_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
    return np.frombuffer(data.translate(class_table), bool)


def utf8_bytes(texts: pa.StringArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes, and each text's offset followed by the total length."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        bytes(memoryview(data_buffer or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def replace_unicode_symbols(texts: pa.StringArray) -> pa.StringArray:
    """Replace non-ASCII whitespace, punctuation and symbols with spaces."""
    return pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]", " ")


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, in order.

    ``data`` holds the newline-terminated UTF-8 texts, and ``text_bounds`` holds their offsets.
    Word ``i`` is ``data[starts[i]:ends[i]]``.
    """

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.StringArray, word_bytes: bytes) -> "Words":
        """Tokenize texts into maximal runs of bytes in the ``word_bytes`` class."""
        data, text_bounds = utf8_bytes(pc.binary_join_element_wise(texts, "", "\n"))
        boundaries = np.flatnonzero(np.diff(byte_mask(data, word_bytes), prepend=False))
        return cls(data, text_bounds, boundaries[0::2].copy(), boundaries[1::2].copy())

    @property
    def n_texts(self) -> int:
        """The number of texts in the batch."""
        return len(self.text_bounds) - 1

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(self.n_texts), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in code points."""
        continuations = np.flatnonzero(byte_mask(self.data, UTF8_CONTINUATION))
        word_indices = np.searchsorted(self.starts, continuations, "right") - 1
        return (
            self.ends
            - self.starts
            - np.bincount(word_indices, minlength=len(self.starts))
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``width`` words within a text."""
        hashes = window_hashes(self.hashes, width)
        start_indices = np.flatnonzero(
            self.text_of[: len(hashes)] == self.text_of[width - 1 :]
        )
        return start_indices, hashes[start_indices]

    def text_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte offset."""
        return np.searchsorted(self.text_bounds, offsets, "right") - 1

    def total(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum integer ``weights`` by text index, or count occurrences if no weights are given."""
        return np.bincount(text_indices, weights, self.n_texts).astype(np.int64)


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Hash the given words with the same hash function as :class:`Words`."""
    data, offsets = utf8_bytes(pa.array(list(words), pa.string()))
    return hash_spans(data, offsets[:-1], offsets[1:])
