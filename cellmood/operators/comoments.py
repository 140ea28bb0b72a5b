"""Map-side aggregation for pairwise correlation: reduce a partition to one row per column pair."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SCHEMA = (
    "a long, b long, n long, products double, mean_a double, mean_b double, squares_a double, "
    "squares_b double, low_a double, low_b double, high_a double, high_b double"
)

# Square matrices. Entry [i, j] summarizes column i over the rows where both i and j are finite.
# "low" and "high" bound the values, and are equal only if the column is constant on those rows.
Moments = dict[str, np.ndarray]

# If centring shrinks a sum of squares below this fraction, too much precision has been lost.
_CANCELLATION_THRESHOLD = 1e-4


def summarize_pairs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Reduce batches of ``width`` double columns to one :data:`SCHEMA` row per pair a < b."""
    moments = _empty_moments(width)
    for batch in batches:
        columns = np.vstack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        moments = _merge(moments, _compute_moments(columns))

    a, b = np.triu_indices(width, k=1)
    pairs = {"a": a, "b": b, "n": moments["n"][a, b].astype(np.int64)}
    pairs["products"] = moments["products"][a, b]
    for name in ("mean", "squares", "low", "high"):
        pairs[f"{name}_a"], pairs[f"{name}_b"] = (
            moments[name][a, b],
            moments[name][b, a],
        )
    yield pa.RecordBatch.from_pydict(pairs)


def _empty_moments(width: int) -> Moments:
    initial = {
        "n": 0,
        "mean": 0,
        "squares": 0,
        "products": 0,
        "low": np.inf,
        "high": -np.inf,
    }
    return {
        name: np.full((width, width), value, dtype=float)
        for name, value in initial.items()
    }


def _compute_moments(columns: np.ndarray) -> Moments:
    """Compute pairwise moments with masked matrix products, centring on approximate medians."""
    is_finite = np.isfinite(columns)
    pattern_to_id = {}
    patterns = (mask.tobytes() for mask in is_finite)
    pattern_ids = [
        pattern_to_id.setdefault(pattern, len(pattern_to_id)) for pattern in patterns
    ]
    masks = np.array([np.frombuffer(pattern, bool) for pattern in pattern_to_id], float)
    samples = (np.sort(values[mask][:99]) for values, mask in zip(columns, is_finite))
    centre = np.array(
        [[values[len(values) // 2] if len(values) else 0.0] for values in samples]
    )
    centred = np.where(is_finite, columns - centre, 0)

    n = (masks @ masks.T)[np.ix_(pattern_ids, pattern_ids)]
    sums, squares = (
        (terms @ masks.T)[:, pattern_ids] for terms in (centred, np.square(centred))
    )
    delta = sums / np.maximum(n, 1)
    bound_offset = np.where(n == 0, -np.inf, np.where(squares == 0, 0, np.inf))
    moments = {
        "n": n,
        "mean": np.where(n == 0, 0, centre + delta),
        "squares": squares - sums * delta,
        "products": centred @ centred.T - sums * delta.T,
        "low": centre - bound_offset,
        "high": centre + bound_offset,
    }
    is_unstable = moments["squares"] < _CANCELLATION_THRESHOLD * squares
    for a, b in np.argwhere(np.triu(is_unstable | is_unstable.T, 1)):
        for name, pair in _compute_pair_moments(
            columns[[a, b]][:, is_finite[a] & is_finite[b]]
        ).items():
            moments[name][[a, b], [b, a]] = pair
    return moments


def _compute_pair_moments(values: np.ndarray) -> Moments:
    """Recompute a pair's moments around its own means, for values far from a column's median."""
    mean = values.mean(axis=1)
    centred = values - mean[:, None]
    return {
        "mean": mean,
        "squares": np.square(centred).sum(axis=1),
        "products": centred[0] @ centred[1],
        "low": values.min(axis=1),
        "high": values.max(axis=1),
    }


def _merge(first: Moments, second: Moments) -> Moments:
    """Merge moments using the Chan, Golub and LeVeque (1979) update, which avoids cancellation."""
    n = first["n"] + second["n"]
    weight = second["n"] / np.maximum(n, 1)
    delta = second["mean"] - first["mean"]
    weighted_delta = delta * first["n"] * weight
    return {
        "n": n,
        "mean": first["mean"] + delta * weight,
        "squares": first["squares"] + second["squares"] + weighted_delta * delta,
        "products": first["products"] + second["products"] + weighted_delta * delta.T,
        "low": np.minimum(first["low"], second["low"]),
        "high": np.maximum(first["high"], second["high"]),
    }
