"""Ordered target encoding: each category's positive label rate over the preceding entities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cellmood.functions.expressions import literal
from cellmood.operators.frames import aggregate, project, unpivot_columns, with_columns
from cellmood.operators.joins import join_lookup
from cellmood.operators.ordering import running_totals
from cellmood.sources.storage import materialize

PRIOR_RATE = 0.5


def smoothed_rate(n_positive: str, n_rows: str) -> str:
    """Return SQL for the positive rate, smoothed with one pseudo-count at :data:`PRIOR_RATE`."""
    return f"(({n_positive} + {literal(PRIOR_RATE)}) / ({n_rows} + 1))"


def ordered_label_rates(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: str,
    label: str,
) -> tuple[DataFrame, DataFrame]:
    """Target-encode each non-null category code using rows with a strictly smaller ``order_by``.

    Only rows with a 0/1 ``label`` are counted, and a row with a null ``order_by`` uses all of them.
    ``keys`` uniquely identify a row. Also returns ``n_rows`` and ``n_positive`` for each
    ``position`` and ``code``.

    A single running total spans all categories, and each category's starting offset is then
    subtracted. This keeps even a heavily skewed category distributed across all tasks.
    """
    projected = project(df, [*keys, *columns], {"_order": order_by, "_label": label})
    unpivoted = unpivot_columns(projected, columns, [*keys, "_order", "_label"], "int")
    sort_key = "struct(position, value AS code, _order IS NULL AS is_last, _order)"
    keyed = with_columns(unpivoted, {"place": sort_key})
    counts = aggregate(
        keyed, ["place"], {"n": "count(_label)", "p": "count_if(_label = 1)"}
    )
    cumulative, _ = running_totals(counts, "place", {"n_so_far": "n", "p_so_far": "p"})
    cumulative = materialize(cumulative.select("*", "place.position", "place.code"))

    category_key = ["position", "code"]
    offsets = {"n_before": "min(n_so_far - n)", "p_before": "min(p_so_far - p)"}
    totals = materialize(
        aggregate(
            cumulative,
            category_key,
            offsets | {"n_rows": "sum(n)", "n_positive": "sum(p)"},
        )
    )
    rate_expr = smoothed_rate("p_so_far - p - p_before", "n_so_far - n - n_before")
    rates = project(
        join_lookup(cumulative, totals, category_key), ["place"], {"rate": rate_expr}
    )
    pivot_aggs = {
        name: f"max(if(position = {i}, rate, NULL))" for i, name in enumerate(columns)
    }
    encoded = aggregate(keyed.join(rates, "place"), keys, pivot_aggs)
    return encoded, totals.drop(*offsets)
