"""Column layout of a feature matrix."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cellmood.columns import (
    SURVEY_COLUMNS,
    CATEGORICAL_COLUMNS,
    COMPOSITE_KPIS,
    DERIVED_FEATURES,
    LABEL,
    MONTH,
    MONTHLY_KPIS,
    SESSION_MEASURES,
    SNAPSHOT_MEASURES,
    SUBSCRIBER,
    USAGE_MEASURES,
)
from cellmood.functions.expressions import array_of
from cellmood.operators.entity_stats import packed_statistic_exprs, statistic_names
from cellmood.operators.frames import project

_LEADING_COLUMNS = (SUBSCRIBER, MONTH, *SURVEY_COLUMNS, *CATEGORICAL_COLUMNS)


@dataclass(frozen=True)
class MatrixLayout:
    """The column groups of a feature matrix, optionally including session measures."""

    session_measures: tuple[str, ...] = ()

    @property
    def cell_measures(self) -> tuple[str, ...]:
        """The measures aggregated from a month's cell rows."""
        return (*USAGE_MEASURES, *self.session_measures, *MONTHLY_KPIS)

    @property
    def described(self) -> tuple[str, ...]:
        """The measures for which per-subscriber statistics are computed."""
        return (
            *SNAPSHOT_MEASURES,
            *USAGE_MEASURES,
            *COMPOSITE_KPIS,
            *self.session_measures,
        )

    @property
    def monthly_columns(self) -> tuple[str, ...]:
        """The columns computed from a single month, which precede the statistics columns."""
        return (
            *_LEADING_COLUMNS,
            *SNAPSHOT_MEASURES,
            *self.cell_measures,
            *DERIVED_FEATURES,
        )

    @property
    def roles(self) -> dict[str, str]:
        """The role of every column, in column order."""
        return {
            **dict.fromkeys(self.monthly_columns, "other"),
            SUBSCRIBER: "id",
            LABEL: "label",
            **dict.fromkeys(CATEGORICAL_COLUMNS, "category"),
            **dict.fromkeys(self.described, "measure"),
            **dict.fromkeys(statistic_names(self.described), "statistic"),
        }

    @property
    def features(self) -> list[str]:
        """All columns except the ID and the label."""
        return [name for name in self.roles if name not in (SUBSCRIBER, LABEL)]

    def pack(
        self, matrix: DataFrame, before: Sequence[str] = (), after: Sequence[str] = ()
    ) -> DataFrame:
        """Pack the snapshot measures and statistics into array columns for compact display."""
        packed_exprs = {
            "snapshot_measures": array_of(SNAPSHOT_MEASURES),
            **{name: name for name in (*self.cell_measures, *DERIVED_FEATURES)},
            **packed_statistic_exprs(self.described),
            **{name: name for name in after},
        }
        return project(matrix, [*before, *_LEADING_COLUMNS], packed_exprs)


STANDARD_LAYOUT = MatrixLayout()
SESSION_LAYOUT = MatrixLayout(SESSION_MEASURES)
