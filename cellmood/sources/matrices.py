"""Persist train and test feature matrices together with their column role metadata."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellmood.columns import SPLIT, SPLITS
from cellmood.operators.frames import project
from cellmood.sources.delimited import HeaderError, read_header, write_delimited
from cellmood.sources.storage import (
    join_path,
    exists,
    read_manifest,
    escape_glob,
    write_manifest,
    write_table,
)


@dataclass(frozen=True)
class ColumnRoles:
    """The role of each feature matrix column, in column order, and the training seed.

    A role is ``id``, ``label``, ``category``, ``measure``, ``statistic`` or ``other``.
    """

    role_of: dict[str, str]
    category_sizes: dict[str, int]
    seed: int

    @property
    def features(self) -> list[str]:
        """The feature column names, excluding id and label columns."""
        return [
            name for name, role in self.role_of.items() if role not in ("id", "label")
        ]

    def without(self, columns: Collection[str]) -> ColumnRoles:
        """Return a copy with the given columns removed from the role mapping."""
        return replace(
            self, role_of={n: r for n, r in self.role_of.items() if n not in columns}
        )


@dataclass(frozen=True)
class Matrices:
    """Train and test rows, distinguished by the ``split`` column, and their column roles."""

    rows: DataFrame
    roles: ColumnRoles

    def without(self, columns: Collection[str]) -> Matrices:
        """Drop columns from both splits."""
        roles = self.roles.without(columns)
        return Matrices(project(self.rows, [SPLIT, *roles.role_of]), roles)

    def save(self, path: str, file_format: str = "parquet") -> None:
        """Write the rows as ``parquet`` or ``csv``, partitioned by split, then the manifest."""
        if file_format == "parquet":
            write_table(self.rows, path, SPLIT)
        elif file_format == "csv":
            write_delimited(self.rows, path, ",", SPLIT)
        else:
            raise ValueError(
                f"Matrices are saved as 'parquet' or 'csv', not {file_format!r}"
            )
        manifest = {
            "format": file_format,
            "roles": asdict(self.roles),
            "schema": self.rows.schema.jsonValue(),
        }
        write_manifest(self.rows.sparkSession, path, manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Matrices:
        """Load saved matrices; raise :class:`HeaderError` if the columns do not match the roles."""
        manifest = read_manifest(spark, path)
        roles = ColumnRoles(**manifest["roles"])
        for split in SPLITS:
            _check_columns(
                spark, join_path(path, f"{SPLIT}={split}"), manifest["format"], roles
            )
        reader = spark.read.schema(StructType.fromJson(manifest["schema"]))
        if manifest["format"] == "csv":
            reader = reader.options(header=True, enforceSchema=False, mode="FAILFAST")
        return cls(reader.load(escape_glob(path), manifest["format"]), roles)


def _check_columns(
    spark: SparkSession, folder: str, file_format: str, roles: ColumnRoles
) -> None:
    if not exists(spark, folder):
        return
    if file_format == "csv":
        actual_columns = read_header(spark, folder)
    else:
        actual_columns = spark.read.parquet(escape_glob(folder)).columns
    if actual_columns != list(roles.role_of):
        mismatch = (
            sorted(set(actual_columns or ()) ^ set(roles.role_of)) or "their order"
        )
        raise HeaderError(
            f"The columns of {folder} differ from the saved roles in {mismatch}"
        )
