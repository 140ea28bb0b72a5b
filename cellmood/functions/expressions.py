"""Build Spark SQL expression strings from column names and Python values."""

import math
from collections.abc import Iterable, Mapping

Scalar = str | int | float | bool | None


def quote(name: str) -> str:
    """Quote a column name with backticks, escaping any that it contains."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a value as a SQL literal. Floats become doubles with full precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"({value}D)" if math.isfinite(value) else f"double('{value}')"
    return f"({value})"


def array_of(expressions: Iterable[str]) -> str:
    """Build an array from expressions."""
    return f"array({', '.join(expressions)})"


def lookup_by_index(values: Iterable[Scalar], index: str) -> str:
    """Look up a value in an array literal by zero-based index."""
    return f"get({array_of(map(literal, values))}, {index})"


def lookup_by_key(mapping: Mapping[Scalar, Scalar], key: str) -> str:
    """Look up a key in a small map literal; null if the key is missing."""
    if not mapping:
        return "NULL"
    entries = ", ".join(f"{literal(k)}, {literal(v)}" for k, v in mapping.items())
    return f"try_element_at(map({entries}), {key})"


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a struct from named expressions."""
    entries = ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({entries})"


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Explode each input row into one output row per record."""
    return f"inline({array_of(map(struct_of, records))})"
