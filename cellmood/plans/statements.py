"""Load the ``.sql`` files next to the jobs as self-contained DuckDB statements.

Each file is a reference query for a job's result, written for clarity rather than scale. It reads
the raw tables as views of the same names, plus the dependencies listed on its ``-- uses:`` line.
"""

import re
from collections.abc import Mapping
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_statements(*extra_dirs: Path) -> dict[str, str]:
    """Return each file's statement by name, with its dependencies inlined as CTEs."""
    queries = {
        path.stem: path.read_text(encoding="utf-8")
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in sorted(directory.rglob("*.sql"))
    }
    return {name: _build_cte_query(name, queries) for name in queries}


def _build_cte_query(name: str, queries: Mapping[str, str]) -> str:
    ctes = ",\n".join(
        f"{cte} AS (\n{queries[cte]})" for cte in _resolve_dependencies(name, queries)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, queries: Mapping[str, str]) -> list[str]:
    deps = [
        dep for line in _USES_PATTERN.findall(queries[name]) for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(cte for dep in deps for cte in _resolve_dependencies(dep, queries)),
                name,
            ]
        )
    )
