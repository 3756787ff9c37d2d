"""Reference DuckDB SQL for the named queries, used by the tests to compute expected results.

Each `sql/<name>.sql` file next to a query's code contains one SELECT. It may reference the source tables
and other such files by name.
"""

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")

# Statements derived from a base statement by substituting some of its dependencies.
_VARIANTS = {
    "repaired_history": (
        "clean_history",
        {"farms": "repaired_farms", "readings": "repaired_readings"},
    ),
    "recovered_history": ("clean_history", {"weather_mappings": "recovered_mappings"}),
}


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8").strip()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_spec(name: str) -> bool:
    """Return whether the named query has a SQL spec."""
    return name in _load_sql_files()


def expand_with_ctes(
    select_sql: str, overrides: Mapping[str, str] | None = None
) -> str:
    """Make `select_sql` self-contained by prepending its dependencies as CTEs.

    `overrides` replaces or adds statements by name, for example `run` to change the run time.
    A dependency that starts with its own WITH clause is treated as already self-contained.
    """
    statements = _load_sql_files() | dict(overrides or {})
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _RELATION_PATTERN.findall(sql):
            if name in _VARIANTS:
                base, substitutions = _VARIANTS[name]
                ctes[name] = build_spec_sql(
                    base,
                    {old: build_spec_sql(new) for old, new in substitutions.items()},
                )
            elif name in statements and name not in ctes:
                if not statements[name].startswith("WITH"):
                    collect_dependencies(statements[name])
                ctes[name] = statements[name]

    collect_dependencies(select_sql)
    if not ctes:
        return select_sql
    definitions = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{select_sql}\n)"


def build_spec_sql(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build the self-contained SQL statement for the named query."""
    return expand_with_ctes(_load_sql_files()[name], overrides)
