"""DuckDB SQL reference implementations for validating the queries on small datasets.

`sql/<query>.sql` defines a query's expected result, favoring clarity over scalability. A
`-- uses: a, b` directive on the first line lets a file reference the results of `a.sql` and
`b.sql` by name.
"""

from __future__ import annotations

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_query_sql(name: str) -> str:
    """Build a self-contained SQL statement that reads from views named after the input tables."""
    ctes = _resolve_dependencies(name, {})
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, ctes: dict[str, str]) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    if sql.startswith(_USES_DIRECTIVE):
        for dependency in sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(","):
            _resolve_dependencies(dependency.strip(), ctes)
    ctes.setdefault(name, sql)
    return ctes
