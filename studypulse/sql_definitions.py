"""Reference SQL definitions of the queries, in DuckDB's dialect.

A package's ``sql/<name>.sql`` specifies a query's expected result without optimizing for scale, and the tests
validate the Spark job against it. An optional first line ``-- uses: a, b`` declares its dependencies.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PREFIX = "-- uses:"


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def sql_definition(name: str) -> str:
    """Build a single SQL statement over the input tables, with the definition's dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = _read(cte_name)
        first_line = sql.partition("\n")[0]
        if first_line.startswith(_USES_PREFIX):
            for dependency in first_line.removeprefix(_USES_PREFIX).split(","):
                add_cte(dependency.strip())
        ctes[cte_name] = sql

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"


def _read(name: str) -> str:
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"There is no SQL definition named {name}.")
