"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to verify results.

The statements favour clear correctness over speed and use each query's default arguments. A statement can declare
dependencies on its first line with ``-- uses: a, b``. Intermediate steps that are not queries live in ``steps/``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_query(name: str) -> str:
    """Load a query's SQL with its dependencies. It expects each input table as a view of the same name."""
    return compose_query(_read_sql_file(name))


def compose_query(sql: str) -> str:
    """Prepend the dependencies declared on the first line of ``sql`` as CTEs."""
    if not (dependencies := dict.fromkeys(_resolve_dependencies(sql))):
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_read_sql_file(name)})" for name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the transitive dependencies of ``sql`` in dependency order. The list may contain duplicates."""
    header = re.match(r"-- uses: (.+)", sql)
    return [
        name
        for dependency in (header[1].split(", ") if header else ())
        for name in (*_resolve_dependencies(_read_sql_file(dependency)), dependency)
    ]


def _read_sql_file(name: str) -> str:
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8")
