"""Reference implementations of selected queries in plain DuckDB SQL, used by the tests to validate results."""

from pathlib import Path


def get_query_sql(query_name: str) -> str:
    """Return a query's SQL. Its input tables must be registered as views with the same names."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text(encoding="utf-8")
