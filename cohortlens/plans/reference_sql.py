"""Reference SQL (DuckDB dialect) stating what some jobs return for the default
course and parameters.  The tests run it over the same tables, registered as views
under their table names, and compare the rows with the Spark job's."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
