"""Plain-SQL statements of what some analyses return, for cross-checking.

Each ``sql/<analysis>.sql`` file states one analysis's result in portable SQL
over the raw tables (registered as views under their table names).  They are
written for DuckDB and used by the test suite to check the Spark plans
against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    folder = resources.files("coursepulse.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("coursepulse.plans").joinpath("sql", f"{name}.sql").read_text()
