"""DuckDB SQL stating what some jobs return, one ``<job>.sql`` file per job.

Tests run each statement over the same Parquet tables (as views named after the
tables) and compare the result with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The DuckDB statement for job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have a DuckDB statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
