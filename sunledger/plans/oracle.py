"""Reference SQL of the products, for testing them against an independent engine.

Each ``<product>.sql`` file in this folder states in plain SQL (DuckDB dialect) what
the product of the same name returns, over views named after the input tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def sql_names() -> list[str]:
    """Products that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load_sql(name: str) -> str:
    """The reference SQL of product ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
