"""Reference SQL of the warehouse queries, for checking results with another engine.

Each query's final SELECT lives in ``sql/<query>.sql`` and is appended to the
shared CTE list in ``sql/warehouse_base.sql``.  The SQL is written for DuckDB
over views named ``movie_feed``, ``feed_loads`` and ``movie_versions``; it states
what a query returns independently of the Spark plans in this package.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
BASE = "warehouse_base"


def reference_names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != BASE)


def reference_sql(name: str) -> str:
    """The complete reference statement of ``name``."""
    base = (SQL_DIR / f"{BASE}.sql").read_text()
    final = (SQL_DIR / f"{name}.sql").read_text()
    return f"{base}\n{final}"
