"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every other key then has less than a thousandth of the rows.
COMMON_KEYS = 1000


def most_common(rows: DataFrame, key: str, common_keys: int = COMMON_KEYS) -> DataFrame:
    """The ``common_keys`` most frequent values of ``key``; only the counts per key are gathered."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.orderBy(F.desc("_rows"), key).limit(common_keys).select(key)


def join_common(rows: DataFrame, facts: DataFrame, key: str, common_keys: int = COMMON_KEYS) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one or few rows per ``key``.

    The facts of the ``common_keys`` most frequent keys are broadcast, so the rows
    of such a key stay spread as they are.  All other keys are joined by a shuffle.
    """
    common = F.broadcast(most_common(rows, key, common_keys))
    found = rows.join(F.broadcast(facts.join(common, key, "left_semi")), key)
    return found.unionByName(rows.join(common, key, "left_anti").join(facts, key))
