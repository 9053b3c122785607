"""Repair of raw values that an older export overwrote because it arrived late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.sources.feed import CELLS, FEED_COLUMNS, row_id


def export_order(feed: DataFrame, loads: DataFrame) -> DataFrame:
    """Every drop with its place ``exported_no`` in the order of export.

    Drops that the log doesn't know count as exported first.  Of several with the
    same export time, the first delivered one counts as the newest, since a late
    drop may repeat an earlier export.  There is one row for each drop.
    """
    drops = feed.select("load_id").distinct().join(loads.select("load_id", "exported_at"), "load_id", "left")
    order = Window.orderBy(F.col("exported_at").asc_nulls_first(), F.desc("load_id"))
    return drops.select("load_id", F.row_number().over(order).alias("exported_no"))


def repaired_raw(feed: DataFrame, loads: DataFrame) -> DataFrame:
    """The raw table with each id's values from its latest export, and ``stale_load_id``, the latest delivery.

    The two differ where an older export arrived after a newer one.  A narrow pass
    finds the places of the right records; their cells then move once.
    """
    place = F.struct("load_id", "file_name", "line_number")
    accepted = (feed.groupBy("load_id", "id").agg(F.min(place).alias("place"), F.max(place).alias("last"))
                .where(F.col("place") == F.col("last")).select("load_id", "id", "place"))
    right = (accepted.join(F.broadcast(export_order(feed, loads)), "load_id").groupBy("id")
             .agg(F.max(F.struct("exported_no", "place")).alias("right"), F.max("load_id").alias("stale_load_id"),
                  F.min("load_id").alias("_first_load"))
             .select("id", "right.place.*", "stale_load_id", "_first_load"))
    record = ["load_id", "id", "file_name", "line_number"]
    cells = feed.groupBy(*record).agg(*[F.first(c).alias(c) for c in CELLS])
    return cells.join(right, record).select(*FEED_COLUMNS, F.col("load_id").alias("_load_id"), row_id("_first_load").alias("_row_id"), "stale_load_id")
