"""The movie feed: daily CSV drops landed as text, and the drop log.

Every later layer starts from the same three facts about the feed:

* rows equal in ``(file_name, line_number)`` are copies of one record;
* an id with two or more records inside one drop is rejected from that drop;
* drops apply in ascending ``load_id`` order (text order is delivery order).

The functions here turn those rules into DataFrames.  They are written so that
every wide step starts with a map-side partial aggregation: a record delivered
many times or an id repeated many times is collapsed on each mapper before any
shuffle, so no single task receives a hot group whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.keys import surrogate_key
from reelhouse.sources.store import TableStore

# The 28 columns of a feed record, in file order.
FEED_COLUMNS = [
    "id", "title", "vote_average", "vote_count", "status", "release_date", "revenue", "runtime",
    "budget", "imdb_id", "original_language", "original_title", "overview", "popularity", "tagline",
    "genres", "production_companies", "production_countries", "spoken_languages", "cast", "director",
    "director_of_photography", "writers", "producers", "music_composer", "imdb_rating", "imdb_votes",
    "poster_path",
]
CELLS = FEED_COLUMNS[1:]
# The landing and raw tables: the feed cells plus the load stamp.
RAW_COLUMNS = FEED_COLUMNS + ["_load_id", "_row_id"]
# Cells that must be present (not NULL; '' passes) for a row to enter the warehouse.
REQUIRED = ["id", "title", "release_date"]

FEED_TABLE = "movie_feed"
LOADS_TABLE = "feed_loads"
VERSIONS_TABLE = "movie_versions"
# A later drop, delivered with other columns and types.
RESHAPED_TABLE = "feed_reshaped"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, FEED_TABLE)


def read_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, LOADS_TABLE)


def limit_drops(feed: DataFrame, upto: str | None = None, only: str | None = None) -> DataFrame:
    """Feed rows of drops up to ``upto`` (inclusive) or of the one drop ``only``.

    Both filters are plain comparisons on ``load_id`` and reach the Parquet scan.
    """
    if upto is not None:
        feed = feed.where(F.col("load_id") <= F.lit(upto))
    if only is not None:
        feed = feed.where(F.col("load_id") == F.lit(only))
    return feed


def feed_records(feed: DataFrame) -> DataFrame:
    """One row per delivered record: copies equal in ``(file_name, line_number)`` collapse."""
    return feed.dropDuplicates(["file_name", "line_number"])


def id_groups(records: DataFrame) -> DataFrame:
    """One row per (load_id, id) of deduplicated records, with ``n_records`` and the record when alone.

    ``rec`` holds ``file_name``, ``line_number`` and the 27 other cells.  It is
    only meaningful when ``n_records == 1`` (the id is accepted in that drop).
    """
    rec = F.struct("file_name", "line_number", *CELLS)
    return (records.groupBy("load_id", "id")
            .agg(F.count(F.lit(1)).alias("n_records"), F.min(rec).alias("rec")))


def accepted_from_records(records: DataFrame) -> DataFrame:
    """Accepted records from deduplicated records (see :func:`feed_records`)."""
    return (id_groups(records).where(F.col("n_records") == 1)
            .select("load_id", "id", "rec.*"))


def accepted_records(feed: DataFrame) -> DataFrame:
    """Records that enter the warehouse: per drop, ids with exactly one record.

    Columns: ``load_id``, ``file_name``, ``line_number`` and the 28 feed cells.
    All rows of an accepted (load_id, id) are copies of one record, so one
    aggregation collapses the copies and finds the repeated ids.
    """
    place = F.struct("file_name", "line_number")
    return (feed.groupBy("load_id", "id")
            .agg(F.min(place).alias("place"), F.max(place).alias("last"), *[F.first(c).alias(c) for c in CELLS])
            .where(F.col("place").eqNullSafe(F.col("last")))
            .select("load_id", "id", "place.*", *CELLS))


def split_drop(store: TableStore, feed: DataFrame, load_id: str) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected records of one drop (:func:`accepted_records`, :func:`rejected_records`).

    Nearly every id has one row in a drop, so its cells stay where they are.  Only
    the rows of ids with several, copies or repeats, are written to ``store`` and compared.
    """
    rows = limit_drops(feed, only=load_id)
    several = rows.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(F.col("id").alias("several"))
    several = store.write_once(several, "several")
    same = F.col("id").eqNullSafe(F.col("several"))
    unclear = store.write_once(rows.join(several, same, "left_semi"), "unclear")
    accepted = accepted_records(unclear)
    return rows.join(several, same, "left_anti").select(accepted.columns).unionByName(accepted), rejected_records(unclear)


def required_present() -> Column:
    """id, title and release_date are not NULL (``''`` passes)."""
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def row_id(first_load: Column | str) -> Column:
    """Per-row id of the raw table: MD5 hex of ``id-<load id that first inserted it>``."""
    return surrogate_key(F.col("id"), F.col(first_load) if isinstance(first_load, str) else first_load)


def latest_per_id(accepted: DataFrame, candidate: Column | None = None) -> DataFrame:
    """One row per id: the cells of its latest record, ``_load_id`` and ``_row_id``.

    ``candidate`` limits which records may supply the values (``movies_raw`` only
    takes rows whose required cells are present); ``_row_id`` always comes from the
    first drop that accepted the id at all.  Ids with no candidate record vanish.
    Each id has at most one accepted record per drop, so the groups are small.
    Records are ranked, not merged, so that only the cells a caller uses are moved.
    """
    marked = accepted.withColumn("_candidate", F.lit(True) if candidate is None else candidate)
    latest_first = Window.partitionBy("id").orderBy(F.desc("_candidate"), F.desc("load_id"))
    whole = latest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (marked.withColumns({"_rank": F.row_number().over(latest_first), "_first_load": F.min("load_id").over(whole)})
            .where("_rank = 1 and _candidate")
            .select("id", *CELLS, F.col("load_id").alias("_load_id"), row_id("_first_load").alias("_row_id")))


def latest_in_feed(feed: DataFrame, candidate: Column) -> DataFrame:
    """:func:`latest_per_id` of the feed's accepted records, moving the wide cells once.

    A narrow pass finds the place of each id's latest record.  The cells are
    grouped by that same place, so an id repeated many times in a drop is spread
    over all tasks, and only the cells that the caller uses are read.  Ids, load
    ids and places must not be NULL; rows without them are left out.
    """
    place = F.struct("load_id", "file_name", "line_number")
    drops = (feed.groupBy("load_id", "id")
             .agg(F.min(place).alias("place"), F.max(place).alias("last"), F.max(candidate).alias("candidate"))
             .where(F.col("place") == F.col("last")))
    latest = (drops.groupBy("id")
              .agg(F.max(F.when(F.col("candidate"), F.col("place"))).alias("place"), F.min("load_id").alias("_first_load"))
              .where(F.col("place").isNotNull()).select("id", "place.*", "_first_load"))
    record = ["load_id", "id", "file_name", "line_number"]
    cells = feed.groupBy(*record).agg(*[F.first(c).alias(c) for c in CELLS])
    return cells.join(latest, record).select(*FEED_COLUMNS, F.col("load_id").alias("_load_id"),
                                             row_id("_first_load").alias("_row_id"))


def raw_table(feed: DataFrame, upto: str | None = None) -> DataFrame:
    """The raw table after drops up to ``upto``: one row per id ever accepted.

    Values come from the id's accepted record of the greatest load id, so a late
    export applied last wins.  ``_row_id`` keeps the id of the first insert.
    """
    return latest_per_id(accepted_records(limit_drops(feed, upto=upto)))


def landed_drop(feed: DataFrame, load_id: str, accepted: DataFrame | None = None) -> DataFrame:
    """One drop as the landing table holds it: accepted ids only, stamped.

    ``_row_id`` here is the MD5 hex of ``id-<this load id>``; the merge keeps the
    raw table's own row id for ids it already holds.  ``accepted`` may pass the
    drop's accepted records when they are already at hand.
    """
    accepted = accepted if accepted is not None else accepted_records(limit_drops(feed, only=load_id))
    return accepted.select(*FEED_COLUMNS, F.lit(load_id).alias("_load_id"),
                           surrogate_key(F.col("id"), F.lit(load_id)).alias("_row_id"))


def rejected_records(feed: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Records of ids repeated within a drop, with every cell (for the quarantine)."""
    recs = records if records is not None else feed_records(feed)
    repeated = (recs.groupBy("load_id", "id").agg(F.count(F.lit(1)).alias("records"))
                .where(F.col("records") >= 2))
    return recs.join(repeated, ["load_id", "id"], "left_semi")


def drop_sequence(loads: DataFrame) -> DataFrame:
    """The drop log with ``drop_no`` 1, 2, ... in load order and the next drop's ``next_run_at``.

    The log holds one row per daily drop (a few thousand rows after years of
    operation), so one ordered window over it is cheap, and joins may broadcast it.
    """
    order = Window.orderBy("load_id")
    return loads.select("load_id", "run_at",
                        F.row_number().over(order).alias("drop_no"),
                        F.lead("run_at").over(order).alias("next_run_at"))
