"""Loading drops: landing, merging into the raw table, and keeping later layers current.

The daily job applies drops in ascending ``load_id`` order.  Each drop is landed
(copies collapsed, ids repeated within the drop rejected to a quarantine),
merged into the raw table, and recorded in the store's commit log.  The raw table
is kept as parts (:mod:`reelhouse.sources.ledger`), so a drop writes the rows it
changes and not the whole table.  Because a part is made visible only by the commit record, a job that stops anywhere inside a drop leaves the last committed
state untouched, and a restart simply applies the drops that are not committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.keys import surrogate_key
from reelhouse.operators.merge import delete_insert, incremental_filter, merge_upsert, raw_merge, schema_sync, unconverted
from reelhouse.plans import staging
from reelhouse.plans.dimensions import dim_movies
from reelhouse.plans.quality import validation_reasons
from reelhouse.sources.feed import landed_drop, limit_drops, raw_table, split_drop
from reelhouse.sources.ledger import Ledger
from reelhouse.sources.store import TableStore

# The raw table as a ledger knows it: its scope and key.
RAW_KEYS = {"raw": ("raw", "id")}


class StopRequested(RuntimeError):
    """Raised by a job asked to stop part-way, the way a lost driver would stop it."""


def drop_list(loads: DataFrame) -> list[str]:
    """Load ids in apply order (the drop log holds one row per drop)."""
    return [r[0] for r in loads.select("load_id").orderBy("load_id").collect()]


def land(store: TableStore, feed: DataFrame, load_id: str) -> DataFrame:
    """Land one drop: replace the landing table, quarantine repeated ids, create the raw table if absent.

    Returns the landing table as stored.  The landing state is staged under the
    drop's version and becomes visible with the drop's commit.
    """
    accepted, rejected = split_drop(store, feed, load_id)
    landed = store.write(landed_drop(feed, load_id, accepted), "landing", load_id)
    store.write_part(rejected.withColumn("reason", F.lit("repeated_id")), "quarantine", load_id)
    if store.current("raw") is None and store.staged("raw") is None:
        store.write(landed.limit(0), "raw", "empty")
    return landed


def merge_landed(ledger: Ledger, landed: DataFrame) -> DataFrame:
    """Add a landed drop to the raw table and return its rows there; known ids keep the row id of their first insert."""
    known = ledger.read("raw", only=landed.select("id"))
    if known is not None:
        first = ledger.store.write_once(known.select("id", F.col("_row_id").alias("_first")), "known")
        landed = landed.join(first, "id", "left").withColumn("_row_id", F.coalesce("_first", "_row_id")).drop("_first")
        ledger.touch("raw", landed.select("id"))
    return ledger.add("raw", landed)


def merge_drop(store: TableStore, feed: DataFrame, load_id: str, stop_before_commit: bool = False) -> DataFrame:
    """Land one drop and merge it into the raw table; commit the drop.

    With ``stop_before_commit`` everything is written but the commit record is not,
    as if the job had been stopped at that point.
    """
    ledger = Ledger(store, RAW_KEYS)
    ledger.begin(load_id)
    merge_landed(ledger, land(store, feed, load_id))
    if stop_before_commit:
        raise StopRequested(f"stopped inside drop {load_id}")
    store.commit(load_id)
    return ledger.read("raw")


def load_drops(store: TableStore, feed: DataFrame, loads: DataFrame, stop_inside: str | None = None) -> DataFrame:
    """Apply every drop that is not yet committed, in load order; return the raw table.

    Committed drops are skipped, so running the job again with no new drop changes
    nothing, and a run after a stop resumes with the first uncommitted drop.
    ``stop_inside`` stops the run inside that drop, before its commit.
    """
    done = store.committed_versions()
    for load_id in drop_list(loads):
        if load_id in done:
            continue
        merge_drop(store, feed, load_id, stop_before_commit=(load_id == stop_inside))
    return Ledger(store, RAW_KEYS).read_in_place("raw")


def replay_raw(store: TableStore, feed: DataFrame, loads: DataFrame) -> DataFrame:
    """Rebuild the raw table from empty by applying every drop in order, writing it after each drop."""
    return load_drops(store, feed, loads)


def merge_one(store: TableStore, feed: DataFrame, load_id: str) -> DataFrame:
    """Merge drop ``load_id`` into the raw table as it stood after all earlier drops."""
    earlier = feed.where(F.col("load_id") < F.lit(load_id))
    target = store.write(raw_table(earlier), "raw", "before")
    store.commit("before")
    landed = land(store, feed, load_id)
    raw = store.write(raw_merge(target, landed), "raw", load_id)
    store.commit(load_id)
    return raw


def audit_drop(feed: DataFrame, load_id: str, earlier_accepted: DataFrame | None) -> DataFrame:
    """One audit row for a drop: records, repeated lines, rejected, new and known ids.

    ``earlier_accepted`` holds the ids accepted by earlier drops (one row per id).
    Lines are grouped into records and records into ids, each step a partial
    aggregation, so copies and repeated ids collapse before any shuffle.
    """
    rows = limit_drops(feed, only=load_id)
    recs = rows.groupBy("id", "file_name", "line_number").agg(F.count(F.lit(1)).alias("copies"))
    per_id = recs.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.sum("copies").alias("lines"))
    if earlier_accepted is not None:
        per_id = per_id.join(earlier_accepted.withColumn("_known", F.lit(True)), "id", "left")
    else:
        per_id = per_id.withColumn("_known", F.lit(None).cast("boolean"))
    totals = per_id.agg(
        F.sum("n").alias("records"),
        F.sum("lines").alias("lines"),
        F.sum(F.when(F.col("n") >= 2, F.col("n")).otherwise(0)).alias("rejected"),
        F.count_if((F.col("n") == 1) & F.col("_known").isNull()).alias("new_ids"),
        F.count_if((F.col("n") == 1) & F.col("_known").isNotNull()).alias("known_ids"))
    return totals.select(
        F.lit(load_id).alias("load_id"), F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
        F.coalesce(F.col("lines") - F.col("records"), F.lit(0)).cast("long").alias("repeated_lines"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("long").alias("rejected"),
        F.col("new_ids").cast("long"), F.col("known_ids").cast("long"))


def audit_loads(store: TableStore, feed: DataFrame, loads: DataFrame) -> DataFrame:
    """Append one audit row per drop as it is processed; return the audit log.

    The set of accepted ids is carried from drop to drop as a stored table, so each
    drop is compared with what came before it without rereading older drops.
    """
    accepted, done = store.current("accepted_ids"), store.committed_versions()
    for load_id in drop_list(loads):
        if load_id in done:
            continue
        store.write_part(audit_drop(feed, load_id, accepted), "load_audit", load_id)
        counts = (limit_drops(feed, only=load_id).dropDuplicates(["file_name", "line_number"])
                  .groupBy("id").count().where("count = 1").select("id"))
        ids = counts if accepted is None else accepted.unionByName(counts).distinct()
        accepted = store.write(ids, "accepted_ids", load_id)
        store.commit(load_id)
    return store.parts("load_audit")


def incremental_batch(feed: DataFrame, load_id: str) -> DataFrame:
    """Raw rows a downstream layer must process at drop ``load_id``.

    Source: the raw table after drops up to ``load_id``.  Target: ``movies_raw``
    after the earlier drops.  Rows with id, title and release date present pass
    when newer than the target's high-water mark or unknown to it.
    """
    source = staging.require_not_null(raw_table(feed, upto=load_id), ["id", "title", "release_date"])
    earlier = feed.where(F.col("load_id") < F.lit(load_id))
    target = staging.movies_raw(earlier)
    return incremental_filter(source, target, ["id"]).select("id", "_load_id")


def cast_links_by_drop(store: TableStore, feed: DataFrame, loads: DataFrame) -> DataFrame:
    """Maintain the cast link table drop by drop with delete+insert on (movie, name).

    Each drop's batch is the cast links of the movies it delivers into
    ``movies_raw``.  Links a later list no longer has are kept (stale links stay
    until a rebuild).  The table is written after each drop.
    """
    links = None
    for load_id in drop_list(loads):
        delivered = staging.movie_candidates(feed, only=load_id)
        batch = staging.stg_cast(delivered)
        links = store.write(delete_insert(links, batch, ["movie_id", "person_name"]), "stg_cast", load_id)
        store.commit(load_id)
    return links


def upsert_dim_movies(store: TableStore, feed: DataFrame, load_id: str) -> DataFrame:
    """Apply one drop's typed movies to the stored movie dimension.

    The target is the dimension after the earlier drops; the delta is the
    dimension rows of the movies the drop delivers.  A delta with a repeated
    ``movie_sk`` is refused before anything is written.
    """
    earlier = feed.where(F.col("load_id") < F.lit(load_id))
    target = store.write(dim_movies(staging.stg_movies(staging.movies_raw(earlier))), "dim_movies", "before")
    store.commit("before")
    delivered = store.write_once(staging.movie_candidates(feed, only=load_id), "delivered")
    delta = dim_movies(staging.stg_movies(delivered))
    # movies whose latest row no longer types cleanly leave the dimension
    delivered = delivered.select(F.col("id").alias("movie_id"))
    kept_target = target.join(delivered, "movie_id", "left_anti")
    upserted = merge_upsert(kept_target, delta, ["movie_sk"])
    out = store.write(upserted, "dim_movies", load_id)
    store.commit(load_id)
    return out


def quarantine_invalid(store: TableStore, feed: DataFrame) -> DataFrame:
    """Write every feed record that cannot enter the warehouse, in full, to the quarantine."""
    return store.write_once(validation_reasons(feed), "quarantine")


def landed_as_delivered(records: DataFrame, load_id: str) -> DataFrame:
    """One drop of any shape as the landing table holds it: copies collapsed, repeated ids rejected, rows stamped."""
    place, given = F.struct("file_name", "line_number"), ("load_id", "file_name", "line_number", "id")
    cells = [c for c in records.columns if c not in given]
    return (records.groupBy("id").agg(F.min(place).alias("place"), F.max(place).alias("last"), *[F.first(c).alias(c) for c in cells])
            .where("place = last").select("id", *cells, F.lit(load_id).alias("_load_id"), surrogate_key(F.col("id"), F.lit(load_id)).alias("_row_id")))


def evolve_and_merge(store: TableStore, target: DataFrame, batch: DataFrame, load_id: str) -> DataFrame:
    """Merge a batch whose columns changed: align the stored table to the batch's shape, then merge.

    New columns are NULL for stored rows, dropped columns disappear and retyped
    columns are converted.  Stored values that don't convert are written to the
    quarantine ``unconverted`` before they are lost, unless the batch replaces their row anyway.
    """
    kept = target.join(batch.select("id"), "id", "left_anti")
    store.write_part(unconverted(kept, batch.schema, "id"), "unconverted", load_id)
    merged = store.write(raw_merge(schema_sync(target, batch.schema), batch), "raw", load_id)
    store.commit(load_id)
    return merged
