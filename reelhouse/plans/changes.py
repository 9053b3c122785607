"""What each drop changed in the typed movies, value by value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.plans import staging
from reelhouse.plans.loads import drop_list
from reelhouse.sources.store import TableStore

COMPARED = [c for c in staging.STG_MOVIES_COLUMNS if c not in ("id", "_load_id")]


def movie_states(feed: DataFrame, load_id: str) -> DataFrame:
    """The movies that a drop delivers, as they are after it: ``id``, ``present`` and all values as text.

    A movie whose record doesn't type cleanly leaves the typed movies: it has
    ``present`` false and no values.
    """
    delivered = staging.movie_candidates(feed, only=load_id)
    typed = delivered.withColumn("present", staging.parses())
    values = staging.typed_columns() | {"title": staging.trim_spaces("title"), "original_language": F.lower("original_language")}
    money = {c: values[c].cast(staging.MONEY) for c in staging.DECIMAL_COLUMNS}
    values |= money
    return typed.select("id", "present", *[
        F.when(F.col("present"), values.get(c, F.col(c)).cast("string")).alias(c) for c in COMPARED])


def changed_values(before: DataFrame | None, after: DataFrame, load_id: str) -> DataFrame:
    """One row for each value that differs between two states of the same movies.

    A movie new to the table gives one row with column ``id`` and no old value, one
    that leaves it the reverse.  Missing values equal only each other.
    """
    if before is None:
        before = after.limit(0)
    old = before.select("id", F.struct("present", *COMPARED).alias("old"))
    both = after.select("id", F.struct("present", *COMPARED).alias("new")).join(old, "id", "left")
    was, stays = F.coalesce("old.present", F.lit(False)), F.col("new.present")
    change = lambda name, a, b: F.struct(F.lit(name).alias("column_name"), a.cast("string").alias("old_value"), b.cast("string").alias("new_value"))
    differing = F.filter(F.array(*[change(c, F.col(f"old.{c}"), F.col(f"new.{c}")) for c in COMPARED]),
                         lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    rows = (F.when(was & stays, differing)
            .when(stays, F.array(change("id", F.lit(None), F.col("id"))))
            .when(was, F.array(change("id", F.col("id"), F.lit(None)))))
    return both.select(F.lit(load_id).alias("load_id"), F.col("id").alias("movie_id"), F.explode(rows).alias("change")).select(
        "load_id", "movie_id", "change.*")


def log_changes(store: TableStore, feed: DataFrame, loads: DataFrame) -> DataFrame:
    """Append each new drop's changes to the log, in load order; returns the whole log.

    A drop writes only its own movies' states and changes.  What these movies were
    before is the latest of the states that earlier drops wrote, so nothing that
    the drop doesn't deliver is written again.
    """
    done = store.committed_versions()
    for load_id in drop_list(loads):
        if load_id in done:
            continue
        store.write_part(movie_states(feed, load_id).withColumn("load_id", F.lit(load_id)), "movie_states", load_id)
        after, earlier = store.staged(f"movie_states@{load_id}"), store.parts("movie_states")
        before = earlier and (earlier.join(after.select("id"), "id", "left_semi").groupBy("id")
                              .agg(F.max(F.struct("load_id", "present", *COMPARED)).alias("last")).select("id", "last.*"))
        store.write_part(changed_values(before, after, load_id), "movie_changes", load_id)
        store.commit(load_id)
    return store.parts("movie_changes")
