"""Histories of the movie and name dimensions.

Two ways to get the same history:

* **drop by drop** (``*_by_drop``): the daily job's form.  Each drop's source
  state is applied with :func:`scd2_snapshot` to the versions it can change, and
  only those are written.
* **rebuild** (``*_history``): the whole history computed from the feed in one
  pass.  A movie's dimension row only changes on a drop that delivers it, so
  versions can only open at its deliveries; a window over each movie's (few)
  deliveries finds the change points.  Facts and leaderboards read this form.

Both produce identical versions, including ``scd_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.keys import name_key
from reelhouse.operators.scd2 import META, as_of_literal, first_seen_history, scd2_rebuild, scd2_snapshot
from reelhouse.plans import dimensions, staging
from reelhouse.sources.feed import drop_sequence, split_drop
from reelhouse.sources.ledger import Ledger
from reelhouse.sources.store import TableStore

# Columns whose change opens a new movie version; the rest freeze at the version's start.
TRACKED = ["title", "movie_status", "runtime", "overview", "tagline"]
MOVIE_HISTORY_COLUMNS = dimensions.DIM_MOVIES_COLUMNS

# name kind -> (link kind, name column, id column, whether the dimension counts movies)
NAME_DIMENSIONS = {
    "actors": ("cast", "actor_name", "actor_id", True),
    "directors": ("directors", "director_name", "director_id", True),
    "genres": ("genres", "genre_name", "genre_id", False),
    "companies": ("companies", "company_name", "company_id", False),
    "countries": ("countries", "country_name", "country_id", False),
    "languages": ("languages", "language_name", "language_id", False),
}


def _with_drops(df: DataFrame, loads: DataFrame, load_col: str = "_load_id") -> DataFrame:
    """Attach drop number and run times.  The drop log has one row per day, so it is broadcast."""
    seq = drop_sequence(loads).withColumnRenamed("load_id", "_drop_load_id")
    return df.join(F.broadcast(seq), F.col(load_col) == F.col("_drop_load_id")).drop("_drop_load_id")


def movie_deliveries(feed: DataFrame, upto: str | None = None, only: str | None = None) -> DataFrame:
    """Dimension rows of every delivery that types cleanly (one per movie and drop)."""
    return dimensions.dim_movies(staging.stg_movies(staging.movie_candidates(feed, upto=upto, only=only)))


def movie_history(feed: DataFrame, loads: DataFrame, hard_deletes: bool = False,
                  candidates: DataFrame | None = None) -> DataFrame:
    """Movie history after all drops, rebuilt in one pass (see module notes).

    With ``hard_deletes`` a movie missing from a drop has its version closed at that
    drop and reopens when delivered again.  ``candidates`` may pass the feed's
    deliveries already computed (:func:`staging.candidates_from_accepted`).
    """
    delivered = candidates if candidates is not None else staging.movie_candidates(feed)
    states = _with_drops(dimensions.dim_movies(staging.stg_movies(delivered)), loads)
    return scd2_rebuild(states, ["movie_id"], TRACKED, "drop_no", "run_at", MOVIE_HISTORY_COLUMNS,
                        next_as_of_col="next_run_at" if hard_deletes else None)


def name_history(feed: DataFrame, loads: DataFrame, kind: str, candidates: DataFrame | None = None) -> DataFrame:
    """History of a name dimension keyed and checked on the name, rebuilt in one pass.

    Names never leave a dimension and the key is the only checked column, so each
    name has one version, opened at the run time of the first drop whose
    deliveries list it.  Carried columns take their values from that drop.
    """
    link_kind, name, id_name, count_movies = NAME_DIMENSIONS[kind]
    link_name = staging.LINK_SPECS[link_kind][1]
    delivered = candidates if candidates is not None else staging.movie_candidates(feed)
    listed = staging.links(delivered, link_kind).where(F.col(link_name) != "")
    per_drop = (listed.groupBy(F.col(link_name).alias(name), "_load_id")
                .agg(F.count(F.lit(1)).alias("num_movies")))
    carried = (["num_movies"] if count_movies else []) + ["_load_id"]
    hist = first_seen_history(_with_drops(per_drop, loads), name, "_load_id", "run_at", carried)
    return hist.select(name, name_key(name).alias(id_name), *carried, *META)


NAME_BUILDERS = {
    "actors": lambda mr: dimensions.dim_actors(staging.stg_cast(mr)),
    "directors": lambda mr: dimensions.dim_directors(staging.stg_directors(mr)),
    "genres": lambda mr: dimensions.dim_genres(staging.stg_genres(mr)),
    "companies": lambda mr: dimensions.dim_companies(staging.stg_companies(mr)),
    "countries": lambda mr: dimensions.dim_countries(staging.stg_countries(mr)),
    "languages": lambda mr: dimensions.dim_languages(staging.stg_languages(mr)),
}


def name_dimension_of(movies: DataFrame, kind: str) -> DataFrame:
    """A name dimension over ``movies_raw``-shaped rows, in the history's column order."""
    _, name, id_name, count_movies = NAME_DIMENSIONS[kind]
    cols = [name, id_name] + (["num_movies"] if count_movies else []) + ["_load_id"]
    return NAME_BUILDERS[kind](movies).select(*cols)


def _drops(loads: DataFrame) -> list[tuple[str, object]]:
    return [(r["load_id"], r["run_at"]) for r in loads.select("load_id", "run_at").orderBy("load_id").collect()]


def digest(columns: list[str]) -> Column:
    """A short value that is equal for rows with equal ``columns`` only; NULL differs from every value."""
    return F.md5(F.concat(*[F.coalesce(F.md5(F.col(c).cast("string")), F.lit("-")) for c in columns]))


def _next_versions(versions: DataFrame | None, source: DataFrame, as_of: Column, hard_deletes: bool) -> DataFrame:
    """What a drop does to each movie: whether its open version ``ends`` and whether a new one ``opens``.

    ``versions`` holds the open versions, ``source`` the drop's movies, both as ``movie_id`` and ``digest``.
    ``valid_from`` and ``digest`` are those of the version that is open afterwards,
    ``earlier`` is the start of the one that was open before.
    """
    source = source.select("movie_id", F.col("digest").alias("given"))
    if versions is None:
        return source.select("movie_id", F.col("given").alias("digest"), as_of.alias("valid_from"),
                             F.lit(None).cast("timestamp_ntz").alias("earlier"), F.lit(True).alias("opens"), F.lit(False).alias("ends"))
    both = versions.withColumnRenamed("valid_from", "earlier").join(source, "movie_id", "full_outer")
    opens = F.col("given").isNotNull() & ~F.col("given").eqNullSafe(F.col("digest"))
    ends = F.col("earlier").isNotNull() & (opens | (F.col("given").isNull() & F.lit(hard_deletes)))
    return both.select("movie_id", F.coalesce("given", "digest").alias("digest"), F.when(opens, as_of).otherwise(F.col("earlier")).alias("valid_from"),
                       "earlier", opens.alias("opens"), ends.alias("ends"))


def movies_snapshot_by_drop(feed: DataFrame, loads: DataFrame, store: TableStore, table: str,
                            hard_deletes: bool = False, start: DataFrame | None = None) -> DataFrame:
    """Apply the drops one by one to the movie history, writing what changes after each drop.

    The source of a drop is the movies that drop delivers, typed.  Without hard
    deletes this is the same as the whole dimension after the drop: a movie the
    drop does not deliver keeps its dimension row, so it cannot change.  With hard
    deletes it is exactly the drop's source: undelivered movies are closed.
    ``start`` continues an existing history.

    A version is written once, when it opens.  Its end is kept in the narrow table
    ``<table>.ends``, and drops are compared with a digest of the tracked columns of the open
    versions, so that closing a version moves none of its texts.
    """
    ledger, ends, versions = Ledger(store, {}), f"{table}.ends", None
    if start is not None:
        ledger.begin("start")
        versions = ledger.add(table, start).where("valid_to is null").select("movie_id", digest(TRACKED).alias("digest"), "valid_from")
    for load_id, run_at in _drops(loads):
        ledger.begin(load_id)
        as_of = as_of_literal(run_at)
        delivered = staging.candidates_from_accepted(split_drop(store, feed, load_id)[0])
        source = dimensions.dim_movies(staging.stg_movies(delivered))
        step = store.write_once(_next_versions(versions, source.select("movie_id", digest(TRACKED).alias("digest")), as_of, hard_deletes), "steps")
        opened = source if versions is None else source.join(step.where("opens").select("movie_id"), "movie_id", "left_semi")
        ledger.add(table, scd2_snapshot(None, opened.select(*source.columns), ["movie_id"], TRACKED, run_at))
        ledger.add(ends, step.where("ends").select("movie_id", F.col("earlier").alias("valid_from"), as_of.alias("ended")))
        versions = step.where("opens or not ends").select("movie_id", "digest", "valid_from")
        store.commit(load_id)
    history, ended = ledger.read(table), ledger.read(ends)
    if ended is None:
        return history
    return history.join(ended, ["movie_id", "valid_from"], "left").withColumn("valid_to", F.coalesce("valid_to", "ended")).select(*history.columns)


def names_snapshot_by_drop(feed: DataFrame, loads: DataFrame, store: TableStore, kind: str) -> DataFrame:
    """Apply the drops one by one to a name history, writing each drop's new names.

    The key is the only checked column and names never close, so a drop can only
    open versions for names it lists.  A name first listed in drop L has all its
    links in L's deliveries, so the dimension built from those deliveries alone
    carries the same values for it as the whole dimension after L.  Each step thus
    reads one drop, not every drop before it.
    """
    name, table = NAME_DIMENSIONS[kind][1], f"{kind}_snapshot"
    ledger = Ledger(store, {})
    for load_id, run_at in _drops(loads):
        ledger.begin(load_id)
        source, known = name_dimension_of(staging.movie_candidates(feed, only=load_id), kind), ledger.read(table)
        new = source if known is None else source.join(known.select(name), name, "left_anti")
        ledger.add(table, scd2_snapshot(None, new, [name], [name], run_at))
        store.commit(load_id)
    return ledger.read(table)


def inherited_history(versions: DataFrame, store: TableStore) -> DataFrame:
    """An older warehouse's movie history, repaired and shaped like this one's.

    Exact repeated rows count once.  When a movie has several open versions only
    the latest stays open; the others are closed where the next one starts.  The
    rows are aligned to the movie dimension's columns (missing ones are NULL).
    """
    from pyspark.sql import Window
    from reelhouse.operators.merge import schema_sync
    # Only narrow rows are compared: texts stay where they are unless a row may be repeated.
    row = F.md5(F.to_json(F.struct(*versions.columns)))
    marked = versions.withColumn("_row", row)
    several = store.write_once(marked.groupBy("_row").count().where("count > 1").select("_row"), "several")
    d = marked.join(several, "_row", "left_anti").unionByName(marked.join(several, "_row", "left_semi").dropDuplicates())
    opened = Window.partitionBy("movie_id").orderBy("valid_from", "scd_id")
    nxt = d.select("_row", "movie_id", "valid_from", "scd_id", "valid_to").withColumn("_next", F.lead("valid_from").over(opened))
    nxt = store.write_once(nxt.where("valid_to is null and _next is not null").select("_row", "_next"), "closed")
    fixed = d.join(nxt, "_row", "left").withColumn("valid_to", F.coalesce("valid_to", "_next")).drop("_row", "_next")
    fixed = fixed.withColumnRenamed("load_id", "_load_id").withColumn("movie_sk", name_key("movie_id"))
    cols = MOVIE_HISTORY_COLUMNS + META
    from pyspark.sql import types as T
    types = {f.name: f.dataType for f in fixed.schema.fields}
    schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in cols])
    return schema_sync(fixed, schema)


def change_summary(movie_history_df: DataFrame, loads: DataFrame) -> DataFrame:
    """Per drop: movies that entered the history and movies that got a new version.

    A movie's first version counts as new, every later one as changed.  Versions
    are counted per start time with a partial aggregation; the first start of each
    movie comes from a grouped minimum, so no movie's versions meet in one task.
    """
    first = movie_history_df.groupBy("movie_id").agg(F.min("valid_from").alias("_first"))
    tagged = movie_history_df.join(first, "movie_id").select(
        "valid_from", (F.col("valid_from") == F.col("_first")).alias("_new"))
    counts = tagged.groupBy("valid_from").agg(F.count_if("_new").alias("new_movies"),
                                              F.count_if(~F.col("_new")).alias("changed_movies"))
    drops = loads.select("load_id", F.col("run_at").alias("valid_from"))
    return (drops.join(counts, "valid_from", "left")
            .select("load_id", F.col("valid_from").alias("run_at"),
                    F.coalesce("new_movies", F.lit(0)).cast("long").alias("new_movies"),
                    F.coalesce("changed_movies", F.lit(0)).cast("long").alias("changed_movies")))
