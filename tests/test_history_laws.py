"""Laws of the histories and loads over the smallest tables.

Drop-by-drop histories equal the one-pass rebuilds; open versions are unique;
versions never overlap; replaying a drop changes nothing; a stopped and resumed
load equals an uninterrupted one.
"""

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse import tasks
from reelhouse.operators.merge import raw_merge
from reelhouse.plans import history
from reelhouse.plans.loads import StopRequested, drop_list, load_drops
from reelhouse.sources.feed import landed_drop, raw_table, read_feed, read_loads, read_table
from reelhouse.sources.store import TableStore, new_store

HIST = ["movie_id", "title", "movie_status", "runtime", "overview", "tagline", "release_date", "_load_id", "scd_id",
        "valid_from", "valid_to"]


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


def test_movie_history_by_drop_equals_rebuild(spark, sf_small):
    feed, loads = read_feed(spark, sf_small), read_loads(spark, sf_small)
    by_drop = history.movies_snapshot_by_drop(feed, loads, new_store(spark, "t-hist"), "movies_snapshot")
    assert rows(by_drop, HIST) == rows(history.movie_history(feed, loads), HIST)


def test_hard_delete_history_by_drop_equals_rebuild(spark, sf_small):
    feed, loads = read_feed(spark, sf_small), read_loads(spark, sf_small)
    by_drop = history.movies_snapshot_by_drop(feed, loads, new_store(spark, "t-hard"), "movies_snapshot",
                                              hard_deletes=True)
    cols = ["movie_id", "title", "scd_id", "valid_from", "valid_to"]
    assert rows(by_drop, cols) == rows(history.movie_history(feed, loads, hard_deletes=True), cols)
    assert by_drop.where(F.col("valid_to").isNotNull()).count() > 0


def test_name_history_by_drop_equals_rebuild(spark, sf_small):
    feed, loads = read_feed(spark, sf_small), read_loads(spark, sf_small)
    by_drop = history.names_snapshot_by_drop(feed, loads, new_store(spark, "t-names"), "genres")
    cols = ["genre_name", "genre_id", "scd_id", "valid_from", "valid_to", "_load_id"]
    assert rows(by_drop, cols) == rows(history.name_history(feed, loads, "genres"), cols)


def test_versions_are_consistent(spark, sf_small):
    h = history.movie_history(read_feed(spark, sf_small), read_loads(spark, sf_small), hard_deletes=True)
    assert h.where(F.col("valid_to").isNull()).groupBy("movie_id").count().where("count > 1").count() == 0
    w = Window.partitionBy("movie_id").orderBy("valid_from")
    nxt = h.withColumn("_next", F.lead("valid_from").over(w))
    assert nxt.where(F.col("_next").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_next")))
                     ).count() == 0
    assert h.groupBy("scd_id").count().where("count > 1").count() == 0


def test_merging_a_drop_twice_changes_nothing(spark, sf_small):
    feed, loads = read_feed(spark, sf_small), read_loads(spark, sf_small)
    last = drop_list(loads)[-1]
    once = raw_table(feed)
    twice = raw_merge(once, landed_drop(feed, last))
    assert rows(twice, once.columns) == rows(once, once.columns)


def test_restart_after_stop_equals_uninterrupted_run(spark, sf_small):
    feed, loads = read_feed(spark, sf_small), read_loads(spark, sf_small)
    drops = drop_list(loads)
    store = new_store(spark, "t-restart")
    try:
        load_drops(store, feed, loads, stop_inside=drops[3])
    except StopRequested:
        pass
    assert store.committed_versions() == set(drops[:3])
    resumed = load_drops(store, feed, loads)
    again = load_drops(store, feed, loads)
    expected = raw_table(feed)
    assert rows(resumed, expected.columns) == rows(expected, expected.columns)
    assert rows(again, expected.columns) == rows(expected, expected.columns)


def test_stale_cast_links_are_kept(spark, sf_small):
    maintained = tasks.cast_links_delete_insert(spark, sf_small)
    rebuilt = tasks.stg_cast(spark, sf_small)
    keys = ["movie_id", "person_name"]
    assert rebuilt.join(maintained, keys, "left_anti").count() == 0
    assert maintained.count() >= rebuilt.count()


def test_daily_job_equals_rebuild(spark, sf_small):
    from reelhouse.plans.refresh import refresh_all
    feed, loads = read_feed(spark, sf_small), read_loads(spark, sf_small)
    store = new_store(spark, "t-daily")
    daily = refresh_all(spark, store, feed, loads)
    w = tasks.Warehouse(spark, sf_small)
    pairs = {"raw": w.raw, "movies_raw": w.movies_raw, "stg_movies": w.stg_movies, "dim_movies": w.dim_movies,
             "movies_snapshot": w.movie_history, "actors_snapshot": w.name_history("actors"),
             "fact_movie_performance": w.performance, "fact_movie_genres": w.fact_genres}
    for name, rebuilt in pairs.items():
        cols = [c for c in rebuilt.columns if c not in ("updated_at",)]
        assert rows(daily[name], cols) == rows(rebuilt, cols), name
    assert daily["quality_report"].count() == 53

    reopened = TableStore(spark, store.root)
    again = refresh_all(spark, reopened, feed, loads)
    assert reopened.commits() == store.commits() and again.keys() == daily.keys()
    assert rows(again["quality_report"], ["failures"]) == rows(daily["quality_report"], ["failures"])
    assert spark.table("view_dim_movies").count() == daily["dim_movies"].count()
    assert spark.table("view_dim_dates").count() == 55_151


def test_stream_restart_neither_loses_nor_repeats(spark, sf_small):
    from reelhouse.streaming.feed_stream import ingest_stream
    store = new_store(spark, "t-stream")
    checkpoint = f"{store.root}/_checkpoint"
    first = ingest_stream(spark, sf_small, "movie_feed*.parquet", store, checkpoint)
    committed = [v for v, _ in store.commits()]
    expected = raw_table(read_feed(spark, sf_small))
    assert rows(first, expected.columns) == rows(expected, expected.columns)
    again = ingest_stream(spark, sf_small, "movie_feed*.parquet", store, checkpoint)
    assert [v for v, _ in store.commits()] == committed
    assert rows(again, expected.columns) == rows(expected, expected.columns)
    assert len(committed) == len(set(committed)) == len(drop_list(read_loads(spark, sf_small)))


def test_continued_history_keeps_inherited_versions(spark, sf_small):
    h = tasks.movies_snapshot_continue(spark, sf_small)
    inherited = read_feed(spark, sf_small).sparkSession.read.parquet(f"{sf_small}/movie_versions.parquet")
    kept = h.select("movie_id", "scd_id", "valid_from")
    assert inherited.select("movie_id", "scd_id", "valid_from").dropDuplicates().join(
        kept, ["movie_id", "scd_id", "valid_from"], "left_anti").count() == 0
    assert h.where(F.col("valid_to").isNull()).groupBy("movie_id").count().where("count > 1").count() == 0
    runs = read_loads(spark, sf_small).agg(F.min("run_at")).first()[0]
    assert h.where(F.col("valid_from") >= F.lit(runs)).count() > 0


def test_serving_views_are_published(spark, sf_small):
    out = {r.view_name: r.rows for r in tasks.serving_views_publish(spark, sf_small).collect()}
    assert len(out) == 13 and all(v.startswith("view_") for v in out)
    assert out["view_dim_dates"] == 55_151
    assert spark.table("view_fact_movie_cast").count() == out["view_fact_movie_cast"] > 0


def test_a_version_is_written_once_though_a_later_drop_closes_it(spark, sf_small):
    feed, loads, store = read_feed(spark, sf_small), read_loads(spark, sf_small).orderBy("load_id").limit(3), new_store(spark, "t-once")
    versions = history.movies_snapshot_by_drop(feed, loads, store, "versions", hard_deletes=True)
    written = spark.read.option("recursiveFileLookup", "true").schema("movie_id string").parquet(f"{store.root}/versions")
    assert written.count() == versions.count() > versions.where("valid_to is null").count()


def test_inherited_versions_are_written_once_and_repeats_count_once(spark, sf_small):
    feed, loads, store = read_feed(spark, sf_small), read_loads(spark, sf_small).orderBy("load_id").limit(2), new_store(spark, "t-inherited")
    inherited = read_table(spark, sf_small, "movie_versions")
    start = history.inherited_history(inherited.unionByName(inherited), store)
    versions = history.movies_snapshot_by_drop(feed, loads, store, "versions", start=start)
    written = spark.read.option("recursiveFileLookup", "true").schema("movie_id string, valid_from timestamp_ntz").parquet(f"{store.root}/versions")
    first = loads.agg(F.min("run_at")).first()[0]
    assert written.count() == versions.count()
    assert written.where(F.col("valid_from") < F.lit(first)).count() == inherited.distinct().where(F.col("valid_from") < F.lit(first)).count()
