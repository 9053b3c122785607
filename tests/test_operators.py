"""Merge, history and check operators on small hand-made tables."""

import pytest
from pyspark.sql import functions as F
from reelhouse.operators.merge import (RepeatedKeyError, delete_insert, incremental_filter, merge_upsert, raw_merge,
                                       schema_sync)
from reelhouse.operators.scd2 import scd2_rebuild, scd2_snapshot, versions_as_of

RAW = "id string, title string, _load_id string, _row_id string"


def test_raw_merge_same_load_is_unchanged(spark):
    target = spark.createDataFrame([("1", "old", "L1", "r1")], RAW)
    batch = spark.createDataFrame([("1", "new", "L1", "x")], RAW)
    assert [tuple(r) for r in raw_merge(target, batch).collect()] == [("1", "old", "L1", "r1")]


def test_raw_merge_new_load_keeps_row_id(spark):
    target = spark.createDataFrame([("1", "old", "L1", "r1"), ("2", "keep", "L1", "r2")], RAW)
    batch = spark.createDataFrame([("1", "new", "L2", "x"), ("3", "ins", "L2", "r3")], RAW)
    got = sorted(tuple(r) for r in raw_merge(target, batch).collect())
    assert got == [("1", "new", "L2", "r1"), ("2", "keep", "L1", "r2"), ("3", "ins", "L2", "r3")]


def test_incremental_filter(spark):
    target = spark.createDataFrame([("1", "L2")], "id string, _load_id string")
    source = spark.createDataFrame([("9", "L1"), ("1", "L1"), ("1", "L3")], "id string, _load_id string")
    got = sorted(tuple(r) for r in incremental_filter(source, target, ["id"]).collect())
    assert got == [("1", "L3"), ("9", "L1")]
    empty = target.limit(0)
    assert incremental_filter(source, empty, ["id"]).count() == 3


def test_upsert_refuses_repeated_keys_and_delete_insert_keeps_them(spark):
    target = spark.createDataFrame([("1", "a")], "k string, v string")
    delta = spark.createDataFrame([("1", "b"), ("1", "c")], "k string, v string")
    with pytest.raises(RepeatedKeyError):
        merge_upsert(target, delta, ["k"])
    assert sorted(r.v for r in delete_insert(target, delta, ["k"]).collect()) == ["b", "c"]


def test_schema_sync(spark):
    target = spark.createDataFrame([("1", "7", "x")], "id string, n string, gone string")
    new = spark.createDataFrame([], "id string, n int, added string").schema
    row = schema_sync(target, new).first()
    assert tuple(row) == ("1", 7, None) and schema_sync(target, new).columns == ["id", "n", "added"]


SRC = "movie_id string, title string, tagline string, release_date string"


def test_snapshot_tracks_checked_columns_only(spark):
    first = spark.createDataFrame([("1", "T", None, "2000-01-01")], SRC)
    h = scd2_snapshot(None, first, ["movie_id"], ["title", "tagline"], "2025-06-01 00:00:00")
    only_date = spark.createDataFrame([("1", "T", None, "2001-01-01")], SRC)
    h = scd2_snapshot(h, only_date, ["movie_id"], ["title", "tagline"], "2025-06-02 00:00:00")
    assert h.count() == 1 and h.first().release_date == "2000-01-01"
    tagged = spark.createDataFrame([("1", "T", "x", "2001-01-01")], SRC)
    h = scd2_snapshot(h, tagged, ["movie_id"], ["title", "tagline"], "2025-06-03 00:00:00")
    rows = sorted(h.collect(), key=lambda r: r.valid_from)
    assert len(rows) == 2 and rows[0].valid_to == rows[1].valid_from and rows[1].valid_to is None
    assert rows[0].scd_id != rows[1].scd_id


def test_snapshot_hard_delete_gap(spark):
    src = spark.createDataFrame([("1", "T", None, "d")], SRC)
    none = src.limit(0)
    h = None
    for day, s in [("01", src), ("02", none), ("03", src)]:
        h = scd2_snapshot(h, s, ["movie_id"], ["title"], f"2025-06-{day} 00:00:00", hard_deletes=True)
    rows = sorted(h.collect(), key=lambda r: r.valid_from)
    assert [(str(r.valid_from)[:10], str(r.valid_to)[:10] if r.valid_to else None) for r in rows] == [
        ("2025-06-01", "2025-06-02"), ("2025-06-03", None)]


def test_rebuild_equals_steps(spark):
    rows = [("1", 1, "2025-06-01 00:00:00", "A"), ("1", 2, "2025-06-02 00:00:00", "A"),
            ("1", 4, "2025-06-04 00:00:00", "B"), ("2", 2, "2025-06-02 00:00:00", "X")]
    states = spark.createDataFrame(rows, "movie_id string, step int, ts string, title string").withColumn(
        "ts", F.col("ts").cast("timestamp_ntz"))
    rebuilt = scd2_rebuild(states, ["movie_id"], ["title"], "step", "ts", ["movie_id", "title"])
    h = None
    for step in range(1, 5):
        s = states.where(F.col("step") == step).select("movie_id", "title")
        h = scd2_snapshot(h, s, ["movie_id"], ["title"], f"2025-06-0{step} 00:00:00")
    key = lambda r: (r.movie_id, r.valid_from)
    assert sorted(map(tuple, rebuilt.select(*h.columns).collect())) == sorted(map(tuple, h.collect()))
    assert len(sorted(h.collect(), key=key)) == 3


def test_versions_as_of(spark):
    rows = [("1", "a", "s1", "2024-01-01 00:00:00", "2024-07-01 00:00:00"),
            ("1", "b", "s2", "2024-07-01 00:00:00", None),
            ("2", "c", "s3", "2024-08-01 00:00:00", None)]
    h = spark.createDataFrame(rows, "movie_id string, title string, scd_id string, valid_from string, valid_to string")
    h = h.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ["valid_from", "valid_to"]})
    got = [tuple(r) for r in versions_as_of(h, ["movie_id"], "2024-06-30 00:00:00", ["scd_id"]).select(
        "movie_id", "title").collect()]
    assert got == [("1", "a")]


def test_rank_within_groups_matches_window(spark):
    from pyspark.sql import Window

    from reelhouse.operators.stats import rank_within_groups
    rows = [(f"m{i}", (None if i % 7 == 0 else 2000 + (0 if i % 3 else i % 5)), i % 11) for i in range(400)]
    df = spark.createDataFrame(rows, "movie_id string, year int, score int")
    order = [F.col("score").desc(), F.col("movie_id").asc()]
    got = rank_within_groups(df, ["year"], order, "r", partitions=7)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("year").orderBy(*order)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_as_of_time_ignores_session_zone(spark):
    import datetime as dt

    from reelhouse.operators.scd2 import as_of_literal
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = spark.range(1).select(as_of_literal(dt.datetime(2025, 6, 1, 2, 0)).cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == "2025-06-01 02:00:00"
