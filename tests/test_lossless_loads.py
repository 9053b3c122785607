"""Nothing is lost when drops come in parts, late, or are interrupted; all rows here are made up or cut from the feed."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.functions.typing import blank_to_date, blank_to_decimal
from reelhouse.operators.stats import rank_within_groups
from reelhouse.plans.loads import StopRequested, load_drops
from reelhouse.sources.csv_feed import csv_scan
from reelhouse.sources.feed import accepted_records, raw_table, read_feed, read_loads
from reelhouse.sources.store import TableStore, new_store
from reelhouse.streaming.feed_stream import ingest_stream


def test_drops_in_parts_and_out_of_order_end_in_the_same_table(spark, sf_small, tmp_path):
    feed = read_feed(spark, sf_small)
    part = F.pmod(F.xxhash64("load_id", "id", "line_number"), F.lit(3))
    store, want = new_store(spark, "t-parts"), raw_table(feed)
    for step, rows in enumerate([(part == 1) & (F.col("load_id") < "2025-06-05"), part == 0, (part == 2) | (part == 1)]):
        feed.where(rows).repartition(2).write.parquet(f"{tmp_path}/movie_feed_{step}.parquet")
        got = ingest_stream(spark, str(tmp_path), "movie_feed*.parquet", TableStore(spark, store.root), f"{store.root}/_stream", 1)
    columns = [c for c in want.columns if c in got.columns]
    assert Counter(map(tuple, got.select(columns).collect())) == Counter(map(tuple, want.select(columns).collect()))


def test_a_stopped_drop_shows_no_quarantine_and_is_listed_once_after_a_restart(spark, sf_small):
    feed, loads, store = read_feed(spark, sf_small), read_loads(spark, sf_small).orderBy("load_id").limit(2), new_store(spark, "t-stop")
    second = loads.agg(F.max("load_id")).first()[0]
    with pytest.raises(StopRequested):
        load_drops(store, feed, loads, stop_inside=second)
    before = TableStore(spark, store.root).parts("quarantine").count()
    load_drops(TableStore(spark, store.root), feed, loads)
    rows = TableStore(spark, store.root).parts("quarantine")
    assert rows.count() == rows.dropDuplicates(["load_id", "file_name", "line_number"]).count() >= before


def test_ranks_within_large_groups_with_a_column_outside_the_order(spark):
    rows = spark.range(300_000).select(F.expr("id % 3").alias("g"), F.xxhash64("id").alias("x"), F.expr("uuid()").alias("other"))
    got = rank_within_groups(rows, ["g"], [F.col("x").asc()], "rank", partitions=16)
    plain = F.row_number().over(Window.partitionBy("g").orderBy("x"))
    assert got.withColumn("plain", plain).where("rank <> plain").count() == 0 and got.count() == 300_000


def test_csv_files_bind_by_their_own_headers_and_long_short_records_are_read(spark, tmp_path):
    long = "a, b " * 5000
    (tmp_path / "a.csv").write_text(f'id,title,overview\n1,"{long}"\n2,x,y\n')
    (tmp_path / "b.csv").write_text("title,id,overview\nz,3,w\n")
    got = {r.id: (r.title, r.overview) for r in csv_scan(spark, str(tmp_path), ["id", "title", "overview"]).collect()}
    assert got == {"1": (long, None), "2": ("x", "y"), "3": ("z", "w")}


def test_a_line_break_makes_text_no_number_or_date(spark):
    row = spark.sql("select '12\\n' as n, '2024-01-02\\n' as d").select(blank_to_decimal("n"), blank_to_date("d")).first()
    assert tuple(row) == (None, None)


def test_a_drop_writes_only_the_rows_that_it_delivers(spark, sf_small):
    feed, loads, store = read_feed(spark, sf_small), read_loads(spark, sf_small).orderBy("load_id").limit(3), new_store(spark, "t-parts-only")
    load_drops(store, feed, loads)
    delivered = accepted_records(feed.join(loads, "load_id", "left_semi")).count()
    assert spark.read.option("recursiveFileLookup", "true").schema("id string").parquet(f"{store.root}/raw").count() == delivered
