"""Parts of tables, changed shapes, late records and counted rules; rows written by hand here are made up for the test."""

import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelhouse import tasks
from reelhouse.operators.merge import schema_sync, unconverted
from reelhouse.plans import quality, refresh
from reelhouse.plans.loads import drop_list, load_drops
from reelhouse.plans.performance import performance_history
from reelhouse.sources import ledger as parts
from reelhouse.sources.csv_feed import csv_scan
from reelhouse.sources.feed import CELLS, raw_table, read_feed, read_loads, rejected_records
from reelhouse.sources.ledger import Ledger
from reelhouse.sources.store import TableStore, new_store
from reelhouse.streaming.feed_stream import ingest_stream


def test_later_parts_replace_touched_keys_through_merging(spark, monkeypatch):
    monkeypatch.setattr(parts, "COMPACT_AFTER", 2)
    store, want = new_store(spark, "t-ledger"), {}
    for drop in range(7):
        ledger = Ledger(TableStore(spark, store.root), {"t": ("k", "id")})
        ledger.begin(str(drop))
        touched = range(drop, 40, drop + 2) if drop else range(30)
        rows = [(i, drop) for i in touched for _ in range(i % 3)]
        want = {i: n for i, n in want.items() if i not in touched} | {i: (drop, i % 3) for i in touched if i % 3}
        if drop:
            ledger.touch("k", spark.createDataFrame([(i,) for i in touched], "id long"))
        ledger.add("t", spark.createDataFrame(rows, "id long, drop int"))
        assert Counter(map(tuple, ledger.read("t").collect())) == Counter({(i, d): n for i, (d, n) in want.items()})
        assert Counter(map(tuple, ledger.read_in_place("t").collect())) == Counter({(i, d): n for i, (d, n) in want.items()})
        some = ledger.read("t", only=spark.createDataFrame([(i,) for i in range(0, 40, 7)], "i long"))
        assert Counter(map(tuple, some.collect())) == Counter({(i, d): n for i, (d, n) in want.items() if i % 7 == 0})
        ledger.store.commit(str(drop))
    assert len(ledger.parts["t"]) <= 3


def _shuffled(df, capsys) -> str:
    """The columns that shuffles of a plan take in."""
    capsys.readouterr()
    df.explain("formatted")
    return " ".join(re.findall(r"\) Exchange\nInput[^\n]*", capsys.readouterr().out))


@pytest.mark.parametrize("streamed", [False, True])
def test_texts_stay_where_they_are_when_raw_rows_are_replaced(spark, capsys, tmp_path, streamed):
    cells = ", ".join(f"{c} string" for c in CELLS if c != "overview")
    feed = spark.createDataFrame(
        [(load_id, "f" + load_id, n, None if n == 3 else str(n), f"text {load_id}", *[""] * (len(CELLS) - 1))
         for load_id, ids in (("1", range(40)), ("2", range(0, 40, 3)), ("3", range(30, 50))) for n in ids],
        f"load_id string, file_name string, line_number long, id string, overview string, {cells}")
    loads = spark.createDataFrame([("1",), ("2",), ("3",)], "load_id string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store = new_store(spark, "t-in-place")
        if streamed:
            feed.write.parquet(f"{tmp_path}/feed.parquet")
            raw = ingest_stream(spark, str(tmp_path), "feed*.parquet", store, f"{store.root}/checkpoint")
        else:
            raw = load_drops(store, feed, loads)
        assert "id" in _shuffled(raw, capsys) and "overview" not in _shuffled(raw, capsys)
        assert Counter(map(tuple, raw.select("id", "overview").collect())) == Counter(map(tuple, raw_table(feed).select("id", "overview").collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_measures_are_kept_without_long_texts(spark, sf_small):
    store = new_store(spark, "t-measures")
    performance_history(store, read_feed(spark, sf_small), read_loads(spark, sf_small).orderBy("load_id").limit(2))
    versions = Ledger(store, {}).read("movie_history")
    assert versions.where("length(overview) > 32 or length(tagline) > 32").isEmpty() and not versions.where("overview is not null").isEmpty()


def test_tables_of_a_drop_are_written_at_the_same_time(spark, sf_small, monkeypatch):
    add, running, most = Ledger.add, [], []

    def counted(ledger, table, rows):
        running.append(table)
        most.append(len(running))
        try:
            return add(ledger, table, rows)
        finally:
            running.remove(table)

    monkeypatch.setattr(Ledger, "add", counted)
    load_id, run_at = read_loads(spark, sf_small).select("load_id", "run_at").orderBy("load_id").first()
    refresh.refresh_drop(new_store(spark, "t-together"), read_feed(spark, sf_small), load_id, run_at)
    assert max(most) > 3


def test_a_drop_writes_rows_of_its_own_movies_and_a_stopped_publication_shows_one_state(spark, sf_small, monkeypatch):
    feed, loads, store = read_feed(spark, sf_small), read_loads(spark, sf_small), new_store(spark, "t-follow")
    times = {r.load_id: r.run_at for r in loads.collect()}
    first, second = drop_list(loads)[:2]
    refresh.refresh_drop(store, feed, first, times[first])
    refresh.publish_views(store)
    views = ["view_dim_movies", "view_fact_movie_performance", "view_fact_movie_cast"]
    before = {v: spark.table(v).count() for v in views}
    after = refresh.refresh_drop(store, feed, second, times[second])
    assert {v: spark.table(v).count() for v in views} == before

    ledger, movies = Ledger(store, refresh.KEYS), feed.where(F.col("load_id") == second).select("id").distinct().count()
    for table in ("raw", "movies_raw", "dim_movies", "movies_snapshot"):
        assert spark.read.parquet(ledger.parts[table][-1]).select(F.count_distinct(refresh.KEYS[table][1])).first()[0] <= movies
    plan = after["dim_movies"]._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan

    monkeypatch.setattr(refresh, "_view_text", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        refresh.publish_views(store)
    monkeypatch.undo()
    refresh.publish_views(store)
    assert {v: spark.table(v).count() for v in views} == {v: after[v.removeprefix("view_")].count() for v in views}


def test_a_changed_shape_lists_every_lost_value(spark, sf_small):
    rows = spark.createDataFrame([("1", "120.0", "x"), ("2", "n/a", "y"), ("3", "", "z"), ("4", None, "z"), ("5", "1.5", "z")], "id string, votes string, gone string")
    shape = spark.createDataFrame([], "id string, votes long, fresh string").schema
    assert {tuple(r) for r in schema_sync(rows, shape).collect()} == {("1", 120, None), *[(str(i), None, None) for i in range(2, 6)]}
    assert {tuple(r) for r in unconverted(rows, shape, "id").collect()} == {("2", "votes", "n/a", "bigint"), ("5", "votes", "1.5", "bigint")}

    merged = tasks.schema_evolution_sync(spark, sf_small)
    drop = spark.read.parquet(f"{sf_small}/feed_reshaped.parquet").drop("load_id").distinct()
    single = drop.groupBy("id").agg(F.count_distinct("file_name", "line_number").alias("n"), F.first("title").alias("title"), F.first("imdb_votes").alias("votes")).where("n = 1")
    got, old = {r.id: r for r in merged.collect()}, {r.id: r for r in raw_table(read_feed(spark, sf_small)).collect()}
    new = {r.id: r for r in single.collect()}
    assert got.keys() == old.keys() | new.keys() and "music_composer" not in merged.columns and "budget_currency" in merged.columns
    assert all((got[i].title, got[i].imdb_votes) == (r.title, r.votes) for i, r in new.items())
    assert all(got[i].title == r.title and got[i]._row_id == r._row_id for i, r in old.items() if i not in new)


def test_rejected_records_of_a_late_drop_are_quarantined(spark, sf_mid, tmp_path):
    feed = read_feed(spark, sf_mid)
    late = rejected_records(feed).agg(F.min("load_id")).first()[0]
    store = new_store(spark, "t-late")
    for step, rows in enumerate([F.col("load_id") != late, F.col("load_id") == late]):
        feed.where(rows).write.parquet(f"{tmp_path}/movie_feed_{step}.parquet")
        ingest_stream(spark, str(tmp_path), "movie_feed*.parquet", TableStore(spark, store.root), f"{store.root}/_stream")
    place = lambda df: Counter(map(tuple, df.select("load_id", "file_name", "line_number").collect()))
    assert place(TableStore(spark, store.root).parts("quarantine")) == place(rejected_records(feed))


def test_csv_file_names_may_hold_spaces_and_signs(spark, tmp_path):
    names = ["movies june.csv", "50% +ü.csv", "plain.csv"]
    for i, name in enumerate(names):
        (tmp_path / name).write_text(f'id,"title"\n{i},"a\nb"\n')
    got = {(r.file_name, r.id, r.title) for r in csv_scan(spark, str(tmp_path), ["id", "title"]).collect()}
    assert got == {(name, str(i), "a\nb") for i, name in enumerate(names)}


def _number(text, whole=False):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text):
        return None
    return Decimal(text) // 1 if whole else Decimal(text)


def failures_by_hand(tables, rule):
    """The failures of one rule over collected rows."""
    values = [r[rule.column] for r in tables[rule.table]]
    if rule.table == "movies_raw" and rule.kind == "range":
        values = [_number(v, rule.column == "vote_count") for v in values]
    some = [v for v in values if v is not None]
    if rule.kind == "not_null":
        return len(values) - len(some)
    if rule.kind == "unique":
        return sum(n > 1 for n in Counter(some).values())
    if rule.kind == "relationships":
        known = {r[rule.args["field"]] for r in tables[rule.args["to"]]}
        return sum(v not in known for v in some)
    if rule.kind == "accepted_values":
        return sum(v not in rule.args["values"] for v in some)
    if rule.kind == "length":
        some = [len(v) for v in some]
    low, high = rule.args.get("lo"), rule.args.get("hi")
    if rule.args.get("dates"):
        some = [str(v) for v in some]
    return sum((low is not None and v < low) or (high is not None and v > high) for v in some)


def test_every_rule_counts_its_failures(spark, odd_dir):
    w = tasks.Warehouse(spark, odd_dir, shared=True)
    t = tasks._stored_inputs(spark, w, "t-rules")
    # every table gets some rows twice, and movies that the dimension lacks
    t = {k: v.unionByName(v.limit(3)) for k, v in t.items()}
    t["dim_movies"] = t["dim_movies"].where("crc32(movie_id) % 9 <> 0")
    t["dim_genres"], t["dim_actors"] = t["dim_genres"].where("genre_name <> 'Drama'"), t["dim_actors"].where("crc32(actor_name) % 9 <> 0")
    report = quality.quality_report(*[t[k] for k in ("raw", "movies_raw", "stg_movies", "dim_movies", "dim_actors", "dim_genres",
                                                     "fact_movie_cast", "fact_movie_genres", "fact_movie_performance")]).collect()
    rows = {k: [r.asDict() for r in v.collect()] for k, v in t.items()}
    rows["fact_movie_performance"] = [
        r | {"vote_average": r["rating"], "profit": None if r["budget"] is None else r["revenue"] - r["budget"]}
        for r in rows["fact_movie_performance"] if r["movie_valid_to"] is None]
    want = [failures_by_hand(rows, rule) for rule in quality.warehouse_rules()]
    assert [r.failures for r in report] == want and len(want) == 53 and sum(n > 0 for n in want) > 20

    orphans = {tuple(r) for r in quality.fact_orphans(*[t[k] for k in (
        "fact_movie_cast", "fact_movie_genres", "fact_movie_performance", "dim_movies", "dim_actors", "dim_genres")]).collect()}
    keys = [("fact_movie_cast", "movie_id", "dim_movies"), ("fact_movie_cast", "actor_id", "dim_actors"), ("fact_movie_genres", "movie_id", "dim_movies"),
            ("fact_movie_genres", "genre_id", "dim_genres"), ("fact_movie_performance", "movie_id", "dim_movies")]
    facts = {k: [r.asDict() for r in t[k].collect()] for k in ("fact_movie_cast", "fact_movie_genres", "fact_movie_performance")}
    assert orphans == {(fact, key, r[key]) for fact, key, dim in keys for r in facts[fact] if r[key] not in {d[key] for d in rows[dim]}}
