"""The rule report, single checks on bad data, the CSV scan, and plan shapes."""

from pyspark.sql import functions as F

from reelhouse import tasks
from reelhouse.plans import quality, staging
from reelhouse.sources.csv_feed import csv_scan
from reelhouse.sources.feed import CELLS, accepted_records, latest_per_id, row_id
from reelhouse.sources.store import new_store
from reelhouse.tasks import Warehouse


def test_report_has_all_rules(spark, sf_small):
    report = tasks.quality_report(spark, sf_small).collect()
    assert len(report) == 53
    assert {r.table_name for r in report} >= {"raw", "movies_raw", "stg_movies", "dim_movies", "fact_movie_cast",
                                              "fact_movie_genres", "fact_movie_performance"}


def test_history_check_fires(spark):
    rows = [("1", "a", "2024-01-01 00:00:00", None), ("1", "a ", "2024-02-01 00:00:00", None),
            ("2", "b", "2024-03-01 00:00:00", "2024-02-01 00:00:00"),
            ("3", "c", "2024-01-01 00:00:00", "2024-02-01 00:00:00"),
            ("3", "c", "2024-01-01 00:00:00", "2024-02-01 00:00:00")]
    v = spark.createDataFrame(rows, "movie_id string, title string, valid_from string, valid_to string")
    v = v.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ["valid_from", "valid_to"]})
    got = {(r.movie_id, r.problem) for r in quality.history_problems(v).collect()}
    assert got == {("1", "open_versions"), ("1", "overlap"), ("2", "empty_interval"), ("3", "repeated_row")}


def test_validation_reasons_fire(spark):
    cells = ["id", "title", "vote_average", "vote_count", "release_date", "revenue", "runtime", "budget",
             "popularity", "imdb_rating", "imdb_votes"]
    base = dict(title="t", vote_average="1", vote_count="2", release_date="2020-01-01", revenue="", runtime="90",
                budget="0", popularity="1.5", imdb_rating="", imdb_votes="")
    recs = [("L1", "f", 2, dict(base, id="1")), ("L1", "f", 3, dict(base, id="2", title=None)),
            ("L1", "f", 4, dict(base, id="3", budget="1,234")), ("L1", "f", 5, dict(base, id="4", release_date="2021-02-30")),
            ("L1", "f", 6, dict(base, id="5")), ("L1", "f", 7, dict(base, id="5"))]
    data = [(l, f, n, *[r[c] for c in cells]) for l, f, n, r in recs]
    schema = "load_id string, file_name string, line_number bigint, " + ", ".join(f"{c} string" for c in cells)
    got = {(r.id, r.reason) for r in quality.validation_reasons(spark.createDataFrame(data, schema)).collect()}
    assert got == {("2", "missing_required"), ("3", "bad_number"), ("4", "bad_date"), ("5", "repeated_id")}


def test_csv_scan_blank_short_and_quoted(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    (folder / "movies_1.csv").write_bytes(
        b'id,title,overview\n1,,""\n2,"x ""q"", y","line1\r\nline2"\n3,z\n')
    got = {r.id: (r.title, r.overview) for r in csv_scan(spark, str(folder), ["id", "title", "overview"]).collect()}
    assert got == {"1": ("", ""), "2": ('x "q", y', "line1\nline2"), "3": ("z", None)}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, sf_small):
    for name in ["top10_actors", "fact_movie_cast", "stg_movies", "history_invariant_check", "top10_movies"]:
        plan = _plan(getattr(tasks, name)(spark, sf_small))
        for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
            assert bad not in plan, f"{name} uses {bad}"


def test_feed_scan_prunes_columns(spark, sf_small):
    plan = _plan(tasks.feed_repeated_ids_check(spark, sf_small))
    assert "ReadSchema: struct<load_id:string,file_name:string,line_number:bigint,id:string>" in plan


def test_wide_cells_are_shuffled_once(spark, sf_small):
    plan = _plan(tasks.stg_movies(spark, sf_small))
    # The formatted tree names an operator's columns on its own line; an exchange carries those of the line below it.
    lines = plan.splitlines()
    carried = [below for line, below in zip(lines, lines[1:]) if "Exchange hashpartitioning" in line and "overview" in below]
    assert len(carried) == 1, plan


def test_leaderboards_read_only_their_columns(spark, sf_small):
    plan = _plan(tasks.top10_actors(spark, sf_small))
    assert "overview" not in plan and "feed_loads" not in plan
    assert plan.count("FileScan") == 2


def test_repeated_ids_and_copies(spark):
    # Made-up feed: id 1 repeated in the second drop, id 2 delivered twice as a copy, id 3 without a title in the end.
    cells = {c: "" for c in CELLS} | {"release_date": "2020-01-01"}
    rows = [("L1", "a", 1, "1", "one"), ("L2", "b", 1, "1", "uno"), ("L2", "b", 2, "1", "un"),
            ("L1", "a", 2, "2", "two"), ("L2", "b", 3, "2", "zwei"), ("L2", "b", 3, "2", "zwei"),
            ("L1", "a", 3, "3", "three"), ("L2", "b", 4, "3", None)]
    names = [c for c in CELLS if c != "title"]
    schema = ", ".join(["load_id string", "file_name string", "line_number long", "id string", "title string", *[f"`{c}` string" for c in names]])
    feed = spark.createDataFrame([(*r, *[cells[c] for c in names]) for r in rows], schema)
    got = {(r.id, r.title, r._load_id) for r in staging.movies_raw(feed).collect()}
    assert got == {("1", "one", "L1"), ("2", "zwei", "L2"), ("3", "three", "L1")}
    same = staging.movies_raw_from_accepted(accepted_records(feed))
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, staging.movies_raw(feed).collect()))


def test_facts_of_a_stored_warehouse_leave_wide_cells_alone(spark, sf_small):
    plain, stored = Warehouse(spark, sf_small, shared=True), Warehouse(spark, sf_small, shared=True, stored=True)
    for build in (lambda w: w.performance, lambda w: w.fact_cast, lambda w: w.fact_bridge("countries")):
        rows = build(stored)
        assert "overview" not in rows._jdf.queryExecution().executedPlan().toString()
        assert rows.exceptAll(build(plain)).isEmpty() and build(plain).exceptAll(rows).isEmpty()


def test_rules_and_facts_read_the_same_stored_movies(spark, sf_small):
    w = Warehouse(spark, sf_small, shared=True, stored=True)
    assert tasks._stored_inputs(spark, w, "rules")["movies_raw"].inputFiles() == w.movies_raw.inputFiles()


def test_orphans_are_looked_up_in_tables_stored_once(spark, sf_small, monkeypatch):
    build, used = tasks._stored_inputs, []
    monkeypatch.setattr(tasks, "_stored_inputs", lambda session, w, name: used.append(w) or build(session, w, name))
    tasks.fact_orphan_check(spark, sf_small)
    assert used[0].stored


def test_typed_movies_are_stored_once(spark, sf_small):
    w = Warehouse(spark, sf_small, shared=True, stored=True)
    stored = tasks._stored_inputs(spark, w, "typed")
    assert stored["stg_movies"].inputFiles() == w.stg_movies.inputFiles()
    assert not any("/movies_raw/" in f for f in w.fact_genres.inputFiles())


def test_current_movies_beside_the_raw_table(spark):
    # Made-up records: id 2 lost its title in the last drop, id 3 never had one, id 4 has an empty one, one id is missing.
    rows = [("L1", "1", "one"), ("L2", "1", "uno"), ("L1", "2", "two"), ("L2", "2", None), ("L1", "3", None), ("L2", "4", ""), ("L2", None, "none")]
    cells = [c for c in CELLS if c != "title"]
    schema = ", ".join(["load_id string", "id string", "title string", *[f"`{c}` string" for c in cells]])
    accepted = spark.createDataFrame([(*r, *["2020-01-01" if c == "release_date" else None for c in cells]) for r in rows], schema)
    want = sorted(map(tuple, staging.movies_raw_from_accepted(accepted).collect()))
    got = staging.movies_raw_beside_raw(new_store(spark, "t-beside"), latest_per_id(accepted), accepted)
    assert sorted(map(tuple, got.collect())) == want and {r[0]: r[1] for r in want} == {"1": "uno", "2": "two", "4": ""}


def test_orphans_come_from_one_pass_over_each_fact(spark, tmp_path):
    # Made-up keys, some of them missing, repeated or in no dimension.
    rows = {"cast": ("movie_id string, actor_id string", [("1", "a"), ("1", "a"), ("2", None), ("9", "z"), (None, "a")]),
            "genres": ("movie_id string, genre_id string", [("9", "g"), ("1", "a"), ("2", "g")]), "performance": ("movie_id string", [("9",), ("8",), (None,)]),
            "movies": ("movie_id string", [("1",), ("2",), ("2",), (None,)]), "actors": ("actor_id string", [("a",)]), "genre_names": ("genre_id string", [("g",)])}
    for name, (schema, values) in rows.items():
        spark.createDataFrame(values, schema).write.parquet(f"{tmp_path}/{name}")
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables too large to broadcast
    orphans = quality.fact_orphans(*[spark.read.parquet(f"{tmp_path}/{name}") for name in rows])
    assert sorted(map(tuple, orphans.collect())) == [
        ("fact_movie_cast", "actor_id", "z"), ("fact_movie_cast", "movie_id", "9"), ("fact_movie_genres", "genre_id", "a"),
        ("fact_movie_genres", "movie_id", "9"), ("fact_movie_performance", "movie_id", "8"), ("fact_movie_performance", "movie_id", "9")]
    assert orphans._jdf.queryExecution().optimizedPlan().collectLeaves().size() == len(rows)


def test_latest_records_move_only_the_cells_in_use(spark, sf_small):
    lists = Warehouse(spark, sf_small, shared=True).stg_movies.select("id", "genres")
    assert "overview" not in _plan(lists)


def test_latest_record_of_every_id(spark):
    # Made-up records, delivered out of order: id 2 lacks its last title, and two records have no id.
    rows = [("L2", "1", "uno"), ("L1", "1", "one"), ("L1", "2", "two"), ("L3", "2", None), ("L1", None, "a"), ("L2", None, "b")]
    cells = [c for c in CELLS if c != "title"]
    schema = ", ".join(["load_id string", "id string", "title string", *[f"`{c}` string" for c in cells]])
    accepted = spark.createDataFrame([(*r, *[None] * len(cells)) for r in rows], schema)
    pick = lambda df: {(r.id, r.title, r._load_id, r._row_id) for r in df.collect()}
    first = {r.id: r.key for r in accepted.where("load_id = 'L1'").select("id", row_id("load_id").alias("key")).collect()}
    assert pick(latest_per_id(accepted)) == {("1", "uno", "L2", first["1"]), ("2", None, "L3", first["2"]), (None, "b", "L2", first[None])}
    titled = latest_per_id(accepted, F.col("title").isNotNull() & F.col("id").isNotNull())
    assert pick(titled) == {("1", "uno", "L2", first["1"]), ("2", "two", "L1", first["2"])}


def test_bridges_read_current_movies_once(spark, sf_small):
    for build in (lambda w: w.fact_genres, lambda w: w.fact_bridge("companies")):
        rows = build(Warehouse(spark, sf_small, shared=True))
        rows.collect()
        # What ran in the end: the accepted records for current movies, for names and for versions.
        ran = _plan(rows).split("== Initial Plan ==")[0]
        assert sum("FileScan" in line and "production_companies" in line or "FileScan" in line and "genres" in line for line in ran.splitlines()) == 2, ran
