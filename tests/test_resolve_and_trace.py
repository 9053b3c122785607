"""Duplicates, spellings, influence and changes; all movies and names here are made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from reelhouse import tasks
from reelhouse.plans.changes import changed_values, log_changes, movie_states
from reelhouse.plans.network import actor_influence
from reelhouse.plans.resolve import duplicate_movies, name_variants
from reelhouse.sources.feed import read_feed, read_loads
from reelhouse.sources.store import TableStore, new_store

LISTS = ["movie_cast", "director", "genres", "production_companies", "production_countries", "spoken_languages"]


def test_a_long_chain_of_ids_has_one_master(spark):
    # id n and id " n " are equal apart from spaces; " n " shares its imdb id with n + 1
    n = 400
    rows = [(str(i), f"tt{i}") for i in range(1000, 1000 + n)] + [(f" {i} ", f"tt{i + 1} ") for i in range(1000, 1000 + n)]
    rows += [("7", None), ("8", "  "), ("9", ""), ("5", "TT1000"), ("50", "tt9"), ("6", "tt9")]
    got = {r.movie_id: (r.master_id, r.ids) for r in duplicate_movies(
        spark.createDataFrame(rows, "id string, imdb_id string"), new_store(spark, "t-chain")).collect()}
    assert got == {i: ("1000", 2 * n) for i, _ in rows[:2 * n]} | {"50": ("6", 2), "6": ("6", 2)}


def test_spellings_meet_by_case_spaces_and_composed_accents_only(spark):
    names = ["Zoë", "Zoë", "zoë", "Zoe", "Ann  Lee", "Ann Lee", "Ann Lee ", "Ann Lee"]
    rows = [(str(i), *[f"{name}, Drama" if c in ("movie_cast", "genres") else None for c in LISTS]) for i, name in enumerate(names)]
    rows.append(("x", "Ann Lee, Ann Lee", None, "", None, None, None))
    movies = spark.createDataFrame(rows, "id string, " + ", ".join(f"{c} string" for c in LISTS))
    got = {(r.kind, r.name): (r.movies, r.preferred_name) for r in name_variants(movies, new_store(spark, "t-names")).collect()}
    accents = {n: (1, "Zoë") for n in names[:3]}
    assert got == {("actor", n): v for n, v in (accents | {"Ann  Lee": (1, "Ann Lee"), "Ann Lee": (3, "Ann Lee")}).items()} | {
        ("genre", n): v for n, v in (accents | {"Ann  Lee": (1, "Ann Lee"), "Ann Lee": (2, "Ann Lee")}).items()}


def exact_influence(links: list[tuple[str, str]]) -> dict[str, float]:
    """The solution of the linear equations over all pairs of actors."""
    movies, actors = {m for m, _ in links}, sorted({a for _, a in links if a})
    shown = np.array([[(m, a) in set(links) for a in actors] for m in sorted(movies)], float)
    weight = shown.T @ shown
    np.fill_diagonal(weight, 0)
    kept = weight.sum(0) > 0
    weight, actors = weight[kept][:, kept], [a for a, k in zip(actors, kept) if k]
    n = len(actors)
    return dict(zip(actors, np.linalg.solve(np.eye(n) - 0.85 * weight / weight.sum(0), np.full(n, 0.15 / n))))


def test_steps_of_influence_move_numbers_instead_of_names(spark):
    store = new_store(spark, "t-links")
    cast = [("1", "Ann"), ("1", "Bo"), ("2", "Bo"), ("2", "Cy"), ("2", "Ann")]
    actor_influence(spark.createDataFrame(cast, "movie_id string, person_name string"), store)
    assert dict(spark.read.parquet(f"{store.root}/links").drop("a").dtypes) == {"movie_id": "string", "actor": "bigint", "common": "boolean"}
    pairs = {tuple(r) for r in spark.read.parquet(f"{store.root}/co_actors").select("actor_name", "co_actor", "movies").collect()}
    assert pairs == {("Ann", "Bo", 2), ("Bo", "Ann", 2), ("Ann", "Cy", 1), ("Cy", "Ann", 1), ("Bo", "Cy", 1), ("Cy", "Bo", 1)}


def test_influence_solves_its_equations(spark):
    draw = np.random.default_rng(1)
    links = {(f"m{m}", f"a{int(a)}") for m in range(60) for a in draw.zipf(1.4, 5) % 40} | {(f"m{m}", "everywhere") for m in range(30)}
    links |= {("alone", "nobody else"), ("m1", ""), *[("c", x) for x in ("p", "q")], *[("d", x) for x in ("q", "r")]}
    store = new_store(spark, "t-network")
    got = {r.actor_name: r for r in actor_influence(spark.createDataFrame(sorted(links), "movie_id string, person_name string"), store).collect()}
    want = exact_influence(sorted(links))
    assert got.keys() == want.keys() and all(abs(got[a].influence / x - 1) < 0.01 for a, x in want.items())
    assert got["p"].co_actors == 1 and got["q"].co_actors == 2 and abs(sum(r.influence for r in got.values()) - 1) < 0.01


def test_influence_without_co_actors_is_empty(spark):
    cast = spark.createDataFrame([("m", "a")], "movie_id string, person_name string")
    assert actor_influence(cast, new_store(spark, "t-alone")).collect() == []


def test_influence_of_the_catalogue(spark, sf_small):
    got = {r.actor_name: r.influence for r in tasks.actor_network_influence(spark, sf_small).collect()}
    want = exact_influence([tuple(r) for r in tasks.stg_cast(spark, sf_small).select("movie_id", "person_name").collect()])
    assert got.keys() == want.keys() and all(abs(got[a] / x - 1) < 0.01 for a, x in want.items())


def test_a_changes_old_value_is_the_one_before_it(spark, sf_small):
    log = sorted(map(tuple, tasks.movie_change_log(spark, sf_small).collect()))
    last = {}
    for load_id, movie, column, old, new in log:
        if column == "id":
            last = {k: v for k, v in last.items() if k[0] != movie}
        elif (movie, column) in last:
            assert old == last[movie, column]
        last[movie, column] = new
    assert len({(a, b, c) for a, b, c, *_ in log}) == len(log) > 0


def test_a_second_run_adds_only_new_drops(spark, sf_small):
    feed, loads, store = read_feed(spark, sf_small), read_loads(spark, sf_small), new_store(spark, "t-log")
    first = loads.agg(F.min("load_id")).first()[0]
    before = log_changes(store, feed, loads.where(F.col("load_id") == first)).count()
    again = log_changes(TableStore(spark, store.root), feed, loads.orderBy("load_id").limit(2))
    assert again.where(F.col("load_id") == first).count() == before < again.count()


def test_a_resent_record_without_changes_gives_no_row(spark, sf_small):
    feed, loads = read_feed(spark, sf_small), read_loads(spark, sf_small)
    states = movie_states(feed, loads.orderBy("load_id").first().load_id)
    assert changed_values(states, states, "next").count() == 0


def test_every_choice_of_subtotals_adds_up_to_all_revenue(spark, sf_small):
    cube = tasks.box_office_cube(spark, sf_small)
    sums = cube.groupBy("all_years", "all_genres", "all_countries").agg(F.sum("revenue").alias("revenue"), F.sum("movies").alias("movies")).collect()
    total = tasks.movie_profit_roi(spark, sf_small).agg(F.sum("revenue").cast("double"), F.count(F.lit(1))).first()
    assert len(sums) == 8 and all(abs(r.revenue / total[0] - 1) < 1e-9 for r in sums)
    assert {r.movies for r in sums if r.all_genres and r.all_countries} == {total[1]}
