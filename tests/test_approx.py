"""Approximate statistics against exact brute-force answers."""

import math

import pandas as pd

from reelhouse import tasks


def test_distinct_actors_per_genre_within_bounds(spark, sf_mid):
    est = tasks.approx_distinct_actors_per_genre(spark, sf_mid).toPandas().set_index("genre_name")
    mr = tasks.movies_raw(spark, sf_mid).select("id", "genres", "movie_cast").toPandas()
    exact_actors, exact_movies = {}, {}
    for _, r in mr.iterrows():
        if not r.genres:
            continue
        genres = {g.strip(" ") for g in r.genres.split(",")} - {""}
        cast = {a.strip(" ") for a in (r.movie_cast or "").split(",")} - {""}
        for g in genres:
            exact_movies[g] = exact_movies.get(g, 0) + 1
            exact_actors.setdefault(g, set()).update(cast)
    assert set(est.index) == set(exact_movies)
    errors = []
    for g, n in exact_movies.items():
        assert est.loc[g, "movies"] == n
        truth = len(exact_actors[g])
        errors.append(abs(est.loc[g, "actors_estimate"] - truth) / max(truth, 1))
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_frequent_actors_bounds(spark, sf_mid):
    links = tasks.stg_cast(spark, sf_mid).where("person_name != ''").toPandas()
    n = links.movie_id.nunique()
    exact = links.groupby("person_name").movie_id.nunique()
    got = tasks.approx_frequent_actors(spark, sf_mid).toPandas().set_index("actor_name")
    for name, count in exact.items():
        if count >= 0.01 * n:
            assert name in got.index
    for name, row in got.iterrows():
        assert exact[name] >= 0.005 * n
        assert abs(row.movies_estimate - exact[name]) <= 0.001 * n
    assert "Tobin Quarrelby" in got.index


def test_revenue_quantiles_rank_bounds(spark, sf_mid):
    stg = tasks.stg_movies(spark, sf_mid).where("revenue > 1").select("release_date", "revenue").toPandas()
    stg["year"] = pd.to_datetime(stg.release_date).dt.year
    got = tasks.approx_revenue_quantiles_by_year(spark, sf_mid).toPandas()
    for _, row in got.iterrows():
        group = stg[stg.year.isna()] if pd.isna(row.release_year) else stg[stg.year == row.release_year]
        values = sorted(float(v) for v in group.revenue)
        n = len(values)
        assert row.movies == n
        tol = max(1, math.ceil(0.01 * n))
        for q, col in [(0.5, "revenue_p50"), (0.9, "revenue_p90")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == float(row[col])]
            assert ranks and min(abs(r - target) for r in ranks) <= tol
