"""Approximate statistics over the catalogue.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the
Greenwald-Khanna sketch (``percentile_approx``); both are merged from per-mapper
partial sketches, so their shuffle is a few kilobytes per group and mapper
however large a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import split_list
from reelhouse.functions.dates import date_parts

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/QUANTILE_ACCURACY of the group.
QUANTILE_ACCURACY = 10_000


def _non_blank_tokens(col: str):
    return F.filter(split_list(col), lambda t: t != "")


def distinct_actors_per_genre(movies_raw: DataFrame) -> DataFrame:
    """Per genre: exact number of movies listing it and an estimate of its distinct actors.

    Each movie contributes its (genre, actor) combinations; the sketch per genre is
    built map-side, so a genre shared by a large share of all movies is no hot spot.
    """
    per_movie = movies_raw.select(F.col("id").alias("movie_id"), _non_blank_tokens("genres").alias("g"),
                                  _non_blank_tokens("movie_cast").alias("a"))
    genres = per_movie.select("movie_id", F.explode("g").alias("genre_name"), "a")
    movies = genres.groupBy("genre_name").agg(F.count(F.lit(1)).alias("movies"))
    actors = (genres.select("genre_name", F.explode("a").alias("actor"))
              .groupBy("genre_name").agg(F.approx_count_distinct("actor", DISTINCT_RSD).alias("actors_estimate")))
    return (movies.join(actors, "genre_name", "left")
            .select("genre_name", F.col("movies").cast("long"),
                    F.coalesce(F.col("actors_estimate"), F.lit(0)).cast("long").alias("actors_estimate")))


def frequent_actors(stg_cast: DataFrame, share: float = 0.01) -> DataFrame:
    """Actors linked to at least ``share`` of all movies, with their movie counts.

    The count per actor is a hash aggregation with map-side combine (one row per
    actor and mapper crosses the shuffle), which makes the counts exact; the cut
    keeps every actor at or above ``share`` of the movies and nobody below it.
    """
    links = stg_cast.where(F.col("person_name") != "")
    total = links.select(F.count_distinct("movie_id")).scalar()
    counts = links.groupBy(F.col("person_name").alias("actor_name")).agg(
        F.count(F.lit(1)).alias("movies_estimate"))
    return counts.where(F.col("movies_estimate") >= total * F.lit(share)).select(
        "actor_name", F.col("movies_estimate").cast("long"))


def revenue_quantiles_by_year(stg_movies: DataFrame, floor: float = 1) -> DataFrame:
    """Median and 90th percentile of revenue per release year (NULL years form one group)."""
    year, _ = date_parts("release_date")
    rows = stg_movies.where(F.col("revenue") > F.lit(floor)).select(year.alias("release_year"), "revenue")
    q = F.percentile_approx("revenue", [0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy("release_year").agg(F.count(F.lit(1)).alias("movies"), q.alias("_q"))
            .select(F.col("release_year").cast("int"), F.col("movies").cast("long"),
                    F.col("_q")[0].cast("decimal(24,6)").alias("revenue_p50"),
                    F.col("_q")[1].cast("decimal(24,6)").alias("revenue_p90")))
