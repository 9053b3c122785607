"""Leaderboards and career statistics over the current state of the warehouse.

A movie counts once, with its current measures, and is eligible when it has a
rating > 0 and more than 100 votes.  Eligible movies come either straight from
the typed movies, with the names listed in their own rows, or from stored facts
and dimensions.

Statistics are aggregated with a map-side combine, so a hot name costs one row
per mapper.  Top-k uses a distributed ``limit`` and ranks only the k survivors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.keys import name_key
from reelhouse.functions.text import explode_list, prefix_url
from reelhouse.operators.stats import entity_stats, having_min_count, rank_within_groups, rating_order, top_k
from reelhouse.plans.facts import movie_measures

MIN_RATING = 0
MIN_VOTES = 100

STAT_COLUMNS = ["years_active", "num_movies", "avg_rating", "total_votes", "first_movie_date", "last_movie_date"]


def _eligible() -> Column:
    return (F.col("rating") > MIN_RATING) & (F.col("vote_count") > MIN_VOTES)


def current_movies(stg: DataFrame, lists: tuple[str, ...] = ()) -> DataFrame:
    """One row per eligible movie from the typed movies, next to the comma lists ``lists``.

    Every typed movie has exactly one open version, so the history isn't needed.
    """
    return movie_measures(stg, keep=("title", "release_date", "poster_path", *lists)).where(_eligible())


def eligible_movies(performance: DataFrame, dim_movies: DataFrame) -> DataFrame:
    """One row per eligible movie from stored tables: current measures and the dimension's title, date and poster."""
    perf = performance.where(F.col("movie_valid_to").isNull() & _eligible()).select(
        "movie_id", "rating", "vote_count", "revenue", "budget", "popularity")
    return perf.join(dim_movies.select("movie_id", "title", "release_date", "poster_path"), "movie_id")


def movie_order() -> list:
    """Rating, then votes, both descending, then movie id as text."""
    return [F.col("rating").desc(), F.col("vote_count").desc(), F.col("movie_id").asc()]


def _with_poster(movies: DataFrame) -> DataFrame:
    return movies.where(F.col("poster_path").isNotNull()).withColumn("release_year", F.year("release_date"))


def top10_movies(movies: DataFrame, k: int = 10) -> DataFrame:
    """The k best-rated eligible movies with a poster link and their rank within the release year.

    Both ranks use the same order, so every movie that beats a top-k movie in its
    year is itself in the top k: ranking the k survivors by year gives the rank
    among all eligible movies without a window over the whole table.
    """
    order = movie_order()
    top = top_k(_with_poster(movies), order, k, "rank_overall")
    by_year = Window.partitionBy("release_year").orderBy(*order)
    return top.select(
        "movie_id", "title", "release_date", "poster_path", prefix_url("poster_path").alias("poster_url"),
        "rating", "vote_count", "revenue", "budget", "popularity", "release_year",
        F.row_number().over(by_year).cast("long").alias("rank_by_year"), "rank_overall",
    ).orderBy("rank_overall")


def movie_rank_by_year(movies: DataFrame) -> DataFrame:
    """Every eligible movie ranked within its release year (NULL years form one group).

    A release year can hold a large share of all movies, so the rank is computed
    over range partitions of (year, order) rather than one window task per year.
    """
    ranked = _with_poster(movies).select("movie_id", "release_year", "rating", "vote_count")
    return rank_within_groups(ranked, ["release_year"], movie_order(), "rank_by_year")


def listed_rows(movies: DataFrame, list_col: str, name: str) -> DataFrame:
    """(name, movie) rows of the non-blank names in a comma list of ``movies``."""
    return explode_list(movies, list_col, name, True, ["release_date", "rating", "vote_count", "revenue"])


def linked_rows(bridge: DataFrame, name: str, movies: DataFrame, open_cols: list[str]) -> DataFrame:
    """(name, movie) rows of a stored bridge's current links joined to the eligible movies."""
    links = bridge
    for c in open_cols:
        links = links.where(F.col(c).isNull())
    return links.select("movie_id", name).join(movies, "movie_id")


def career_stats(rows: DataFrame, name: str, id_name: str, with_revenue: bool = False) -> DataFrame:
    """Statistics per name with its dimension's id."""
    return entity_stats(rows, [name], with_revenue).withColumn(id_name, name_key(name))


def person_leaderboard(stats: DataFrame, name: str, id_name: str, min_movies: int, k: int = 10) -> DataFrame:
    kept = having_min_count(stats, min_movies)
    top = top_k(kept, rating_order(name), k, "rank_overall")
    return top.select(id_name, name, *STAT_COLUMNS, "rank_overall").orderBy("rank_overall")


def genre_leaderboard(stats: DataFrame, min_movies: int = 5, k: int = 10) -> DataFrame:
    """Best-rated genres with total revenue; the revenue rank is over all kept genres.

    There is one row per genre here, so ranking all kept genres by revenue is a
    window over a small table.
    """
    kept = having_min_count(stats, min_movies)
    by_revenue = Window.orderBy(F.col("total_revenue").desc(), F.col("genre_name").asc())
    ranked = kept.withColumn("rank_by_revenue", F.row_number().over(by_revenue).cast("long"))
    top = top_k(ranked, rating_order("genre_name"), k, "rank_by_rating")
    return top.select("genre_id", "genre_name", *STAT_COLUMNS[:4], "total_revenue", *STAT_COLUMNS[4:],
                      "rank_by_rating", "rank_by_revenue").orderBy("rank_by_rating")
