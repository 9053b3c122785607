"""Fact tables: movie measures and movie-to-name bridges.

Every fact joins to versions of the movie history, and bridges also to
versions of a name history.  Keys are surrogate keys over the business keys and
version start times.  Links are joined to names first, while they are narrow, and
in a way that keeps the links of a very common name spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.keys import name_key, surrogate_key, ts_text
from reelhouse.functions.text import split_list
from reelhouse.functions.typing import MONEY, zero_if_null
from reelhouse.operators.joins import join_common
from reelhouse.operators.scd2 import scd2_versions
from reelhouse.plans.history import NAME_DIMENSIONS

# Movies need revenue strictly above this to have a performance row.
REVENUE_FLOOR = 1


def movie_versions(history: DataFrame, current_only: bool) -> DataFrame:
    """Movie versions under fact column names, with ``movie_version_sk``."""
    return scd2_versions(history, ["movie_id"], current_only, "movie_version_sk").select(
        "movie_id", F.col("title").alias("movie_title"), "release_date", "movie_version_sk",
        F.col("valid_from").alias("movie_valid_from"), F.col("valid_to").alias("movie_valid_to"))


def name_versions(history: DataFrame, kind: str, current_only: bool) -> DataFrame:
    """Versions of a name history under fact column names (``<e>_version_sk``, ``<e>_id`` ...)."""
    _, name, id_name, _ = NAME_DIMENSIONS[kind]
    e = name.removesuffix("_name")
    return scd2_versions(history, [name], current_only, f"{e}_version_sk").select(
        name, f"{e}_version_sk", name_key(name).alias(id_name),
        F.col("valid_from").alias(f"{e}_valid_from"), F.col("valid_to").alias(f"{e}_valid_to"))


def movie_measures(stg: DataFrame, revenue_floor: float = REVENUE_FLOOR, keep: tuple[str, ...] = ()) -> DataFrame:
    """Current money and rating measures of movies with revenue above the floor, next to the ``keep`` columns.

    rating and vote_count are the IMDb figures; rating, vote_count and popularity default to 0.
    """
    return stg.where(F.col("revenue") > F.lit(revenue_floor)).select(
        F.col("id").alias("movie_id"), "revenue", "budget",
        zero_if_null("imdb_rating").cast(MONEY).alias("rating"),
        zero_if_null("imdb_votes").cast("int").alias("vote_count"),
        zero_if_null("popularity").cast(MONEY).alias("popularity"), "_load_id", *keep)


def fact_movie_performance(stg: DataFrame, history: DataFrame, revenue_floor: float = REVENUE_FLOOR) -> DataFrame:
    """The measures of :func:`movie_measures` for every movie version.

    release_year and release_quarter follow the version's date.
    """
    j = movie_measures(stg, revenue_floor).join(movie_versions(history, current_only=False), "movie_id")
    return j.select(
        F.col("movie_version_sk").alias("movie_performance_sk"), "movie_id", "movie_title", "release_date",
        "movie_version_sk", "movie_valid_from", "movie_valid_to",
        F.year("release_date").alias("release_year"), F.quarter("release_date").alias("release_quarter"),
        "revenue", "budget", "rating", "vote_count", "popularity", "_load_id")


def fact_movie_cast(stg_cast: DataFrame, actor_history: DataFrame, history: DataFrame) -> DataFrame:
    """Every non-blank cast link, times every actor version and every movie version."""
    links = stg_cast.where(F.col("person_name") != "").select("movie_id", F.col("person_name").alias("actor_name"),
                                                             "role_type")
    j = (join_common(links, name_versions(actor_history, "actors", current_only=False), "actor_name")
         .join(movie_versions(history, current_only=False), "movie_id"))
    return j.select(
        surrogate_key("movie_id", "actor_name", ts_text("actor_valid_from"), ts_text("movie_valid_from"))
        .alias("movie_cast_sk"),
        "movie_id", "movie_title", "release_date", "movie_version_sk", "movie_valid_from", "movie_valid_to",
        "actor_version_sk", "actor_id", "actor_name", "actor_valid_from", "actor_valid_to", "role_type")


def fact_movie_directors(stg_directors: DataFrame, director_history: DataFrame, history: DataFrame) -> DataFrame:
    """Director links over the open movie and director versions."""
    links = stg_directors.select("movie_id", F.col("person_name").alias("director_name"))
    j = (join_common(links, name_versions(director_history, "directors", current_only=True), "director_name")
         .join(movie_versions(history, current_only=True), "movie_id"))
    return j.select(
        surrogate_key("movie_id", "director_name", ts_text("director_valid_from")).alias("movie_director_sk"),
        "movie_id", "movie_title", "release_date", "director_version_sk", "director_id", "director_name",
        "director_valid_from", "director_valid_to")


def _movie_tokens(stg: DataFrame, list_col: str, name: str) -> DataFrame:
    """(movie_id, name, list size) from a list column of the typed movies; blanks dropped after counting.

    Movies without an id, which have no version to join, are left out at once.  All uses of
    the rows then ask for the same movies, so these are read and shuffled only once.
    """
    src = stg.where(F.col("id").isNotNull() & F.col(list_col).isNotNull() & (F.col(list_col) != "")).select(
        F.col("id").alias("movie_id"), split_list(list_col).alias("_tokens"))
    return src.select("movie_id", F.size("_tokens").cast("long").alias("_list_size"),
                      F.explode(F.filter("_tokens", lambda t: t != "")).alias(name))


def fact_movie_genres(stg: DataFrame, genre_history: DataFrame, history: DataFrame) -> DataFrame:
    """Genre links over open versions, with the movie's genre count (a blank token counts)."""
    tokens = _movie_tokens(stg, "genres", "genre_name")
    j = (join_common(tokens, name_versions(genre_history, "genres", current_only=True), "genre_name")
         .join(movie_versions(history, current_only=True), "movie_id"))
    return j.select(
        surrogate_key("movie_id", "genre_name", ts_text("genre_valid_from")).alias("movie_genre_sk"),
        "movie_id", "movie_title", "release_date", "genre_version_sk", "genre_id", "genre_name",
        "genre_valid_from", "genre_valid_to", F.col("_list_size").alias("num_genres"))


# bridge kind -> list column of the typed movies
BRIDGE_LISTS = {"companies": "production_companies", "countries": "production_countries",
                "languages": "spoken_languages"}


def fact_movie_bridge(stg: DataFrame, name_history: DataFrame, history: DataFrame, kind: str) -> DataFrame:
    """Company, country or language links over open versions, with movie and name version keys."""
    _, name, id_name, _ = NAME_DIMENSIONS[kind]
    e = name.removesuffix("_name")
    tokens = _movie_tokens(stg, BRIDGE_LISTS[kind], name).drop("_list_size")
    j = (join_common(tokens, name_versions(name_history, kind, current_only=True), name)
         .join(movie_versions(history, current_only=True), "movie_id"))
    return j.select(
        surrogate_key("movie_id", name, ts_text("movie_valid_from"), ts_text(f"{e}_valid_from"))
        .alias(f"movie_{e}_sk"),
        "movie_id", "movie_title", "release_date", "movie_version_sk", "movie_valid_from", "movie_valid_to",
        f"{e}_version_sk", id_name, name, f"{e}_valid_from", f"{e}_valid_to")


def profit_roi(performance: DataFrame) -> DataFrame:
    """Profit and return on investment from the open-version performance rows.

    profit = revenue - budget (NULL without a budget); roi = profit / budget,
    NULL when the budget is NULL or 0.
    """
    cur = performance.where(F.col("movie_valid_to").isNull())
    profit = (F.col("revenue") - F.col("budget")).cast("decimal(25,6)")
    return cur.select(
        "movie_id", "revenue", "budget", profit.alias("profit"),
        F.when(F.col("budget") != 0, (profit / F.col("budget")).cast("double")).alias("roi"))
