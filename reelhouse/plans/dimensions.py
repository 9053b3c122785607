"""Dimension tables: movies and the six name dimensions.

A name dimension has one row per distinct non-blank name, its hash id and the
latest load that mentioned it.  Names are exact text: case, inner spacing and
Unicode form all make different names.  The per-name aggregation is a hash
aggregate with map-side combine, so a name listed for a large share of all
movies costs one row per mapper in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.keys import name_key

DIM_MOVIES_COLUMNS = [
    "movie_sk", "movie_id", "title", "movie_status", "release_date", "runtime", "imdb_id",
    "original_language", "original_title", "overview", "tagline", "production_companies",
    "production_countries", "spoken_languages", "poster_path", "_load_id",
]


def dim_movies(stg: DataFrame) -> DataFrame:
    """One row per staged movie with ``movie_sk`` = MD5 hex of the id."""
    return stg.select(name_key("id").alias("movie_sk"), F.col("id").alias("movie_id"),
                      *[c for c in DIM_MOVIES_COLUMNS[2:]])


def name_dimension(links: DataFrame, link_name: str, name: str, id_name: str,
                   count_movies: bool) -> DataFrame:
    """One row per distinct non-blank name: hash id, latest load id and optionally movie count.

    Link tables hold each (movie, name) once, so the row count per name is its
    number of distinct movies.
    """
    aggs = [F.max("_load_id").alias("_load_id")]
    if count_movies:
        aggs.insert(0, F.count(F.lit(1)).alias("num_movies"))
    grouped = (links.where(F.col(link_name) != "")
               .groupBy(F.col(link_name).alias(name)).agg(*aggs)
               .withColumn(id_name, name_key(name)))
    return grouped


def dim_actors(stg_cast: DataFrame) -> DataFrame:
    return name_dimension(stg_cast, "person_name", "actor_name", "actor_id", True).select(
        "actor_name", "actor_id", "num_movies", "_load_id")


def dim_directors(stg_directors: DataFrame) -> DataFrame:
    return name_dimension(stg_directors, "person_name", "director_name", "director_id", True).select(
        "director_name", "director_id", "num_movies", "_load_id")


def dim_genres(stg_genres: DataFrame) -> DataFrame:
    """From the distinct genre list (already one row per name)."""
    return stg_genres.where(F.col("genre_name") != "").select(
        name_key("genre_name").alias("genre_id"), "genre_name", "_load_id")


def dim_companies(stg_companies: DataFrame) -> DataFrame:
    return name_dimension(stg_companies, "company_name", "company_name", "company_id", False).select(
        "company_id", "company_name", "_load_id")


def dim_countries(stg_countries: DataFrame) -> DataFrame:
    return name_dimension(stg_countries, "country_name", "country_name", "country_id", False).select(
        "country_id", "country_name", "_load_id")


def dim_languages(stg_languages: DataFrame) -> DataFrame:
    return name_dimension(stg_languages, "language_name", "language_name", "language_id", False).select(
        "language_id", "language_name", "_load_id")


def view_dim_names(links: DataFrame, link_name: str, name: str, id_name: str) -> DataFrame:
    """A serving view of a person dimension recomputed from its links, sorted by name.

    The sort is a distributed range sort; names compare by their UTF-8 bytes.
    """
    return name_dimension(links, link_name, name, id_name, True).select(
        name, id_name, "num_movies", "_load_id").orderBy(name)
