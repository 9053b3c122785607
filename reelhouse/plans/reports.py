"""Reports that compare groups of movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.dates import movie_season
from reelhouse.functions.text import split_list


def season_report(performance: DataFrame) -> DataFrame:
    """Movies, revenue, profit and rating for each release year and season, with the season's share of the year's revenue.

    Reads the performance rows of open movie versions with a release date.  Profit
    covers movies with a known budget, the rating those with one above 0.
    """
    rows = performance.where("movie_valid_to is null and release_date is not null").select(
        "release_year", movie_season("release_date").alias("movie_season"), "revenue", "budget", "rating")
    rated = F.when(F.col("rating") > 0, F.col("rating"))
    seasons = rows.groupBy("release_year", "movie_season").agg(
        F.count(F.lit(1)).alias("movies"), F.sum("revenue").cast("decimal(34,6)").alias("total_revenue"),
        F.sum(F.col("revenue") - F.col("budget")).cast("decimal(35,6)").alias("total_profit"),
        (F.sum(rated).cast("double") / F.count(rated)).alias("avg_rating"))
    year = F.sum("total_revenue").over(Window.partitionBy("release_year"))
    return seasons.withColumn("revenue_share", F.col("total_revenue").cast("double") / year.cast("double"))


def box_office_cube(performance: DataFrame, stg_movies: DataFrame) -> DataFrame:
    """Movies and revenue by release year, genre and country, with subtotals over any of them.

    A movie's revenue is shared equally among its pairs of a genre and a country, so
    every choice of subtotals adds up to the same sum.  How many pairs of one movie
    fall into a row is known from the subtotals the row takes, so movies are counted once
    without gathering their ids.
    """
    names = lambda c: F.filter(split_list(c), lambda t: t != "")
    one = lambda c: F.when(F.size(c) == 0, F.array(F.lit(None).cast("string"))).otherwise(F.col(c))
    lists = stg_movies.select(F.col("id").alias("movie_id"), names("genres").alias("genres"), names("production_countries").alias("countries"))
    rows = (performance.where("movie_valid_to is null").select("movie_id", "release_year", "revenue").join(lists, "movie_id")
            .withColumns({"genres": one("genres"), "countries": one("countries")})
            .withColumns({"g": 1.0 / F.size("genres"), "c": 1.0 / F.size("countries")})
            .withColumn("genre_name", F.explode("genres")).withColumn("country_name", F.explode("countries")))
    years, genres, countries = (F.grouping(c) == 1 for c in ("release_year", "genre_name", "country_name"))
    movies = (F.when(genres & countries, F.sum(F.col("g") * F.col("c"))).when(genres, F.sum("g"))
              .when(countries, F.sum("c")).otherwise(F.count(F.lit(1))))
    return rows.cube("release_year", "genre_name", "country_name").agg(
        years.alias("all_years"), genres.alias("all_genres"), countries.alias("all_countries"), F.round(movies).cast("long").alias("movies"),
        F.sum(F.col("revenue").cast("double") * F.col("g") * F.col("c")).alias("revenue"))
