"""Quality rules of the warehouse and the single-purpose checks built on them.

The 53 declared rules cover the raw table, ``movies_raw``, ``stg_movies``,
``dim_movies`` and three facts.  Rules on text columns of the raw layers parse
the text first (a blank or junk cell passes, as it is not a number).  The
performance rules look at current rows only, since older versions repeat a
movie by design, and read ``vote_average`` as the fact's ``rating``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.typing import blank_to_decimal, blank_to_floor_int, plain_number_ok
from reelhouse.operators.checks import Rule, check_relationships, count_failures, outside_range
from reelhouse.sources.feed import feed_records

ACCEPTED_STATUS = ["Released", "Post Production", "In Production"]
DATE_LO, DATE_HI = "1900-01-01", "2030-12-31"
NUMBER_CELLS = ["vote_average", "vote_count", "revenue", "runtime", "budget", "popularity", "imdb_rating",
                "imdb_votes"]


def warehouse_rules() -> list[Rule]:
    """The 53 declared rules, in declaration order."""
    dates = {"lo": DATE_LO, "hi": DATE_HI, "dates": True}
    rules = [Rule("raw", "id", "unique")]
    rules += [Rule("raw", c, "not_null") for c in ["id", "title", "release_date"]]
    rules += [Rule("movies_raw", "id", "unique")]
    rules += [Rule("movies_raw", c, "not_null") for c in ["id", "title", "release_date"]]
    rules += [Rule("movies_raw", c, "range", {"lo": 0}) for c in ["revenue", "budget", "vote_count"]]
    rules += [Rule("movies_raw", "vote_average", "range", {"lo": 0, "hi": 10})]
    rules += [Rule("stg_movies", "id", "unique")]
    rules += [Rule("stg_movies", c, "not_null") for c in ["id", "title", "release_date"]]
    rules += [Rule("stg_movies", c, "range", {"lo": 0}) for c in ["revenue", "budget"]]
    rules += [Rule("stg_movies", "vote_average", "range", {"lo": 0, "hi": 10}),
              Rule("stg_movies", "release_date", "range", dates)]
    rules += [Rule("dim_movies", "movie_id", "unique")]
    rules += [Rule("dim_movies", c, "not_null") for c in ["movie_id", "title", "release_date", "original_language"]]
    rules += [Rule("dim_movies", "movie_status", "accepted_values", {"values": ACCEPTED_STATUS}),
              Rule("dim_movies", "release_date", "range", dates),
              Rule("dim_movies", "runtime", "range", {"lo": 0, "hi": 1000}),
              Rule("dim_movies", "original_language", "length", {"lo": 2, "hi": 2})]
    rules += [Rule("fact_movie_cast", "movie_cast_sk", "unique")]
    rules += [Rule("fact_movie_cast", c, "not_null") for c in ["movie_cast_sk", "movie_id", "actor_id"]]
    rules += [Rule("fact_movie_cast", "movie_id", "relationships", {"to": "dim_movies", "field": "movie_id"}),
              Rule("fact_movie_cast", "actor_id", "relationships", {"to": "dim_actors", "field": "actor_id"})]
    rules += [Rule("fact_movie_genres", "movie_genre_sk", "unique")]
    rules += [Rule("fact_movie_genres", c, "not_null") for c in ["movie_genre_sk", "movie_id", "genre_id"]]
    rules += [Rule("fact_movie_genres", "movie_id", "relationships", {"to": "dim_movies", "field": "movie_id"}),
              Rule("fact_movie_genres", "genre_id", "relationships", {"to": "dim_genres", "field": "genre_id"})]
    rules += [Rule("fact_movie_performance", "movie_id", "unique"),
              Rule("fact_movie_performance", "movie_id", "relationships", {"to": "dim_movies", "field": "movie_id"})]
    rules += [Rule("fact_movie_performance", c, "not_null")
              for c in ["movie_id", "revenue", "budget", "profit", "vote_average", "vote_count"]]
    rules += [Rule("fact_movie_performance", c, "range", {"lo": 0}) for c in ["revenue", "budget", "vote_count"]]
    rules += [Rule("fact_movie_performance", "vote_average", "range", {"lo": 0, "hi": 10})]
    return rules


def quality_report(raw: DataFrame, movies_raw: DataFrame, stg_movies: DataFrame, dim_movies: DataFrame,
                   dim_actors: DataFrame, dim_genres: DataFrame, fact_cast: DataFrame, fact_genres: DataFrame,
                   performance: DataFrame) -> DataFrame:
    """Failures per declared rule: table_name, column_name, check_name, failures, passed."""
    current = performance.where(F.col("movie_valid_to").isNull()).withColumns({
        "profit": F.col("revenue") - F.col("budget"), "vote_average": F.col("rating")})
    tables = {"raw": raw, "movies_raw": movies_raw, "stg_movies": stg_movies, "dim_movies": dim_movies,
              "dim_actors": dim_actors, "dim_genres": dim_genres, "fact_movie_cast": fact_cast,
              "fact_movie_genres": fact_genres, "fact_movie_performance": current}
    parsed = {"movies_raw": {"revenue": blank_to_decimal("revenue"), "budget": blank_to_decimal("budget"),
                             "vote_average": blank_to_decimal("vote_average"),
                             "vote_count": blank_to_floor_int("vote_count")}}
    return count_failures(tables, warehouse_rules(), parsed)


# ----------------------------------------------------------------- single checks


def repeated_ids(feed: DataFrame) -> DataFrame:
    """(load_id, id, records) for ids with two or more records in one drop.

    Copies of one record count once; both aggregations combine on the mappers first.
    """
    return (feed_records(feed).groupBy("load_id", "id").agg(F.count(F.lit(1)).alias("records"))
            .where(F.col("records") >= 2))


def required_fields(raw: DataFrame) -> DataFrame:
    """(id, column_name) for raw rows with a NULL id, title or release date."""
    cols = ["id", "title", "release_date"]
    tagged = raw.select("id", F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]).alias("_missing"))
    return tagged.select("id", F.explode(F.filter("_missing", lambda m: m.isNotNull())).alias("column_name"))


def vote_average_range(stg: DataFrame) -> DataFrame:
    return stg.where(outside_range("vote_average", 0, 10)).select("id", "vote_average")


def money_not_negative(stg: DataFrame) -> DataFrame:
    """(id, column_name, value) for negative revenue or budget."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ["revenue", "budget"]])
    return (stg.select("id", F.explode(pairs).alias("p")).select("id", "p.column_name", "p.value")
            .where(F.col("value") < 0))


def release_date_range(dim: DataFrame) -> DataFrame:
    lo, hi = F.to_date(F.lit(DATE_LO)), F.to_date(F.lit(DATE_HI))
    return dim.where(outside_range("release_date", lo, hi)).select("movie_id", "release_date")


def runtime_range(dim: DataFrame) -> DataFrame:
    return dim.where(outside_range("runtime", 0, 1000)).select("movie_id", "runtime")


def language_code_length(dim: DataFrame) -> DataFrame:
    return dim.where(outside_range(F.length("original_language"), 2, 2)).select("movie_id", "original_language")


def movie_status_values(dim: DataFrame) -> DataFrame:
    return (dim.where(F.col("movie_status").isNotNull() & ~F.col("movie_status").isin(ACCEPTED_STATUS))
            .groupBy("movie_status").agg(F.count(F.lit(1)).alias("movies")))


def performance_movie_unique(performance: DataFrame) -> DataFrame:
    return (performance.where(F.col("movie_valid_to").isNull()).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1))


def fact_orphans(fact_cast: DataFrame, fact_genres: DataFrame, performance: DataFrame, dim_movies: DataFrame,
                 dim_actors: DataFrame, dim_genres: DataFrame) -> DataFrame:
    """(fact_table, column_name, value) for fact keys missing from their dimension.

    Every fact is read once for all of its keys, and a key is looked up once for
    all facts that hold it.  The name of a key column tells its dimension.
    """
    tables = {"fact_movie_cast": fact_cast.select("movie_id", "actor_id"), "fact_movie_genres": fact_genres.select("movie_id", "genre_id"),
              "fact_movie_performance": performance.select("movie_id")}
    dims = {"movie_id": dim_movies, "actor_id": dim_actors, "genre_id": dim_genres}
    key = ["column_name", "value"]
    used = [keys.unpivot([], keys.columns, *key).withColumn("fact_table", F.lit(table)) for table, keys in tables.items()]
    held = [dim.select(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c, dim in dims.items()]
    users = (reduce(DataFrame.unionByName, used).groupBy(*key)
             .agg(*[F.bool_or(F.col("fact_table") == table).alias(table) for table in tables]))
    orphans = check_relationships(users, key, reduce(DataFrame.unionByName, held), key)
    return orphans.unpivot(key, list(tables), "fact_table", "uses").where("uses").select("fact_table", *key)


def history_problems(versions: DataFrame) -> DataFrame:
    """(movie_id, problem, versions) for broken inherited histories.

    Exact repeated rows count as one version for the other rules.  Overlaps are
    found by a sweep over each movie's versions in start order (a version
    overlaps an earlier one when it starts before the latest end seen so far), so
    no pairs of versions are formed.  Empty intervals are reported as such and
    overlap nothing.
    """
    cols = versions.columns
    repeated = (versions.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                .select("movie_id").distinct().withColumn("problem", F.lit("repeated_row")))
    d = versions.dropDuplicates()
    counts = d.groupBy("movie_id").agg(F.count(F.lit(1)).alias("versions"))
    open_many = (d.where(F.col("valid_to").isNull()).groupBy("movie_id").count().where("count >= 2")
                 .select("movie_id", F.lit("open_versions").alias("problem")))
    empty = (d.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from")))
             .select("movie_id").distinct().withColumn("problem", F.lit("empty_interval")))
    end = F.coalesce(F.col("valid_to"), F.lit("9999-12-31 00:00:00").cast("timestamp_ntz"))
    spans = d.where(end > F.col("valid_from")).select("movie_id", "valid_from", end.alias("_end"))
    before = Window.partitionBy("movie_id").orderBy("valid_from", "_end").rowsBetween(Window.unboundedPreceding, -1)
    overlap = (spans.withColumn("_prev_end", F.max("_end").over(before))
               .where(F.col("_prev_end") > F.col("valid_from"))
               .select("movie_id").distinct().withColumn("problem", F.lit("overlap")))
    problems = repeated.unionByName(open_many).unionByName(empty).unionByName(overlap)
    return problems.join(counts, "movie_id").select("movie_id", "problem", F.col("versions").cast("long"))


def validation_reasons(feed: DataFrame) -> DataFrame:
    """Every feed record that cannot enter the warehouse, with the first rule it breaks.

    Rules in order: repeated_id, missing_required, bad_number, bad_date.  Columns:
    the record's cells plus ``reason``.
    """
    recs = feed_records(feed)
    counts = recs.groupBy("load_id", "id").agg(F.count(F.lit(1)).alias("_records"))
    j = recs.join(counts, ["load_id", "id"])
    numbers_ok = F.lit(True)
    for c in NUMBER_CELLS:
        numbers_ok = numbers_ok & plain_number_ok(c)
    date_bad = (F.col("release_date") != "") & ~(
        F.col("release_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & F.try_to_date("release_date", "yyyy-MM-dd").isNotNull())
    reason = (F.when(F.col("_records") >= 2, "repeated_id")
              .when(F.col("id").isNull() | F.col("title").isNull() | F.col("release_date").isNull(),
                    "missing_required")
              .when(~numbers_ok, "bad_number")
              .when(date_bad, "bad_date"))
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_records")
