"""One movie under several ids, and one name under several spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelhouse.functions.text import split_list, trim_spaces
from reelhouse.operators.components import connected_components
from reelhouse.operators.joins import join_common
from reelhouse.plans.staging import LINK_SPECS
from reelhouse.sources.store import TableStore

# What a report calls the names of each link table.
NAME_KINDS = {"cast": "actor", "directors": "director", "genres": "genre", "companies": "company",
              "countries": "country", "languages": "language"}


def duplicate_movies(stg_movies: DataFrame, store: TableStore) -> DataFrame:
    """Every movie id that shares its movie with other ids: ``movie_id``, ``master_id`` and ``ids``.

    Two ids name one movie if they differ in outer spaces only, or if their
    ``imdb_id`` is the same apart from those; a blank one matches nothing.  This
    carries over from id to id.  The master is the shortest id, on a tie the first
    one.  Ids that share a key are linked to the least of them, never in pairs.
    """
    keys = F.array(F.struct(F.lit("id").alias("kind"), trim_spaces("id").alias("value")),
                   F.struct(F.lit("imdb").alias("kind"), trim_spaces("imdb_id").alias("value")))
    keyed = (stg_movies.select("id", F.explode(keys).alias("key"))
             .where((F.col("key.kind") == "id") | (F.col("key.value") != "")))
    keyed = store.write_once(keyed.select(F.col("id").alias("node"), F.concat_ws(":", "key.kind", "key.value").alias("key")), "keyed")
    shared = (keyed.groupBy("key").agg(F.min("node").alias("to"), F.max("node").alias("_last")).where("to <> _last").drop("_last"))
    members = store.write_once(connected_components(join_common(keyed, shared, "key").select("node", "to"), store), "members")
    masters = members.groupBy("component").agg(
        F.min(F.struct(F.length("node").alias("length"), F.col("node").alias("id"))).alias("master"), F.count(F.lit(1)).alias("ids"))
    return join_common(members, masters, "component").select(
        F.col("node").alias("movie_id"), F.col("master.id").alias("master_id"), "ids")


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Unicode normal form C."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def spelling_key(name: Column) -> Column:
    """What all spellings of a name have in common: case, composed accents and single spaces.

    Plain ASCII names are already composed and don't leave the JVM.
    """
    lower = F.lower(name)
    return F.regexp_replace(F.when(lower.rlike("[^\\x00-\\x7F]"), composed(lower)).otherwise(lower), " +", " ")


def listed_names(movies_raw: DataFrame) -> DataFrame:
    """(kind, name, movie_id) for every non-blank name in any list of a movie, split in one pass over the movies."""
    lists = F.array(*[F.struct(F.lit(kind).alias("kind"), split_list(LINK_SPECS[link][0]).alias("names"))
                      for link, kind in NAME_KINDS.items()])
    return (movies_raw.select(F.col("id").alias("movie_id"), F.explode(lists).alias("list"))
            .select("movie_id", "list.kind", F.explode("list.names").alias("name")).where("name <> ''"))


def name_variants(movies_raw: DataFrame, store: TableStore) -> DataFrame:
    """Names with more than one spelling in their kind: ``kind``, ``name``, ``movies`` and ``preferred_name``.

    ``movies`` counts the movies that list exactly this spelling; the one with most
    movies is preferred, on a tie the first one.  Names are counted before their
    keys are computed, so each distinct name is normalised once.
    """
    counted = listed_names(movies_raw).groupBy("kind", "name").agg(F.count(F.lit(1)).alias("movies"))
    keyed = store.write_once(counted, "names").withColumn("key", spelling_key(F.col("name")))
    same = Window.partitionBy("kind", "key")
    best = F.min(F.struct((-F.col("movies")).alias("order"), "name")).over(same)
    return (keyed.withColumns({"preferred_name": best["name"], "spellings": F.count(F.lit(1)).over(same)})
            .where("spellings > 1").select("kind", "name", "movies", "preferred_name"))
