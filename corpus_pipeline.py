"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.language import keep_identified
from reelhouse.llm.mixing import take_copies
from reelhouse.llm.near_text import keep_one
from reelhouse.llm.packing import pack_sequences
from reelhouse.llm.passages import remove_repeats
from reelhouse.llm.tables import stored, table


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as their texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return keep_identified(docs)


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has already; those with nothing left go."""
    return _measured(remove_repeats(docs).where("n_removed < n_words or n_words = 0").select(*docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target shares."""
    return _measured(take_copies(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences that hold all documents."""
    return pack_sequences(docs)


STAGES = [
    ("language identification", identified),
    ("near-duplicate removal", deduplicated),
    ("repeated passage removal", without_repeats),
    ("source mixing", mixed),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
