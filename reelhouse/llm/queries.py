"""The corpus operators applied to whole tables with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.language import identify_languages
from reelhouse.llm.mixing import mix_sources, word_count
from reelhouse.llm.near_text import near_duplicates
from reelhouse.llm.near_vectors import near_vectors
from reelhouse.llm.packing import pack_sequences
from reelhouse.llm.pages import extract_pages
from reelhouse.llm.passages import remove_repeats
from reelhouse.llm.prefix_trie import prefix_trie
from reelhouse.llm.quality import score_quality
from reelhouse.llm.ranked_search import best_documents
from reelhouse.llm.tables import stored, table
from reelhouse.llm.top_scores import top_scores
from reelhouse.llm.toxicity import score_toxicity

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _held_out(parts: int, part: int):
    """Whether a document's id falls in the part of the corpus that models don't learn from; null ids do."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(True))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, sf_dir, "documents").withColumn("held_out", _held_out(5, 0))
    return identify_languages(docs, ~F.col("held_out")).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    found = near_duplicates(table(spark, sf_dir, "documents"), shingle=3, percent=85)
    return found.select("doc_id", F.col("n_shingles").cast("long"), "component_id", "kept")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 2,048 tokens."""
    return pack_sequences(table(spark, sf_dir, "documents"), with_ids=False).drop("ids")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2, 3, and again from 1."""
    docs = table(spark, sf_dir, "documents")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken", "rate", "copies", "part")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without windows of 20 words that start earlier in the corpus."""
    cut = remove_repeats(table(spark, sf_dir, "documents").select("doc_id", "text"), window=20)
    words = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE)), "[\\x20\\x09-\\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with cosines of at least 0.95."""
    return near_vectors(table(spark, sf_dir, "embeddings"), least=0.95)


def highest_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 highest integer inner products for every twentieth embedding."""
    return top_scores(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64.0)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of two thirds of them."""
    return score_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), ~_held_out(3, 1))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(table(spark, sf_dir, "pages"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of three quarters of them."""
    return score_toxicity(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), ~_held_out(4, 2))


def conversation_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct start of a conversation, with what storing it once saves."""
    return prefix_trie(table(spark, sf_dir, "conversations"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return best_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), k=20)
