"""Connected components and joins in which one key may hold a large share of all rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import stored

COMMON_SHARE = 10_000


def connected(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every key of the links (a, b) with the smallest key it is connected to."""
    keys, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, label = place[:len(a)], place[len(a):], np.arange(len(keys))
    while True:
        least, before = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            return keys, keys[label]


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges`` (a, b).

    Each round moves every node's larger neighbours, then its smaller ones, to
    the smallest neighbour, until only stars are left.  Rounds grow with the
    logarithm of the longest chain; each one's edges are written to shared storage.
    """
    stars, seen = stored(_down(edges.select("a", "b"))), None
    while True:
        state = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _down(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        stars = stored(_down(small.select("e.*")))


def _down(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def smallest_ids(classes: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """``classes`` with ``component_id``, the smallest ``first_id`` of all classes that ``links`` connect."""
    labels = components(links).select(F.col("node").alias(key), "component")
    grouped = classes.join(labels, key, "left").withColumn("component", F.coalesce("component", key))
    return grouped.join(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")), "component").drop("component")


def pairs_of_blocks(rows: DataFrame, key: str, member: str, block: int) -> tuple[DataFrame, int]:
    """``rows`` with ``groups``, the numbers of the groups in which a row meets all others of its ``key``, and how many that makes besides the first.

    A key with up to two blocks of rows is one group.  The rows of larger ones are dealt into blocks by
    ``member``, and every pair of blocks is a group, so that no group grows with the key.
    """
    large = stored(rows.groupBy(key).agg(F.count("*").alias("_rows")).where(F.col("_rows") > 2 * block)
                   .withColumn("_blocks", F.ceil(F.col("_rows") / block).cast("int")))
    more = large.agg(F.sum(F.col("_rows") * (F.col("_blocks") - 2))).first()[0] or 0
    own = F.pmod(F.xxhash64(F.lit(block), member), "_blocks").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda i: i != F.col("_own"))
    met = F.transform(others, lambda i: F.xxhash64(key, F.least(i, "_own"), F.greatest(i, "_own")))
    return (rows.join(F.broadcast(large.drop("_rows")), key, "left").withColumn("_own", own)
            .withColumn("groups", F.when(F.col("_blocks").isNull(), F.array(key)).otherwise(met)).drop("_blocks", "_own")), more


def join_common(rows: DataFrame, facts: DataFrame, key: str, total: int) -> DataFrame:
    """Left join of ``rows`` with ``facts``, one row per ``key`` with ``members``, the key's rows.

    Keys with over 1/10,000 of the ``total`` rows, of which there are fewer than
    10,000, are broadcast; no task has to hold one of them.  All other keys are
    joined by a shuffle.
    """
    common = F.col("members") * COMMON_SHARE > total
    names = [c for c in facts.columns if c not in (key, "members")]
    few = facts.where(common).select(key, *[F.col(c).alias(f"_{c}") for c in names], F.lit(True).alias("_found"))
    marked = rows.join(F.broadcast(few), key, "left")
    found = marked.where("_found").select(*rows.columns, *[F.col(f"_{c}").alias(c) for c in names])
    rest = marked.where("_found is null").select(*rows.columns)
    return found.unionByName(rest.join(facts.where(~common).drop("members"), key, "left").select(*rows.columns, *names))
