"""Exact search for the highest inner products with a bit-sliced index.

The index keeps, for blocks of rows, one bitmap for every bit of every quantised
component.  A query adds the bitmaps, weighted by its own components, with bitwise
adders, so all rows of a block are scored at once, one score bit per bitmap.  The best rows are
then selected from the highest score bit downwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import parts_for, stored
from reelhouse.llm.vectors import matrix, usable

BLOCK_ROWS = 16_384
QUERIES_PER_GROUP = 512
#: Spark's driver keeps the state of every task, so their number is bounded however large the table is.
MOST_TASKS = 2_000


def slice_bits(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each column's minimum, and for every column and bit of what is above it, a bitmap over the rows."""
    low = values.min(0)
    above = (values - low).astype(np.uint64)
    bits = max(1, int(above.max(initial=0)).bit_length())
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.uint64)
    padded[:len(values)] = above
    slices = np.stack([np.packbits(((padded >> np.uint64(b)) & np.uint64(1)).astype(np.uint8).T, axis=1, bitorder="little")
                       for b in range(bits)], axis=1)
    return low, np.ascontiguousarray(slices).view(np.uint64)


def add_slices(slices: np.ndarray, query: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Bitmaps of the bits of every row's score, lowest first, and what to add to the score."""
    bits = slices.shape[1]
    size, negative = np.abs(query), query < 0
    signed = slices[size > 0]
    signed = np.where(negative[size > 0][:, None, None], ~signed, signed)
    size = size[size > 0]
    waiting: dict[int, list[np.ndarray]] = {}
    for b in range(int(size.max(initial=0)).bit_length()):
        chosen = signed[(size >> b) & 1 == 1]
        for s in range(bits):
            waiting.setdefault(b + s, []).append(chosen[:, s])
    out, weight = [], 0
    while waiting:
        parts = waiting.pop(weight, None)
        rows = np.concatenate(parts) if parts else np.zeros((1, slices.shape[2]), np.uint64)
        while len(rows) > 1:
            third = len(rows) // 3
            if third:
                a, b, c = rows[:third], rows[third:2 * third], rows[2 * third:3 * third]
                either = a ^ b
                total, carry = either ^ c, (a & b) | (either & c)
            else:
                total, carry = rows[:1] ^ rows[1:], rows[:1] & rows[1:]
            rows = np.concatenate([total, rows[3 * third:]]) if third else total
            waiting.setdefault(weight + 1, []).append(carry)
        out.append(rows[0] if len(rows) else np.zeros(slices.shape[2], np.uint64))
        weight += 1
    return out, -int(np.abs(query[negative]).sum()) * ((1 << bits) - 1)


def best_rows(score_bits: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores among the rows of a bitmap, ties to the first places."""
    sure, open_rows = np.zeros_like(rows), rows
    for bit in reversed(score_bits):
        higher = open_rows & bit
        n = int(np.bitwise_count(sure | higher).sum())
        if n > k:
            open_rows = higher
        else:
            sure, open_rows = sure | higher, open_rows & ~bit
            if n == k:
                break
    place = lambda x: np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little"))
    found = place(sure)
    return np.concatenate([found, place(open_rows)[:k - len(found)]])


def _index(scale: float):
    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [f for f in frames if len(f)]
        if held:
            rows = pd.concat(held).sort_values("id", kind="stable")
            low, slices = slice_bits(np.floor(scale * matrix(rows["vector"])).astype(np.int64))
            yield pd.DataFrame({"block": [TaskContext.get().partitionId()], "ids": [rows["id"].to_numpy(np.int64).tobytes()],
                                "low": [low.tobytes()], "bits": [slices.shape[1]], "slices": [slices.tobytes()]})
    return index


def _search(scale: float, k: int):
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ids, low = np.frombuffer(row.ids, np.int64), np.frombuffer(row.low, np.int64)
                slices = np.frombuffer(row.slices, np.uint64).reshape(len(low), row.bits, -1)
                present = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
                queries = np.floor(scale * matrix(pd.Series(row.vectors))).astype(np.int64)
                width = min(len(low), queries.shape[1])
                found = []
                for own, query in zip(row.query_ids, queries[:, :width]):
                    score_bits, base = add_slices(slices[:width], query)
                    rows = present.copy()
                    for at in range(np.searchsorted(ids, own), np.searchsorted(ids, own, "right")):
                        rows[at >> 6] &= ~(np.uint64(1) << np.uint64(at & 63))
                    at = best_rows(score_bits, rows, k)
                    score = np.full(len(at), base + int(query @ low[:width]))
                    for weight, bit in enumerate(score_bits):
                        score += ((bit[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << weight
                    found.append(pd.DataFrame({"query_id": own, "vec_id": ids[at], "score": score}))
                yield pd.concat(found)
    return search


def strips(blocks: int, groups: int) -> tuple[int, int]:
    """Into how many strips blocks and groups of queries are dealt, so that their pairs are at most ``MOST_TASKS``."""
    across = min(groups, max(math.isqrt(MOST_TASKS), MOST_TASKS // blocks))
    return min(blocks, MOST_TASKS // across), across


def top_scores(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for every query row.

    Components x count as floor(``scale`` * x).  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.  ``vectors`` has
    ``vec_id`` and ``embedding``; rows without an id, null vectors and those with null or
    non-finite components take no part.  Rows with a query's own id are no candidates for
    it, and a repeated id asks once.  Shorter vectors end in zeros.

    Queries meet the index block by block, 512 at a time.  Each block returns its own
    best ``k``.  Blocks and groups of queries are dealt into strips, and every pair of strips
    is one task, which takes its blocks and groups one pair after another.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    blocks = parts_for(rows.count(), BLOCK_ROWS)
    index = stored(rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")).repartition(blocks).mapInPandas(
        _index(scale), "block int, ids binary, low binary, bits int, slices binary"))
    asked = rows.where(is_query).select("vec_id", "embedding").dropDuplicates(["vec_id"])
    groups = parts_for(asked.count(), QUERIES_PER_GROUP)
    queries = stored(asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group")).agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("q")).select(
            "group", F.col("q.vec_id").alias("query_ids"), F.col("q.embedding").alias("vectors")))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    down, across = strips(blocks, groups)
    # Each strip is repeated for its pairs, which Spark's size estimates leave out, so the tables must not be broadcast.
    met = (index.select("*", (F.col("block") % down).alias("down"), every(across).alias("across")).repartition(down * across, "down", "across")
           .join(queries.select("*", (F.col("group") % across).alias("across"), every(down).alias("down")).hint("merge"), ["down", "across"]))
    found = met.mapInPandas(_search(scale, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
