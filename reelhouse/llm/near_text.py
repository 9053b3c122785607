"""Near-duplicate texts by b-bit minwise hashing.

Each document's set of word shingles is reduced to 128 minima.  Bands of five
minima propose candidates.  Of every minimum only the four low bits are kept;
the number of equal ones, corrected for chance, estimates the similarity of two
candidates.  Documents that may be linked form loose groups, in which all links are
then confirmed on the full sets.  Large bands and loose groups are dealt into blocks, and
each pair of blocks is compared on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.groups import components, connected, join_common, pairs_of_blocks, smallest_ids
from reelhouse.llm.tables import parts_for, stored
from reelhouse.llm.words import BASE, batches, mix, sequences

MINIMA = 128
BAND = 5
BANDS = MINIMA // BAND
SEEDS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64) * BASE)
LOW_BITS = np.uint64(0x1111111111111111)
ROWS_PER_TASK = 400_000
SETS_PER_TASK = 5_000
#: Above two blocks of so many rows, what shares a band or a loose group is compared by pairs of blocks.
BAND_BLOCK, SET_BLOCK = 8192, 2048
#: Full sets are compared in blocks of so many rows, with matrices of at most so many cells.
BLOCK, CELLS = 2048, 8 << 20


def shingle_sets(texts: list[str | None], size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sorted distinct shingle hashes of each text: first text, all hashes, and where each text's begin and end.

    A text with fewer than ``size`` words has its whole sequence as one shingle.
    """
    for first, words, bounds in batches(texts, lower=True):
        runs = sequences(words, size) if len(words) >= size else words[:0]
        sets = []
        for begin, end in zip(bounds[:-1], bounds[1:]):
            if end - begin >= size:
                sets.append(np.unique(runs[begin:end - size + 1]))
            elif end > begin:
                sets.append(sequences(words[begin:end], end - begin) ^ np.uint64(end - begin))
            else:
                sets.append(words[:0])
        yield first, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _sketch(size: int):
    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first, hashes, bounds in shingle_sets(frame["text"].tolist(), size):
                counts = np.diff(bounds)
                has = np.flatnonzero(counts)
                minima = np.zeros((len(counts), MINIMA), np.uint64)
                for j, seed in enumerate(SEEDS if len(has) else []):
                    minima[has, j] = np.minimum.reduceat((hashes ^ seed) * (seed | np.uint64(1)), bounds[:-1][has])
                spread = mix(minima)
                low = np.zeros((len(counts), MINIMA // 16), np.uint64)
                for j in range(16):
                    low |= (spread[:, j::16] & np.uint64(15)) << np.uint64(4 * j)
                bands = np.zeros((len(counts), BANDS), np.uint64)
                for j in range(BAND):
                    bands = mix(bands + spread[:, j:BANDS * BAND:BAND])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                raw = hashes.tobytes()
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[first:first + len(counts)].array,
                    "text_hash": frame["text_hash"].iloc[first:first + len(counts)].array,
                    "n_shingles": counts,
                    "set_id": [int.from_bytes(hashlib.blake2b(raw[8 * a:8 * b], digest_size=8).digest(), "little", signed=True)
                               if b > a else None for a, b in zip(bounds[:-1], bounds[1:])],
                    "low_bits": [x.tobytes() if n else None for x, n in zip(low, counts)],
                    "bands": [x if n else None for x, n in zip(bands.view(np.int64), counts)],
                }).astype({"set_id": "Int64"})
    return sketch


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of signatures: the share of equal four-bit minima less the 1/16 expected by chance."""
    x = a ^ b
    x |= x >> np.uint64(2)
    x |= x >> np.uint64(1)
    equal = 1 - np.bitwise_count(x & LOW_BITS).sum(1) / MINIMA
    return (equal - 1 / 16) / (15 / 16)


def _read_bucket_rows(frames: Iterator[pd.DataFrame]) -> tuple[np.ndarray, ...] | None:
    held = [f for f in frames if len(f)]
    if not held:
        return None
    rows = pd.concat(held, ignore_index=True).sort_values(["bucket", "set_id"])
    signs = np.frombuffer(b"".join(rows["low_bits"]), np.uint64).reshape(-1, MINIMA // 16)
    return rows["bucket"].to_numpy(), rows["set_id"].to_numpy(), signs


def _maybe_linked(least: float):
    """Every member of a bucket with the first one that it may be linked to, directly or through others."""
    def maybe_linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if (read := _read_bucket_rows(frames)) is None:
            return
        bucket, ids, signs = read
        at, d, label = np.arange(len(ids)), 0, np.arange(len(ids))
        while len(at):
            d += 1
            at = at[at >= d]
            at = at[bucket[at] == bucket[at - d]]
            apart = at[label[at] != label[at - d]]
            apart = apart[similarity(signs[apart], signs[apart - d]) >= least]
            if len(apart):
                places, first = connected(label[apart], label[apart - d])
                moved = np.arange(len(ids))
                moved[places] = first
                label = moved[label]
        linked = label != np.arange(len(ids))
        yield pd.DataFrame({"a": ids[linked], "b": ids[label[linked]]})
    return maybe_linked


def common_counts(sets: list[np.ndarray], begin: int, end: int) -> np.ndarray:
    """How many elements each of the sets from ``begin`` to ``end`` has in common with every set."""
    element, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, often = np.unique(element, return_inverse=True, return_counts=True)
    shared = often[column] > 1
    number = np.cumsum(often > 1) - 1
    column, owner = number[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out, width = np.zeros((end - begin, len(sets)), np.float32), max(64, CELLS // len(sets))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [first, first + width]))
        has = np.zeros((len(sets), min(width, int(column[-1]) + 1 - first)), np.float32)
        has[owner[part], column[part] - first] = 1
        out += has[begin:end] @ has.T
    return out


def _one_by_one(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The groups of rows sorted by ``group``; only one is held at a time."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        for number, rows in frame.groupby("group"):
            if held and held[0]["group"].iloc[0] != number:
                yield pd.concat(held)
                held = []
            held.append(rows)
    if held:
        yield pd.concat(held)


def _confirm(percent: int):
    """Links between sets that may be linked, found on the full sets; of each linked group only a spanning star is returned."""
    def confirm(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _one_by_one(frames):
            ids, sets = group["set_id"].to_numpy(), [np.frombuffer(x, np.uint64) for x in group["shingles"]]
            sizes = np.array([len(x) for x in sets])
            for begin in range(0, len(sets), BLOCK):
                end = min(begin + BLOCK, len(sets))
                both = common_counts(sets, begin, end).astype(np.int64)
                a, b = np.nonzero(100 * both >= percent * (sizes[begin:end, None] + sizes - both))
                node, first = connected(ids[a + begin], ids[b])
                yield pd.DataFrame({"a": node, "b": first})
    return confirm


def _full_sets(size: int):
    def full_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first, hashes, bounds in shingle_sets(frame["text"].tolist(), size):
                yield pd.DataFrame({"set_id": frame["set_id"].iloc[first:first + len(bounds) - 1].array,
                                    "groups": frame["groups"].iloc[first:first + len(bounds) - 1].array,
                                    "shingles": [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]})
    return full_sets


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` of their word shingles.

    Returns ``doc_id``, ``text_hash`` (xxhash64 of the text), ``n_shingles``,
    ``component_id`` (the group's smallest doc_id) and ``kept`` (whether the
    document is that one).  Null, empty and blank texts have no shingles and form
    groups of their own.  Documents with equal sets are one node of the graph.
    Repeats of a doc_id count as further documents with that id; a null doc_id
    is kept only in a group without other ids.  Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketches = stored(texts.mapInPandas(
        _sketch(shingle),
        "doc_id long, text_hash long, n_shingles long, set_id long, low_bits binary, bands array<long>"))
    least = percent / 100 - 4.5 * (percent / 100 * (1 - percent / 100) / MINIMA) ** 0.5 * 16 / 15
    # Sets are read from one row each, so that no task has to hold all copies of a text.
    row = F.struct("doc_id", "text_hash")
    classes = stored(sketches.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("members"), F.max(row).alias("row")))
    total = sketches.count()

    one = sketches.select(row.alias("row"), "set_id", "low_bits", "bands").join(
        classes.select("row"), "row", "left_semi").dropDuplicates(["row"])
    buckets, more = pairs_of_blocks(stored(one.select("set_id", "low_bits", "bands")).select(
        "set_id", "low_bits", F.explode("bands").alias("bucket")), "bucket", "set_id", BAND_BLOCK)
    buckets = buckets.select("set_id", "low_bits", F.explode("groups").alias("bucket"))
    maybe = buckets.repartition(parts_for(total * BANDS + more, ROWS_PER_TASK), "bucket").mapInPandas(_maybe_linked(least), "a long, b long")
    loose = components(maybe).withColumnRenamed("node", "set_id")

    wanted, more = pairs_of_blocks(stored(classes.join(loose, "set_id").select("row", "set_id", "component")), "component", "set_id", SET_BLOCK)
    # A merge join at every size: texts move once, and repeated rows are dropped where they arrive.
    sets = (texts.select(row.alias("row"), "text").join(wanted.hint("merge"), "row").dropDuplicates(["row"])
            .select("set_id", "groups", "text").mapInPandas(_full_sets(shingle), "set_id long, groups array<long>, shingles binary"))
    links = stored(sets.select("set_id", F.explode("groups").alias("group"), "shingles")
                   .repartition(parts_for(total + more, SETS_PER_TASK), "group").sortWithinPartitions("group").mapInPandas(_confirm(percent), "a long, b long"))
    facts = smallest_ids(classes, links, "set_id").select("set_id", "members", "component_id")
    rows = sketches.select("doc_id", "text_hash", "n_shingles", "set_id")
    return join_common(rows, facts, "set_id", total).select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of every group of near duplicates, the one with the smallest id.

    Exact repeats of a row, with the same id and text, count as one document and stay together.
    """
    dropped = (near_duplicates(docs, shingle, percent).where("not kept")
               .select(F.col("doc_id").alias("_dropped_id"), F.col("text_hash").alias("_dropped_text")).distinct())
    same = F.xxhash64("text").eqNullSafe(F.col("_dropped_text")) & F.col("doc_id").eqNullSafe(F.col("_dropped_id"))
    return docs.join(dropped, same, "left_anti")
