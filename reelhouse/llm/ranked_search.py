"""Ranked lexical search by the best position algorithm.

Each task keeps the highest scores of every query while it reads its documents.
For a block of documents, each query term has an impact list: the documents that
hold it, by falling contribution to a score.  Lists are read from the top, and each
document met is scored at once by direct access to its place in all lists.  In
every list, the best position is the end of the run of documents seen from the
top, in whichever list they were met.  No unseen document can score more than the
contributions just beyond these positions, so reading stops when their sum is
strictly below the lowest score kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import parts_for, stored, text_bytes
from reelhouse.llm.terms import terms

#: Queries are answered in blocks of about this much text, which every task holds.
QUERY_BYTES = 256 << 10
#: Contributions of one block of documents that are held for direct access.
CELLS = 12 << 20
FIRST_READ = 32

POSTINGS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
FOUND = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all ``documents`` contain."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term adds to a score for each unit of its weight, by its count in a document of ``lengths`` terms."""
    long = 75 + 25 * lengths * documents // max(total, 1)
    return 1_000_000_000 * counts // (1000 * counts + 12 * long)


def _postings(vocabulary: np.ndarray):
    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's number of terms, and the vocabulary's terms in it with their counts."""
        for batch in batches:
            for part in terms(batch["text"].to_pylist()):
                at = np.searchsorted(vocabulary, part.hashes)
                at[at == len(vocabulary)] = 0
                lengths = np.diff(part.bounds)
                known = vocabulary[at] == part.hashes
                document = np.repeat(np.arange(len(lengths)), lengths)[known]
                pairs, counts = np.unique(document * len(vocabulary) + at[known], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(len(lengths) + 1) * len(vocabulary)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(part.first, len(lengths)), pa.array(lengths.astype(np.int64)),
                    pa.ListArray.from_arrays(offsets, pa.array((pairs % len(vocabulary)).astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32)))], schema=POSTINGS)
    return postings


class Kept:
    """The ``k`` highest scores of one query, equal ones by document id."""

    def __init__(self, k: int) -> None:
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The lowest score that counts; any above 0 does while there are fewer than ``k``."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
            order = np.lexsort((ids, -scores))[:self.k]
            self.ids, self.scores = ids[order], scores[order]


class ImpactLists:
    """The impact lists of a block of documents, and each contribution by term and document."""

    def __init__(self, ids: np.ndarray, document: np.ndarray, term: np.ndarray, impact: np.ndarray, vocabulary: int) -> None:
        order = np.lexsort((-impact, term))
        self.ids, self.documents, self.impacts = ids, document[order], impact[order]
        self.bounds = np.searchsorted(term[order], np.arange(vocabulary + 1))
        self.direct = np.zeros((vocabulary, len(ids)), np.int32)
        self.direct[term, document] = impact

    def search(self, wanted: np.ndarray, weights: np.ndarray, kept: Kept) -> int:
        """Add to ``kept`` what scores highest for the terms ``wanted``; returns how many documents were scored."""
        held = self.bounds[wanted + 1] > self.bounds[wanted]
        wanted, weights = wanted[held], weights[held]
        if not len(wanted):
            return 0
        best, end = self.bounds[wanted].copy(), self.bounds[wanted + 1]
        seen, scored, read = np.zeros(len(self.ids), bool), 0, FIRST_READ
        while True:
            beyond = np.where(best < end, self.impacts[np.minimum(best, end - 1)], 0)
            if (weights * beyond).sum() < kept.least:
                return scored
            met = np.zeros(len(self.ids), bool)
            for a, b in zip(best, np.minimum(best + read, end)):
                met[self.documents[a:b]] = True
            new = np.flatnonzero(met & ~seen)
            kept.add(self.ids[new], weights @ self.direct[wanted[:, None], new].astype(np.int64))
            seen[new] = True
            scored += len(new)
            for i in np.flatnonzero(best < end):
                best[i] = _first_unseen(seen, self.documents, best[i], end[i], read)
            read *= 2


def _first_unseen(seen: np.ndarray, documents: np.ndarray, at: int, end: int, step: int) -> int:
    """The first place from ``at`` on whose document hasn't been seen."""
    while at < end:
        unseen = ~seen[documents[at:min(at + step, end)]]
        first = int(unseen.argmax())
        if unseen[first]:
            return at + first
        at, step = min(at + step, end), 2 * step
    return end


def _search(queries: list[tuple[np.ndarray, np.ndarray]], vocabulary: int, documents: int, total: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, block = [Kept(k) for _ in queries], max(1, CELLS // vocabulary)
        for batch in batches:
            for at in range(0, len(batch), block):
                part = batch.slice(at, block)
                size = part["terms"].value_lengths().to_numpy(zero_copy_only=False)
                document = np.repeat(np.arange(len(part)), size)
                impact = impacts(part["counts"].flatten().to_numpy().astype(np.int64), part["n"].to_numpy()[document], documents, total)
                lists = ImpactLists(part["doc_id"].fill_null(-1).to_numpy(), document, part["terms"].flatten().to_numpy(), impact, vocabulary)
                for (wanted, weights), best in zip(queries, kept):
                    lists.search(wanted, weights, best)
        item = np.repeat(np.arange(len(queries)), [len(x.ids) for x in kept]).astype(np.int32)
        if len(item):
            yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(np.concatenate([x.ids for x in kept])),
                                              pa.array(np.concatenate([x.scores for x in kept]))], schema=FOUND)
    return search


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for the ``text`` of every item.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores go by
    ascending ``doc_id``.  A score adds up, over the item's terms with repeats, the
    term's weight times a part that grows with its count in the document and falls with the document's
    length.  Texts that are null or hold no term match nothing.  Equal items count
    once; different texts under one id are searched one by one, each with its own ranks.
    Documents that come several times are ranked several times; a null ``doc_id`` is given as -1.
    Other columns are ignored.

    Items are answered in blocks of about 256 KB of text.  Each block reads all documents once.
    """
    items = items.select("item_id", "text").where("text is not null").distinct()
    blocks = parts_for(text_bytes(items), QUERY_BYTES)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_block(docs, items.where(block == i), k) for i in range(blocks)]
    out = found[0]
    for other in found[1:]:
        out = out.unionByName(other)
    return out


def _block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark, rows = docs.sparkSession, items.orderBy("item_id", "text").collect()
    hashes = [np.empty(0, np.uint64)] * len(rows)
    for part in terms([r["text"] for r in rows]):
        for i in range(len(part.bounds) - 1):
            hashes[part.first + i] = part.hashes[part.bounds[i]:part.bounds[i + 1]]
    vocabulary = np.unique(np.concatenate([*hashes, np.zeros(1, np.uint64)]))

    postings = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _postings(vocabulary), "doc_id long, n long, terms array<int>, counts array<int>"))
    documents, total = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.full(len(vocabulary), term_weight(documents, 0), np.int64)
    for term, holding in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(documents, holding)
    queries = []
    for own in hashes:
        term, repeats = np.unique(np.searchsorted(vocabulary, own), return_counts=True)
        queries.append((term, weights[term] * repeats))

    found = postings.mapInArrow(_search(queries, len(vocabulary), documents, total, k), "item int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return (found.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(names), "item")
            .select("item_id", "rank", "doc_id", "score"))
