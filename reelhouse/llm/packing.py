"""Packing documents into token sequences with a controlled mixture of sources.

Documents are dealt into buckets.  In each bucket, every source is a queue, and
deficit round robin fills one sequence after another: each sequence adds every
source's share of the whole corpus to the source's deficit, and the sources in the largest deficit are
served.  Deficits carry over from sequence to sequence and from bucket to bucket.
"""

from __future__ import annotations

import os
import zlib
from collections import deque

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe

from reelhouse.functions.typing import zero_if_null
from reelhouse.llm.tables import parts_for, text_bytes

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256
END_ID = 1
BUCKET_BYTES = 4 << 20
#: A source is served at least this many tokens at a time, if it has them.
QUANTUM = 256


class Tokens:
    """Token ids of whole texts as little-endian 32-bit numbers."""

    def __init__(self, path: str) -> None:
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={SPECIAL: SPECIAL_ID})

    def encode(self, text: str | None) -> bytes:
        """All ids of a whole text; the special token's name in a text is that token."""
        text = (text or "").encode("utf-8", "replace").decode()
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


_LOADED: dict[str, Tokens] = {}


def tokens(folder: str | None) -> Tokens:
    """The tokenizer of this process."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)
    if path not in _LOADED:
        _LOADED[path] = Tokens(path)
    return _LOADED[path]


def fill(queues: list[list[tuple[int, int]]], share: np.ndarray, deficits: np.ndarray, length: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill sequences from queues of (document, tokens).

    ``share`` is each queue's target part of every sequence, and ``deficits`` holds the
    tokens that it is owed before the first one.
    """
    waiting = [deque(q) for q in queues]
    left = np.array([sum(n for _, n in q) for q in queues], float)
    owed, at, out, sequence = deficits.astype(float), [0] * len(queues), [], 0
    while left.sum() > 0:
        owed += share * length
        offset = 0
        while offset < length and left.sum() > 0:
            k = int(np.where(left > 0, owed, -np.inf).argmax())
            serve = min(length - offset, max(QUANTUM, int(owed[k])))
            while serve > 0 and waiting[k]:
                document, n = waiting[k][0]
                take = min(serve, n - at[k])
                out.append((document, at[k], take, sequence, offset))
                at[k] += take
                offset, serve, owed[k], left[k] = offset + take, serve - take, owed[k] - take, left[k] - take
                if at[k] == n:
                    waiting[k].popleft()
                    at[k] = 0
        sequence += 1
    return out


PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


def _pack(length: int, folder: str | None, with_ids: bool):
    def pack(docs: pa.Table, owed: pa.Table) -> pa.Table:
        if not len(docs):
            return PIECES.empty_table()
        encode = tokens(folder).encode
        end = np.array([END_ID], "<u4").tobytes()
        docs = docs.sort_by([("order", "ascending"), ("doc_id", "ascending")])
        ids = [encode(t) + end for t in docs["text"].to_pylist()]
        sizes = [len(x) // 4 for x in ids]
        sources = docs["source"].to_pylist()
        names = sorted(set(sources), key=lambda s: (s is None, s or ""))
        queues = {s: [] for s in names}
        for i, source in enumerate(sources):
            queues[source].append((i, sizes[i]))
        debt = {source: (share, due) for source, share, due in zip(*(owed[c].to_pylist() for c in ("owed_source", "share", "owed")))}
        per_byte = sum(sizes) / max(1, sum(docs["size"].to_pylist()))
        share, deficits = np.array([debt[s] for s in names]).T
        row, start, n, sequence, offset = np.array(fill(list(queues.values()), share, per_byte * deficits, length), np.int64).T
        pieces = [ids[i][4 * a:4 * (a + b)] for i, a, b in zip(row, start, n)]
        first = docs["bucket"][0].as_py() << 32
        return pa.table([docs["doc_id"].take(pa.array(row)), start, n, [zlib.crc32(p) for p in pieces], np.array(sizes)[row],
                         sequence + first, offset, pieces if with_ids else pa.nulls(len(row), pa.binary())], schema=PIECES)
    return pack


def pack_sequences(docs: DataFrame, length: int = 2048, vocabulary: str | None = None, with_ids: bool = True) -> DataFrame:
    """Pieces of token sequences of at most ``length`` tokens that hold all ``docs``.

    Each text gives its token ids and an end token, a null or empty text only that.
    Documents are cut where a sequence or a source's turn ends.  One row per piece:
    ``doc_id``, ``start`` (the document's tokens before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` and, with ``with_ids``, ``ids`` as
    little-endian 32-bit numbers.  Only the last sequence of a bucket of about 4 MB
    of text may be short.  Repeated rows are packed as often as they come; a null
    source is a source; other columns are ignored.
    """
    buckets = parts_for(text_bytes(docs), BUCKET_BYTES)
    order = F.xxhash64("doc_id", "source", "text")
    rows = docs.select("doc_id", "text", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       order.alias("order"), F.pmod(order, F.lit(buckets)).cast("int").alias("bucket"))
    sums = rows.groupBy("bucket", "source").agg(F.sum("size").alias("size"))
    earlier = lambda *by: Window.partitionBy(*by).orderBy("bucket").rangeBetween(Window.unboundedPreceding, -1)
    totals = sums.groupBy("bucket").agg(F.sum("size").alias("all")).withColumn("before", F.sum("all").over(earlier()))
    shares = sums.groupBy("source").agg(F.sum("size").alias("total"))
    share = F.col("total") / F.sum("total").over(Window.partitionBy())
    owed = (sums.withColumn("served", F.sum("size").over(earlier("source")))
            .join(totals.select("bucket", "before"), "bucket")
            .join(shares.select(F.col("source").alias("name"), share.alias("share")), F.col("source").eqNullSafe(F.col("name")))
            .select(F.col("bucket").alias("owed_bucket"), F.col("source").alias("owed_source"), "share", (F.col("share") * zero_if_null("before") - zero_if_null("served")).alias("owed")))
    return rows.groupBy("bucket").cogroup(owed.groupBy("owed_bucket")).applyInArrow(
        _pack(length, vocabulary, with_ids),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")
