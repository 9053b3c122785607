"""Removal of passages that repeat across a corpus.

Every window of words has one characteristic phrase, the one with the smallest
hash among its runs of ``PHRASE`` words.  A phrase is written in one number, from
which its characters can be read again.  Phrases that occur twice in the corpus are
confirmed by a count, then delivered to the shards of documents that hold them.
Each shard compiles what it gets into an Aho-Corasick automaton, which alone
finds the places of the phrases as the shard's documents stream through it.  Only windows around located phrases are compared
across shards, by the hash of all their words, to find each sequence's first start.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelhouse.llm.tables import parts_for, text_bytes
from reelhouse.llm.words import IS_SPACE, batches, mix, sequences, word_hashes

PHRASE = 12
SHARD_BYTES = 8 << 20
#: An automaton steps from word to word, each seen as one of 32 characters; 12 of them fit into one number.
FIRST_CHARACTER, BITS = 64, 5
VARIANTS = 24
NO_ID = (1 << 63) - 1


def _phrases(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The character of every word, the phrase that begins at each word, and for each window its phrase's place."""
    length = min(PHRASE, window)
    characters = words & np.uint64((1 << BITS) - 1)
    phrases = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        phrases |= characters[i:i + len(phrases)] << np.uint64(BITS * i)
    return characters, phrases, _least(mix(phrases), window - length + 1)


def _line(characters: np.ndarray) -> str:
    """Characters as the text that automata read."""
    return (characters.astype(np.uint8) + np.uint8(FIRST_CHARACTER)).tobytes().decode("latin-1")


def _automaton(phrases: np.ndarray, length: int) -> ahocorasick.Automaton:
    """An automaton that finds ``phrases`` of ``length`` words."""
    every = _line((phrases[:, None] >> (np.uint64(BITS) * np.arange(length, dtype=np.uint64))) & np.uint64((1 << BITS) - 1))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for at in range(0, len(every), length):
        automaton.add_word(every[at:at + length])
    automaton.make_automaton()
    return automaton


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest value among each ``width`` consecutive ones."""
    place, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = place[:len(place) - step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        size += step
    return place


def _own_phrases(window: int, text: str):
    def own_phrases(docs: pa.Table) -> pa.Table:
        found = [np.empty(0, np.uint64)]
        for _, words, bounds in batches(docs[text].to_pylist()):
            for i in np.flatnonzero(np.diff(bounds) >= window):
                _, phrases, place = _phrases(words[bounds[i]:bounds[i + 1]], window)
                found.append(phrases[place[np.concatenate([[True], place[1:] != place[:-1]])]])
        phrase, n = np.unique(np.concatenate(found), return_counts=True)
        shard = np.full(len(phrase), docs["shard"][0].as_py(), np.int32)
        return pa.table({"phrase": phrase.view(np.int64), "shard": shard, "n": n})
    return own_phrases


def _ordered(docs: pa.Table, key: str, text: str) -> tuple[np.ndarray, np.ndarray, list[str | None], np.ndarray]:
    """Rows by id and text: their places in the table, ids, texts, and each one's number among rows of the same id."""
    ids = docs[key].fill_null(NO_ID).to_numpy()
    texts = docs[text].to_pylist()
    order = np.argsort(ids)
    if len(np.unique(ids)) < len(ids):
        order = np.array(sorted(range(len(ids)), key=lambda i: (ids[i], texts[i] or "")))
    ids = ids[order]
    return order, ids, [texts[i] for i in order], np.arange(len(ids)) - np.searchsorted(ids, ids)


def _locate(window: int, key: str, text: str):
    def locate(docs: pa.Table, phrases: pa.Table) -> pa.Table:
        _, ids, texts, variant = _ordered(docs, key, text)
        rows, starts, windows = [], [], []
        if len(phrases):
            automaton = _automaton(phrases["phrase"].to_numpy().view(np.uint64), min(PHRASE, window))
            for first, words, bounds in batches(texts):
                for i in np.flatnonzero(np.diff(bounds) >= window):
                    own = words[bounds[i]:bounds[i + 1]]
                    characters, _, place = _phrases(own, window)
                    located = np.zeros(len(own), bool)
                    located[[end - n + 1 for end, n in automaton.iter(_line(characters))]] = True
                    at = np.flatnonzero(located[place])
                    rows.append(np.full(len(at), first + i))
                    starts.append(at)
                    windows.append(sequences(own, window)[at])
        if not rows:
            return LOCATED.empty_table()
        row, start, hashes = np.concatenate(rows), np.concatenate(starts), np.concatenate(windows)
        _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
        first = first[group]
        early = (ids[row] == ids[row[first]]) & (start == start[first])
        late = np.flatnonzero(~early)
        new = np.concatenate([[True], (np.diff(row[late]) != 0) | (np.diff(start[late]) != 1)])[:len(late)]
        begin = np.flatnonzero(new)
        length = np.diff(np.append(begin, len(late)))
        runs = late[begin]
        at = np.concatenate([np.flatnonzero(early), runs])
        return pa.table([hashes[at].view(np.int64), ids[row[at]], (start[at] << VARIANTS) + variant[row[at]],
                         np.concatenate([np.zeros(early.sum(), np.int64), length]).astype(np.int32)], schema=LOCATED)
    return locate


#: ``n`` is the number of consecutive windows known to be later ones, or 0 for a window that is the shard's first.
LOCATED = pa.schema([("window", pa.int64()), ("id", pa.int64()), ("start", pa.int64()), ("n", pa.int32())])


def _cut(window: int, key: str, text: str, schema: pa.Schema):
    def cut(docs: pa.Table, found: pa.Table) -> pa.Table:
        order, ids, texts, variant = _ordered(docs, key, text)
        start = found["start"].to_numpy()
        row = np.searchsorted(ids, found["id"].to_numpy()) + (start & ((1 << VARIANTS) - 1))
        by_row = np.argsort(row, kind="stable")
        row, start, n = row[by_row], start[by_row] >> VARIANTS, np.maximum(found["n"].to_numpy()[by_row], 1)
        bounds = np.searchsorted(row, np.arange(len(ids) + 1))
        out, counts, removed = [None] * len(ids), np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        for i, own in enumerate(texts):
            data = (own or "").encode("utf-8", "surrogatepass")
            if bounds[i] == bounds[i + 1]:
                counts[order[i]], out[order[i]] = len(data.split()), own
                continue
            _, words = word_hashes(data)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, start[bounds[i]:bounds[i + 1]], 1)
            np.add.at(change, (start + n + window - 1)[bounds[i]:bounds[i + 1]], -1)
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
            ends = np.append(words, len(data))
            out[order[i]] = b"".join(data[ends[a]:ends[b]] for a, b in zip(edges[::2], edges[1::2])).decode("utf-8", "surrogatepass")
            counts[order[i]], removed[order[i]] = len(words), gone.sum()
        at = docs.schema.get_field_index(text)
        docs = docs.set_column(at, text, pa.array(out, docs.schema.field(at).type))
        return pa.table([*[docs[name] for name in schema.names[:-2]], counts, removed], schema=schema)
    return cut


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every word that lies in a repeated window of ``window`` words.

    A window repeats if its sequence of words also starts earlier, in a document
    with a smaller ``doc_id`` or before it in the same one.  Windows are judged on
    the input.  White space between kept words stays as it is.

    Returns the columns of ``docs`` with ``n_words`` and ``n_removed``, which
    replace columns of those names.  Texts that are null, empty or shorter than a
    window stay as they are.  Rows that share a ``doc_id`` are versions of one
    document: a window with the same start in two of them is no repeat.  A null
    ``doc_id`` counts as the largest one.
    """
    docs = docs.drop("n_words", "n_removed")
    names = [f"c{i}" for i in range(len(docs.columns))]
    key, text = names[docs.columns.index("doc_id")], names[docs.columns.index("text")]
    shards = parts_for(text_bytes(docs), SHARD_BYTES)
    shard = lambda column: F.pmod(F.xxhash64(F.coalesce(column, F.lit(NO_ID))), F.lit(shards)).cast("int")
    rows = docs.toDF(*names).withColumn("shard", shard(F.col(key)))

    phrases = (rows.groupBy("shard").applyInArrow(_own_phrases(window, text), "phrase long, shard int, n long")
               .withColumn("n", F.sum("n").over(Window.partitionBy("phrase"))).where("n > 1").select("phrase", "shard"))
    located = (rows.groupBy("shard").cogroup(phrases.groupBy("shard"))
               .applyInArrow(_locate(window, key, text), "window long, id long, start long, n int"))
    place = F.struct("id", F.shiftright("start", VARIANTS).alias("start"))
    # Windows known to be later ones need no comparison; their documents' ids keep them spread.
    same = Window.partitionBy("window", F.when(F.col("n") > 0, F.col("id")))
    later = (located.withColumn("first", F.min(place).over(same)).where((F.col("n") > 0) | (F.col("first") < place))
             .select("id", "start", "n", shard(F.col("id")).alias("shard")))

    kept = rows.drop("shard").withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    cut = rows.groupBy("shard").cogroup(later.groupBy("shard")).applyInArrow(
        _cut(window, key, text, to_arrow_schema(kept)), kept)
    return cut.toDF(*docs.columns, "n_words", "n_removed")
