"""Operators on texts against brute force, on texts made up for the tests."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelhouse.llm import near_text, packing
from reelhouse.llm.groups import pairs_of_blocks
from reelhouse.llm.mixing import mix_sources, take_copies
from reelhouse.llm.near_text import keep_one, near_duplicates
from reelhouse.llm.packing import pack_sequences
from reelhouse.llm.passages import remove_repeats
from reelhouse.llm.words import sequences, word_hashes

SCHEMA = "doc_id long, text string, source string, n_words long, kept boolean"


def make_texts() -> list[tuple]:
    """Random texts with copies, near copies, shared passages, repeated words, and odd rows."""
    chance = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    text = lambda n: chance.choices(words, k=n)
    passage, rows = text(30), []
    for i in range(60):
        own = text(chance.choice([2, 15, 60, 200]))
        if i % 4 == 0:
            own[len(own) // 2:len(own) // 2] = passage
        if i % 5 == 1 and rows:
            own = rows[-1][1].split()
            own[len(own) // 2] = "changed"
        if i % 7 == 2 and rows:
            own = rows[chance.randrange(len(rows))][1].split()
        rows.append((100 - i, chance.choice([" ", "\n", " \t"]).join(own)))
    rows += [(200, None), (201, ""), (202, " \n "), (203, "la " * 400), (204, "x" * 5000), (None, "no id"), rows[3], rows[3], (205, "É ü <|endoftext|> it's")]
    return [(i, t, None if (i or 0) % 6 == 5 else f"s{(i or 0) % 3}", 7, True) for i, t in rows]


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


def words_of(text):
    return (text or "").encode().split()


def test_words_and_sequences_are_told_apart_by_their_hashes():
    line = " a bb  ccc\tbb a bb ccc " + "long" * 50
    hashes, starts = word_hashes(line.encode())
    assert [line[i:].split()[0] for i in starts] == line.split()
    assert len(set(hashes.tolist())) == len(set(line.split()))
    runs = sequences(hashes, 2)
    assert runs[0] == runs[4] and runs[1] == runs[5] and len(set(runs.tolist())) == len(runs) - 2


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, texts, size, percent):
    sets = []
    for row in texts:
        w = words_of((row[1] or "").lower())
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((t[0] for t, h in zip(texts, group) if h == g and t[0] is not None), default=None) for g in group}
    want = Counter((t[0], len(s), smallest[g] if s else t[0]) for t, s, g in zip(texts, sets, group))
    got = near_duplicates(docs, size, percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_no_group_grows_with_a_common_key(spark):
    rows = spark.range(1000).selectExpr("id", "if(id < 900, 7L, id) as key")
    dealt, more = pairs_of_blocks(rows, "key", "id", 100)
    groups = {}
    for r in dealt.collect():
        for g in r.groups:
            groups.setdefault(g, set()).add(r.id)
    assert max(map(len, groups.values())) < 300 and sum(map(len, groups.values())) == 1000 + more
    assert len({(a, b) for g in groups.values() for a in g for b in g if a < b < 900}) == 900 * 899 // 2


def test_pairs_of_blocks_find_the_same_near_duplicates(docs, monkeypatch):
    found = [Counter(map(tuple, near_duplicates(docs).collect()))]
    monkeypatch.setattr(near_text, "BAND_BLOCK", 2)
    monkeypatch.setattr(near_text, "SET_BLOCK", 2)
    found.append(Counter(map(tuple, near_duplicates(docs).collect())))
    assert found[0] == found[1]


def test_one_document_of_each_group_stays(docs):
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    again = near_duplicates(kept).where("not kept").count()
    assert again == 0 and kept.where("doc_id >= 200 or doc_id is null").count() == 7


def test_words_of_repeated_windows_go(docs, texts):
    first = {}
    for row in texts:
        w = words_of(row[1])
        for p in range(len(w) - 19):
            place = (row[0] if row[0] is not None else 1 << 62, p)
            first[tuple(w[p:p + 20])] = min(place, first.get(tuple(w[p:p + 20]), place))
    want = Counter()
    for row in texts:
        w = words_of(row[1])
        gone = np.zeros(len(w), bool)
        for p in range(len(w) - 19):
            gone[p:p + 20] |= first[tuple(w[p:p + 20])] < (row[0] if row[0] is not None else 1 << 62, p)
        want[row[0], len(w), int(gone.sum()), b" ".join(x for x, g in zip(w, gone) if not g)] += 1
    got = remove_repeats(docs)
    assert got.columns == ["doc_id", "text", "source", "kept", "n_words", "n_removed"]
    assert Counter((r.doc_id, r.n_words, r.n_removed, b" ".join(words_of(r.text))) for r in got.collect()) == want
    assert sum(n * k[2] for k, n in want.items()) > 500


def test_sources_reach_their_targets(docs, texts):
    sizes = Counter()
    for row in texts:
        sizes[row[2]] += len(words_of(row[1]))
    sources = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(sources)}
    target, open_ = {}, set(sources)
    while True:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] for s in over} if over else share
        open_ -= over
        if not over:
            break
    rows = docs.selectExpr("doc_id", "source", "cast(size(filter(split(text, '[ \\n\\t]+'), x -> x <> '')) as long) as size", "1 as rate")
    got = mix_sources(rows.fillna(0, ["size"])).toPandas()
    for source in sources:
        own = got[got.source.isna() if source is None else got.source == source]
        assert abs(own.target.iloc[0] - target[source]) < 1e-6 and abs(own.taken.sum() - target[source]) <= 1
    assert (got.taken <= 3 * got["size"].clip(lower=0)).all()
    copies = take_copies(docs)
    assert copies.columns == docs.columns
    assert abs(sum(len(words_of(r.text)) for r in copies.collect()) - sum(sizes.values())) <= len(sources)


def test_sequences_hold_every_token_once(docs, texts, monkeypatch):
    import os
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [np.array(tokenizer.encode(t[1] or "", add_special_tokens=False).ids + [1], "<u4") for t in texts]
    monkeypatch.setattr(packing, "BUCKET_BYTES", 4000)
    rows = pack_sequences(docs, length=128).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.offset == rows.groupby("sequence_id").length.cumsum() - rows.length).all()
    assert rows.groupby("sequence_id").length.sum().max() == 128
    assert rows.length.sum() == sum(map(len, ids))
    assert (rows.ids_crc32 == [zlib.crc32(x) for x in rows.ids]).all()
    for (doc, _), x in zip(((t[0], t[1]) for t in texts), ids):
        if sum(t[0] == doc for t in texts) == 1 and doc is not None:
            own = rows[rows.doc_id == doc].sort_values("start")
            assert b"".join(own.ids) == x.tobytes() and (own.doc_tokens == len(x)).all()


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert [f(none).count() for f in (near_duplicates, keep_one, remove_repeats, take_copies, pack_sequences)] == [0] * 5
