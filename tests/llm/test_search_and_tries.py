"""Ranked search, prefix tries and toxicity against brute force; texts and turns here are made up for the test."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelhouse.llm import queries
from reelhouse.llm.prefix_trie import centroid_totals, prefix_trie
from reelhouse.llm.ranked_search import best_documents
from reelhouse.llm.tables import table
from reelhouse.llm.toxicity import Lexicon, lexicon, score_toxicity, train
from reelhouse.llm.terms import terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {i: i + 32 for i in range(65, 91)}


def ranked_by_hand(docs, items, k):
    """All scores of all documents, as plain integers."""
    counts = [(doc, Counter(TERM.findall((text or "").translate(FOLD)))) for doc, text in docs]
    lengths = [c.total() for _, c in counts]
    documents, total, holding = sum(n > 0 for n in lengths), sum(lengths), Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        wanted, scores = Counter(TERM.findall((text or "").translate(FOLD))), []
        for (doc, c), n in zip(counts, lengths):
            m = 75 + (25 * n * documents) // total if total else 0
            score = sum(r * math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m))
                        for t, r in wanted.items() if c[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_finds_the_highest_scores(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        docs, items = table(spark, folder, "documents"), table(spark, folder, "benchmark")
        got = sorted(map(tuple, best_documents(docs, items).collect()))
        rows = set(map(tuple, items.select("item_id", "text").collect()))
        assert got == ranked_by_hand([tuple(r) for r in docs.select("doc_id", "text").collect()], rows, 20)


def test_search_keeps_ties_by_id_and_takes_odd_rows(spark):
    docs = [(i, "Red fox" if i % 2 else "red FOX!") for i in range(60)] + [(100, None), (101, ""), (102, "..."), (103, "fox " * 3000), (104, "É é ñ1"), (105, "red red red")]
    items = [(1, "fox fox red"), (2, "É"), (3, None), (4, "?"), (5, "unseen words"), (6, "é 1 N1")]
    got = best_documents(spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, rank int").repartition(5),
                         spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert sorted(map(tuple, got.collect())) == ranked_by_hand(docs, items, 7)
    assert best_documents(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def trie_by_hand(turns):
    """Every prefix of every rebuilt conversation in one dictionary."""
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            text = text or ""
            own[conv].append(((turn is not None, turn or 0), role or "", text[:64], text))
    own = {c: [x[1::2] for x in sorted(t)] for c, t in own.items()}
    members = defaultdict(list)
    rebuilt = {}
    for c, t in own.items():
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = tuple(own.get(c - c % 5, [])[:h] + t[h:])
        for d in range(len(rebuilt[c]) + 1):
            members[rebuilt[c][:d]].append(c)
    children = Counter(n[:-1] for n in members if n)
    leaves, saved = Counter(), Counter()
    for n, m in members.items():
        for d in range(len(n) + 1):
            leaves[n[:d]] += not children[n]
            saved[n[:d]] += (len(m) - 1) * len(n[-1][1].encode()) if n else 0
    ends = lambda n: ",".join(map(str, sorted(c for c in members[n] if rebuilt[c] == n)))
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n],
                   hashlib.sha256(ends(n).encode()).hexdigest()) for n, m in members.items())


def trie_rows(df):
    return sorted(tuple(-1 if x is None else x for x in r) for r in df.collect())


def test_trie_of_the_conversations(spark, sf_small, odd_dir):
    assert trie_rows(queries.conversation_prefixes(spark, sf_small)) == trie_by_hand(
        [tuple(r) for r in table(spark, sf_small, "conversations").select("conv_id", "turn", "role", "text").collect()])
    odd = table(spark, odd_dir, "conversations")
    assert trie_rows(prefix_trie(odd)) == trie_by_hand([tuple(r) for r in odd.select("conv_id", "turn", "role", "text").collect()])


def test_trie_with_large_components_and_a_long_conversation(spark):
    turns = [(c, t, "user", f"turn {t}" if c % 3 else f"turn {t} {c % 7}") for c in range(40) for t in range(c % 6)]
    turns += [(1000, t, None, f"long {t}") for t in range(9000)] + [(1001, t, "", f"long {t}") for t in range(5000)] + [(None, 1, "user", "lost"), (77, None, "user", None)]
    df = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, depth int")
    short = [t for t in turns if t[0] is None or t[0] < 1000]
    assert trie_rows(prefix_trie(df.where("conv_id is null or conv_id < 1000"), task_nodes=10)) == trie_by_hand(short)
    got = {(r.conv_id, r.depth): r for r in prefix_trie(df, task_nodes=2000).where("conv_id >= 1000").collect()}
    assert len(got) == 9000 and got[1000, 1].n_leaves == 1 and got[1000, 5000].n_convs == 2 and got[1000, 5001].n_convs == 1
    assert got[1000, 4990].saved_tokens == sum(len(f"long {t}") for t in range(4989, 5000))
    assert prefix_trie(df.limit(0)).count() == 0


def test_centroid_totals_of_random_forests():
    draw = np.random.default_rng(3)
    parent = [-1] * 3 + [int(draw.integers(max(0, i - 4), i)) for i in range(3, 500)]
    value, total, weight = [int(x) for x in draw.integers(0, 9, 500)], None, [1] * 500
    total = list(value)
    for i in range(499, 2, -1):
        total[parent[i]] += total[i]
        weight[parent[i]] += weight[i]
    assert centroid_totals(parent, weight, [value]) == [total]


def test_network_gradients_match_differences():
    words = ["alpha beta gamma delta insult", "alpha gamma beta", "insult beta", "beta delta"] * 5
    net = train(words, np.array([True, False, True, False] * 5))
    part = next(terms(words[:4]))
    _, first, term = np.unique(part.hashes, return_index=True, return_inverse=True)
    own: Lexicon = lexicon(part.data, part.hashes[first], part.starts[first])
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    inputs, columns = net.inputs(own).astype(float), np.full((32, 1), len(first))
    columns[:5, 0] = term[:5]
    keep = []
    net.run(inputs, columns, keep)
    change, _ = net.gradients(inputs, columns, np.ones(1), keep)
    for name in ("recur", "drive", "offset", "look", "heed", "judge"):
        at = np.unravel_index(np.abs(change[name]).argmax(), change[name].shape)
        before, found = net.weights[name][at], []
        for step in (1e-3, -1e-3):
            net.weights[name][at] = before + step
            found.append(float(net.run(inputs, columns)[0]))
        net.weights[name][at] = before
        assert (found[0] - found[1]) / 2e-3 == pytest.approx(change[name][at], rel=0.02)


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.toxic for r in table(spark, folder, "labels").collect()}
    rows = [r for r in queries.document_toxicity(spark, folder).where("held_out").collect() if r.doc_id in labels]
    caught = [r.predicted for r in rows if labels[r.doc_id] == 1]
    wrong = [r.predicted for r in rows if labels[r.doc_id] == 0]
    assert np.mean(caught) > 0.85 and np.mean(wrong) < 0.03


def test_toxicity_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, "a b", 0.5), (2, None, 0.1), (3, "", 0.2)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    got = score_toxicity(docs, labels, docs.doc_id > 0).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, False, 0.0, 0), (2, False, 0.0, 0), (3, False, 0.0, 0)]
    assert score_toxicity(docs.limit(0), labels, docs.doc_id > 0).count() == 0
