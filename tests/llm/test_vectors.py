"""Operators on vectors against brute force, on vectors made up for the tests."""

import numpy as np
import pytest

from reelhouse.llm.near_vectors import audited_beam, linked, near_vectors
from reelhouse.llm.small_world import SmallWorld
from reelhouse.llm.top_scores import strips, top_scores

SCHEMA = "vec_id long, embedding array<float>, kept string"


@pytest.fixture(scope="module")
def vectors():
    chance = np.random.default_rng(3)
    base = chance.normal(size=(400, 16))
    base[100:220] = base[100] + 0.05 * chance.normal(size=(120, 16))
    base[220:260] = base[220]
    base[260:300] = base[300:340] + 0.1 * chance.normal(size=(40, 16))
    return (base / np.linalg.norm(base, axis=1, keepdims=True)).astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(1000, None, "x"), (1001, [0.0] * 16, "x"), (1002, [None] * 16, "x"), (1003, [float("nan")] * 16, "x"), (1004, [], "x")]
    return spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)] + odd, SCHEMA)


def test_links_and_groups_equal_a_comparison_of_all_pairs(table, vectors):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    label = np.arange(len(unit))
    for _ in range(len(unit)):
        label = np.where(links, label, len(unit)).min(1)
    rows = near_vectors(table).toPandas().sort_values("vec_id")
    assert rows.n_links.tolist() == [*(links.sum(1) - 1), 0, 0, 0, 0, 0]
    assert rows.component_id.tolist() == [*label, 1000, 1001, 1002, 1003, 1004]
    assert (rows.kept == (rows.vec_id == rows.component_id)).all()


def test_rare_links_are_found_at_the_audited_beam():
    chance = np.random.default_rng(8)
    base = chance.normal(size=(8000, 48))
    base[:300] = base[300:600] + 0.3 * chance.normal(size=(300, 48))
    unit = chance.permutation(base / np.linalg.norm(base, axis=1, keepdims=True)).astype(np.float32)
    graph = SmallWorld.build(unit)
    true = set(zip(*np.nonzero(unit @ unit.T >= 0.95)))
    assert len(true) > len(unit) + 300
    found = set(zip(*linked(graph, unit, 0.95, audited_beam(graph, 0.95))))
    missed = {(a, b) for a, b in true - found if a != b}
    assert len(missed) <= 0.01 * (len(true) - len(unit))
    # Without its lowest links a graph can't be searched, and the audit widens the beam to the whole of it.
    graph.layers[0][:] = -1
    assert audited_beam(graph, 0.95) >= len(unit)


def test_top_scores_are_exact_with_ties_to_the_smaller_id(table, vectors):
    whole = np.floor(64 * vectors.astype(float)).astype(int)
    rows = top_scores(table, table.vec_id % 20 == 0, k=7).where("query_id < 1000 and vec_id < 1000").collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in rows}
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:7]
        assert [got[q, k + 1] for k in range(7)] == [(i, scores[i]) for i in best]


def test_repeated_strips_are_not_broadcast_and_tasks_stay_few(table, vectors, monkeypatch):
    for name, value in (("BLOCK_ROWS", 64), ("QUERIES_PER_GROUP", 4), ("MOST_TASKS", 9)):
        monkeypatch.setattr(f"reelhouse.llm.top_scores.{name}", value)
    found = top_scores(table, table.vec_id % 20 == 0, k=3)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert all(down * across <= 9 for down, across in (strips(b, g) for b in (1, 5, 900) for g in (1, 7, 1500)))
    whole = np.floor(64 * vectors.astype(float)).astype(int)
    got = {(r.query_id, r["rank"]): r.score for r in found.where("query_id < 400").collect()}
    for q in range(0, 400, 20):
        assert got[q, 1] >= np.delete(whole @ whole[q], q).max()


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_vectors(none).count() == 0 and top_scores(none, none.vec_id > 0).count() == 0
