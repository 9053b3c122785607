"""Near-duplicate vectors by cosine, found with small-world graphs.

Vectors are dealt into shards with one graph each.  Every vector queries every shard.
Every graph is audited with queries made for it: sampled vectors, each turned until its cosine to
what it was is just the limit.  The graph's beam doubles until 99% of them find where they came
from.  So an audit has links to find however rare they are.  A beam full of links is widened to the whole shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.groups import connected, join_common, smallest_ids
from reelhouse.llm.small_world import BATCH, DEGREE, SmallWorld
from reelhouse.llm.tables import parts_for, stored
from reelhouse.llm.vectors import matrix, usable

SHARD_ROWS = 100_000
LEAST_SHARDS = 8
#: A graph is sent once for so many queries, which then take about as much room as the graph.
QUERIES_PER_TASK = 32_768
BEAM = 16
AUDITED = 512
RECALL = 0.99
#: Single-precision cosines may be off by this much; what is near the limit is verified in double precision.
MARGIN = 1e-4


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build(least: float):
    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [f for f in frames if len(f)]
        if held:
            for shard, rows in pd.concat(held).groupby("shard"):
                rows = rows.sort_values("key")
                vectors = _unit(matrix(rows["vector"]))
                graph = SmallWorld.build(vectors.astype(np.float32))
                yield pd.DataFrame({
                    "shard": [shard], "beam": [audited_beam(graph, least)],
                    "keys": [rows["key"].to_numpy(np.int64).tobytes()], "members": [rows["members"].to_numpy(np.int64).tobytes()],
                    "vectors": [vectors.tobytes()], "layers": [[x.tobytes() for x in graph.layers]]})
    return build


def _scan(graph: SmallWorld, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(queries @ graph.vectors.T >= least - MARGIN)


def audited_beam(graph: SmallWorld, least: float) -> int:
    """The beam at which ``RECALL`` of the vectors with a cosine of ``least`` to a query are found."""
    size, width = graph.vectors.shape
    wanted = np.unique(np.linspace(0, size - 1, AUDITED).astype(int))
    own = graph.vectors[wanted]
    turn = np.random.default_rng(size).normal(size=own.shape)
    turn -= np.einsum("ij,ij->i", turn, own)[:, None] * own
    turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-9)
    queries = (least * own + (1 - least ** 2) ** 0.5 * turn).astype(np.float32)
    beam = BEAM
    while beam < size and (graph.search(queries, beam)[0] == wanted[:, None]).any(1).mean() < RECALL:
        beam *= 2
    return beam


def linked(graph: SmallWorld, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector of the graph whose cosine may reach ``least``."""
    rows, found = [], []
    for at in range(0, len(queries), BATCH):
        own = queries[at:at + BATCH]
        full = np.arange(len(own))
        if beam < len(graph.vectors):
            ids, like = graph.search(own, beam)
            full = np.flatnonzero(like[:, -1] >= least - MARGIN)
            like[full] = -1
            r, c = np.nonzero(like >= least - MARGIN)
            rows.append(r + at)
            found.append(ids[r, c])
        r, c = _scan(graph, own[full], least)
        rows.append(full[r] + at)
        found.append(c)
    return np.concatenate(rows), np.concatenate(found)


def _link(least: float):
    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                keys, members = np.frombuffer(row.keys, np.int64), np.frombuffer(row.members, np.int64)
                vectors = np.frombuffer(row.vectors, np.float64).reshape(len(keys), -1)
                graph = SmallWorld(vectors.astype(np.float32), [np.frombuffer(x, np.int32).reshape(-1, 2 * DEGREE) for x in row.layers])
                own, queries = np.array(row.query_keys, np.int64), _unit(matrix(pd.Series(row.query_vectors)))
                width = min(queries.shape[1], vectors.shape[1])
                q, s = linked(graph, np.pad(queries[:, :width], ((0, 0), (0, vectors.shape[1] - width))).astype(np.float32), least, row.beam)
                good = np.concatenate([np.einsum("ij,ij->i", queries[q[i:i + 100_000], :width], vectors[s[i:i + 100_000], :width]) >= least
                                       for i in range(0, len(q), 100_000)] or [np.empty(0, bool)])
                good &= own[q] != keys[s]
                q, s = q[good], s[good]
                n = np.bincount(q, members[s], len(own)).astype(np.int64)
                node, label = connected(own[q], keys[s])
                yield pd.DataFrame({"a": np.concatenate([own[n > 0], node]), "b": np.concatenate([own[n > 0], label]),
                                    "n": np.concatenate([n[n > 0], np.zeros(len(node), np.int64)])})
    return link


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``least``, verified in double precision.

    Returns ``vec_id``, ``n_links`` (vectors linked directly), ``component_id`` (the smallest
    id of the group) and ``kept`` (whether it is the vector's own).  Vectors that are null, empty or
    zero, or have null or non-finite components, link with nothing.  Equal vectors are one node of
    the graphs.  Repeats of an id are further vectors with that id.  Other columns are ignored.
    """
    nonzero = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(nonzero, F.xxhash64("embedding")).alias("key"), "embedding")
    classes = stored(rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("members"), F.any_value("embedding").alias("vector")))
    total = classes.count()
    shards, groups = max(LEAST_SHARDS, parts_for(total, SHARD_ROWS)), parts_for(total, QUERIES_PER_TASK)
    deal = lambda n: F.pmod(F.xxhash64("key"), F.lit(n)).cast("int")
    graphs = stored(classes.withColumn("shard", deal(shards)).repartition(shards, "shard").select("shard", "key", "members", "vector")
                    .mapInPandas(_build(least), "shard int, beam int, keys binary, members binary, vectors binary, layers array<binary>"))
    queries = stored(classes.groupBy(deal(groups).alias("group")).agg(F.collect_list(F.struct("key", "vector")).alias("q")).select(
        "group", F.col("q.key").alias("query_keys"), F.col("q.vector").alias("query_vectors")))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    met = (graphs.withColumn("group", every(groups)).repartition(min(20_000, shards * groups), "shard", "group")
           .join(queries.withColumn("shard", every(shards)), ["shard", "group"]))
    found = stored(met.mapInPandas(_link(least), "a long, b long, n long"))

    counts = found.where("n > 0").groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("others"))
    facts = smallest_ids(classes.select("key", "first_id", "members"), found.where("a <> b").select("a", "b"), "key").join(
        counts, "key", "left").select("key", "members", "component_id", (F.coalesce("others", F.lit(0)) + F.col("members") - 1).alias("n_links"))
    return join_common(rows.drop("embedding"), facts, "key", vectors.count()).select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
