"""The trie of conversation prefixes, with totals over subtrees by centroid decomposition.

A node is a distinct sequence of first turns.  To add up values over all subtrees,
every component of the forest is split at its centroid, the deepest node with at least half of
the component's turns below it: what lies at or below the centroid is added to every node on the path from
there to the component's top, then the centroid is taken out.  The parts are split
in the same way, so the number of rounds grows with the logarithm of the largest
component, however long a conversation is.  Components too large for one task are
split by joins; the others are finished inside tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.groups import join_common
from reelhouse.llm.tables import parts_for, stored
from reelhouse.operators.stats import rank_within_groups

#: Larger components are split by joins.
TASK_NODES = 100_000
#: Hashes of prefixes run over this many turns at a time.
BLOCK_TURNS = 4096
ROOT = "named_struct('a', 0L, 'b', 0L)"
NODE = "struct<a:bigint,b:bigint>"


def ranked_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` from 1 and, instead of role and text, two hashes of them and the text's ``bytes``.

    Null turns come first; turns with the same number go by role and text.  Of a text,
    only its first 64 characters and its hashes are sorted.  Null roles and texts are empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.substring(text, 1, 64).alias("head"),
        F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit("second"), text, role).alias("y"), F.octet_length(text).cast("long").alias("bytes"))
    order = [F.col("turn").asc_nulls_first(), *map(F.asc, ("role", "head", "x", "y"))]
    return rank_within_groups(turns, ["conv_id"], order, "place").select("conv_id", "place", "x", "y", "bytes")


def with_shared_starts(turns: DataFrame, family: int = 5, most: int = 8) -> tuple[DataFrame, DataFrame]:
    """Conversations rebuilt so that those of a family start with the same turns.

    The first turns of each conversation, up to ``most`` by a checksum of its id, are
    replaced by those of the family's first id, if it exists.  Returns one row per
    conversation with its ``length``, and one per turn with its ``depth`` from 1.
    """
    ids = turns.groupBy("conv_id").agg(F.count("*").alias("members"))
    cut = (F.crc32(F.col("conv_id").cast("string")) % (most + 1)).cast("long")
    base = F.col("conv_id") - F.pmod("conv_id", F.lit(family))
    own = ids.withColumns({"cut": cut, "base": base})
    first = ids.select(F.col("conv_id").alias("base"), F.col("members").alias("_base"))
    shared = F.least("cut", F.coalesce("_base", F.lit(0)))
    convs = stored(own.join(first, "base", "left").withColumn("shared", shared).withColumn(
        "length", F.col("shared") + F.greatest(F.lit(0), F.col("members") - F.col("cut"))).drop("_base"))
    starts = turns.where(F.col("place") <= most).withColumnRenamed("conv_id", "base").join(
        convs.select("base", "conv_id", "cut", "length"), "base").where("place <= cut")
    total = convs.agg(F.sum("members")).first()[0] or 0
    rest = join_common(turns, convs.select("conv_id", "members", "cut", "shared", "length"), "conv_id", total).where("place > cut")
    columns = ["conv_id", "length", "x", "y", "bytes"]
    return convs.select("conv_id", "length"), starts.select(F.col("place").alias("depth"), *columns).unionByName(
        rest.select((F.col("place") - F.col("cut") + F.col("shared")).alias("depth"), *columns))


def prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's prefix as a ``node``, a hash of 128 bits over all turns up to it, and that of its ``parent``.

    Long conversations are hashed in blocks, so that no task has to hold one.
    """
    turns = turns.withColumns({"block": F.floor(F.col("depth") / BLOCK_TURNS), "a": F.xxhash64("depth", "x", "y"), "b": F.xxhash64("y", "depth", "x")})
    sums = [F.bit_xor("a").alias("before_a"), F.bit_xor("b").alias("before_b")]
    blocks = stored(turns.where(F.col("length") >= BLOCK_TURNS).groupBy("conv_id", "block").agg(*sums))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "block", *[F.bit_xor(c).over(earlier).alias(c) for c in ("before_a", "before_b")])
    none = F.lit(0).cast("long")
    turns = turns.where("block = 0").withColumns({"before_a": none, "before_b": none}).unionByName(
        turns.where("block > 0").join(blocks, ["conv_id", "block"]))
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    node = [F.bit_xor(c).over(so_far).bitwiseXOR(F.col(f"before_{c}")).alias(c) for c in ("a", "b")]
    return turns.select("conv_id", "depth", "length", "bytes", F.struct(*node).alias("node"), "a", "b").select(
        "conv_id", "depth", "length", "bytes", "node",
        F.struct(F.col("node.a").bitwiseXOR(F.col("a")).alias("a"), F.col("node.b").bitwiseXOR(F.col("b")).alias("b")).alias("parent"))


def _list_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of ids that end at one node, as text, from rows sorted by node and id."""
    for batch in batches:
        a, b, ids = (c.to_pylist() for c in batch.columns)
        edges = [0, *[i for i in range(1, len(a)) if (a[i], b[i]) != (a[i - 1], b[i - 1])], len(a)]
        runs = [(a[i], b[i], ids[i], ",".join(map(str, ids[i:j]))) for i, j in zip(edges, edges[1:]) if j > i]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*runs), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                                         names=["a", "b", "conv_id", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's runs joined by commas, read as a stream."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=["a", "b", "ends"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 ``ends`` of the ids that end there, ascending and joined by commas.

    Ids are sorted and joined by range, so a node at which very many conversations end is spread over tasks;
    only its finished text passes through one task, as a stream.
    """
    runs = ends.select("node.a", "node.b", "conv_id").repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    runs = runs.mapInArrow(_list_ids, "a long, b long, conv_id long, ids string")
    found = runs.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_hash_ids, "a long, b long, ends string")
    return found.select(F.struct("a", "b").alias("node"), "ends")


def centroid_totals(parent: list[int], weight: list[int], values: list[list[int]]) -> list[list[int]]:
    """Each list of ``values`` added up over the subtree of every node of a forest.

    Parents come before their children; a top has parent -1.  ``weight`` is what each
    node's subtree weighs, more than those of its children together.
    """
    n, parent, weight = len(parent), list(parent), list(weight)
    totals, top = [[0] * n for _ in values], list(range(n))
    for i, p in enumerate(parent):
        top[i] = i if p < 0 else top[p]
    left = list(range(n))
    while left:
        centroid = {}
        for i in left:
            if 2 * weight[i] >= weight[top[i]]:
                centroid[top[i]] = i
        below, sums = {}, {c: [0] * len(values) for c in centroid.values()}
        for i in left:
            c, p = centroid[top[i]], parent[i]
            if i == c or p == c or p in below:
                if i != c:
                    below[i] = i if p == c else below[p]
                for total, value in zip(range(len(values)), values):
                    sums[c][total] += value[i]
        for c, found in sums.items():
            i, heavy = c, weight[c]
            while i >= 0:
                for total, value in zip(totals, found):
                    total[i] += value
                weight[i] -= heavy
                i = parent[i]
        for i, t in below.items():
            top[i] = t
            if t == i:
                parent[i] = -1
        left = [i for i in left if i not in sums]
    return totals


def _finish(nodes: pa.Table) -> pa.Table:
    """Add the totals of whole components to their nodes."""
    nodes = nodes.sort_by("depth")
    key, up, tops = ([x and (x["a"], x["b"]) for x in nodes[c].to_pylist()] for c in ("node", "parent", "top"))
    place = {k: i for i, k in enumerate(key)}
    parent = [-1 if k == t else place[p] for k, p, t in zip(key, up, tops)]
    names = ("leaves", "saved")
    totals = centroid_totals(parent, nodes["weight"].to_pylist(), [nodes[f"own_{c}"].to_pylist() for c in names])
    for name, total in zip(names, totals):
        at = nodes.schema.get_field_index(name)
        nodes = nodes.set_column(at, nodes.schema.field(at), pa.array([a + b for a, b in zip(nodes[name].to_pylist(), total)], pa.int64()))
    return nodes


def _split(nodes: DataFrame, paths: DataFrame, large: DataFrame) -> DataFrame:
    """One round for all ``large`` components (top, heavy): add what their centroids hold to the paths above, and take them out."""
    halves = nodes.join(F.broadcast(large), "top").where("2 * weight >= heavy")
    centroids = stored(halves.groupBy("top").agg(F.max(F.struct("depth", "node", "conv_id", "weight")).alias("c")).select(
        "top", F.col("c.depth").alias("c_depth"), F.col("c.node").alias("c_node"), F.col("c.conv_id").alias("c_conv"), F.col("c.weight").alias("c_weight")))
    few = F.broadcast(centroids)
    below = paths.join(few, F.col("parent") == F.col("c_node")).select("conv_id", "top", "c_depth", F.col("node").alias("child"))
    moved = stored(nodes.join(below, ["conv_id", "top"], "left").withColumn("child", F.when(F.col("depth") > F.col("c_depth"), F.col("child"))).drop("c_depth"))
    under = moved.join(F.broadcast(centroids.select("top", "c_node")), "top").where("child is not null or node = c_node")
    sums = centroids.join(under.groupBy("top").agg(F.sum("own_leaves").alias("add_leaves"), F.sum("own_saved").alias("add_saved")), "top")
    sums = stored(sums.select("top", "c_node", "c_conv", "c_depth", "c_weight", "add_leaves", "add_saved"))
    above = paths.join(F.broadcast(sums), (F.col("conv_id") == F.col("c_conv")) & (F.col("depth") <= F.col("c_depth"))).select("node", *sums.columns)
    above = above.unionByName(sums.withColumn("node", F.expr(ROOT))).drop("c_conv", "c_depth")
    added = lambda c, by: F.col(c) + F.coalesce(by, F.lit(0))
    out = moved.join(above, ["node", "top"], "left").withColumns({
        "leaves": added("leaves", "add_leaves"), "saved": added("saved", "add_saved"), "weight": added("weight", -F.col("c_weight")),
        "top": F.when(F.col("child").isNotNull(), F.col("child")).when(~F.col("node").eqNullSafe(F.col("c_node")), F.col("top"))})
    return stored(out.select(*nodes.columns))


def subtree_totals(nodes: DataFrame, paths: DataFrame, task_nodes: int = TASK_NODES) -> DataFrame:
    """``nodes`` with ``leaves`` and ``saved``, their ``own_leaves`` and ``own_saved`` added up over each subtree."""
    zero = F.lit(0).cast("long")
    nodes = stored(nodes.withColumns({"leaves": zero, "saved": zero, "top": F.expr(ROOT)}))
    while True:
        sizes = nodes.where("top is not null").groupBy("top").agg(F.count("*").alias("n"), F.max("weight").alias("heavy"))
        large = stored(sizes.where(F.col("n") > task_nodes).select("top", "heavy"))
        if large.isEmpty():
            break
        nodes = _split(nodes, paths, large)
    rest = nodes.where("top is not null")
    buckets = parts_for(rest.count(), task_nodes)
    finished = rest.groupBy(F.pmod(F.xxhash64("top"), F.lit(buckets))).applyInArrow(_finish, rest.schema)
    return finished.unionByName(nodes.where("top is null")).drop("top")


def prefix_trie(conversations: DataFrame, family: int = 5, most: int = 8, task_nodes: int = TASK_NODES) -> DataFrame:
    """One row for every distinct sequence of first turns of the rebuilt ``conversations``.

    Conversations are rebuilt by :func:`with_shared_starts`.  Returns ``conv_id`` (the
    smallest of the node's conversations), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes of turns that need not be
    stored again, over the subtree) and ``ends_sha256`` of the ids that end at the node.

    Null turns come first, null roles and texts are empty, repeated rows are turns of their own, and
    rows without a ``conv_id`` are left out.  An empty table gives no node.  Other columns are ignored.
    """
    convs, turns = with_shared_starts(stored(ranked_turns(conversations)), family, most)
    paths = stored(prefixes(turns))
    below = F.col("length") - F.col("depth") + 1
    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("bytes").alias("bytes"),
        F.count("*").alias("n_convs"), F.sum(below).alias("weight"))
    root = convs.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum(F.col("length") + 1).alias("weight")).where("n_convs > 0")
    zero = F.lit(0).cast("long")
    nodes = stored(nodes.unionByName(root.withColumns({"node": F.expr(ROOT), "depth": zero, "parent": F.lit(None).cast(NODE), "bytes": zero})))

    children = stored(nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("members")))
    counted = nodes.join(children.select(F.col("parent").alias("node"), F.col("members").alias("n_children")), "node", "left").fillna(0, ["n_children"])
    counted = counted.withColumns({"own_leaves": (F.col("n_children") == 0).cast("long"), "own_saved": (F.col("n_convs") - 1) * F.col("bytes")}).drop("bytes")
    totals = subtree_totals(counted, paths, task_nodes)

    parents = children.join(nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    named = join_common(totals, parents, "parent", nodes.count())
    ends = paths.where("depth = length").select("node", "conv_id").unionByName(convs.where("length = 0").select(F.expr(ROOT).alias("node"), "conv_id"))
    return named.join(end_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
