"""Approximate nearest neighbours with a forest of random-projection trees.

Trees are fitted on a bounded sample; every vector is then put in one leaf of each
tree. A query walks all trees with one priority queue, ordered by how far it is
from the planes it has not crossed, until it has enough leaves. The vectors in its
leaves are compared exactly, leaf by leaf, and only each leaf's best are kept.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import sized, stored


@dataclass(frozen=True)
class Forest:
    """``sample``: vectors that the trees are fitted on, at most; ``leaf``: those of
    them in a leaf, at most; ``share``: part of all trees' leaves that a query
    visits, one for each tree at least; ``block``: vectors of one leaf that a task
    compares at once, about. Vectors without clusters need a large share: with the
    defaults, 64 random dimensions are found with a recall above 0.9."""

    trees: int = 12
    sample: int = 20_000
    leaf: int = 256
    share: float = 0.08
    block: int = 20_000
    seed: int = 7


@dataclass(frozen=True)
class Tree:
    """Inner nodes have a plane (``normals``, ``offsets``) and two children; a
    negative child ``-1 - k`` is leaf k."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray


def grow(points: np.ndarray, leaf: int, rng: np.random.Generator) -> Tree:
    """Split by the plane between two random points until ``leaf`` or fewer are
    left; where that doesn't part them evenly, at the median of the projection."""
    normals, offsets, children, leaves = [], [], [], 0
    todo = [(np.arange(len(points)), None, 0)]
    while todo:
        rows, parent, side = todo.pop()
        own = points[rows]
        split = None
        if len(rows) > leaf:
            a, b = own[rng.choice(len(rows), 2, replace=False)]
            normal = a - b if np.abs(a - b).max() > 1e-9 else rng.normal(size=own.shape[1])
            normal = normal / np.linalg.norm(normal)
            at = own @ normal
            offset = float((a + b) @ normal / 2)
            if not 0.2 < (at > offset).mean() < 0.8:
                offset = float(np.median(at))
            split = at > offset
        if split is None or split.all() or not split.any():
            node = -1 - leaves
            leaves += 1
        else:
            node = len(normals)
            normals.append(normal)
            offsets.append(offset)
            children.append([0, 0])
            todo += [(rows[~split], node, 0), (rows[split], node, 1)]
        if parent is not None:
            children[parent][side] = node
    return Tree(np.array(normals).reshape(len(normals), points.shape[1]), np.array(offsets), np.array(children).reshape(-1, 2))


def leaf_of(tree: Tree, points: np.ndarray) -> np.ndarray:
    """The leaf that each point falls into."""
    node = np.zeros(len(points), np.int64) if len(tree.normals) else np.full(len(points), -1)
    while (inner := np.flatnonzero(node >= 0)).size:
        at = node[inner]
        side = np.einsum("ij,ij->i", points[inner], tree.normals[at]) > tree.offsets[at]
        node[inner] = tree.children[at, side.astype(int)]
    return -1 - node


def nearest_leaves(trees: list[Tree], point: np.ndarray, count: int) -> list[tuple[int, int]]:
    """(tree, leaf) of the ``count`` leaves that the shared queue reaches first."""
    margins = [t.normals @ point - t.offsets for t in trees]
    queue = [(0.0, k, 0 if len(t.normals) else -1) for k, t in enumerate(trees)]
    found = []
    while queue and len(found) < count:
        away, k, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[k][node]
            near = int(margin > 0)
            heapq.heappush(queue, (max(away, abs(margin)), k, int(trees[k].children[node, 1 - near])))
            node = int(trees[k].children[node, near])
        found.append((k, -1 - node))
    return found


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def search(vectors: DataFrame, is_query, k: int = 5, like: Forest = Forest(), vec_id: str = "vec_id",
           embedding: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows by cosine for each row for which the condition
    ``is_query`` holds: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    cosine in double precision; ties go to the smaller id. With fewer candidates,
    all that were found.

    Vectors that are null, zero, or hold a null, infinite or undefined component
    take no part, nor do those of another length than most. Of rows with one id and
    equal vectors one counts. Equal vectors with different ids are compared once:
    only their ``k + 1`` smallest ids can be among the nearest."""
    vector = F.col(embedding).cast("array<double>")
    usable = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0) & F.col(vec_id).isNotNull())
    rows = vectors.where(usable).select(F.col(vec_id).cast("bigint").alias("_id"), F.col(embedding).alias("_v"),
                                        is_query.alias("_asks"))
    size = rows.groupBy(F.size("_v").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "size").first()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("_v") == size["size"]).dropDuplicates(["_id", "_v"])
    share = min(1.0, like.sample / size["n"])
    # The sample is bounded whatever the table's size.
    sample = (rows.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < share * (1 << 20)).select("_v")
                  .limit(2 * like.sample).toArrow())
    rng = np.random.default_rng(like.seed)
    points = np.unique(_unit(_matrix(sample["_v"])), axis=0) if len(sample) else np.zeros((0, size["size"]))
    trees = [grow(points, like.leaf, rng) for _ in range(like.trees)]

    def keyed(walk):
        def run(batches):
            for batch in batches:
                if batch.num_rows:
                    tree, leaf, at = walk(_unit(_matrix(batch.column("_v"))))
                    yield pa.RecordBatch.from_arrays([pa.array(tree, pa.int32()), pa.array(leaf, pa.int32()),
                                                      *[c.take(pa.array(at)) for c in batch.columns]],
                                                     ["_tree", "_leaf", "_id", "_v"])
        return run

    def into_leaves(points):
        leaves = [leaf_of(t, points) for t in trees]
        return (np.repeat(np.arange(len(trees)), len(points)), np.concatenate(leaves), np.tile(np.arange(len(points)), len(trees)))

    leaves = max(like.trees, int(like.share * sum(len(t.normals) + 1 for t in trees)))

    def to_visit(points):
        visits = [(*leaf, i) for i, p in enumerate(points) for leaf in nearest_leaves(trees, p, leaves)]
        return tuple(np.array(visits).T)

    schema = f"_tree int, _leaf int, _id bigint, _v {rows.schema['_v'].dataType.simpleString()}"
    copies = Window.partitionBy("_v").orderBy("_id")
    distinct = rows.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1)
    placed = stored(distinct.select("_id", "_v").mapInArrow(keyed(into_leaves), schema), "leaves")
    # A leaf with many vectors is compared in blocks; there are few leaves.
    blocks = sized(stored(placed.groupBy("_tree", "_leaf").agg(F.ceil(F.count(F.lit(1)) / like.block).cast("int").alias("_blocks")),
                          "blocks"))
    asked = (rows.where("_asks").select("_id", "_v").mapInArrow(keyed(to_visit), schema).join(blocks, ["_tree", "_leaf"])
                 .withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    split = blocks.select(*[F.col(c).alias(c) for c in blocks.columns])  # apart from the columns of ``asked``
    held = placed.join(split, ["_tree", "_leaf"]).withColumn("_block", F.pmod(F.hash("_id"), F.col("_blocks")))

    def compare(queries: pa.Table, leaf: pa.Table) -> pa.Table:
        out = {"_query": [], "_id": [], "_score": []}
        if len(queries) and len(leaf):
            ids, points = leaf["_id"].to_numpy(), _matrix(leaf["_v"])
            norms = np.sqrt((points * points).sum(axis=1))
            for name, q in zip(queries["_id"].to_pylist(), _matrix(queries["_v"])):
                # Summed in one order for every row, so equal vectors get equal scores.
                score = (points * q).sum(axis=1) / (norms * np.sqrt((q * q).sum()))
                best = np.lexsort((ids, -score))
                best = best[ids[best] != name][:k]
                out["_query"] += [name] * len(best)
                out["_id"] += ids[best].tolist()
                out["_score"] += score[best].tolist()
        return pa.table({"_query": pa.array(out["_query"], pa.int64()), "_id": pa.array(out["_id"], pa.int64()),
                         "_score": pa.array(out["_score"], pa.float64())})

    by = ["_tree", "_leaf", "_block"]
    found = (asked.groupBy(*by).cogroup(held.groupBy(*by)).applyInArrow(compare, "_query bigint, _id bigint, _score double")
                  .groupBy("_query", "_id").agg(F.max("_score").alias("_score")))
    rank = F.row_number().over(Window.partitionBy("_query").orderBy(F.desc("_score"), "_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("_query").alias("query_id"), "rank", F.col("_id").alias("vec_id"), F.col("_score").alias("score"))
