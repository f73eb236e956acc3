"""Near-duplicate classes by an exact Jaccard join of word n-gram sets.

Two documents are linked when the Jaccard similarity of their sets of distinct
n-word shingles reaches a threshold. No link is lost:

1. Every set gets a key (equal sets, equal keys), so copies count as one.
2. The shingles of all sets have one global order: a hash picks a share of them
   that comes first, the rarer before the more frequent; the rest follow by hash.
   Two similar sets must share a shingle within their first ``n - need + 1``
   (prefix filter). Shingles of one set only link nothing, and as they stand
   first, the prefix of most documents consists of them: those documents leave.
3. Sets that share a prefix shingle fall into one cluster (connected components).
4. Each cluster is joined exactly with a prefix tree of its ordered sets. The
   walk carries the overlaps of all sets with the path so far, so sets with a
   common beginning share that work, and leaves a subtree once the remaining
   length can't lift any overlap to what is needed.

A cluster too large for one task is joined in blocks; only sets outside its
largest class then meet the other blocks, since sets already in one class need
no further link.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.storage import in_small_batches, sized, stored
from starloom.llm.textarrays import mix, shingle_sets

BLOCK_SETS = 1 << 14
_SETS = "_row_id {id}, _print bigint, _n bigint, _key bigint, _first int, _need int, _tokens array<bigint>"


@dataclass(frozen=True)
class Similarity:
    """``percent`` * union <= 100 * intersection of ``words``-word shingle sets."""

    words: int = 5
    percent: int = 80

    def prefix(self, n: int) -> int:
        """So many first shingles of a set of n must hold a shared one."""
        return n + (-self.percent * n // 100) + 1

    @property
    def leading(self) -> int:
        """Shingles with a smaller hash come first in the global order: twice
        the share that a prefix takes, to hold enough that are unique."""
        return min((1 << 64) - 1, (1 << 64) * 2 * (100 - self.percent) // 100)


def set_key(tokens: np.ndarray) -> int:
    """One signed 64-bit key for a sorted set."""
    at = np.arange(1, len(tokens) + 1, dtype=np.uint64)
    return int(mix(np.bitwise_xor.reduce(mix(tokens + at * np.uint64(0x9E3779B97F4A7C15)), keepdims=True)).view(np.int64)[0])


def _prefixes(like: Similarity):
    """Arrow batches of (id, text, its hash) to one row per document with its set's size
    and key, and the shingles that can stand in its prefix. A set that the task
    has met before gets no shingles again."""
    def run(batches):
        met = set()
        limit = np.uint64(like.leading)
        for batch in batches:
            sizes, keys, firsts, needs, tokens = [], [], [], [], []
            for own in shingle_sets(batch.column(1), like.words):
                n = len(own)
                key = set_key(own) if n else None
                need, first = (like.prefix(n), int(np.searchsorted(own, limit))) if n else (0, 0)
                sizes.append(n)
                keys.append(key)
                firsts.append(first)
                needs.append(need)
                tokens.append(own[:0] if key in met else own[:max(first, need)])
                met.add(key)
            bounds = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
            flat = np.concatenate([*tokens, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(firsts, pa.int32()),
                 pa.array(needs, pa.int32()), pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))],
                ["_row_id", "_print", "_n", "_key", "_first", "_need", "_tokens"])
    return run


def _candidates(sets: DataFrame, like: Similarity) -> DataFrame:
    """``node`` and ``component``: clusters of set keys that share a prefix shingle."""
    signed = F.lit(like.leading - (1 << 64) if like.leading >= 1 << 63 else like.leading)
    # Hashes are unsigned, columns are signed: flipping the top bit keeps the order.
    flip = F.lit(-(1 << 63))
    # Most shingles are of one set only: nothing but the two hashes moves before they are gone.
    posting = sets.select("_key", F.explode("_tokens").alias("token"))
    shared = posting.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    leading = F.col("token").bitwiseXOR(flip) < signed.bitwiseXOR(flip)
    sizes = sets.where("_n > 0").select("_key", "_first", "_need").dropDuplicates(["_key"])
    met = (posting.join(shared, "token").repartition("_key").dropDuplicates(["_key", "token"])
                  .join(sizes, "_key").withColumn("late", ~leading))
    of_set = Window.partitionBy("_key")
    unique = F.col("_first") - F.sum(F.when(~F.col("late"), 1).otherwise(0)).over(of_set)
    place = F.row_number().over(of_set.orderBy("late", "df", "token"))
    prefix = stored(met.withColumn("unique", unique).withColumn("place", place)
                       .where(F.col("late") | (F.col("place") + F.col("unique") <= F.col("_need")))
                       .select("token", "_key"), "prefixes")
    hubs = prefix.groupBy("token").agg(F.min("_key").alias("hub"), F.max("_key").alias("other")).where("hub < other")
    return connected_components(prefix.join(hubs, "token"), "hub", "_key")


def classes(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest index of its class: sets reachable by links."""
    count = len(sets)
    label = np.arange(count)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(label, sizes)
    _, token, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Frequent shingles first: similar sets then share long beginnings.
    order = np.argsort(-often, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    common = often[token] > 1
    token, owner = rank[token[common]], owner[common]
    by_token = np.argsort(token, kind="stable")
    holders = owner[by_token]
    starts = np.searchsorted(token[by_token], np.arange(len(order) + 1))
    by_set = np.lexsort((token, owner))
    rows = np.split(token[by_set], np.searchsorted(owner[by_set], label[1:]))
    longest = max(map(len, rows))

    def overlaps(tokens: np.ndarray) -> np.ndarray:
        if not len(tokens):
            return np.zeros(count, np.int64)
        return np.bincount(np.concatenate([holders[starts[t]:starts[t + 1]] for t in tokens]), minlength=count)

    path = [(0, np.zeros(count, np.int64))]
    last, left = np.zeros(0, np.int64), None
    for i in sorted(range(count), key=lambda i: rows[i].astype(">u4").tobytes()):
        row = rows[i]
        k = min(len(row), len(last))
        differ = np.flatnonzero(row[:k] != last[:k])
        fork = int(differ[0]) if len(differ) else k
        last = row
        if left is not None and fork >= left:
            continue
        left = None
        while path[-1][0] > fork:
            path.pop()
        depth, have = path[-1]
        if fork > depth:
            have = have + overlaps(row[depth:fork])
            path.append((fork, have))
            # The best that any set below this node can reach with any other.
            reach = np.minimum(have + longest - fork, sizes)
            if not (reach * (100 + percent) >= percent * (sizes + np.maximum(fork, 1))).any():
                left = fork
                continue
        hope = (have + len(row) - fork) * (100 + percent) >= percent * (sizes + sizes[i])
        hope[i] = False
        if not hope.any():
            continue
        have = have + overlaps(row[fork:])
        linked = (have * (100 + percent) >= percent * (sizes + sizes[i])) & hope
        linked[i] = True
        met = np.unique(label[linked])
        if len(met) > 1:
            label[np.isin(label, met)] = met[0]
    return label


def _join_cluster(like: Similarity):
    """A group's (key, text) rows to links between each set and its class."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys = table["_key"].to_numpy()
        sets = {}
        for column in table["text"].chunks:
            for own in shingle_sets(column, like.words):
                if len(own):
                    sets[set_key(own)] = own
        # Rows that share a row's id but not its text bring other sets; they go.
        mine = sorted(sets.keys() & set(keys.tolist()))
        if not mine:
            return pa.table({"_key": pa.array([], pa.int64()), "_class": pa.array([], pa.int64())})
        label = classes([sets[k] for k in mine], like.percent)
        return pa.table({"_key": pa.array(mine, pa.int64()), "_class": pa.array([mine[i] for i in label], pa.int64())})
    return run


def _weight(block_shingles: int):
    """What a set counts for in a block. The work on short sets grows with the square of
    their number, so a block takes :data:`BLOCK_SETS` at most."""
    return F.greatest("_n", F.lit(block_shingles // BLOCK_SETS))


def _links(texts: DataFrame, by: list[str], like: Similarity) -> DataFrame:
    return texts.groupBy(*by).applyInArrow(_join_cluster(like), "_key bigint, _class bigint")


def near_duplicates(docs: DataFrame, like: Similarity = Similarity(), doc_id: str = "doc_id", text: str = "text",
                    block_shingles: int = 1 << 21) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` (its type kept), ``n_shingles``
    and ``component_id``, the smallest doc_id reachable by links, its own
    included. Other columns are not read.

    A null or wordless text has no shingles and is linked with nothing; its
    component is its own id. Texts with equal sets are linked. A null id is never
    the smallest one; a class without any other has a null component. Repeated rows stay
    repeated; rows with one id and different texts count as different documents.
    An empty table gives an empty result. Sets are told apart by 64-bit hashes.
    ``block_shingles`` bounds what one task joins at once."""
    id_type = docs.schema[doc_id].dataType.simpleString()
    read = in_small_batches(docs).select(F.col(doc_id).alias("_row_id"), F.col(text).alias("text"),
                                         F.xxhash64(text).alias("_print"))
    sets = stored(read.mapInArrow(_prefixes(like), _SETS.format(id=id_type)), "sets")
    clusters = _candidates(sets, like)
    # One document stands for each set.
    stands = (sets.join(clusters.withColumnRenamed("node", "_key"), "_key").groupBy("_key", "component")
                  .agg(F.min(F.struct("_row_id", "_print")).alias("_one"), F.max("_n").alias("_n"))
                  .select("_key", "component", "_n", F.col("_one._row_id").alias("_one_id"), F.col("_one._print").alias("_one_print")))
    stands = stored(stands, "clusters")
    split = (stands.groupBy("component").agg(F.sum(_weight(block_shingles)).alias("_sum"))
                   .select("component", F.ceil(F.col("_sum") / block_shingles).cast("int").alias("_blocks")))
    stands = stored(stands.join(split, "component")
                          .withColumn("_block", F.pmod(F.hash("_key"), F.col("_blocks"))), "blocks")
    # Large clusters are few: texts are read again only for the sets in clusters.
    # A text is known by its hash too, as ids may be shared or missing.
    same = (F.col("_print") == F.col("_one_print")) & F.col("_row_id").eqNullSafe(F.col("_one_id"))
    texts = read.join(sized(stands), same).select("_key", "component", "_block", "_blocks", "text")
    links = stored(_links(texts, ["component", "_block"], like), "classes")
    if not stands.where("_blocks > 1").isEmpty():
        links = links.unionByName(_across_blocks(texts, stands, links, like, block_shingles))
    found = connected_components(links, "_key", "_class")
    member = (sets.join(found.select(F.col("node").alias("_key"), "component"), "_key", "left")
                  .select("_row_id", "_n", F.coalesce("component", "_key").alias("component")))
    smallest = member.where("component is not null").groupBy("component").agg(F.min("_row_id").alias("_least"))
    return member.join(smallest, "component", "left").select(
        F.col("_row_id").alias(doc_id), F.col("_n").alias("n_shingles"),
        F.coalesce("_least", "_row_id").alias("component_id"))


def _across_blocks(texts: DataFrame, stands: DataFrame, links: DataFrame, like: Similarity,
                   block_shingles: int) -> DataFrame:
    """Links between blocks of one cluster. Sets outside the cluster's largest
    class so far, in portions, meet every block."""
    label = connected_components(links, "_key", "_class").select(F.col("node").alias("_key"),
                                                                 F.col("component").alias("_label"))
    large = stands.where("_blocks > 1").join(label, "_key", "left").withColumn(
        "_label", F.coalesce("_label", "_key"))
    most = (large.groupBy("component", "_label").agg(F.count(F.lit(1)).alias("rows"))
                 .groupBy("component").agg(F.max_by("_label", F.struct("rows", "_label")).alias("_most")))
    outside = stored(large.join(most, "component").where("_label != _most")
                          .select("_key", "component", "_n", "_blocks"), "outside")
    portions = outside.groupBy("component").agg(
        F.ceil(F.sum(_weight(block_shingles)) / block_shingles).cast("int").alias("_portions"))
    outside = outside.join(portions, "component").withColumn(
        "_portion", F.pmod(F.hash("_key", F.lit(1)), F.col("_portions")))
    wide = texts.where("_blocks > 1")
    blocks = (wide.join(portions, "component")
                  .withColumn("_portion", F.explode(F.sequence(F.lit(0), F.col("_portions") - 1))))
    visits = (wide.join(outside.select("_key", "_portion"), "_key")
                  .withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    columns = ["_key", "component", "_block", "_portion", "text"]
    return stored(_links(blocks.select(*columns).unionByName(visits.select(*columns)),
                         ["component", "_block", "_portion"], like), "classes")
