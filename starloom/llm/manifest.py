"""A Merkle manifest of a dataset, and the check of every row against it.

Rows are leaves. The leaves of each group (a source, say) form a tree in which every
``FAN_OUT`` neighbours become one node, up to the group's root; the groups' roots form
a tree of the same kind, up to the root of the dataset. All levels are stored as node
rows that name their parent. A recursive query climbs from each row to the root: it
appends the siblings on the way and folds the hash of the row as it is found now.

Leaves below one node of level ``BAND`` form a band, share all siblings above it and
lie in one row, in which their lower siblings are found. Only that row climbs, so the
recursion moves ``FAN_OUT ** BAND`` times fewer rows than there are leaves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import sized, stored
from starloom.operators.keys import assign_keys

FAN_OUT = 3
BAND = 3
_TOP = "top"
# Up to so many nodes above the bands, every executor gets them all.
_SHARED_NODES = 100_000

# ``path`` holds, for each start, the node reached and the siblings passed so far.
_CLIMB = """
WITH RECURSIVE path (start, node, siblings) AS (
    SELECT node, node, CAST(array() AS array<struct<before: string, after: string>>) FROM {starts}
    UNION ALL
    SELECT p.start, n.parent, array_append(p.siblings, struct(n.before, n.after))
    FROM path p JOIN {nodes} n ON p.node = n.node
)
SELECT start AS node, siblings AS above FROM path WHERE node = :root
"""


def digest(columns: list[str], **changed: Column) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and the
    value, or ``-`` for null. ``changed`` replaces columns by other values."""
    def field(name):
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def _name(tree, level, place) -> Column:
    return F.concat_ws("/", tree, level, place)


def _levels(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """The stored levels over ``nodes`` (``tree``, ``place`` from 0, ``n`` nodes of
    that tree, ``node``, ``hash``), as runs of siblings with their parent, and the
    root of each tree. ``most`` is the largest ``n``."""
    built, roots, level = [], nodes.where("n = 1"), 0
    while most > 1:
        most, level = -(-most // FAN_OUT), level + 1
        runs = (nodes.where("n > 1").groupBy("tree", F.floor(F.col("place") / FAN_OUT).alias("place"))
                     .agg(F.ceil(F.max("n") / FAN_OUT).alias("n"),
                          F.sort_array(F.collect_list(F.struct("place", "node", "hash"))).alias("run")))
        nodes = stored(runs.select("tree", "place", "n", _name("tree", F.lit(level), "place").alias("node"),
                                   F.sha2(F.array_join("run.hash", ""), 256).alias("hash"),
                                   F.col("run.node").alias("children"), F.col("run.hash").alias("hashes"),
                                   F.lit(level).alias("level")), "manifest-level")
        built.append(nodes)
        roots = roots.unionByName(nodes.where("n = 1").select(*roots.columns))
    return built, roots


def _beside(hashes: Column, place: Column) -> tuple[Column, Column]:
    """The hashes before and after a place (from 0) among its ``FAN_OUT`` neighbours."""
    turn = place % FAN_OUT
    return (F.array_join(F.slice(hashes, place - turn + 1, turn), ""),
            F.array_join(F.slice(hashes, place + 2, F.lit(FAN_OUT - 1) - turn), ""))


def _links(runs: DataFrame) -> DataFrame:
    """Node rows: each child of a run with its parent and its siblings' hashes."""
    child = runs.select(F.posexplode("children").alias("at", "child"), F.col("node").alias("parent"), "hashes")
    before, after = _beside(F.col("hashes"), F.col("at"))
    return child.select(F.col("child").alias("node"), "parent", before.alias("before"), after.alias("after"))


def _bands(placed: DataFrame) -> DataFrame:
    """The leaves (``tree``, ``place``, ``n``, ``ord``, ``leaf``, ``found``) of each node of
    level :data:`BAND`, or of a smaller tree's root, in one row: ``run``, ``level0``,
    ``level1``, ... with the hashes of each level below, and ``hash``, the node's own."""
    width = FAN_OUT ** BAND
    rows = placed.groupBy("tree", F.floor(F.col("place") / width).alias("place")).agg(
        F.max("n").alias("leaves"), F.sort_array(F.collect_list(F.struct("place", "leaf", "found", "ord"))).alias("run"))
    rows = rows.withColumn("level0", F.col("run.leaf"))
    for level in range(BAND):
        below = F.col(f"level{level}")
        parents = F.transform(F.sequence(F.lit(1), F.size(below), F.lit(FAN_OUT)),
                              lambda at: F.sha2(F.array_join(F.slice(below, at, FAN_OUT), ""), 256))
        rows = rows.withColumn(f"level{level + 1}", F.when(F.col("leaves") > FAN_OUT ** level, parents).otherwise(below))
    return rows.select("tree", "place", F.ceil(F.col("leaves") / width).alias("n"), _name("tree", F.lit(0), "place").alias("node"),
                       F.col(f"level{BAND}")[0].alias("hash"), "leaves", "run", *[f"level{i}" for i in range(BAND)])


def _inside(bands: DataFrame) -> DataFrame:
    """A row for each leaf of ``bands``: ``beside``, its siblings within the band from the
    lowest level on, and ``folded``, the band's hash as the leaf's ``found`` gives it."""
    rows = bands.select("*", F.posexplode("run").alias("at", "one")).drop("run").select("*", "one.*").drop("one")
    rows = rows.withColumns({"folded": F.col("found"), "beside": F.lit("")})
    for level in range(BAND):
        before, after = _beside(F.col(f"level{level}"), F.floor(F.col("at") / FAN_OUT ** level).cast("int"))
        climbs = F.col("leaves") > FAN_OUT ** level
        rows = rows.withColumns({"before": before, "after": after}).withColumns({
            "folded": F.when(climbs, F.sha2(F.concat("before", "folded", "after"), 256)).otherwise(F.col("folded")),
            "beside": F.when(climbs, F.concat("beside", "before", "after")).otherwise(F.col("beside"))})
    return rows


def verify(rows: DataFrame, group: str, order: str, found: str = "found") -> DataFrame:
    """Build the manifest of ``rows`` and check every row against it.

    ``rows`` has ``leaf``, the row's hash when the manifest is made, and ``found``,
    its hash now. Groups are ordered by ``group``, null first, and leaves within them
    by ``order``, null first; equal ones by ``leaf``. Returns ``order``, ``leaf``,
    ``subroot`` (its group's root), ``root``, ``proof_sha256`` (hash of all siblings
    from the leaf to the root), ``folded_root`` (the root as ``found`` gives it) and
    ``verified``. Repeated rows are leaves of their own; a lone leaf is its group's
    root; an empty table gives no rows."""
    spark = rows.sparkSession
    spark.conf.set("spark.sql.cteRecursionRowLimit", -1)   # the climb has a row for each leaf and level
    # Fixed names, so that no column of the caller can clash.
    leaves = assign_keys(rows.select(F.col(group).alias("grp"), F.col(order).alias("ord"), "leaf",
                                     F.col(found).alias("found")), "at", ["grp", "ord", "leaf"])
    groups = leaves.groupBy("grp").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    groups = stored(assign_keys(groups, "tree", ["grp"]), "groups")
    most, trees = groups.agg(F.max("n"), F.count(F.lit(1))).first()
    if not trees:
        return leaves.select(F.col("ord").alias(order), "leaf", *[F.lit("").alias(c) for c in (
            "subroot", "root", "proof_sha256", "folded_root")], F.lit(True).alias("verified"))
    placed = (leaves.join(sized(groups), leaves.grp.eqNullSafe(groups.grp)).drop("grp")
                    .withColumn("place", F.col("at") - F.col("first")))
    bands = stored(_bands(placed), "bands")
    built, subroots = _levels(bands.select("tree", "place", "n", "node", "hash"), -(-most // FAN_OUT ** BAND))
    subroots = stored(subroots.withColumn("place", F.col("tree") - 1), "subroots")
    top, roots = _levels(subroots.select(F.lit(_TOP).alias("tree"), "place", F.lit(trees).alias("n"), "node", "hash"), trees)
    root = roots.first()

    starts = bands.select("node")
    if built or top:
        nodes = stored(_links(reduce(DataFrame.unionByName, [r.select("node", "children", "hashes") for r in built + top])), "nodes")
        upper = starts.sparkSession.sql(_CLIMB, {"root": root["node"]}, starts=starts, nodes=sized(nodes, _SHARED_NODES))
    else:
        upper = starts.withColumn("above", F.array().cast("array<struct<before: string, after: string>>"))
    upper = stored(upper, "upper-paths")

    whole = _inside(bands.join(upper, "node").join(sized(subroots.select("tree", F.col("hash").alias("subroot"))), "tree"))
    text = F.concat("beside", F.array_join(F.transform("above", lambda s: F.concat(s["before"], s["after"])), ""))
    folded = F.aggregate("above", F.col("folded"), lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))
    return whole.select(F.col("ord").alias(order), "leaf", "subroot", F.lit(root["hash"]).alias("root"),
                        F.sha2(text, 256).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
                            "verified", F.col("folded_root") == F.col("root"))
