"""A manifest that proves what each document of a dataset held.

Every document is a leaf of a hash tree for its source, and the sources' trees
hang below one root.  Who keeps the root can check any document with its proof: the
digests beside its path to the root.

Proofs come from pointer jumping.  Each inner node starts with the digests beside
it and a pointer to its parent.  Joining the nodes with themselves doubles the
distance of all pointers and appends the digests on the way, so a tree of depth d
needs log2(d) joins.  Documents come last, sixteen to a row, so that their long
proofs are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.llm.blocks import saved

#: Nodes hashed into one.
FAN = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree above those of the sources, which are numbered from 0.
TOP = -1
PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's values, each with its length in bytes, or ``-`` if null.

    ``changed`` gives columns to use instead, for a copy of the document that may differ.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in COLUMNS]
    parts = [F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")) for value in values]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_text(proof: Column) -> Column:
    """All digests of a proof, end to end."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``row``, their place in the order from 0.

    Ranges are numbered in parallel and moved up by the sizes of those before them.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = saved(ranges.withColumn("row", F.monotonically_increasing_id()), "ranges").withColumn("part", F.shiftright("row", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("part").agg(F.count("*").alias("n"))
    skipped = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skipped"))
    place = F.col("row") - F.shiftleft("part", 33) + F.col("skipped")
    return ranges.join(F.broadcast(skipped), "part").withColumn("row", place).drop("part", "skipped")  # one row for each partition


def placed_leaves(leaves: DataFrame) -> DataFrame:
    """``tree, pos, size, digest, leaf``: each leaf's place in its source's tree, and the tree's leaves."""
    rows = saved(leaves.select("source", "doc_id", F.col("leaf").alias("digest"), F.struct("*").alias("leaf")), "leaves")
    rows = numbered(rows, "source", "doc_id", "digest")
    sources = rows.groupBy("source").agg(F.min("row").alias("begins"), F.count("*").alias("size"))
    sources = numbered(sources, "begins").select(F.col("source").alias("name"), "begins", "size", F.col("row").alias("tree"))
    return rows.join(sources, rows["source"].eqNullSafe(sources["name"])).select(
        "tree", (F.col("row") - F.col("begins")).alias("pos"), "size", "digest", "leaf")


def hash_runs(level: DataFrame, height: int, member: str) -> DataFrame:
    """Every 16 consecutive nodes of each tree as one ``node``, with its ``members`` and ``digest``.

    ``size`` counts a tree's nodes on the level.  A lone node keeps its digest.
    """
    members = F.sort_array(F.collect_list(F.struct("pos", "digest", F.col(member).alias("node"))))
    found = level.groupBy("tree", F.floor(F.col("pos") / FAN).alias("run"), "size").agg(members.alias("members"))
    lone = F.col("size") == 1
    return found.select(
        F.struct("tree", F.lit(height).alias("height"), F.col("run").alias("pos")).alias("node"), "tree", F.col("run").alias("pos"),
        F.ceil(F.col("size") / FAN).alias("size"), "members", lone.alias("lone"),
        F.when(lone, F.col("members")[0]["digest"]).otherwise(F.sha2(F.array_join("members.digest", ""), 256)).alias("digest"))


def beside(members: Column, at: Column) -> Column:
    """The first step of a member's proof: the digests left and right of it."""
    digests = F.transform(members, lambda m: m["digest"])
    return F.array(F.struct(F.array_join(F.slice(digests, F.lit(1), at), "").alias("left"),
                            F.array_join(F.slice(digests, at + 2, F.lit(FAN)), "").alias("right")))


def climb(level: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Hashes ``level`` up to a single node for each tree.

    Returns ``node, up, proof`` for the nodes of each level, where ``up`` is the
    parent; the last nodes; and the height reached.
    """
    pointers, tops, columns = [], level.where("size = 1"), level.columns
    while not (level := level.where("size > 1")).isEmpty():
        height += 1
        above = saved(hash_runs(level, height, "node"), f"nodes-{height}")
        pointers.append(above.select(F.col("node").alias("up"), "members", F.posexplode("members").alias("at", "member"))
                        .select("member.node", "up", beside(F.col("members"), F.col("at")).alias("proof")))
        level = above.select(*columns)
        tops = tops.union(level.where("size = 1"))
    return pointers, tops, height


def jump(nodes: DataFrame) -> DataFrame:
    """``node, proof, subroot`` of all nodes, with proofs up to the root.

    ``nodes`` start with the step to ``up``, their parent; only the root has none.
    Each join doubles the distance.  A target so far up is high, so targets
    that many nodes share are few.
    """
    distance = 1
    while not (moving := nodes.where("up IS NOT NULL")).isEmpty():
        targets = nodes.where(F.col("node.height") > distance).select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("proof").alias("more"), F.col("subroot").alias("passed"))
        moved = moving.join(targets, "up").select(
            "node", F.col("next").alias("up"), F.concat("proof", "more").alias("proof"), F.coalesce("subroot", "passed").alias("subroot"))
        nodes = saved(nodes.where("up IS NULL").select(*moved.columns).union(moved), f"proofs-{distance}")
        distance *= 2
    return nodes.drop("up")


def prove(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot``, their source's root, the ``root`` of all, and ``proof``.

    ``leaves`` has ``doc_id, source, leaf`` (a digest) and any other columns.  A
    proof lists the digests ``left`` and ``right`` of the path, from leaf to
    root.  A source's leaves ascend by id, then by digest; rows without a source
    form the first source.  Equal rows are leaves of their own.  An empty table
    gives an empty result.
    """
    runs = saved(hash_runs(placed_leaves(leaves), 1, "leaf"), "leaf-runs")
    pointers, subroots, height = climb(runs.select("tree", "pos", "size", "digest", "node"), 1)
    subroots = saved(subroots, "subroots")
    above = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("pos"),
                            F.lit(subroots.count()).alias("size"), "digest", "node")
    more, roots, _ = climb(above, height)
    root = (roots.select("digest").first() or [None])[0]
    nodes = roots.select("node", F.lit(None).cast(roots.schema["node"].dataType).alias("up"), F.array().cast(PROOF).alias("proof"))
    for pointer in pointers + more:
        nodes = nodes.union(pointer)
    nodes = nodes.join(subroots.select("node", F.col("digest").alias("subroot")), "node", "left")
    paths = jump(saved(nodes, "pointers")).where("node.height = 1")
    own = F.when(F.col("lone"), F.array().cast(PROOF)).otherwise(beside(F.col("members"), F.col("at")))
    return (runs.select("node", "members", "lone").join(paths, "node")
            .select("*", F.posexplode("members").alias("at", "member"))
            .select("member.node.*", "subroot", F.lit(root).cast("string").alias("root"), F.concat(own, "proof").alias("proof")))
