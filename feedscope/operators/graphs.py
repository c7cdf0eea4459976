"""Account graphs: PageRank over reposts and connected components over mentions.

Both are iterative DataFrame jobs.  The edge list is built once, hash
partitioned on its source column and persisted; per-node values (ranks or
labels) are repartitioned the same way each round, so a round shuffles the
node values, not the edges.  Every round the node values are checkpointed to
the shared checkpoint folder: that keeps the query plan from growing with the
rounds and lets a lost executor recompute from the last round instead of from
the input.
Each round ends with one scalar brought to the driver (the change), which is
what decides convergence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.session import ensure_checkpoint_dir


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt_edges(edges: DataFrame, hub_degree: int, salts: int) -> tuple[DataFrame, DataFrame]:
    """Adds a ``salt`` to every edge and returns ``(edges, hubs)``.

    A source with more than ``hub_degree`` out-edges is a hub: its edges get a
    salt from a hash of the destination, so they spread over ``salts`` slices
    instead of sitting in one task; every other edge has salt 0.  ``hubs`` lists
    the hub ids (one row each) for replicating their values across the slices.
    """
    degree = edges.groupBy("src").agg(F.count("*").alias("deg"))
    hubs = degree.where(F.col("deg") > hub_degree).select(F.col("src").alias("id"), F.lit(True).alias("hub"))
    salted = (edges.join(hubs.withColumnRenamed("id", "src"), "src", "left")
              .withColumn("salt", F.when(F.col("hub"), F.pmod(F.xxhash64("dst"), F.lit(salts)).cast("int"))
                          .otherwise(F.lit(0)))
              .drop("hub"))
    return salted, hubs


def checkpointed(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the checkpoint folder, computing it once.

    The rows are cached while the checkpoint is written, so the write does not
    recompute them; the returned frame reads the checkpoint files.
    """
    cached = df.persist()
    out = cached.checkpoint()
    cached.unpersist()
    return out


def _slices(salts: int) -> Column:
    """Salt values for a node's rows: all slices for a hub, slice 0 otherwise."""
    return F.explode(F.when(F.col("hub"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0))))


def repost_edges(posts: DataFrame) -> DataFrame:
    """Weighted directed edges reposter -> original author (rows per pair), self-loops excluded."""
    src, dst = F.col("user.id"), F.col("retweeted_status.user.id")
    return (posts.where(src.isNotNull() & dst.isNotNull() & (src != dst))
            .groupBy(src.alias("src"), dst.alias("dst")).agg(F.count("*").cast("double").alias("w")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 200,
             hub_degree: int = 10_000, salts: int = 32) -> DataFrame:
    """PageRank fixed point of a weighted directed graph; nodes without out-edges spread evenly.

    ``edges`` has ``src``, ``dst`` and a positive weight ``w``.  Returns
    ``user_id, score``; scores sum to 1.  Stops when the L1 change of a round is
    below ``tol``; raises an error if that takes over ``max_iter`` rounds.
    A ``tol`` of 0 runs exactly ``max_iter`` rounds.

    A round is one grouped aggregate: every node contributes a row carrying its
    current rank (so nodes without in-edges keep a row), every edge a row
    carrying its share of the source's rank.  The edge shares are persisted and
    hash partitioned on ``(src, salt)``, so the edge side is not shuffled again;
    a hub source's edges are salted over several slices and its rank row is
    replicated to each.  Every round's ranks are written to the checkpoint
    folder: a round reads the previous ranks twice (node rows and edge
    contributions), so without the cut the query plan would double each round.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = _partitions(edges)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    salted, hubs = _salt_edges(edges, hub_degree, salts)
    nodes = (edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
             .join(out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out")), "id", "left")
             .join(hubs, "id", "left")
             .select("id", F.coalesce("has_out", F.lit(False)).alias("has_out"),
                     F.coalesce("hub", F.lit(False)).alias("hub")))
    shares = (salted.join(out_w, "src").select("src", "salt", "dst", (F.col("w") / F.col("out_w")).alias("share"))
              .repartition(n_parts, "src", "salt").persist())
    ranks = nodes.repartition(n_parts, "id").checkpoint()
    n = ranks.count()
    if n == 0:
        shares.unpersist()
        return ranks.select(F.col("id").alias("user_id"), F.lit(0.0).alias("score"))
    ranks = ranks.select("id", "has_out", "hub", F.lit(1.0 / n).alias("rank"),
                         F.lit(None).cast("double").alias("prev"))
    base = (1.0 - damping) / n
    # Rank mass of nodes without out-edges, spread evenly; one scalar per round.
    dangling = ranks.where(~F.col("has_out")).count() / n
    for _ in range(max_iter):
        source_ranks = ranks.select(F.col("id").alias("src"), _slices(salts).alias("salt"), "rank")
        flow = (shares.join(source_ranks, ["src", "salt"])
                .select(F.col("dst").alias("id"), F.lit(None).cast("boolean").alias("has_out"),
                        F.lit(None).cast("boolean").alias("hub"),
                        (F.col("share") * F.col("rank")).alias("c"), F.lit(0.0).alias("old")))
        own = ranks.select("id", "has_out", "hub", F.lit(0.0).alias("c"), F.col("rank").alias("old"))
        new = (own.unionByName(flow).groupBy("id")
               .agg(F.max("has_out").alias("has_out"), F.max("hub").alias("hub"), F.sum("c").alias("c"),
                    F.sum("old").alias("prev"))
               .select("id", "has_out", "hub",
                       (F.lit(base) + F.lit(damping) * (F.col("c") + F.lit(dangling / n))).alias("rank"), "prev"))
        new = checkpointed(new)
        # The round's change and the next round's dangling mass come from one action.
        delta, dangling = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("prev"))),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0))).first()
        ranks = new
        if delta is None or delta < tol:
            break
    else:
        if tol > 0:
            raise RuntimeError(f"ranks still change by {delta} after {max_iter} rounds")
    shares.unpersist()
    return ranks.select(F.col("id").alias("user_id"), F.col("rank").alias("score"))


def repost_graph_pagerank(posts: DataFrame, **kwargs) -> DataFrame:
    """Account influence: PageRank over the repost graph (reposter -> original author)."""
    return pagerank(repost_edges(posts), **kwargs)


def mention_graph(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (every author with a mention and every mentioned id) and undirected edges."""
    m = (posts.where(F.col("user.id").isNotNull())
         .select(F.col("user.id").alias("a"), F.explode("entities.user_mentions.id").alias("b"))
         .where(F.col("b").isNotNull()))
    nodes = m.select(F.col("a").alias("id")).union(m.select(F.col("b").alias("id"))).distinct()
    pairs = m.where(F.col("a") != F.col("b"))
    edges = (pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
             .union(pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))).distinct())
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame, max_iter: int = 200,
                         hub_degree: int = 10_000, salts: int = 32) -> DataFrame:
    """Smallest node id of each node's component, by min-label propagation with pointer jumping.

    Each round a node takes the smallest label among itself and its neighbours,
    then the label of its label (which halves chain lengths).  Labels only
    decrease and stay inside the component, so the fixed point labels every node
    with its component's smallest id.  ``edges`` must hold both directions.
    Adjacency lists of hub nodes are salted over several slices, as in
    ``pagerank``; the label-of-label join is a plain shuffled join, which
    adaptive execution splits when one label covers a large component.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = _partitions(nodes)
    salted, hubs = _salt_edges(edges, hub_degree, salts)
    adj = salted.repartition(n_parts, "src", "salt").persist()
    hub_flags = nodes.join(hubs, "id", "left").select("id", F.coalesce("hub", F.lit(False)).alias("hub"))
    labels = hub_flags.select("id", F.col("id").alias("label"), "hub").repartition(n_parts, "id").checkpoint()
    for _ in range(max_iter):
        source_labels = labels.select(F.col("id").alias("src"), _slices(salts).alias("salt"), "label")
        nbr = (adj.join(source_labels, ["src", "salt"])
               .groupBy("dst").agg(F.min("label").alias("nl")))
        # Both sides of the label-of-label join read this round's step, so it is
        # cached for the round instead of being computed twice.
        step = (labels.join(nbr.withColumnRenamed("dst", "id"), "id", "left")
                .select("id", "hub", F.least("label", F.coalesce("nl", "label")).alias("label"))).persist()
        jump = (step.join(step.select(F.col("id").alias("label"), F.col("label").alias("ll")), "label", "left")
                .select("id", "hub", F.least("label", F.coalesce("ll", "label")).alias("label")))
        jump = checkpointed(jump)
        changed = (jump.join(labels.withColumnRenamed("label", "old"), "id")
                   .where(F.col("label") != F.col("old")).count())
        step.unpersist()
        labels = jump
        if changed == 0:
            break
    else:
        raise RuntimeError(f"{changed} labels still change after {max_iter} rounds")
    adj.unpersist()
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return (labels.join(sizes, "label")
            .select(F.col("id").alias("user_id"), F.col("label").alias("component_id"), "size"))


def mention_graph_components(posts: DataFrame, **kwargs) -> DataFrame:
    """Connected communities of the undirected mention graph."""
    nodes, edges = mention_graph(posts)
    return connected_components(nodes, edges, **kwargs)


def mention_neighbours(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every posting or mentioned account, and who mentions or is mentioned by whom, both ways."""
    _, edges = mention_graph(posts)
    accounts = posts.where(F.col("user.id").isNotNull()).select(
        F.explode(F.array_union(F.array("user.id"), F.coalesce("entities.user_mentions.id", F.array().cast("array<long>")))).alias("id"))
    return accounts.where("id IS NOT NULL").distinct(), edges


def held_up_less(cores: DataFrame, told: DataFrame) -> DataFrame:
    """Nodes that may fall as a neighbour fell from their core or above (``before``) to below it (``now``)."""
    return (cores.select("id", "hub", "core").join(told, "id")
            .where("now < core AND core <= before").select("id", "hub").distinct())


def graph_cores(nodes: DataFrame, edges: DataFrame, max_iter: int = 500, hub_degree: int = 10_000, salts: int = 32) -> DataFrame:
    """``id, neighbours, core``: the largest k for which a node is among nodes with k neighbours each.

    Every node starts from its number of neighbours.  Each round it falls to the
    largest k for which k neighbours still have at least k, until nobody falls:
    what peeling off weak nodes one by one would leave.  A neighbour's fall matters
    only to nodes that it held up before and no longer does, so after the first
    round only those are counted anew: late rounds, in which few nodes fall, read few
    edges.  ``edges`` must hold both directions, once each.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    n_parts = _partitions(nodes)
    salted, hubs = _salt_edges(edges, hub_degree, salts)
    # One number for source and slice: joins look up a single long much faster than two columns.
    slot = F.xxhash64("src", "salt").alias("slot")
    adj = salted.select(slot, "src", "dst").repartition(n_parts, "slot").persist()

    def edges_of(some: DataFrame, *carry: str) -> DataFrame:
        """The edges that leave the nodes ``some``, with the nodes' columns ``carry``."""
        few = some.select(F.col("id").alias("src"), _slices(salts).alias("salt"), *carry).select(slot, F.col("src").alias("id"), *carry)
        # The second test tells apart nodes that share a hash.
        return adj.join(few, (adj["slot"] == few["slot"]) & (adj["src"].bitwiseXOR(few["id"]) == 0)).select("id", "dst", *carry)

    degree = adj.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("neighbours"))
    cores = (nodes.join(degree, "id", "left").join(hubs, "id", "left")
             .select("id", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), F.coalesce("hub", F.lit(False)).alias("hub")))
    cores = cores.withColumns({"core": F.col("neighbours"), "before": F.col("neighbours")}).repartition(n_parts, "id").checkpoint()
    unsure = cores.where("neighbours > 0").select("id", "hub")
    at_least = Window.partitionBy("id").orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)
    for _ in range(max_iter):
        heard = (edges_of(unsure).join(cores.select(F.col("id").alias("dst"), F.col("core").alias("k")), "dst")
                 .groupBy("id", "k").agg(F.count("*").alias("n")))
        reached = heard.withColumn("k", F.least("k", F.sum("n").over(at_least))).groupBy("id").agg(F.max("k").alias("reached"))
        cores = checkpointed(cores.join(reached, "id", "left").select(
            "id", "neighbours", "hub", F.least("core", "reached").alias("core"), F.col("core").alias("before")))
        fallen = cores.where("core < before")
        if fallen.isEmpty():
            break
        told = edges_of(fallen.withColumnRenamed("core", "now"), "now", "before").select(F.col("dst").alias("id"), "now", "before")
        unsure = held_up_less(cores, told)
    else:
        raise RuntimeError(f"cores still fall after {max_iter} rounds")
    adj.unpersist()
    return cores.select("id", "neighbours", "core")


def mention_graph_cores(posts: DataFrame, **kwargs) -> DataFrame:
    """Each account's neighbours in the mention graph, and how tightly knit the part around it is."""
    return graph_cores(*mention_neighbours(posts), **kwargs).withColumnRenamed("id", "user_id")
