"""Graph operators over the transfer graph (accounts linked by transactions).

Both algorithms are iterative DataFrame jobs: each round is a few joins and
aggregates, and each round's result is checkpointed to the shared checkpoint
folder so that lineage stays short and a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.validity import is_large
from ledgerline.session import checkpoint_dir


def transfer_edges(valid: DataFrame) -> DataFrame:
    """Directed edges (src, dst, weight): records from source to destination account."""
    return (
        valid.filter(F.col("source_account_id").isNotNull() & F.col("destination_account_id").isNotNull())
        .groupBy(F.col("source_account_id").alias("src"), F.col("destination_account_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph by alternating large-star and
    small-star rounds (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014).  Rounds go on until one changes nothing, which takes O(log^2 n)
    of them; every round is a set of joins and min-aggregates.

    ``edges``: columns ``src``, ``dst``.  Returns ``account_id``, ``component_id``
    (least id of the component) and ``component_size``.
    """
    spark: SparkSession = edges.sparkSession
    checkpoint_dir(spark)
    canon = _checkpoint(edges.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct())
    nodes = _checkpoint(canon.select(F.col("u").alias("node")).union(canon.select(F.col("v").alias("node"))).distinct())
    e = canon.filter(F.col("u") != F.col("v"))
    n_edges = e.count()
    while True:
        # Large star: every neighbour above a node re-attaches to the node's least neighbour.
        nbr = e.select(F.col("u").alias("a"), F.col("v").alias("b")).union(e.select(F.col("v").alias("a"), F.col("u").alias("b")))
        m = nbr.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (
            nbr.filter(F.col("b") > F.col("a")).join(m, "a")
            .select(F.least("b", "m").alias("u"), F.greatest("b", "m").alias("v"))
            .filter(F.col("u") != F.col("v"))
            .distinct()
        )
        # Small star: a node and its smaller neighbours all attach to the least of them.
        m2 = large.groupBy("v").agg(F.min("u").alias("m"))
        small = (
            large.join(m2, "v").select(F.col("u").alias("x"), "m")
            .union(m2.select(F.col("v").alias("x"), "m"))
            .select(F.least("x", "m").alias("u"), F.greatest("x", "m").alias("v"))
            .filter(F.col("u") != F.col("v"))
            .distinct()
        )
        small = _checkpoint(small)
        n_small = small.count()
        unchanged = n_small == n_edges and small.join(e, ["u", "v"], "left_anti").isEmpty()
        e, n_edges = small, n_small
        if unchanged:
            break
    label = (
        e.select(F.col("v").alias("node"), F.col("u").alias("nb"))
        .union(e.select(F.col("u").alias("node"), F.col("v").alias("nb")))
        .groupBy("node")
        .agg(F.min("nb").alias("nb"))
    )
    labelled = nodes.join(label, "node", "left").select(
        F.col("node").alias("account_id"), F.least(F.col("node"), F.coalesce("nb", "node")).alias("component_id")
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select("account_id", "component_id", "component_size")


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    check_every: int = 5,
) -> DataFrame:
    """PageRank of a weighted directed graph, iterated to its fixed point.

    Transition probabilities are proportional to edge weight; the rank of nodes
    without out-edges is spread evenly over all nodes; ranks sum to 1.

    With that spreading rule the PageRank vector is the solution of
    ``x = damping * M x + 1/N`` scaled to sum 1, so the iteration needs no global
    sum per step: ``x`` is iterated with one join and one aggregate per step and
    normalised once at the end.  Every step is checkpointed; every
    ``check_every`` steps the largest relative change of any node over those
    steps is measured; iteration stops below ``tolerance``, which bounds each node's
    relative error.  ``edges``: ``src``, ``dst``, ``weight``.  Returns
    ``account_id``, ``rank``.
    """
    spark: SparkSession = edges.sparkSession
    checkpoint_dir(spark)
    nodes = _checkpoint(edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct())
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("w_out"))
    trans = _checkpoint(
        edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("w_out")).alias("p"))
    )
    teleport = 1.0 / max(1, n)
    # Only nodes with in-edges ever move away from the teleport value, so the
    # vector is kept for those nodes alone and the others read as ``teleport``.
    x = _checkpoint(trans.select(F.col("dst").alias("node")).distinct().select("node", F.lit(teleport).alias("x")))
    done = 0
    prev = x
    while True:
        step = (
            trans.join(x.withColumnRenamed("node", "src"), "src", "left")
            .groupBy(F.col("dst").alias("node"))
            .agg((F.lit(teleport) + F.lit(damping) * F.sum(F.col("p") * F.coalesce("x", F.lit(teleport)))).alias("x"))
        )
        done += 1
        # Each step is checkpointed, so every job stays one step deep and a
        # lost executor recomputes at most one step.
        x = _checkpoint(step)
        if done % check_every == 0:
            change = x.join(prev.withColumnRenamed("x", "old"), "node").agg(
                F.max(F.abs(F.col("x") - F.col("old")) / F.col("old"))
            ).first()[0]
            if change is None or change < tolerance:
                break
            prev = x
    x = nodes.join(x, "node", "left").select("node", F.coalesce("x", F.lit(teleport)).alias("x"))
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("node").alias("account_id"), (F.col("x") / F.lit(total)).alias("rank"))


def money_trail(valid: DataFrame) -> DataFrame:
    """Every account that the money of large transfers may have reached, and when first.

    A transfer carries traced money if it is large, or if such money had reached
    its source account before.  Each round follows the transfers out of accounts
    whose first time became earlier, until there are none.
    """
    checkpoint_dir(valid.sparkSession)
    arrival = F.struct("record_ts", "seq", "source_partition", F.col("source_account_id").alias("from_account_id")).alias("arrival")
    linked = F.col("source_account_id").isNotNull() & F.col("destination_account_id").isNotNull()
    transfers = _checkpoint(valid.filter(linked & (F.col("amount") > 0)).select(
        F.col("source_account_id").alias("src"), F.col("destination_account_id").alias("account_id"), arrival, is_large().alias("large")
    ))
    first = F.min("arrival").alias("arrival")
    reached = _checkpoint(transfers.filter("large").groupBy("account_id").agg(first))
    moved = reached.select(F.col("account_id").alias("src"), F.col("arrival.record_ts").alias("since"))
    while not moved.isEmpty():
        carried = transfers.join(moved, "src").filter(F.col("arrival.record_ts") > F.col("since")).groupBy("account_id").agg(first)
        before = reached.select("account_id", F.col("arrival.record_ts").alias("before"))
        reached = _checkpoint(
            reached.unionByName(carried).groupBy("account_id").agg(first).join(before, "account_id", "left")
        )
        earlier = F.col("before").isNull() | (F.col("arrival.record_ts") < F.col("before"))
        moved = reached.filter(earlier).select(F.col("account_id").alias("src"), F.col("arrival.record_ts").alias("since"))
        reached = reached.drop("before")
    return reached.select(
        "account_id", F.col("arrival.record_ts").alias("reached_at"), "arrival.source_partition", "arrival.seq", "arrival.from_account_id"
    )
