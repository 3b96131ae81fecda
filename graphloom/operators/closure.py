"""Transitive closure of an edge table: ancestors, broader concepts, class hierarchies.

Paths double in length each round: once all pairs up to *k* edges apart are
known, those exactly *k* apart (the frontier) are joined with all of them,
which gives every pair up to *2k* apart.  A shortest path has one node *k* edges
from its start, so no pair is made more often than it has shortest paths, and
``depth`` is the fewest edges.  A hierarchy of depth *d* takes about log2 *d*
rounds.  Cycles end because a pair is never added twice.

Each round's new pairs are checkpointed to the shared checkpoint folder,
which cuts the lineage (a lost executor recomputes one round, not all of
them); the union of all rounds is checkpointed every few rounds, which keeps
the plan size bounded however deep the hierarchy is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import ensure_checkpoint_dir


def transitive_closure(edges: DataFrame, src: str = "src", dst: str = "dst", *,
                       out_src: str = "src", out_dst: str = "ancestor", max_rounds: int = 40) -> DataFrame:
    """All pairs (a, b) with b reachable from a by one or more edges, with the fewest edges.

    ``edges`` holds (src, dst) rows; NULL ends are ignored and repeats count
    once.  A node on a cycle is reachable from itself.  Paths that need more
    than ``max_rounds`` rounds (each doubles their length) raise an error
    instead of being cut short.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = (
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .distinct()
        .checkpoint()
    )
    # ``reached`` is a union of checkpointed rounds; it is checkpointed itself
    # every few rounds only, to keep its plan short.
    reached = e.select("a", "b", F.lit(1).alias("depth"))
    frontier = reached
    depth, round_no = 1, 0
    while True:
        step = reached.select(F.col("a").alias("b"), F.col("b").alias("next"), F.col("depth").alias("more"))
        cand = (
            frontier.select("a", "b").join(step, "b")
            .groupBy("a", F.col("next").alias("b"))
            .agg((F.min("more") + depth).alias("depth"))
        )
        new = cand.join(reached.select("a", "b"), ["a", "b"], "left_anti").select("a", "b", "depth").checkpoint()
        if new.isEmpty():
            break
        depth, round_no = 2 * depth, round_no + 1
        if round_no > max_rounds:
            raise RuntimeError(f"the closure is not complete after {max_rounds} rounds")
        reached = reached.unionByName(new)
        if round_no % 8 == 0:
            reached = reached.checkpoint()
        frontier = new.where(F.col("depth") == depth)
    return reached.select(F.col("a").alias(out_src), F.col("b").alias(out_dst), F.col("depth").cast("int"))


def closure_with_self(nodes: DataFrame, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Reflexive-transitive closure as (node, ancestor) pairs without depth."""
    pairs = transitive_closure(edges, src, dst, out_src="node", out_dst="ancestor").select("node", "ancestor")
    me = nodes.select(F.col(nodes.columns[0]).alias("node")).where(F.col("node").isNotNull())
    return pairs.unionByName(me.select("node", F.col("node").alias("ancestor"))).distinct()
