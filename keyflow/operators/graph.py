"""Connected components of an undirected graph with DataFrame joins.

Alternating star contraction: in one half-round every node links its larger
neighbours to its smallest neighbour, in the other its smaller neighbours and
itself. Both keep the components, never add edges, and shorten paths by
about half, so even a long chain ends as a star around its smallest node
after a number of rounds that grows with the logarithm of its length. The
loop ends when a round changes nothing, whatever number of rounds that takes;
edges that already form such stars take one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from keyflow.session import checkpoint_dir


def _state(edges: DataFrame) -> tuple:
    """Number of edges and an order-free digest of them: equal for equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Return ``node, component`` with component = smallest node reachable.

    Nodes are the non-null ends of all edges, self-links included. Minima are
    partial aggregates and each join meets a table with one row per node, so
    adaptive execution can split the rows of a hub. Every round is
    checkpointed to the shared folder: lost executors recover from the last
    round rather than from the start.
    """
    checkpoint_dir(edges.sparkSession)
    given = edges.select(F.col(src).alias("x"), F.col(dst).alias("y")).distinct().checkpoint()
    nodes = given.select(F.explode(F.array("x", "y")).alias("node")).where("node is not null").distinct()
    stars = given.where("x != y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()
    state = _state(stars)
    while True:
        both = stars.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = large.checkpoint()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.where("a > b").join(lowest, "a").where("b != low")
                      .select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        stars = small.checkpoint()
        before, state = state, _state(stars)
        if state == before:
            break
    return nodes.join(stars.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left") \
                .select("node", F.coalesce("component", "node").alias("component"))
