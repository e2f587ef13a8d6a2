"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.sources.storage import shared_dir


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the other) neighbours of every node to its smallest neighbour."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # `a` is the node; smaller neighbours only for the second kind, since a > b in every edge.
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    linked = edges.join(least, "a")
    if larger:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of the component of every node that has an edge.

    `edges` has two columns of one type, in any order and with repeats. Returns
    `node` and `root`. Alternates between linking larger and smaller neighbours
    to the smallest one, which turns every component into a star in a number of
    steps that grows with the logarithm of its size. Each step is written to the
    shared checkpoint folder, so a lost executor repeats one step at most.
    """
    shared_dir(edges.sparkSession)
    first, second = edges.columns
    edges = (
        edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .where("a > b")
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = _star(_star(edges, larger=True), larger=False).checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
