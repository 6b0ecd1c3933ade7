"""Graph operators on edge-list DataFrames.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a group-by and a join on the edge list, the number of rounds
grows with the logarithm of the graph size, and no node ever has to gather
its component in one place. Distances are found by breadth-first search,
one frontier expansion (two joins) per hop.

Both loop on the driver, but only a count per round comes back; edges and
labels stay distributed and each round's result is checkpointed to the
shared checkpoint folder to cut the lineage.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.runtime import run_folder, shared_root


def _undirected(edges: DataFrame) -> DataFrame:
    flipped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return edges.unionByName(flipped)


def _large_star(edges: DataFrame) -> DataFrame:
    g = _undirected(edges)
    m = g.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    out = g.join(m, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return out.where(F.col("a") != F.col("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    g = _undirected(edges).where(F.col("b") <= F.col("a"))
    m = g.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    neighbours = g.join(m, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    centre = m.select("a", F.col("m").alias("b"))
    return neighbours.unionByName(centre).where(F.col("a") != F.col("b")).distinct()


def _same(x: DataFrame, y: DataFrame) -> bool:
    return x.exceptAll(y).isEmpty() and y.exceptAll(x).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes`` (column ``id``) and undirected ``edges`` (``a``, ``b``) ->
    (``id``, ``component_id``): the smallest node id of each component."""
    shared_root(nodes.sparkSession)
    current = edges.select("a", "b").where(F.col("a") != F.col("b")).distinct().checkpoint()
    while True:
        nxt = _small_star(_large_star(current)).checkpoint()
        if _same(current, nxt):
            break
        current = nxt
    # at convergence every non-minimal node has exactly one edge, to its minimum
    labels = current.groupBy("a").agg(F.min("b").alias("component_id"))
    labelled = nodes.join(labels, nodes["id"] == labels["a"], "left")
    return labelled.select("id", F.coalesce("component_id", "id").alias("component_id"))


def bfs_hops(source: DataFrame, membership: DataFrame) -> DataFrame:
    """Hops from ``source`` (one row, column ``id``) to every node reachable
    through shared groups. ``membership`` lists (``id``, ``group``): two nodes
    are linked when they share a group, so the node-to-node edges are never
    materialised, only node -> group -> node expansions of the frontier."""
    spark = source.sparkSession
    shared_root(spark)
    members = membership.select("id", "group").distinct().checkpoint()
    folder = run_folder(spark, "hops")
    source.select("id").write.parquet(f"{folder}/hops=0")
    for hop in count(1):
        visited = spark.read.parquet(folder)
        groups = visited.where(F.col("hops") == hop - 1).join(members, "id").select("group").distinct()
        reached = groups.join(members, "group").select("id").distinct()
        reached.join(visited, "id", "left_anti").write.parquet(f"{folder}/hops={hop}")
        if spark.read.schema(source.select("id").schema).parquet(f"{folder}/hops={hop}").isEmpty():
            return visited
