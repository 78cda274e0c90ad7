"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.frames import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """Given edges between ids `a` and `b`, label each `node` with its smallest reachable id as `component`.

    The smallest node of each component is omitted. Each step is a partial aggregate and a join that Spark can
    split, so no task holds all neighbours of a node. Each step is materialised in the shared directory.
    """
    canonical_edges = links.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialise(canonical_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialise(edges.groupBy("high").agg(F.min("low").alias("smallest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(min_neighbours, "high")
        .select(new_high.alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )
