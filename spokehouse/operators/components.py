"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, stack, when

from spokehouse.operators.keyed import null_safe_join
from spokehouse.workspace import IterationState


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its component, given edges with ``high >= low``.

    The minimum nodes themselves get no row. Alternates the large-star and small-star steps from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase the
    edge count and halve the length of a chain in each iteration.
    """
    state = IterationState(edges.sparkSession, "components")
    edges, _ = state.step(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges, _ = state.step(_small_star(_large_star(edges)))
    return edges.select("high", "low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = stack(lit(2), "high", lit(True), "low", lit(False))
    nodes = edges.select(endpoints.alias("node", "is_high")).groupBy("node")
    not_converged = bool_or("is_high") & (count("*") > 1)
    return nodes.agg(not_converged.alias("unfinished")).filter("unfinished").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    return null_safe_join(edges, parents, ["low"], "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_min_neighbour = col("low") == col("least")
    rewired = null_safe_join(edges, _min_neighbours(edges), ["high"]).select(
        when(is_min_neighbour, col("high")).otherwise(col("low")).alias("high"),
        col("least").alias("low"),
    )
    return rewired.distinct()
