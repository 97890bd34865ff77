"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). No step increases
the edge count, the number of steps is logarithmic in a chain's length, and each node's neighbours are
aggregated to their minimum before the shuffle, so a large component does not overload a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import alias_columns, named_struct
from orderloom.operators.joins import skew_join
from orderloom.sources.scratch import IterationStore


def _with_min_neighbour(edges: DataFrame, of: str) -> DataFrame:
    """Add ``lowest``: the minimum lower neighbour of the endpoint in column ``of``, or null if it has none."""
    min_neighbours = edges.groupBy(F.col("high").alias(of)).agg(
        F.min("low").alias("lowest")
    )
    return skew_join(edges, min_neighbours, of)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, of="low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _with_min_neighbour(edges, of="high").select(
        *alias_columns(high=high, low="lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has exactly one edge."""
    endpoints = F.array(
        named_struct(node="high", is_high=F.lit(True)),
        named_struct(node="low", is_high=F.lit(False)),
    )
    is_internal = F.bool_or("is_high") & (F.count("*") > 1)
    return (
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(is_internal.alias("inner"))
        .filter("inner")
        .isEmpty()
    )


def find_connected_components(tokens: DataFrame) -> DataFrame:
    """Find the connected components of nodes linked by shared tokens.

    ``tokens`` has a ``node`` of any orderable type and a non-null ``token``. The result maps each ``node``
    to its ``component``, identified by its minimum node. These root nodes and isolated nodes are omitted.
    Nodes that share a token are linked to their minimum, which takes one edge per node instead of one per pair.
    """
    min_nodes = tokens.groupBy("token").agg(F.min("node").alias("low"))
    edges = skew_join(tokens, min_nodes, "token", "inner").select(
        F.col("node").alias("high"), "low"
    )
    checkpoints = IterationStore("components")
    edges = checkpoints.store(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoints.store(_small_star(_large_star(edges).distinct()).distinct())
    return edges.select(*alias_columns(node="high", component="low"))
