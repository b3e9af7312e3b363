"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its lowest-hash neighbour (or itself). This shrinks any graph by a
constant factor on average, so even long paths converge in a logarithmic number of iterations. An iteration
takes one aggregation and two joins, and never collects a node's adjacency list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from watchfloor.sources.workspace import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column undirected edge list with an arbitrary label for its ``component``."""
    edges = materialize_as_table(edges.toDF("a", "b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize_as_table(_merge_targets(edges, seed=len(mappings))))
        edges = materialize_as_table(_contract_edges(edges, mappings[-1]))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        joined = mapping.join(final_labels, "component", "left")
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return xxhash64(lit(seed), node)

    min_hash_node = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("target")
    )
    return candidates.groupBy("node").agg(
        min_by("target", hash_node("target")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    return (
        relabelled.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
