"""Forest traversal and connected components in a logarithmic number of iterations.

Each iteration is materialized to the shared scratch directory, so losing an executor recomputes
at most one iteration.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    when,
)

from snaptrain.operators.keyed import skew_join
from snaptrain.sources.scratch import materialize_with_counts


class Ancestry(NamedTuple):
    """The roots and ancestor jump tables of a forest.

    `roots` has `node`, `root` and `depth` for each node that reaches a root. `jumps[k]` has `node`
    and `ancestor` for each node with an ancestor exactly 2**k levels up.
    """

    roots: DataFrame
    jumps: list[DataFrame]


def find_roots(parents: DataFrame) -> Ancestry:
    """Find the roots of a forest by pointer doubling.

    `parents` has one row per `node`; `parent` is a node, or null for a root. Nodes in a cycle and
    their descendants have no root.
    """
    is_root = isnull("parent")
    pointers = parents.select(
        "node",
        coalesce("parent", "node").alias("ancestor"),
        when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
        is_root.alias("arrived"),
    )
    at_root = col("arrived")
    resolved, jumps = None, []
    while True:
        pointers, (n_resolved, n_pending) = materialize_with_counts(
            pointers, at_root, ~at_root
        )
        newly_resolved = pointers.filter(at_root)
        pending = pointers.filter(~at_root)
        resolved = (
            newly_resolved if resolved is None else resolved.unionByName(newly_resolved)
        )
        # Depths are contiguous: if an iteration resolves no nodes, the rest all lead into cycles.
        if not (n_resolved and n_pending):
            return Ancestry(
                resolved.selectExpr("node", "ancestor AS root", "depth"), jumps
            )
        jumps.append(pending.select("node", "ancestor"))
        next_hops = resolved.unionByName(pending).toDF(
            "ancestor", "next", "next_depth", "arrived"
        )
        pointers = skew_join(pending.drop("arrived"), next_hops, ["ancestor"]).select(
            "node",
            col("next").alias("ancestor"),
            (col("depth") + col("next_depth")).alias("depth"),
            "arrived",
        )


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each `node` to `component`, its minimum connected node. Minimum nodes are omitted.

    `node_pairs` is a two-column edge list. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until convergence.
    The number of edges never grows and no node's adjacency list is collected in one place.
    """
    edges = node_pairs.select(
        greatest(*node_pairs.columns).alias("high"),
        least(*node_pairs.columns).alias("low"),
    ).filter(col("high") != col("low"))
    n_moved = 1
    while n_moved:
        edges, (n_moved,) = materialize_with_counts(
            _small_star(_large_star(edges)), col("moved")
        )
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    return skew_join(edges, _min_neighbours(edges, "low"), ["low"], "left").select(
        "high", coalesce("least", "low").alias("low"), isnotnull("least").alias("moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    should_move = col("low") != col("least")
    return (
        skew_join(edges, _min_neighbours(edges, "high"), ["high"])
        .select(
            when(should_move, col("low")).otherwise(col("high")).alias("high"),
            col("least").alias("low"),
            (col("moved") | should_move).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )
