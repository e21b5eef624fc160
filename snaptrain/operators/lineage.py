"""Lineage between runs and the templates they were cloned from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, isnotnull, lit, struct

from snaptrain.operators.graph import Ancestry, find_roots
from snaptrain.operators.keyed import skew_join


def _build_ancestry(runs: DataFrame) -> Ancestry:
    """Build the ancestry of `runs`, treating a run whose parent was purged as a root."""
    edges = runs.select(col("run_id").alias("node"), "parent_run_id")
    parents = runs.select(
        col("run_id").alias("parent_run_id"), col("run_id").alias("parent")
    )
    return find_roots(skew_join(edges, parents, ["parent_run_id"], "left"))


def run_lineage(runs: DataFrame) -> DataFrame:
    """Return each run's root run, its depth, and whether the lineage was truncated by a purge.

    All three are null for a run whose ancestry contains a cycle.
    """
    roots = _build_ancestry(runs).roots.toDF("run_id", "root_run_id", "depth")
    flags = runs.select(
        col("run_id").alias("root_run_id"),
        isnotnull("parent_run_id").alias("truncated"),
    )
    return runs.select("run_id").join(
        skew_join(roots, flags, ["root_run_id"]), "run_id", "left"
    )


def template_descendants(runs: DataFrame) -> DataFrame:
    """Return the descendant counts, maximum depth and last clone time for each template run.

    This avoids enumerating ancestor-descendant pairs, which are quadratic in the chain length. For
    every k, each run propagates its totals to its ancestor 2**k levels up. Every distance has a
    unique binary representation, so each descendant is counted exactly once.
    """
    ancestry = _build_ancestry(runs)
    creation_times = runs.select(col("run_id").alias("node"), "created_at")
    totals = ancestry.roots.join(creation_times, "node").selectExpr(
        "node",
        "created_at",
        "0L AS n_children",
        "0L AS n_descendants",
        "0L AS generations",
        "timestamp(NULL) AS last_cloned_at",
    )
    for exponent, jump_table in enumerate(ancestry.jumps):
        totals = _propagate_to_ancestors(totals, jump_table, 2**exponent)
    templates = totals.filter(col("n_descendants") > 0)
    return templates.drop("created_at").withColumnRenamed("node", "run_id")


def _propagate_to_ancestors(
    totals: DataFrame, jump_table: DataFrame, distance: int
) -> DataFrame:
    propagated = {
        "node": col("ancestor"),
        "created_at": lit(None).cast("timestamp"),
        "n_children": lit(int(distance == 1)).cast("bigint"),
        "n_descendants": col("n_descendants") + 1,
        "generations": col("generations") + distance,
        "last_cloned_at": greatest("created_at", "last_cloned_at"),
    }
    node_and_ancestor_rows = array(
        struct(*propagated),
        struct(*(value.alias(name) for name, value in propagated.items())),
    )
    return (
        totals.join(jump_table, "node", "left")
        .select(inline(node_and_ancestor_rows))
        .filter(isnotnull("node"))
        .groupBy("node")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_children", "n_descendants")),
            *(
                F.max(name).alias(name)
                for name in ("generations", "last_cloned_at", "created_at")
            ),
        )
    )
