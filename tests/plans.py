"""Helpers for reading runtime metrics from Spark's executed query plans."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def sum_plan_metric(df: DataFrame, node_name: str, metric: str) -> int:
    """Sum `metric` over all plan nodes named `node_name`. `df` must already be collected."""
    nodes = _iter_plan_nodes(df._jdf.queryExecution().executedPlan())
    return sum(
        n.metrics().apply(metric).value() for n in nodes if n.nodeName() == node_name
    )


def _iter_plan_nodes(plan) -> Iterator:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _iter_plan_nodes(plan.plan())
    for index in range(plan.children().size()):
        yield from _iter_plan_nodes(plan.children().apply(index))
