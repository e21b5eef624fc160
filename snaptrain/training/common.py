"""Shared training helpers for row validation, snapshot selection and model status."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, isnotnull, isnull, lit, when

from snaptrain.operators.catalog import latest_pinned
from snaptrain.operators.keyed import skew_join
from snaptrain.operators.snapshots import join_entry_snapshots
from snaptrain.operators.status import COMPLETED, FAILED
from snaptrain.sources.scratch import materialize
from snaptrain.training.groups import fit_groups
from snaptrain.training.learner import TrainingSpec

FEATURES = ("x1", "x2", "x3", "x4")

# Keys that identify a model group within a table, and within one snapshot of that table.
GROUP_KEY = ["model_group", "table_uri"]
SNAPSHOT_GROUP_KEY = [*GROUP_KEY, "as_of"]


def all_finite(*columns: str) -> Column:
    """Check that none of the `columns` is null, NaN or infinite. The result is never null."""
    # Spark orders NaN above infinity.
    abs_values = (F.abs(col(name).cast("double")) for name in columns)
    is_finite = reduce(operator.and_, (value < float("inf") for value in abs_values))
    return coalesce(is_finite, lit(False))


def with_status(
    fits: DataFrame, model_columns: Sequence[str], error: Column
) -> DataFrame:
    """Add `status` and `error`, and set `model_columns` to null for failed fits.

    A fit fails if `error` is not null or any of its model values is not a finite double.
    """
    overflow_error = when(
        ~all_finite(*model_columns), "the fit is beyond floating-point range"
    )
    is_completed = isnull("error")
    return fits.withColumn("error", coalesce(error, overflow_error)).withColumns(
        {
            "status": when(is_completed, COMPLETED).otherwise(FAILED),
            **{name: when(is_completed, col(name)) for name in model_columns},
        }
    )


def is_usable(spec: TrainingSpec) -> Column:
    """Check that a training row has a non-null group, finite features and a finite label."""
    return isnotnull(spec.group) & all_finite(*spec.features, spec.label)


def fit_snapshots(entries: DataFrame, rows: DataFrame, spec: TrainingSpec) -> DataFrame:
    """Fit a model for each `model_group` in each of the pinned `entries`, using `fit_groups`.

    Assets pinned to the same table and timestamp reuse the same fits.
    """
    group_col = col(spec.group).cast("string")
    rows_with_group = rows.filter(group_col.isNotNull()).withColumn(
        "model_group", group_col
    )
    snapshot_rows = join_entry_snapshots(
        entries.select("table_uri", "as_of").distinct(), rows_with_group
    )
    fits = fit_groups(snapshot_rows, SNAPSHOT_GROUP_KEY, spec, is_usable(spec))
    return skew_join(fits, entries, ["table_uri", "as_of"]).select(
        "asset_name",
        "model_group",
        "asset_version",
        "n_rows",
        "status",
        "model",
        "error",
    )


def fit_linear_models(
    assets: DataFrame, rows: DataFrame, spec: TrainingSpec
) -> DataFrame:
    """Fit on the latest pinned versions, returning `intercept`, `w1`, `w2`, ... and `loss`."""
    fits = fit_snapshots(materialize(latest_pinned(assets)), rows, spec)
    model = from_json("model", "intercept double, weights array<double>, loss double")
    weights = {f"w{i + 1}": model["weights"][i] for i in range(len(spec.features))}
    columns = {"intercept": model["intercept"], **weights, "loss": model["loss"]}
    return fits.withColumns(columns).drop("model")
