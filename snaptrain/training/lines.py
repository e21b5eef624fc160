"""Per-group least-squares regression of `y` on `x1`, aggregated without holding groups in memory.

Only rows with a finite feature and label are used. A fit fails unless they contain at least two
distinct feature values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    var_pop,
    when,
)

from snaptrain.operators.catalog import (
    ENTRY_KEY,
    SIDES,
    last_two_pinned,
    pinned_entries,
)
from snaptrain.operators.keyed import lookup_join, product_join, skew_join
from snaptrain.operators.ordered import (
    interleave,
    running_max,
    running_min,
    running_sum,
)
from snaptrain.operators.status import COMPLETED, has_status
from snaptrain.sources.scratch import materialize
from snaptrain.training.common import GROUP_KEY, all_finite, with_status

FEATURE, LABEL = "x1", "y"

_MAX_TIMESTAMP = 2**63 - 1


def _select_training_points(rows: DataFrame) -> DataFrame:
    usable_rows = rows.filter(all_finite(FEATURE, LABEL) & isnotnull("model_group"))
    return usable_rows.select(*GROUP_KEY, "committed_at", FEATURE, LABEL)


def _as_models(fits: DataFrame, *passthrough_cols: str) -> DataFrame:
    error = (
        when(
            isnull("table_uri"),
            "the catalog has no entry for the asset at this version",
        )
        .when(col("n_rows") == 0, "the group has no usable rows")
        .when(~col("varies"), f"{FEATURE} has only one value")
    )
    model_cols = ["slope", "intercept"]
    fits_with_status = with_status(fits.fillna(0, "n_rows"), model_cols, error)
    return fits_with_status.select(
        *passthrough_cols, "n_rows", "status", *model_cols, "error"
    )


def train_planned(plan: DataFrame, assets: DataFrame, rows: DataFrame) -> DataFrame:
    """Fit each planned group on its config's first `watched` asset at its `asset_version`.

    A live asset uses its entire table. Configs that plan the same group on the same snapshot share
    one fit. The other columns of `plan` are preserved.
    """
    keyed_plan = plan.withColumns(
        {"asset_name": get("watched", 0)["asset"], "model_group": col("group_name")}
    )
    cutoff = coalesce(unix_micros("as_of"), lit(_MAX_TIMESTAMP)).alias("until")
    entries = assets.select(*ENTRY_KEY, "table_uri", cutoff)
    requests = materialize(
        skew_join(keyed_plan.drop("watched"), entries, ENTRY_KEY, "left")
    )
    snapshot_key = [*GROUP_KEY, "until"]
    slope = try_divide(covar_pop(FEATURE, LABEL), var_pop(FEATURE))
    fits = (
        lookup_join(
            _select_training_points(rows),
            requests.select(snapshot_key).distinct(),
            GROUP_KEY,
        )
        .filter(unix_micros("committed_at") <= col("until"))
        .groupBy(snapshot_key)
        .agg(
            count("*").alias("n_rows"),
            (F.min(FEATURE) < F.max(FEATURE)).alias("varies"),
            slope.alias("slope"),
            (avg(LABEL) - slope * avg(FEATURE)).alias("intercept"),
        )
    )
    return _as_models(
        skew_join(requests, fits, snapshot_key, "left"), *plan.drop("watched").columns
    )


def _materialize_commit_ranges(rows: DataFrame) -> DataFrame:
    grouped = rows.filter(isnotnull("model_group")).groupBy(GROUP_KEY)
    ranges = grouped.agg(
        F.min("committed_at").alias("first"), F.max("committed_at").alias("last")
    )
    return materialize(ranges)


def backfill_models(assets: DataFrame, rows: DataFrame) -> DataFrame:
    """Fit a regression for every group in every pinned version, using that version's snapshot."""
    requests = (
        product_join(
            pinned_entries(assets), _materialize_commit_ranges(rows), ["table_uri"]
        )
        .filter(col("first") <= col("as_of"))
        .select(*ENTRY_KEY, *GROUP_KEY, "as_of")
    )
    return _as_models(
        _fit_regressions_as_of(requests, _select_training_points(rows)),
        *ENTRY_KEY,
        "model_group",
    )


def score_as_of(models: DataFrame, assets: DataFrame, rows: DataFrame) -> DataFrame:
    """Score each row with the latest model whose snapshot predates the row's commit.

    Rows are scored once per asset on their table. `models` is the output of `backfill_models`.
    If there is no earlier model, `asset_version` and `prediction` are null.
    """
    entries = pinned_entries(assets)
    group = struct("model_group").alias("group")
    asset_key = ["asset_name", "table_uri"]
    model = struct("as_of", "asset_version", "slope", "intercept").alias("line")
    # A model becomes effective one microsecond after its snapshot.
    model_history = (
        models.filter(has_status(COMPLETED))
        .join(entries, ENTRY_KEY)
        .select(*asset_key, group, (unix_micros("as_of") + 1).alias("at"), model)
    )
    passthrough_cols = ["row_id", "committed_at", "model_group"]
    timestamped_rows = rows.select(
        "table_uri", *passthrough_cols, FEATURE, unix_micros("committed_at").alias("at")
    )
    lookups = skew_join(
        timestamped_rows, entries.select(asset_key).distinct(), ["table_uri"]
    )
    prediction = col("newest.intercept") + col("newest.slope") * col(FEATURE)
    return (
        interleave(model_history, lookups.select("*", group), [*asset_key, "group"])
        .running(newest=running_max("line"))
        .rows.filter("is_lookup")
        .withColumn("prediction", when(all_finite(FEATURE), prediction))
        .select("asset_name", *passthrough_cols, "newest.asset_version", "prediction")
    )


def retrain_gain(assets: DataFrame, rows: DataFrame) -> DataFrame:
    """Compare per-group model RMSE for an asset's last two versions on rows held out from both."""
    points = _select_training_points(rows)
    version_pairs = last_two_pinned(assets).selectExpr(
        "*", "new.table_uri", "greatest(old.as_of, new.as_of) AS cutoff"
    )
    test_set = struct("asset_name", *GROUP_KEY, "cutoff").alias("test_set")
    requests = (
        product_join(
            materialize(version_pairs), _materialize_commit_ranges(rows), ["table_uri"]
        )
        .filter(col("last") > col("cutoff"))
        .select(test_set, "model_group", inline(array(*SIDES)))
    )
    model = struct("asset_version", "slope", "intercept")
    model_pairs = (
        _fit_regressions_as_of(requests, points)
        .filter("varies")
        .groupBy("test_set")
        .agg(F.min(model).alias("old"), F.max(model).alias("new"))
        .filter("old.asset_version != new.asset_version")
        .select("test_set.*", *SIDES)
    )

    # Compute residuals per row: deriving them from aggregate sums loses precision for a close fit.
    def rmse(side: str) -> Column:
        predicted = col(side)["intercept"] + col(side)["slope"] * col(FEATURE)
        return sqrt(avg(F.pow(col(LABEL) - predicted, 2))).alias(f"{side}_rmse")

    versions = (col(side)["asset_version"].alias(f"{side}_version") for side in SIDES)
    return (
        lookup_join(points, materialize(model_pairs), GROUP_KEY)
        .filter(col("committed_at") > col("cutoff"))
        .groupBy("asset_name", "model_group", *versions)
        .agg(count("*").alias("n_test"), *map(rmse, SIDES))
    )


def _fit_regressions_as_of(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Add `n_rows`, `varies`, `slope` and `intercept` for each group in `requests` at its `as_of`.

    Rows are aggregated into per-commit moments, whose running sums give the regression at any
    timestamp. This avoids duplicating a row for every version that contains it.
    """
    commit_stats = points.groupBy(*GROUP_KEY, col("committed_at").alias("at")).agg(
        count("*").alias("n"),
        avg(FEATURE).alias("mean_x"),
        avg(LABEL).alias("mean_y"),
        var_pop(FEATURE).alias("var_x"),
        covar_pop(FEATURE, LABEL).alias("cov_xy"),
        F.min(FEATURE).alias("min_x"),
        F.max(FEATURE).alias("max_x"),
    )
    # Center the sums on the means of the group's first commit to avoid catastrophic cancellation
    # when values are large and close together.
    n = col("n")
    first_commit = running_min(when(n > 0, struct("at", "mean_x", "mean_y")))
    origin_x = col("origin.mean_x")
    origin_y = col("origin.mean_y")
    dx = col("mean_x") - origin_x
    dy = col("mean_y") - origin_y
    sums = (
        interleave(commit_stats, requests.withColumnRenamed("as_of", "at"), GROUP_KEY)
        .running(origin=first_commit)
        .running(
            n_rows=running_sum(n),
            x=running_sum(n * dx),
            y=running_sum(n * dy),
            xx=running_sum(n * (col("var_x") + dx * dx)),
            xy=running_sum(n * (col("cov_xy") + dx * dy)),
            low=running_min("min_x"),
            high=running_max("max_x"),
        )
        .rows.filter("is_lookup")
    )
    x, y, xx, xy = (col(name) / col("n_rows") for name in ("x", "y", "xx", "xy"))
    slope = try_divide(xy - x * y, xx - x * x)
    return sums.withColumns(
        {
            "varies": col("low") < col("high"),
            "slope": slope,
            "intercept": origin_y + y - slope * (origin_x + x),
        }
    )
