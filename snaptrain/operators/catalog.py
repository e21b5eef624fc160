"""Queries over the catalog of asset versions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lead,
    left,
    length,
    lit,
    max_by,
    nullif,
    row_number,
    struct,
)

from snaptrain.functions import run_names
from snaptrain.functions.clock import week_number, week_start
from snaptrain.operators.keyed import latest_by, skew_join
from snaptrain.operators.ordered import OrderedGroups, running_count
from snaptrain.operators.registration import LIVE, LIVE_SUFFIX, PINNED, PINNED_SUFFIX
from snaptrain.operators.runs import run_inputs, get_input_versions

ENTRY_KEY = ["asset_name", "asset_version"]
SIDES = ("old", "new")

# 2^14 HyperLogLog registers give a standard error of 0.8%; low-cardinality sketches stay sparse.
_SKETCH_LOG_SIZE = 14


def pinned_entries(assets: DataFrame) -> DataFrame:
    """Return the name, version, `table_uri` and `as_of` of entries pinned to a point in time."""
    return assets.filter(isnotnull("as_of")).select(*ENTRY_KEY, "table_uri", "as_of")


def latest_pinned(assets: DataFrame) -> DataFrame:
    """Return the pinned entry with the highest version for each asset."""
    return latest_by(pinned_entries(assets), ["asset_name"], ["asset_version"])


def last_two_pinned(assets: DataFrame) -> DataFrame:
    """Return each asset's two latest pinned entries as structs `new` and `old`, if it has two."""
    # Spark keeps only the top two rows per asset in each task before shuffling for the window.
    rank = row_number().over(
        Window.partitionBy("asset_name").orderBy(desc("asset_version"))
    )
    entry = struct("asset_version", "table_uri", "as_of")
    return (
        pinned_entries(assets)
        .withColumn("rank", rank)
        .filter(col("rank") <= 2)
        .groupBy("asset_name")
        .agg(F.min(entry).alias("old"), F.max(entry).alias("new"))
        .filter(col("old.asset_version") != col("new.asset_version"))
    )


def latest_asset_versions(assets: DataFrame) -> DataFrame:
    """Return each asset's lexicographically highest version, its metadata and the version count."""
    version = col("asset_version").alias("latest_version")
    entry = struct(version, "kind", "table_uri", "as_of", "registered_at")
    return (
        assets.groupBy("asset_name")
        .agg(
            max_by(entry, "asset_version").alias("entry"),
            count("*").alias("n_versions"),
        )
        .select("asset_name", "entry.*", "n_versions")
    )


def _summarise_versions(assets: DataFrame) -> DataFrame:
    return assets.groupBy("asset_name").agg(
        F.max("asset_version").alias("latest_version"), count("*").alias("n_versions")
    )


def versions_behind(assets: DataFrame) -> DataFrame:
    """Return each entry with its asset's `latest_version` and the number of higher versions."""
    versions = OrderedGroups.of_table(
        assets.select(ENTRY_KEY), ["asset_name"], ["asset_version"]
    )
    ranked = versions.running(rank=running_count()).rows
    n_behind = col("n_versions") - col("rank")
    return skew_join(ranked, _summarise_versions(assets), ["asset_name"]).select(
        *ENTRY_KEY, "latest_version", n_behind.alias("versions_behind")
    )


def resolve_inputs(runs: DataFrame, assets: DataFrame, *extra_cols: str) -> DataFrame:
    """Left-join every run input to its catalog entry, marking unmatched inputs as unresolved."""
    entries = assets.select(
        *ENTRY_KEY, "kind", "table_uri", "as_of", lit(True).alias("known")
    )
    return skew_join(
        run_inputs(runs, "run_id", *extra_cols), entries, ENTRY_KEY, "left"
    ).select(
        "run_id",
        *extra_cols,
        "slot",
        "input_path",
        *ENTRY_KEY,
        isnotnull("known").alias("resolved"),
        "kind",
        "table_uri",
        "as_of",
    )


def replace_suffix(name: Column, old: str, new: str) -> Column:
    """Replace the suffix `old` with `new`. Assumes that `name` ends in `old`."""
    return concat(left(name, length(name) - len(old)), lit(new))


def missing_live_entries(assets: DataFrame, now: Column) -> DataFrame:
    """Build a live entry, registered at `now`, for each pinned entry with no live counterpart."""
    name = col("asset_name")
    live_entries = assets.filter(
        (col("kind") == PINNED) & name.endswith(PINNED_SUFFIX)
    ).withColumns(
        {
            "asset_name": replace_suffix(name, PINNED_SUFFIX, LIVE_SUFFIX),
            "kind": lit(LIVE),
            "as_of": lit(None).cast("timestamp"),
            "registered_at": now,
        }
    )
    return live_entries.join(assets.select(ENTRY_KEY), ENTRY_KEY, "anti")


def missed_refreshes(assets: DataFrame) -> DataFrame:
    """Find gaps in each pinned asset's weekly versions, up to the catalog's latest week."""
    weeks = pinned_entries(assets).select(
        "asset_name", week_number("as_of").alias("week")
    )
    end_week = weeks.select(F.max("week") + 1).scalar()
    # The window sees one row per asset and week, regardless of the number of versions.
    next_week = lead("week").over(Window.partitionBy("asset_name").orderBy("week"))
    first_missed_week = col("week") + 1
    return (
        weeks.distinct()
        .withColumn("next_week", next_week)
        .select(
            "asset_name",
            week_start(first_missed_week).alias("gap_start"),
            (coalesce("next_week", end_week) - first_missed_week).alias("n_weeks"),
            isnull("next_week").alias("ongoing"),
        )
        .filter(col("n_weeks") > 0)
    )


def asset_version_usage(assets: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the runs and batches that read each entry, and flag unused, superseded entries."""
    usage = (
        get_input_versions(runs, "batch_id", "created_at")
        .groupBy(ENTRY_KEY)
        .agg(
            count("*").alias("n_runs"),
            count_distinct("batch_id").alias("n_batches"),
            F.min("created_at").alias("first_used_at"),
            F.max("created_at").alias("last_used_at"),
        )
    )
    entries = skew_join(
        assets.select(ENTRY_KEY), _summarise_versions(assets), ["asset_name"]
    )
    is_retirable = (col("n_runs") == 0) & (col("asset_version") < col("latest_version"))
    return (
        entries.join(usage, ENTRY_KEY, "left")
        .fillna(0, ["n_runs", "n_batches"])
        .select(*usage.columns, is_retirable.alias("retirable"))
    )


def approx_asset_consumers(runs: DataFrame) -> DataFrame:
    """Estimate the number of distinct runs and model groups that read each input asset."""

    def approx_distinct(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_LOG_SIZE))

    group_name = run_names.group_name("display_name", run_names.DEFAULT_GROUP_PATTERN)
    runs_with_group = runs.withColumn("group_name", nullif(group_name, lit("")))
    return (
        run_inputs(runs_with_group, "run_id", "group_name")
        .filter(col("input_path").contains(":"))
        .groupBy("asset_name")
        .agg(
            count("*").alias("n_inputs"),
            approx_distinct("run_id").alias("approx_runs"),
            approx_distinct("group_name").alias("approx_groups"),
        )
    )
