"""Validation and data version resolution for retraining configs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    sha2,
    sort_array,
    to_json,
    when,
)

from snaptrain.operators.catalog import ENTRY_KEY
from snaptrain.operators.graph import connected_components
from snaptrain.operators.keyed import skew_join, with_rarest_item

# Matches a user-entered duration in whole seconds. Nine digits always fit in an int.
_SECONDS = r"\A *([+-]?[0-9]{1,9}) *\z"


def has_invalid_watch_entry() -> Column:
    """Check whether any entry of `watched` is null or has a null slot or asset."""
    return exists(
        "watched", lambda entry: entry["slot"].isNull() | entry["asset"].isNull()
    )


def validate_configs(configs: DataFrame) -> DataFrame:
    """Add `timeout_s`, `delay_s`, `n_watched`, the first `problem` found and `is_valid`."""

    def parse_seconds(col_name: str) -> Column:
        return regexp_extract(col_name, _SECONDS, 1).try_cast("int")

    def is_null_or_below(col_name: str, min_value: int) -> Column:
        return isnull(col_name) | (col(col_name) < min_value)

    problem = (
        when(isnull("watched"), "no_watch_list")
        .when(has_invalid_watch_entry(), "bad_watch_entry")
        .when(is_null_or_below("timeout_s", 0), "bad_timeout")
        .when(is_null_or_below("delay_s", 1), "bad_delay")
    )
    settings = {
        "timeout_s": parse_seconds("refresh_timeout"),
        "delay_s": parse_seconds("refresh_delay"),
        "n_watched": array_size("watched"),
    }
    return (
        configs.withColumns(settings)
        .withColumn("problem", problem)
        .withColumn("is_valid", isnull("problem"))
    )


def _watched_assets() -> Column:
    """Return the distinct assets in `watched`, sorted with nulls first."""
    return sort_array(array_distinct("watched.asset"))


def _with_set_id(configs: DataFrame) -> DataFrame:
    """Add `set_id`, a hash of the watched assets. Configs with the same ID share their versions."""
    return configs.withColumn("set_id", sha2(to_json(_watched_assets()), 256))


def _common_versions(configs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return every `asset_version` common to all assets of each `set_id`, with its `ready_at`.

    Candidate versions are taken only from the asset with the fewest versions.
    """
    versions = entries.select(ENTRY_KEY)
    asset_sets = configs.select("set_id", _watched_assets().alias("members"))
    rarest = with_rarest_item(
        asset_sets, ["set_id"], "members", versions.select("asset_name")
    )
    candidates = skew_join(rarest, versions, ["asset_name"]).select(
        "set_id",
        "asset_version",
        array_size("members").alias("n_assets"),
        explode("members").alias("asset_name"),
    )
    return _complete_versions(skew_join(candidates, entries, ENTRY_KEY))


def _complete_versions(member_versions: DataFrame) -> DataFrame:
    """Return the versions common to all set members, given one row per set, member and version."""
    return (
        member_versions.groupBy("set_id", "asset_version", "n_assets")
        .agg(count("*").alias("n_held"), F.max("registered_at").alias("ready_at"))
        .filter(col("n_held") == col("n_assets"))
        .select("set_id", "asset_version", "ready_at")
    )


def with_common_versions(configs: DataFrame, entries: DataFrame) -> DataFrame:
    """Join configs to each `asset_version` their assets share; `ready_at` is when all had it."""
    configs = _with_set_id(configs)
    return skew_join(configs, _common_versions(configs, entries), ["set_id"]).drop(
        "set_id"
    )


def with_version(configs: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `asset_version`: `data_version` if set, else the latest common version, else null."""
    configs = _with_set_id(configs)
    latest_versions = (
        _common_versions(configs.filter(isnull("data_version")), entries)
        .groupBy("set_id")
        .agg(F.max("asset_version").alias("asset_version"))
    )
    return (
        skew_join(configs, latest_versions, ["set_id"], "left")
        .withColumn("asset_version", coalesce("data_version", "asset_version"))
        .drop("set_id")
    )


def resolve_config_versions(configs: DataFrame, assets: DataFrame) -> DataFrame:
    """Return each config's version, its origin, and whether all watched assets have it."""
    configs = _with_set_id(configs)
    common = _common_versions(configs, assets)
    version_stats = common.groupBy("set_id").agg(
        F.max("asset_version").alias("latest"), count("*").alias("n_common")
    )
    lookup = common.select(
        "set_id", col("asset_version").alias("data_version"), "asset_version"
    )
    is_given = isnotnull("data_version")
    has_latest = isnotnull("latest")
    with_stats = skew_join(configs, version_stats, ["set_id"], "left")
    return skew_join(with_stats, lookup, ["set_id", "data_version"], "left").select(
        "config_id",
        coalesce("data_version", "latest").alias("asset_version"),
        when(is_given, "given")
        .when(has_latest, "latest")
        .otherwise("none")
        .alias("origin"),
        coalesce("n_common", lit(0)).alias("n_common"),
        when(is_given, isnotnull("asset_version"))
        .otherwise(has_latest)
        .alias("is_registered"),
    )


def refresh_sets(configs: DataFrame, assets: DataFrame) -> DataFrame:
    """Group the watched assets that must be registered under one version.

    A config uses one version for all its inputs, so assets watched together, directly or
    transitively through other configs, form a set. Its ID is its minimum asset name.
    """
    watch_lists = configs.select(array_compact(_watched_assets()).alias("names"))
    edges = watch_lists.select(
        get("names", 0).alias("first"), explode("names").alias("asset")
    )
    components = connected_components(edges).toDF("asset", "set_id")
    # Count each config only at its first asset to avoid double counting within a set.
    members = (
        edges.groupBy("asset")
        .agg(count_if(col("asset") == col("first")).alias("n_led"))
        .join(components, "asset", "left")
        .withColumn("set_id", coalesce("set_id", "asset"))
    )
    set_counts = members.groupBy("set_id").agg(
        count("*").alias("n_assets"), F.sum("n_led").alias("n_configs")
    )
    with_counts = skew_join(members, set_counts, ["set_id"])
    versions = skew_join(
        assets.withColumnRenamed("asset_name", "asset"), with_counts, ["asset"]
    )
    common = _complete_versions(versions)
    latest_versions = common.groupBy("set_id").agg(
        F.max("asset_version").alias("common_version")
    )
    return skew_join(with_counts, latest_versions, ["set_id"], "left").select(
        "asset", "set_id", "n_assets", "n_configs", "common_version"
    )
