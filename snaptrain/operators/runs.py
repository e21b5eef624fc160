"""Query the run history by model group and by input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, explode, lit, map_values, struct

from snaptrain.functions import run_names
from snaptrain.functions.inputs import path_asset, path_version


def named_runs(
    runs: DataFrame, group_pattern: str = run_names.ANY_GROUP_PATTERN
) -> DataFrame:
    """Return runs named `<group>_<14 digits>_<suffix>`, adding `group_name` and `training_ts`."""
    return (
        runs.filter(run_names.is_valid_run_name("display_name", group_pattern))
        .withColumn("group_name", run_names.group_name("display_name", group_pattern))
        .withColumn("training_ts", run_names.training_ts("display_name", "group_name"))
    )


def filter_default_group_runs(runs: DataFrame) -> DataFrame:
    """Return the `named_runs` whose group is allowed by default, without an allow-list."""
    return named_runs(runs, run_names.DEFAULT_GROUP_PATTERN)


def filter_allow_listed_runs(runs: DataFrame, allow_list: str) -> DataFrame:
    """Return the `named_runs` whose group matches the comma-separated `allow_list`."""
    # Use a scalar subquery to check for malformed patterns once instead of once per run.
    patterns = runs.sparkSession.range(1).select(
        run_names.allow_list_patterns(lit(allow_list))
    )
    candidates = named_runs(runs).withColumn("patterns", patterns.scalar())
    return candidates.filter(run_names.matches_any("group_name", "patterns")).drop(
        "patterns"
    )


def template_rank(*payload_columns: str) -> Column:
    """Build a struct that sorts `named_runs` newest first and includes `payload_columns`.

    The newest run has the highest timestamp in its name; ties go to the lowest `list_pos`.
    """
    age = (-col("training_ts").try_cast("bigint")).alias("age")
    return struct(age, "list_pos", "run_id", *payload_columns)


def run_inputs(runs: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per input: `keep_columns`, `slot`, `input_path`, asset name and version."""
    path = col("input_path")
    return runs.select(
        *keep_columns, explode("inputs").alias("slot", "input_path")
    ).withColumns({"asset_name": path_asset(path), "asset_version": path_version(path)})


def get_input_versions(runs: DataFrame, *keep_columns: str) -> DataFrame:
    """Return `keep_columns` with each distinct `asset_name` and `asset_version` a run reads."""
    path = col("path")
    paths = runs.select(
        *keep_columns, explode(array_distinct(map_values("inputs"))).alias("path")
    )
    return paths.filter(path.contains(":")).select(
        *keep_columns,
        path_asset(path).alias("asset_name"),
        path_version(path).alias("asset_version")
    )
