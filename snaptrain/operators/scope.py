"""Find the runs in each config's retraining scope and select the template runs.

A run is in scope if its name follows the convention, its group is allowed, and for every watched
entry its input in that slot starts with the asset's name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    map_values,
    min_by,
    struct,
)

from snaptrain.functions import run_names
from snaptrain.functions.inputs import path_asset
from snaptrain.operators.keyed import prefix_join, product_join, skew_join
from snaptrain.operators.runs import named_runs, template_rank
from snaptrain.operators.scope_index import (
    PROFILE_COLUMNS,
    ScopeIndex,
    match_stems_to_watched_assets,
    with_profile,
)
from snaptrain.sources.scratch import materialize


def filter_asset_consumers(configs: DataFrame, runs: DataFrame) -> DataFrame:
    """Match each watched slot and asset to the runs whose path in that slot starts with the asset.

    `same_asset` is false for prefix-only matches, such as 'orders-old:2' matching 'orders'.
    """
    input_entries = inline(arrays_zip("slots", "stems", map_values("inputs")))
    inputs = with_profile(configs, runs).select(
        "run_id", input_entries.alias("slot", "stem", "input_path")
    )
    same_asset = path_asset(col("input_path")).eqNullSafe(col("asset"))
    return skew_join(
        inputs, match_stems_to_watched_assets(configs, inputs), ["slot", "stem"]
    ).select("slot", "asset", "run_id", "input_path", same_asset.alias("same_asset"))


def filter_all_assets(configs: DataFrame, runs: DataFrame) -> DataFrame:
    """For each config, return the runs that read all its watched assets, regardless of run name."""
    null_group = lit(None).cast("string")
    profiles = with_profile(configs, runs.withColumn("group_name", null_group))
    index = ScopeIndex(configs.withColumn("model_groups", null_group), profiles)
    return index.match_assets(profiles).select("config_id", "run_id", "display_name")


def filter_model_groups(configs: DataFrame, runs: DataFrame) -> DataFrame:
    """For each config with an allow-list, return the runs in allowed groups, regardless of inputs.

    Each distinct entry is evaluated once per distinct group that starts with its literal prefix.
    """
    parsed_runs = named_runs(runs).select("run_id", "group_name", "training_ts")
    entry = explode(run_names.parse_allow_list("model_groups")).alias("entry")
    entries = configs.select("config_id", entry)
    pattern_columns = {
        "start": run_names.extract_literal_prefix(col("entry")),
        "patterns": run_names.allow_list_patterns("entry"),
    }
    patterns = entries.select("entry").distinct().withColumns(pattern_columns)
    groups = materialize(parsed_runs.select("group_name").distinct())
    group_lines = groups.withColumn("line", concat("group_name", lit("\n")))
    matches = materialize(
        prefix_join(group_lines, "line", patterns, "start", [], product_join)
        .filter(run_names.matches_any("group_name", "patterns"))
        .select("entry", "group_name")
    )
    allowed_groups = product_join(entries, matches, ["entry"]).drop("entry").distinct()
    return skew_join(parsed_runs, allowed_groups, ["group_name"]).select(
        "config_id", *parsed_runs.columns
    )


def filter_in_scope(configs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the in-scope runs for each config."""
    profiles = with_profile(configs, named_runs(runs))
    matches = ScopeIndex(configs, profiles).match(profiles)
    return matches.select("config_id", "run_id", "group_name", "training_ts")


def _aggregate_candidates(candidates: DataFrame, group_keys: list[str]) -> DataFrame:
    return candidates.groupBy(group_keys).agg(
        F.min("rank").alias("rank"),
        min_by("display_name", "rank").alias("display_name"),
        min_by("created_at", "rank").alias("created_at"),
        F.max("rival").alias("rival"),
        F.max("last_created_at").alias("last_created_at"),
        F.sum("n_candidates").alias("n_candidates"),
    )


def select_group_templates(configs: DataFrame, runs: DataFrame) -> DataFrame:
    """Select the newest in-scope run per config and group as the template to clone for retraining.

    The result has the template's `run_id`, `display_name` and `training_ts`, the number of in-scope
    runs (`n_candidates`), and flags for whether another candidate has the same `training_ts`
    (`tied`) or was created after the template (`hides_later_run`).
    """
    candidates = with_profile(configs, named_runs(runs)).withColumns(
        {
            "rank": template_rank("training_ts"),
            # Reverse the tie-break, so this selects a different run if and only if there is a tie.
            "rival": struct("training_ts", "list_pos", "run_id"),
            "last_created_at": col("created_at"),
            "n_candidates": lit(1),
        }
    )
    # Pre-aggregate by profile so the join does not repeat a hot asset's history for every config.
    profiles = materialize(_aggregate_candidates(candidates, PROFILE_COLUMNS))
    matches = ScopeIndex(configs, profiles).match(profiles)
    return _aggregate_candidates(matches, ["config_id", "group_name"]).selectExpr(
        "config_id",
        "group_name",
        "rank.run_id",
        "display_name",
        "rank.training_ts",
        "n_candidates",
        "rival.run_id != rank.run_id AS tied",
        "last_created_at > created_at AS hides_later_run",
    )


def scope_counts(configs: DataFrame, runs: DataFrame) -> DataFrame:
    """Count total runs, in-scope runs and in-scope groups for each config."""
    counts = (
        select_group_templates(configs, runs)
        .groupBy("config_id")
        .agg(F.sum("n_candidates").alias("n_in_scope"), count("*").alias("n_groups"))
    )
    return (
        configs.select("config_id", runs.select(count("*")).scalar().alias("n_listed"))
        .join(counts, "config_id", "left")
        .fillna(0, ["n_in_scope", "n_groups"])
        .withColumn("is_empty", col("n_in_scope") == 0)
    )
