"""Matching all configs against the whole run history without trying every pair.

A run is in a config's scope if its group is allowed and, for every watched entry, its input in
that slot starts with the asset's name. Three steps turn that test into equi-joins:

1. Input paths are cut to their *stems*: 'orders:7' becomes 'orders:'. There are about as many
   distinct stems as assets, and only they are joined to the watched assets by prefix.
2. Each config gets an *anchor*, the one watched entry or listed group that the fewest configs
   share, and is filed under the stems or the group that satisfy it.
3. A run looks up its own stems and group, and the configs found are checked in full.

Runs of one group with the same stems have the same *profile* and look alike to every config, so
callers may fold them into one row before matching.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    forall,
    get,
    inline,
    isnotnull,
    left,
    length,
    lit,
    map_keys,
    map_values,
    nvl2,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
    zip_with,
)

from snaptrain.functions import run_names
from snaptrain.functions.inputs import path_asset, path_version
from snaptrain.operators.configs import has_invalid_watch_entry
from snaptrain.operators.keyed import (
    prefix_join,
    get_shuffle_partitions,
    skew_join,
    with_rarest_item,
)
from snaptrain.sources.scratch import materialize

PROFILE_COLUMNS = ["group_name", "slots", "stems"]

# Up to this many watched assets that reach into a version are looked up without a join.
MAX_LISTED_PREFIX_HASHES = 1000


class ScopeIndex:
    """`configs`, filed for looking up runs whose slots and stems occur in `profiles`."""

    def __init__(self, configs: DataFrame, profiles: DataFrame):
        self._n_lanes = get_shuffle_partitions(profiles)
        inputs = profiles.select(
            inline(arrays_zip("slots", "stems")).alias("slot", "stem")
        )
        stems = match_stems_to_watched_assets(configs, inputs)
        rules = skew_join(
            _build_anchored_rules(configs), stems, ["slot", "asset"], "left"
        )
        # Once stored, the index has a known size. If it is small, the runs are never shuffled.
        self._rules = materialize(
            rules.withColumn("key", self._rule_key()).drop(*stems.columns)
        )

    def match_assets(self, profiles: DataFrame) -> DataFrame:
        """Pair rows that have the `PROFILE` columns with the rules whose assets they all read."""

        def is_read(entry: Column) -> Column:
            position = array_position("slots", entry["slot"]).cast("int")
            return get("stems", position - 1).startswith(entry["asset"])

        keyed = profiles.withColumn("key", self._profile_key(profiles))
        return skew_join(keyed, self._rules, ["key"]).filter(forall("watched", is_read))

    def match(self, profiles: DataFrame) -> DataFrame:
        """Add to rows that have the `PROFILE` columns each `config_id` whose scope they are in."""
        is_allowed = (
            when(isnotnull("listed_group"), col("listed_group") == col("group_name"))
            .when(
                isnotnull("patterns"), run_names.matches_any("group_name", "patterns")
            )
            .otherwise(run_names.is_default_group("group_name"))
        )
        matches = self.match_assets(profiles).filter(is_allowed)
        return matches.selectExpr("config_id", *profiles.columns)

    def _rule_key(self) -> Column:
        # A rule without an anchor matches everything. It meets the runs lane by lane, so that they
        # do not all arrive at one task.
        every_lane = transform(sequence(lit(0), lit(self._n_lanes - 1)), _salt_key)
        return explode(
            when(isnotnull("slot"), array(_input_key(col("slot"), col("stem"))))
            .when(isnotnull("asset"), array(_group_key("asset")))
            .otherwise(every_lane)
        )

    def _profile_key(self, profiles: DataFrame) -> Column:
        identity = ["run_id"] if "run_id" in profiles.columns else PROFILE_COLUMNS
        lane = _salt_key(pmod(F.hash(*identity), lit(self._n_lanes)))
        inputs = coalesce(zip_with("slots", "stems", _input_key), array())
        return explode(concat(inputs, array(_group_key("group_name"), lane)))


def with_profile(configs: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the arrays `slots` and `stems`, which run parallel to the entries of `inputs`.

    A path loses its version only if no watched asset could tell. An asset such as 'orders:2025'
    reaches into the version, and any path that it matches that way has the same `_colon_mark`.
    Paths with such a mark stay whole, which is never wrong.
    """
    assets = configs.selectExpr("explode(watched.asset) AS asset").filter(
        "contains(asset, ':')"
    )
    marks = assets.select(_colon_prefix_hash(col("asset")).alias("mark")).distinct()
    listed = [mark for (mark,) in marks.take(MAX_LISTED_PREFIX_HASHES + 1)]
    is_listed = len(listed) <= MAX_LISTED_PREFIX_HASHES
    paths = map_values("inputs")
    if not is_listed:
        own = runs.select(
            "run_id", explode(transform(paths, _colon_prefix_hash)).alias("mark")
        )
        watched = skew_join(own, marks, ["mark"], "semi").groupBy("run_id")
        runs = runs.join(
            watched.agg(collect_set("mark").alias("_marks")), "run_id", "left"
        )

    def stem(path: Column) -> Column:
        mark = _colon_prefix_hash(path)
        is_watched = mark.isin(listed) if is_listed else array_contains("_marks", mark)
        cut = concat(path_asset(path), lit(":"))
        return when(is_watched | ~path.contains(":"), path).otherwise(cut)

    profile = {"slots": map_keys("inputs"), "stems": transform(paths, stem)}
    return runs.withColumns(profile).drop("_marks")


def _colon_prefix_hash(path: Column) -> Column:
    """A 64-bit hash of the text up to the first character after the last colon."""
    return xxhash64(path_asset(path), left(path_version(path), lit(1)))


def match_stems_to_watched_assets(configs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Each distinct `slot` and `stem` of `inputs` with every watched `asset` it starts with."""
    watched = configs.selectExpr("inline(watched)").dropna().distinct()
    return prefix_join(
        inputs.select("slot", "stem").distinct(), "stem", watched, "asset", ["slot"]
    )


def _build_anchored_rules(configs: DataFrame) -> DataFrame:
    """A rule for each `listed_group` of a plain allow-list, else one for the whole config.

    Its anchor is a `slot` and `asset`. Without a slot it is the listed group, or nothing at all.
    """
    is_pattern = run_names.has_patterns("model_groups")
    plain_names = when(~is_pattern, run_names.parse_allow_list("model_groups"))
    as_entry = expr("named_struct('slot', string(NULL), 'asset', listed_group)")
    needs = nvl2("listed_group", array_append("watched", as_entry), "watched")
    rules = (
        configs.filter(~has_invalid_watch_entry())
        .select(
            "config_id",
            "watched",
            when(is_pattern, run_names.allow_list_patterns("model_groups")).alias(
                "patterns"
            ),
            explode_outer(plain_names).alias("listed_group"),
        )
        .withColumn("needs", needs)
    )
    all_needs = rules.selectExpr("explode(needs) AS anchor")
    return with_rarest_item(
        rules, ["config_id", "listed_group"], "needs", all_needs
    ).selectExpr("config_id", "watched", "patterns", "listed_group", "anchor.*")


def _input_key(slot: Column, stem: Column) -> Column:
    return concat(length(slot).cast("string"), lit(":"), slot, stem)


def _group_key(group: str) -> Column:
    return concat(lit("group:"), group)


def _salt_key(lane: Column) -> Column:
    return concat_ws(":", lit("lane"), lane)
