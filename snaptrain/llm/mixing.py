"""Mix sources to target weights with Pareto order sampling, using only Spark SQL.

A source's target is first filled with full copies of all its documents. For the remainder, each
document gets an inclusion probability and is ranked by its random odds divided by its inclusion
odds. The lowest ranks are selected until the sample reaches its fixed size, measured in the same
unit as the targets (words or tokens).
See Rosén, "On Sampling with Probability Proportional to Size" (1997).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log2,
    nanvl,
    rint,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from snaptrain.llm.columns import add_lookup_columns
from snaptrain.operators.keyed import get_shuffle_partitions
from snaptrain.operators.ordered import OrderedGroups, running_count, running_sum
from snaptrain.sources.scratch import materialize

# Importance is quantised on a log scale, so a source has at most 641 distinct values.
_LEVELS_PER_DOUBLING = 8
_DOUBLINGS = 40


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return a (`source`, `weight`) table that assigns `weight_cycle` to the sources round-robin.

    Sources are sorted by code point, with nulls last.
    """
    sources = docs.select(col(source_col).cast("string").alias("source")).distinct()
    keyed_sources = sources.withColumns({"all": lit(0), "is_null": isnull("source")})
    ordered_sources = OrderedGroups.of_result(
        keyed_sources, ["all"], ["is_null", "source"]
    )
    weight = get(
        lit(list(map(float, weight_cycle))),
        ((col("number") - 1) % len(weight_cycle)).cast("int"),
    )
    return ordered_sources.running(number=running_count()).rows.select(
        "source", weight.alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    *,
    importance: Column | None = None,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add `source_size`, `target`, `inclusion`, `copies` and `taken` to `docs`, scanning it twice.

    A total of `budget` times the sum of all sizes is allocated to the sources according to the
    `weights` table (`source`, `weight`). Each target is capped at `max_copies` times its source's
    size, and the excess is redistributed. `inclusion`, the probability of one extra copy beyond the
    full ones, is proportional to `importance` and capped at 1. Importance defaults to the square
    root of the size, which favours long documents without excluding short ones. `taken` is `copies`
    times the size; its sum per source is within half a document of the target. The result depends
    on `seed`, but not on row order or partitioning.

    Null is treated as a regular source. A source with no positive weight, or of size 0, gets no
    allocation, and duplicate weight rows are summed. A null or negative size counts as 0; a null,
    NaN or non-positive importance gets the lowest level. Ids may be null. Rows with the same id,
    source, size and importance tie in rank, and are sampled together as one document.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "budget must not be negative, and max_copies must be at least 1."
        )
    source_key = _source_key(source_col)
    size = greatest(col(size_col).cast("bigint"), lit(0))
    level = _quantise_importance(sqrt(size) if importance is None else importance)
    draw = (
        shiftrightunsigned(xxhash64(lit(seed), id_col, source_key, size), 12) + 0.5
    ) / 2**52
    sampling_units = materialize(
        docs.select(source_key, size, level, draw).toDF("key", "size", "level", "draw")
    )
    level_sizes = materialize(
        sampling_units.groupBy("key", "level").agg(F.sum("size").alias("size"))
    )
    allocations = materialize(
        _with_scale(
            _compute_source_targets(level_sizes, weights, budget, max_copies),
            level_sizes,
        )
    )

    def build_sampling_columns(allocation: Column) -> dict[str, Column]:
        inclusion = _inclusion_probability(allocation["scale"], level)
        is_sampled = _rank(draw, inclusion) <= allocation["last_rank"]
        copies = allocation["whole_copies"] + when(is_sampled, 1).otherwise(0)
        return {
            "source_size": allocation["source_size"],
            "target": allocation["target"],
            "inclusion": inclusion,
            "copies": copies,
            "taken": copies * size,
        }

    return add_lookup_columns(
        docs,
        source_key,
        allocations.join(
            _compute_rank_cutoffs(sampling_units, allocations), "key", "left"
        ),
        build_sampling_columns,
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a 1-based `copy` index."""
    sampled = mixed.filter(col("copies") > 0)
    return sampled.withColumn("copy", explode(sequence(lit(1), "copies")))


def _source_key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(source_col).cast("string").alias("source"))


def _quantise_importance(importance: Column) -> Column:
    clamped = greatest(
        nanvl(importance.cast("double"), lit(0.0)), lit(2.0**-_DOUBLINGS)
    )
    exponent = least(log2(clamped), lit(_DOUBLINGS))
    return F.pow(2.0, rint(exponent * _LEVELS_PER_DOUBLING) / _LEVELS_PER_DOUBLING)


def _inclusion_probability(scale: Column, level: Column) -> Column:
    return least(scale * level, lit(1.0))


def _rank(draw: Column, inclusion: Column) -> Column:
    """Return random odds divided by inclusion odds: 0 if `inclusion` is 1, null if it is 0."""
    return try_divide(draw * (1 - inclusion), (1 - draw) * inclusion)


def _compute_source_targets(
    level_sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute `source_size`, `target`, `whole_copies` and the `remainder` to sample per source.

    Sources reach their caps in order of cap-to-weight ratio. Assuming that any prefix of that order
    is capped gives a lower bound on the allocation per unit weight, and the largest bound is exact.
    """
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    source_weights = valid_weights.groupBy(_source_key("source").alias("key")).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    size = col("source_size")
    weight = col("weight")
    cap = when(weight > 0, size * max_copies).otherwise(0)
    sources = OrderedGroups.of_result(
        level_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
        .withColumns({"all": lit(0), "roomiest_first": -cap / weight}),
        ["all"],
        ["roomiest_first", "key"],
    )
    spare_capacity = sources.rows.agg(F.sum(cap) - F.sum(size) * float(budget)).first()[
        0
    ]
    running_totals = sources.running(
        caps=running_sum(cap), weights=running_sum(weight)
    ).rows
    size_per_weight = running_totals.agg(
        F.max((col("caps") - lit(spare_capacity)) / col("weights"))
    ).first()[0]
    target = least(cap.cast("double"), weight * max(size_per_weight or 0.0, 0.0))
    whole_copies = coalesce(floor(try_divide(target, size)), lit(0))
    return sources.rows.select(
        "key",
        "source_size",
        target.alias("target"),
        whole_copies.alias("whole_copies"),
        (target - whole_copies * size).alias("remainder"),
    )


def _with_scale(targets: DataFrame, level_sizes: DataFrame) -> DataFrame:
    """Add `scale`, the inclusion probability per unit of importance.

    It is chosen so that the expected sample size equals the remainder. Probabilities are capped at
    1, so it is solved for like the allocation per unit weight in `_compute_source_targets`.
    """
    cumulative_window = Window.partitionBy("key").orderBy("level")
    capped_size = col("source_size") - F.sum("size").over(cumulative_window)
    uncapped_mass = F.sum(col("size") * col("level")).over(cumulative_window)
    return (
        level_sizes.join(targets, "key")
        .withColumn("scale", try_divide(col("remainder") - capped_size, uncapped_mass))
        .groupBy(*targets.columns)
        .agg(greatest(F.max("scale"), lit(0.0)).alias("scale"))
    )


def _compute_rank_cutoffs(
    sampling_units: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Compute the `last_rank` per source that brings the sample size closest to the remainder.

    To avoid sorting a whole source, a histogram of ranks locates the bin containing the cutoff, and
    only that bin is sorted. A bin holds at most about one shuffle partition's share of a source.
    """
    rank = _rank(col("draw"), _inclusion_probability(col("scale"), col("level")))
    bin_number = floor(
        log(col("rank") + 1e-300) * (get_shuffle_partitions(sampling_units) / 4)
    )
    ranked = (
        sampling_units.join(allocations, "key")
        .select("key", "size", "remainder", rank.alias("rank"))
        .filter(isnotnull("rank"))
        .withColumn("bin", bin_number)
    )

    def with_remaining_budget(
        df: DataFrame, budget_col: str, order_col: str
    ) -> DataFrame:
        cumulative_size = F.sum("size").over(
            Window.partitionBy("key").orderBy(order_col)
        )
        return df.withColumn("room", col(budget_col) - (cumulative_size - col("size")))

    bins = ranked.groupBy("key", "remainder", "bin").agg(
        F.sum("size").alias("size"), F.max("rank").alias("rank")
    )
    bins = materialize(with_remaining_budget(bins, "remainder", "bin"))
    boundary_bins = materialize(
        bins.filter("0 <= room AND room < size").select("key", "bin", "room")
    )
    boundary_ranks = ranked.join(boundary_bins, ["key", "bin"]).groupBy(
        "key", "room", "rank"
    )
    boundary_ranks = with_remaining_budget(
        boundary_ranks.agg(F.sum("size").alias("size")), "room", "rank"
    )
    selected_ranks = bins.filter("size <= room").select("key", "rank")
    selected_ranks = selected_ranks.union(
        boundary_ranks.filter("size <= 2 * room").select("key", "rank")
    )
    return selected_ranks.groupBy("key").agg(F.max("rank").alias("last_rank"))
