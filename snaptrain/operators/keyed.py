"""Skew-resistant joins, deduplication and surrogate key generation."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_max,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    length,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from snaptrain.sources.scratch import materialize_with_counts

_PREFIX_KEY_LENGTHS = [0, 16, 32, 64, 128, 256]
_BUCKETS_PER_TASK = 4
_PAIRS_PER_TILE = 10_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial count if set."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning, which rules out any join adjacent to an
    aggregation on the same key. Adding the key's hash to the join key meets both conditions, and
    lets the sort compare a number before long, similar strings. A side that turns out to be small
    is still broadcast. Sizes are measured in compressed bytes, and outer, semi and anti joins
    split only the left side.
    """
    key_hash = xxhash64(*on)
    left = left.withColumn("_route", key_hash)
    right = right.withColumn("_route", key_hash)
    return left.join(right, ["_route", *on], how).drop("_route")


def lookup_join(
    stream_df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run an inner `skew_join` as a shuffled hash join with `lookup_df` as the build side.

    Long, frequently repeated keys compress very well, so AQE underestimates partitions that would
    exhaust a task's memory during the sort phase of a sort-merge join.
    """
    return skew_join(stream_df, lookup_df.hint("shuffle_hash"), on)


def product_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a salted many-to-many inner equi-join. Each side is read twice.

    AQE sees only a join's input size, not its output cardinality. This counts both sides first and
    splits the row pairs of each hot key into a grid of tiles: each input row is hashed to one grid
    row or column and replicated to every tile in it.
    """
    on, n_partitions = list(on), get_shuffle_partitions(left)
    n_left = col("_left").cast("double")
    n_right = col("_right")
    n_tiles = least(
        n_left * n_right / _PAIRS_PER_TILE, lit(_BUCKETS_PER_TASK * n_partitions)
    )
    grid_height = ceil(least(sqrt(n_tiles * n_left / n_right), n_tiles))
    grid_sizes, (n_hot_keys,) = materialize_with_counts(
        left.groupBy(on)
        .agg(count("*").alias("_left"))
        .join(right.groupBy(on).agg(count("*").alias("_right")), on)
        .filter(n_tiles > 1)
        .select(
            *on,
            grid_height.alias("_rows"),
            ceil(n_tiles / grid_height).alias("_columns"),
        ),
        lit(True),
    )
    if not n_hot_keys:
        return skew_join(left, right, on)

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        row_hash = xxhash64(to_json(struct(*df.columns)))
        n_salts, n_replicas = (
            coalesce(name, lit(1)) for name in (salt_col, replica_col)
        )
        return (
            skew_join(df, grid_sizes, on, "left")
            .withColumn(
                salt_col, when(n_salts > 1, pmod(row_hash, n_salts)).otherwise(0)
            )
            .withColumn(replica_col, explode(sequence(lit(0), n_replicas - 1)))
            .repartition(n_partitions, *on, "_rows", "_columns")
        )

    # Spark's size estimates ignore the replicated rows, so hint a merge join to avoid a broadcast.
    left = add_salt(left, "_rows", "_columns")
    right = add_salt(right, "_columns", "_rows")
    return left.join(right.hint("merge"), [*on, "_rows", "_columns"]).drop(
        "_rows", "_columns"
    )


def prefix_join(
    texts: DataFrame,
    text_col: str,
    prefixes: DataFrame,
    prefix_col: str,
    on: Sequence[str],
    join_fn: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame] = skew_join,
) -> DataFrame:
    """Join rows that have equal `on` columns and where `text_col` starts with `prefix_col`.

    Prefixes are indexed by a head: their first 0, 16, 32, 64, ... characters. Each text looks up
    its own heads to find the candidate prefix lengths and is truncated to those lengths for
    `join_fn`. No non-matching pairs are generated, however much the prefixes overlap.
    """
    head_sizes = lit(_PREFIX_KEY_LENGTHS)
    head_size = array_max(F.filter(head_sizes, lambda size: size <= length(prefix_col)))
    # The size of each collected set is bounded by the length of the head's longest prefix.
    lengths = prefixes.groupBy(*on, F.left(prefix_col, head_size).alias("_head")).agg(
        collect_set(length(prefix_col)).alias("_lengths")
    )

    def truncate(df: DataFrame, sizes: Column, output_col: str) -> DataFrame:
        exploded = df.withColumn("_size", explode(sizes)).filter("_size <= _length")
        return exploded.withColumn(output_col, F.left(text_col, "_size"))

    heads = truncate(texts.withColumn("_length", length(text_col)), head_sizes, "_head")
    candidates = truncate(
        skew_join(heads, lengths, [*on, "_head"]), col("_lengths"), prefix_col
    )
    return join_fn(
        candidates.selectExpr(*texts.columns, prefix_col), prefixes, [*on, prefix_col]
    )


def latest_by(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_cols`, partially aggregating before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_cols)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def with_surrogate_key(
    df: DataFrame, name: str, keys: Sequence[str], above: Column | int
) -> DataFrame:
    """Add column `name` with a unique ID greater than `above`. Rows must be unique on `keys`.

    Rows are hashed into buckets with interleaved ID sequences, so there is no global sort and IDs
    are deterministic across task retries. Uneven buckets leave a few gaps in the IDs.
    """
    n_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(df)
    bucket = pmod(xxhash64(*keys), lit(n_buckets))
    index = (
        row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint") - 1
    )
    return df.withColumn(name, index * n_buckets + bucket + 1).withColumn(
        name, col(name) + above
    )


def with_rarest_item(
    df: DataFrame, keys: Sequence[str], items: str, population: DataFrame
) -> DataFrame:
    """Return one row per key, with the element of array `items` least frequent in `population`.

    `population` has a single column, which gives the new column its name. A join that requires all
    items to match can join on the rarest and then check the rest, avoiding a row explosion on very
    common items. Rows with the same `keys` must be identical.
    """
    (item,) = population.columns
    value_cols_sql = ", ".join(name for name in df.columns if name not in keys)
    exploded = df.selectExpr(
        "*", f"posexplode_outer({items}) AS (_position, {item})"
    ).selectExpr(
        *keys, item, f"if(_position > 0, NULL, struct({value_cols_sql})) AS _rest"
    )
    return (
        skew_join(exploded, population.groupBy(item).count(), [item], "left")
        .groupBy(*keys)
        .agg(
            any_value("_rest", ignoreNulls=True).alias("_rest"),
            min_by(item, struct("count", item)).alias(item),
        )
        .selectExpr(*keys, "_rest.*", item)
    )
