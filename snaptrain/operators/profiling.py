"""Column profiling for tables of any schema."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, element_at, lit, when


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the 1-based `position`, `n_rows`, `n_nulls` and `n_distinct` per `column_name`.

    Columns of the same type are unpivoted and counted together. A single aggregation with one
    distinct count per column would make Spark expand every value into a row as wide as the table.
    """
    positions = range(1, len(df.columns) + 1)
    positions_by_type = defaultdict(list)
    for position, field in zip(positions, df.schema):
        positions_by_type[field.dataType].append(position)
    positional_df = df.toDF(*(f"c{position}" for position in positions))
    # Seed with zero counts so that every column appears even if the table is empty.
    zero_counts = df.sparkSession.range(1, positions.stop, numPartitions=1).selectExpr(
        "int(id) AS position", "true AS is_null", "0L AS count"
    )
    counts = reduce(
        DataFrame.union,
        (_value_counts(positional_df, p) for p in positions_by_type.values()),
        zero_counts,
    )
    return (
        counts.groupBy("position")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(col("is_null"), col("count"))).alias("n_nulls"),
            count_if(~col("is_null")).alias("n_distinct"),
        )
        .select(element_at(lit(df.columns), col("position")).alias("column_name"), "*")
    )


def _value_counts(positional_df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Return `count` and `is_null` for each distinct value in the columns at `positions`."""
    stack_args = ", ".join(f"{position}, c{position}" for position in positions)
    unpivoted = positional_df.selectExpr(
        f"stack({len(positions)}, {stack_args}) AS (position, value)"
    )
    counts = unpivoted.groupBy("position", "value").count()
    return counts.selectExpr("position", "value IS NULL AS is_null", "count")
