"""Skew-resistant window functions for groups of any size.

Spark processes each window partition in a single task. This module range-partitions oversized
groups into chunks, evaluates the window per chunk, and uses a small table to carry totals and
boundary rows between chunks. If no group is oversized, the plan is a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from snaptrain.operators.keyed import get_shuffle_partitions
from snaptrain.sources.scratch import materialize, materialize_with_counts

# Session config: groups of up to this many rows are never split into chunks.
MIN_CHUNK_ROWS_CONF = "spark.snaptrain.window.minPieceRows"
_DEFAULT_MIN_CHUNK_ROWS = 200_000

_CHUNKS_PER_TASK = 4
_SAMPLES_PER_CHUNK = 20


class Running(NamedTuple):
    """A running aggregate and the function that merges the partial results of two chunks."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> Running:
    return Running(value, F.sum, lambda a, b: coalesce(a + b, a, b))


def running_count(condition: Column | bool = True) -> Running:
    return running_sum(when(lit(condition), 1).otherwise(0))


def running_min(value: Column | str) -> Running:
    return Running(value, F.min, least)


def running_max(value: Column | str) -> Running:
    return Running(value, F.max, greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null `keys` and sorted by `order` for window operations.

    Consecutive operations share one shuffle. Rows that tie on `order` stay in the same chunk.
    """

    _frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool

    @classmethod
    def of_table(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Build from a DataFrame that is cheap to recompute, such as a table scan."""
        return cls._cut(df, df.count(), keys, order)

    @classmethod
    def of_result(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Build from a DataFrame that is expensive to recompute, materializing it first."""
        materialized, (n_rows,) = materialize_with_counts(df, lit(True))
        return cls._cut(materialized, n_rows, keys, order)

    @classmethod
    def _cut(
        cls, df: DataFrame, n_rows: int, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        min_rows = int(
            df.sparkSession.conf.get(MIN_CHUNK_ROWS_CONF, str(_DEFAULT_MIN_CHUNK_ROWS))
        )
        chunk_size = max(
            min_rows, n_rows // (_CHUNKS_PER_TASK * get_shuffle_partitions(df))
        )
        if n_rows > chunk_size:
            bounds, (n_bounds,) = materialize_with_counts(
                _estimate_range_bounds(df, keys, order, chunk_size), lit(True)
            )
            if n_bounds:
                return cls(
                    _assign_chunks(df, keys, order, bounds, n_bounds), keys, order, True
                )
        return cls(df, keys, order, False)

    @property
    def rows(self) -> DataFrame:
        """The current DataFrame, without the internal chunking columns."""
        return self._frame.drop("_is_cut", "_piece")

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply `func` to filter rows or add columns between window operations."""
        return replace(self, _frame=func(self._frame))

    def running(self, **columns: Running) -> Self:
        """Add running aggregates over each row and all preceding rows in its group."""
        window = self._within_piece().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        aggs = {
            name: column.aggregate(column.value) for name, column in columns.items()
        }
        df = self._frame.withColumns(
            {name: agg.over(window) for name, agg in aggs.items()}
        )
        if self.is_cut:
            preceding = self._across_pieces().rowsBetween(Window.unboundedPreceding, -1)
            carry = struct(
                *(c.aggregate(n).over(preceding).alias(n) for n, c in columns.items())
            )
            combined = {
                n: c.combine(col("_carry")[n], col(n)) for n, c in columns.items()
            }
            df = self._with_carry(df, aggs, carry).withColumns(combined).drop("_carry")
        return replace(self, _frame=df)

    def previous(self, **columns: Column) -> Self:
        """Add columns evaluated on the previous row (lag); null on a group's first row."""
        return self._neighbour(lag, max_by, columns)

    def following(self, **columns: Column) -> Self:
        """Add columns evaluated on the next row (lead); null on a group's last row."""
        return self._neighbour(lead, min_by, columns)

    def _neighbour(
        self, shift_fn: Callable, agg_fn: Callable, columns: dict[str, Column]
    ) -> Self:
        window = self._within_piece()
        if not self.is_cut:
            shifted = {
                name: shift_fn(column).over(window) for name, column in columns.items()
            }
            return replace(self, _frame=self._frame.withColumns(shifted))
        # Use a struct to distinguish a neighbour's null values from no neighbour in the chunk.
        values = struct(*(column.alias(name) for name, column in columns.items()))
        df = self._with_carry(
            self._frame.withColumn("_neighbour", shift_fn(values).over(window)),
            {"_edge": agg_fn(values, struct(*self.order))},
            shift_fn("_edge").over(self._across_pieces()),
        )
        coalesced = {name: coalesce("_neighbour", "_carry")[name] for name in columns}
        return replace(
            self, _frame=df.withColumns(coalesced).drop("_neighbour", "_carry")
        )

    def _within_piece(self) -> WindowSpec:
        chunk_cols = ["_is_cut", "_piece"] if self.is_cut else []
        return Window.partitionBy(*self.keys, *chunk_cols).orderBy(*self.order)

    def _across_pieces(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_piece")

    def _with_carry(
        self, df: DataFrame, aggs: dict[str, Column], carry: Column
    ) -> DataFrame:
        chunk_key = [*self.keys, "_piece"]
        carry_df = (
            self._frame.filter("_is_cut")
            .groupBy(chunk_key)
            .agg(*(column.alias(name) for name, column in aggs.items()))
            .select(*chunk_key, carry.alias("_carry"))
        )
        # Safe to broadcast: at most two rows per range bound, and the number of bounds is limited
        # (see `_estimate_range_bounds`).
        return df.join(broadcast(materialize(carry_df)), chunk_key, "left")


def _estimate_range_bounds(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk_size: int
) -> DataFrame:
    """Estimate range bounds about `chunk_size` rows apart in each group, using a sample.

    Sampling only affects load balancing; any bounds give the same results. Since `chunk_size`
    grows with the data, there are at most about `_CHUNKS_PER_TASK` bounds per shuffle partition,
    and `_SAMPLES_PER_CHUNK` times as many sampled rows.
    """
    stride = min(_SAMPLES_PER_CHUNK, chunk_size)
    sample = df.select(*keys, struct(*order).alias("_cut")).sample(
        stride / chunk_size, seed=0
    )
    rank = row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
    return (
        sample.withColumn("_rank", rank)
        .filter(col("_rank") % stride == 0)
        .drop("_rank")
    )


def _assign_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bounds: DataFrame,
    n_bounds: int,
) -> DataFrame:
    """Assign each row a chunk ID by binary search over its group's range bounds.

    The search is unrolled into projections so that generated code reads the broadcast array in
    place. A higher-order function would copy it for every row.
    """
    group_bounds = bounds.groupBy(*keys).agg(
        sort_array(collect_set("_cut")).alias("_cuts")
    )
    chunked = df.join(broadcast(group_bounds), list(keys), "left").withColumns(
        {"_is_cut": isnotnull("_cuts"), "_piece": lit(0)}
    )
    chunk_id = col("_piece")
    sort_key = struct(*order)
    for bit in reversed(range(n_bounds.bit_length())):
        candidate = chunk_id + 2**bit
        reached_bound = get("_cuts", candidate - 1) <= sort_key
        chunked = chunked.withColumn(
            "_piece", when(reached_bound, candidate).otherwise(chunk_id)
        )
    return chunked.drop("_cuts")


def interleave(
    facts: DataFrame, lookups: DataFrame, keys: Sequence[str]
) -> OrderedGroups:
    """Union `facts` and `lookups` and order them by column `at` for an as-of join.

    A running aggregate over the fact columns then gives each lookup the value as of its timestamp
    (inclusive), without joining each lookup to every earlier fact. Column `is_lookup` marks the
    lookup rows. Facts should be pre-aggregated to one row per key and timestamp.
    """
    # Use a hash as tiebreaker so that many lookups with one timestamp can be split across chunks.
    tagged = lookups.withColumns(
        {"is_lookup": lit(True), "_tie": F.hash(*lookups.columns)}
    )
    combined = facts.withColumns({"is_lookup": lit(False), "_tie": lit(0)}).unionByName(
        tagged, allowMissingColumns=True
    )
    return OrderedGroups.of_result(combined, keys, ["at", "is_lookup", "_tie"])
