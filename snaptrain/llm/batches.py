"""Helpers for applying Python functions to Arrow batches of text with bounded memory."""

import pickle
import re
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from snaptrain.operators.ordered import OrderedGroups, running_sum
from snaptrain.sources.scratch import materialize

T = TypeVar("T")

_SLICE_BYTES = 1 << 21
_WORD_CHUNK_BYTES = 1 << 16
_WORD_END = re.compile(rb"\s|\Z")


def iter_slices(
    texts: pa.Array, max_bytes: int = _SLICE_BYTES, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield slices of at most `max_bytes` and `max_rows`. An oversized text gets its own slice."""
    offsets = np.append(
        0, np.cumsum(pc.binary_length(texts).fill_null(0), dtype=np.int64)
    )
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield words in chunks of at most 32,769, since a full list takes 10x the text's memory."""
    start = 0
    while start < len(text):
        end = _WORD_END.search(text, start + _WORD_CHUNK_BYTES).start()
        yield text[start:end].split()
        start = end


def annotate_slices(
    df: DataFrame, schema_ddl: str, func: Callable[..., list], *input_cols: Column
) -> DataFrame:
    """Add the columns defined by `schema_ddl` to `df` using an Arrow UDF.

    `func` takes one Arrow array per input column, with the text first, and returns one sequence
    per output column. Only `input_cols` are sent to the Python workers, and there is no shuffle.
    """
    schema = StructType.fromDDL(schema_ddl)
    result_type = to_arrow_type(schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], result_type)]
        for row_slice in iter_slices(columns[0]):
            results = func(*(column[row_slice] for column in columns))
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(results, result_type)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(result_type)))
        return pa.concat_arrays(chunks)

    result = arrow_udf(compute_batch, schema)(*input_cols)
    return df.withColumns({name: result[name] for name in schema.fieldNames()})


def annotate_rows(
    df: DataFrame, schema_ddl: str, func: Callable[..., tuple], *input_cols: Column
) -> DataFrame:
    """Like `annotate_slices`, but `func` maps one row's input values to a tuple of outputs."""

    def compute_slice(*columns: pa.Array) -> list:
        return list(zip(*map(func, *(column.to_pylist() for column in columns))))

    return annotate_slices(df, schema_ddl, compute_slice, *input_cols)


def broadcast_factory(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Broadcast `factory` and return a getter that calls it once per Python worker.

    Data captured by `factory` is broadcast too; the caller must keep it small enough.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["build"])()
        return cache["value"]

    return get_or_create


def collect_in_blocks(
    df: DataFrame, row_size: Column, block_size: int
) -> Iterator[list[Row]]:
    """Collect rows, such as rules or benchmark items, in blocks small enough to broadcast.

    The total `row_size` of a block, excluding its first row, is at most `block_size`. Always
    yields at least one block.
    """
    total_size = df.agg(F.sum(row_size)).first()[0] or 0
    if total_size <= block_size:
        yield df.collect()
        return
    ordered = OrderedGroups.of_result(
        df.withColumn("_all", lit(0)), ["_all"], df.columns
    )
    offsets_df = materialize(ordered.running(_end=running_sum(row_size)).rows)
    for start in range(0, total_size, block_size):
        block_df = offsets_df.where(col("_end").between(start + 1, start + block_size))
        if rows := block_df.select(df.columns).collect():
            yield rows
