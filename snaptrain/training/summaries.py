"""User-defined Python aggregations that do not load a whole group into memory.

Like a built-in aggregate, this runs a partial aggregation in each task and a final merge after a
shuffle. If user code raises, the group gets an error instead of a summary.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from snaptrain.training.packing import Serializer

_SCHEMA = "feed binary, summary binary, error string"
_SUMMARIES_PER_BATCH = 1000

# (value, None) on success, or (None, error message) on failure.
Outcome = tuple[Any, str | None]


def try_call(func: Callable, *args: Any) -> Outcome:
    """Call user code and capture its exceptions. Spark's own errors still fail the task."""
    try:
        return func(*args), None
    except Exception as error:
        return None, f"{type(error).__name__}: {error}"


def summarize_feeds(
    df: DataFrame,
    columns: Sequence[str],
    summarize: Callable,
    merge: Callable,
    serializer: Serializer,
) -> DataFrame:
    """Return one serialized `summary`, or an `error`, for each binary `feed` key in `df`.

    `summarize` receives the `columns` of at most one Arrow batch of a key's rows, and that key's
    parsed JSON `summary_settings`. `merge` combines two summaries.
    """

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, Outcome]]:
        for batch in batches:
            keys = batch["feed"]
            values = batch.select(list(columns)).to_pandas()
            for start, end in pairwise(
                [0, *pc.run_end_encode(keys).run_ends.to_pylist()]
            ):
                settings = json.loads(batch["summary_settings"][start].as_py())
                yield keys[start].as_py(), try_call(
                    summarize, values.iloc[start:end], settings
                )

    # Rebalancing keeps each small group in one partition and splits skewed groups across many.
    rebalanced = df.select("feed", "summary_settings", *columns).hint(
        "rebalance", "feed"
    )
    return merge_summaries(rebalanced, summarize_partition, merge, serializer)


def merge_summaries(
    df: DataFrame,
    summarize_partition: Callable,
    merge: Callable,
    serializer: Serializer,
    n_buckets: int = 1,
) -> DataFrame:
    """Return one merged `summary` encoded by `serializer`, or an `error`, for each `feed` key.

    `summarize_partition` maps a partition's batches, sorted by `feed`, to (key, `Outcome`) pairs.
    If a key may span many partitions, set `n_buckets` above 1 to pre-merge its summaries in that
    many salt buckets before the final merge.
    """
    merged = df.sortWithinPartitions("feed").mapInArrow(
        lambda batches: _merge_partial_summaries(
            summarize_partition(batches), merge, serializer
        ),
        _SCHEMA,
    )
    salt = spark_partition_id() % n_buckets
    for keys in [["feed", salt], ["feed"]] if n_buckets > 1 else [["feed"]]:
        shuffled = merged.repartition(*keys).sortWithinPartitions("feed")
        merged = shuffled.mapInArrow(
            lambda batches: _merge_partial_summaries(
                _deserialize_partial_summaries(batches, serializer), merge, serializer
            ),
            _SCHEMA,
        )
    return merged


def _deserialize_partial_summaries(
    batches: Iterable[pa.RecordBatch], serializer: Serializer
) -> Iterator[tuple[bytes, Outcome]]:
    for batch in batches:
        for row in batch.to_pylist():
            summary = None if row["error"] else serializer.unpack(row["summary"])
            yield row["feed"], (summary, row["error"])


def _merge_partial_summaries(
    partials: Iterable[tuple[bytes, Outcome]], merge: Callable, serializer: Serializer
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive partial summaries with the same key into one row."""

    def merge_outcomes(left: Outcome, right: Outcome) -> Outcome:
        error = left[1] or right[1]
        return (None, error) if error else try_call(merge, left[0], right[0])

    def iter_merged_rows() -> Iterator[dict[str, Any]]:
        for key, group in groupby(partials, key=itemgetter(0)):
            summary, error = reduce(merge_outcomes, (outcome for _, outcome in group))
            if not error:
                summary, error = try_call(serializer.pack, summary)
            yield {"feed": key, "summary": summary, "error": error}

    schema = pa.schema(
        {"feed": pa.binary(), "summary": pa.binary(), "error": pa.string()}
    )
    return to_arrow_batches(iter_merged_rows(), schema)


def to_arrow_batches(
    rows: Iterator[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert `rows` to Arrow batches, filling missing fields with null."""
    while batch := list(islice(rows, _SUMMARIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, schema)
