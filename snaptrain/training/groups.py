"""Per-group model training and prediction that scales to many groups and skewed group sizes."""

import json
import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    lpad,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from snaptrain.operators.keyed import get_shuffle_partitions, skew_join
from snaptrain.operators.status import COMPLETED, FAILED
from snaptrain.sources.scratch import materialize, materialize_with_counts
from snaptrain.training.learner import Learner, TrainingSpec
from snaptrain.training.packing import Serializer
from snaptrain.training.summaries import to_arrow_batches, try_call, merge_summaries

_STATE_DDL = "feed binary, state binary, model string, error string"
_STATE_SCHEMA = pa.schema(
    {
        "feed": pa.binary(),
        "state": pa.binary(),
        "model": pa.string(),
        "error": pa.string(),
    }
)
_MERGE_SALT_BUCKETS = 256


def fit_groups(
    rows: DataFrame, keys: Sequence[str], spec: TrainingSpec, is_usable: Column
) -> DataFrame:
    """Fit one model per group on the rows matching `is_usable`. `keys` must be non-null.

    Return each group's keys and usable row count `n_rows`, with either `status` 'Completed' and
    the JSON `model`, or `status` 'Failed' and an `error`.
    """
    group_hash = _hash_group_keys(keys)
    is_large = col("n_rows") > spec.max_task_rows
    group_sizes = rows.groupBy(*keys).agg(count_if(is_usable).alias("n_rows"))
    groups, (n_large,) = materialize_with_counts(
        group_sizes.select("*", group_hash), is_large
    )
    learner = spec.learner
    label = col(spec.label).cast("double").alias("label")
    examples = rows.where(is_usable).select(
        group_hash, struct(*spec.features).alias("features"), label
    )
    if n_large:
        large_groups = groups.where(is_large).select("feed")
        small_df, large_df = (
            skew_join(examples, large_groups, ["feed"], how) for how in ("anti", "semi")
        )
        fits = _fit_in_tasks(small_df, learner).union(
            _fit_distributed(large_df, large_groups, learner)
        )
    else:
        fits = _fit_in_tasks(examples, learner)
    return groups.join(fits, "feed", "left").select(
        *keys,
        "n_rows",
        when(isnull("model"), FAILED).otherwise(COMPLETED).alias("status"),
        "model",
        when(col("n_rows") > 0, col("error"))
        .otherwise("no usable rows")
        .alias("error"),
    )


def predict_groups(
    rows: DataFrame, models: DataFrame, keys: Sequence[str], spec: TrainingSpec
) -> DataFrame:
    """Add a `prediction` from the `model` matching each row's `keys`, or null if there is none.

    Large groups are salted into buckets (the `lane` column). The model is replicated once per
    bucket rather than once per row.
    """
    learner = spec.learner
    features = struct(*spec.features).alias("features")
    keyed_rows = rows.select(_hash_group_keys(keys), features, struct("*").alias("row"))
    bucket_counts = keyed_rows.groupBy("feed").agg(
        ceil(count("*") / spec.max_task_rows).alias("n_lanes")
    )
    bucket_counts = materialize(bucket_counts.where("n_lanes > 1"))
    n_buckets = coalesce("n_lanes", lit(1))
    salted_rows = skew_join(keyed_rows, bucket_counts, ["feed"], "left").withColumn(
        "lane", pmod(xxhash64("features"), n_buckets)
    )
    replicated_models = (
        models.select(_hash_group_keys(keys), "model")
        .dropna()
        .join(bucket_counts, "feed", "left")
        .withColumn("lane", explode(sequence(lit(0), n_buckets - 1)))
    )

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model_key = model = None
        for batch in batches:
            predictions = []
            for key, chunk in _pieces([batch]):
                if chunk["model"][0].is_valid:
                    model_key = key
                    model = json.loads(chunk["model"][0].as_py())
                chunk_features = chunk["features"].drop_null()
                if key == model_key and len(chunk_features):
                    predictions.append(
                        pa.array(
                            learner.apply(model, _frame(chunk_features)), pa.float64()
                        )
                    )
                else:
                    predictions.append(pa.nulls(len(chunk_features), pa.float64()))
            columns = {
                "row": batch["row"].drop_null(),
                "prediction": pa.concat_arrays(predictions),
            }
            yield pa.record_batch(columns)

    rows_and_models = salted_rows.unionByName(
        replicated_models, allowMissingColumns=True
    )
    return (
        rows_and_models.repartition(get_shuffle_partitions(rows), "feed", "lane")
        .sortWithinPartitions("feed", isnull("model"))
        .mapInArrow(
            predict,
            rows_and_models.selectExpr("row", "double(NULL) AS prediction").schema,
        )
        .select(col("row").withField("prediction", col("prediction")).alias("row"))
        .select("row.*")
    )


def _hash_group_keys(keys: Sequence[str]) -> Column:
    """Hash the group keys into a compact 128-bit surrogate key, aliased as `feed`."""
    hashes = (lpad(F.hex(xxhash64(lit(seed), *keys)), 16, "0") for seed in range(2))
    return unhex(concat(*hashes)).alias("feed")


def _pieces(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[bytes, pa.RecordBatch]]:
    """Split each batch into (key, chunk) pairs of consecutive rows with the same `feed` key."""
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["feed"]).run_ends.to_pylist()]
        ):
            yield batch["feed"][start].as_py(), batch[start:end]


def _frame(features: pa.StructArray) -> pd.DataFrame:
    batch = pa.RecordBatch.from_struct_array(features)
    return batch.to_pandas(integer_object_nulls=True, use_threads=False)


def _to_features_and_labels(batch: pa.RecordBatch) -> tuple[pd.DataFrame, np.ndarray]:
    return _frame(batch["features"]), batch["label"].to_numpy(zero_copy_only=False)


def _fit_in_tasks(examples: DataFrame, learner: Learner) -> DataFrame:
    def fit_group(chunks: Iterable[tuple[bytes, pa.RecordBatch]]) -> str:
        data = _to_features_and_labels(
            pa.concat_batches([chunk for _, chunk in chunks])
        )
        state, is_fitted = None, False
        while not is_fitted:
            state, is_fitted = learner.update(state, learner.summarize(state, *data))
        return json.dumps(state, allow_nan=False)

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        for key, chunks in groupby(_pieces(batches), key=itemgetter(0)):
            model, error = try_call(fit_group, list(chunks))
            yield {"feed": key, "model": model, "error": error}

    # Fitting is compute-heavy, so use all shuffle partitions regardless of data size.
    return (
        examples.repartition(get_shuffle_partitions(examples), "feed")
        .sortWithinPartitions("feed")
        .mapInArrow(
            lambda batches: to_arrow_batches(fit_partition(batches), _STATE_SCHEMA),
            _STATE_DDL,
        )
    )


def _fit_distributed(
    examples: DataFrame, groups: DataFrame, learner: Learner
) -> DataFrame:
    """Fit all large `groups` together in distributed passes over chunks materialized once."""
    serializer = Serializer(learner)

    def serialize_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, chunk in _pieces(batches):
            yield pa.record_batch(
                {"feed": [key], "piece": [pickle.dumps(_to_features_and_labels(chunk))]}
            )

    def summarize_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for key, serialized_state, chunk in zip(
                batch["feed"], batch["state"], batch["piece"]
            ):
                state = serializer.unpack(serialized_state.as_py())
                data = pickle.loads(chunk.as_py())
                yield key.as_py(), try_call(learner.summarize, state, *data)

    def update_group(state: bytes, summary: bytes) -> dict[str, Any]:
        state, is_fitted = learner.update(
            serializer.unpack(state), serializer.unpack(summary)
        )
        if is_fitted:
            return {"model": json.dumps(state, allow_nan=False)}
        return {"state": serializer.pack(state)}

    def update_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            result, error = None, row["error"]
            if not error:
                result, error = try_call(update_group, row["state"], row["summary"])
            yield {"feed": row["feed"], "error": error, **(result or {})}

    chunks = examples.sortWithinPartitions("feed").mapInArrow(
        serialize_chunks, "feed binary, piece binary"
    )
    chunks = materialize(chunks)
    is_active = isnotnull("state")
    states = groups.withColumn("state", lit(serializer.pack(None)))
    finished = []
    n_active = 1
    while n_active:
        states = states.where(is_active).select("feed", "state")
        chunks_with_state = skew_join(chunks, states, ["feed"])
        summaries = merge_summaries(
            chunks_with_state,
            summarize_partition,
            learner.merge,
            serializer,
            _MERGE_SALT_BUCKETS,
        )
        merged = summaries.join(states, "feed")
        updated = merged.mapInArrow(
            lambda b: to_arrow_batches(update_partition(b), _STATE_SCHEMA), _STATE_DDL
        )
        states, (n_active,) = materialize_with_counts(updated, is_active)
        finished.append(states.where(~is_active))
    return reduce(DataFrame.union, finished)
