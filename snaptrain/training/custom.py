"""Train a model for each run by applying a `Trainer` to all of the run's input snapshots.

The `feed` column identifies an input source: a group's rows in a snapshot of an append-only table,
or all records in a snapshot of a keyed table. Each source is summarized once and shared by runs.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    from_json,
    get,
    isnull,
    lit,
    map_filter,
    posexplode_outer,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
    zeroifnull,
)

from snaptrain.functions.inputs import path_asset, path_version
from snaptrain.operators.catalog import ENTRY_KEY
from snaptrain.operators.changes import CHANGE_ORDER, RECORD_KEY, records_in_snapshots
from snaptrain.operators.keyed import lookup_join, get_shuffle_partitions, skew_join
from snaptrain.operators.status import COMPLETED, FAILED
from snaptrain.sources.scratch import materialize
from snaptrain.training.common import GROUP_KEY
from snaptrain.training.packing import Serializer
from snaptrain.training.summaries import Outcome, try_call, summarize_feeds
from snaptrain.training.trainer import Trainer, TrainingRun


def train_custom(
    runs: DataFrame,
    key: Sequence[str],
    assets: DataFrame,
    rows: DataFrame,
    changes: DataFrame,
    trainer: Trainer,
) -> DataFrame:
    """Train a model per run and return its `key` columns with `status`, `model` and `error`.

    `key` must uniquely identify a run. `runs` must also have `group_name`, `asset_version`,
    `watched`, `inputs` and `run_settings`.
    """
    inputs = materialize(_resolve_run_inputs(runs, key, assets, trainer))
    serializer = Serializer(trainer)
    summaries = {"rows": _row_summaries(inputs, rows, trainer, serializer)}
    if trainer.record_columns:
        summaries["records"] = _record_summaries(inputs, changes, trainer, serializer)
    sources = inputs.select("run", "slot", explode("feeds").alias("kind", "feed"))
    # The collected list is bounded: a run has at most two summaries per input slot.
    summaries_by_run = (
        skew_join(sources, reduce(DataFrame.union, summaries.values()), ["feed"])
        .groupBy("run")
        .agg(
            collect_list(struct("kind", "slot", "summary", "error")).alias("summaries")
        )
    )
    tasks = (
        inputs.select("run", "details").dropna().join(summaries_by_run, "run", "left")
    )

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fit_args = zip(batch["details"].to_pylist(), batch["summaries"].to_pylist())
            outcomes = [
                _fit_run_model(trainer, serializer, details, run_summaries or [])
                for details, run_summaries in fit_args
            ]
            result_arrays = (pa.array(column, pa.string()) for column in zip(*outcomes))
            yield pa.record_batch(
                [batch["run"], *result_arrays], names=["run", "model", "error"]
            )

    # Fitting is expensive relative to input size, so balance partitions by run count, not bytes.
    fitted = tasks.repartition(get_shuffle_partitions(tasks), "run").mapInArrow(
        fit_partition,
        f"{tasks.select('run').schema.toDDL()}, model string, error string",
    )
    status = when(isnull("error"), COMPLETED).otherwise(FAILED)
    return fitted.select("run.*", status.alias("status"), "model", "error")


def _input_source_id(*columns: str) -> Column:
    source_key = struct(unix_micros("as_of"), "table_uri", *columns)
    return unhex(sha2(to_json(source_key), 224))


def _resolve_run_inputs(
    runs: DataFrame, key: Sequence[str], assets: DataFrame, trainer: Trainer
) -> DataFrame:
    """Return one row per run input, and at least one per run, with its two source IDs in `feeds`.

    `details` can be large, so it is only set on each run's first row.
    """
    settings = from_json("run_settings", "map<string, variant>")
    summary_settings = map_filter(
        settings, lambda name, _: name.isin(*trainer.summary_settings)
    )
    main_slot = get("watched", 0)["slot"].alias("main_slot")
    path = col("path")
    inputs = runs.select(
        struct(*key).alias("run"),
        struct("group_name", "asset_version", "run_settings", main_slot).alias(
            "details"
        ),
        col("group_name").alias("model_group"),
        coalesce(to_json(summary_settings), lit("{}")).alias("summary_settings"),
        "inputs",
    ).select("*", posexplode_outer("inputs").alias("position", "slot", "path"))
    parsed = inputs.drop("inputs").withColumns(
        {
            "details": when(zeroifnull("position") == 0, col("details")),
            "asset_name": path_asset(path),
            "asset_version": path_version(path),
        }
    )
    source_ids = create_map(
        lit("rows"),
        _input_source_id("model_group", "summary_settings"),
        lit("records"),
        _input_source_id(),
    )
    resolved = skew_join(
        parsed, assets.select(*ENTRY_KEY, "table_uri", "as_of"), ENTRY_KEY, "left"
    )
    return resolved.withColumn("feeds", source_ids).drop("position", "path", *ENTRY_KEY)


def _is_in_snapshot() -> Column:
    return isnull("as_of") | (col("committed_at") <= col("as_of"))


def _row_summaries(
    inputs: DataFrame, rows: DataFrame, trainer: Trainer, serializer: Serializer
) -> DataFrame:
    sources = inputs.selectExpr(
        "feeds['rows'] AS feed", *GROUP_KEY, "as_of", "summary_settings"
    )
    snapshot_rows = lookup_join(rows, sources.distinct(), GROUP_KEY).filter(
        _is_in_snapshot()
    )
    return summarize_feeds(
        snapshot_rows,
        trainer.row_columns,
        trainer.summarize_rows,
        trainer.merge,
        serializer,
    )


def _record_summaries(
    inputs: DataFrame, changes: DataFrame, trainer: Trainer, serializer: Serializer
) -> DataFrame:
    columns = dict.fromkeys([*RECORD_KEY, *CHANGE_ORDER, "op", *trainer.record_columns])
    records = records_in_snapshots(inputs, changes.select(*columns))
    return summarize_feeds(
        records.withColumns(
            {"feed": _input_source_id(), "summary_settings": lit("{}")}
        ),
        trainer.record_columns,
        lambda chunk, _: trainer.summarize_records(chunk),
        trainer.merge,
        serializer,
    )


def _fit_run_model(
    trainer: Trainer,
    serializer: Serializer,
    details: dict[str, Any],
    summaries: list[dict[str, Any]],
) -> Outcome:
    """Return a run's fitted model as JSON, or the error if a summary or the fit failed."""
    errors = [summary["error"] for summary in summaries if summary["error"]]
    if errors:
        return None, min(errors)

    def deserialize_by_slot(kind: str) -> dict[str, Any]:
        return {
            s["slot"]: serializer.unpack(s["summary"])
            for s in summaries
            if s["kind"] == kind
        }

    def fit() -> str:
        run = TrainingRun(
            group_name=details["group_name"],
            asset_version=details["asset_version"],
            settings=json.loads(details["run_settings"] or "{}"),
            main_slot=details["main_slot"],
            rows=deserialize_by_slot("rows"),
            records=deserialize_by_slot("records"),
        )
        return json.dumps(trainer.fit(run), allow_nan=False, sort_keys=True)

    return try_call(fit)
