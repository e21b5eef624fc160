"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from snaptrain.sources import files

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """A fresh folder under `spark.checkpoint.dir`, removed when the application ends."""
    folder = f"{_get_scratch_root(spark).rstrip('/')}/snaptrain-{uuid.uuid4().hex}"
    cleanup = files.make_temporary_folder(spark, folder)
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(cleanup)
    return folder


@contextmanager
def freed_afterwards() -> Iterator[None]:
    """On exit, delete the intermediate results that this thread materialized inside the block."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and return a scan of the result, truncating its lineage.

    Parquet is used instead of `checkpoint()` because later reads can prune columns and the
    planner has accurate size statistics when deciding whether to broadcast.
    """
    spark = df.sparkSession
    location = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(files.literal(location))


def materialize_with_counts(
    df: DataFrame, *conditions: Column
) -> tuple[DataFrame, list[int]]:
    """Materialize `df` and count the rows matching each of `conditions` in the same job."""
    return materialize_with_metrics(df, *map(count_if, conditions))


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize `df` and compute `aggregates` over all rows in the same job."""
    observation = Observation()
    exprs = {f"value{index}": aggregate for index, aggregate in enumerate(aggregates)}
    materialized_df = materialize(
        df.observe(observation, *(c.alias(n) for n, c in exprs.items()))
    )
    metrics = observation.get
    return materialized_df, [metrics[name] for name in exprs]
