"""Readers for the Parquet tables in a corpus folder."""

from pyspark.sql import DataFrame, SparkSession

from snaptrain.sources import files

_ID_COLUMNS = {"documents": "doc_id", "pages": "page_id"}
_MIN_TASK_BYTES = 1 << 20
_SMALL_TABLE_BYTES = 1 << 27


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or folder `<name>.parquet` in `folder`."""
    return spark.read.parquet(files.literal(f"{folder}/{name}.parquet"))


def read_texts(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `documents` or `pages` table, partitioned for expensive per-row processing.

    A single small file usually has one row group and would run on one core, so it is repartitioned.
    """
    df = read_table(spark, folder, name)
    location = f"{folder}/{name}.parquet"
    if files.is_folder(spark, location):
        return df
    size_bytes = files.total_bytes(spark, location)
    n_partitions = min(
        size_bytes // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    should_repartition = n_partitions > 1 and size_bytes <= _SMALL_TABLE_BYTES
    return df.repartition(n_partitions, _ID_COLUMNS[name]) if should_repartition else df
