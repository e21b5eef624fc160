"""Read and write run history listings, exchanged with other systems as JSON Lines or Parquet."""

from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from snaptrain.sources import files
from snaptrain.sources.tables import RUNS

ListingFormat = Literal["json", "parquet"]

# Spark's default timestamp format truncates to milliseconds.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class Listing(NamedTuple):
    """A listing's valid runs and its rejected records (`problem` and `record` string columns)."""

    runs: DataFrame
    rejected: DataFrame


def write_listing(
    runs_df: DataFrame, location: str, file_format: ListingFormat = "json"
) -> None:
    """Write `runs_df` losslessly to `location`, which must not already exist."""
    options = _JSON_OPTIONS if file_format == "json" else {}
    runs_df.select(RUNS.columns).write.format(file_format).options(**options).save(
        location
    )


def read_listing(
    spark: SparkSession, location: str, file_format: ListingFormat = "json"
) -> Listing:
    """Read a listing with the declared run schema.

    Lines that do not parse as a JSON object with that schema are rejected as 'unreadable'.
    Records with a null `run_id` are rejected as 'no_run_id'.
    """
    if file_format == "json":
        records_df = _parse_lines(spark.read.text(files.literal(location)))
    elif file_format == "parquet":
        records_df = spark.read.schema(RUNS.schema).parquet(files.literal(location))
        records_df = records_df.withColumns(
            {"record": to_json(struct("*"), _JSON_OPTIONS), "unreadable": lit(False)}
        )
    else:
        raise ValueError(f"A listing is 'json' or 'parquet', not {file_format!r}.")
    reject_reason = when(col("unreadable"), "unreadable").when(
        isnull("run_id"), "no_run_id"
    )
    validated_df = records_df.withColumn("problem", reject_reason)
    return Listing(
        validated_df.filter(isnull("problem")).select(RUNS.columns),
        validated_df.filter(isnotnull("problem")).select("problem", "record"),
    )


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    options = {"columnNameOfCorruptRecord": "corrupt", "timeZone": "UTC"}
    run_struct = from_json("value", f"{RUNS.ddl}, corrupt string", options)
    # Use a generator to parse each line once; a filter pushed through a projection would reparse it.
    parsed_df = lines_df.filter(col("value").rlike(r"\S")).select(
        col("value").alias("record"), inline(array(run_struct))
    )
    return parsed_df.withColumn("unreadable", isnotnull("corrupt"))
