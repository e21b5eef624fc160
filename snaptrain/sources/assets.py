"""Readers that load a single asset version, as a training script would."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import TimestampType

from snaptrain.functions.clock import as_utc, timestamp_literal
from snaptrain.sources import files
from snaptrain.sources.tables import ASSETS, TRAINING_ROWS, Table
from snaptrain.sources.workspace import Workspace

# Reader settings for external tables, whose `table_uri` is a storage location.
TABLE_DEFINITIONS = Table(
    "table_definitions",
    "asset_name string, asset_version string, file_format string, options map<string, string>,"
    " commit_column string",
    key=ASSETS.key,
)


def read_asset(
    workspace: Workspace,
    name: str,
    version: str | None = None,
    table: Table = TRAINING_ROWS,
) -> DataFrame:
    """Read the data for a catalog entry, defaulting to the latest version.

    A pinned entry always returns the same rows; a live entry returns the current rows. External
    tables are read in place with their own schema. Other entries resolve to the rows of `table`
    with a matching `table_uri`. Raises `LookupError` if the entry does not exist.
    """
    entries_df = workspace.read(ASSETS).filter(col("asset_name") == name)
    if version is not None:
        entries_df = entries_df.filter(col("asset_version") == version)
    joined_df = entries_df.join(
        workspace.read(TABLE_DEFINITIONS), list(ASSETS.key), "left"
    )
    matches = joined_df.orderBy(desc("asset_version")).limit(1).toArrow().to_pylist()
    if not matches:
        raise LookupError(
            f"The catalog has no asset {name!r} with version {version or 'any'}."
        )
    (entry,) = matches
    if entry["file_format"] is None:
        df = workspace.read(table).filter(col("table_uri") == entry["table_uri"])
    else:
        reader = workspace.spark.read.options(**dict(entry["options"]))
        df = reader.load(files.literal(entry["table_uri"]), entry["file_format"])
    if entry["as_of"] is None:
        return df
    return df.filter(
        is_committed(df, entry["commit_column"] or "committed_at", entry["as_of"])
    )


def is_committed(df: DataFrame, column: str, as_of: datetime) -> Column:
    """Build the predicate `column <= as_of`, treating dates and naive timestamps as UTC."""
    if isinstance(df.select(column).schema[0].dataType, TimestampType):
        return col(column) <= timestamp_literal(as_of)
    naive_as_of = lit(as_utc(as_of).replace(tzinfo=None).isoformat())
    return col(column).cast("timestamp_ntz") <= naive_as_of.cast("timestamp_ntz")


def read_delta(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Read a Delta table, with optional time travel to `as_of`. Requires the Delta connector."""
    reader = spark.read.format("delta")
    if as_of is not None:
        reader = reader.option("timestampAsOf", as_utc(as_of).isoformat())
    return reader.load(location)
