"""All jobs and reports, exposed as functions of a SparkSession and a folder of input tables.

These are intended for exploring and testing the library. Jobs that write use a temporary workspace
and return the data read back from it. Time-dependent logic uses the fixed values below. Each module
has a `<module>_sql` counterpart with equivalent DuckDB SQL, used as a reference in tests.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from snaptrain.sources.tables import Table
from snaptrain.sources.workspace import Workspace

NOW = datetime(2025, 7, 7, 8, tzinfo=UTC)
SNAPSHOT_TIME = datetime(2025, 4, 7, 8, tzinfo=UTC)
POOLED_TRAINING_TIME = datetime(2025, 6, 9, 8, tzinfo=UTC)
ELAPSED_WAIT_S = 1500
TYPICAL_TIMEOUT_S = 2700


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read `tables` from `folder` using their declared schemas."""
    return [Workspace(spark, folder).read(table) for table in tables]
