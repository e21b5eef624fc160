"""Input table definitions for a workspace. Each job declares its own output tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table's name and declared schema.

    `key` is the upsert key. Among rows with the same key, the one with the highest `precedence`
    values is kept, and ties go to the latest commit. An `external` table is populated by other
    systems and must exist; any other table starts empty.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()
    external: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


REGISTRATIONS = Table(
    "registrations",
    "request_id bigint, requested_at timestamp, subscription_id string, resource_group string,"
    " workspace string, storage_account string, container string, data_path string",
    external=True,
)
DATASTORES = Table(
    "datastores",
    "datastore string, storage_account string, container string, updated_at timestamp",
    key=("datastore",),
)
ASSETS = Table(
    "assets",
    "asset_name string, asset_version string, kind string, table_uri string, as_of timestamp,"
    " registered_at timestamp",
    key=("asset_name", "asset_version"),
)
RETRAIN_CONFIGS = Table(
    "retrain_configs",
    "config_id bigint, watched array<struct<slot: string, asset: string>>, model_groups string,"
    " data_version string, refresh_timeout string, refresh_delay string",
    external=True,
)
RUNS = Table(
    "runs",
    "run_id string, list_pos bigint, display_name string, inputs map<string, string>,"
    " created_at timestamp, parent_run_id string, batch_id bigint, experiment string,"
    " compute_target string, run_settings string",
)
BATCHES = Table(
    "batches",
    "batch_id bigint, config_id bigint, asset_version string, started_at timestamp,"
    " timeout_s int, delay_s int",
)
STATUS_EVENTS = Table(
    "status_events",
    "run_id string, seq bigint, event_ts timestamp, received_at timestamp, status string",
)
TRAINING_ROWS = Table(
    "training_rows",
    "row_id bigint, table_uri string, committed_at timestamp, model_group string, x1 double,"
    " x2 double, x3 double, x4 double, y double, converted boolean",
    external=True,
)
RECORD_CHANGES = Table(
    "record_changes",
    "change_id bigint, table_uri string, record_id bigint, committed_at timestamp, op string,"
    " tier string, quantity int, note string",
    external=True,
)

INPUT_TABLES = (
    REGISTRATIONS,
    DATASTORES,
    ASSETS,
    RETRAIN_CONFIGS,
    RUNS,
    BATCHES,
    STATUS_EVENTS,
    TRAINING_ROWS,
    RECORD_CHANGES,
)
