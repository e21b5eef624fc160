"""Row factories for the input tables. All names and values are synthetic."""

import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from snaptrain.sources.tables import INPUT_TABLES

MONDAY = datetime(2025, 3, 3, 8, tzinfo=UTC)
URI = "azureml://subscriptions/sub/resourcegroups/group/workspaces/space/datastores"
TIMESTAMP = "20231115120000"
WATCHED_ASSETS = (("training_data", "train"), ("validation_data", "val"))
INPUTS = {"training_data": "train:v1", "validation_data": "val:v1"}


def at(seconds: float = 0, days: float = 0) -> datetime:
    return MONDAY + timedelta(days=days, seconds=seconds)


def write_tables(base_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table and create any missing input tables as empty."""
    for table in INPUT_TABLES:
        table_dir = base_dir / f"{table.name}.parquet"
        if table.name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                tables.get(table.name, []), to_arrow_schema(table.schema)
            )
            # Write to a hidden file, then rename, so a running stream never reads a partial file.
            pq.write_table(arrow_table, table_dir / "_arriving")
            (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(base_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect `df` in a deterministic order as tuples, or as scalars for a single column."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    rows = sorted((tuple(row.values()) for row in arrow_table.to_pylist()), key=repr)
    return [row[0] for row in rows] if arrow_table.num_columns == 1 else rows


def request(request_id: int, container="lake", data_path="orders", **overrides) -> dict:
    return {
        "request_id": request_id,
        "requested_at": MONDAY,
        "subscription_id": "sub",
        "resource_group": "group",
        "workspace": "space",
        "storage_account": "account",
        "container": container,
        "data_path": data_path,
        **overrides,
    }


def entry(
    name: str, version: str, as_of: datetime | None = MONDAY, **overrides
) -> dict:
    return {
        "asset_name": name,
        "asset_version": version,
        "kind": "pinned" if as_of else "live",
        "table_uri": "table",
        "as_of": as_of,
        "registered_at": as_of or MONDAY,
        **overrides,
    }


def config(config_id: int, watched=WATCHED_ASSETS, **overrides) -> dict:
    return {
        "config_id": config_id,
        "watched": None if watched is None else list(watched),
        "refresh_timeout": "3600",
        "refresh_delay": "30",
        **overrides,
    }


def run(run_id: str, name: str | None = f"model_{TIMESTAMP}_abc", **overrides) -> dict:
    return {
        "run_id": run_id,
        "list_pos": 1,
        "display_name": name,
        "inputs": INPUTS,
        "created_at": MONDAY,
        **overrides,
    }


def batch(batch_id: int, **overrides) -> dict:
    return {
        "batch_id": batch_id,
        "config_id": 1,
        "asset_version": "v1",
        "started_at": MONDAY,
        "timeout_s": 100,
        "delay_s": 10,
        **overrides,
    }


def events(
    run_id: str, *status_log: tuple[float, str | None], first_seq: int = 0
) -> list[dict]:
    """Build a run's status events from (seconds after `MONDAY`, status) pairs."""
    return [
        {
            "run_id": run_id,
            "seq": seq,
            "event_ts": at(t),
            "received_at": at(t),
            "status": status,
        }
        for seq, (t, status) in enumerate(status_log, first_seq)
    ]


def example(x1: float | None, y: float | None, **overrides) -> dict:
    return {
        "row_id": 1,
        "table_uri": "table",
        "committed_at": MONDAY,
        "model_group": "model",
        "x1": x1,
        "y": y,
        **overrides,
    }


def change(
    change_id: int, record_id: int, op: str, seconds: float = 0, **overrides
) -> dict:
    return {
        "change_id": change_id,
        "table_uri": "keyed",
        "record_id": record_id,
        "committed_at": at(seconds),
        "op": op,
        **overrides,
    }
