"""Snapshot reconstruction and version diffs for mutable tables, based on their change log (CDC).

A record's state at a point in time is given by its latest change committed by then. The record is
absent if there is no such change or it is a delete; any other change is a full-record upsert.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    max_by,
    sequence,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from snaptrain.operators.catalog import ENTRY_KEY, SIDES, pinned_entries
from snaptrain.operators.keyed import (
    latest_by,
    product_join,
    get_shuffle_partitions,
    skew_join,
)
from snaptrain.operators.ordered import (
    OrderedGroups,
    interleave,
    running_count,
    running_min,
    running_sum,
)
from snaptrain.operators.snapshots import last_two_snapshots, snapshot_as_of
from snaptrain.sources.scratch import materialize

RECORD_KEY = ("record_id", "table_uri")
CHANGE_ORDER = ("committed_at", "change_id")
DELETE = "delete"

# Change types for a record between two versions.
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"

# Grouping key and sort order for comparing pinned versions.
_ASSET_KEY = ["asset_name", "table_uri"]
_VERSION_ORDER = ["as_of", "asset_version"]


def _value_columns(changes: DataFrame) -> list[str]:
    return [
        name
        for name in changes.columns
        if name not in (*RECORD_KEY, *CHANGE_ORDER, "op")
    ]


def _after_image(value_cols: Sequence[str]) -> Column:
    """Return the record's values after a change as a struct, or null for a delete."""
    return when(col("op") != DELETE, struct(*value_cols))


def _change_type(old: Column, new: Column) -> Column:
    change_type = (
        when(old.isNull(), INSERTED).when(new.isNull(), DELETED).otherwise(UPDATED)
    )
    return when(~old.eqNullSafe(new), change_type)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each record, including deletes."""
    return latest_by(changes, RECORD_KEY, CHANGE_ORDER)


def get_active_records(latest_changes: DataFrame) -> DataFrame:
    """Return the non-deleted records from the output of `get_latest_changes`."""
    return latest_changes.filter(col("op") != DELETE).select(
        "table_uri",
        "record_id",
        "change_id",
        "committed_at",
        *_value_columns(latest_changes),
    )


def keyed_snapshot_as_of(changes: DataFrame, as_of: Column) -> DataFrame:
    """Return the records active at `as_of`, each with its latest change at that time."""
    return get_active_records(get_latest_changes(snapshot_as_of(changes, as_of)))


def records_in_snapshots(snapshots: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each active record's latest change for every `table_uri` and `as_of` in `snapshots`.

    A null `as_of` means the table's current state. A change is replicated only to the snapshots in
    which it is the record's latest, regardless of how many snapshots the table has.
    """
    # Negate the timestamps to number each table's snapshots from newest to oldest. Each commit
    # then gets the number of the oldest snapshot that includes it.
    requested = (
        snapshots.select("table_uri", "as_of").dropna(subset="table_uri").distinct()
    )
    commits = changes.select("table_uri", "committed_at").distinct()
    timeline = interleave(
        requested.withColumn("at", coalesce(-unix_micros("as_of"), lit(-(2**63)))),
        commits.withColumn("at", -unix_micros("committed_at")),
        ["table_uri"],
    )
    numbered = materialize(
        timeline.running(number=running_count(~col("is_lookup"))).rows
    )
    commit_index = numbered.filter("is_lookup AND number > 0").select(
        *commits.columns, "number"
    )
    latest_changes = latest_by(
        skew_join(changes, commit_index, commits.columns),
        [*RECORD_KEY, "number"],
        CHANGE_ORDER,
    )
    # Materialize the exploded rows, or Spark uses the pre-explode size and broadcasts them.
    exploded = materialize(
        OrderedGroups.of_result(latest_changes, RECORD_KEY, ["number"])
        .previous(superseded=col("number"))
        .rows.filter(col("op") != DELETE)
        .repartition(get_shuffle_partitions(changes), *RECORD_KEY, "number")
        .withColumn("number", explode(sequence(zeroifnull("superseded") + 1, "number")))
    )
    as_ofs = numbered.filter(~col("is_lookup")).select("table_uri", "number", "as_of")
    return skew_join(exploded, as_ofs, ["table_uri", "number"]).select(
        "as_of", *changes.columns
    )


def version_diff(assets: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the record-level diff between each asset's two latest pinned versions."""
    value_cols = _value_columns(changes)

    def get_latest_image(side: str) -> Column:
        sort_key = when(col(f"in_{side}"), struct(*CHANGE_ORDER))
        return max_by(_after_image(value_cols), sort_key).alias(side)

    return (
        last_two_snapshots(assets, changes)
        .groupBy("record_id", "asset_name", "old_version", "new_version")
        .agg(*map(get_latest_image, SIDES))
        .select(
            "asset_name",
            "record_id",
            "old_version",
            "new_version",
            _change_type(col("old"), col("new")).alias("change_type"),
            *(
                col(side)[name].alias(f"{side}_{name}")
                for name in value_cols
                for side in SIDES
            ),
        )
        .filter(isnotnull("change_type"))
    )


def _first_versions(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the first pinned version that includes each commit, for each asset on its table."""
    commits = product_join(
        materialize(changes.select("table_uri", "committed_at").distinct()),
        entries.select(_ASSET_KEY).distinct(),
        ["table_uri"],
    )
    # Negate the timestamps so that the running minimum covers versions at or after the commit.
    versions = entries.groupBy(*_ASSET_KEY, (-unix_micros("as_of")).alias("at")).agg(
        F.min(struct(*_VERSION_ORDER)).alias("version")
    )
    return (
        interleave(
            versions, commits.withColumn("at", -unix_micros("committed_at")), _ASSET_KEY
        )
        .running(first=running_min("version"))
        .rows.filter(col("is_lookup") & isnotnull("first"))
        .select(*_ASSET_KEY, "committed_at", "first.*")
    )


def version_change_counts(assets: DataFrame, changes: DataFrame) -> DataFrame:
    """Count each pinned version's records, and inserts, updates and deletes since the previous one.

    No snapshots are built. Each change is attributed only to the first version that includes it,
    so the cost scales with the log size rather than the log size times the number of versions.
    """
    entries = pinned_entries(assets)
    after_image = _after_image(_value_columns(changes))
    record_states = (
        skew_join(
            changes, _first_versions(entries, changes), ["table_uri", "committed_at"]
        )
        .groupBy("record_id", *_ASSET_KEY, *_VERSION_ORDER)
        .agg(max_by(after_image, struct(*CHANGE_ORDER)).alias("new"))
    )
    count_cols = {f"n_{kind}": kind for kind in (INSERTED, UPDATED, DELETED)}
    change_counts = (
        OrderedGroups.of_result(record_states, ["record_id", *_ASSET_KEY], ["as_of"])
        .previous(old=col("new"))
        .rows.withColumn("kind", _change_type(col("old"), col("new")))
        .groupBy(ENTRY_KEY)
        .agg(
            *(
                count_if(col("kind") == kind).alias(name)
                for name, kind in count_cols.items()
            )
        )
    )
    versions = (
        skew_join(
            entries, changes.select("table_uri").distinct(), ["table_uri"], "semi"
        )
        .join(change_counts, ENTRY_KEY, "left")
        .fillna(0, list(count_cols))
    )
    return (
        OrderedGroups.of_result(versions, _ASSET_KEY, _VERSION_ORDER)
        .running(n_records=running_sum(col("n_inserted") - col("n_deleted")))
        .rows.select(*ENTRY_KEY, "n_records", *count_cols)
    )
