"""Point-in-time snapshots of append-only tables. The as-of timestamp is inclusive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    when,
    zeroifnull,
)

from snaptrain.operators.catalog import (
    ENTRY_KEY,
    SIDES,
    last_two_pinned,
    pinned_entries,
    resolve_inputs,
)
from snaptrain.operators.keyed import skew_join
from snaptrain.operators.ordered import OrderedGroups, interleave, running_sum


def snapshot_as_of(
    rows: DataFrame, as_of: Column, committed: str = "committed_at"
) -> DataFrame:
    """Filter `rows` of any schema to those whose `committed` column is at or before `as_of`."""
    return rows.filter(col(committed) <= as_of)


def join_entry_snapshots(entries: DataFrame, rows: DataFrame) -> DataFrame:
    """Join each pinned entry to the rows of its `table_uri` committed at or before its `as_of`."""
    return snapshot_as_of(skew_join(rows, entries, ["table_uri"]), col("as_of"))


def last_two_snapshots(assets: DataFrame, rows: DataFrame) -> DataFrame:
    """Join each asset's `last_two_pinned` versions to their rows, flagged `in_old` and `in_new`.

    The two versions usually share a table, in which case each row appears only once.
    """

    def is_in_snapshot(entry: Column) -> Column:
        is_committed = col("committed_at") <= entry["as_of"]
        return is_committed & (col("table_uri") == entry["table_uri"])

    table_uris = array_distinct(array("old.table_uri", "new.table_uri"))
    versions = [col(side)["asset_version"].alias(f"{side}_version") for side in SIDES]
    version_pairs = last_two_pinned(assets).select(
        "*", *versions, explode(table_uris).alias("table_uri")
    )
    return (
        skew_join(rows, version_pairs, ["table_uri"])
        .withColumns({f"in_{side}": is_in_snapshot(col(side)) for side in SIDES})
        .filter("in_old OR in_new")
    )


def snapshot_manifest(entries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add each entry's row count, group count and last commit from `join_entry_snapshots`."""
    snapshot_stats = snapshots.groupBy(ENTRY_KEY).agg(
        count("*").alias("n_rows"),
        count_distinct("model_group").alias("n_groups"),
        F.max("committed_at").alias("last_commit"),
    )
    return entries.join(snapshot_stats, ENTRY_KEY, "left").fillna(
        0, ["n_rows", "n_groups"]
    )


def _with_row_counts(lookups: DataFrame, rows: DataFrame) -> DataFrame:
    """Add each table's row count as of `at` (`n_rows`) and overall (`n_all`); drop empty tables."""
    commits = rows.groupBy("table_uri", col("committed_at").alias("at")).count()
    timeline = interleave(commits, lookups, ["table_uri"])
    totals = (
        timeline.rows.filter(~col("is_lookup"))
        .groupBy("table_uri")
        .agg(F.sum("count").alias("n_all"))
    )
    as_of_counts = timeline.running(
        n_rows=running_sum(zeroifnull("count"))
    ).rows.filter("is_lookup")
    return skew_join(
        as_of_counts.select(*lookups.columns, "n_rows"), totals, ["table_uri"]
    )


def snapshot_sizes(assets: DataFrame, rows: DataFrame) -> DataFrame:
    """Count each pinned version's rows, rows new since the prior version, and rows added later."""
    sizes = _with_row_counts(
        pinned_entries(assets).withColumnRenamed("as_of", "at"), rows
    )
    n_rows = col("n_rows")
    return (
        OrderedGroups.of_result(
            sizes, ["asset_name", "table_uri"], ["at", "asset_version"]
        )
        .previous(previous_version=col("asset_version"), n_before=n_rows)
        .rows.select(
            *ENTRY_KEY,
            "previous_version",
            "n_rows",
            (n_rows - zeroifnull("n_before")).alias("n_new_rows"),
            (col("n_all") - n_rows).alias("n_later_rows"),
        )
    )


def run_input_rows(runs: DataFrame, assets: DataFrame, rows: DataFrame) -> DataFrame:
    """Compare each input's row count at run creation with its current row count.

    A pinned input is always reproducible; a live input only until rows are appended to its table.
    """
    resolved_inputs = (
        resolve_inputs(runs, assets, "created_at")
        .filter("resolved")
        .select(
            "run_id",
            "slot",
            *ENTRY_KEY,
            "table_uri",
            isnotnull("as_of").alias("is_pinned"),
            coalesce("as_of", "created_at").alias("at"),
        )
    )
    current_row_count = when(col("is_pinned"), col("n_rows")).otherwise(col("n_all"))
    return _with_row_counts(resolved_inputs, rows).select(
        "run_id",
        "slot",
        *ENTRY_KEY,
        "is_pinned",
        col("n_rows").alias("rows_seen"),
        current_row_count.alias("rows_now"),
        (current_row_count == col("n_rows")).alias("reproducible"),
    )
