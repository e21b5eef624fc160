"""Derive versions, names, datastores and catalog entries from registration requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    col,
    concat,
    count,
    format_string,
    inline,
    isnull,
    lit,
    replace,
    struct,
    when,
)

from snaptrain.functions.clock import (
    format_iso_timestamp,
    format_version_timestamp,
    truncate_to_second,
)
from snaptrain.operators.keyed import latest_by
from snaptrain.sources.tables import ASSETS

# The settings that identify a source; all are required in a request.
REQUIRED_SOURCE_COLUMNS = (
    "subscription_id",
    "resource_group",
    "workspace",
    "storage_account",
    "container",
    "data_path",
)

# Catalog entry kinds, their name suffixes, and the table URI format.
PINNED, PINNED_SUFFIX = "pinned", "-mltable"
LIVE, LIVE_SUFFIX = "live", "-uri"
TABLE_URI_TEMPLATE = (
    "azureml://subscriptions/%s/resourcegroups/%s/workspaces/%s/datastores/%s/paths/%s"
)

# Sort key for deduplicating requests for the same name; the highest value is kept.
REQUEST_ORDER = ("requested_at", "request_id")


def with_versions(requests: DataFrame) -> DataFrame:
    """Add `asset_version`, `as_of_text` and `as_of` from the request time, at second precision."""
    return requests.withColumns(
        {
            "asset_version": format_version_timestamp("requested_at"),
            "as_of_text": format_iso_timestamp("requested_at"),
            "as_of": truncate_to_second("requested_at"),
        }
    )


def with_names(sources: DataFrame) -> DataFrame:
    """Add the `datastore`, `asset_stem`, `pinned_name`, `live_name` and `table_uri` of a source."""
    slug = btrim(replace("data_path", lit("/"), lit("-")), lit("-"))
    named_sources = sources.withColumns(
        {
            "datastore": replace("container", lit("-"), lit("_")),
            "asset_stem": concat("container", lit("-"), slug),
        }
    )
    uri_columns = (
        "subscription_id",
        "resource_group",
        "workspace",
        "datastore",
        "data_path",
    )
    return named_sources.withColumns(
        {
            "pinned_name": concat("asset_stem", lit(PINNED_SUFFIX)),
            "live_name": concat("asset_stem", lit(LIVE_SUFFIX)),
            "table_uri": format_string(TABLE_URI_TEMPLATE, *uri_columns),
        }
    )


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return requests that have all required settings, adding version and name columns."""
    return with_names(with_versions(requests.dropna(subset=REQUIRED_SOURCE_COLUMNS)))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return distinct requests that lack required settings, listed in `missing_settings`."""
    missing_settings = array_compact(
        array(*(when(isnull(name), name) for name in REQUIRED_SOURCE_COLUMNS))
    )
    invalid_requests = requests.filter(isnull(concat(*REQUIRED_SOURCE_COLUMNS)))
    return invalid_requests.distinct().withColumn("missing_settings", missing_settings)


def stamp_versions(requests: DataFrame) -> DataFrame:
    """Return the version and as-of time of each request, including invalid ones."""
    distinct_requests = requests.select("request_id", "requested_at").distinct()
    return with_versions(distinct_requests).drop("requested_at")


def derive_asset_names(requests: DataFrame) -> DataFrame:
    """Return the datastore, asset names and table URI of each distinct, fully specified source."""
    return with_names(
        requests.select(*REQUIRED_SOURCE_COLUMNS).dropna().distinct()
    ).drop("asset_stem")


def build_datastore_updates(valid_requests: DataFrame) -> DataFrame:
    """Build one row per datastore from its latest request in `filter_valid_requests` output."""
    candidates = valid_requests.select(
        "datastore", "storage_account", "container", *REQUEST_ORDER
    )
    latest_requests = latest_by(candidates, ["datastore"], REQUEST_ORDER)
    return latest_requests.withColumnRenamed("requested_at", "updated_at").drop(
        "request_id"
    )


def merge_datastores(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `existing`, setting `action` to 'created', 'updated' or 'kept'."""
    details = struct("storage_account", "container", "updated_at")
    joined = existing.select("datastore", details.alias("old")).join(
        updates.select("datastore", details.alias("new")), "datastore", "full"
    )
    action = (
        when(isnull("old"), "created").when(isnull("new"), "kept").otherwise("updated")
    )
    merged = joined.withColumns({"details": coalesce("new", "old"), "action": action})
    return merged.select("datastore", "details.*", "action")


def build_catalog_entries(valid_requests: DataFrame) -> DataFrame:
    """Build a pinned and a live catalog entry from the latest request per name and version.

    The pinned entry refers to the table snapshot at the version timestamp. The live entry refers
    to the table's contents at read time.
    """

    def build_entry(kind: str, suffix: str, as_of: Column) -> Column:
        name = concat("asset_stem", lit(suffix))
        return struct(
            name.alias("asset_name"), lit(kind).alias("kind"), as_of.alias("as_of")
        )

    candidates = valid_requests.select(
        "asset_stem", "asset_version", "table_uri", *REQUEST_ORDER
    )
    entry_pair = array(
        build_entry(PINNED, PINNED_SUFFIX, truncate_to_second("requested_at")),
        build_entry(LIVE, LIVE_SUFFIX, lit(None).cast("timestamp")),
    )
    return (
        latest_by(candidates, ["asset_stem", "asset_version"], REQUEST_ORDER)
        .select("*", inline(entry_pair), col("requested_at").alias("registered_at"))
        .select(ASSETS.columns)
    )


def filter_changed_entries(assets: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the `entries` that are new or changed relative to `assets`."""
    key_columns = list(ASSETS.key)
    details = struct(
        *(name for name in ASSETS.columns if name not in key_columns)
    ).alias("details")
    changed_entries = entries.select(*key_columns, details).join(
        assets.select(*key_columns, details), [*key_columns, "details"], "anti"
    )
    return changed_entries.select(*key_columns, "details.*")


def name_collisions(requests: DataFrame) -> DataFrame:
    """Return asset stems and datastore names shared by two or more distinct sources."""

    def build_name_claim(
        name_type: str, name_column: str, source_path: Column
    ) -> Column:
        return struct(
            lit(name_type).alias("name_type"),
            col(name_column).alias("claimed_name"),
            source_path.alias("source_path"),
        )

    name_claims = filter_valid_requests(requests.distinct()).select(
        "storage_account",
        "container",
        struct(*REQUEST_ORDER).alias("request"),
        inline(
            array(
                build_name_claim("asset", "asset_stem", col("data_path")),
                build_name_claim("datastore", "datastore", lit("")),
            )
        ),
    )
    return (
        name_claims.groupBy(
            "name_type", "claimed_name", "storage_account", "container", "source_path"
        )
        .agg(count("*").alias("n_requests"), F.max("request").alias("request"))
        .groupBy("name_type", "claimed_name")
        .agg(
            count("*").alias("n_sources"),
            F.sum("n_requests").alias("n_requests"),
            F.max("request")["request_id"].alias("last_request_id"),
        )
        .filter(col("n_sources") > 1)
    )
