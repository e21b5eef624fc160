"""Column expressions for run inputs, a map from slot to an `<asset>:<version>` path."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    map_entries,
    sort_array,
    substring_index,
    transform,
    transform_values,
    try_element_at,
    when,
)


def path_version(path: Column) -> Column:
    """Extract the version after the last colon in `path`; null if there is no colon."""
    return when(path.contains(":"), substring_index(path, ":", -1))


def path_asset(path: Column) -> Column:
    """Extract the asset before the last colon (it may contain colons); null if there is no colon."""
    return left(path, length(path) - length(path_version(path)) - 1)


def watched_asset(watch_list: Column, slot: Column) -> Column:
    """Return the asset of the last `watch_list` entry for `slot`, or null if none matches."""
    entries = F.filter(watch_list, lambda entry: entry["slot"] == slot)
    return try_element_at(entries, lit(-1))["asset"]


def rebind_path(path: Column, asset: Column, version: Column) -> Column:
    """Return `<asset>:<version>`, falling back to `path` if either part is null."""
    return coalesce(concat(asset, lit(":"), version), path)


def rebind(inputs: Column, watch_list: Column, version: Column) -> Column:
    """Point every watched slot in `inputs` at `version`. No slots are added or removed."""
    return transform_values(
        inputs,
        lambda slot, path: rebind_path(path, watched_asset(watch_list, slot), version),
    )


def input_list(inputs: Column | str) -> Column:
    """Convert a map to a sorted array of `<slot>=<path>` strings.

    An entry with a null path becomes just the slot name. A null map returns null.
    """
    return sort_array(
        transform(map_entries(inputs), lambda e: concat_ws("=", e["key"], e["value"]))
    )


def array_or_empty(values: Column) -> Column:
    """Replace a null string array with an empty array."""
    return coalesce(values, array().cast("array<string>"))
