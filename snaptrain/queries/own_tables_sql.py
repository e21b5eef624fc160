"""The results of `snaptrain.queries.own_tables` in DuckDB SQL, where it can state them."""

_VERSION_TIMESTAMPS = {
    "19980105000000": "1998-01-05 00:00:00",
    "20240115080000": "2024-01-15 08:00:00",
}


def _build_entry_profile_sql(
    table: str, commit_column: str, version: str, kind: str, suffix: str
) -> str:
    row_filter = (
        f"{commit_column} <= TIMESTAMP '{_VERSION_TIMESTAMPS[version]}'"
        if kind == "pinned"
        else "true"
    )
    return f"""
SELECT 'lake-{table}-{suffix}' AS asset_name, '{version}' AS asset_version,
       unnest(names) AS column_name, '{kind}' AS kind,
       generate_subscripts(names, 1)::INT AS position, n_rows, n_rows - unnest(filled) AS n_nulls,
       unnest(different) AS n_distinct
FROM (SELECT (SELECT list(column_name) FROM (DESCRIBE {table})) AS names, count(*) AS n_rows,
             (SELECT [*COLUMNS(*)]
              FROM (SELECT count(COLUMNS(*)) FROM {table} WHERE {row_filter})) AS filled,
             (SELECT [*COLUMNS(*)]
              FROM (SELECT count(DISTINCT COLUMNS(*)) FROM {table} WHERE {row_filter})) AS different
      FROM {table} WHERE {row_filter})"""


REGISTERED_TABLE_PROFILES = "\nUNION ALL".join(
    _build_entry_profile_sql(*table_spec, version, *kind_and_suffix)
    for table_spec in (
        ("orders", "o_orderdate"),
        ("lineitem", "l_shipdate"),
        ("events", "ts"),
    )
    for version in _VERSION_TIMESTAMPS
    for kind_and_suffix in (("pinned", "mltable"), ("live", "uri"))
)
