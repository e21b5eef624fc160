"""Column expressions and joins shared by the corpus operators. Everything runs in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_count, struct

from snaptrain.sources.scratch import materialize

# Words are delimited by ASCII whitespace, consistent with `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """Cast column `name` to string, replacing null with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def utf8_of(name: str) -> Column:
    """Return `text_or_empty(name)` as UTF-8 bytes."""
    return text_or_empty(name).cast("binary")


def word_count(name: str) -> Column:
    """Count the words in column `name`, returning 0 for null."""
    return regexp_count(text_or_empty(name), lit(WORD_PATTERN)).cast("bigint")


def in_fold(id_col: str, fold: int, n_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo `n_folds` is `fold`. Null ids are in no fold."""
    return (crc32(col(id_col).cast("string").cast("binary")) % n_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def add_lookup_columns(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `df` to `lookup_df` and add the columns returned by `derive`.

    `derive` receives the matching lookup row as a struct, or null if there is no match.

    `lookup_df` must be unique on its `key` column. It is materialised first, so Spark decides
    whether to broadcast it from its actual size. Otherwise both join inputs come directly from a
    shuffle, which lets adaptive query execution (AQE) split skewed keys in `df`.
    """
    name = unique_column_name(df, "_found")
    struct_df = materialize(lookup_df).select(struct("*").alias(name))
    joined_df = df.join(struct_df, join_key == col(name)["key"], "left")
    return joined_df.withColumns(derive(col(name))).drop(name)
