"""Column expressions for run names (`<group>_<14 digits>_<suffix>`) and group allow-lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    concat_ws,
    exists,
    length,
    lit,
    md5,
    regexp_extract,
    regexp_like,
    split,
    substring,
    transform,
    try_reflect,
    when,
)

from snaptrain.functions.clock import format_version_timestamp

# Run name format, the groups accepted without an allow-list, and the generated suffix length.
RUN_NAME_PATTERN = r"\A(%s)_([0-9]{14})_[^\n]*\n?\z"
ANY_GROUP_PATTERN = r"[^\n]*?"
DEFAULT_GROUP_PATTERN = "[a-z,0-9]{2,}"
SUFFIX_LENGTH = 6

_REGEX_METACHARACTERS = r"\\^$.|?*+()\[\]{}"


def is_valid_run_name(
    display_name: Column | str, group_pattern: str = ANY_GROUP_PATTERN
) -> Column:
    """Check whether a name has a matching group, a 14-digit field and a suffix, all on one line."""
    return regexp_like(display_name, lit(RUN_NAME_PATTERN % group_pattern))


def group_name(
    display_name: Column | str, group_pattern: str = ANY_GROUP_PATTERN
) -> Column:
    """Extract the group before the first 14-digit field; empty if the run name is invalid."""
    return regexp_extract(display_name, RUN_NAME_PATTERN % group_pattern, 1)


def training_ts(display_name: Column | str, group: Column | str) -> Column:
    """Extract the 14-digit timestamp after `group` as a string, without validating the date."""
    return substring(display_name, length(group) + 2, 14)


def is_default_group(group: Column | str) -> Column:
    """Check whether a config without an allow-list accepts `group`."""
    return regexp_like(group, lit(rf"\A{DEFAULT_GROUP_PATTERN}\z"))


def generate_run_name(group: Column, now: Column, *key_cols: Column | str) -> Column:
    """Build a run name whose suffix is a hash of `key_cols`, so retries produce the same name."""
    suffix = substring(md5(concat_ws(":", *key_cols)), 1, SUFFIX_LENGTH)
    return concat_ws("_", group, format_version_timestamp(now), suffix)


def parse_allow_list(allow_list: Column | str) -> Column:
    """Split a comma-separated allow-list into distinct entries, without trimming whitespace."""
    return array_distinct(split(allow_list, ","))


def has_patterns(allow_list: Column | str) -> Column:
    """Check whether an allow-list contains regex metacharacters."""
    return regexp_like(allow_list, lit(f"[{_REGEX_METACHARACTERS}]"))


def allow_list_patterns(allow_list: Column | str) -> Column:
    """Convert allow-list entries to regexes that match a full group name, dropping invalid ones."""

    def is_valid_regex(pattern: Column) -> Column:
        compiled = try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern)
        return compiled.isNotNull()

    def add_anchors(pattern: Column) -> Column:
        return concat(lit(r"(?d)\A(?:"), pattern, lit(r")\z"))

    # Validate before and after anchoring, which can mask a syntax error (`a)(b`) or introduce one
    # (after an unterminated `\Q`).
    entries = F.filter(parse_allow_list(allow_list), is_valid_regex)
    return F.filter(transform(entries, add_anchors), is_valid_regex)


def matches_any(group: Column | str, patterns: Column | str) -> Column:
    """Check whether `group` matches any of `patterns`, as returned by `allow_list_patterns`."""
    return exists(patterns, lambda pattern: regexp_like(group, pattern))


def extract_literal_prefix(entry: Column) -> Column:
    """Return a literal prefix of every group matching `entry`, with a newline added to the group.

    For a regex, the last literal character is excluded because a quantifier may make it optional.
    """
    prefix = regexp_extract(
        entry, rf"\A([^{_REGEX_METACHARACTERS}]*)[^{_REGEX_METACHARACTERS}]", 1
    )
    return (
        when(~has_patterns(entry), concat(entry, lit("\n")))
        .when(entry.contains("|"), "")
        .otherwise(prefix)
    )
