"""Incremental secret scanning over every version of every file, using only Spark SQL functions.

Texts are content-addressed by SHA-256, so all paths and versions with the same content map to one
blob. A ledger records which rule versions have scanned each blob, along with their findings. Only
(blob, rule version) pairs missing from the ledger are scanned. The ledger stores offsets, never the
secrets themselves.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    rlike,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from snaptrain.llm.columns import add_lookup_columns, text_or_empty, utf8_of
from snaptrain.sources.scratch import materialize, create_scratch_folder
from snaptrain.sources.tables import Table
from snaptrain.sources.workspace import Workspace

LEDGER = Table(
    "secret_ledger",
    "blob binary, rule_versions array<bigint>,"
    " findings array<struct<rule_version: bigint, start: bigint, end: bigint>>",
)
_SECRETS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The pattern must never match the empty string. A match is dropped if its capture `group` has
    fewer than `min_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of all the rule's fields, so that any edit triggers a rescan of every blob."""
        digest = hashlib.sha256(json.dumps(astuple(self)).encode()).digest()
        return int.from_bytes(digest[:8], signed=True)


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Documented formats of other common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    versions: DataFrame,
    workspace: Workspace | None = None,
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add `secrets`, an array of (`kind`, `start`, `end`) structs, to each row of `versions`.

    Each span covers a full match, with offsets in code points and an exclusive end. Spans are
    sorted by start, then by position in `rules`; spans from different rules may overlap. Null text
    is treated as empty. No other column is read, so paths and ids may be null or duplicated, and
    every row is returned.

    New scan results are appended to the ledger in `workspace`. Without a workspace, a temporary
    ledger is used that starts empty and lasts until the application ends.
    """
    if not rules:
        raise ValueError("A scan needs at least one rule.")
    if workspace is None:
        folder = create_scratch_folder(versions.sparkSession)
        workspace = Workspace(versions.sparkSession, folder, folder)
    rules = list(dict.fromkeys(rules))
    content_hash = unhex(sha2(utf8_of(text_col), 256))
    texts = versions.select(
        content_hash.alias("blob"), text_or_empty(text_col).alias("text")
    )
    workspace.append(
        LEDGER,
        _scan(_find_unscanned_blobs(texts, workspace.read(LEDGER), rules), rules),
    )
    return add_lookup_columns(
        versions,
        content_hash,
        _secrets_by_blob(workspace.read(LEDGER), rules),
        lambda match: {
            "secrets": coalesce(match["secrets"], array().cast(_SECRETS_SCHEMA))
        },
    )


def drop_docs_with_secrets(
    docs: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Drop rows that contain secrets, leaving the rest unchanged. Pass `options` to `scan_secrets`."""
    packed = docs.select(struct("*").alias("row"))
    scanned = scan_secrets(packed, text_col=f"row.{text_col}", **options)
    return scanned.filter(size("secrets") == 0).select("row.*")


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<bigint>")


def _find_unscanned_blobs(
    texts: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per blob that still needs scanning, with its pending `rule_versions`.

    Pending blobs are identified from their content hashes alone. When there are few, as in a
    typical daily increment, Spark selects their texts without shuffling the others. Each task
    deduplicates before the shuffle, so a heavily duplicated text does not become a hot key.
    """
    blobs = texts.dropDuplicates(["blob"])
    if not ledger.inputFiles():
        return blobs.withColumn("rule_versions", _rule_versions(rules))
    scanned = ledger.groupBy("blob").agg(
        flatten(collect_set("rule_versions")).alias("seen")
    )
    missing_versions = array_except(_rule_versions(rules), coalesce("seen", array()))
    pending = materialize(
        blobs.select("blob")
        .join(scanned, "blob", "left")
        .select("blob", missing_versions.alias("rule_versions"))
        .filter(size("rule_versions") > 0)
    )
    return blobs.join(pending, "blob", "semi").join(pending, "blob")


def _extract_matches(rule: Rule) -> Column:
    """For a pending `rule`, return each match's length and its end relative to the previous end."""
    pattern = lit(rule.pattern)
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("value"),
    )

    def to_match_struct(segment: Column) -> Column:
        return struct(
            lit(rule.version).cast("bigint").alias("rule_version"),
            (length(segment["gap"]) + length(segment["whole"])).alias("advance"),
            length(segment["whole"]).alias("length"),
            (length(segment["value"]) >= rule.min_length).alias("is_secret"),
        )

    rule_applies = array_contains("rule_versions", rule.version) & rlike(
        "text", pattern
    )
    return when(rule_applies, transform(segments, to_match_struct)).otherwise(array())


def _scan(pending_blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan the pending blobs and return one ledger entry for each.

    Spark's functions do not return the offsets of all matches, so offsets are computed as running
    sums of lengths. The window and the aggregation reuse the partitioning by blob, and each of
    their groups holds only the matches of one text.
    """
    cumulative_window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = posexplode_outer(concat(*map(_extract_matches, rules))).alias(
        "position", "match"
    )
    finding = struct("rule_version", (col("end") - col("length")).alias("start"), "end")
    return (
        pending_blobs.select("blob", "rule_versions", matches)
        .select("blob", "rule_versions", "position", "match.*")
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .groupBy("blob", "rule_versions")
        .agg(collect_list(when(col("is_secret"), finding)).alias("findings"))
    )


def _secrets_by_blob(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Aggregate the findings of the current `rules` by blob, omitting blobs with no findings."""
    kinds = lit([rule.kind for rule in rules])
    sorted_spans = sort_array(collect_set(struct("start", "rule", "end")))

    def to_secret_struct(span: Column) -> Column:
        return struct(element_at(kinds, span["rule"]), span["start"], span["end"])

    return (
        ledger.select(col("blob").alias("key"), inline("findings"))
        .withColumn(
            "rule",
            array_position(_rule_versions(rules), col("rule_version")).cast("int"),
        )
        .filter("rule > 0")
        .groupBy("key")
        .agg(
            transform(sorted_spans, to_secret_struct)
            .cast(_SECRETS_SCHEMA)
            .alias("secrets")
        )
    )
