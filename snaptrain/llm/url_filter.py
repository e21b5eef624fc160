"""URL allowlist and blocklist filtering with a trie of reversed host labels and path segments."""

import posixpath
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    struct,
    translate,
    when,
)

from snaptrain.llm.batches import annotate_rows, collect_in_blocks, broadcast_factory
from snaptrain.llm.columns import text_or_empty, unique_column_name
from snaptrain.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_PORT = re.compile(r":[0-9]*\Z")
_MATCH_SCHEMA = "struct<length: int, blocks: boolean, rule: string>"


class Match(NamedTuple):
    """A matching rule, ordered by precedence: longer rules compare greater, then block rules."""

    length: int
    blocks: bool
    rule: str


class RuleTrie:
    """A trie of rules keyed by reversed host labels, followed by complete path segments.

    Nodes are integers and all edges share one dictionary, which uses far less memory than one per
    node. The text after a path's last slash is stored at its node and matched as a prefix.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._children: dict[tuple[int, str], int] = {}
        self._endings: dict[tuple[int, str], Match] = {}
        self._ending_lengths: dict[int, tuple[int, ...]] = defaultdict(tuple)
        for host, path, verdict in rules:
            *segments, ending = path.split("/")
            node = 0
            for edge in [
                *reversed(host.split(".")),
                *(f"{segment}/" for segment in segments),
            ]:
                node = self._children.setdefault((node, edge), len(self._children) + 1)
            match = Match(len(host + path), verdict == BLOCK, host + path)
            self._endings[node, ending] = max(
                match, self._endings.get((node, ending), match)
            )
            if len(ending) not in self._ending_lengths[node]:
                self._ending_lengths[node] += (len(ending),)

    def longest_match(self, host: str, path: str) -> Match | None:
        """Return the highest-precedence rule for `host` or a parent domain that prefixes `path`."""
        best, node, segments = None, 0, path.split("/")
        for label in reversed(host.split(".")):
            if (node := self._children.get((node, label))) is None:
                break
            for match in self._along_path(node, segments):
                best = max(match, best or match)
        return best

    def _along_path(self, node: int, segments: list[str]) -> Iterator[Match]:
        for segment in segments:
            for length in self._ending_lengths.get(node, ()):
                if match := self._endings.get((node, segment[:length])):
                    yield match
            if (node := self._children.get((node, f"{segment}/"))) is None:
                return


def canonicalise_url(host: str, path: str) -> tuple[str, str]:
    """Strip the host's userinfo, port and trailing dot, and percent-decode and normalise the path."""
    path = unquote(path)
    normalised = posixpath.normpath(f"/{path.lstrip('/')}")
    is_folder = path.endswith(("/", "/.", "/..")) and normalised != "/"
    return (
        _PORT.sub("", host.rpartition("@")[2]).rstrip("."),
        normalised + "/" * is_folder,
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    *,
    default: str = ALLOW,
    trie_bytes: int = 1 << 23,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `canonical_rule` and `verdict` to `pages`.

    `rules` has columns `host`, `path` and `verdict`. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest match takes precedence, and block rules win
    ties. If no `rule` matches the raw URL, a `canonical_rule` may match its `canonicalise_url`
    form, so that a port or percent-encoding cannot bypass the filter. If neither matches, the
    verdict is `default`.

    ASCII letters in hosts are lowercased. A URL that is null or lacks `://` has an empty host and
    path. A rule with a null path covers its whole host; rules without a host or a valid verdict are
    ignored. No other column is read, and duplicate rows are preserved.

    Each trie holds `trie_bytes` of rules and uses about 30 times that much memory per Python
    worker. Larger rule sets are applied in batches, one pass per batch, with the same result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"The default verdict is {ALLOW!r} or {BLOCK!r}, not {default!r}."
        )
    host, path = (
        regexp_extract(text_or_empty(url_col), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    raw_col, canonical_col, best_col = (
        unique_column_name(pages, stem) for stem in ("_exact", "_loose", "_best")
    )
    pages = pages.withColumns({"host": _ascii_lower(host), "path": path})
    valid_rules = rules.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _ascii_lower(col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    for batch in collect_in_blocks(
        valid_rules, octet_length("host") + octet_length("path"), trie_bytes
    ):
        get_trie = broadcast_factory(
            pages.sparkSession, partial(RuleTrie, list(map(tuple, batch)))
        )
        matches = [col(raw_col), col(canonical_col)]
        if best_col in pages.columns:
            pages = materialize(pages)
            matches = [
                greatest(name, col(best_col)[name]).alias(name)
                for name in (raw_col, canonical_col)
            ]
        fields = f"{raw_col} {_MATCH_SCHEMA}, {canonical_col} {_MATCH_SCHEMA}"
        inputs = (make_valid_utf8(name) for name in ("path", "host"))
        pages = annotate_rows(pages, fields, partial(_match_rules, get_trie), *inputs)
        pages = pages.withColumn(best_col, struct(*matches)).drop(
            raw_col, canonical_col
        )
    raw_match = col(best_col)[raw_col]
    canonical_match = col(best_col)[canonical_col]
    is_blocked = coalesce(
        raw_match["blocks"], canonical_match["blocks"], lit(default == BLOCK)
    )
    output_columns = {
        "rule": raw_match["rule"],
        "canonical_rule": when(isnull(raw_match), canonical_match["rule"]),
        "verdict": when(is_blocked, BLOCK).otherwise(ALLOW),
    }
    return pages.withColumns(output_columns).drop(best_col)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_rules(
    trie: Callable[[], RuleTrie], path: str, host: str
) -> tuple[Match | None, ...]:
    if match := trie().longest_match(host, path):
        return match, None
    return None, trie().longest_match(*canonicalise_url(host, path))
