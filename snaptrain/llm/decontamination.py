"""Detect passages from benchmark questions and answers in a corpus using Aho-Corasick matching.

Texts are tokenised into words: sequences of digits, ASCII letters and non-ASCII characters, with
A-Z lower-cased. Differences in ASCII punctuation and whitespace therefore never prevent a match.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, repeat
from math import ceil, isqrt

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct

from snaptrain.llm.batches import (
    annotate_rows,
    collect_in_blocks,
    broadcast_factory,
    iter_word_chunks,
)
from snaptrain.llm.columns import utf8_of
from snaptrain.sources.scratch import materialize

_NORMALISATION_TABLE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()
)
_UNKNOWN_WORD = "  "
_FIRST_LETTER = ord("!")
_CACHED_PIECES = 4096

_FIELDS = (
    "n_words bigint, n_hit bigint, item_ids array<string>,"
    " spans array<struct<start: bigint, end: bigint, start_word: bigint, end_word: bigint>>"
)


class WindowAutomaton:
    """Matches all benchmark windows (n-grams of `window_words` words) in one pass over a text.

    Each vocabulary word is encoded as two characters from disjoint alphabets, so matches always
    align with word boundaries. Short items are indexed whole. Longer items are indexed as
    half-window segments, so every window contains at least one full segment. This needs two states
    per word, whereas indexing the overlapping windows would need dozens. Each segment match is
    then verified against the windows that contain the segment.
    """

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window_words: int):
        vocabulary = dict.fromkeys(
            word for _, text in items for word in _tokenize(text)
        )
        radix = isqrt(len(vocabulary)) + 1
        self._spellings = {
            word: chr(_FIRST_LETTER + word_id // radix)
            + chr(_FIRST_LETTER + radix + word_id % radix)
            for word_id, word in enumerate(vocabulary)
        }
        self._width = 2 * window_words
        self._windows_around = lru_cache(_CACHED_PIECES)(self._list_windows)
        self._places = defaultdict(list)
        for item_id, text in items:
            encoded = self._spell(text)
            length = (
                len(encoded)
                if len(encoded) <= self._width
                else 2 * ceil(window_words / 2)
            )
            for start in range(0, len(encoded) - length + 1, length) if encoded else ():
                self._places[encoded[start : start + length]].append(
                    (item_id, encoded, start)
                )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for segment in self._places:
            self._automaton.add_word(segment)
        self._automaton.make_automaton()

    def search(self, document: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Return the word count, the word ranges of matching windows, and the matched item ids."""
        text = self._spell(document)
        ranges = []
        matches = {}
        for end_index, length in self._automaton.iter(text) if self._places else ():
            start = end_index + 1 - length
            for (offset, width), ids_by_window in self._windows_around(
                text[start : start + length]
            ).items():
                window_start = start - offset
                if (
                    window_start >= 0
                    and (window := text[window_start : window_start + width])
                    in ids_by_window
                ):
                    ranges.append((window_start // 2, (window_start + width) // 2))
                    matches[window, offset, length] = ids_by_window[window]
        return len(text) // 2, ranges, set().union(*matches.values()) - {None}

    def _spell(self, text: bytes) -> str:
        return "".join(map(self._spellings.get, _tokenize(text), repeat(_UNKNOWN_WORD)))

    def _list_windows(self, segment: str) -> dict[tuple[int, int], dict[str, list]]:
        """Return the windows containing `segment`, with their item ids.

        Results are keyed by (segment offset in the window, window width), in encoded characters.
        """
        windows = defaultdict(dict)
        for item_id, encoded, start in self._places[segment]:
            width = min(self._width, len(encoded))
            min_start = max(start + len(segment) - width, 0)
            max_start = min(start, len(encoded) - width)
            for window_start in range(min_start, max_start + 1, 2):
                ids_by_window = windows[start - window_start, width]
                ids_by_window.setdefault(
                    encoded[window_start : window_start + width], []
                ).append(item_id)
        return windows


def _tokenize(text: bytes) -> Iterator[bytes]:
    return chain.from_iterable(iter_word_chunks(text.translate(_NORMALISATION_TABLE)))


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _word_offsets(normalised: bytes) -> np.ndarray:
    """Return each word's start and end offsets in code points, which normalisation preserves."""
    byte_values = np.frombuffer(normalised, np.uint8)
    in_word = byte_values[byte_values & 0xC0 != 0x80] != ord(" ")
    return np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2)


def _scan(
    automaton: Callable[[], WindowAutomaton],
    text: bytes,
    earlier_items: Sequence[str] = (),
    earlier_spans: Sequence[dict] = (),
) -> tuple:
    n_words, ranges, item_ids = automaton().search(text)
    ranges = _merge_ranges(
        ranges + [(span["start_word"], span["end_word"]) for span in earlier_spans]
    )
    if not ranges:
        return n_words, 0, [], []
    offsets = _word_offsets(
        text.decode(errors="replace").encode().translate(_NORMALISATION_TABLE)
    )
    spans = [
        (offsets[start, 0], offsets[end - 1, 1], start, end) for start, end in ranges
    ]
    n_hit = sum(end - start for start, end in ranges)
    return n_words, n_hit, sorted(item_ids.union(earlier_items)), spans


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    *,
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    window_words: int = 13,
    min_percent: float = 5,
    automaton_bytes: int = 1 << 23,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids`, `spans` and `contaminated` to `docs`.

    A window is `window_words` consecutive words from one of an item's `item_text_cols` (such as
    its question or answer), or the entire text if it is shorter. `n_hit` counts the words covered
    by any matching window. `spans` are the maximal ranges of matched words, given as code point
    offsets in the original text and as word indices, both end-exclusive. `item_ids` are sorted as
    strings. A document is contaminated if it has at least one match and at least `min_percent`
    percent of its words are matched.

    Null texts have no words, and an empty benchmark matches nothing. Items with a null id still
    match but are omitted from `item_ids`; duplicate ids are listed once. Duplicate documents are
    preserved.

    Each automaton indexes `automaton_bytes` of items and uses about 25 times that much memory per
    Python worker. Larger benchmarks are searched in blocks, one pass each, with identical results.
    """
    items = benchmark.select(
        col(item_id_col).cast("string").alias("item_id"),
        explode(array(*map(utf8_of, item_text_cols))).alias("text"),
    )
    item_size = F.length("text") + F.length(utf8_of("item_id")) + 1
    prev_cols = []
    for block in collect_in_blocks(items, item_size, automaton_bytes):
        entries = [(item_id, bytes(text)) for item_id, text in block]
        automaton = broadcast_factory(
            docs.sparkSession, partial(WindowAutomaton, entries, window_words)
        )
        docs = materialize(docs) if prev_cols else docs
        docs = annotate_rows(
            docs, _FIELDS, partial(_scan, automaton), utf8_of(text_col), *prev_cols
        )
        prev_cols = [col("item_ids"), col("spans")]
    n_hit = col("n_hit")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    return docs.withColumn("contaminated", is_contaminated)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **kwargs
) -> DataFrame:
    """Return the uncontaminated rows unchanged. `kwargs` are passed to `find_benchmark_passages`."""
    packed_df = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    annotated_df = find_benchmark_passages(packed_df, benchmark, **kwargs)
    return annotated_df.filter(~col("contaminated")).select("row.*")
