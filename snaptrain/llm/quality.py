"""Quality filters based on word counts, repetition counts and compression ratio bands.

The compression ratio of prose depends mostly on its length. Text that compresses far better is
repetitive, and text that compresses far worse is noise, such as encoded data. Fixed-size chunks are
checked as well, since a document that is half repetition and half noise has a normal overall ratio.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain, count
from math import log, log2

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from snaptrain.llm.batches import annotate_rows, broadcast_factory, iter_word_chunks
from snaptrain.llm.columns import utf8_of

# Length in bytes, and the minimum and maximum compression ratio of prose in an alphabetic script.
PROSE_LIMITS = (
    (16, 0.50, 2.00),
    (128, 0.40, 1.10),
    (256, 0.37, 0.92),
    (512, 0.34, 0.80),
    (1 << 10, 0.30, 0.74),
    (1 << 12, 0.24, 0.66),
    (1 << 14, 0.20, 0.62),
    (1 << 16, 0.17, 0.59),
    (1 << 20, 0.12, 0.56),
)

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\v\f\r"
# Removing these from UTF-8 text leaves one byte per character.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Binning of the histogram used to fit the limits.
_STEPS_PER_DOUBLING = 2
_DOUBLINGS = 32
_RATIO_DIGITS = 3
# Small-sample correction: a margin estimated from only this many documents is doubled.
_FEW_DOCUMENTS = 15
# Converts median absolute deviation to standard deviation for a normal distribution.
_MAD_SCALE = 1.4826

Limits = Sequence[tuple[float, float, float]]

_FIELDS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, ratio double, min_ratio double, max_ratio double,"
    " repetitive_share double, incompressible_share double"
)


@dataclass(frozen=True)
class CompressionBands:
    """Allowed ratios of compressed to uncompressed size at Zstandard `level`, by ascending length.

    Scripts with more bytes per character compress better, so `by_width` can override the limits for
    each character width.
    """

    limits: Limits = PROSE_LIMITS
    by_width: Mapping[int, Limits] = field(default_factory=dict)
    level: int = 3
    chunk_bytes: int = 1024

    def at(self, length: float, width: int = 1) -> tuple[float, float]:
        """Return the minimum and maximum ratio for `length`, interpolated over log length."""
        limits = self.by_width.get(width, self.limits)
        index = bisect_right(limits, length, key=lambda limit: limit[0])
        if index in (0, len(limits)):
            return limits[max(index - 1, 0)][1:]
        (left_length, *left_bounds), (right_length, *right_bounds) = limits[
            index - 1 : index + 1
        ]
        fraction = log(length / left_length) / log(right_length / left_length)
        return tuple(
            start + fraction * (end - start)
            for start, end in zip(left_bounds, right_bounds)
        )


def fit_compression_bands(
    docs: DataFrame,
    text_col: str = "text",
    *,
    initial_bands: CompressionBands = CompressionBands(),
    deviations: float = 4,
    min_margin: float = 0.08,
) -> CompressionBands:
    """Return `initial_bands` with the lower limits raised to fit the `docs` within those bands.

    For each length and width, a ratio is too low if it is below the median by both `deviations`
    robust standard deviations and the fraction `min_margin`. The margin widens for smaller samples,
    and empty input leaves the bands unchanged. Null and empty texts are ignored, and duplicates
    count each time. Only a bounded-size histogram is collected to the driver.
    """
    get_compressor = broadcast_factory(
        docs.sparkSession, partial(zstandard.ZstdCompressor, initial_bands.level)
    )

    def assign_bin(text: bytes) -> tuple[int, int, float | None]:
        length = max(len(text), 1)
        width = _mean_bytes_per_char(text)
        ratio, (low, high) = len(
            get_compressor().compress(text)
        ) / length, initial_bands.at(length, width)
        step = round(log2(length) * _STEPS_PER_DOUBLING)
        return (
            width,
            step,
            round(ratio, _RATIO_DIGITS) if text and low <= ratio <= high else None,
        )

    binned = annotate_rows(
        docs, "width int, step int, ratio double", assign_bin, utf8_of(text_col)
    )
    histograms = defaultdict(dict)
    for width, step, ratio, n_docs in (
        binned.groupBy("width", "step", "ratio").count().collect()
    ):
        if ratio is not None:
            histograms[width, step][ratio] = n_docs

    def fit_limit(width: int, step: int) -> tuple[float, float, float]:
        length = 2 ** (step / _STEPS_PER_DOUBLING)
        low, high = initial_bands.at(length, width)
        if histogram := histograms.get((width, step)):
            ratios, counts = np.array(list(histogram.items())).T
            weighted_median = partial(
                np.quantile, q=0.5, weights=counts, method="inverted_cdf"
            )
            median = weighted_median(ratios)
            margin = max(
                deviations * _MAD_SCALE * weighted_median(abs(ratios - median)),
                min_margin * median,
            )
            low = max(low, float(median - margin * (1 + _FEW_DOCUMENTS / counts.sum())))
        return length, low, high

    steps = range(_STEPS_PER_DOUBLING * _DOUBLINGS)
    widths = {width for width, _ in histograms}
    fitted_limits = {
        width: [fit_limit(width, step) for step in steps] for width in widths
    }
    return replace(initial_bands, by_width={**initial_bands.by_width, **fitted_limits})


def evaluate_quality(
    docs: DataFrame,
    text_col: str = "text",
    *,
    bands: CompressionBands = CompressionBands(),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_outlying_share: float = 0.3,
) -> DataFrame:
    """Add text counts, compression statistics and a quality verdict to `docs`.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words in trigrams that occur more than once).
    `base_failed` flags too few words or too many repeated ones. `ratio` must be between `min_ratio`
    and `max_ratio`. `repetitive_share` and `incompressible_share` are the fractions of bytes in
    chunks below and above their band, and must sum to at most `max_outlying_share`. `rejection`
    names the first failed rule, and `kept` is true if none failed. All limits are inclusive.

    A null text is treated as empty: its counts are 0, its ratio is 1, and it has too few words. No
    other column is read, and duplicate rows are preserved.
    """
    get_compressor = broadcast_factory(
        docs.sparkSession, partial(zstandard.ZstdCompressor, bands.level)
    )

    def compute_metrics(text: bytes) -> tuple:
        return *_compute_text_counts(text), *_compute_compression_stats(
            text, bands, get_compressor()
        )

    n_words, ratio = col("n_words"), col("ratio")
    is_short = n_words < min_words
    exceeds_repeat_limit = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    outlying_share = col("repetitive_share") + col("incompressible_share")
    rejection = (
        when(is_short, "too_few_words")
        .when(exceeds_repeat_limit, "repeated_words")
        .when(ratio < col("min_ratio"), "repetitive")
        .when(ratio > col("max_ratio"), "incompressible")
        .when(outlying_share > max_outlying_share, "outlying_chunks")
    )
    return annotate_rows(docs, _FIELDS, compute_metrics, utf8_of(text_col)).withColumns(
        {
            "base_failed": is_short | exceeds_repeat_limit,
            "rejection": rejection,
            "kept": rejection.isNull(),
        }
    )


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    word_to_id = defaultdict(count().__next__)
    word_ids = np.fromiter(
        map(word_to_id.__getitem__, chain.from_iterable(iter_word_chunks(text))),
        np.int64,
    )
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(word_ids),
        len(text.translate(None, _WHITE_SPACE + _UTF8_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(word_ids),
    )


def _count_repeated_words(word_ids: np.ndarray) -> int:
    """Count the words covered by a trigram that occurs more than once.

    Equal words must share an id below `len(word_ids)`. Bigrams and trigrams are encoded likewise.
    """
    if len(word_ids) < 3:
        return 0
    bigram_ids, _ = pd.factorize(word_ids[:-2] * len(word_ids) + word_ids[1:-1])
    trigram_ids, _ = pd.factorize(bigram_ids * len(word_ids) + word_ids[2:])
    is_repeated = (np.bincount(trigram_ids) > 1)[trigram_ids]
    return np.count_nonzero(np.convolve(is_repeated, [True] * 3))


def _compute_compression_stats(
    text: bytes, bands: CompressionBands, compressor: zstandard.ZstdCompressor
) -> tuple[float, ...]:
    if not text:
        return 1.0, *bands.at(0), 0.0, 0.0
    chunk_size = min(bands.chunk_bytes, len(text))
    width = _mean_bytes_per_char(text)
    low, high = bands.at(chunk_size, width)
    repetitive_bytes = incompressible_bytes = 0
    for start in range(0, len(text), chunk_size):
        # The last chunk overlaps the previous one to stay full size, but only its new bytes count.
        end = min(start + chunk_size, len(text))
        ratio = len(compressor.compress(text[end - chunk_size : end])) / chunk_size
        repetitive_bytes += (end - start) * (ratio < low)
        incompressible_bytes += (end - start) * (ratio > high)
    overall_ratio = len(compressor.compress(text)) / len(text)
    return (
        overall_ratio,
        *bands.at(len(text), width),
        repetitive_bytes / len(text),
        incompressible_bytes / len(text),
    )


def _mean_bytes_per_char(text: bytes) -> int:
    """Return the rounded mean bytes per character, capped at 4, the maximum for valid UTF-8."""
    return min(
        round(len(text) / max(len(text.translate(None, _UTF8_CONTINUATION_BYTES)), 1)),
        4,
    )
