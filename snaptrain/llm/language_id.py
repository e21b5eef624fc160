"""Language identification with hyperdimensional profiles.

Each letter is assigned a random vector of +1 and -1. An n-gram is encoded by binding its letter
vectors: rotating each by its position and multiplying them element-wise. A text's profile bundles
(sums) its n-gram vectors, and a language's prototype bundles the profiles of its texts. See Joshi,
Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016).
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, posexplode, struct

from snaptrain.llm.batches import annotate_slices, broadcast_factory, iter_slices
from snaptrain.llm.columns import text_or_empty, utf8_of

UNDETERMINED = "und"

_SEPARATOR = ord(" ")
_LETTERS_PER_CHUNK = 1 << 19
_NGRAMS_PER_CHUNK = 512
_TEXTS_PER_BATCH = 128
_HASH_MULTIPLIER = np.uint64(2**21 + 17)


class Encoder:
    """Encodes texts as profiles, ignoring case and collapsing non-letter runs to one separator."""

    def __init__(self, dimensions: int, gram_size: int, seed: int):
        self.dimensions = dimensions
        self.gram_size = gram_size
        self.seed = seed
        self._folded = np.full(sys.maxunicode + 1, _SEPARATOR, np.uint32)
        letters = list(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
        self._folded[list(map(ord, letters))] = [
            ord(letter.lower()[0]) for letter in letters
        ]
        self._vectors: dict[int, np.ndarray] = {}

    def letter_bits(self, code_point: int) -> np.ndarray:
        """Return the vector for a code point as packed bits, where a set bit represents -1."""
        if code_point not in self._vectors:
            rng = np.random.default_rng([self.seed, code_point])
            self._vectors[code_point] = np.frombuffer(
                rng.bytes(self.dimensions // 8), np.uint8
            )
        return self._vectors[code_point]

    def bundle(self, texts: list[bytes], group_ids: np.ndarray) -> np.ndarray:
        """Sum the n-gram vectors of `texts` by group. The last column holds the n-gram count."""
        letters, text_ids = self._letters(texts)
        n_groups = int(group_ids.max()) + 1
        overlap = self.gram_size - 1
        profiles = np.zeros((n_groups, self.dimensions + 1))
        for start in range(0, len(letters) - overlap, _LETTERS_PER_CHUNK):
            chunk = slice(start, start + _LETTERS_PER_CHUNK + overlap)
            ngrams, ngram_ids = self._distinct_grams(letters[chunk])
            start_text_ids = text_ids[chunk][: len(ngram_ids)]
            end_text_ids = text_ids[chunk][overlap:]
            flat_indices = (ngram_ids * n_groups + group_ids[start_text_ids])[
                start_text_ids == end_text_ids
            ]
            profiles += self._add_up(
                ngrams, *np.unique(flat_indices, return_counts=True), n_groups
            )
        return profiles

    def _letters(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated, normalised code points of `texts` and the text index of each."""
        padded = [f" {text.decode(errors='replace')} " for text in texts]
        lengths = np.array([len(text) for text in padded])
        letters = self._folded[
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        ]
        keep_mask = letters != _SEPARATOR
        keep_mask[1:] |= keep_mask[:-1]
        offsets = np.cumsum(lengths) - lengths
        keep_mask[offsets] = True
        letters = letters[keep_mask]
        normalised_lengths = list(
            map(np.count_nonzero, np.split(keep_mask, offsets[1:]))
        )
        return letters, np.repeat(
            np.arange(len(texts), dtype=np.int32), normalised_lengths
        )

    def _distinct_grams(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams and the index of the n-gram starting at each position."""
        windows = np.lib.stride_tricks.sliding_window_view(letters, self.gram_size)
        hashes = np.zeros(len(windows), np.uint64)
        for column in windows.T:
            hashes *= _HASH_MULTIPLIER
            hashes += column
        encoded = pa.array(hashes).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        positions = np.empty(len(encoded.dictionary), np.int64)
        positions[ngram_ids] = np.arange(len(ngram_ids))
        return windows[positions], ngram_ids

    def _add_up(
        self,
        ngrams: np.ndarray,
        flat_indices: np.ndarray,
        counts: np.ndarray,
        n_groups: int,
    ) -> np.ndarray:
        """Multiply the sparse n-gram count matrix by the n-gram vectors, one chunk at a time."""
        negative_counts = np.zeros((n_groups, self.dimensions), np.float32)
        for start in range(0, len(ngrams), _NGRAMS_PER_CHUNK):
            bits = self._bind(ngrams[start : start + _NGRAMS_PER_CHUNK])
            dense_counts = np.zeros(len(bits) * n_groups, np.float32)
            low, high = np.searchsorted(
                flat_indices, [start * n_groups, start * n_groups + len(dense_counts)]
            )
            dense_counts[flat_indices[low:high] - start * n_groups] = counts[low:high]
            negative_counts += dense_counts.reshape(-1, n_groups).T @ bits.astype(
                np.float32
            )
        ngram_counts = np.bincount(flat_indices % n_groups, counts, n_groups)[:, None]
        return np.hstack([ngram_counts - 2 * negative_counts, ngram_counts])

    def _bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's vector as bits. In this representation, multiplication is XOR."""
        alphabet, inverse_indices = np.unique(ngrams, return_inverse=True)
        vectors = np.stack(
            [self.letter_bits(code_point) for code_point in alphabet.tolist()]
        )
        packed_bits = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for position, letter_ids in enumerate(inverse_indices.reshape(ngrams.shape).T):
            packed_bits ^= np.roll(vectors, position, axis=1)[letter_ids]
        return np.unpackbits(packed_bits, axis=1)


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted model: `languages` sorted by code point, each with a unit-length prototype.

    `coincidence` is each language's index of coincidence: the probability that two of its n-grams
    drawn at random are identical.
    """

    languages: list[str]
    prototypes: np.ndarray
    coincidence: np.ndarray
    gram_size: int
    seed: int

    def classify(
        self, profiles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest language, cosine score, and expected score for its length."""
        similarities = _l2_normalise_rows(profiles[:, :-1]) @ self.prototypes.T
        ngram_counts = profiles[:, -1]
        nearest = similarities.argmax(axis=1)
        predictions = np.where(
            ngram_counts > 0, np.array(self.languages, object)[nearest], UNDETERMINED
        )
        signal = ngram_counts * self.coincidence[nearest]
        return (
            predictions,
            similarities.max(axis=1).clip(0, 1).round(12),
            np.sqrt(signal / (signal + 1)),
        )


def fit_language_profiles(
    labelled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    *,
    dimensions: int = 2048,
    gram_size: int = 3,
    seed: int = 0,
    max_languages: int = 1000,
) -> LanguageProfiles:
    """Fit one prototype per language by summing the profiles of its texts in `labelled_df`.

    Rows with a null label or no letters are ignored, and rows are not deduplicated. Each partition
    is pre-aggregated, so a dominant language does not become a hot key. The model is broadcast, so
    more than `max_languages` distinct labels raise a `ValueError`.
    """
    if dimensions % 8 or not 2 <= gram_size <= dimensions // 8:
        raise ValueError(
            "dimensions must divide by 8, and gram_size be from 2 to an eighth of it."
        )
    get_encoder = broadcast_factory(
        labelled_df.sparkSession, partial(Encoder, dimensions, gram_size, seed)
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for chunk in iter_slices(batch["text"], _LETTERS_PER_CHUNK):
                labels = batch["lang"][chunk].dictionary_encode()
                texts = batch["text"][chunk].to_pylist()
                group_ids = labels.indices.to_numpy()
                for label, profile in zip(
                    labels.dictionary, get_encoder().bundle(texts, group_ids)
                ):
                    sums[label.as_py()] += profile.astype(np.int64)
        for label, profile in sums.items():
            if profile.any():
                yield pa.record_batch({"lang": [label], "profile": [profile]})

    totals = (
        labelled_df.select(col(lang_col).cast("string"), utf8_of(text_col))
        .toDF("lang", "text")
        .filter(isnotnull("lang"))
        .mapInArrow(aggregate_partition, "lang string, profile array<bigint>")
        .select("lang", posexplode("profile").alias("position", "value"))
        .groupBy("lang", "position")
        .agg(F.sum("value").alias("value"))
        .limit(max_languages * (dimensions + 1) + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("position", "ascending")])
    )
    if totals.num_rows > max_languages * (dimensions + 1):
        raise ValueError(f"Column {lang_col} has more than {max_languages} languages.")
    profiles = totals["value"].to_numpy().reshape(-1, dimensions + 1).astype(float)
    sums = profiles[:, :-1]
    ngram_counts = profiles[:, -1:]
    languages = totals["lang"].unique().to_pylist()
    coincidence = np.mean((sums / ngram_counts) ** 2, 1)
    return LanguageProfiles(
        languages, _l2_normalise_rows(sums), coincidence, gram_size, seed
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the nearest language for the whole text, and `score`, its cosine similarity.

    Also adds `usual_score`, the expected similarity for a text of that length in that language.
    Negative similarities are clipped to 0, and ties resolve to the first language. Null texts and
    texts with no n-gram containing a letter get `und` with both scores 0, as do all texts if the
    model has no languages. Predictions depend only on a row's text, so duplicate rows get the same
    result.
    """
    encoder_args = profiles.prototypes.shape[1], profiles.gram_size, profiles.seed
    get_model = broadcast_factory(
        docs.sparkSession, lambda: (Encoder(*encoder_args), profiles)
    )

    def classify(texts: pa.Array) -> list:
        encoder, classifier = get_model()
        if not classifier.languages:
            return [[UNDETERMINED] * len(texts), *np.zeros((2, len(texts)))]
        batches = (
            texts[chunk].to_pylist()
            for chunk in iter_slices(texts, _LETTERS_PER_CHUNK, _TEXTS_PER_BATCH)
        )
        text_profiles = (
            encoder.bundle(batch, np.arange(len(batch), dtype=np.int32))
            for batch in batches
        )
        return list(map(np.concatenate, zip(*map(classifier.classify, text_profiles))))

    schema = "lang_pred string, score double, usual_score double"
    return annotate_slices(docs, schema, classify, utf8_of(text_col))


def drop_unidentified(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_col: str = "text",
    min_score_ratio: float = 0.5,
) -> DataFrame:
    """Keep rows whose `score` exceeds `min_score_ratio * usual_score`, without adding columns.

    This drops texts that have no letters, are in an unknown language, or consist of noise or a few
    repeated words. If the model has no languages to compare against, only texts with no letters
    are dropped.
    """
    if not profiles.languages:
        return docs.filter(text_or_empty(text_col).rlike(r"\p{L}"))
    nested_df = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    scored_df = identify_languages(nested_df, profiles)
    return scored_df.filter(col("score") > min_score_ratio * col("usual_score")).select(
        "row.*"
    )


def _l2_normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued `vectors` to unit length, leaving zero vectors unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
