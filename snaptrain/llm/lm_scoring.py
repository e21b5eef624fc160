"""Score texts with a neural language model trained on the whole corpus.

A text is tokenized into its words, with A-Z lower-cased, followed by one end token. The most
frequent words each get a symbol in a log-bilinear model. All others share one rare-word symbol,
whose probability is split in proportion to their add-one smoothed corpus counts. Every corpus word
thus has its own probability, and all unseen words are treated as a single word with count 0.
"""

import copy
from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from snaptrain.llm.batches import annotate_slices, broadcast_factory, iter_slices
from snaptrain.llm.columns import add_lookup_columns, unique_column_name, utf8_of
from snaptrain.llm.log_bilinear import LogBilinear
from snaptrain.operators.keyed import get_shuffle_partitions
from snaptrain.sources.scratch import materialize

# Words are never empty, so an empty end token cannot collide with one.
_END_TOKEN = b""
_MAX_COMMON_BYTES = 64
_TOKENS_PER_CHUNK = 1 << 17
_COUNT_SLICE_BYTES = 1 << 22
_PARTIAL_SCORE_SCHEMA = (
    "struct<n_tokens: bigint, n_known: bigint, counted: double, score: double,"
    " uncommon: array<binary>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """The common `tokens` and their `counts`: the end token, then words by descending count.

    The first `rare_symbol` tokens have their own model symbols. `n_tokens` and `n_distinct` cover
    the whole corpus.
    """

    tokens: pa.Array
    counts: np.ndarray
    rare_symbol: int
    n_tokens: int
    n_distinct: int

    @property
    def mass(self) -> int:
        """The total add-one smoothed count over all tokens and the unseen word."""
        return self.n_tokens + self.n_distinct + 1

    @property
    def symbol_masses(self) -> np.ndarray:
        """The smoothed count of each symbol, with the rare-word symbol last."""
        smoothed_counts = self.counts[: self.rare_symbol] + 1
        return np.append(smoothed_counts, max(self.mass - smoothed_counts.sum(), 1))

    def places(self, tokens: pa.Array, top_k: int) -> np.ndarray:
        """Return each token's index in the first `top_k` common tokens, or `top_k` if absent."""
        return pc.index_in(tokens, self.tokens[:top_k]).fill_null(top_k).to_numpy()


@dataclass(frozen=True)
class LanguageModel:
    """A DataFrame of `count` per `token`, plus the bounded-size parts broadcast to tasks."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: LogBilinear


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    *,
    symbols: int = 1 << 14,
    context: int = 2,
    dimensions: int = 16,
    merges: int = 3,
    common_words: int = 1 << 17,
    seed: int = 0,
) -> LanguageModel:
    """Count and train on every token in `docs`, scanning the input `merges` + 1 times.

    The texts are hashed into `merges` folds. For each fold in turn, every task trains a local copy
    of the network, and the copies are averaged. The network therefore depends on the partitioning
    of `docs`; the counts do not. Up to `common_words` words are broadcast with their counts, purely
    as an optimisation that removes the hot keys and most of the rows from the scoring join.

    A null text is treated as empty and still has an end token. Duplicate rows count each time. With
    no input rows, the model gives the end token and an unseen word equal probability.
    """
    texts = docs.select(utf8_of(text_col).alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token binary, count bigint")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    vocabulary = _build_vocabulary(counts, symbols, max(common_words, symbols))
    masses = vocabulary.symbol_masses
    network = LogBilinear(masses / masses.sum(), context, dimensions, seed)
    for fold in range(merges):
        fold_texts = texts.filter(pmod(xxhash64("text"), lit(merges)) == fold)
        network.state += _compute_mean_update(
            fold_texts, vocabulary, network, [seed, fold]
        )
    return LanguageModel(counts, vocabulary, network)


def score_texts(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add language model scores to `docs` and drop the text column.

    `n_tokens` is the text's token count and `n_known` the number seen in training. `score` is the
    log10 probability of the whole text, and `perplexity` is derived from it. `base_score` is the
    score under an add-one smoothed unigram baseline. A null text is treated as empty. No other
    column is read, so ids may be null or duplicated, and every row is returned.
    """
    model_parts = model.vocabulary, model.network
    get_model = broadcast_factory(docs.sparkSession, lambda: model_parts)
    temp_col = unique_column_name(docs, "_scored")
    partial = col(temp_col)
    scored = annotate_slices(
        docs,
        f"{temp_col} {_PARTIAL_SCORE_SCHEMA}",
        lambda texts: [_compute_partial_scores(texts, *get_model())],
        utf8_of(text_col),
    )
    keyed_partial = partial.withField("key", monotonically_increasing_id())
    scored = materialize(scored.drop(text_col).withColumn(temp_col, keyed_partial))
    uncommon_stats = (
        scored.select(
            partial["key"].alias("key"), explode(partial["uncommon"]).alias("token")
        )
        .join(model.counts, "token")
        .groupBy("key")
        .agg(
            F.count("*").alias("n_known"),
            F.sum(F.log10(col("count") + 1)).alias("counted"),
        )
    )

    def build_score_columns(stats: Column) -> dict[str, Column]:
        log_count_sum = coalesce(stats["counted"], lit(0.0))
        return {
            "n_tokens": partial["n_tokens"],
            "n_known": partial["n_known"] + coalesce(stats["n_known"], lit(0)),
            "base_score": partial["counted"]
            + log_count_sum
            - partial["n_tokens"] * log10(model.vocabulary.mass),
            "score": partial["score"] + log_count_sum,
            "perplexity": F.pow(
                10.0, -(partial["score"] + log_count_sum) / partial["n_tokens"]
            ),
        }

    return add_lookup_columns(
        scored, partial["key"], uncommon_stats, build_score_columns
    ).drop(temp_col)


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens of all `texts` as a flat array, and the start offset of each text."""
    lowered = pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    # A trailing space makes the split emit a final empty string, which is the end token.
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(lowered, "", " ")
    )
    token_lists = pc.ascii_split_whitespace(terminated)
    return token_lists.values.view(pa.binary()), token_lists.offsets.to_numpy()[:-1]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], max_bytes=_COUNT_SLICE_BYTES):
            tokens, _ = tokenize(batch["text"][row_slice])
            yield pa.record_batch(tokens.value_counts().flatten(), ["token", "count"])


def _build_vocabulary(counts: DataFrame, symbols: int, common_words: int) -> Vocabulary:
    """Collect up to `common_words` frequent short words, using a histogram to avoid a full sort."""
    count = col("count")
    is_end = col("token") == _END_TOKEN
    totals = counts.agg(F.sum(count), F.count("*"), F.max(when(is_end, count))).first()
    n_tokens, n_distinct, n_end_tokens = (total or 0 for total in totals)
    words = counts.filter(~is_end & (length("token") <= _MAX_COMMON_BYTES))
    histogram = words.groupBy("count").agg(F.count("*").alias("n_words"))
    top_bins = histogram.orderBy(count.desc()).limit(common_words).toArrow()
    eligible_counts = top_bins["count"].to_numpy()[
        np.cumsum(top_bins["n_words"]) <= common_words
    ]
    common = words.filter(
        count >= int(eligible_counts.min(initial=n_tokens + 1))
    ).toArrow()
    common = common.sort_by([("count", "descending"), ("token", "ascending")])
    return Vocabulary(
        pa.concat_arrays(
            [pa.array([_END_TOKEN]), *common["token"].cast(pa.binary()).chunks]
        ),
        np.append(n_end_tokens, common["count"].to_numpy()),
        min(symbols, common.num_rows + 1),
        n_tokens,
        n_distinct,
    )


def _iter_symbol_chunks(
    network: LogBilinear, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Split `symbols` and their histories into chunks so a text of any length fits in memory."""
    n_chunks = -(-len(symbols) // _TOKENS_PER_CHUNK)
    return zip(
        *(
            np.array_split(array, n_chunks)
            for array in (symbols, network.histories(symbols))
        )
    )


def _compute_mean_update(
    texts: DataFrame, vocabulary: Vocabulary, network: LogBilinear, seed: list[int]
) -> np.ndarray:
    """Train a copy of `network` per partition and return the token-weighted mean state update.

    Each update is split into shards and each shard is aggregated by its own task, so the driver
    collects only one state's worth of data regardless of the number of tasks.
    """
    get_model = broadcast_factory(texts.sparkSession, lambda: (vocabulary, network))
    n_shards = get_shuffle_partitions(texts)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, base_network = get_model()
        local_network = copy.deepcopy(base_network)
        n_tokens = 0
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                tokens, _ = tokenize(batch["text"][row_slice])
                n_tokens += len(tokens)
                for chunk in _iter_symbol_chunks(
                    local_network, vocab.places(tokens, vocab.rare_symbol)
                ):
                    local_network.train(*chunk, rng)
        if n_tokens:
            shards = [
                shard.tobytes()
                for shard in np.array_split(
                    local_network.state - base_network.state, n_shards
                )
            ]
            yield _build_shard_batch(range(n_shards), [n_tokens] * n_shards, shards)

    schema = "stripe int, n_tokens bigint, change binary"
    shard_means = (
        texts.mapInArrow(train_partition, schema)
        .repartitionById(n_shards, "stripe")
        .mapInArrow(_average_shard_updates, schema)
        .collect()
    )
    update = np.frombuffer(
        b"".join(row.change for row in sorted(shard_means)), np.float32
    )
    return update if shard_means else np.zeros_like(network.state)


def _build_shard_batch(
    shard_ids, n_tokens: list[int], updates: list[bytes]
) -> pa.RecordBatch:
    id_array = pa.array(shard_ids, pa.int32())
    return pa.record_batch(
        {"stripe": id_array, "n_tokens": n_tokens, "change": updates}
    )


def _average_shard_updates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard_id, n_tokens, weighted_sum = None, 0, 0.0
    for batch in batches:
        for row in batch.to_pylist():
            shard_id = row["stripe"]
            n_tokens = n_tokens + row["n_tokens"]
            weighted_sum += (
                np.frombuffer(row["change"], np.float32).astype(float) * row["n_tokens"]
            )
    if n_tokens:
        yield _build_shard_batch(
            [shard_id],
            [n_tokens],
            [(weighted_sum / n_tokens).astype(np.float32).tobytes()],
        )


def _compute_partial_scores(
    texts: pa.Array, vocabulary: Vocabulary, network: LogBilinear
) -> pa.StructArray:
    """Score each text treating uncommon words as unseen, and list those words for the join."""
    tokens, starts = tokenize(texts)
    token_ids = vocabulary.places(tokens, len(vocabulary.tokens))
    counts = np.append(vocabulary.counts, 0)[token_ids]
    log_counts = np.log10(counts + 1)
    symbols = np.minimum(token_ids, vocabulary.rare_symbol)
    scores = np.concatenate(
        [
            network.log10_probabilities(*chunk)
            for chunk in _iter_symbol_chunks(network, symbols)
        ]
    )
    scores += (symbols == vocabulary.rare_symbol) * (
        log_counts - log10(vocabulary.symbol_masses[-1])
    )
    uncommon_indices = np.flatnonzero(token_ids == len(vocabulary.tokens))
    offsets = np.append(starts, len(tokens))
    uncommon_tokens = pa.ListArray.from_arrays(
        np.searchsorted(uncommon_indices, offsets), tokens.take(uncommon_indices)
    )
    partial_scores = {
        "n_tokens": np.diff(offsets),
        "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
        "counted": np.add.reduceat(log_counts, starts),
        "score": np.add.reduceat(scores, starts),
        "uncommon": uncommon_tokens,
    }
    return pa.record_batch(partial_scores).to_struct_array()
