from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest

from snaptrain.llm.lm_scoring import score_texts, train_language_model
from snaptrain.llm.log_bilinear import END_SYMBOL, LogBilinear
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    generate_text,
    table,
    with_extra_columns,
)


def _tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


def _generate_markov_text(rng, n_words):
    """Sample words from a 40-state Markov chain with two possible successors per state."""
    words = [rng.randrange(40)]
    while len(words) < n_words:
        words.append((7 * words[-1] + rng.choice([1, 12])) % 40)
    return [f"w{word}" for word in words]


def test_probabilities_sum_to_one_for_any_history():
    rng = np.random.default_rng(0)
    prior = 1 / np.arange(1, 301)
    network = LogBilinear(prior / prior.sum(), context=2, dimensions=8, seed=0)
    network.state += rng.normal(0, 0.5, len(network.state)).astype(np.float32)

    for history in ([END_SYMBOL, END_SYMBOL], [5, 299], [170, END_SYMBOL]):
        probs = 10 ** network.log10_probabilities(
            np.arange(300), np.tile(history, (300, 1))
        )
        assert probs.sum() == pytest.approx(1, abs=1e-5)
        assert probs != pytest.approx(network.prior, rel=0.1)


def test_history_does_not_cross_document_boundaries():
    network = LogBilinear(np.full(9, 1 / 9), context=3, dimensions=2, seed=0)

    histories = network.histories(np.array([1, 2, END_SYMBOL, 3, END_SYMBOL]))
    assert histories.tolist() == [[0, 0, 0], [1, 0, 0], [2, 1, 0], [0, 0, 0], [3, 0, 0]]


@pytest.mark.parametrize(
    "common_words", [30, 100_000], ids=["mostly joined", "all broadcast"]
)
def test_counts_and_scores_match_reference_implementation(spark, common_words):
    rng = Random(1)
    train_texts = [
        *EDGE_CASE_TEXTS,
        "x" * 500,
        *(generate_text(rng, 200) for _ in range(20)),
    ]
    train_texts.append(generate_text(rng, 300_000))
    texts = [*train_texts, "x" * 500 + " never seen", generate_text(rng, 50, "bb")]
    model = train_language_model(
        create_documents_df(spark, train_texts),
        symbols=20,
        common_words=common_words,
        merges=1,
    )

    counts = Counter(token for text in train_texts for token in _tokenize(text))
    total_mass = counts.total() + len(counts) + 1
    network_tokens = model.vocabulary.tokens[: model.vocabulary.rare_symbol].to_pylist()
    symbols = {token or "end": index for index, token in enumerate(network_tokens)}
    rare_mass = total_mass - sum(counts[token] + 1 for token in symbols)
    assert model.vocabulary.n_tokens == counts.total()
    for text, row in zip(
        texts,
        collect_sorted(score_texts(create_documents_df(spark, texts), model)),
        strict=True,
    ):
        tokens = _tokenize(text)
        symbol_ids = np.array([symbols.get(token, len(symbols)) for token in tokens])
        network_log_prob = model.network.log10_probabilities(
            symbol_ids, model.network.histories(symbol_ids)
        ).sum()
        rare_log_prob = sum(
            log10((counts[t] + 1) / rare_mass) for t in tokens if t not in symbols
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        assert row["base_score"] == pytest.approx(
            sum(log10((counts[t] + 1) / total_mass) for t in tokens)
        )
        assert row["score"] == pytest.approx(network_log_prob + rare_log_prob)
        assert row["perplexity"] == pytest.approx(10 ** (-row["score"] / len(tokens)))


def test_held_out_text_scores_higher_than_shuffled_text_and_noise(spark):
    rng = Random(2)
    train_texts = [" ".join(_generate_markov_text(rng, 1000)) for _ in range(900)]
    ordered_words = _generate_markov_text(rng, 500)
    held_out = [
        ordered_words,
        rng.sample(ordered_words, 500),
        [f"noise{n}" for n in range(500)],
    ]

    model = train_language_model(create_documents_df(spark, train_texts))
    docs = create_documents_df(spark, list(map(" ".join, held_out)))
    ordered, shuffled, noise = collect_sorted(score_texts(docs, model))
    assert ordered["base_score"] == pytest.approx(shuffled["base_score"])
    assert ordered["perplexity"] < 5 and shuffled["perplexity"] > 40
    assert noise["score"] < shuffled["score"]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [(1, "a b rare"), (1, "a b rare"), (1, "a"), (None, "b other"), (None, None)]
    extra_columns = [
        "key",
        "row",
        "token",
        "count",
        "uncommon",
        "_scored",
        "_found",
        "a.b",
    ]
    docs = with_extra_columns(
        table(spark, "doc_id bigint, text string", rows), "score", *extra_columns
    )

    model = train_language_model(docs, symbols=2, common_words=2, merges=1)
    scored = collect_sorted(score_texts(docs, model), "n_tokens")
    token_counts = [(row["doc_id"], row["n_tokens"], row["n_known"]) for row in scored]
    assert token_counts == [(None, 1, 1), (1, 2, 2), (None, 3, 3), (1, 4, 4), (1, 4, 4)]
    assert all(
        row["score"] < 0 and [row[name] for name in extra_columns] == extra_columns
        for row in scored
    )


def test_empty_corpus_yields_model_with_no_known_tokens(spark):
    model = train_language_model(create_documents_df(spark, []), merges=1)

    assert collect_sorted(score_texts(create_documents_df(spark, []), model)) == []
    (row,) = collect_sorted(
        score_texts(create_documents_df(spark, ["two words"]).select("text"), model),
        "score",
    )
    assert (row["n_known"], row["base_score"], row["perplexity"]) == (
        0,
        0,
        pytest.approx(2),
    )
