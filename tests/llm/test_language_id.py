from collections import Counter
from random import Random

import numpy as np
import pytest

from snaptrain.llm.language_id import (
    Encoder,
    drop_unidentified,
    identify_languages,
    fit_language_profiles,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted,
    create_documents_df,
    generate_text,
    table,
    with_extra_columns,
)
from tests.rows import values

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled():
    rng = Random(1)
    rows = [
        (generate_text(rng, 150, language), language)
        for language in ["aa"] * 40 + ["bb", "cc"] * 5
    ]
    return [
        *rows,
        (generate_text(rng, 5000, "bb"), None),
        (None, "aa"),
        ("12 34", "digits"),
    ]


@pytest.fixture(scope="module")
def profiles(spark, labelled):
    return fit_language_profiles(table(spark, LABELLED_SCHEMA, labelled))


@pytest.mark.parametrize("gram_size", [2, 3, 5])
def test_profile_equals_sum_of_ngram_vectors(gram_size):
    encoder = Encoder(dimensions=64, gram_size=gram_size, seed=3)
    texts = [*EDGE_CASE_TEXTS[1:], generate_text(Random(2), 120_000), "a"]

    def encode_letter(position, letter):
        bits = np.unpackbits(encoder.letter_bits(ord(letter))).astype(int)
        return np.roll(1 - 2 * bits, 8 * position)

    text_profiles = encoder.bundle(
        [text.encode() for text in texts], np.arange(len(texts))
    )
    for text, profile in zip(texts, text_profiles, strict=True):
        words = "".join(c.lower()[0] if c.isalpha() else " " for c in text).split()
        padded = " ".join(["", *words, ""])
        ngrams = Counter(
            padded[i : i + gram_size] for i in range(len(padded) - gram_size + 1)
        )
        ngram_vectors = [
            n * np.prod([encode_letter(*p) for p in enumerate(g)], axis=0)
            for g, n in ngrams.items()
        ]
        assert profile.tolist() == [*sum(ngram_vectors, np.zeros(64)), ngrams.total()]


def test_identifies_language_of_unseen_short_texts(spark, profiles):
    rng, languages = Random(3), [*SYLLABLES] * 100
    texts = [generate_text(rng, 6, language).upper() for language in languages]

    rows = collect_sorted(
        identify_languages(create_documents_df(spark, texts), profiles)
    )
    assert [row["lang_pred"] for row in rows] == languages
    assert all(0.1 < row["score"] <= 1 for row in rows)


@pytest.mark.parametrize("n_words", [3, 30, 300])
def test_usual_score_is_calibrated_across_text_lengths(spark, profiles, n_words):
    texts = [generate_text(Random(seed), n_words) for seed in range(100)]

    predictions = identify_languages(create_documents_df(spark, texts), profiles)
    assert predictions.selectExpr("avg(score / usual_score)").first()[
        0
    ] == pytest.approx(1, abs=0.1)


def test_long_text_is_not_truncated(spark, profiles):
    rng = Random(4)
    text = f"{generate_text(rng, 100_000, 'aa')} {generate_text(rng, 300_000, 'cc')}"

    assert values(
        identify_languages(create_documents_df(spark, [text]), profiles), "lang_pred"
    ) == ["cc"]


def test_prototypes_are_independent_of_partitioning(spark, labelled, profiles):
    refitted = fit_language_profiles(
        table(spark, LABELLED_SCHEMA, labelled[::-1]).repartition(7)
    )

    assert refitted.languages == profiles.languages == ["aa", "bb", "cc"]
    assert np.array_equal(refitted.prototypes, profiles.prototypes)


def test_handles_edge_case_rows(spark, profiles):
    valid_row = (None, generate_text(Random(5), 30, "bb"))
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, "ελληνικά γράμματα μόνο"),
        valid_row,
        valid_row,
    ]
    rows += [
        (5, "the quick brown fox jumps over a lazy dog and runs away"),
        (6, "momu " * 200),
    ]
    extra_columns = ["row", "lang", "score", "lang_pred"]
    docs = with_extra_columns(
        table(spark, "doc_id bigint, text string", rows), *extra_columns
    )

    predictions = identify_languages(docs, profiles).filter("doc_id <= 3")
    assert values(predictions, "lang_pred", "score") == [("und", 0)] * 3
    assert (
        values(drop_unidentified(docs, profiles)) == [(*valid_row, *extra_columns)] * 2
    )
    assert values(identify_languages(docs.limit(0), profiles)) == []


def test_handles_ties_empty_training_set_and_too_many_languages(spark):
    same_text_df = table(
        spark, LABELLED_SCHEMA, [("same words", "y"), ("same words", "x")]
    )
    docs = create_documents_df(spark, ["same words", "1"])

    tied_profiles = fit_language_profiles(same_text_df)
    empty_profiles = fit_language_profiles(same_text_df.limit(0))
    assert values(identify_languages(docs, tied_profiles), "lang_pred", "score") == [
        ("und", 0),
        ("x", 1),
    ]
    assert values(identify_languages(docs, empty_profiles), "lang_pred") == [
        "und",
        "und",
    ]
    assert values(drop_unidentified(docs, empty_profiles), "text") == ["same words"]
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_profiles(same_text_df, max_languages=1)
