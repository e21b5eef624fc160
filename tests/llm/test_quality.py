import base64
import re
from random import Random

import pytest

from snaptrain.llm.quality import (
    CompressionBands,
    fit_compression_bands,
    evaluate_quality,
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

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def _reference_counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = text.split("\n")
    trigrams = [words[i : i + 3] for i in range(len(words) - 2)]
    repeated_indices = {
        i + j for i, t in enumerate(trigrams) if trigrams.count(t) > 1 for j in range(3)
    }
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            bool(word_pattern.search(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_indices),
        len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words),
    ]


def _generate_noise_text(rng, n_words):
    return " ".join(
        base64.b85encode(rng.randbytes(12)).decode() for _ in range(n_words)
    )


def test_counts_match_reference_implementation(spark):
    rng, fragments = Random(1), [
        "a",
        "A",
        "é#",
        "<b>",
        "c",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n)) for n in range(0, 400, 4)),
    ]
    repeated_words = [f"w{n}" for n in range(13)]
    texts += [
        " ".join([*repeated_words, *map(str, range(n)), *repeated_words])
        for n in (23, 24, 25, 26)
    ]

    rows = collect_sorted(evaluate_quality(create_documents_df(spark, texts)))
    assert [[row[name] for name in COUNT_COLUMNS] for row in rows] == [
        _reference_counts(t or "") for t in texts
    ]
    assert [row["base_failed"] for row in rows[-4:]] == [True, True, True, False]
    assert not any(row["kept"] and row["base_failed"] for row in rows)


def test_keeps_prose_of_varying_lengths(spark):
    rng = Random(2)
    lengths = (50, 200, 1000, 20_000, 500_000)
    texts = [
        generate_text(rng, n_words, language)
        for n_words in lengths
        for language in SYLLABLES
    ]

    assert set(
        values(evaluate_quality(create_documents_df(spark, texts)), "rejection", "kept")
    ) == {(None, True)}


def test_compression_filter_rejects_text_that_passes_word_count_checks(spark):
    rng = Random(3)
    sequential_text = " ".join(f"row-number-{n:012d}" for n in range(300))
    cases = {
        sequential_text: "repetitive",
        _generate_noise_text(rng, 300): "incompressible",
        f"{sequential_text} {_generate_noise_text(rng, 300)}": "outlying_chunks",
        f"{generate_text(rng, 3000)} {_generate_noise_text(rng, 100)}": None,
    }

    rows = collect_sorted(evaluate_quality(create_documents_df(spark, list(cases))))
    assert [row["rejection"] for row in rows] == list(cases.values())
    assert not any(row["base_failed"] for row in rows)


def test_fitted_bands_reject_padding_but_tolerate_other_scripts_and_small_corpora(
    spark,
):
    rng = Random(5)
    padded_text = " ".join(f"{word}###" for word in generate_text(rng, 350).split())
    texts = [
        padded_text,
        generate_text(rng, 400, "cc"),
        None,
        *(generate_text(rng, 550) for _ in range(300)),
    ]
    docs_df = create_documents_df(spark, texts + texts[-1:] * 500)

    def get_rejections(bands):
        return values(
            evaluate_quality(docs_df, bands=bands).filter("NOT kept"),
            "doc_id",
            "rejection",
        )

    assert get_rejections(fit_compression_bands(docs_df)) == [
        (0, "repetitive"),
        (2, "too_few_words"),
    ]
    for n_rows in (0, 5):
        assert get_rejections(fit_compression_bands(docs_df.limit(n_rows))) == [
            (2, "too_few_words")
        ]


def test_bands_interpolate_and_clamp_by_length():
    bands = CompressionBands([(10, 0.5, 1.0), (1000, 0.1, 0.6)])

    assert [bands.at(0), bands.at(10), bands.at(10**9)] == [
        (0.5, 1.0),
        (0.5, 1.0),
        (0.1, 0.6),
    ]
    assert bands.at(100) == pytest.approx((0.3, 0.8))


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    rows = [(None, generate_text(Random(4), 99))] * 2 + [(1, None)]
    docs_df = with_extra_columns(
        table(spark, "doc_id bigint, text string", rows), "kept", "N_WORDS", "other"
    )

    results = values(evaluate_quality(docs_df), "doc_id", "n_words", "kept", "other")
    assert results == [(1, 0, False, "other"), *[(None, 99, True, "other")] * 2]
    assert values(evaluate_quality(docs_df.limit(0))) == []
