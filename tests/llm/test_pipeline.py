"""Test the pipeline and reports on a corpus seeded with known cases for each stage."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from random import Random
from zlib import crc32

import pytest

import corpus_pipeline
from snaptrain.llm import queries, queries_sql
from snaptrain.llm.tables import read_table
from snaptrain.sources.scratch import materialize
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    collect_sorted,
    generate_text,
    table,
    with_extra_columns,
)
from tests.rows import values

N_CLEAN = 90
NO_TEXT, NO_LETTER, COPY, NEAR_COPY, CONTAMINATED, LEAKING = range(100, 106)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    languages = [*SYLLABLES] * (N_CLEAN // 3)
    texts = dict(
        enumerate(generate_text(rng, 1000, language) for language in languages)
    )
    question = generate_text(rng, 30)
    texts |= {NO_TEXT: None, NO_LETTER: "1 2 3", COPY: texts[0].upper()}
    texts |= {
        NEAR_COPY: f"{texts[3]} ka",
        CONTAMINATED: f"{generate_text(rng, 100)} {question}",
    }
    # This is a dummy password.
    texts[LEAKING] = f"password=made-up-1 {generate_text(rng, 100)}"
    labels = dict(enumerate(languages))
    rows = [
        (n, text, labels.get(n), ["a", "b", None][n % 3], None)
        for n, text in texts.items()
    ]
    table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    benchmark_df = table(
        spark, "item_id bigint, text string", [(9, question), (10, question)]
    )
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    pages = [
        (1, "http://a.net/x", "<p>Hello.</p>"),
        (2, None, "<p>Hello.</p>"),
        (3, None, None),
    ]
    pages = table(spark, "page_id bigint, url string, html string", pages)
    pages.write.parquet(str(corpus_dir / "pages.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs_df = with_extra_columns(
        read_table(spark, folder, "documents"), "score", "secrets", "row", "size"
    )
    docs_df = docs_df.union(docs_df.filter("doc_id = 7"))
    cases = [[NO_TEXT, NO_LETTER], [7, COPY, NEAR_COPY], [CONTAMINATED], [LEAKING]]

    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, cases):
        filtered_df = materialize(stage(spark, docs_df, folder))
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and filtered_df.exceptAll(docs_df).isEmpty()
        )
        assert sorted(values(docs_df.exceptAll(filtered_df), "doc_id")) == dropped_ids
        docs_df = filtered_df


def test_pipeline_outputs_source_mix_of_clean_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()

    assert Counter(row.source for row in rows) in (
        {"a": 56, "b": n_copies, None: 11} for n_copies in (22, 23)
    )
    assert all(
        row.doc_id < N_CLEAN and len(row.text.split()) == row.size for row in rows
    )
    assert len({(row.doc_id, row.copy) for row in rows}) == len(rows)


def test_stages_handle_empty_input_and_null_rows(spark, folder):
    def count_output_rows(stage):
        input_dfs = (
            table(spark, DOCUMENTS_SCHEMA, [(None,) * 5] * n_rows) for n_rows in (0, 2)
        )
        return [stage(spark, docs_df, folder).count() for docs_df in input_dfs]

    with ThreadPoolExecutor() as pool:
        row_counts = list(
            pool.map(count_output_rows, dict(corpus_pipeline.STAGES).values())
        )
    assert row_counts == [[0, 0], [0, 1], [0, 2], [0, 2], [0, 0]]


def test_document_reports(spark, folder):
    def collect_by_doc_id(query):
        return {row["doc_id"]: row for row in collect_sorted(query(spark, folder))}

    reports = [
        queries.language_model_scores,
        queries.secret_findings,
        queries.near_duplicate_groups,
    ]
    reports += [queries.quality_verdicts, queries.source_mix, queries.benchmark_overlap]
    with ThreadPoolExecutor() as pool:
        results = list(
            pool.map(collect_by_doc_id, [*reports, queries.language_predictions])
        )
    scores, secrets, groups, quality, mix, overlap, languages = results

    assert {len(result) for result in results} == {N_CLEAN + 6}
    for doc_id in scores:
        assert scores[doc_id]["held_out"] == (crc32(b"%d" % doc_id) % 7 == 2)
        assert languages[doc_id]["held_out"] == (crc32(b"%d" % doc_id) % 3 == 1)
    n_train_tokens = sum(
        row["n_tokens"] for row in scores.values() if not row["held_out"]
    )
    assert scores[0]["train_tokens"] == n_train_tokens
    digest = sha256(b"assign:0:18").hexdigest()
    assert list(secrets[LEAKING].values()) == [LEAKING, 1, 0, 0, digest, "assign:0:18"]
    assert list(secrets[NO_TEXT].values()) == [
        NO_TEXT,
        0,
        0,
        0,
        sha256().hexdigest(),
        "",
    ]
    assert (groups[NO_TEXT]["fingerprint"], groups[NEAR_COPY]["component_id"]) == (
        "0" * 16,
        3,
    )
    assert [doc_id for doc_id, row in quality.items() if not row["kept"]] == [
        NO_TEXT,
        NO_LETTER,
    ]
    assert (mix[NO_TEXT]["size"], mix[NO_TEXT]["taken"], mix[NO_LETTER]["size"]) == (
        0,
        0,
        3,
    )
    digest = sha256(b"10,9").hexdigest()
    assert list(overlap[CONTAMINATED].values()) == [
        CONTAMINATED,
        130,
        30,
        2,
        digest,
        True,
    ]
    assert [languages[n]["lang_pred"] for n in (0, 1, 2, NO_LETTER)] == [
        *SYLLABLES,
        "und",
    ]


def test_page_reports(spark, folder):
    assert values(queries.page_texts(spark, folder), "text") == ["", "Hello.", "Hello."]
    assert values(queries.url_verdicts(spark, folder), "verdict") == [
        "allow",
        "allow",
        "block",
    ]
    archived_df = queries.archived_pages(spark, folder)
    assert values(
        archived_df, "page_id", "payload_bytes", "record_type", "refers_to"
    ) == [
        (1, 13, "response", None),
        (2, 13, "revisit", 1),
        (3, 0, "response", None),
    ]


def test_benchmark_overlap_matches_sql_on_sample_data(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")

    overlap_df = queries.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(overlap_df, queries_sql.BENCHMARK_OVERLAP, sample_dir)


def test_models_generalize_to_held_out_sample_documents(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    docs_df = read_table(spark, sample_dir, "documents")

    predictions_df = (
        queries.language_predictions(spark, sample_dir)
        .join(docs_df, "doc_id")
        .filter("held_out")
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
    scores_df = queries.language_model_scores(spark, sample_dir).filter("held_out")
    assert (
        scores_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0] > 0.1
    )
