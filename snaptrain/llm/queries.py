"""Report queries that run each corpus operator on a full table with its default settings.

The input folder contains `documents` (doc_id, text, lang, source), `pages` (page_id, url, html) and
`benchmark` (item_id, text), each stored as `<name>.parquet`.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from snaptrain.llm.columns import in_fold, word_count
from snaptrain.llm.decontamination import find_benchmark_passages
from snaptrain.llm.html_extraction import extract_main_text
from snaptrain.llm.language_id import identify_languages, fit_language_profiles
from snaptrain.llm.lm_scoring import score_texts, train_language_model
from snaptrain.llm.mixing import assign_cyclic_weights, mix_sources
from snaptrain.llm.quality import fit_compression_bands, evaluate_quality
from snaptrain.llm.secret_scan import BASE_RULES, scan_secrets
from snaptrain.llm.simhash import group_near_duplicates
from snaptrain.llm.tables import read_table, read_texts
from snaptrain.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from snaptrain.llm.warc import read_archives, write_archives
from snaptrain.sources.scratch import materialize, create_scratch_folder

# Weights assigned to the sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)
# Host, path and verdict of each URL rule.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document's log10 probability, holding out a seventh of them from training."""
    docs = read_texts(spark, folder, "documents")
    docs = docs.select("doc_id", in_fold("doc_id", 2, 7).alias("held_out"), "text")
    model = train_language_model(docs.filter(~col("held_out")))
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of base rule matches, plus spans for all rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_texts(spark, folder, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_texts(spark, folder, "documents").select("doc_id", "text")
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return group_near_duplicates(docs).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using bands fitted to the corpus."""
    docs = read_texts(spark, folder, "documents")
    return evaluate_quality(docs, bands=fit_compression_bands(docs)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejection",
        "ratio",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether `URL_RULES` allow or block each page. Unmatched pages are allowed."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rules_array).toDF("host", "path", "verdict")
    verdicts = apply_url_rules(read_table(spark, folder, "pages"), rules)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "canonical_rule"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared scratch folder, and read the records back."""
    pages = read_texts(spark, folder, "pages")
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    write_archives(pages, archive_dir, datetime.now(UTC))
    id_type = pages.schema["page_id"].dataType
    return read_archives(spark, archive_dir).select(
        col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to").cast(id_type),
        "error",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a mix the same size as the corpus."""
    docs = read_texts(spark, folder, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    return mix_sources(
        doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in benchmark passages, and summarise the matching items."""
    docs = read_texts(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out a third of them when fitting the profiles."""
    docs = read_texts(spark, folder, "documents").withColumn(
        "held_out", in_fold("doc_id", 1, 3)
    )
    profiles = fit_language_profiles(docs.filter(~col("held_out")))
    predictions = identify_languages(docs, profiles)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "usual_score")
