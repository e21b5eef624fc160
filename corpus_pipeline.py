"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. The first
four are filters: they return a subset of the input rows unchanged, including any extra columns.
Every stage handles nulls in any column, duplicate rows and empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from snaptrain.llm.columns import word_count
from snaptrain.llm.decontamination import drop_contaminated
from snaptrain.llm.language_id import drop_unidentified, fit_language_profiles
from snaptrain.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from snaptrain.llm.queries import SOURCE_WEIGHTS
from snaptrain.llm.secret_scan import drop_docs_with_secrets
from snaptrain.llm.simhash import drop_near_duplicates
from snaptrain.llm.tables import read_table, read_texts
from snaptrain.session import build_session
from snaptrain.sources.scratch import freed_afterwards, create_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled documents and drop texts that match no profile.

    Null texts and texts with no letters are also dropped. A document's own label is not used to
    classify it.
    """
    return drop_unidentified(docs, fit_language_profiles(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the row with the lowest id in each cluster (nulls last).

    Identical rows count as duplicates. All null and wordless texts are duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def keep_free_of_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match any secret detection rule. Null texts are kept."""
    return drop_docs_with_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to the target source weights, returning one row per copy.

    Adds `size` (the word count, 0 for a null text), `copy`, and the columns from `mix_sources`.
    """
    sized_docs = docs.withColumn("size", word_count("text"))
    return explode_copies(
        mix_sources(sized_docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", keep_free_of_secrets),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to shared scratch storage as Parquet."""
    docs = read_texts(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with freed_afterwards():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}.parquet")
        docs = read_table(spark, scratch_dir, name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
