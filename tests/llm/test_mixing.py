from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import avg, col, lit, struct, xxhash64

from snaptrain.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from snaptrain.operators.ordered import MIN_CHUNK_ROWS_CONF
from tests.llm.corpus import collect_sorted, uses_python_udf, table, with_extra_columns
from tests.rows import values

DOCUMENT_SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS = {
    "hot": 1.0,
    "tiny": 5.0,
    "small": 2.0,
    "middle": 2.0,
    None: 1.0,
    "empty": 5.0,
}


def _reference_targets(sizes, weights, budget):
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        scale = (budget - sum(capped.values())) / (sum(uncapped.values()) or 1)
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def _weights(spark, weights):
    return table(spark, "source string, weight double", list(weights))


@pytest.fixture(scope="module")
def corpus():
    rng = Random(1)
    sources = Counter(
        {"hot": 2000, "tiny": 3, "small": 300, "middle": 500, None: 400, "empty": 2}
    )
    return [
        (doc_id, source, 0 if source == "empty" else int(rng.lognormvariate(4, 1.2)))
        for doc_id, source in enumerate(sources.elements())
    ]


@pytest.mark.parametrize("budget", [1.0, 0.1, 4.0])
def test_mix_matches_reference_pareto_sampling(spark, corpus, budget):
    mixed = mix_sources(
        table(spark, DOCUMENT_SIZES_SCHEMA, corpus),
        _weights(spark, WEIGHTS.items()),
        budget=budget,
    )
    row_hash = xxhash64(lit(0), "doc_id", struct("source"), "size")
    rows = collect_sorted(mixed.withColumn("hash", row_hash))

    def pareto_rank(row):
        uniform = (row["hash"] % 2**64) / 2**64
        return (
            uniform
            / (1 - uniform)
            * (1 - row["inclusion"])
            / (row["inclusion"] or 1e-300)
        )

    sizes = {
        source: sum(row[2] for row in corpus if row[1] == source) for source in WEIGHTS
    }
    for source, target in _reference_targets(
        sizes, WEIGHTS, budget * sum(sizes.values())
    ).items():
        source_rows = sorted(
            (row for row in rows if row["source"] == source and row["size"]),
            key=pareto_rank,
        )
        full_copies, remainder = divmod(target, sizes[source] or 1)
        assert sum(
            row["inclusion"] * row["size"] for row in source_rows
        ) == pytest.approx(remainder)
        for row, cum_size in zip(
            source_rows, accumulate(row["size"] for row in source_rows)
        ):
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                row["copies"]
                == full_copies + (cum_size - row["size"] / 2 <= remainder)
                <= 3
            )
            assert row["taken"] == row["copies"] * row["size"]
    assert len(rows) == len(corpus) and not uses_python_udf(mixed)


def test_mix_depends_on_seed_but_not_partitioning(spark, corpus, set_conf):
    def get_copy_counts(docs, seed):
        return values(
            mix_sources(docs, _weights(spark, WEIGHTS.items()), seed=seed),
            "doc_id",
            "copies",
        )

    baseline = get_copy_counts(table(spark, DOCUMENT_SIZES_SCHEMA, corpus), seed=0)
    assert (
        get_copy_counts(table(spark, DOCUMENT_SIZES_SCHEMA, corpus), seed=1) != baseline
    )
    set_conf("spark.sql.shuffle.partitions", 37)
    set_conf(MIN_CHUNK_ROWS_CONF, 2)
    assert (
        get_copy_counts(
            table(spark, DOCUMENT_SIZES_SCHEMA, corpus[::-1]).repartition(5), seed=0
        )
        == baseline
    )


def test_samples_documents_in_proportion_to_importance(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "'only' AS source",
        "10 AS size",
        "array(1, 4, 64)[id % 3] AS quality",
    )

    mixed = mix_sources(
        docs, assign_cyclic_weights(docs, [1]), importance=col("quality"), budget=2 / 3
    )
    sampling_rates = dict(values(mixed.groupBy("quality").agg(avg("copies"))))
    assert sampling_rates == pytest.approx({1: 0.2, 4: 0.8, 64: 1.0}, abs=0.01)
    assert explode_copies(mixed).count() == 20_000


def test_assigns_cyclic_weights_in_code_point_order(spark):
    docs = table(
        spark, "source string", list(zip([None, "b", "😀", "￿", "B", "", "b"]))
    )

    weights = dict(values(assign_cyclic_weights(docs, [5, 2, 1, 0.5])))
    assert weights == {"": 5, "B": 2, "b": 1, "￿": 0.5, "😀": 5, None: 2}


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "a", None),
        (2, "a", -5),
        (3, "unweighted", 10),
    ]
    rows += [(4, "nan", 10), (5, "huge", 10**15)]
    weights = _weights(
        spark, [("a", 1.0), ("a", 1.0), ("nan", float("nan")), ("huge", None)]
    )
    docs = with_extra_columns(
        table(spark, DOCUMENT_SIZES_SCHEMA, rows),
        "key",
        "level",
        "rank",
        "target",
        "_found",
    )

    mixed = mix_sources(docs, weights)
    expected = [(1, 30), (1, 30), (2, 0), (3, 0), (4, 0), (5, 0), (None, 0)]
    assert values(mixed, "doc_id", "taken", "rank") == [
        (*row, "rank") for row in expected
    ]
    assert values(explode_copies(mixed).filter("doc_id = 1"), "copy") == [
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    assert set(values(mix_sources(docs, weights.limit(0)), "target", "taken")) == {
        (0, 0)
    }
    assert values(mix_sources(docs.limit(0), weights)) == []
