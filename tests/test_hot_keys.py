"""Test that skew-aware operators match native Spark while distributing hot keys across tasks."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit, spark_partition_id, struct

from snaptrain.operators import graph, ordered, scope, submission
from snaptrain.operators.changes import records_in_snapshots
from snaptrain.operators.keyed import (
    prefix_join,
    product_join,
    skew_join,
    with_surrogate_key,
)
from snaptrain.operators.ordered import OrderedGroups
from snaptrain.sources.tables import (
    ASSETS,
    BATCHES,
    RETRAIN_CONFIGS,
    RUNS,
    TRAINING_ROWS,
)
from snaptrain.training import lines
from tests.comparison import assert_dataframes_equal
from tests.plans import sum_plan_metric
from tests.rows import TIMESTAMP, at, batch, config, entry, example, run, values

N_ROWS = 20_000


@pytest.fixture
def skewed(spark, set_conf):
    """Return a DataFrame with key 0 in half its rows, lowering thresholds to treat it as skewed."""
    set_conf(ordered.MIN_CHUNK_ROWS_CONF, 300)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 997) AS key",
        "string(hash(id) % 5) AS step",
        "id",
        "if(id % 7 = 0, NULL, hash(id) % 1000) AS value",
    )


def _max_rows_per_task(df) -> int:
    """Return the row count of the largest partition.

    Rows are counted outside Spark because column pruning would otherwise change the query plan.
    """
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(Counter(partition_ids.to_pylist()).values())


def test_chunked_window_matches_native_window(skewed):
    value = col("value")
    groups = OrderedGroups.of_table(skewed, ["key"], ["step", "id"])
    result = (
        groups.transform(lambda df: df.filter("step != '2'"))
        .running(
            total=ordered.running_sum(value),
            number=ordered.running_count(),
            low=ordered.running_min(value),
            high=ordered.running_max(value),
        )
        .previous(before=value)
        .following(next_total=col("total"))
        .rows
    )

    window = Window.partitionBy("key").orderBy("step", "id")
    baseline = skewed.filter("step != '2'").withColumns(
        {
            "total": F.sum(value).over(window),
            "number": count("*").over(window),
            "low": F.min(value).over(window),
            "high": F.max(value).over(window),
            "before": lag(value).over(window),
        }
    )
    assert_dataframes_equal(
        result, baseline.withColumn("next_total", lead("total").over(window))
    )
    assert _max_rows_per_task(result) < N_ROWS / 3 < _max_rows_per_task(baseline)


def test_small_groups_are_not_chunked(skewed):
    assert not OrderedGroups.of_result(
        skewed.filter("key != 0"), ["key"], ["id"]
    ).is_cut


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(skewed, how):
    totals = skewed.groupBy("key").count().filter("count > 1")

    result = skew_join(skewed, totals, ["key"], how)
    baseline = skewed.join(totals, "key", how)
    assert_dataframes_equal(result, baseline)
    assert (
        _max_rows_per_task(result) < N_ROWS / 4
        and _max_rows_per_task(baseline) > N_ROWS / 2
    )


def test_retrain_gain_joins_rows_to_models_without_sorting(workspace_with, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    workspace = workspace_with(
        assets=[entry("a", "1"), entry("a", "2", at(1))],
        training_rows=[example(x1, -x1, committed_at=at(x1 % 3)) for x1 in range(900)],
    )

    gain = lines.retrain_gain(workspace.read(ASSETS), workspace.read(TRAINING_ROWS))

    (row,) = gain.collect()
    assert (row.n_test, row.old_rmse, row.new_rmse) == pytest.approx(
        (300, 0, 0), abs=1e-8
    )
    assert sum_plan_metric(gain, "Exchange", "recordsRead") >= 300
    assert sum_plan_metric(gain, "Sort", "peakMemory") == 0


def test_surrogate_keys_are_unique_nearly_dense_and_deterministic(skewed):
    keyed = with_surrogate_key(skewed, "serial", ["key", "id"], above=100)

    keys = values(keyed, "serial")
    assert len(set(keys)) == N_ROWS and 100 < min(keys) and max(keys) < 1.1 * N_ROWS
    assert_dataframes_equal(
        with_surrogate_key(skewed.repartition(3), "serial", ["key", "id"], 100), keyed
    )


def test_prefix_join_matches_brute_force(spark):
    rng = Random(7)
    lengths = (rng.randrange(300) for _ in range(150))
    texts = [
        "".join(rng.choices("a\U0001f600", [50, 1], k=length)) for length in lengths
    ]
    prefixes = [
        text[: rng.choice([0, 15, 16, 17, 32, 64, 255, 256, 290])] for text in texts
    ]

    joined = prefix_join(
        spark.createDataFrame(texts, "string").toDF("text"),
        "text",
        spark.createDataFrame(prefixes, "string").toDF("prefix"),
        "prefix",
        on=[],
    )

    expected = [
        (text, prefix)
        for text in texts
        for prefix in prefixes
        if text.startswith(prefix)
    ]
    assert sorted(values(joined, "text", "prefix")) == sorted(expected)


def test_find_roots_resolves_long_chain_in_logarithmic_iterations(spark):
    chain_then_cycle = (
        "CASE WHEN id = 1000 THEN 1002 WHEN id > 0 THEN id - 1 END AS parent"
    )
    parents = spark.range(1010).selectExpr("id AS node", chain_then_cycle)

    ancestry = graph.find_roots(parents)

    assert sorted(values(ancestry.roots)) == [(node, 0, node) for node in range(1000)]
    assert len(ancestry.jumps) <= 11


def test_connected_components_of_path_and_star_graphs(spark):
    path = Random(8).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(200, 300)),
        (400, 400),
    ]

    components = graph.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )

    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 301)
    ]
    assert sorted(values(components)) == expected


@pytest.mark.parametrize(
    "threshold", ["10m", -1], ids=["broadcasts on", "broadcasts off"]
)
def test_product_join_distributes_small_hot_key_across_tasks(
    spark, set_conf, threshold
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    left = spark.range(3010, numPartitions=1).selectExpr(
        "greatest(id - 2999, 0) AS key", "id AS a"
    )
    right = spark.range(205, numPartitions=1).selectExpr(
        "greatest(id - 199, 0) AS key", "id AS b"
    )

    pairs = product_join(left, right, ["key"])
    assert pairs.count() == pairs.distinct().count() == 3000 * 200 + 5
    assert _max_rows_per_task(pairs) < 3000 * 200 / 3


@pytest.mark.parametrize(
    ("module", "job", "tables"),
    [
        (lines, "backfill_models", (ASSETS, TRAINING_ROWS)),
        (scope, "filter_model_groups", (RETRAIN_CONFIGS, RUNS)),
        (submission, "missing_groups", (BATCHES, RETRAIN_CONFIGS, RUNS)),
    ],
    ids=["versions by groups", "patterns by groups", "batches by profiles"],
)
def test_jobs_distribute_product_join_output_across_tasks(
    workspace_with, monkeypatch, module, job, tables
):
    groups = [f"group{i}" for i in range(1000)]
    workspace = workspace_with(
        assets=[entry("a", str(version)) for version in range(200)],
        training_rows=[example(1, 1, model_group=group) for group in groups],
        runs=[run(group, f"{group}_{TIMESTAMP}_x") for group in groups],
        batches=[batch(batch_id, config_id=-1) for batch_id in range(200)],
        retrain_configs=[
            config(-1, []),
            *(config(n, None, model_groups=f".*{n}") for n in range(200)),
        ],
    )
    max_rows_per_join = []

    def product_join_spy(*args):
        pairs = product_join(*args)
        max_rows_per_join.append(_max_rows_per_task(pairs))
        return pairs

    monkeypatch.setattr(module, "product_join", product_join_spy)
    getattr(module, job)(*map(workspace.read, tables))
    assert 200_000 / 8 <= max(max_rows_per_join) < 200_000 / 2


def test_single_table_snapshots_are_distributed_across_tasks(spark):
    log = spark.range(500, numPartitions=1).selectExpr(
        "id AS change_id",
        "'t' AS table_uri",
        "id AS record_id",
        "timestamp_seconds(id) AS as_of",
    )
    changes = log.withColumnRenamed("as_of", "committed_at").withColumn(
        "op", lit("insert")
    )

    records = records_in_snapshots(log, changes)
    assert _max_rows_per_task(records) < records.count() / 4


def test_snapshots_contain_only_latest_change_per_record(spark):
    changes = spark.range(300).selectExpr(
        "id AS change_id",
        "'table' AS table_uri",
        "id % 7 AS record_id",
        "timestamp_seconds(hash(id) % 50) AS committed_at",
        "if(id % 5 = 0, 'delete', 'update') AS op",
    )
    snapshots = spark.range(-60, 60, 9).selectExpr(
        "'table' AS table_uri", "timestamp_seconds(nullif(id, 57)) AS as_of"
    )

    visible = changes.join(snapshots, "table_uri").filter(
        "as_of IS NULL OR committed_at <= as_of"
    )
    latest = F.max(struct("committed_at", "change_id", "op")).alias("last")
    expected = (
        visible.groupBy("as_of", "record_id").agg(latest).filter("last.op != 'delete'")
    )
    result = records_in_snapshots(snapshots.union(snapshots), changes)
    assert values(result, "as_of", "change_id") == values(
        expected, "as_of", "last.change_id"
    )
