from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from snaptrain.sources import files, scratch
from snaptrain.sources import workspace as workspace_module
from snaptrain.sources.tables import ASSETS, RUNS, TRAINING_ROWS, Table
from snaptrain.sources.workspace import MAX_LIVE_COMMITS, Workspace
from snaptrain.streaming.runner import AVAILABLE_NOW, start
from tests.rows import entry, run, values, write_tables

PRICES = Table("prices", "item string, day int, price int", key=("item",))
DATED_PRICES = Table("dated_prices", PRICES.ddl, key=("item",), precedence=("day",))


@pytest.fixture
def prices(spark):
    return lambda rows: spark.sql(
        f"FROM VALUES {rows} AS prices(item, day, price) SELECT *"
    )


def test_append_adds_rows_without_modifying_source(spark, workspace_with):
    workspace = workspace_with(runs=[run("old")])
    workspace.append(RUNS, workspace.read(RUNS).withColumn("run_id", lit("new")))

    assert values(workspace.read(RUNS), "run_id") == ["new", "old"]
    assert values(Workspace(spark, workspace.source).read(RUNS), "run_id") == ["old"]


def test_replace_accepts_dataframe_derived_from_same_table(workspace_with):
    workspace = workspace_with(assets=[entry("a", "1"), entry("b", "1")])
    workspace.replace(ASSETS, workspace.read(ASSETS).filter("asset_name = 'b'"))

    assert values(workspace.read(ASSETS), "asset_name") == ["b"]


def test_labelled_write_is_idempotent(workspace_with, prices):
    workspace = workspace_with()
    workspace.append(PRICES, prices("('tea', 1, 3)"), "first_try")
    retry_df = workspace.append(PRICES, prices("('tea', 1, 4)"), "first_try")

    assert values(retry_df) == values(workspace.read(PRICES)) == [("tea", 1, 3)]
    assert workspace.read_commit(PRICES, "other") is None


def test_upsert_resolves_conflicts_by_precedence_then_commit_order(
    workspace_with, prices
):
    workspace = workspace_with()
    for table in (PRICES, DATED_PRICES):
        workspace.upsert(table, prices("('tea', 2, 3), ('jam', 1, 5), ('egg', 1, 1)"))
        workspace.upsert(table, prices("('tea', 1, 4), ('jam', 1, 6)"))

    assert values(workspace.read(PRICES), "price") == [1, 4, 6]
    assert values(workspace.read(DATED_PRICES), "price") == [1, 3, 6]


def test_read_after_small_upsert_does_not_shuffle_table(spark, workspace_with, prices):
    workspace = workspace_with()
    base_df = spark.range(999, numPartitions=1).selectExpr(
        "string(id) AS item", "1 AS day"
    )
    workspace.replace(DATED_PRICES, base_df)
    workspace.upsert(DATED_PRICES, prices("('0', 2, 3)"))

    items_in_read_order = [row.item for row in workspace.read(DATED_PRICES).collect()]
    assert items_in_read_order == [*map(str, range(1, 999)), "0"]


def test_rows_and_new_source_files_remain_visible_after_compaction(workspace_with):
    workspace = workspace_with(assets=[entry("source", "0"), entry("changing", "0")])
    update_df = workspace.read(ASSETS).filter("asset_name = 'changing'")
    n_source_rows = 1
    for step in range(1, MAX_LIVE_COMMITS + 3):
        workspace.upsert(
            ASSETS, update_df.withColumn("kind", lit(str(step))), f"step-{step}"
        )
        if step == 1 or step >= MAX_LIVE_COMMITS:
            workspace_with(assets=[entry("source", str(step))])
            n_source_rows += 1
            actual = values(workspace.read(ASSETS), "asset_name", "kind")
            assert actual == [
                ("changing", str(step)),
                *[("source", "pinned")] * n_source_rows,
            ]

    assert values(workspace.upsert(ASSETS, update_df, "step-1"), "kind") == ["1"]
    assert len({Path(file).parent for file in workspace.read(ASSETS).inputFiles()}) == 4


@pytest.mark.parametrize("write", [Workspace.upsert, Workspace.append])
def test_small_writes_do_not_rewrite_large_commit(
    spark, workspace_with, prices, monkeypatch, write
):
    monkeypatch.setattr(workspace_module, "MAX_LIVE_COMMITS", 3)
    workspace = workspace_with()
    large_df = write(
        workspace, PRICES, spark.range(20_000).selectExpr("md5(string(id)) AS item")
    )
    for day in range(6):
        write(workspace, PRICES, prices(f"('item{day}', {day}, 0)"))

    prices_df = workspace.read(PRICES)
    assert set(large_df.inputFiles()) < set(prices_df.inputFiles())
    assert len({Path(file).parent for file in prices_df.inputFiles()}) == 3
    assert (prices_df.count(), values(prices_df.dropna(), "day")) == (
        20_006,
        list(range(6)),
    )


def test_stream_reads_only_published_commits_exactly_once(
    workspace_with, prices, monkeypatch
):
    monkeypatch.setattr(workspace_module, "MAX_LIVE_COMMITS", 2)
    workspace = workspace_with()
    original_rename = files.rename

    def consume_stream():
        days = []
        stream_df = workspace.stream(PRICES)
        start(
            workspace,
            "s",
            stream_df,
            lambda df, _: days.extend(values(df, "day")),
            AVAILABLE_NOW,
        ).awaitTermination()
        return days

    def assert_empty_then_rename(*args):
        assert consume_stream() == values(workspace.read(PRICES)) == []
        original_rename(*args)

    with patch.object(files, "rename", assert_empty_then_rename):
        workspace.append(PRICES, prices("('tea', 0, 3)"))
    assert consume_stream() == [0]
    for day in (1, 2, 3):
        workspace.append(PRICES, prices(f"('tea', {day}, 3)"))
    assert consume_stream() == [1, 2, 3]


def test_failed_write_commits_no_rows(spark, workspace_with, prices):
    workspace = workspace_with()
    failing_df = spark.range(8).selectExpr(
        "'tea' AS item", "1 AS day", "int(1 / (7 - id)) AS price"
    )
    with pytest.raises(PySparkException):
        workspace.append(PRICES, failing_df, "label")

    assert values(workspace.read(PRICES)) == []
    assert values(workspace.append(PRICES, prices("('tea', 1, 3)"), "label")) == [
        ("tea", 1, 3)
    ]


def test_only_job_output_tables_may_be_missing(spark, tmp_path):
    assert Workspace(spark, str(tmp_path)).read(ASSETS).schema == ASSETS.schema
    with pytest.raises(FileNotFoundError, match="training_rows"):
        Workspace(spark, str(tmp_path)).read(TRAINING_ROWS)
    with pytest.raises(FileNotFoundError):
        Workspace(spark, str(tmp_path / "mistyped")).read(ASSETS)


@pytest.mark.parametrize("source_format", ["parquet", "json", "orc"])
def test_reads_and_streams_partitioned_source_in_each_format(
    spark, tmp_path, prices, source_format
):
    df = prices("('tea', 1, 3), ('jam', 2, NULL)")
    df.write.save(
        str(tmp_path / f"prices.{source_format}"), source_format, partitionBy="item"
    )
    workspace = Workspace(spark, str(tmp_path), str(tmp_path / "target"), source_format)

    def append_batch(batch_df, label):
        workspace.append(DATED_PRICES, batch_df, label)

    start(
        workspace, "copy", workspace.stream(PRICES), append_batch, AVAILABLE_NOW
    ).awaitTermination()
    assert (
        values(workspace.read(PRICES))
        == values(workspace.read(DATED_PRICES))
        == values(df)
    )


def test_paths_may_contain_glob_characters(spark, tmp_path):
    source = write_tables(tmp_path / "in [1]", runs=[run("old")])
    workspace = Workspace(spark, source, str(tmp_path / "out {a,b}"))
    workspace.append(RUNS, workspace.read(RUNS))

    assert values(workspace.read(RUNS), "run_id") == ["old", "old"]


def test_intermediate_results_are_written_to_checkpoint_dir(spark, tmp_path):
    with patch.object(
        spark.sparkContext, "getCheckpointDir", return_value=str(tmp_path)
    ):
        df, counts = scratch.materialize_with_counts(
            spark.range(10), col("id") < 3, lit(True)
        )

    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or str(tmp_path)
    assert counts == [3, 10]
    assert all(checkpoint_dir.removeprefix("file:") in file for file in df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(mock_spark)


def test_cleanup_deletes_only_results_materialized_in_scope(spark):
    before_df = scratch.materialize(spark.range(3))
    with scratch.freed_afterwards():
        scoped_df = scratch.materialize(before_df)
    after_df = scratch.materialize(before_df)

    files_exist = [
        files.exists(spark, df.inputFiles()[0])
        for df in (before_df, scoped_df, after_df)
    ]
    assert files_exist == [True, False, True]
