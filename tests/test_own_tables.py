from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import spark_partition_id

from snaptrain.operators.profiling import profile_columns
from snaptrain.plans import own_tables
from snaptrain.plans.models import LEARNED_MODELS
from snaptrain.plans.own_tables import ExternalTable
from snaptrain.queries import own_tables as queries
from snaptrain.queries.own_tables_sql import REGISTERED_TABLE_PROFILES
from snaptrain.sources.assets import read_asset
from snaptrain.training.learner import LearnerPipeline, TrainingSpec
from snaptrain.training.preparation import OneHot
from snaptrain.training.ridge import Ridge
from tests.comparison import assert_matches_sql
from tests.rows import values

NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
VERSION = "20250101000000"


@pytest.fixture
def sales(tmp_path):
    return ExternalTable("sales", str(tmp_path / "sales [1]"), "booked")


def _add_sales(spark, sales, values_sql):
    df = spark.sql(
        f"FROM VALUES {values_sql} AS sales(shop, kind, area, price, booked) SELECT *"
    )
    df.write.save(sales.location, sales.file_format, "append", **sales.options)


@pytest.mark.parametrize(
    ("file_format", "options", "on_time", "late"),
    [
        (
            "parquet",
            {},
            "TIMESTAMP '2025-01-01 00:00:00Z'",
            "TIMESTAMP '2025-01-01 00:00:00.1Z'",
        ),
        (
            "orc",
            {},
            "TIMESTAMP_NTZ '2025-01-01 00:00:00'",
            "TIMESTAMP_NTZ '2025-01-01 00:00:01'",
        ),
        ("json", {"allowComments": "true"}, "DATE '2025-01-01'", "DATE '2025-01-02'"),
    ],
)
def test_post_snapshot_rows_appear_only_in_live_asset(
    spark, workspace_with, tmp_path, file_format, options, on_time, late
):
    workspace = workspace_with()
    sales = ExternalTable("s", str(tmp_path / "s"), "booked", file_format, options)
    _add_sales(spark, sales, f"(1, 'a', 1D, 1D, {on_time}), (2, 'a', 1D, 1D, NULL)")
    version = own_tables.register_tables(
        workspace, [sales], NEW_YEAR.replace(microsecond=999_999)
    )
    _add_sales(spark, sales, f"(3, 'a', 1D, 1D, {late})")

    pinned = read_asset(workspace, "s-mltable", VERSION)
    assert pinned.schema == spark.read.load(sales.location, file_format).schema
    assert values(pinned, "shop") == [1]
    assert values(read_asset(workspace, "s-uri", VERSION), "shop") == [1, 2, 3]
    assert values(
        own_tables.read_rows_after_snapshot(workspace, sales, version), "shop"
    ) == [2, 3]
    with pytest.raises(LookupError):
        read_asset(workspace, "s-mltable", "1")


def test_post_snapshot_appends_do_not_change_models(spark, workspace_with, sales):
    workspace = workspace_with()
    day = "DATE '2024-12-31'"
    spec = TrainingSpec(
        LearnerPipeline(OneHot("kind", max_values=2), Ridge()),
        ["area", "kind"],
        "price",
        "shop",
    )
    rows = ["1, 'a', 0D, 0D", "1, 'a', 2D, 6D", "2, 'a', 1D, NULL", "NULL, 'a', 1D, 1D"]
    rows += [f"3, '{kind}', 1D, 1D" for kind in "abc"]
    _add_sales(spark, sales, ", ".join(f"({row}, {day})" for row in rows))
    models_before = values(
        own_tables.retrain_table(workspace, sales, spec, NEW_YEAR).models
    )
    _add_sales(
        spark,
        sales,
        f"(1, 'b', 4D, 2D, {day} + 2), (2, 'a', 1D, 1D, NULL), (4, 'a', 1D, 1D, NULL)",
    )

    trained = own_tables.retrain_table(workspace, sales, spec, NEW_YEAR)

    assert values(workspace.read(LEARNED_MODELS)) == models_before
    metrics = own_tables.evaluate_models(trained, "price")
    columns = ["model_group", "status", "n_rows", "n_later", "train_rmse", "later_rmse"]
    assert values(metrics, *columns) == [
        ("1", "Completed", 2, 1, 1.0, 7.0),
        ("2", "Failed", 0, 1, None, None),
        ("3", "Failed", 3, 0, None, None),
    ]


def test_estimator_is_fitted_on_snapshot_and_reloaded(spark, workspace_with, sales):
    workspace = workspace_with()
    day = "DATE '2025-01-01'"
    _add_sales(
        spark,
        sales,
        f"(1, 'a', 0D, 1D, {day}), (1, 'a', 1D, 3D, {day}), (1, 'a', 5D, 0D, NULL)",
    )
    version = own_tables.register_tables(workspace, [sales], NEW_YEAR)
    stages = [
        VectorAssembler(inputCols=["area"], outputCol="features"),
        LinearRegression(labelCol="price"),
    ]

    own_tables.train_estimator(
        workspace, sales.pinned_name, version, Pipeline(stages=stages)
    )

    model = own_tables.load_estimator_model(workspace, sales.pinned_name, version)
    scored = model.transform(
        own_tables.read_rows_after_snapshot(workspace, sales, version)
    )
    assert values(scored, "prediction") == [pytest.approx(11)]


def test_estimator_receives_all_rows_of_large_file_in_bounded_partitions(
    spark, workspace_with, sales
):
    df = spark.range(600_000, numPartitions=1).selectExpr(
        "id % 2 AS area", "map('a', 1) AS tags", "DATE '2025-01-01' AS booked"
    )
    df.write.parquet(sales.location)
    workspace = workspace_with()
    partition_sizes = Counter()
    area_counts = Counter()
    version = own_tables.register_tables(workspace, [sales], NEW_YEAR)

    class RowCountingEstimator(Estimator):
        def _fit(self, dataset):
            assert dataset.dtypes == df.dtypes
            collected = dataset.select(
                "area", spark_partition_id().alias("task")
            ).toArrow()
            partition_sizes.update(collected["task"].to_pylist())
            area_counts.update(collected["area"].to_pylist())
            return VectorAssembler(inputCols=["area"], outputCol="features")

    own_tables.train_estimator(
        workspace, sales.pinned_name, version, RowCountingEstimator()
    )

    assert area_counts == {0: 300_000, 1: 300_000}
    assert max(partition_sizes.values()) <= 500_000


def test_profile_distinct_count_normalizes_signed_zero_and_nan(spark):
    df = spark.sql(
        "FROM VALUES (0D), (-0D), (double('nan')), (double('nan')), (NULL) AS t(`a.b`) SELECT *"
    )

    assert values(profile_columns(df)) == [("a.b", 1, 5, 1, 2)]


def test_sample_profiles_match_reference_sql(spark, data_dir):
    sample_dir = str(data_dir / "sf0.001")

    assert_matches_sql(
        queries.open_registered_tables(spark, sample_dir),
        REGISTERED_TABLE_PROFILES,
        sample_dir,
    )


def test_sample_price_models_match_numpy_reference(spark, data_dir):
    items = pd.read_parquet(data_dir / "sf0.001" / "lineitem.parquet")
    fitted_models = queries.retrain_own_table(
        spark, str(data_dir / "sf0.001")
    ).collect()

    assert len(fitted_models) == items["l_suppkey"].nunique()
    for model in fitted_models:
        supplier_items = items[items["l_suppkey"] == model.l_suppkey]
        is_train, labels = (
            supplier_items["l_shipdate"] <= "2000-01-03"
        ).to_numpy(), supplier_items["l_extendedprice"].to_numpy()
        features = supplier_items[["l_quantity", "l_discount", "l_tax"]].to_numpy()
        scaled = (features - features[is_train].mean(axis=0)) / features[is_train].std(
            axis=0
        )
        design = np.column_stack(
            [
                np.ones(len(supplier_items)),
                scaled,
                pd.get_dummies(supplier_items["l_returnflag"]),
            ]
        )
        penalty = np.diag([0] + [1] * (design.shape[1] - 1))
        coefs = np.linalg.solve(
            design[is_train].T @ design[is_train] + penalty,
            labels[is_train] @ design[is_train],
        )
        squared_errors = (labels - design @ coefs) ** 2
        expected = [
            is_train.sum(),
            (~is_train).sum(),
            *(squared_errors[mask].mean() ** 0.5 for mask in (is_train, ~is_train)),
        ]
        assert list(model[3:]) == pytest.approx(expected, rel=1e-12)


def test_sample_estimator_scores_post_snapshot_rows_within_label_range(spark, data_dir):
    rows = pd.read_parquet(data_dir / "sf0.001" / "training_rows.parquet")
    rows = rows[np.isfinite(rows[["x1", "x2", "x3", "x4", "y"]]).all(axis=1)]
    is_post_snapshot = rows["committed_at"] > "2025-06-09 08:00:00Z"

    scored = queries.retrain_estimator(spark, str(data_dir / "sf0.001")).toPandas()
    assert sorted(scored["row_id"]) == sorted(rows["row_id"][is_post_snapshot])
    assert (
        scored["prediction"]
        .between(*rows["y"][~is_post_snapshot].agg(["min", "max"]))
        .all()
    )
