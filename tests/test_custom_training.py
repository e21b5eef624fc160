import json

import numpy as np
import pytest

from snaptrain.plans import models
from snaptrain.plans.retraining import RUN_MODELS, retrain_models
from snaptrain.plans.submission import Submission
from snaptrain.queries.models import retrain_custom_trainer
from snaptrain.queries.retraining_sql import RETRAIN_PLAN
from snaptrain.sources.tables import STATUS_EVENTS
from snaptrain.training import custom
from snaptrain.training.moments import Moments
from snaptrain.training.packing import Serializer
from snaptrain.training.summaries import summarize_feeds
from snaptrain.training.trainer import GradientDescentTrainer, Trainer
from tests.comparison import assert_matches_sql
from tests.rows import TIMESTAMP, at, change, config, entry, example, run, values

WATCHED_ASSETS = [("main", "train")]
CATALOG = [
    entry("train", "v2"),
    entry("live", "1", None),
    entry("lookup", "1", at(5), table_uri="keyed"),
]


def _make_listing_trainer() -> Trainer:
    class ListingTrainer(Trainer):
        """Stub trainer whose model lists its inputs. Raises on the sentinel labels 666 and 13."""

        row_columns = ("y",)
        record_columns = ("record_id", "tier")
        summary_settings = ("scale",)

        def summarize_rows(self, rows, settings):
            if (rows["y"] == 666).any():
                raise ValueError("bad row")
            return (rows["y"] * settings.get("scale", 1)).tolist()

        def summarize_records(self, records):
            return [
                f"{record.record_id}:{record.tier}" for record in records.itertuples()
            ]

        def merge(self, left, right):
            return left + right

        def fit(self, run):
            if 13 in run.rows[run.main_slot]:
                raise ArithmeticError("bad fit")
            inputs_by_slot = {
                slot: sorted(summary)
                for slot, summary in (run.rows | run.records).items()
            }
            return {"settings": run.settings, **inputs_by_slot}

    return ListingTrainer()


def test_trainer_receives_settings_and_snapshot_of_each_input(workspace_with, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    inputs = {
        "main": "train:v1",
        "all": "live:1",
        "tiers": "lookup:1",
        "gone": "x:1",
        "none": None,
    }
    workspace = workspace_with(
        retrain_configs=[config(1, WATCHED_ASSETS), config(2, WATCHED_ASSETS)],
        runs=[
            run("template", inputs=inputs, run_settings='{"scale": 10, "note": ["a"]}')
        ],
        assets=CATALOG,
        training_rows=[
            *(example(0, y) for y in (1, 2, 2, 3, 4)),
            example(0, 5, committed_at=at(1)),
            example(0, 6, model_group="other"),
        ],
        record_changes=[
            change(1, 1, "insert", tier="old"),
            change(2, 1, "update", 5, tier="then"),
            change(3, 1, "update", 6, tier="later"),
            change(4, 2, "insert", tier="deleted"),
            change(5, 2, "delete", 1),
        ],
    )

    saved_models = values(
        models.train_with(workspace, _make_listing_trainer()), "model"
    )

    main_labels = [10, 20, 20, 30, 40]
    expected_inputs = {
        "main": main_labels,
        "all": [*main_labels, 50],
        "tiers": ["1:then"],
    }
    assert (
        list(map(json.loads, saved_models))
        == [{"settings": {"scale": 10, "note": ["a"]}, **expected_inputs}] * 2
    )


def test_failures_are_isolated_per_group(workspace_with):
    labels = {"fine": 1, "badrow": 666, "badfit": 13, "badsettings": 1}
    settings = {"badsettings": "{"}
    workspace = workspace_with(
        retrain_configs=[config(1, WATCHED_ASSETS)],
        runs=[
            run(
                g,
                f"{g}_{TIMESTAMP}_x",
                inputs={"main": "train:v1"},
                run_settings=settings.get(g),
            )
            for g in [*labels, "nodata"]
        ],
        assets=CATALOG,
        training_rows=[example(0, y, model_group=group) for group, y in labels.items()],
    )

    models.train_with(workspace, _make_listing_trainer())

    results = values(
        workspace.read(models.CUSTOM_MODELS), "group_name", "status", "error"
    )
    assert [
        (group, status, error and error.split(":")[0])
        for group, status, error in results
    ] == [
        ("badfit", "Failed", "ArithmeticError"),
        ("badrow", "Failed", "ValueError"),
        ("badsettings", "Failed", "JSONDecodeError"),
        ("fine", "Completed", None),
        ("nodata", "Failed", "KeyError"),
    ]


def test_retraining_job_accepts_custom_trainer(workspace_with):
    labels = {"fine": 1, "badfit": 13}
    workspace = workspace_with(
        retrain_configs=[config(1, WATCHED_ASSETS)],
        runs=[
            run(group, f"{group}_{TIMESTAMP}_x", inputs={"main": "train:v1"})
            for group in labels
        ],
        assets=CATALOG,
        training_rows=[example(0, y, model_group=group) for group, y in labels.items()],
    )

    outcomes_df = retrain_models(
        workspace, Submission(at(days=1)), _make_listing_trainer()
    )

    assert values(outcomes_df) == [(1, "failed", "v2", 2, 1, ["badfit"])]
    assert values(workspace.read(RUN_MODELS), "model") == [
        '{"main": [1.0], "settings": {}}',
        None,
    ]
    status_events = values(workspace.read(STATUS_EVENTS), "status", "event_ts")
    assert status_events == [("Completed", at(days=1)), ("Failed", at(days=1))]


def test_gradient_descent_predicts_held_out_rows(workspace_with):
    rng = np.random.default_rng(4)
    features = rng.normal(size=(400, 4)) * [1, 10, 0, 0.1] + 3
    labels = features @ [2, -1, 0, 5] + 7 + rng.normal(scale=0.1, size=400)
    inputs = {"main": "train:v1", "holdout": "test:1"}
    workspace = workspace_with(
        retrain_configs=[config(1, WATCHED_ASSETS)],
        runs=[run("a", inputs=inputs, run_settings='{"rate": 0.3}')],
        assets=[*CATALOG, entry("test", "1", table_uri="test")],
        training_rows=[
            example(
                x1, y, x2=x2, x3=x3, x4=x4, table_uri="test" if i < 100 else "table"
            )
            for i, ((x1, x2, x3, x4), y) in enumerate(zip(features, labels))
        ]
        + [example(np.nan, None)],
    )

    models_df = models.train_with(workspace, GradientDescentTrainer())

    (model,) = map(json.loads, values(models_df, "model"))
    assert model["n_rows"] == 300
    assert model["weights"] == pytest.approx([2, -1, 0, 5], abs=0.15)
    residuals = labels[:100] - model["intercept"] - features[:100] @ model["weights"]
    assert model["rmse"]["holdout"] == pytest.approx(np.sqrt(np.mean(residuals**2)))
    assert model["rmse"]["holdout"] < 0.12


def test_serialized_summary_excludes_class_definition(workspace_with, monkeypatch):
    workspace = workspace_with(
        retrain_configs=[config(1, WATCHED_ASSETS)],
        runs=[run("a", inputs={"main": "train:v1"})],
        assets=CATALOG,
        training_rows=[example(x1, 2 * x1, x2=0, x3=0, x4=0) for x1 in range(9)],
    )
    summary_sizes = []

    def summarize_and_record_sizes(*args):
        summaries_df = summarize_feeds(*args)
        summary_sizes.extend(map(len, values(summaries_df, "summary")))
        return summaries_df

    monkeypatch.setattr(custom, "summarize_feeds", summarize_and_record_sizes)
    models_df = models.train_with(workspace, GradientDescentTrainer())

    (model,) = map(json.loads, values(models_df, "model"))
    assert model["weights"] == pytest.approx([2, 0, 0, 0])
    assert max(summary_sizes) < 1000


def test_serializer_round_trips_classes_not_referenced_by_trainer():
    class UnregisteredSummary:
        size = 3

    serializer = Serializer(GradientDescentTrainer())

    moments, summary = serializer.unpack(
        serializer.pack([Moments.of(np.ones((2, 1))), UnregisteredSummary()])
    )
    assert (type(moments), moments.n_rows, summary.size) == (Moments, 2, 3)


def test_every_planned_group_produces_model_or_error(spark, awkward_dir):
    models_df = retrain_custom_trainer(spark, awkward_dir)

    columns = ["config_id", "group_name", "asset_version", "parent_run_id"]
    plan_sql = f"SELECT {', '.join(columns)} FROM ({RETRAIN_PLAN})"
    assert_matches_sql(models_df.select(columns), plan_sql, awkward_dir)
    outcomes_df = models_df.selectExpr(
        "status", "model IS NOT NULL", "error IS NOT NULL"
    ).distinct()
    assert values(outcomes_df) == [("Completed", True, False), ("Failed", False, True)]
