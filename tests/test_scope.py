import pytest

from snaptrain.operators import configs, scope
from snaptrain.operators.runs import filter_default_group_runs
from snaptrain.operators.scope_index import MAX_LISTED_PREFIX_HASHES, with_profile
from snaptrain.plans import submission
from snaptrain.plans.errors import JobError
from snaptrain.sources.tables import ASSETS, RETRAIN_CONFIGS, RUNS
from tests.rows import INPUTS, TIMESTAMP, at, config, entry, run, values


def _read_configs_and_runs(workspace):
    return workspace.read(RETRAIN_CONFIGS), workspace.read(RUNS)


def test_default_group_filter_enforces_naming_convention(workspace_with):
    valid_names = [
        f"a,b_{TIMESTAMP}_",
        f"m1_{TIMESTAMP}_x\n",
        f"model_{TIMESTAMP}_\r_x",
    ]
    invalid_names = [
        f"{group}_{TIMESTAMP}_x"
        for group in ("m", "Model", "my-model", "my_model", " ab")
    ]
    invalid_names += [
        f"model_{TIMESTAMP}",
        f"model_{TIMESTAMP}0_x",
        f"model_{TIMESTAMP}_x\n\n",
        "",
        None,
    ]
    workspace = workspace_with(
        runs=[run(repr(name), name) for name in valid_names + invalid_names]
    )

    assert (
        values(filter_default_group_runs(workspace.read(RUNS)), "display_name")
        == valid_names
    )


def test_scope_requires_matching_group_and_all_watched_assets(workspace_with):
    workspace = workspace_with(
        retrain_configs=[config(1, model_groups="model")],
        runs=[
            run("good"),
            run("extra input", inputs=INPUTS | {"lookup": None}),
            run("same prefix", inputs=INPUTS | {"training_data": "train_old:v1"}),
            run("other group", f"other_{TIMESTAMP}_abc"),
            run("other asset", inputs=INPUTS | {"training_data": "wrong:v1"}),
            run("null path", inputs=INPUTS | {"training_data": None}),
            run("missing slot", inputs={"training_data": "train:v1"}),
            run("no inputs", inputs=None),
        ],
    )

    in_scope_df = scope.filter_in_scope(*_read_configs_and_runs(workspace))
    assert values(in_scope_df, "run_id") == ["extra input", "good", "same prefix"]


def test_watched_asset_prefix_can_include_version(workspace_with):
    paths = ["lake://t:2024", "lake://t:2025", "lake://t:3", "lake://t"]
    prefixes = ["lake://t:2025", "lake://t:", "lake://t", ""]
    workspace = workspace_with(
        retrain_configs=[
            config(i, [("s", prefix)]) for i, prefix in enumerate(prefixes)
        ],
        runs=[run(path, inputs={"s": path}) for path in paths],
    )

    counts_df = scope.scope_counts(*_read_configs_and_runs(workspace))
    assert values(counts_df, "config_id", "n_in_scope") == [
        (0, 1),
        (1, 3),
        (2, 4),
        (3, 4),
    ]


@pytest.mark.parametrize("n_unrelated", [0, 400, MAX_LISTED_PREFIX_HASHES + 1])
def test_stems_keep_version_only_for_paths_matching_versioned_prefix(
    workspace_with, n_unrelated
):
    paths = ["orders:2025", "orders:3", "other:2025", "bare", None]
    unrelated_configs = [
        config(n + 2, [("s", f"unrelated{n}:2025")]) for n in range(n_unrelated)
    ]
    workspace = workspace_with(
        retrain_configs=[config(1, [("s", "orders:20")]), *unrelated_configs],
        runs=[run(str(path), inputs={"s": path}) for path in paths],
    )

    stems = values(with_profile(*_read_configs_and_runs(workspace)), "stems")
    assert stems == [["bare"], ["orders:"], ["orders:2025"], ["other:"], [None]]
    assert values(
        scope.filter_in_scope(*_read_configs_and_runs(workspace)), "run_id"
    ) == ["orders:2025"]


@pytest.mark.parametrize("select", [scope.filter_model_groups, scope.filter_in_scope])
def test_allow_lists_match_full_group_names(workspace_with, select):
    groups = ["modelA", "modelB", "m1", "m10", "my_model", ""]
    expected = {
        "modelA,modelB,modelA": ["modelA", "modelB"],
        "m1, m10": ["m1"],
        "m10?": ["m1", "m10"],
        "m1.*,m10": ["m1", "m10"],
        "m1|my_model": ["m1", "my_model"],
        "(?i)MODELA": ["modelA"],
        "m1(,m1)(0,\\Qm1,my_model": ["my_model"],
        "": [""],
    }
    workspace = workspace_with(
        retrain_configs=[
            config(i, model_groups=patterns) for i, patterns in enumerate(expected)
        ],
        runs=[run(group, f"{group}_{TIMESTAMP}_x") for group in groups],
    )

    assert values(
        select(*_read_configs_and_runs(workspace)), "config_id", "group_name"
    ) == [
        (i, group)
        for i, matched_groups in enumerate(expected.values())
        for group in matched_groups
    ]


def test_empty_watch_list_matches_all_runs_and_null_matches_none(workspace_with):
    workspace = workspace_with(
        retrain_configs=[config(1, []), config(2, None), config(3, [None])],
        runs=[run("a"), run("b", None, inputs=None)],
    )

    consumers_df = scope.filter_all_assets(*_read_configs_and_runs(workspace))
    assert values(consumers_df, "config_id", "run_id") == [(1, "a"), (1, "b")]


def test_selects_latest_in_scope_run_as_template(workspace_with):
    workspace = workspace_with(
        retrain_configs=[config(1)],
        runs=[
            run("older", "plain_20231115120000_abc", created_at=at(5)),
            run("newer", "plain_20231115130000_def"),
            run("out of scope", "plain_20231115140000_x", inputs={}),
            run("listed second", f"tied_{TIMESTAMP}_x", list_pos=9),
            run(
                "listed first",
                f"tied_{TIMESTAMP}_x",
                list_pos=2,
                inputs=INPUTS | {"more": "x:1"},
            ),
            run("real date", f"nines_{TIMESTAMP}_x"),
            run("no date", "nines_99999999999999_x"),
        ],
    )

    templates_df = scope.select_group_templates(*_read_configs_and_runs(workspace))
    assert values(
        templates_df, "run_id", "n_candidates", "tied", "hides_later_run"
    ) == [
        ("listed first", 2, True, False),
        ("newer", 2, False, True),
        ("no date", 2, False, False),
    ]


def test_empty_scope_error_does_not_block_other_configs(workspace_with, caplog):
    workspace = workspace_with(
        retrain_configs=[config(1), config(2, [("s", "x")])], runs=[run("a")]
    )

    counts_df = submission.check_scopes(workspace)

    assert values(counts_df) == [(1, 1, 1, 1, False), (2, 1, 0, 0, True)]
    assert values(workspace.read(submission.EMPTY_SCOPES)) == [(2, "no_scope")]
    assert "nothing to retrain" in caplog.text
    with pytest.raises(JobError):
        submission.check_scopes(workspace, strict=True)


def test_casts_timeout_and_delay_and_quarantines_invalid_configs(workspace_with):
    workspace = workspace_with(
        retrain_configs=[
            config(1),
            config(2, [], refresh_timeout=" 0 ", refresh_delay="+1"),
            config(3, None, refresh_timeout="45m"),
            config(4, [("slot", None)]),
            config(5, refresh_timeout="9999999999"),
            config(6, refresh_delay="0"),
        ]
    )

    validated_df = submission.check_configs(workspace)

    assert values(validated_df.filter("is_valid"), "timeout_s", "delay_s") == [
        (0, 1),
        (3600, 30),
    ]
    assert values(
        workspace.read(submission.REJECTED_CONFIGS), "config_id", "problem"
    ) == [
        (3, "no_watch_list"),
        (4, "bad_watch_entry"),
        (5, "bad_timeout"),
        (6, "bad_delay"),
    ]


def test_version_defaults_to_latest_common_to_all_assets(workspace_with):
    workspace = workspace_with(
        retrain_configs=[
            config(1),
            config(2, data_version="2"),
            config(3, [("s", "trai")]),
        ],
        assets=[entry("train", "1"), entry("train", "2"), entry("val", "1")],
    )

    resolved_df = configs.resolve_config_versions(
        *map(workspace.read, (RETRAIN_CONFIGS, ASSETS))
    )
    assert values(resolved_df) == [
        (1, "1", "latest", 1, True),
        (2, "2", "given", 1, False),
        (3, None, "none", 0, False),
    ]
