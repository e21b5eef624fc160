"""Generate a small random workspace with frequent edge cases and data quality problems.

All data is synthetic, and the malformed names and patterns are intentional. Values are sampled
from small pools, so ties, collisions and exact boundary values are common.
"""

from random import Random

from tests.rows import at, batch, change, config, entry, example, request, run

_CONTAINERS = ["a-b", "a_b", "lake", "", "Läke"]
_PATHS = ["x", "x/", "/x", "x/y", "x-y", "/", "", "-a//b-/", " x"]
_ASSETS = [
    "lake-x-mltable",
    "lake-x-uri",
    "lake-x-mltable-old",
    "lake-x-y-mltable",
    "a-b-x-mltable",
    "shared:calendar",
    "dätä-\U0001f600-mltable",
    "dätä-￮-mltable",
    "long-" * 30 + "mltable",
    "",
]
_VERSIONS = ["1", "2", "10", "v1", "", "20250303080000", "20250310080000", "é"]
_PREFIXES = [
    "lake",
    "lake-x-mltable:1",
    "lake-x-uri:",
    "shared",
    "long-" * 7,
    "dätä-\U0001f600",
]
_TABLES = ["t/1", "t/2", "t/3", "T/1", ""]
_SLOTS = ["main", "extra", "", "a=b"]
_MODEL_GROUPS = ["aa", "aa", "aa", "ab", "m1", "m10", "a,b"]
_MODEL_GROUPS += ["m", "Up", "my_model", "", "ü\U0001f600", "a\rb"]
_ALLOW_LISTS = [
    "aa",
    "aa,ab,aa",
    "aa, ab",
    "m1",
    "Up,my_model",
    "",
    "aa,",
    "m1.*",
    "a.b|Up",
    "m10?",
    "a(,ab",
    "a)(a,*",
    ".*",
    "a,b",
    "ü.",
]
_TIMESTAMPS = [
    "20250101000000",
    "20250101000000",
    "20240229235959",
    "20250229000000",
    "9" * 14,
]
_EDGE_CASE_TIMESTAMPS = [
    "20250101000060",
    "20250101240000",
    "00000101000000",
    "15821010000000",
    "2025",
]
_SUFFIXES = ["x", "x", "x", "", "x\n", "x\ny", "x\r", "20260101000000_x"]
_STATUSES = ["Running"] * 4 + ["Completed"] * 4 + ["Failed"] * 4
_STATUSES += ["Canceled", "completed", "", None]
_WAIT_DURATIONS = ["30"] * 12 + [" 45 ", "+7", "-0", "0", "-5"]
_WAIT_DURATIONS += ["45m", "1.0", "", "1234567890", "٣", "5\n", None]


def generate_input_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    runs = _generate_runs(rng)
    return {
        "registrations": _with_duplicates(rng, _generate_requests(rng)),
        "datastores": [
            {"datastore": name, "container": container, "updated_at": at(days=400)}
            for name, container in [("a_b", "a-b"), ("by hand", None), ("LAKE", "lake")]
        ],
        "assets": _generate_assets(rng),
        "retrain_configs": _generate_configs(rng),
        "runs": runs,
        "batches": _generate_batches(rng),
        "status_events": _with_duplicates(rng, _generate_status_events(rng, runs)),
        "training_rows": _with_duplicates(rng, _generate_training_rows(rng)),
        "record_changes": _with_duplicates(rng, _generate_changes(rng)),
    }


def _maybe_null(rng: Random, value, null_rate: float = 0.1):
    return None if rng.random() < null_rate else value


def _random_timestamp(rng: Random):
    return at(
        rng.choice([0, 0, 1e-6, -1e-6]), days=rng.choice([0, 3, 5.9, 7, 14, 35, 42])
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_requests(rng: Random) -> list[dict]:
    return [
        request(
            request_id,
            _maybe_null(rng, rng.choice(_CONTAINERS)),
            _maybe_null(rng, rng.choice(_PATHS)),
            requested_at=at(
                rng.choice([0, 0.9, 0.999999]), rng.choice([0, 5.77, 7, 42])
            ),
            storage_account=_maybe_null(rng, rng.choice(["one", "two"])),
        )
        for request_id in range(-5, 120)
    ]


def _generate_assets(rng: Random) -> list[dict]:
    return [
        entry(
            name,
            version,
            _maybe_null(rng, _random_timestamp(rng), 0.25),
            kind=rng.choice(["pinned", "pinned", "live"]),
            table_uri=rng.choice([_TABLES[index % 3]] * 9 + [*_TABLES, "no data"]),
            registered_at=_random_timestamp(rng),
        )
        for index, name in enumerate(_ASSETS)
        for version in _VERSIONS
        if rng.random() < 0.7
    ]


def _generate_configs(rng: Random) -> list[dict]:
    def random_watch_entry():
        slot = rng.choice(_SLOTS[:2] * 3 + _SLOTS)
        asset = rng.choice(_ASSETS * 2 + _PREFIXES)
        return _maybe_null(
            rng, (_maybe_null(rng, slot, 0.02), _maybe_null(rng, asset, 0.02)), 0.02
        )

    def random_watch_list():
        return [random_watch_entry() for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 3]))]

    return [
        config(
            config_id,
            _maybe_null(rng, random_watch_list(), 0.04),
            model_groups=_maybe_null(rng, rng.choice(_ALLOW_LISTS), 0.45),
            data_version=_maybe_null(
                rng, rng.choice([*_VERSIONS, "unknown", "a:b"]), 0.7
            ),
            refresh_timeout=rng.choice(_WAIT_DURATIONS[:12] * 2 + _WAIT_DURATIONS),
            refresh_delay=rng.choice(_WAIT_DURATIONS[:12] * 2 + _WAIT_DURATIONS),
        )
        for config_id in [-(2**63), *range(110), 2**63 - 1]
    ]


def _generate_runs(rng: Random) -> list[dict]:
    def random_input_path():
        versioned_path = f"{rng.choice(_ASSETS)}:{rng.choice([*_VERSIONS, 'unknown'])}"
        return _maybe_null(
            rng, rng.choice([versioned_path] * 9 + [rng.choice(_ASSETS)]), 0.05
        )

    def random_run_name():
        timestamp = rng.choice(
            _TIMESTAMPS[:4] * 3 + _TIMESTAMPS + _EDGE_CASE_TIMESTAMPS
        )
        return f"{rng.choice(_MODEL_GROUPS)}_{timestamp}_{rng.choice(_SUFFIXES)}"

    run_ids = ["", "\U0001f600", "￮", *(f"r{index}" for index in range(300))]
    input_pool = [
        {slot: random_input_path() for slot in _SLOTS if rng.random() < 0.7}
        for _ in range(60)
    ]
    cyclic_parents = {"r10": "r10", "r20": "r22", "r21": "r20", "r22": "r21"}
    settings = ['{"rate": 0.2}', "{}", "not json", "[]"]
    runs = []
    for index, run_id in enumerate(run_ids):
        inputs = rng.choice([*input_pool, {}])
        parent = rng.choice(
            [run_ids[index - 1]] * 12 + [rng.choice(run_ids), "purged", None]
        )
        runs.append(
            run(
                run_id,
                _maybe_null(rng, random_run_name(), 0.03),
                list_pos=rng.randrange(-50, 500),
                inputs=_maybe_null(
                    rng, dict(rng.sample(list(inputs.items()), len(inputs))), 0.05
                ),
                created_at=_random_timestamp(rng),
                parent_run_id=cyclic_parents.get(run_id, parent),
                batch_id=_maybe_null(rng, rng.randrange(100), 0.2),
                experiment=_maybe_null(rng, rng.choice(["", ' "quoted"\\ \n '])),
                compute_target=_maybe_null(rng, rng.choice(["cpu", "CPU", ""])),
                run_settings=_maybe_null(rng, rng.choice(settings)),
            )
        )
    return runs


def _generate_batches(rng: Random) -> list[dict]:
    return [
        batch(
            batch_id,
            config_id=rng.randrange(120),
            asset_version=_maybe_null(rng, rng.choice(_VERSIONS)),
            started_at=at(
                rng.choice([0, 0, 10, -1e-6]), days=rng.choice([0] * 6 + [14])
            ),
            timeout_s=rng.choice([100, 100, 100, 45, 30, 0, -1, -20]),
            delay_s=rng.choice([10, 10, 10, 10, 25, 1, 1000, 0, -10]),
        )
        for batch_id in range(-3, 95)
    ]


def _generate_status_events(rng: Random, runs: list[dict]) -> list[dict]:
    def random_event_count(run_id):
        return 150 if run_id == "r5" else rng.choice([0, 1, 3, 4, 6])

    sequence_numbers = [-(2**63), -65, -1, *range(200), 2**63 - 1]
    return [
        {
            "run_id": run_id,
            "seq": seq,
            "event_ts": at(rng.randrange(-10, 70, 5) + rng.choice([0, 0, 1e-6])),
            "received_at": _random_timestamp(rng),
            "status": rng.choice(_STATUSES),
        }
        for run_id in ["purged", *(row["run_id"] for row in runs)]
        for seq in rng.sample(sequence_numbers, random_event_count(run_id))
    ]


def _generate_training_rows(rng: Random) -> list[dict]:
    def maybe_corrupt(value: float):
        return rng.choice(
            [value] * 60 + [None, float("nan"), float("inf"), float("-inf")]
        )

    rows = []
    for row_id in range(900):
        group = _maybe_null(rng, rng.choice(_MODEL_GROUPS))
        x1 = 0.1 if group == "m10" else round(rng.gauss(5, 2), 1)
        x2 = rng.gauss(0, 1)
        x3 = float(rng.randrange(3))
        x4 = rng.expovariate(0.02)
        rows.append(
            example(
                maybe_corrupt(x1),
                maybe_corrupt(
                    3 + 2 * x1 if group == "ab" else x1 - x2 + rng.gauss(0, 1)
                ),
                row_id=row_id % 800,
                table_uri=rng.choice(_TABLES[:2] * 4 + _TABLES),
                committed_at=_random_timestamp(rng),
                model_group=group,
                x2=maybe_corrupt(x2),
                x3=maybe_corrupt(x3),
                x4=maybe_corrupt(x4),
                converted=_maybe_null(rng, group == "m1" or x2 + rng.gauss(0, 1) > 0),
            )
        )
    return rows


def _generate_changes(rng: Random) -> list[dict]:
    return [
        change(
            change_id,
            rng.randrange(-2, 12),
            rng.choice(
                ["insert", "update", "update", "delete", "delete", "DELETE", ""]
            ),
            table_uri=rng.choice(_TABLES),
            committed_at=_random_timestamp(rng),
            tier=rng.choice(["gold", "gold", "gold ", None]),
            quantity=rng.choice([1, -1, None]),
            note=rng.choice(["", None]),
        )
        for change_id in rng.sample(range(-100, 1000), 350)
    ]
