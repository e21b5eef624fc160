from snaptrain.operators.profiling import profile_columns
from tests.plans import sum_plan_metric
from tests.rows import values


def test_shuffle_bytes_per_value_do_not_grow_with_column_count(spark):
    df = spark.range(500, numPartitions=2).selectExpr(
        *(f"id + {n} AS v{n}" for n in range(20))
    )

    profile = profile_columns(df)

    assert sorted(map(tuple, profile.collect())) == sorted(
        (f"v{n}", n + 1, 500, 0, 500) for n in range(20)
    )
    assert 0 < sum_plan_metric(profile, "Exchange", "dataSize") / (500 * 20) < 50


def test_same_type_columns_are_profiled_separately_even_if_empty(spark):
    df = spark.sql(
        "VALUES ('a', array(0D), 'a', NULL), ('A', array(-0D), 'a', NULL), ('a ', NULL, NULL, NULL)"
    ).toDF("value", "count", "value", "position")

    assert values(profile_columns(df)) == [
        ("count", 2, 3, 1, 1),
        ("position", 4, 3, 3, 0),
        ("value", 1, 3, 0, 3),
        ("value", 3, 3, 1, 1),
    ]
    assert values(profile_columns(df.limit(0))) == sorted(
        (name, position, 0, 0, 0) for position, name in enumerate(df.columns, start=1)
    )
