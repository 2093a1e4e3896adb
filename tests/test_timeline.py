import bisect
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tests.building import create_df, collect_sorted
from thermolake import settings
from thermolake.operators import event_time
from thermolake.operators.search import with_bucket_index
from thermolake.operators.timeline import (
    CONTEXT_COLUMN,
    SLICE_COLUMN,
    in_event_order,
    drop_context_rows,
)
from thermolake.sources.catalog import explain_query

SENSOR_WINDOW_SPEC = "PARTITION BY id ORDER BY epoch_s, seq"


def create_skewed_readings(spark, size):
    """Create readings where one hot sensor has a third of the rows, all with the same timestamp."""
    return spark.range(size).selectExpr(
        "id * id AS seq",
        "if(id % 3 = 0, 'hot', string(id % 5000)) AS id",
        "if(id % 3 = 0, 7, pmod(hash(id), 100)) AS epoch_s",
        "pmod(hash(id, 1), 1000) AS value",
    )


def assert_same_rows(left, right):
    assert (
        left.toArrow().sort_by("seq").to_pylist()
        == right.toArrow().sort_by("seq").to_pylist()
    )


def test_hot_key_with_constant_timestamp_is_split_into_small_slices(spark):
    slices = in_event_order(create_skewed_readings(spark, 300_000)).cut(lookback=2)
    slice_stats = (
        slices.rows.groupBy("id", SLICE_COLUMN)
        .agg(F.count("*"), F.count_if(CONTEXT_COLUMN))
        .collect()
    )

    assert max(size for _, _, size, _ in slice_stats) < 300_000 / 50
    assert sum(context_count for _, _, _, context_count in slice_stats) < 300_000 / 25
    assert {
        slice_id for sensor_id, slice_id, _, _ in slice_stats if sensor_id != "hot"
    } == {0}


@pytest.mark.parametrize(
    ("size", "lookback"), [(0, 1), (1, 2), (60, 1), (60, 3), (9000, 40)]
)
def test_lag_and_lead_across_slices_match_per_sensor_window(
    spark, tiny_slices, size, lookback
):
    readings_df = create_skewed_readings(spark, size)
    slices = in_event_order(readings_df).cut(lookback)
    lagged_df = slices.rows.withColumn(
        "back", F.lag("value", lookback).over(slices.window)
    )
    assert_same_rows(
        drop_context_rows(lagged_df.withColumn("next_seq", slices.successor("seq"))),
        readings_df.selectExpr(
            "*",
            f"lag(value, {lookback}) OVER ({SENSOR_WINDOW_SPEC}) AS back",
            f"lead(seq) OVER ({SENSOR_WINDOW_SPEC}) AS next_seq",
        ),
    )


def test_running_aggregates_are_correct_across_thousands_of_slices(spark):
    readings_df = create_skewed_readings(spark, 30_000)
    slices = in_event_order(readings_df).cut(slices=20_000)

    assert slices.rows.select(SLICE_COLUMN).distinct().count() > 5000
    assert_same_rows(
        slices.running({"value": F.sum}),
        readings_df.withColumn(
            "value", F.expr(f"sum(value) OVER ({SENSOR_WINDOW_SPEC})")
        ),
    )


def test_query_plan_contains_each_bucket_boundary_once(spark):
    boundaries = list(range(700_000, 701_000, 10))
    df = spark.range(699_990, 701_020).toDF("n")
    bucketed_df = with_bucket_index(df, "place", F.col("n"), boundaries, LongType())

    assert explain_query(bucketed_df).count("700500") == 1
    assert all(
        bucket == bisect.bisect_right(boundaries, n)
        for n, bucket in collect_sorted(bucketed_df)
    )


@pytest.mark.parametrize("start_s", [None, -3])
@pytest.mark.parametrize(
    ("seconds", "max_steps", "operator"),
    [(20, 100, "BroadcastHashJoin"), (20, 10, "Window"), (5000, 10_000, "Window")],
)
def test_prior_max_event_time_via_broadcast_join_and_sliced_window(
    spark, configure, monkeypatch, capsys, start_s, seconds, max_steps, operator
):
    configure(settings.MIN_ROWS_PER_SLICE_KEY, 3)
    monkeypatch.setattr(event_time, "MAX_STEPS", max_steps)
    rng, running_max, expected = random.Random(0), start_s, []
    for step in range(-500, 500):
        epoch_s = (
            None
            if step % 50 < 12
            else step * seconds // 1000 - rng.choice([0, 0, 1, 9])
        )
        expected.append((step * 2**40, epoch_s, running_max))
        running_max = max(
            (value for value in (running_max, epoch_s) if value is not None),
            default=None,
        )
    readings_df = create_df(
        spark, "seq BIGINT, epoch_s BIGINT", rng.sample(expected, len(expected))
    )

    result_df = event_time.with_prior_max_event_time(readings_df, start_s)
    result_df.explain()

    assert operator in capsys.readouterr().out
    assert collect_sorted(result_df) == expected
