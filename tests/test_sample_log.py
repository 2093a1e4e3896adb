"""Operator tests on a small sample log with hand-computed expected results."""

import pytest

from tests.building import collect_sorted
from thermolake.operators import (
    aggregates,
    alerts,
    ranking,
    routing,
    sessions,
    tokens,
    windows,
)
from thermolake.operators.timeline import in_arrival_order, in_event_order
from thermolake.operators.watermarks import LatenessPolicy, classify_lateness
from thermolake.sources.files import create_lines, create_readings

T0 = 1547718000

# Twelve readings from four sensors, in arrival order.
SAMPLE_LOG = [
    ("sensor_1", 1547718199, 35.8),
    ("sensor_6", 1547718201, 15.4),
    ("sensor_7", 1547718202, 6.7),
    ("sensor_10", 1547718205, 38.1),
    ("sensor_1", 1547718206, 35.9),
    ("sensor_6", 1547718207, 15.5),
    ("sensor_7", 1547718208, 6.8),
    ("sensor_10", 1547718209, 38.2),
    ("sensor_1", 1547718206, 34.9),
    ("sensor_1", 1547718207, 36.9),
    ("sensor_1", 1547718208, 32.9),
    ("sensor_1", 1547718209, 38.9),
]


@pytest.fixture(scope="module")
def log(spark):
    readings_df = create_readings(spark, SAMPLE_LOG).persist()
    yield readings_df
    readings_df.unpersist()


@pytest.fixture
def first_sensor(log):
    return routing.filter_by_id(log, "sensor_1")


def test_coldest_reading_per_sensor(log):
    columns = ("id", "min_temperature", "coldest_seq", "max_epoch_s")
    assert collect_sorted(aggregates.coldest(log), *columns) == [
        ("sensor_1", 32.9, 11, T0 + 209),
        ("sensor_10", 38.1, 4, T0 + 209),
        ("sensor_6", 15.4, 2, T0 + 207),
        ("sensor_7", 6.7, 3, T0 + 208),
    ]


def test_ten_second_tumbling_windows(first_sensor):
    columns = ("bigint(window_end)", "id_cnt", "temp_avg", "bigint(ts_min)")
    assert collect_sorted(windows.tumbling_stats(first_sensor), *columns) == [
        (T0 + 200, 1, 35.8, T0 + 199),
        (T0 + 210, 5, pytest.approx(35.9), T0 + 206),
    ]


def test_sliding_windows_with_negative_offset(first_sensor):
    windows_df = windows.sliding_extremes(
        first_sensor, size_s=10, slide_s=5, offset_s=-2
    )
    assert collect_sorted(
        windows_df, f"window_start - {T0}", "reading_count", "min_temperature"
    ) == [
        (193, 1, 35.8),
        (198, 4, 34.9),
        (203, 5, 32.9),
        (208, 2, 32.9),
    ]


def test_moving_average(first_sensor):
    moving_avg_df = windows.moving_average(in_event_order(first_sensor))
    means = [mean for _, mean in collect_sorted(moving_avg_df, "seq", "temp_avg")]
    assert means == pytest.approx([35.8, 35.85, 35.533333, 35.9, 34.9, 36.233333])


def test_session_windows_with_five_second_gap(log):
    columns = ("id", f"session_start - {T0}", f"session_end - {T0}", "reading_count")
    assert collect_sorted(sessions.sessions(log, gap_s=5), *columns) == [
        ("sensor_1", 199, 204, 1),
        ("sensor_1", 206, 214, 5),
        ("sensor_10", 205, 214, 2),
        ("sensor_6", 201, 206, 1),
        ("sensor_6", 207, 212, 1),
        ("sensor_7", 202, 207, 1),
        ("sensor_7", 208, 213, 1),
    ]


def test_temperature_jump_alerts(log):
    timeline = in_arrival_order(log)
    columns = ("seq", "last_temperature", "new_temperature")
    assert collect_sorted(alerts.jumps(timeline)) == []
    assert collect_sorted(alerts.jumps(timeline, 3), *columns) == [
        (11, 36.9, 32.9),
        (12, 32.9, 38.9),
    ]
    assert collect_sorted(alerts.jumps(timeline, initial=0.0), "seq") == [
        (1,),
        (2,),
        (4,),
    ]


def test_rising_temperature_alerts(log):
    assert collect_sorted(
        alerts.find_rising_runs(in_event_order(log)), "id", f"due - {T0}"
    ) == [
        ("sensor_1", 219),
        ("sensor_10", 219),
        ("sensor_6", 217),
        ("sensor_7", 218),
    ]


def test_filter_by_temperature_tags(log):
    tagged_df = routing.tag_by_temperature(log)
    assert collect_sorted(routing.filter_by_tags(tagged_df, routing.LOW), "seq") == [
        (2,),
        (3,),
        (6,),
        (7,),
    ]
    assert routing.filter_by_tags(tagged_df, routing.HIGH).count() == 8
    assert routing.filter_by_tags(tagged_df, routing.HIGH, routing.LOW).count() == 12


def test_top_two_temperatures_per_sensor(log):
    assert collect_sorted(
        ranking.top_two(routing.filter_by_id_prefix(log, "sensor_1"))
    ) == [
        ("sensor_1", 38.9, 36.9),
        ("sensor_10", 38.2, 38.1),
    ]


def test_lateness_classification_depends_on_policy(log):
    strict_policy = LatenessPolicy(window_s=1, delay_s=0, allowed_lateness_s=2)
    assert set(collect_sorted(classify_lateness(log), "lateness")) == {("on_time",)}
    late_df = classify_lateness(log, strict_policy).where("lateness <> 'on_time'")
    assert collect_sorted(late_df, "seq", "lateness") == [
        (9, "late_dropped"),
        (10, "late_accepted"),
        (11, "late_accepted"),
    ]


def test_word_count_with_mixed_type_input(spark):
    lines_df = create_lines(spark, [1.0, 35, "abc 35"])
    assert collect_sorted(tokens.count_words(lines_df, "line")) == [
        ("1.0", 1),
        ("35", 2),
        ("abc", 1),
    ]
