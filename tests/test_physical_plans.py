"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from thermolake.cli import all_plans
from thermolake.operators.routing import filter_by_id
from thermolake.operators.watermarks import classify_lateness
from thermolake.sources.catalog import explain_query
from thermolake.sources.records import parse_line_readings
from thermolake.sources.tables import LINES, stored_readings

# Expected shuffle count per plan. Shuffles after the first move only aggregates or results.
EXPECTED_SHUFFLES = {
    "tumbling_minimum": 1,
    "tumbling_stats": 1,
    "tumbling_stats_sql": 1,
    "sliding_minimum": 1,
    "local_day_windows": 1,
    "coldest_reading": 1,
    "moving_average": 1,
    "moving_average_sql": 1,
    "jump_alerts": 1,
    "jump_alerts_from_zero": 1,
    "lateness_classes": 1,
    "rise_alerts": 2,
    "high_temperature_episodes": 2,
    "window_hottest_sensors": 2,
    "id_word_stats": 2,
    "session_windows": 3,
    "silence_alerts": 3,
    "rolling_field_minimum": 3,
    "average_changelog": 3,
    "top_two_changelog": 3,
}


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_is_parallel_and_jvm_only_with_expected_shuffles(
    spark, stored_tables, tiny_slices, name
):
    plan = explain_query(all_plans()[name](spark, stored_tables))
    assert count_operators(plan, "Exchange") == EXPECTED_SHUFFLES[name]
    assert not re.search(
        "SinglePartition|Cartesian|Broadcast|Python|InArrow|InPandas", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, stored_tables):
    plan = explain_query(
        filter_by_id(stored_readings(spark, stored_tables), "s1").select("temperature")
    )
    assert "EqualTo(id,s1)" in plan
    assert "LessThanOrEqual(epoch_s,9999999999)" in plan
    assert "ReadSchema: struct<id:string,epoch_s:bigint,temperature:double>" in plan


def test_id_filter_is_applied_before_line_parsing(spark, stored_tables):
    plan = explain_query(
        filter_by_id(parse_line_readings(LINES.read(spark, stored_tables)), "s1")
    )
    assert plan.count("RLIKE") == 1
    assert plan.index("= s1") < plan.index("RLIKE")


def test_watermark_on_dense_feed_requires_no_shuffle(spark):
    readings_df = spark.range(1000).selectExpr("id AS seq", "id div 50 AS epoch_s")
    assert (
        count_operators(explain_query(classify_lateness(readings_df)), "Exchange") == 0
    )


def test_count_and_mean_share_one_window_and_one_scan(
    spark, stored_tables, tiny_slices
):
    plan = explain_query(all_plans()["moving_average"](spark, stored_tables))
    assert count_operators(plan, "Window") == count_operators(plan, "Scan") == 1


def test_rank_limit_is_applied_before_each_shuffle(spark, stored_tables):
    plan = explain_query(all_plans()["window_hottest_sensors"](spark, stored_tables))
    assert len(re.findall(r"row_number\(\), \d, Partial", plan)) == 2
