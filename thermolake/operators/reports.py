"""Daily summary report per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermolake.functions.columns import null_as_false
from thermolake.functions.times import LOCAL_OFFSET_S, local_day
from thermolake.operators.alerts import JUMP_THRESHOLD_DEGREES, is_jump
from thermolake.operators.grouping import before
from thermolake.operators.ranking import second_or_default
from thermolake.operators.routing import HIGH_THRESHOLD_DEGREES
from thermolake.operators.sessions import SESSION_GAP_S
from thermolake.operators.timeline import CONTEXT_COLUMN, Slices, Timeline

REPORT_SCHEMA = """id STRING, local_day DATE, reading_count BIGINT, temp_avg DOUBLE,
                   min_temperature DOUBLE, max_temperature DOUBLE, second_temperature DOUBLE,
                   high_count BIGINT, jump_count BIGINT, session_count BIGINT"""


def daily_report(
    timeline: Timeline,
    utc_offset_s: int = LOCAL_OFFSET_S,
    high_threshold: float = HIGH_THRESHOLD_DEGREES,
    jump_threshold: float = JUMP_THRESHOLD_DEGREES,
    session_gap_s: int = SESSION_GAP_S,
) -> DataFrame:
    """Report count, mean, extremes, high readings, jumps and session starts by id and local day.

    Each slice of the event-ordered ``timeline`` is sorted once and pre-aggregated within its
    partition, keeping its two highest temperatures. Only the partial aggregates are reshuffled.
    """
    slices = timeline.cut(lookback=1)
    partial_aggregates = (
        _with_comparison_columns(slices, utc_offset_s)
        .groupBy(*slices.group, "local_day")
        .agg(
            F.count("*").alias("readings"),
            F.sum("temperature").alias("temp_sum"),
            F.min("temperature").alias("lowest"),
            F.array(F.max("temperature"), F.max("loser")).alias("leaders"),
            F.count_if(F.col("temperature") > high_threshold).alias("highs"),
            F.count_if(is_jump(jump_threshold)).alias("jumps"),
            F.count_if(~null_as_false(F.col("gap_s") <= session_gap_s)).alias(
                "sessions"
            ),
        )
    )
    top_temperatures = F.sort_array(F.flatten(F.collect_list("leaders")), asc=False)
    return partial_aggregates.groupBy("id", "local_day").agg(
        F.sum("readings").alias("reading_count"),
        (F.sum("temp_sum") / F.sum("readings")).alias("temp_avg"),
        F.min("lowest").alias("min_temperature"),
        top_temperatures[0].alias("max_temperature"),
        second_or_default(top_temperatures[1]).alias("second_temperature"),
        F.sum("highs").alias("high_count"),
        F.sum("jumps").alias("jump_count"),
        F.sum("sessions").alias("session_count"),
    )


def _with_comparison_columns(slices: Slices, utc_offset_s: int) -> DataFrame:
    """Add the local day, previous temperature, time gap and second-highest candidate.

    The candidate, ``loser``, is the lower of the temperature and the day's prior maximum, so its
    maximum is the second-highest temperature. Days increase monotonically with event time, so
    both windows share one sort.
    """
    slice_window = Window.partitionBy(*slices.group).orderBy("local_day", *slices.order)
    day_window = Window.partitionBy(*slices.group, "local_day").orderBy(*slices.order)
    lag_columns = {
        "last_temperature": F.lag("temperature").over(slice_window),
        "gap_s": F.col("epoch_s") - F.lag("epoch_s").over(slice_window),
    }
    return (
        slices.rows.withColumn("local_day", local_day("epoch_s", utc_offset_s))
        .withColumns(lag_columns)
        .where(~F.col(CONTEXT_COLUMN))
        .withColumn("record", F.max("temperature").over(before(day_window)))
        .withColumn(
            "loser", F.when(F.isnotnull("record"), F.least("record", "temperature"))
        )
    )
