"""Compute each sensor's normal temperature range and detect outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.folders import Workspace
from thermolake.operators.timeline import Timeline
from thermolake.sources.tables import READING_SCHEMA

MARGIN_DEGREES = 10.0

_BOUNDS_SCHEMA = "low_temperature DOUBLE, high_temperature DOUBLE"
RANGE_SCHEMA = f"id STRING, {_BOUNDS_SCHEMA}"
ALERT_SCHEMA = f"{READING_SCHEMA}, kind STRING, {_BOUNDS_SCHEMA}"


def compute_normal_ranges(
    readings: DataFrame, workspace: Workspace, tail_divisor: int = 20
) -> DataFrame:
    """Return each sensor's k-th lowest and highest temperature, k = ceil(count / tail_divisor).

    Ranks are exact and come from a cumulative sum over the sensor's temperature histogram, which
    is sliced if it is large. A leading sentinel row propagates the total count to every slice.
    """
    counts = readings.groupBy("id", "temperature").agg(F.count("*").alias("n"))
    histogram = workspace.store(counts).selectExpr(
        "*", "1 AS part", "n AS up_to", "0L AS total"
    )
    totals = histogram.groupBy("id").agg(F.sum("n").alias("total"))
    sentinels = totals.selectExpr(
        "*", "0 AS part", "0D AS temperature", "0L AS n", "0L AS up_to"
    )
    k = F.expr(f"(total + {tail_divisor - 1}) DIV {tail_divisor}")
    temperature = F.col("temperature")
    return (
        Timeline(
            histogram.unionByName(workspace.store(sentinels)),
            ["id"],
            ["part", "temperature"],
        )
        .running({"up_to": F.sum, "total": F.max})
        .where("n > 0")
        .groupBy("id")
        .agg(
            F.min(F.when(F.col("up_to") >= k, temperature)).alias("low_temperature"),
            F.max(F.when(F.expr("total - up_to + n") >= k, temperature)).alias(
                "high_temperature"
            ),
        )
    )


def find_out_of_range_readings(
    readings: DataFrame, ranges: DataFrame, margin: float = MARGIN_DEGREES
) -> DataFrame:
    """Return readings more than ``margin`` outside their sensor's range, or with no range.

    The ``kind`` column is ``below``, ``above`` or ``no_history``.
    """
    kind = (
        F.when(F.isnull("low_temperature"), "no_history")
        .when(F.col("low_temperature") - F.col("temperature") > margin, "below")
        .when(F.col("temperature") - F.col("high_temperature") > margin, "above")
    )
    return (
        readings.join(ranges, "id", "left")
        .withColumn("kind", kind)
        .where(F.isnotnull("kind"))
    )
