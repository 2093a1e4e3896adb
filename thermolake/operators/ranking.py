"""Rank the highest temperatures per sensor and the hottest sensors per window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.functions.columns import ColumnOrName
from thermolake.functions.times import window_start
from thermolake.operators.grouping import top_n_per_group

# Placeholder for rank 2 when a sensor has a single reading. It is never ranked against real values.
DEFAULT_SECOND_TEMPERATURE = 0.0


def second_or_default(second_highest: ColumnOrName) -> Column:
    return F.coalesce(second_highest, F.lit(DEFAULT_SECOND_TEMPERATURE))


def top_two(readings: DataFrame) -> DataFrame:
    """Return each sensor's two highest temperatures; ``second`` is null for a single reading."""
    return (
        top_n_per_group(
            readings.select("id", "temperature"), ["id"], ["temperature"], 2
        )
        .groupBy("id")
        .agg(
            F.max("temperature").alias("highest"),
            F.when(F.count("*") > 1, F.min("temperature")).alias("second"),
        )
    )


def to_ranked_rows(top_temperatures: DataFrame) -> DataFrame:
    """Unpivot the result of :func:`top_two` into two ranked rows per sensor."""
    exploded = F.posexplode(F.array("highest", second_or_default("second")))
    return top_temperatures.select("id", exploded.alias("index", "temperature")).select(
        "id", (F.col("index") + 1).alias("temp_rank"), "temperature"
    )


def rank_hottest_sensors(
    readings: DataFrame, size_s: int = 10, n: int = 2
) -> DataFrame:
    """Return the top ``n`` sensors by peak temperature in each tumbling window.

    Ties are broken by earliest arrival. Both rankings apply their limit before the shuffle, so
    no single task receives all rows of a hot sensor key or a large window.
    """
    windowed = readings.withColumn("window_start", window_start("epoch_s", size_s))
    order_by = ("temperature", F.bitwise_not("seq"))
    peaks = top_n_per_group(windowed, ["window_start", "id"], order_by, 1)
    return top_n_per_group(
        peaks, ["window_start"], order_by, n, rank="temp_rank"
    ).select(
        "window_start",
        "temp_rank",
        "id",
        F.col("temperature").alias("peak_temperature"),
    )
