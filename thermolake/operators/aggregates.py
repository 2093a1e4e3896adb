"""Grouped aggregations over readings. All use partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.functions.ids import split_words

# Merge functions for the columns of ``to_partial_extremes``, without and with the count.
EXTREMES_AGGS = {"max_epoch_s": F.max, "min_temperature": F.min}
COUNT_AND_EXTREMES_AGGS = {"reading_count": F.sum, **EXTREMES_AGGS}


def to_partial_extremes(
    readings: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Convert each reading to a partial aggregate of count, max timestamp and min temperature."""
    return readings.select(
        *passthrough_cols,
        F.lit(1).cast("bigint").alias("reading_count"),
        F.col("epoch_s").alias("max_epoch_s"),
        F.col("temperature").alias("min_temperature"),
    )


def coldest_record_struct() -> Column:
    """Return a struct whose minimum is the coldest record, with ties broken by earliest arrival."""
    return F.struct("temperature", "seq", "epoch_s")


def coldest(readings: DataFrame, group_cols: Sequence[str] = ("id",)) -> DataFrame:
    """Return each group's coldest record, latest timestamp and reading count."""
    record = F.min(coldest_record_struct())
    return readings.groupBy(*group_cols).agg(
        record["temperature"].alias("min_temperature"),
        record["seq"].alias("coldest_seq"),
        record["epoch_s"].alias("coldest_epoch_s"),
        F.max("epoch_s").alias("max_epoch_s"),
        F.count("*").alias("reading_count"),
    )


def count_readings(readings: DataFrame) -> DataFrame:
    """Count the readings per sensor, for batch or streaming input."""
    return readings.groupBy("id").agg(F.count("*").alias("cnt"))


def get_latest_temperatures(readings: DataFrame) -> DataFrame:
    """Return each sensor's latest ``seq`` and its temperature, for batch or streaming input."""
    return readings.groupBy("id").agg(
        F.max("seq").alias("seq"), F.max_by("temperature", "seq").alias("temperature")
    )


def id_word_stats(readings: DataFrame, separator: str = "_") -> DataFrame:
    """Aggregate temperatures by distinct word in sensor ids, splitting each id only once."""
    sensor_stats = readings.groupBy("id").agg(
        F.count("*").alias("readings"),
        F.sum("temperature").alias("temp_sum"),
        F.max("temperature").alias("highest"),
    )
    distinct_words = F.array_remove(F.array_distinct(split_words("id", separator)), "")
    return (
        sensor_stats.withColumn("word", F.explode(distinct_words))
        .groupBy("word")
        .agg(
            F.count("*").alias("sensor_count"),
            F.sum("readings").alias("reading_count"),
            (F.sum("temp_sum") / F.sum("readings")).alias("temp_avg"),
            F.max("highest").alias("max_temperature"),
        )
    )
