"""Per-sensor running aggregates and count-based windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.operators.aggregates import (
    EXTREMES_AGGS,
    to_partial_extremes,
    coldest_record_struct,
)
from thermolake.operators.grouping import Aggregations, fold
from thermolake.operators.timeline import in_arrival_order, running_per_sensor

# Computes running aggregates per sensor in arrival order. Streaming jobs pass a stateful version
# that includes earlier batches, so streaming and backfill can share the same operator.
RunningAggregator = Callable[[DataFrame, Aggregations], DataFrame]


def running_coldest_record(
    readings: DataFrame, aggregator: RunningAggregator = running_per_sensor
) -> DataFrame:
    """For each arrival, return the sensor's coldest record and maximum timestamp so far."""
    agg_inputs = readings.select(
        "seq",
        "id",
        coldest_record_struct().alias("coldest"),
        F.col("epoch_s").alias("max_epoch_s"),
    )
    return aggregator(agg_inputs, {"coldest": F.min, "max_epoch_s": F.max}).select(
        "seq",
        "id",
        F.col("coldest.temperature").alias("min_temperature"),
        F.col("coldest.epoch_s").alias("coldest_epoch_s"),
        "max_epoch_s",
    )


def running_min_by_temperature(
    readings: DataFrame, aggregator: RunningAggregator = running_per_sensor
) -> DataFrame:
    """For each arrival, return the sensor's first timestamp and running minimum temperature."""
    agg_inputs = readings.select(
        "seq",
        "id",
        F.col("seq").alias("first_seq"),
        F.col("epoch_s").alias("first_epoch_s"),
        F.col("temperature").alias("min_temperature"),
    )
    aggs = {
        "first_seq": F.min,
        "first_epoch_s": lambda epoch_col: F.min_by(epoch_col, "first_seq"),
        "min_temperature": F.min,
    }
    return aggregator(agg_inputs, aggs).drop("first_seq")


def count_windows(readings: DataFrame, size: int = 3) -> DataFrame:
    """Return the extremes of every ``size`` arrivals per sensor, dropping incomplete windows."""
    windows = aggregate_count_windows(to_partial_extremes(readings, "id", "seq"), size)
    return select_complete_count_windows(windows, size)


def aggregate_count_windows(
    partial_aggregates: DataFrame, size: int, row_count: int | None = None
) -> DataFrame:
    """Merge partial aggregates into numbered count windows, including incomplete ones.

    Each window has the ``seq`` of its last reading and the sensor's cumulative ``reading_count``,
    so it can replace all of those readings as input to a later call.
    """
    cumulative = in_arrival_order(partial_aggregates, row_count).running(
        {"reading_count": F.sum}
    )
    window_no = F.ceil(F.col("reading_count") / size).alias("window_no")
    return fold(
        cumulative,
        ["id", window_no],
        {"seq": F.max, "reading_count": F.max, **EXTREMES_AGGS},
    )


def select_complete_count_windows(windows: DataFrame, size: int) -> DataFrame:
    """Select the complete windows from the result of :func:`aggregate_count_windows`."""
    return windows.where(F.col("reading_count") % size == 0).select(
        "id", "window_no", F.col("seq").alias("last_seq"), *EXTREMES_AGGS
    )
