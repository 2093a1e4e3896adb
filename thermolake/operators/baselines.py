"""Per-sensor baseline temperatures, computed by iterative sigma clipping."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.folders import materialize
from thermolake.functions.columns import null_as_false

BASELINE_SCHEMA = (
    "id STRING, kept_count BIGINT, removed_count BIGINT, baseline DOUBLE, "
    "low_temperature DOUBLE, high_temperature DOUBLE"
)

# Prevents floating-point error from clipping a value that is exactly on the threshold.
TOLERANCE = 1e-6

# A histogram with this many bins takes 4 MiB.
MAX_VALUES_IN_TASK = 2**18

# Variance computed around a point this many standard deviations from the mean loses two digits.
MAX_PRECISE_SHIFT = 10


def compute_clipped_baselines(
    readings: DataFrame,
    sigmas: float = 3.0,
    max_values_in_task: int = MAX_VALUES_IN_TASK,
) -> DataFrame:
    """Compute each sensor's mean, iteratively dropping values beyond ``sigmas`` standard deviations.

    Readings are first aggregated into a histogram per sensor. A histogram with at most
    ``max_values_in_task`` distinct temperatures is clipped to convergence in a single task; larger
    ones stay distributed and take one aggregation per iteration. Both paths are exact.
    """
    histogram = materialize(
        readings.groupBy("id", "temperature").agg(F.count("*").alias("weight")),
        "histogram",
    )
    high_cardinality = (
        histogram.groupBy("id")
        .agg(
            F.count("*").alias("width"),
            F.sum("weight").alias("total"),
            _weighted_mean(F.col("temperature")).alias("baseline"),
        )
        .where(F.col("width") > max_values_in_task)
    )
    if high_cardinality.isEmpty():
        return _clip_in_tasks(histogram, sigmas)
    high_cardinality = materialize(high_cardinality, "wide-sensors")
    small_histograms = histogram.join(high_cardinality, "id", "left_anti")
    return _clip_in_tasks(small_histograms, sigmas).unionByName(
        _clip_distributed(histogram, high_cardinality, sigmas)
    )


def _clip_in_tasks(histogram: DataFrame, sigmas: float) -> DataFrame:
    def clip_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _clip_batch(batch, sigmas)

    by_sensor = histogram.repartition("id").groupBy("id")
    bins = by_sensor.agg(
        F.collect_list(F.struct("temperature", "weight")).alias("bins")
    )
    return bins.mapInArrow(clip_partition, BASELINE_SCHEMA)


def _clip_batch(batch: pa.RecordBatch, sigmas: float) -> pa.RecordBatch:
    """Sigma-clip all histograms in a batch at once, setting the weight of outlier bins to zero."""
    bins = batch["bins"].flatten()
    values = bins.field("temperature").to_numpy()
    weights = bins.field("weight").to_numpy().copy()
    num_bins = batch["bins"].value_lengths().to_numpy()
    starts = np.cumsum(num_bins) - num_bins
    totals = np.add.reduceat(weights, starts)
    while True:
        counts = np.add.reduceat(weights, starts)
        means = np.add.reduceat(weights * values, starts) / counts
        distances = np.where(weights > 0, np.abs(values - means.repeat(num_bins)), 0.0)
        stddevs = np.sqrt(np.add.reduceat(weights * distances**2, starts) / counts)
        outliers = distances > (sigmas * stddevs + TOLERANCE).repeat(num_bins)
        if not outliers.any():
            break
        weights[outliers] = 0
    return pa.record_batch(
        {
            "id": batch["id"],
            "kept_count": counts,
            "removed_count": totals - counts,
            "baseline": means,
            "low_temperature": np.minimum.reduceat(
                np.where(weights > 0, values, np.inf), starts
            ),
            "high_temperature": np.maximum.reduceat(
                np.where(weights > 0, values, -np.inf), starts
            ),
        }
    )


def _clip_distributed(
    histogram: DataFrame, sensor_stats: DataFrame, sigmas: float
) -> DataFrame:
    """Sigma-clip large histograms with one distributed aggregation per iteration.

    The retained values always form an interval, so an iteration only updates one row per sensor.
    """
    bins = materialize(
        histogram.join(sensor_stats, "id", "left_semi"), "wide-histograms"
    )
    active = sensor_stats.withColumns(
        {
            "kept_count": F.col("total"),
            "deviation": F.lit(None).cast("double"),
            "low_temperature": F.lit(-math.inf),
            "high_temperature": F.lit(math.inf),
        }
    )
    converged = []
    while not active.isEmpty():
        clipped = materialize(_clip_once(bins, active, sigmas), "clipping-pass")
        converged.append(clipped.where("settled"))
        active = clipped.where(~F.col("settled"))
    return reduce(DataFrame.unionByName, converged).select(
        "id",
        "kept_count",
        (F.col("total") - F.col("kept_count")).alias("removed_count"),
        "baseline",
        "low_temperature",
        "high_temperature",
    )


def _clip_once(bins: DataFrame, sensor_stats: DataFrame, sigmas: float) -> DataFrame:
    """Remove outliers and recompute statistics. Sensors with a null ``deviation`` are not clipped.

    Moments are computed around the previous mean. If the mean shifts by many standard deviations,
    as when a huge spike is removed, they lose precision and ``deviation`` is deferred to the next
    iteration.
    """
    residual = F.col("temperature") - F.col("baseline")
    in_bounds = F.col("temperature").between(
        F.col("low_temperature"), F.col("high_temperature")
    )
    is_outlier = null_as_false(
        F.abs(residual) > sigmas * F.col("deviation") + TOLERANCE
    )
    shift = _weighted_mean(residual)
    variance = _weighted_mean(residual * residual) - shift * shift
    is_precise = shift * shift <= MAX_PRECISE_SHIFT**2 * variance
    has_converged = F.isnotnull(F.max("deviation")) & (
        F.sum("weight") == F.max("kept_count")
    )
    return (
        bins.join(sensor_stats, "id")
        .where(in_bounds & ~is_outlier)
        .groupBy("id", "total")
        .agg(
            has_converged.alias("settled"),
            F.sum("weight").alias("kept_count"),
            (F.max("baseline") + shift).alias("baseline"),
            F.when(is_precise, F.sqrt(variance)).alias("deviation"),
            F.min("temperature").alias("low_temperature"),
            F.max("temperature").alias("high_temperature"),
        )
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(F.col("weight") * value) / F.sum("weight")
