"""Per-sensor and fleet-wide baselines for setting alert thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermolake.operators import (
    aggregates,
    baselines,
    clusters,
    forecast,
    quality,
    sketches,
)
from thermolake.sources.tables import READINGS, stored_readings


def id_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperatures by the words in sensor ids, such as site or equipment names."""
    return aggregates.id_word_stats(stored_readings(spark, data_dir))


def reading_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize invalid readings per id and flag stuck sensors."""
    return quality.summarize_reading_faults(READINGS.read(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's median and upper temperature quantiles."""
    return sketches.estimate_temperature_quantiles(stored_readings(spark, data_dir))


def approx_busiest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensors that account for at least 1% of the feed, with approximate counts."""
    return sketches.estimate_busiest_sensors(READINGS.read(spark, data_dir))


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline temperature and range, excluding spikes and fault codes."""
    return baselines.compute_clipped_baselines(stored_readings(spark, data_dir))


def sensor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into four clusters by temperature level and variability."""
    return clusters.cluster_sensors(stored_readings(spark, data_dir))


def next_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of a sensor's next temperature and evaluate it on the last day."""
    return forecast.next_temperature_model(stored_readings(spark, data_dir))
