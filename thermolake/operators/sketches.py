"""Approximate aggregates using mergeable sketches, whose size does not grow with the input."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake import settings
from thermolake.functions.times import hour_start

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence, and is exact for
# fewer values than its size. Unlike ``percentile_approx``, it merges in linear time.
QUANTILE_SKETCH_SIZE = 8192
PARTITIONS_PER_MERGE_GROUP = 200

# 2**14 HyperLogLog buckets give a standard error below one percent.
DISTINCT_LOG_BUCKETS = 14

# A frequency sketch with n counters has an error of at most 3.5 / n of the row count.
# Per-partition sketches are merged in groups first, so that no task merges all of them.
COUNTERS_PER_CANDIDATE = 32
MERGE_GROUPS = 256


def estimate_temperature_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate each sensor's p50, p95 and p99 temperature."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return _estimate_quantiles(
        readings.select("id", F.col("temperature").alias("value")), "id", quantiles
    )


def estimate_delay_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 arrival delay in seconds for each arrival hour."""
    delay_s = F.unix_seconds("arrived_at") - F.col("epoch_s")
    delays = readings.select(
        hour_start("arrived_at").alias("hour_start"), delay_s.alias("value")
    )
    return _estimate_quantiles(
        delays, "hour_start", {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    )


def estimate_active_sensors(df: DataFrame) -> DataFrame:
    """Count rows with a non-null id and estimate the distinct ids for each arrival hour.

    Supports streaming DataFrames. Ids are hashed first because the sketch ignores empty strings.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("id"), DISTINCT_LOG_BUCKETS)
    return (
        df.where(F.isnotnull("id"))
        .groupBy(hour_start("arrived_at").alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(sketch).alias("sensor_estimate"),
        )
    )


def estimate_busiest_sensors(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: all ids with at least ``min_share`` of the rows, none below half that."""
    candidate_count = math.ceil(2 / min_share)
    sketch_size = F.lit(candidate_count * COUNTERS_PER_CANDIDATE)
    partial_sketches = (
        df.where(F.isnotnull("id"))
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("row_count"),
            F.call_function("approx_top_k_accumulate", "id", sketch_size).alias(
                "sketch"
            ),
        )
    )
    # Without a grouping key, Spark fails to merge the sketches when a partition is empty.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("row_count").alias("row_count"),
        F.call_function("approx_top_k_combine", "sketch", sketch_size).alias("sketch"),
    )
    estimates = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(candidate_count)
    )
    return (
        merged.select("row_count", F.inline(estimates).alias("id", "count_estimate"))
        .where(F.col("count_estimate") >= 0.75 * min_share * F.col("row_count"))
        .drop("row_count")
    )


def _estimate_quantiles(
    df: DataFrame, group_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's count and approximate quantiles of ``value``, a double or a bigint.

    On a large cluster, a group's sketches are merged in two stages so that no task merges them all.
    """
    value_type = dict(df.dtypes)["value"]
    merge_groups = (
        settings.shuffle_partitions(df.sparkSession) // PARTITIONS_PER_MERGE_GROUP
    )
    count = F.count("*").alias("reading_count")
    sketch = F.call_function(
        f"kll_sketch_agg_{value_type}", "value", F.lit(QUANTILE_SKETCH_SIZE)
    )
    if merge_groups > 1:
        salted = df.withColumn("merge_group", F.spark_partition_id() % merge_groups)
        df = salted.groupBy(group_col, "merge_group").agg(count, sketch.alias("sketch"))
        count = F.sum("reading_count").alias("reading_count")
        sketch = F.call_function(
            f"kll_merge_agg_{value_type}", "sketch", F.lit(QUANTILE_SKETCH_SIZE)
        )
    estimates = F.call_function(
        f"kll_sketch_get_quantile_{value_type}", sketch, F.lit(list(quantiles.values()))
    )
    quantile_columns = (
        F.col("found")[index].alias(name) for index, name in enumerate(quantiles)
    )
    summaries = df.groupBy(group_col).agg(count, estimates.alias("found"))
    return summaries.select(group_col, "reading_count", *quantile_columns)
