"""Analysis of late and out-of-order data and its effect on windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermolake.batch_jobs import RepairWindows
from thermolake.folders import new_scratch_path
from thermolake.operators import sketches, watermarks
from thermolake.sources.records import COMMA, validate_records
from thermolake.sources.tables import MESSAGES, READINGS, stored_readings


def ascending_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often and by how much each sensor's timestamps arrive out of order."""
    return watermarks.summarize_out_of_order_readings(stored_readings(spark, data_dir))


def watermark_periodic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a watermark every 500 milliseconds, one minute behind the maximum event time."""
    return watermarks.compute_periodic_watermarks(stored_readings(spark, data_dir))


def watermark_punctuated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a punctuated watermark advanced only by the marker sensor and flag late readings."""
    watermarked_df = watermarks.with_punctuated_watermarks(
        stored_readings(spark, data_dir)
    )
    return watermarked_df.selectExpr("seq", "id", "epoch_s", "watermark_s", "is_late")


def lateness_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reading as on time, late but accepted, or dropped."""
    classified_df = watermarks.classify_lateness(stored_readings(spark, data_dir))
    return classified_df.selectExpr(
        "seq", "id", "window_end", "watermark_s", "lateness"
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, accepted late and dropped readings for each of five watermark delays."""
    return watermarks.sweep_watermark_delays(stored_readings(spark, data_dir))


def fast_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sensors whose clock skew advances the watermark, and readings dropped meanwhile."""
    return watermarks.detect_fast_clocks(stored_readings(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly arrival delay quantiles for tuning the watermark delay."""
    return sketches.estimate_delay_quantiles(stored_readings(spark, data_dir))


def topic_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered, malformed, late and dropped topic messages per hour."""
    return watermarks.summarize_feed_health(
        validate_records(MESSAGES.read(spark, data_dir), "payload", COMMA)
    )


def late_data_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill dropped readings into the stored windows and return the windows that change."""
    job = RepairWindows(new_scratch_path(spark, "window-repair"))
    job.run(READINGS.read(spark, data_dir))
    return job.result()
