"""Streaming jobs for feeds that are already typed: readings and polled ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermolake import settings
from thermolake.batch_jobs import RecordTicks
from thermolake.folders import new_scratch_path
from thermolake.sources.tables import STORED_TEMPERATURES, TICKS
from thermolake.streaming import (
    aggregates,
    alerts,
    changelogs,
    history,
    rolling,
    rollups,
    windows,
)
from thermolake.streaming.playback import TickPlayback
from thermolake.streaming.replay import ReplayRunner, run_replay

MIN_PLAYBACK_BATCHES = 3


def arrival_tumbling_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-second arrival-time tumbling windows per sensor, offset by three seconds."""
    return run_replay(spark, data_dir, rollups.ArrivalWindows).read("windows")


def arrival_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-second arrival-time windows per sensor, sliding every five seconds."""
    return run_replay(spark, data_dir, rollups.ArrivalWindows, slide_s=5).read(
        "windows"
    )


def watermarked_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-second event-time windows from readings that arrive before their window closes."""
    return run_replay(spark, data_dir, windows.WatermarkedWindows).read("windows")


def watermark_punctuated_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track a punctuated watermark on the stream, advanced only by the marker sensor."""
    return run_replay(spark, data_dir, windows.MarkerWatermark).read("readings")


def session_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the out-of-order stream; accepted late readings can extend or merge sessions."""
    return run_replay(spark, data_dir, windows.SessionWindows).read("sessions")


def count_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a summary after every third reading from each sensor."""
    return run_replay(spark, data_dir, rolling.CountWindows).read("windows")


def window_firings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each 15-second window's result when it closes and for each accepted late reading."""
    return run_replay(spark, data_dir, windows.WindowFirings).read("firings")


def window_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ten-second streaming windows into hourly statistics per sensor."""
    return run_replay(spark, data_dir, rollups.HourlyRollup).read("hours")


def approx_active_sensors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sensors reporting in each hour."""
    return run_replay(spark, data_dir, rollups.ActiveSensors).read("hours")


def sensor_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each sensor's profile across a job restart."""
    return run_replay(spark, data_dir, aggregates.SensorProfiles, deliveries=2).read(
        "profiles"
    )


def average_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a changelog of retractions and additions for each sensor's mean temperature."""
    return run_replay(spark, data_dir, changelogs.AverageChangelog).read("changes")


def top_two_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a changelog of retractions and additions for each sensor's top two temperatures."""
    return run_replay(spark, data_dir, changelogs.TopTwoChangelog).read("changes")


def count_histogram_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of sensors by reading count, retracting superseded counts."""
    return run_replay(spark, data_dir, aggregates.CountHistogram, deliveries=2).read(
        "histogram"
    )


def silence_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on reporting gaps longer than one minute once event-time progress confirms them."""
    return run_replay(spark, data_dir, alerts.SilenceAlerts).read("alerts")


def sensor_presence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each sensor comes online and when it times out after a minute of inactivity."""
    return run_replay(spark, data_dir, alerts.SensorPresence).read("changes")


def corrected_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each measurement's version history and resends across a job restart."""
    return run_replay(spark, data_dir, history.CorrectedHistory, deliveries=2).read(
        "history"
    )


def status_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one feed with warnings for high temperatures and health notices for all other rows."""
    return run_replay(spark, data_dir, rolling.ReportStatus).read("statuses")


def tick_upsert_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ticks into a copy of the stored temperature table across a job restart."""
    runner = ReplayRunner(spark, data_dir, aggregates.UpsertTicks, deliveries=2)
    runner.job.sinks["temperatures"].initialize(
        STORED_TEMPERATURES.read(spark, data_dir)
    )
    return runner.run().read("temperatures")


def tick_replay_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ticks through a custom source, stopping after the first batch and then resuming."""
    work_dir = new_scratch_path(spark, "tick-playback")
    ticks_df = TICKS.read(spark, data_dir)
    recorder = RecordTicks(work_dir)
    recorder.run(ticks_df)
    paths = (
        folder.path
        for folder in (recorder.recording, work_dir / "output", work_dir / "progress")
    )
    batch_size = min(
        ticks_df.count() // MIN_PLAYBACK_BATCHES + 1, settings.rows_per_batch(spark)
    )
    job = TickPlayback(spark, *paths, rows_per_batch=batch_size)
    job.play_one_batch()
    job.run()
    return job.read("ticks")
