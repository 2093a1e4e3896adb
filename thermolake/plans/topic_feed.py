"""Jobs that consume messages from the sensor topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from thermolake.operators.aggregates import count_readings
from thermolake.operators.routing import union_labelled
from thermolake.sinks.base import Sink
from thermolake.sources.records import RECORD_COLUMNS
from thermolake.sources.tables import LINES, READINGS, TICKS
from thermolake.streaming import alerts, files, monitoring, topics, windows
from thermolake.streaming.replay import ReplayRunner, run_replay


def topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each message exactly once, as a typed or quarantined record, across a job restart."""
    records_df = files.read_validated_records(
        run_replay(spark, data_dir, topics.IngestTopic, deliveries=2)
    )
    return records_df.select("seq", "arrived_at", "status", *RECORD_COLUMNS)


def topic_to_record_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record strings published for the topic's tab-separated messages."""
    return run_replay(spark, data_dir, topics.PublishRecords).read("messages")


def topic_filter_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages forwarded for sensor s1."""
    return run_replay(spark, data_dir, topics.ForwardSensor).read("messages")


def topic_threshold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its output route: major above 30 degrees, otherwise minor."""
    job = run_replay(spark, data_dir, topics.SplitAtThreshold)
    routed_df = union_labelled(
        "route", {name: job.read(name) for name in ("major", "minor")}
    )
    return routed_df.select("seq", "route", "id", "epoch_s", "temperature")


def topic_window_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's minimum per 15-second window with one minute of allowed lateness."""
    return run_replay(spark, data_dir, windows.WindowMinimum).read("windows")


def topic_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture readings that arrive too late for their window, across a job restart."""
    return run_replay(spark, data_dir, windows.SeparateLateReadings, deliveries=2).read(
        "late"
    )


def topic_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect jumps of more than ten degrees between messages, across a job restart."""
    return run_replay(spark, data_dir, alerts.JumpAlerts, deliveries=2).read("alerts")


def topic_rise_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a sensor's temperature rises monotonically for ten seconds of processing time."""
    return run_replay(spark, data_dir, alerts.RiseAlerts).read("alerts")


def topic_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings far outside their sensor's baseline range, across a job restart."""
    history_path = READINGS.location(spark, data_dir).path
    return run_replay(
        spark, data_dir, alerts.RangeAlerts, deliveries=2, history=history_path
    ).read("alerts")


def union_feeds_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the topic, file and poller streams into one readings table."""
    lines_path, ticks_path = (
        table.location(spark, data_dir).path for table in (LINES, TICKS)
    )
    return run_replay(
        spark, data_dir, topics.UniteFeeds, lines=lines_path, ticks=ticks_path
    ).read("readings")


def wall_clock_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tumbling windows, sliding windows and rise alerts using cluster wall-clock time."""
    job = run_replay(spark, data_dir, monitoring.WallClockMonitor)
    window_dfs = {name: job.read(name) for name in ("tumbling", "sliding")}
    return union_labelled(
        "kind", {**window_dfs, "rise": job.read("alerts").drop("seq")}
    )


def monitoring_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the monitor's three sinks after recovery from a failure injected between writes."""
    runner = ReplayRunner(spark, data_dir, monitoring.Monitor, deliveries=2)
    alert_sink = runner.job.sinks["alerts"]
    runner.job.sinks["alerts"] = _FailOnceSink(alert_sink)
    job = runner.run(restarts=1)
    reading_counts_df = count_readings(job.read("archive")).toDF("id", "reading_count")
    temperatures_df = job.read("temperatures").toDF("id", "last_temperature")
    alert_counts_df = count_readings(alert_sink.read()).toDF("id", "alert_count")
    sensors_df = reading_counts_df.join(temperatures_df, "id", "left").join(
        alert_counts_df, "id", "left"
    )
    return sensors_df.fillna(0, ["alert_count"])


@dataclass
class _FailOnceSink(Sink):
    """Sink wrapper that raises on the first write and delegates later writes to ``sink``."""

    sink: Sink
    has_failed: bool = False

    def write(self, rows: DataFrame, batch: int) -> None:
        if not self.has_failed:
            self.has_failed = True
            raise RuntimeError("planned failure of the recovery drill")
        self.sink.write(rows, batch)
