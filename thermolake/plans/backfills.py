"""Batch backfills of windows, alerts and running aggregates from the stored readings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.batch_jobs import AlertFeed, DailyReport, MergeLatest
from thermolake.folders import new_scratch_path
from thermolake.operators import (
    aggregates,
    alerts,
    changelog,
    ranking,
    rolling,
    sessions,
    windows,
)
from thermolake.operators.episodes import find_high_episodes
from thermolake.operators.routing import label_readings
from thermolake.operators.smoothing import smoothed
from thermolake.operators.timeline import (
    Timeline,
    in_arrival_order,
    in_event_order,
    running_per_sensor,
)
from thermolake.operators.versions import resample
from thermolake.sources.tables import READINGS, stored_readings

READINGS_VIEW = "stored_readings"


def tumbling_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coldest record and latest event time per sensor and 15-second window."""
    return windows.tumbling_minimum(stored_readings(spark, data_dir))


def tumbling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean temperature and earliest event time per sensor and 10-second window."""
    return windows.tumbling_stats(stored_readings(spark, data_dir))


def tumbling_stats_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-second window statistics with Spark SQL on a temporary view."""
    stored_readings(spark, data_dir).createOrReplaceTempView(READINGS_VIEW)
    return windows.tumbling_stats_sql(spark, READINGS_VIEW)


def local_day_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, latest event time and minimum temperature per sensor and day at UTC+08:00."""
    return windows.daily_extremes(stored_readings(spark, data_dir))


def offset_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's minimum temperature in 15-second windows offset by 3 seconds."""
    return windows.sliding_extremes(
        stored_readings(spark, data_dir), slide_s=15, offset_s=3
    )


def sliding_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's minimum temperature in 15-second windows sliding every 5 seconds."""
    return windows.sliding_extremes(stored_readings(spark, data_dir))


def session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's readings, splitting on gaps of more than 30 seconds."""
    return sessions.sessions(stored_readings(spark, data_dir))


def count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sensor's readings in count windows of three consecutive arrivals."""
    return rolling.count_windows(stored_readings(spark, data_dir))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's trailing three-reading moving average in event-time order."""
    averaged_df = windows.moving_average(_load_event_timeline(spark, data_dir))
    return averaged_df.select("seq", "id", "ts", "id_cnt", "temp_avg")


def moving_average_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-reading moving average with Spark SQL on a temporary view."""
    stored_readings(spark, data_dir).createOrReplaceTempView(READINGS_VIEW)
    return windows.moving_average_sql(spark, READINGS_VIEW)


def coldest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's coldest record, latest event time and reading count."""
    return aggregates.coldest(stored_readings(spark, data_dir))


def rolling_field_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading, return its sensor's first record with the running minimum temperature."""
    return rolling.running_min_by_temperature(
        stored_readings(spark, data_dir), _make_running_aggregator(spark, data_dir)
    )


def rolling_coldest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading, return its sensor's coldest record and latest event time so far."""
    return rolling.running_coldest_record(
        stored_readings(spark, data_dir), _make_running_aggregator(spark, data_dir)
    )


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's exponentially smoothed temperature at every reading."""
    return smoothed(_load_event_timeline(spark, data_dir))


def average_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the changelog of retractions and inserts for each sensor's running mean temperature."""
    return changelog.build_average_changelog(_load_arrival_timeline(spark, data_dir))


def top_two_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's top two temperatures as ranked rows."""
    return ranking.to_ranked_rows(ranking.top_two(stored_readings(spark, data_dir)))


def top_two_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the changelog of retractions and inserts for each sensor's top two temperatures."""
    return changelog.build_top_two_changelog(_load_arrival_timeline(spark, data_dir))


def window_hottest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two hottest sensors in each 10-second window."""
    return ranking.rank_hottest_sensors(stored_readings(spark, data_dir))


def jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature jumps of more than 10 degrees in event-time order."""
    jumps_df = alerts.jumps(_load_event_timeline(spark, data_dir))
    return jumps_df.select(
        "seq", "id", "epoch_s", "last_temperature", "new_temperature"
    )


def jump_alerts_from_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature jumps in arrival order, initializing each sensor to zero degrees."""
    jumps_df = alerts.jumps(_load_arrival_timeline(spark, data_dir), initial=0.0)
    return jumps_df.select("seq", "id", "last_temperature", "new_temperature")


def rise_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a sensor's temperature rises continuously for 10 seconds of event time."""
    runs_df = alerts.find_rising_runs(_load_event_timeline(spark, data_dir))
    return runs_df.select("seq", "id", F.col("due").alias("alert_epoch_s"))


def silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect inactivity gaps of more than a minute and report when the sensor resumed."""
    return sessions.find_silences(sessions.to_spans(stored_readings(spark, data_dir)))


def high_temperature_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings above 30 degrees, with their start, end and peak."""
    return find_high_episodes(_load_event_timeline(spark, data_dir))


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all jump, rise and silence alerts to one table and return it."""
    job = AlertFeed(new_scratch_path(spark, "alert-feed"))
    job.run(READINGS.read(spark, data_dir))
    return job.result()


def daily_sensor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report per sensor and local day and return it."""
    job = DailyReport(new_scratch_path(spark, "daily-report"))
    job.run(READINGS.read(spark, data_dir))
    return job.result()


def latest_reading_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each sensor's latest measurement, processing the feed in two consecutive batches."""
    readings = READINGS.read(spark, data_dir)
    is_first_batch = F.col("seq") <= F.lit(
        readings.agg(F.floor(F.avg("seq"))).first()[0]
    )
    job = MergeLatest(new_scratch_path(spark, "latest-readings"))
    job.run(readings.where(is_first_batch))
    job.run(readings.where(~is_first_batch))
    return job.result()


def reading_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every stored row using a transformation that holds a resource open while it runs."""
    return label_readings(READINGS.read(spark, data_dir))


def _load_event_timeline(spark: SparkSession, data_dir: str) -> Timeline:
    return in_event_order(
        stored_readings(spark, data_dir), READINGS.row_count(spark, data_dir)
    )


def _load_arrival_timeline(spark: SparkSession, data_dir: str) -> Timeline:
    return in_arrival_order(
        stored_readings(spark, data_dir), READINGS.row_count(spark, data_dir)
    )


def _make_running_aggregator(
    spark: SparkSession, data_dir: str
) -> rolling.RunningAggregator:
    return partial(running_per_sensor, row_count=READINGS.row_count(spark, data_dir))


def resampled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's temperature every 10 seconds, interpolating gaps of up to a minute."""
    return resample(stored_readings(spark, data_dir))
