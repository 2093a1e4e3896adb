"""Per-record event-time watermarks and lateness classification.

Each reading is compared with the maximum event time of all readings that arrived before it.
Spark's ``withWatermark`` advances once per micro-batch and silently drops late rows. The approach
here is independent of batch boundaries and keeps late rows available.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.folders import materialize
from thermolake.functions.columns import null_as_false
from thermolake.functions.times import hour_start, window_end, window_start
from thermolake.operators.event_time import with_prior_max_event_time

ON_TIME = "on_time"
LATE_ACCEPTED = "late_accepted"
LATE_DROPPED = "late_dropped"

# The sensor whose event times advance the punctuated watermark.
MARKER_ID = "sensor_1"


@dataclass(frozen=True)
class LatenessPolicy:
    """Watermark delay and allowed lateness for tumbling windows.

    The watermark lags the maximum event time by ``delay_s``. A window closes when the watermark
    reaches its end, and expires ``allowed_lateness_s`` later.
    """

    window_s: int = 15
    delay_s: int = 3
    allowed_lateness_s: int = 60

    def is_closed(self, watermark_s: Column | int) -> Column:
        """Check whether the watermark has closed the window starting at ``window_start``."""
        return F.col("window_start") + self.window_s <= watermark_s

    def is_expired(self, watermark_s: Column | int) -> Column:
        """Check whether the window is past its allowed lateness and accepts no more readings."""
        return self.is_closed(watermark_s - self.allowed_lateness_s)

    def classify(self, readings: DataFrame) -> DataFrame:
        """Add window bounds, watermark and ``lateness``. Requires a ``newest_s`` column."""
        watermark_s = F.col("newest_s") - self.delay_s
        lateness = (
            F.when(self.is_expired(watermark_s), LATE_DROPPED)
            .when(self.is_closed(watermark_s), LATE_ACCEPTED)
            .otherwise(ON_TIME)
        )
        start = window_start("epoch_s", self.window_s)
        window_cols = {"window_start": start, "window_end": start + self.window_s}
        lateness_cols = {"watermark_s": watermark_s, "lateness": lateness}
        return readings.withColumns(window_cols).withColumns(lateness_cols)


def has_lateness(lateness: str) -> Column:
    """Check whether a classified reading has the given lateness status."""
    return F.col("lateness") == lateness


def classify_lateness(
    readings: DataFrame, policy: LatenessPolicy = LatenessPolicy()
) -> DataFrame:
    """Classify each stored reading as on time, late but accepted, or dropped."""
    return policy.classify(with_prior_max_event_time(readings))


def summarize_out_of_order_readings(readings: DataFrame) -> DataFrame:
    """Count each sensor's out-of-order readings and report their maximum event-time lag."""
    lag_s = F.greatest(F.col("newest_s") - F.col("epoch_s"), F.lit(0))
    return (
        with_prior_max_event_time(readings)
        .groupBy("id")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(lag_s > 0).alias("violation_count"),
            F.max(lag_s).alias("max_behind_s"),
        )
    )


def compute_periodic_watermarks(
    readings: DataFrame, period_ms: int = 500, delay_s: int = 60
) -> DataFrame:
    """Compute the watermark emitted at the end of each non-empty ``arrived_at`` period.

    Readings are pre-aggregated into a much smaller feed of periods, with the period end as ``seq``.
    """
    period_end = window_end(F.unix_micros("arrived_at"), period_ms * 1000)
    periods_df = readings.groupBy(period_end.alias("seq")).agg(
        F.count("*").alias("reading_count"), F.max("epoch_s").alias("epoch_s")
    )
    return with_prior_max_event_time(materialize(periods_df, "periods")).select(
        F.timestamp_micros("seq").alias("emitted_at"),
        "reading_count",
        (F.greatest("newest_s", "epoch_s") - delay_s).alias("watermark_s"),
    )


def with_punctuated_watermarks(
    readings: DataFrame,
    marker_id: str = MARKER_ID,
    delay_s: int = 60,
    initial_max_s: int | None = None,
) -> DataFrame:
    """Add ``watermark_s``, which only the marker sensor advances, and an ``is_late`` flag.

    ``initial_max_s`` is the marker sensor's maximum ``epoch_s`` prior to ``readings``.
    """
    measured_s = F.col("measured_s")
    marker_times_df = readings.withColumnRenamed("epoch_s", "measured_s").withColumn(
        "epoch_s", F.when(F.col("id") == marker_id, measured_s)
    )
    watermark_s = F.greatest("newest_s", "epoch_s") - delay_s
    lateness_cols = {
        "watermark_s": watermark_s,
        "is_late": null_as_false(measured_s <= watermark_s),
    }
    return (
        with_prior_max_event_time(marker_times_df, initial_max_s)
        .withColumns(lateness_cols)
        .drop("epoch_s", "newest_s")
        .withColumnRenamed("measured_s", "epoch_s")
    )


def sweep_watermark_delays(
    readings: DataFrame,
    delays_s: Sequence[int] = (0, 1, 2, 3, 60),
    policy: LatenessPolicy = LatenessPolicy(),
) -> DataFrame:
    """Count on-time, accepted late and dropped readings for each candidate watermark delay.

    All delays are evaluated in one pass, using how far the prior maximum event time was past the
    end of each reading's window.
    """
    overdue_s = F.col("overdue_s")

    def count_by_lateness(delay_s: int) -> Column:
        late_count = F.count_if(overdue_s >= delay_s)
        dropped_count = F.count_if(overdue_s >= delay_s + policy.allowed_lateness_s)
        return F.struct(
            F.lit(delay_s).alias("delay_s"),
            (F.count("*") - late_count).alias("on_time_count"),
            (late_count - dropped_count).alias("accepted_count"),
            dropped_count.alias("dropped_count"),
        )

    return (
        with_prior_max_event_time(readings)
        .withColumn(
            "overdue_s", F.col("newest_s") - window_end("epoch_s", policy.window_s)
        )
        .agg(F.array(*map(count_by_lateness, delays_s)).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def detect_fast_clocks(
    readings: DataFrame, policy: LatenessPolicy = LatenessPolicy()
) -> DataFrame:
    """Find sensors that advance the watermark with an event time later than the arrival time.

    Such an advance marks subsequent timely readings as late. ``dropped_count`` is the number of
    readings, from any sensor, that were dropped while the watermark was at a value this sensor set.
    """
    clock_skew_s = F.col("epoch_s") - F.unix_seconds("arrived_at")
    is_early_advance = (clock_skew_s > 0) & ~null_as_false(
        F.col("epoch_s") <= F.col("newest_s")
    )
    # The maximum event time is monotonic, so each value has at most one reading that advanced to it.
    watermark_stats_df = (
        classify_lateness(readings, policy)
        .where(is_early_advance | has_lateness(LATE_DROPPED))
        .groupBy(F.greatest("epoch_s", "newest_s"))
        .agg(
            F.max(F.when(is_early_advance, F.col("id"))).alias("id"),
            F.max(F.when(is_early_advance, clock_skew_s)).alias("lead_s"),
            F.count_if(has_lateness(LATE_DROPPED)).alias("dropped"),
        )
    )
    return (
        watermark_stats_df.where(F.isnotnull("id"))
        .groupBy("id")
        .agg(
            F.count("*").alias("push_count"),
            F.max("lead_s").alias("max_lead_s"),
            F.sum("dropped").alias("dropped_count"),
        )
    )


def summarize_feed_health(
    messages: DataFrame, policy: LatenessPolicy = LatenessPolicy()
) -> DataFrame:
    """Count redelivered, malformed, late and dropped messages per arrival hour.

    ``messages`` has one row per delivery; ``epoch_s`` is null where the payload is malformed.
    """
    deduplicated_df = messages.groupBy("seq", "arrived_at", "epoch_s").agg(
        F.count("*").alias("copies")
    )
    return (
        classify_lateness(materialize(deduplicated_df, "messages"), policy)
        .groupBy(hour_start("arrived_at").alias("hour_start"))
        .agg(
            F.count("*").alias("message_count"),
            (F.sum("copies") - F.count("*")).alias("redelivered_count"),
            F.count_if(F.isnull("epoch_s")).alias("malformed_count"),
            F.count_if(has_lateness(LATE_ACCEPTED)).alias("late_count"),
            F.count_if(has_lateness(LATE_DROPPED)).alias("dropped_count"),
        )
    )
