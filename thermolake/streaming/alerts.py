"""Streaming jobs that emit each alert exactly once, even across restarts."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermolake.folders import Folder, Workspace
from thermolake.functions.times import MICROS_PER_SECOND
from thermolake.operators import alerts, ranges, sessions
from thermolake.operators.aggregates import get_latest_temperatures
from thermolake.operators.timeline import in_arrival_order
from thermolake.sinks.base import Sink
from thermolake.sinks.keyed import KeyedTable
from thermolake.sinks.logs import AppendLog
from thermolake.sources.tables import READINGS, filter_valid_readings
from thermolake.streaming.job import MicroBatchJob
from thermolake.streaming.state import MicroBatch
from thermolake.streaming.steps import (
    MAX_TIMESTAMP,
    FROM_STATE_COLUMN,
    clock_us,
    drop_state_rows,
    newest_s,
    drop_late_readings,
    load_sensor_state,
    with_arrival_clock,
    union_with_state,
)
from thermolake.streaming.topics import TopicJob

# Rise alert message template, formatted with the sensor ID and the rise duration in seconds.
RISE_MESSAGE = "传感器%s温度连续%d秒上升"

_LAST_READING_SCHEMA = "id STRING, seq BIGINT, temperature DOUBLE"


@dataclass(kw_only=True)
class JumpAlerts(TopicJob):
    """Alert when a sensor's consecutive messages differ by more than ``threshold`` degrees.

    A sensor's first reading is compared with ``initial`` and never alerts if that is ``None``.
    """

    threshold: float = alerts.JUMP_THRESHOLD_DEGREES
    initial: float | None = None

    compares_messages = True

    def __post_init__(self) -> None:
        if self.threshold < 0:
            raise ValueError("the threshold must not be negative")
        super().__post_init__()

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = (
            "seq BIGINT, id STRING, last_temperature DOUBLE, new_temperature DOUBLE"
        )
        return {"alerts": AppendLog(folder / "alerts", schema)}

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        # A duplicate follows its original with the same value, so it cannot trigger an alert.
        self.alert(self.with_few_copies(df, batch), batch)

    def alert(self, readings: DataFrame, batch: MicroBatch) -> None:
        """Alert on jumps in cached ``readings``, starting from each sensor's last stored value."""
        state = batch.state("last_readings", _LAST_READING_SCHEMA)
        previous_readings = load_sensor_state(state, readings, batch)
        combined = union_with_state(
            readings.select(*previous_readings.columns), previous_readings
        )
        jumps = alerts.jumps(
            in_arrival_order(combined, batch.row_count), self.threshold, self.initial
        )
        batch.write("alerts", drop_state_rows(jumps))
        state.upsert(get_latest_temperatures(readings))


@dataclass(kw_only=True)
class RiseAlerts(TopicJob):
    """Alert when a sensor's temperature strictly increases for ``duration_s`` of processing time.

    Processing time is the running maximum of ``arrived_at`` across all sensors, so an alert fires
    even if its own sensor is idle. The first increase in a run sets a timer; a reading with an
    equal or lower temperature cancels it.
    """

    duration_s: int = alerts.RISE_DURATION_S

    compares_messages = True

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = "seq BIGINT, id STRING, alert_at TIMESTAMP, message STRING"
        return {"alerts": AppendLog(folder / "alerts", schema)}

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        self.alert(batch.hold(with_arrival_clock(self.once(df, batch), batch)), batch)

    def alert(self, readings: DataFrame, batch: MicroBatch) -> None:
        """Track rising runs in cached ``readings`` with ``clock_us`` and emit any due alerts."""
        now_us = MAX_TIMESTAMP if batch.is_last else clock_us(batch)
        timers = batch.state("timers", "id STRING, seq BIGINT, due BIGINT")
        runs = self._follow_runs(readings, timers.read(), batch)
        is_due = F.isnotnull("ended") | (F.col("due") <= now_us)
        alert_columns = {
            "alert_at": F.timestamp_micros("due"),
            "message": F.format_string(RISE_MESSAGE, "id", F.lit(self.duration_s)),
        }
        batch.write("alerts", runs.where(is_due).withColumns(alert_columns))
        timers.replace(runs.where(~is_due))

    def _follow_runs(
        self, readings: DataFrame, timers: DataFrame, batch: MicroBatch
    ) -> DataFrame:
        """Update the state and return the runs that have neither alerted nor been cancelled.

        A sensor's state is its last temperature and whether that was an increase. It is added to
        the batch as one row, which represents the run's first increase while its timer is pending.
        Once the run has alerted, that row has a null ``clock_us``, so the run is still tracked but
        never fires again.
        """
        duration_us = self.duration_s * MICROS_PER_SECOND
        state = batch.state("last_readings", f"{_LAST_READING_SCHEMA}, in_run BOOLEAN")
        run_start_columns = {
            "seq": F.coalesce("run_seq", "seq"),
            "clock_us": F.col("due") - duration_us,
        }
        previous_readings = (
            load_sensor_state(
                state, readings.select("id").union(timers.select("id")), batch
            )
            .join(timers.withColumnRenamed("seq", "run_seq"), "id", "left")
            .withColumns(run_start_columns)
            .drop("run_seq", "due")
        )
        new_readings = readings.select("id", "seq", "temperature", "clock_us")
        combined = new_readings.unionByName(previous_readings, allowMissingColumns=True)
        timeline = in_arrival_order(combined, batch.row_count)
        runs = batch.hold_for_state(
            alerts.find_rising_runs(
                timeline, "clock_us", duration_us, known_rise=F.col("in_run")
            )
        )
        active_runs = runs.where(F.isnull("ended")).select(
            "id", F.lit(True).alias("in_run")
        )
        state.upsert(get_latest_temperatures(combined).join(active_runs, "id", "left"))
        return runs.where(F.isnotnull("due"))


@dataclass(kw_only=True)
class SilenceAlerts(MicroBatchJob):
    """Alert as soon as the watermark shows that a sensor was inactive for over ``timeout_s``.

    The state holds the seconds in which a sensor reported and whose timeout has not yet expired.
    """

    timeout_s: int = alerts.SILENCE_TIMEOUT_S
    delay_s: int = 3

    feed = READINGS

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = "id STRING, last_epoch_s BIGINT, alert_epoch_s BIGINT"
        return {"alerts": AppendLog(folder / "alerts", schema)}

    def transform(self, df: DataFrame) -> DataFrame:
        return filter_valid_readings(df).drop("arrived_at")

    def process(self, readings: DataFrame, batch: MicroBatch) -> None:
        state = batch.state("running_timeouts", sessions.SPAN_SCHEMA, ["id", "last_s"])
        on_time_readings = drop_late_readings(batch.hold(readings), batch, self.delay_s)
        spans = sessions.to_spans(on_time_readings).unionByName(state.read())
        watermark_s = newest_s(batch) - self.delay_s
        silences = sessions.find_silences(spans, self.timeout_s)
        batch.write("alerts", silences.where(F.col("alert_epoch_s") < watermark_s))
        unexpired_spans = spans.where(F.col("last_s") + self.timeout_s >= watermark_s)
        state.replace(sessions.aggregate_spans_by_cell(unexpired_spans, cell_s=1))


@dataclass(kw_only=True)
class SensorPresence(MicroBatchJob):
    """Log when each sensor comes online, and when it has been inactive for over ``timeout_s``.

    Any row with an ID counts as a heartbeat, so a sensor with a wrong clock or a broken probe is
    still detected. A heartbeat's time is the running maximum of ``arrived_at`` over such rows, and
    the sensor is online from then. It goes offline when other sensors' heartbeats advance the
    clock past its timeout.
    """

    timeout_s: int = alerts.SILENCE_TIMEOUT_S

    feed = READINGS

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = "id STRING, changed_at TIMESTAMP, is_online BOOLEAN"
        return {"changes": AppendLog(folder / "changes", schema)}

    def transform(self, df: DataFrame) -> DataFrame:
        return df.where(F.isnotnull("id")).select("seq", "id", "arrived_at")

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        timeout_us = self.timeout_s * MICROS_PER_SECOND
        new_heartbeats = with_arrival_clock(batch.hold(df), batch)
        online_state = batch.state("online", "id STRING, clock_us BIGINT")
        heartbeats = union_with_state(new_heartbeats.drop("seq"), online_state.read())
        sensor_sessions = batch.hold_for_state(
            sessions.sessionize(
                heartbeats, "clock_us", timeout_us, {FROM_STATE_COLUMN: F.max}
            )
        )
        offline_us = F.col("last") + timeout_us
        has_timed_out = offline_us < clock_us(batch)
        change_times = F.array(
            F.when(has_timed_out, offline_us),
            F.when(~F.col(FROM_STATE_COLUMN), F.col("first")),
        )
        changes = sensor_sessions.select(
            "id", F.posexplode(change_times).alias("kind", "changed_us")
        ).dropna()
        change_columns = {
            "changed_at": F.timestamp_micros("changed_us"),
            "is_online": F.col("kind") == 1,
        }
        batch.write("changes", changes.withColumns(change_columns))
        online_state.replace(
            sensor_sessions.where(~has_timed_out).withColumnRenamed("last", "clock_us")
        )


@dataclass(kw_only=True)
class RangeAlerts(TopicJob):
    """Alert when a reading is over ``margin`` outside its sensor's normal range, or none exists.

    The ranges are recomputed from the readings stored at ``history`` each time the job starts.
    """

    history: str
    margin: float = ranges.MARGIN_DEGREES

    needs_order = False

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        return {
            "ranges": KeyedTable(folder / "ranges", ranges.RANGE_SCHEMA),
            "alerts": AppendLog(folder / "alerts", ranges.ALERT_SCHEMA),
        }

    def start(self, **trigger: Any) -> StreamingQuery:
        historical_readings = self.spark.read.schema(READINGS.schema).parquet(
            self.history
        )
        with Workspace(self.spark, "ranges") as workspace:
            self.sinks["ranges"].replace(
                ranges.compute_normal_ranges(
                    filter_valid_readings(historical_readings), workspace
                )
            )
        return super().start(**trigger)

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        out_of_range = ranges.find_out_of_range_readings(
            df, self.read("ranges"), self.margin
        )
        batch.write("alerts", self.once(out_of_range, batch))
