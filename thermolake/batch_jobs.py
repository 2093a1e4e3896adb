"""Batch jobs that maintain stored tables. Every job is safe to rerun."""

from __future__ import annotations

import datetime
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.folders import Folder, materialize
from thermolake.functions.times import local_day_start_s, window_start
from thermolake.operators import alerts
from thermolake.operators.aggregates import (
    COUNT_AND_EXTREMES_AGGS,
    EXTREMES_AGGS,
    to_partial_extremes,
)
from thermolake.operators.grouping import fold, top_n_per_group
from thermolake.operators.reports import REPORT_SCHEMA, daily_report
from thermolake.operators.timeline import EVENT_ORDER, in_event_order
from thermolake.operators.watermarks import (
    LATE_DROPPED,
    LatenessPolicy,
    classify_lateness,
    has_lateness,
)
from thermolake.operators.windows import WINDOW_KEY
from thermolake.sinks.keyed import KeyedTable
from thermolake.sinks.logs import AppendLog, PartitionedTable
from thermolake.sources.recording import record
from thermolake.sources.records import (
    TAB,
    validate_records,
    is_valid_record,
    parse_readings,
)
from thermolake.sources.tables import (
    LINES,
    READING_SCHEMA,
    READINGS,
    TICKS,
    Table,
    filter_valid_readings,
)


@dataclass
class BatchJob(ABC):
    """Base class for batch jobs that store their tables under ``output``."""

    output: Folder

    feed: ClassVar[Table] = READINGS

    @abstractmethod
    def run(self, rows: DataFrame) -> None:
        """Update the job's tables from ``rows``, which must match the schema of ``feed``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's result from its tables."""


class StrictLoad(BatchJob):
    """Load a file only if all of its lines are valid, and record a validation result per file.

    Each run must receive complete files. Files loaded by an earlier run are skipped. Rejected
    files are validated again, since they may have been corrected.
    """

    feed = LINES

    @cached_property
    def readings(self) -> AppendLog:
        return AppendLog(
            self.output / "readings", f"file_name STRING, {READING_SCHEMA}"
        )

    @cached_property
    def verdicts(self) -> AppendLog:
        schema = """file_name STRING, line_count BIGINT, bad_count BIGINT, first_bad_line BIGINT,
                     loaded BOOLEAN, load_no INT"""
        return AppendLog(self.output / "verdicts", schema)

    def run(self, lines: DataFrame) -> None:
        load_no = max(self.verdicts.batches(), default=-1) + 1
        new_lines = lines.join(
            self._verdicts_in_force().where("loaded"), "file_name", "left_anti"
        )
        validation_results = (
            validate_records(new_lines, "line", TAB)
            .withColumn("is_bad", ~is_valid_record())
            .groupBy("file_name")
            .agg(
                F.count("*").alias("line_count"),
                F.count_if("is_bad").alias("bad_count"),
                F.min(F.when(F.col("is_bad"), F.col("line_no"))).alias(
                    "first_bad_line"
                ),
            )
            .withColumns({"loaded": F.col("bad_count") == 0, "load_no": F.lit(load_no)})
        )
        self.verdicts.write(validation_results, load_no)
        valid_files = self.verdicts.read_batches([load_no]).where("loaded")
        valid_lines = lines.join(valid_files, "file_name", "left_semi")
        self.readings.write(parse_readings(valid_lines, "line", TAB), load_no)

    def result(self) -> DataFrame:
        """Return each file's latest validation result and the number of readings actually stored."""
        latest_results = top_n_per_group(
            self._verdicts_in_force(), ["file_name"], ["load_no"], 1
        )
        stored_counts = (
            self.readings.read()
            .groupBy("file_name")
            .agg(F.count("*").alias("stored_count"))
        )
        report = latest_results.drop("load_no").join(stored_counts, "file_name", "left")
        return report.fillna(0, ["stored_count"])

    def _verdicts_in_force(self) -> DataFrame:
        """Return validation results, excluding runs that stopped before writing their readings."""
        return self.verdicts.read_batches(self.readings.batches())


@dataclass(kw_only=True)
class RepairWindows(BatchJob):
    """Store window aggregates as a streaming job would, then backfill the dropped late readings.

    The input may mix new and already processed readings: duplicates do not affect minima and
    maxima, and dropped readings are upserted by ``seq``.
    """

    window_s: int = LatenessPolicy.window_s
    delay_s: int = LatenessPolicy.delay_s
    allowed_lateness_s: int = LatenessPolicy.allowed_lateness_s

    @cached_property
    def dropped(self) -> KeyedTable:
        return KeyedTable(self.output / "dropped", READING_SCHEMA, ["seq"])

    @cached_property
    def windows(self) -> KeyedTable:
        schema = """id STRING, window_start BIGINT, dropped_count BIGINT,
                     live_min_temperature DOUBLE, min_temperature DOUBLE, max_epoch_s BIGINT"""
        return KeyedTable(self.output / "windows", schema, WINDOW_KEY)

    @cached_property
    def advances(self) -> KeyedTable:
        """The readings that advanced the watermark, stored so that later runs can restore it."""
        return KeyedTable(
            self.output / "advances", "seq BIGINT, epoch_s BIGINT", ["seq"]
        )

    def run(self, rows: DataFrame) -> None:
        self.store_live_results(filter_valid_readings(rows))
        self.repair()

    def result(self) -> DataFrame:
        """Return the windows that were backfilled with late readings."""
        return self.windows.read().where(F.col("dropped_count") > 0)

    def store_live_results(self, readings: DataFrame) -> None:
        """Replay ``readings`` in arrival order, carrying over the watermark from earlier runs."""
        policy = LatenessPolicy(self.window_s, self.delay_s, self.allowed_lateness_s)
        replay_input = readings.unionByName(
            self.advances.read(), allowMissingColumns=True
        )
        classified = classify_lateness(replay_input, policy).where(F.isnotnull("id"))
        is_dropped = has_lateness(LATE_DROPPED)
        self.adopt(
            self._summarise(classified.where(~is_dropped)), classified.where(is_dropped)
        )
        self.advances.upsert(classified.where("newest_s IS NULL OR epoch_s > newest_s"))

    def adopt(self, windows: DataFrame, late: DataFrame) -> None:
        """Upsert the windows and late readings of a streaming job such as ``WindowMinimum``."""
        live_windows = windows.selectExpr(
            *WINDOW_KEY,
            "0L AS dropped_count",
            "min_temperature AS live_min_temperature",
            *EXTREMES_AGGS,
        )
        if not self.windows.is_new():
            combined = live_windows.unionByName(
                self.windows.look_up(live_windows.select(*WINDOW_KEY))
            )
            aggs = {
                "dropped_count": F.max,
                "live_min_temperature": F.min,
                **EXTREMES_AGGS,
            }
            live_windows = fold(combined, WINDOW_KEY, aggs)
        self.dropped.upsert(late)
        self.windows.upsert(live_windows)

    def repair(self) -> None:
        """Merge the dropped readings into the stored windows."""
        late_windows = self._summarise(self.dropped.read()).alias("late")
        repaired = late_windows.join(
            self.windows.read().alias("stored"), list(WINDOW_KEY), "left"
        ).select(
            *WINDOW_KEY,
            F.col("late.reading_count").alias("dropped_count"),
            "stored.live_min_temperature",
            F.least("late.min_temperature", "stored.min_temperature").alias(
                "min_temperature"
            ),
            F.greatest("late.max_epoch_s", "stored.max_epoch_s").alias("max_epoch_s"),
        )
        self.windows.upsert(repaired)

    def _summarise(self, readings: DataFrame) -> DataFrame:
        start_col = window_start("epoch_s", self.window_s).alias("window_start")
        return fold(
            to_partial_extremes(readings, "id", start_col),
            WINDOW_KEY,
            COUNT_AND_EXTREMES_AGGS,
        )


class MergeLatest(BatchJob):
    """Maintain the latest reading per sensor. Loads are idempotent and may arrive in any order."""

    @cached_property
    def latest(self) -> KeyedTable:
        schema = "id STRING, seq BIGINT, epoch_s BIGINT, temperature DOUBLE"
        return KeyedTable(self.output / "latest", schema)

    def run(self, rows: DataFrame) -> None:
        """Insert new sensors, and update existing ones only if the incoming reading is newer."""

        def event_order_key(alias: str) -> Column:
            return F.struct(*(f"{alias}.{column}" for column in EVENT_ORDER))

        incoming = top_n_per_group(
            filter_valid_readings(rows), ["id"], EVENT_ORDER, 1
        ).alias("offered")
        is_same_sensor = F.col("offered.id") == F.col("stored.id")
        is_stale = is_same_sensor & (
            event_order_key("offered") <= event_order_key("stored")
        )
        self.latest.upsert(
            incoming.join(self.result().alias("stored"), is_stale, "left_anti")
        )

    def result(self) -> DataFrame:
        return self.latest.read()


@dataclass(kw_only=True)
class AlertFeed(BatchJob):
    """Overwrite the alerts table with all jump, rise and silence alerts found in the readings."""

    threshold: float = alerts.JUMP_THRESHOLD_DEGREES
    rise_s: int = alerts.RISE_DURATION_S
    silence_s: int = alerts.SILENCE_TIMEOUT_S

    @cached_property
    def table(self) -> KeyedTable:
        schema = "kind STRING, seq BIGINT, id STRING, alert_epoch_s BIGINT"
        return KeyedTable(self.output / "alerts", schema, ["kind", "seq"])

    def run(self, rows: DataFrame) -> None:
        timeline = in_event_order(filter_valid_readings(rows), rows.count())
        self.table.replace(
            alerts.detect_all_alerts(
                timeline, self.threshold, self.rise_s, self.silence_s
            )
        )

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass(kw_only=True)
class DailyReport(BatchJob):
    """Write a report per sensor and local day, overwriting only the day partitions it covers.

    ``since`` is the first date to report on, such as 2025-03-11. Only each sensor's last reading
    before that date is retained, so that jumps and sessions spanning midnight stay correct.
    """

    since: str | None = None

    @cached_property
    def table(self) -> PartitionedTable:
        return PartitionedTable(self.output / "days", REPORT_SCHEMA, "local_day")

    def run(self, rows: DataFrame) -> None:
        readings = filter_valid_readings(rows)
        if self.since is None:
            self.table.write(daily_report(in_event_order(readings, rows.count())))
        else:
            self.table.write(
                self._report_from(readings, datetime.date.fromisoformat(self.since))
            )

    def result(self) -> DataFrame:
        return self.table.read()

    def _report_from(self, readings: DataFrame, start_date: datetime.date) -> DataFrame:
        is_before_start = F.col("epoch_s") < local_day_start_s(start_date)
        predecessors = top_n_per_group(
            readings.where(is_before_start), ["id"], EVENT_ORDER, 1
        )
        report_input = readings.where(~is_before_start).unionByName(
            materialize(predecessors, "predecessors")
        )
        return daily_report(in_event_order(report_input)).where(
            F.col("local_day") >= start_date
        )


class RecordTicks(BatchJob):
    """Record polled ticks in order so that a streaming job can replay them.

    Streams checkpoint their offset into a recording, so an existing recording is never
    overwritten. Rerunning with different ticks raises ``ValueError``.
    """

    feed = TICKS

    @property
    def recording(self) -> Folder:
        return self.output / "recording"

    def run(self, rows: DataFrame) -> None:
        if not self.recording.exists():
            self.output.publish(
                "recording", lambda staging_dir: record(rows, staging_dir.path)
            )
        elif _checksum(rows) != _checksum(self.result().select(*rows.columns)):
            raise ValueError(f"{self.recording.path} holds a recording of other ticks")

    def result(self) -> DataFrame:
        return self.output.spark.read.parquet(self.recording.path)


def _checksum(rows: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    return tuple(
        rows.agg(F.count("*"), F.sum(F.xxhash64("*").cast("DECIMAL(38, 0)"))).first()
    )
