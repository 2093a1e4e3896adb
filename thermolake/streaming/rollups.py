"""Windowed aggregations with unbounded lateness: late readings always update the stored rows.

Bounding state with a watermark would drop late readings. Instead, the output table serves as the
state, and each batch looks up only the windows it affects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.folders import Folder
from thermolake.functions.times import HOUR_S, window_start
from thermolake.operators import windows
from thermolake.operators.aggregates import COUNT_AND_EXTREMES_AGGS
from thermolake.operators.grouping import fold
from thermolake.operators.sketches import estimate_active_sensors
from thermolake.operators.windows import EXTREMES_SCHEMA, TOTALS_AGGS, WINDOW_KEY
from thermolake.sinks.base import Sink
from thermolake.sinks.keyed import HistoryTable, KeyedTable
from thermolake.sources.tables import READINGS, filter_valid_readings
from thermolake.streaming.job import MicroBatchJob, QueryJob
from thermolake.streaming.state import MicroBatch

_SHORT_WINDOW_KEY = ("hour_start", *WINDOW_KEY)


def create_extremes_table(table_dir: Folder) -> HistoryTable:
    """Create a table for the results of ``window_extremes``."""
    return HistoryTable(table_dir, EXTREMES_SCHEMA, WINDOW_KEY, "window_start")


def merge_extremes(updates: DataFrame, output_name: str, batch: MicroBatch) -> None:
    """Merge a batch's window aggregates into an output built by :func:`create_extremes_table`."""
    table = batch.published(output_name)
    if not table.is_new():
        existing = table.look_up(batch.hold(updates).select(*WINDOW_KEY))
        updates = fold(
            updates.unionByName(existing), WINDOW_KEY, COUNT_AND_EXTREMES_AGGS
        )
    table.upsert(updates)


@dataclass(kw_only=True)
class ArrivalWindows(MicroBatchJob):
    """Compute per-sensor counts and min/max values in tumbling or sliding arrival-time windows."""

    size_s: int = 15
    slide_s: int = 15
    offset_s: int = 3

    feed = READINGS
    needs_order = False

    def outputs(self, output_dir: Folder) -> dict[str, Sink]:
        return {"windows": create_extremes_table(output_dir / "windows")}

    def transform(self, df: DataFrame) -> DataFrame:
        return filter_valid_readings(df).drop("seq")

    def process(self, readings: DataFrame, batch: MicroBatch) -> None:
        window_args = (self.size_s, self.slide_s, self.offset_s)
        merge_extremes(
            windows.window_extremes(readings, "arrived_at", *window_args),
            "windows",
            batch,
        )


@dataclass(kw_only=True)
class HourlyRollup(MicroBatchJob):
    """Maintain short event-time windows per sensor and roll them up into hourly aggregates.

    A late reading can lower a short window's mean, so each affected hour is fully recomputed.
    """

    window_s: int = 10

    feed = READINGS
    needs_order = False

    def outputs(self, output_dir: Folder) -> dict[str, Sink]:
        window_schema = f"hour_start BIGINT, {windows.TOTALS_SCHEMA}"
        hourly_schema = """id STRING, hour_start BIGINT, window_count BIGINT, reading_count BIGINT,
                    temp_avg DOUBLE, peak_window_avg DOUBLE"""
        return {
            "windows": HistoryTable(
                output_dir / "windows", window_schema, _SHORT_WINDOW_KEY, "hour_start"
            ),
            "hours": KeyedTable(
                output_dir / "hours",
                hourly_schema,
                ["id", "hour_start"],
                compacts=False,
            ),
        }

    def transform(self, df: DataFrame) -> DataFrame:
        totals = windows.to_partial_window_totals(
            filter_valid_readings(df), self.window_s
        )
        return totals.withColumn("hour_start", window_start("window_start", HOUR_S))

    def process(self, partial_totals: DataFrame, batch: MicroBatch) -> None:
        table = batch.published("windows")
        totals = fold(partial_totals, _SHORT_WINDOW_KEY, TOTALS_AGGS)
        totals = batch.hold(totals.withColumn("changed", F.lit(True)))
        if not table.is_new():
            existing_totals = table.look_up(totals.select("id", "hour_start"))
            combined = totals.unionByName(existing_totals, allowMissingColumns=True)
            totals = batch.hold(
                fold(combined, _SHORT_WINDOW_KEY, {**TOTALS_AGGS, "changed": F.max})
            )
        table.upsert(totals.where("changed"))
        hourly_aggs = totals.groupBy("id", "hour_start").agg(
            F.count("*").alias("window_count"),
            F.sum("reading_count").alias("reading_count"),
            (F.sum("temp_sum") / F.sum("reading_count")).alias("temp_avg"),
            F.max(F.col("temp_sum") / F.col("reading_count")).alias("peak_window_avg"),
        )
        batch.write("hours", hourly_aggs)


class ActiveSensors(QueryJob):
    """Estimate the distinct sensor count per hour. The state is one small sketch per hour."""

    feed = READINGS
    output_mode = "update"

    def outputs(self, output_dir: Folder) -> dict[str, Sink]:
        schema = "hour_start TIMESTAMP, row_count BIGINT, sensor_estimate BIGINT"
        return {"hours": KeyedTable(output_dir / "hours", schema, ["hour_start"])}

    def transform(self, df: DataFrame) -> DataFrame:
        return estimate_active_sensors(df)
