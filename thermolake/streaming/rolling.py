"""Jobs that emit per-reading statuses, running aggregates and count windows for each sensor."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from thermolake.folders import Folder
from thermolake.operators import rolling
from thermolake.operators.aggregates import to_partial_extremes
from thermolake.operators.grouping import top_n_per_group
from thermolake.operators.routing import (
    HIGH_THRESHOLD_DEGREES,
    build_status_feed,
    filter_by_id_prefix,
)
from thermolake.sinks.base import Sink
from thermolake.sinks.logs import AppendLog
from thermolake.sources.records import parse_line_readings
from thermolake.sources.tables import LINES, READINGS, filter_valid_readings
from thermolake.streaming.job import MicroBatchJob, QueryJob
from thermolake.streaming.state import MicroBatch
from thermolake.streaming.steps import (
    is_in_current_batch,
    continue_running,
    load_sensor_state,
)


@dataclass(kw_only=True)
class ReportStatus(QueryJob):
    """Emit a status for each row: a warning if its temperature is high, otherwise healthy."""

    threshold: float = HIGH_THRESHOLD_DEGREES

    feed = READINGS

    def outputs(self, output_dir: Folder) -> dict[str, Sink]:
        schema = "seq BIGINT, id STRING, temperature DOUBLE, status STRING"
        return {"statuses": AppendLog(output_dir / "statuses", schema)}

    def transform(self, df: DataFrame) -> DataFrame:
        return build_status_feed(df, self.threshold)


@dataclass(kw_only=True)
class RollingMinimum(MicroBatchJob):
    """For each reading of a matching sensor, emit its coldest record and max timestamp so far."""

    prefix: str = "s1"

    feed = LINES

    def outputs(self, output_dir: Folder) -> dict[str, Sink]:
        schema = """seq BIGINT, id STRING, min_temperature DOUBLE, coldest_epoch_s BIGINT,
                     max_epoch_s BIGINT"""
        return {"minima": AppendLog(output_dir / "minima", schema)}

    def transform(self, lines: DataFrame) -> DataFrame:
        return filter_by_id_prefix(parse_line_readings(lines), self.prefix)

    def process(self, readings: DataFrame, batch: MicroBatch) -> None:
        running_agg = partial(continue_running, batch=batch)
        batch.write(
            "minima", rolling.running_coldest_record(batch.hold(readings), running_agg)
        )


@dataclass(kw_only=True)
class CountWindows(MicroBatchJob):
    """Aggregate every ``size`` consecutive readings per sensor, emitting only complete windows.

    The state holds each sensor's latest window. It is added to the next batch as a single row
    carrying the cumulative reading count, which assigns it to the same window again if that
    window is still incomplete.
    """

    size: int = 3

    feed = READINGS

    def outputs(self, output_dir: Folder) -> dict[str, Sink]:
        schema = """id STRING, window_no BIGINT, last_seq BIGINT, max_epoch_s BIGINT,
                     min_temperature DOUBLE"""
        return {"windows": AppendLog(output_dir / "windows", schema)}

    def transform(self, df: DataFrame) -> DataFrame:
        return to_partial_extremes(filter_valid_readings(df), "id", "seq")

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        partial_aggs = batch.hold(df)
        is_new = is_in_current_batch(partial_aggs, batch)
        state = batch.state("latest_windows", partial_aggs.schema.simpleString())
        combined = partial_aggs.unionByName(
            load_sensor_state(state, partial_aggs, batch)
        )
        windows = batch.hold_for_state(
            rolling.aggregate_count_windows(combined, self.size, batch.row_count)
        )
        batch.write(
            "windows",
            rolling.select_complete_count_windows(windows.where(is_new), self.size),
        )
        state.upsert(top_n_per_group(windows, ["id"], ["window_no"], 1))
