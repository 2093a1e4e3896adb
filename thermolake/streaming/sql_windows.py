"""Event-time SQL window queries, evaluated continuously over a stream.

Spark does not support row frames on a stream, and its watermark advances only between batches.
Here the watermark advances with every reading, and in each batch the ``file_readings`` view holds
the readings newly finalized for a query. Spark then runs it as a regular batch query.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.folders import Folder
from thermolake.functions.columns import null_as_false
from thermolake.functions.times import window_end
from thermolake.operators.timeline import (
    CONTEXT_COLUMN,
    EVENT_ORDER,
    SLICE_COLUMN,
    in_event_order,
)
from thermolake.sinks.base import Sink
from thermolake.sinks.logs import AppendLog
from thermolake.sources.records import RECORD_COLUMNS
from thermolake.sources.tables import LINES, READING_SCHEMA
from thermolake.streaming.files import READINGS_VIEW, register_readings
from thermolake.streaming.job import MicroBatchJob
from thermolake.streaming.state import MicroBatch
from thermolake.streaming.steps import (
    FROM_STATE_COLUMN,
    get_closing_watermark,
    drop_state_rows,
    track_event_time,
    union_with_previous_top_n,
    union_with_state,
)

TUMBLING_QUERY = f"""
    SELECT min(seq) AS seq, id, window.end AS ts, count(*) AS id_cnt,
           avg(temperature) AS temp_avg, min(ts) AS ts_min
    FROM {READINGS_VIEW}
    GROUP BY id, window(ts, '10 seconds')
"""

ROW_FRAME_QUERY = f"""
    SELECT seq, id, ts, count(*) OVER recent AS id_cnt,
           avg(temperature) OVER recent AS temp_avg, min(ts) OVER recent AS ts_min
    FROM {READINGS_VIEW}
    WINDOW recent AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

# Patterns for the clauses that determine when a query's rows are final.
_TUMBLING_WINDOW = re.compile(
    r"(?i)\bwindow\s*\(\s*ts\s*,\s*'(\d+) (second|minute|hour)s?'\s*\)"
)
_ROW_FRAME = re.compile(
    r"(?i)(PARTITION\s+BY\s+id)"
    r"(\s+ORDER\s+BY\s+ts\s*,\s*seq\s+ROWS\s+BETWEEN\s+(\d+)\s+PRECEDING\s+AND\s+CURRENT\s+ROW)"
)
_ANY_FRAME = re.compile(r"(?i)\b(?:OVER|AS)\s*\(")
_SELECT = re.compile(r"(?i)\bSELECT\b")

_SECONDS_PER = {"second": 1, "minute": 60, "hour": 3600}
_READING = ("seq", *RECORD_COLUMNS)


@dataclass(kw_only=True)
class SqlWindows(MicroBatchJob):
    """Append the finalized rows of a tumbling-window query and a row-frame query.

    The view has ``seq``, ``id``, ``epoch_s``, ``temperature`` and the event time ``ts``. The first
    query groups by one ``window(ts, '<n> seconds')``. The second is a single SELECT whose frames
    match ``PARTITION BY id ORDER BY ts, seq ROWS BETWEEN <n> PRECEDING AND CURRENT ROW``. Readings
    that arrive too late for either query are written to the late output.
    """

    tumble_sql: str = TUMBLING_QUERY
    over_sql: str = ROW_FRAME_QUERY
    delay_s: int = 2

    feed = LINES

    def __post_init__(self) -> None:
        windows = _TUMBLING_WINDOW.findall(self.tumble_sql)
        if len(windows) != 1:
            raise ValueError(
                "the first query must group by one tumbling window over ts"
            )
        frames = _ROW_FRAME.findall(self.over_sql)
        is_single_select = len(_SELECT.findall(self.over_sql)) == 1
        if not (
            frames
            and is_single_select
            and len(frames) == len(_ANY_FRAME.findall(self.over_sql))
        ):
            raise ValueError(
                "the second query must be one SELECT over a sensor's preceding rows"
            )
        self._window_s = int(windows[0][0]) * _SECONDS_PER[windows[0][1].lower()]
        self._preceding = max(1, *(int(preceding) for *_, preceding in frames))
        super().__post_init__()

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        self.declare_tables()
        queries = {"tumble": self.tumble_sql, "over": self.over_sql}
        schemas = {
            name: self.spark.sql(sql).schema.toNullable()
            for name, sql in queries.items()
        }
        late_schema = f"{READING_SCHEMA}, in_tumble BOOLEAN, in_over BOOLEAN"
        sinks = {
            name: AppendLog(folder / name, schema.toDDL())
            for name, schema in schemas.items()
        }
        return {**sinks, "late": AppendLog(folder / "late", late_schema)}

    def declare_tables(self) -> None:
        register_readings(self.open(self.source, self.feed))

    def transform(self, lines: DataFrame) -> DataFrame:
        return register_readings(lines).select(*_READING)

    def process(self, readings: DataFrame, batch: MicroBatch) -> None:
        epoch_s = F.col("epoch_s")
        end_s = window_end("epoch_s", self._window_s)
        row_watermark_s = F.col("newest_s") - self.delay_s
        incoming = track_event_time(batch.hold(readings), batch).select(
            *_READING,
            (~null_as_false(end_s <= row_watermark_s)).alias("in_tumble"),
            (~null_as_false(epoch_s < row_watermark_s)).alias("in_over"),
        )
        state = batch.state("waiting", incoming.schema.simpleString(), ["seq"])
        pending = batch.hold(union_with_state(incoming, state.read()))
        batch.set_aside(
            "late", drop_state_rows(pending).where("NOT (in_tumble AND in_over)")
        )

        watermark_s = get_closing_watermark(batch, self.delay_s)
        is_final = {
            "in_tumble": end_s <= watermark_s,
            "in_over": epoch_s <= watermark_s,
        }
        tumble_input, over_input = (
            pending.where(F.col(flag) & cond).select(*_READING)
            for flag, cond in is_final.items()
        )
        batch.write("tumble", _run_query(self.tumble_sql, tumble_input))
        batch.write("over", self._row_frames(over_input, batch))
        pending_flags = {flag: F.col(flag) & ~cond for flag, cond in is_final.items()}
        state.replace(pending.withColumns(pending_flags).where("in_tumble OR in_over"))

    def _row_frames(self, readings: DataFrame, batch: MicroBatch) -> DataFrame:
        """Run the row-frame query per sensor slice, including the lookback rows its frames need."""
        combined = union_with_previous_top_n(
            readings, batch, EVENT_ORDER, self._preceding
        )
        slices = in_event_order(combined, batch.row_count).cut(lookback=self._preceding)
        query = _ROW_FRAME.sub(rf"\1, {SLICE_COLUMN}\2", self.over_sql)
        query = _SELECT.sub(
            f"SELECT {CONTEXT_COLUMN} OR {FROM_STATE_COLUMN} AS {CONTEXT_COLUMN},",
            query,
        )
        return _run_query(query, slices.rows).where(~F.col(CONTEXT_COLUMN))


def _run_query(query: str, readings: DataFrame) -> DataFrame:
    readings.withColumn("ts", F.timestamp_seconds("epoch_s")).createOrReplaceTempView(
        READINGS_VIEW
    )
    return readings.sparkSession.sql(query)
