"""Event-time window jobs.

The watermark advances with every reading (see :mod:`thermolake.operators.watermarks`), so results
do not depend on batch boundaries. State retains only data that the watermark has not passed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.folders import Folder
from thermolake.functions.columns import null_as_false
from thermolake.functions.times import window_start
from thermolake.operators import sessions, windows
from thermolake.operators.aggregates import (
    COUNT_AND_EXTREMES_AGGS,
    EXTREMES_AGGS,
    to_partial_extremes,
)
from thermolake.operators.grouping import fold
from thermolake.operators.routing import filter_by_id
from thermolake.operators.timeline import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    Timeline,
    in_event_order,
)
from thermolake.operators.watermarks import (
    LATE_ACCEPTED,
    LATE_DROPPED,
    MARKER_ID,
    ON_TIME,
    LatenessPolicy,
    has_lateness,
    with_punctuated_watermarks,
)
from thermolake.operators.windows import WINDOW_KEY
from thermolake.sinks.base import Sink
from thermolake.sinks.keyed import KeyedTable
from thermolake.sinks.logs import AppendLog
from thermolake.sources.records import parse_line_readings
from thermolake.sources.tables import (
    LINES,
    READING_SCHEMA,
    READINGS,
    filter_valid_readings,
)
from thermolake.streaming.job import MicroBatchJob
from thermolake.streaming.state import MicroBatch
from thermolake.streaming.steps import (
    get_closing_watermark,
    interleave_partitions,
    drop_state_rows,
    newest_s,
    drop_late_readings,
    track_event_time,
    union_with_previous_top_n,
)
from thermolake.streaming.topics import TopicJob

MINIMUM_SCHEMA = (
    "id STRING, window_start BIGINT, max_epoch_s BIGINT, min_temperature DOUBLE"
)


@dataclass(kw_only=True)
class TumblingStats(MicroBatchJob):
    """Append count, mean and earliest timestamp of each sensor's tumbling window when it closes."""

    window_s: int = 10
    delay_s: int = 2

    feed = LINES

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = """id STRING, window_end TIMESTAMP, id_cnt BIGINT, temp_avg DOUBLE,
                     ts_min TIMESTAMP"""
        return {"windows": AppendLog(folder / "windows", schema)}

    def transform(self, lines: DataFrame) -> DataFrame:
        return parse_line_readings(lines)

    def process(self, readings: DataFrame, batch: MicroBatch) -> None:
        policy = LatenessPolicy(self.window_s, self.delay_s, allowed_lateness_s=0)
        classified = policy.classify(track_event_time(batch.hold(readings), batch))
        on_time = classified.where(has_lateness(ON_TIME))
        state = batch.state("open_windows", windows.TOTALS_SCHEMA, WINDOW_KEY)
        combined = windows.to_partial_window_totals(on_time, self.window_s).unionByName(
            state.read()
        )
        totals = batch.hold_for_state(fold(combined, WINDOW_KEY, windows.TOTALS_AGGS))
        is_closed = policy.is_closed(get_closing_watermark(batch, self.delay_s))
        batch.write(
            "windows", windows.stats_from_totals(totals.where(is_closed), self.window_s)
        )
        state.replace(totals.where(~is_closed))


@dataclass(kw_only=True)
class WatermarkedWindows(MicroBatchJob):
    """Append each sensor's tumbling or sliding windows once the watermark has reached their end.

    A reading is assigned to each of its windows that is still open on arrival; if none is, it
    goes to the late output. Use a ``delay_s`` of zero for a feed with ascending timestamps.
    """

    size_s: int = 15
    slide_s: int = 15
    offset_s: int = 0
    delay_s: int = 3

    feed = READINGS

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        return {
            "windows": AppendLog(folder / "windows", windows.EXTREMES_SCHEMA),
            "late": AppendLog(folder / "late", READING_SCHEMA),
        }

    def transform(self, rows: DataFrame) -> DataFrame:
        return filter_valid_readings(rows).drop("arrived_at")

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        policy = LatenessPolicy(self.size_s, self.delay_s)
        last_start = (
            window_start(F.col("epoch_s") - self.offset_s, self.slide_s) + self.offset_s
        )
        readings = track_event_time(batch.hold(rows), batch).withColumn(
            "window_start", last_start
        )
        was_closed = null_as_false(policy.is_closed(F.col("newest_s") - self.delay_s))
        batch.set_aside("late", readings.where(was_closed))

        starts = F.array(
            *(last_start - shift_s for shift_s in range(0, self.size_s, self.slide_s))
        )
        windowed = readings.withColumn("window_start", F.explode(starts))
        windowed = windowed.where(~was_closed & ~policy.is_closed(F.col("epoch_s")))
        state = batch.state(
            "open_windows", f"{MINIMUM_SCHEMA}, reading_count BIGINT", WINDOW_KEY
        )
        combined = to_partial_extremes(windowed, *WINDOW_KEY).unionByName(state.read())
        results = batch.hold_for_state(
            fold(combined, WINDOW_KEY, COUNT_AND_EXTREMES_AGGS)
        )
        is_closed = policy.is_closed(get_closing_watermark(batch, self.delay_s))
        start_ts = F.timestamp_seconds("window_start")
        batch.write(
            "windows", results.where(is_closed).withColumn("window_start", start_ts)
        )
        state.replace(results.where(~is_closed))


@dataclass(kw_only=True)
class MovingAverage(MicroBatchJob):
    """Append the event-time moving average of each reading and its preceding rows once final.

    A reading is buffered until the watermark reaches it; after that, no new reading can precede it.
    """

    preceding: int = 2
    delay_s: int = 2

    feed = LINES

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = "seq BIGINT, id STRING, ts TIMESTAMP, id_cnt BIGINT, temp_avg DOUBLE"
        return {"averages": AppendLog(folder / "averages", schema)}

    def transform(self, lines: DataFrame) -> DataFrame:
        return parse_line_readings(lines)

    def process(self, readings: DataFrame, batch: MicroBatch) -> None:
        state = batch.state("waiting", READING_SCHEMA, ["seq"])
        on_time = drop_late_readings(batch.hold(readings), batch, self.delay_s)
        pending = batch.hold(on_time.unionByName(state.read()))
        is_final = F.col("epoch_s") <= get_closing_watermark(batch, self.delay_s)
        combined = union_with_previous_top_n(
            pending.where(is_final), batch, EVENT_ORDER, self.preceding
        )
        averages = windows.moving_average(in_event_order(combined), self.preceding)
        batch.write("averages", drop_state_rows(averages))
        state.replace(pending.where(~is_final))


@dataclass(kw_only=True)
class SessionWindows(MicroBatchJob):
    """Append each session once no accepted late reading can extend it or merge it with another."""

    gap_s: int = sessions.SESSION_GAP_S
    delay_s: int = LatenessPolicy.delay_s
    allowed_lateness_s: int = LatenessPolicy.allowed_lateness_s

    feed = READINGS

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = """id STRING, session_start BIGINT, session_end BIGINT, reading_count BIGINT,
                     min_temperature DOUBLE"""
        return {"sessions": AppendLog(folder / "sessions", schema)}

    def transform(self, rows: DataFrame) -> DataFrame:
        return filter_valid_readings(rows).drop("arrived_at")

    def process(self, readings: DataFrame, batch: MicroBatch) -> None:
        max_lateness_s = self.delay_s + self.allowed_lateness_s
        state = batch.state("open_spans", sessions.SPAN_SCHEMA, ["id", "last_s"])
        accepted = drop_late_readings(batch.hold(readings), batch, max_lateness_s)
        spans = sessions.to_spans(accepted).unionByName(state.read())

        # Readings at or after the cutoff can still arrive, so only merge spans that end before it.
        cutoff_s = get_closing_watermark(batch, max_lateness_s)
        finalized = spans.where(F.col("last_s") < cutoff_s)
        pending = sessions.aggregate_spans_by_cell(
            spans.where(F.col("last_s") >= cutoff_s), cell_s=1
        )
        merged = batch.hold_for_state(
            sessions.merge_spans(finalized, self.gap_s).drop("next_s")
        )
        is_closed = F.col("last_s") + self.gap_s < cutoff_s
        batch.write(
            "sessions",
            sessions.sessions_from_spans(merged.where(is_closed), self.gap_s),
        )
        state.replace(pending.unionByName(merged.where(~is_closed)))


@dataclass(kw_only=True)
class LateWindowJob(MicroBatchJob):
    """Base class for tumbling-window jobs that accept late readings within the allowed lateness."""

    window_s: int = LatenessPolicy.window_s
    delay_s: int = LatenessPolicy.delay_s
    allowed_lateness_s: int = LatenessPolicy.allowed_lateness_s

    @property
    def policy(self) -> LatenessPolicy:
        return LatenessPolicy(self.window_s, self.delay_s, self.allowed_lateness_s)

    def classify(self, readings: DataFrame, batch: MicroBatch) -> DataFrame:
        """Add window and lateness columns to the persisted readings and advance the watermark."""
        classified = self.policy.classify(track_event_time(readings, batch))
        return classified.select(
            "seq", "id", "epoch_s", "temperature", "window_start", "lateness"
        )


@dataclass(kw_only=True)
class TopicWindowJob(LateWindowJob, TopicJob):
    """Base class for window jobs on a topic, with one watermark shared across all partitions."""

    compares_messages = True

    def classify_messages(self, readings: DataFrame, batch: MicroBatch) -> DataFrame:
        if self.partitioned:
            readings = interleave_partitions(readings, batch)
        return self.classify(readings, batch)


class SeparateLateReadings(TopicWindowJob):
    """Route accepted readings and those beyond the allowed lateness to separate outputs."""

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        return {
            name: AppendLog(folder / name, READING_SCHEMA)
            for name in ("accepted", "late")
        }

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        readings = self.classify_messages(self.once(rows, batch), batch)
        batch.write("accepted", readings.where(~has_lateness(LATE_DROPPED)))
        batch.write("late", readings.where(has_lateness(LATE_DROPPED)))


class WindowMinimum(TopicWindowJob):
    """Publish each sensor's minimum temperature and latest timestamp per window when it closes.

    An accepted late reading updates the published row; later ones go to the late output. Each of
    those forms its own group in the same aggregation, which also deduplicates them.
    """

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        return {
            "windows": KeyedTable(
                folder / "windows", MINIMUM_SCHEMA, WINDOW_KEY, compacts=False
            ),
            "late": AppendLog(folder / "late", READING_SCHEMA),
        }

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        was_closed = self.policy.is_closed(newest_s(batch) - self.delay_s)
        readings = self.classify_messages(self.with_few_copies(rows, batch), batch)
        watermark_s = get_closing_watermark(batch, self.delay_s)

        state = batch.state("live_windows", MINIMUM_SCHEMA, WINDOW_KEY)
        state_rows = state.read().withColumn("unpublished", ~was_closed)
        late_seq = F.when(has_lateness(LATE_DROPPED), F.col("seq")).alias("seq")
        incoming = to_partial_extremes(
            readings, *WINDOW_KEY, late_seq, F.lit(True).alias("unpublished")
        )
        combined = incoming.unionByName(state_rows, allowMissingColumns=True)
        groups = batch.hold(
            fold(
                combined, [*WINDOW_KEY, "seq"], {**EXTREMES_AGGS, "unpublished": F.max}
            )
        )
        column_renames = {"max_epoch_s": "epoch_s", "min_temperature": "temperature"}
        batch.write(
            "late", groups.where(F.isnotnull("seq")).withColumnsRenamed(column_renames)
        )

        results = groups.where(F.isnull("seq"))
        should_publish = F.col("unpublished") & self.policy.is_closed(watermark_s)
        batch.write("windows", results.where(should_publish))
        state.replace(results.where(~self.policy.is_expired(watermark_s)))


class WindowFirings(LateWindowJob):
    """Log every window firing: one when the window closes and one per accepted late reading.

    The watermark is monotonic, so a window's late readings arrive after its on-time ones. Each
    window is thus a short timeline: one row for all on-time readings, then one per late reading.
    """

    feed = READINGS

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = """last_seq BIGINT, id STRING, window_start BIGINT, kind STRING,
                     max_epoch_s BIGINT, min_temperature DOUBLE"""
        return {"firings": AppendLog(folder / "firings", schema)}

    def transform(self, rows: DataFrame) -> DataFrame:
        return filter_valid_readings(rows).drop("arrived_at")

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        was_closed = self.policy.is_closed(newest_s(batch) - self.delay_s)
        accepted = self.classify(batch.hold(rows), batch).where(
            ~has_lateness(LATE_DROPPED)
        )
        watermark_s = get_closing_watermark(batch, self.delay_s)

        state = batch.state("live_windows", f"{MINIMUM_SCHEMA}, seq BIGINT", WINDOW_KEY)
        late_seq = F.when(has_lateness(LATE_ACCEPTED), F.col("seq")).alias("late_seq")
        incoming = to_partial_extremes(accepted, *WINDOW_KEY, "seq", late_seq)
        combined = incoming.unionByName(state.read(), allowMissingColumns=True)
        aggs = {**EXTREMES_AGGS, "seq": F.max}
        partials = batch.hold(fold(combined, [*WINDOW_KEY, "late_seq"], aggs))

        is_late = F.isnotnull("late_seq")
        is_newly_closed = ~was_closed & self.policy.is_closed(watermark_s)
        firing_columns = {
            "last_seq": F.col("seq"),
            "kind": F.when(is_late, "late").otherwise("on_time"),
        }
        results = Timeline(partials, ["window_start", "id"], ARRIVAL_ORDER).running(
            EXTREMES_AGGS
        )
        batch.write(
            "firings",
            results.where(is_late | is_newly_closed).withColumns(firing_columns),
        )
        state.replace(
            fold(partials.where(~self.policy.is_expired(watermark_s)), WINDOW_KEY, aggs)
        )


@dataclass(kw_only=True)
class MarkerWatermark(MicroBatchJob):
    """Assign punctuated watermarks driven by a single trusted sensor, and flag late readings."""

    marker_id: str = MARKER_ID
    delay_s: int = 60

    feed = READINGS

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = (
            "seq BIGINT, id STRING, epoch_s BIGINT, watermark_s BIGINT, is_late BOOLEAN"
        )
        return {"readings": AppendLog(folder / "readings", schema)}

    def transform(self, rows: DataFrame) -> DataFrame:
        return filter_valid_readings(rows).select("seq", "id", "epoch_s")

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        readings = batch.hold(rows)
        prior_marker_s = batch.marks.get("marker_s")
        watermarked = with_punctuated_watermarks(
            readings, self.marker_id, self.delay_s, prior_marker_s
        )
        batch.write("readings", watermarked)
        markers = filter_by_id(readings, self.marker_id)
        batch.advance("marker_s", markers.agg(F.max("epoch_s")).first()[0])
