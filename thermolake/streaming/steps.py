"""Stateful steps that run batch operators incrementally across micro-batches.

Each step prepends a few rows or values from state to the batch, so that the operator produces the
same result as it would on the whole feed. The steps read their input more than once, so it should
be persisted with :meth:`MicroBatch.hold`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.functions.columns import null_as_false
from thermolake.operators.event_time import (
    compute_event_time_stats,
    with_prior_max_event_time,
)
from thermolake.operators.grouping import Aggregations, fold, top_n_per_group
from thermolake.operators.ranking import to_ranked_rows, top_two
from thermolake.operators.timeline import (
    Timeline,
    in_arrival_order,
    in_global_arrival_order,
)
from thermolake.streaming.state import MicroBatch, StateTable

FROM_STATE_COLUMN = "_remembered"

# Sentinel timestamps for before the input starts and after it ends; both are far from overflowing.
MIN_TIMESTAMP = -(2**62)
MAX_TIMESTAMP = 2**62

# Duplicates of a message cannot be split across slices. Roughly this many would skew a task.
FLOOD_COPIES = 2**18
_SAMPLES_PER_HOT_KEY = 32

CLOCK_KEY = "clock_us"
_MAX_EVENT_TIME_MARK = "newest_s"
_DELIVERED_SEQ_MARK = "delivered_seq"
_MESSAGE_COUNT_MARK = "numbered_messages"


def filter_new_messages(
    messages: DataFrame, batch: MicroBatch
) -> tuple[DataFrame, DataFrame | None]:
    """Return messages not seen in earlier batches, split into in-order and out-of-order (if any).

    Topic offsets normally increase, so only the few messages at or below the high-water mark are
    looked up, and only in batches with an overlapping range. This avoids the unbounded state of
    a streaming ``dropDuplicates``. Duplicates within the batch are not removed.
    """
    seq = F.col("seq")
    high_water_mark = batch.marks.get(_DELIVERED_SEQ_MARK)
    needs_lookup = F.lit(False) if high_water_mark is None else seq <= high_water_mark
    stats = messages.agg(
        F.count("*"), F.min(seq), F.max(F.when(needs_lookup, seq)), F.max(seq)
    )
    batch.row_count, min_seq, max_lookup_seq, max_seq = stats.first()
    batch.advance(_DELIVERED_SEQ_MARK, max_seq)
    if batch.row_count and not batch.is_last:
        batch.deliveries.add(messages, min_seq, max_seq)
    if max_lookup_seq is None:
        return messages, None
    out_of_order = batch.deliveries.unseen(
        messages.where(needs_lookup), min_seq, max_lookup_seq
    )
    return messages.where(~needs_lookup), batch.hold(out_of_order)


def has_duplicate_skew(messages: DataFrame, row_count: int) -> bool:
    """Return whether a sample of the persisted messages contains a heavily duplicated ``seq``."""
    if row_count < FLOOD_COPIES:
        return False
    sampled = messages.select("seq").sample(_SAMPLES_PER_HOT_KEY / FLOOD_COPIES, seed=0)
    seq_counts = sampled.groupBy("seq").count()
    return not seq_counts.where(F.col("count") >= _SAMPLES_PER_HOT_KEY // 2).isEmpty()


def with_arrival_clock(rows: DataFrame, batch: MicroBatch) -> DataFrame:
    """Replace ``arrived_at`` with ``clock_us``, the running maximum arrival time in ``seq`` order.

    The clock is monotonic, and :func:`clock_us` advances to the end of the batch.
    """
    arrived_us = F.greatest(F.unix_micros("arrived_at"), F.lit(clock_us(batch)))
    timestamped = rows.withColumn("clock_us", arrived_us).drop("arrived_at")
    batch.row_count, latest_us = timestamped.agg(
        F.count("*"), F.max("clock_us")
    ).first()
    batch.advance(CLOCK_KEY, latest_us)
    return in_global_arrival_order(timestamped, batch.row_count).running(
        {"clock_us": F.max}
    )


def clock_us(batch: MicroBatch) -> int:
    """Return the current processing time in microseconds."""
    return batch.marks.get(CLOCK_KEY, MIN_TIMESTAMP)


def interleave_partitions(messages: DataFrame, batch: MicroBatch) -> DataFrame:
    """Reassign ``seq`` in ``arrived_at`` order and persist the messages for the batch.

    Offsets are not comparable across topic partitions. Ordering by offset would let one partition
    advance the watermark and make the readings of all other partitions late.
    """
    prior_count = batch.marks.get(_MESSAGE_COUNT_MARK, 0)
    row_count = messages.count()
    batch.marks[_MESSAGE_COUNT_MARK] = prior_count + row_count
    timestamped = messages.withColumns(
        {"arrived_us": F.unix_micros("arrived_at"), "place": F.lit(1)}
    )
    ranked = Timeline(timestamped, [], ["arrived_us", "seq"], row_count).running(
        {"place": F.sum}
    )
    return batch.hold(
        ranked.withColumn("seq", prior_count + F.col("place")).select(messages.columns)
    )


def track_event_time(readings: DataFrame, batch: MicroBatch) -> DataFrame:
    """Add ``newest_s`` to the readings and advance :func:`newest_s` to the end of the batch."""
    stats = compute_event_time_stats(readings)
    tracked = with_prior_max_event_time(
        readings, batch.marks.get(_MAX_EVENT_TIME_MARK), stats
    )
    batch.row_count = stats.row_count
    batch.advance(_MAX_EVENT_TIME_MARK, stats.newest_s)
    return tracked


def newest_s(batch: MicroBatch) -> int:
    """Return the maximum ``epoch_s`` seen by :func:`track_event_time`."""
    return batch.marks.get(_MAX_EVENT_TIME_MARK, MIN_TIMESTAMP)


def get_closing_watermark(batch: MicroBatch, delay_s: int) -> int:
    """Return the watermark after a tracked batch. At the end of input it closes every window."""
    return MAX_TIMESTAMP if batch.is_last else newest_s(batch) - delay_s


def drop_late_readings(
    readings: DataFrame, batch: MicroBatch, max_lateness_s: int
) -> DataFrame:
    """Drop readings more than ``max_lateness_s`` behind the maximum event time seen before them."""
    is_late = null_as_false(F.col("newest_s") - F.col("epoch_s") > max_lateness_s)
    return track_event_time(readings, batch).where(~is_late).drop("newest_s")


def load_sensor_state(
    state: StateTable, rows: DataFrame, batch: MicroBatch
) -> DataFrame:
    """Load the state of the sensors in ``rows`` and persist it for the batch."""
    return (
        state.read() if state.is_new() else batch.hold(state.look_up(rows.select("id")))
    )


def is_in_current_batch(rows: DataFrame, batch: MicroBatch) -> Column:
    """Return a predicate for whether ``seq`` comes from the batch's ``rows`` rather than state."""
    batch.row_count, first_seq = rows.agg(F.count("*"), F.min("seq")).first()
    return F.col("seq") >= F.lit(first_seq)


def union_with_previous_top_n(
    readings: DataFrame, batch: MicroBatch, order: Sequence[str], count: int
) -> DataFrame:
    """Union the readings with each sensor's last ``count`` previous readings by ``order``."""
    state = batch.state(
        "greatest", f"id STRING, kept ARRAY<{readings.schema.simpleString()}>"
    )
    state_rows = load_sensor_state(state, readings, batch).select(F.inline("kept"))
    top_n = top_n_per_group(readings.unionByName(state_rows), ["id"], order, count)
    state.upsert(top_n.groupBy("id").agg(F.collect_list(F.struct("*")).alias("kept")))
    return union_with_state(readings, state_rows)


def continue_running(
    rows: DataFrame, folds: Aggregations, batch: MicroBatch
) -> DataFrame:
    """Compute running aggregates per sensor in arrival order, across all batches so far."""
    state_aggs = {"seq": F.max, **folds}
    state = batch.state("totals", fold(rows, ["id"], state_aggs).schema.simpleString())
    combined = union_with_state(rows, load_sensor_state(state, rows, batch))
    state.upsert(fold(combined, ["id"], state_aggs))
    return drop_state_rows(in_arrival_order(combined, batch.row_count).running(folds))


def update_top_two(readings: DataFrame, batch: MicroBatch) -> DataFrame:
    """Update the two highest temperatures of each sensor in the batch and return ranked rows."""
    state = batch.state("leaders", "id STRING, highest DOUBLE, second DOUBLE")
    top_temperatures = batch.hold(top_two(readings))
    if not state.is_new():
        combined = top_temperatures.unionByName(
            state.look_up(top_temperatures.select("id"))
        )
        temperatures = F.explode(F.array("highest", "second")).alias("temperature")
        top_temperatures = batch.hold(
            top_two(combined.select("id", temperatures).dropna())
        )
    state.upsert(top_temperatures)
    return to_ranked_rows(top_temperatures)


def union_with_state(rows: DataFrame, state_rows: DataFrame) -> DataFrame:
    """Union batch rows with state rows, flagged so that :func:`drop_state_rows` can drop them."""
    flagged = state_rows.withColumn(FROM_STATE_COLUMN, F.lit(True))
    return rows.withColumn(FROM_STATE_COLUMN, F.lit(False)).unionByName(flagged)


def drop_state_rows(rows: DataFrame) -> DataFrame:
    """Drop the state rows that a step prepended to the batch."""
    return rows.where(~F.col(FROM_STATE_COLUMN)).drop(FROM_STATE_COLUMN)
