"""Compute the maximum event time seen before each reading arrived.

This is a global running maximum, which a window function would compute in a single task. Two
equivalent strategies avoid that:

* A dense feed has far fewer distinct seconds than readings, so the maximum is a small step
  function. It is broadcast, and the readings are not shuffled at all.
* Any other feed is split into slices, each seeded with the maximum of the preceding slices.
"""

from __future__ import annotations

from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from thermolake.functions.columns import array_literal
from thermolake.operators.grouping import before
from thermolake.operators.search import with_lower_bound_index
from thermolake.operators.timeline import (
    SLICE_COLUMN,
    drop_context_rows,
    in_global_arrival_order,
)

# A step takes 16 bytes, so this caps the broadcast at about 32 MiB (24 days at one step a second).
MAX_STEPS = 2**21
MIN_READINGS_PER_STEP = 5
STEPS_PER_RANGE = 32


class EventTimeStats(NamedTuple):
    """Event-time statistics computed in a single pass over the readings.

    ``first_arrivals`` holds the minimum ``seq`` for each ``epoch_s``. It is set only if the feed
    is dense and the table is small enough to broadcast.
    """

    row_count: int
    newest_s: int | None
    first_arrivals: pa.Table | None


def compute_event_time_stats(readings: DataFrame) -> EventTimeStats:
    seconds = readings.groupBy("epoch_s").agg(
        F.min("seq").alias("seq"), F.count("*").alias("rows")
    )
    seconds.persist()
    try:
        totals = (F.zeroifnull(F.sum("rows")), F.count("epoch_s"), F.max("epoch_s"))
        row_count, step_count, max_epoch_s = seconds.agg(*totals).first()
        should_broadcast = (
            0 < step_count <= min(MAX_STEPS, row_count // MIN_READINGS_PER_STEP)
        )
        first_arrivals = (
            seconds.drop("rows").dropna().toArrow() if should_broadcast else None
        )
    finally:
        seconds.unpersist()
    return EventTimeStats(row_count, max_epoch_s, first_arrivals)


def with_prior_max_event_time(
    readings: DataFrame,
    initial_max_s: int | None = None,
    stats: EventTimeStats | None = None,
) -> DataFrame:
    """Add ``newest_s``: the maximum ``epoch_s`` among the rows with a smaller ``seq``, if any.

    ``initial_max_s`` is the maximum ``epoch_s`` seen before all of ``readings``. Rows with a null
    ``epoch_s`` get a value but do not affect others. ``readings`` is scanned more than once.
    """
    stats = stats or compute_event_time_stats(readings)
    if stats.first_arrivals is None:
        with_max = _with_prior_max_by_slice(readings, stats.row_count)
    else:
        with_max = _join_running_max_steps(
            readings, *_compute_running_max_steps(stats.first_arrivals)
        )
    return with_max.withColumn("newest_s", F.greatest("newest_s", F.lit(initial_max_s)))


def _compute_running_max_steps(
    first_arrivals: pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``seq`` values at which the maximum event time increases, and the new maxima."""
    ordered = first_arrivals.sort_by("seq")
    seqs = ordered["seq"].to_numpy()
    seconds = ordered["epoch_s"].to_numpy()
    is_step = seconds == np.maximum.accumulate(seconds)
    return seqs[is_step], seconds[is_step]


def _join_running_max_steps(
    readings: DataFrame, step_seqs: np.ndarray, step_maxima: np.ndarray
) -> DataFrame:
    """Broadcast-join the steps by ``seq`` range and look up the last step before each reading."""
    mean_gap = (int(step_seqs[-1]) - int(step_seqs[0])) // len(step_seqs) + 1
    range_bits = min((mean_gap * STEPS_PER_RANGE).bit_length(), 63)
    step_range_ids = step_seqs >> range_bits
    range_ids = np.arange(step_range_ids[0], step_range_ids[-1] + 1)
    start_offsets = np.searchsorted(step_range_ids, range_ids)
    offsets = np.append(start_offsets, len(step_seqs))
    step_lookup = pa.table(
        {
            "_range": range_ids,
            "_opening": pa.array(
                step_maxima[start_offsets - 1], mask=start_offsets == 0
            ),
            "_arrivals": pa.ListArray.from_arrays(offsets, step_seqs),
            "_levels": pa.ListArray.from_arrays(offsets, step_maxima),
        }
    )

    reading_range_id = F.least(
        F.shiftright("seq", range_bits), F.lit(int(range_ids[-1]))
    )
    joined = readings.withColumn("_range", reading_range_id).join(
        F.broadcast(readings.sparkSession.createDataFrame(step_lookup)),
        "_range",
        "left",
    )
    max_range_steps = int(np.diff(offsets).max())
    indexed = with_lower_bound_index(
        joined, "_passed", F.col("seq"), "_arrivals", max_range_steps
    )
    prior_max = F.coalesce(F.get("_levels", F.col("_passed") - 1), "_opening")
    return indexed.select(*readings.columns, prior_max.alias("newest_s"))


def _with_prior_max_by_slice(readings: DataFrame, row_count: int) -> DataFrame:
    """Add ``newest_s`` per slice, seeded with the maximum of the preceding slices.

    Only one value per slice is collected to the driver.
    """
    slices = in_global_arrival_order(readings, row_count).cut()
    slice_maxima = sorted(
        slices.split_rows.groupBy(SLICE_COLUMN).agg(F.max("epoch_s")).collect()
    )
    prefix_maxima = list(
        accumulate([None, *(max_s for _, max_s in slice_maxima)], _max_or_none)
    )
    initial_max = F.get(array_literal(prefix_maxima, LongType()), SLICE_COLUMN)
    prior_max = F.greatest(initial_max, F.max("epoch_s").over(before(slices.window)))
    return drop_context_rows(slices.rows.withColumn("newest_s", prior_max))


def _max_or_none(*seconds: int | None) -> int | None:
    return max((second for second in seconds if second is not None), default=None)
