"""Alerts that compare consecutive readings from the same sensor.

A *rise* is a reading with a higher temperature than the previous one, and a *run* is a sequence of
consecutive rises. A *turn* is a run boundary: its first rise, or the reading that ends it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermolake.functions.columns import null_as_false
from thermolake.operators.grouping import cumulative_frame
from thermolake.operators.timeline import (
    CONTEXT_COLUMN,
    SLICE_COLUMN,
    Slices,
    Timeline,
    drop_context_rows,
)

JUMP_THRESHOLD_DEGREES = 10.0
RISE_DURATION_S = 10
SILENCE_TIMEOUT_S = 60


def is_jump(threshold: float) -> Column:
    """Check if ``temperature`` differs from ``last_temperature`` by more than ``threshold``."""
    return F.abs(F.col("temperature") - F.col("last_temperature")) > threshold


def jumps(
    timeline: Timeline,
    threshold: float = JUMP_THRESHOLD_DEGREES,
    initial: float | None = None,
) -> DataFrame:
    """Return the readings that differ from their sensor's previous one by more than ``threshold``.

    A sensor's first reading is compared with ``initial``, and never alerts if that is ``None``.
    """
    slices = timeline.cut(lookback=1)
    prev_temp = F.lag("temperature", default=initial).over(slices.window)
    return (
        drop_context_rows(slices.rows.withColumn("last_temperature", prev_temp))
        .where(is_jump(threshold))
        .withColumnRenamed("temperature", "new_temperature")
    )


def find_rising_runs(
    timeline: Timeline,
    time_col: str = "epoch_s",
    duration: int = RISE_DURATION_S,
    known_rise: Column | None = None,
) -> DataFrame:
    """Return the first reading of each run that did not end within ``duration``.

    Adds ``due``, that reading's integer ``time_col`` plus ``duration``, and ``ended``, the time of
    the reading that ended the run, or null while the run is open. Rows matching ``known_rise`` are
    treated as rises, even though their previous reading is not in the timeline.
    """
    slices = timeline.cut(lookback=2)
    run_boundaries = _with_trend_flags(slices, known_rise).where(
        ~F.col(CONTEXT_COLUMN) & F.col("is_turn")
    )
    runs = _with_run_ends(
        run_boundaries, slices, time_col, duration, also_keep=F.lit(False)
    )
    return runs.where(_is_sustained_run_start()).select("seq", "id", "due", "ended")


def detect_all_alerts(
    timeline: Timeline,
    threshold: float = JUMP_THRESHOLD_DEGREES,
    rise_duration_s: int = RISE_DURATION_S,
    silence_timeout_s: int = SILENCE_TIMEOUT_S,
) -> DataFrame:
    """Detect jump, rise and silence alerts in one pass over a ``timeline`` in event-time order."""
    slices = timeline.cut(lookback=2)
    epoch_s = F.col("epoch_s")
    is_silence_start = ~null_as_false(F.col("next_s") - epoch_s <= silence_timeout_s)
    readings = _with_trend_flags(slices).withColumn(
        "next_s", slices.successor("epoch_s")
    )
    candidates = _with_run_ends(
        readings.where(~F.col(CONTEXT_COLUMN)),
        slices,
        "epoch_s",
        rise_duration_s,
        also_keep=is_jump(threshold) | is_silence_start,
    )
    alert_times = {
        "jump": F.when(is_jump(threshold), epoch_s),
        "rise": F.when(_is_sustained_run_start(), F.col("due")),
        "silence": F.when(is_silence_start, epoch_s + silence_timeout_s),
    }
    return (
        candidates.withColumns(alert_times)
        .unpivot(["seq", "id"], list(alert_times), "kind", "alert_epoch_s")
        .where(F.isnotnull("alert_epoch_s"))
        .select("kind", "seq", "id", "alert_epoch_s")
    )


def _with_trend_flags(slices: Slices, known_rise: Column | None = None) -> DataFrame:
    """Add ``last_temperature``, ``is_rise`` and ``is_turn``."""
    temp_lag1, temp_lag2 = (
        F.lag("temperature", offset).over(slices.window) for offset in (1, 2)
    )
    is_rise = F.col("temperature") > temp_lag1
    was_rise = temp_lag1 > temp_lag2
    if known_rise is not None:
        is_rise |= known_rise
        was_rise |= F.lag(known_rise).over(slices.window)
    return slices.rows.withColumns(
        {
            "last_temperature": temp_lag1,
            "is_rise": null_as_false(is_rise),
            "is_turn": null_as_false(is_rise) != null_as_false(was_rise),
        }
    )


def _with_run_ends(
    readings: DataFrame, slices: Slices, time_col: str, duration: int, also_keep: Column
) -> DataFrame:
    """Add ``due`` and ``ended`` to readings that may start a sustained run or match ``also_keep``.

    Most runs end at the next run boundary in the same slice. That leaves at most two unmatched
    boundaries per slice, which are paired in a second window. That window still partitions all
    other rows by slice, so a high-volume sensor does not cause skew there either.
    """
    is_turn = F.col("is_turn")
    is_rise = F.col("is_rise")
    unmatched = F.col("unmatched")
    with_local_ends = readings.withColumn(
        "turned", F.when(is_turn, F.col(time_col))
    ).withColumns(
        {
            "due": F.col(time_col) + duration,
            "ended": F.expr("lead(turned) IGNORE NULLS").over(slices.window),
            "turn_no": F.count_if(is_turn).over(cumulative_frame(slices.window)),
        }
    )
    no_match_in_slice = F.when(is_rise, F.isnull("ended")).otherwise(
        F.col("turn_no") == 1
    )
    cross_slice_window = Window.partitionBy(
        "id", F.when(~unmatched, F.col(SLICE_COLUMN))
    )
    next_unmatched = F.lead(time_col).over(cross_slice_window.orderBy(*slices.order))
    return (
        with_local_ends.withColumn("unmatched", is_turn & no_match_in_slice)
        .where(unmatched | _is_sustained_run_start() | also_keep)
        .withColumn(
            "ended", F.when(unmatched, next_unmatched).otherwise(F.col("ended"))
        )
    )


def _is_sustained_run_start() -> Column:
    return (
        F.col("is_turn")
        & F.col("is_rise")
        & ~null_as_false(F.col("ended") < F.col("due"))
    )
