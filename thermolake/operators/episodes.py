"""Detect episodes of consecutive high-temperature readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermolake.functions.columns import null_as_false
from thermolake.operators.grouping import fold, run_number
from thermolake.operators.routing import HIGH_THRESHOLD_DEGREES
from thermolake.operators.sessions import SESSION_GAP_S
from thermolake.operators.timeline import SLICE_COLUMN, Slices, Timeline

# Aggregations for merging partial episodes. Only an episode's first part has a ``first_seq``.
_EPISODE_AGGS = {
    "first_seq": F.max,
    "start_epoch_s": F.min,
    "end_epoch_s": F.max,
    "reading_count": F.sum,
    "peak_temperature": F.max,
}


def find_high_episodes(
    timeline: Timeline,
    threshold: float = HIGH_THRESHOLD_DEGREES,
    gap_s: int = SESSION_GAP_S,
) -> DataFrame:
    """Find runs of consecutive readings above ``threshold`` that are at most ``gap_s`` apart.

    Episodes are first found within each slice of the event-ordered ``timeline``, then merged
    across slice boundaries.
    """
    partial_episodes = _find_episodes_within_slices(timeline.cut(), threshold, gap_s)
    return _merge_boundary_episodes(partial_episodes, gap_s).select(
        "first_seq",
        "id",
        "start_epoch_s",
        "end_epoch_s",
        "reading_count",
        "peak_temperature",
    )


def _find_episodes_within_slices(
    slices: Slices, threshold: float, gap_s: int
) -> DataFrame:
    window = slices.window
    prev_epoch_s = F.lag("epoch_s").over(window)
    prev_is_high = F.lag("temperature").over(window) > threshold
    boundary_flags = {
        "opens_slice": prev_epoch_s.isNull(),
        "closes_slice": F.lead("epoch_s").over(window).isNull(),
        "continues": null_as_false(
            prev_is_high & (F.col("epoch_s") - prev_epoch_s <= gap_s)
        ),
    }
    episode_columns = {
        "piece_no": run_number("continues", window),
        "first_seq": F.when(~F.col("continues"), F.col("seq")),
        "start_epoch_s": F.col("epoch_s"),
        "end_epoch_s": F.col("epoch_s"),
        "reading_count": F.lit(1),
        "peak_temperature": F.col("temperature"),
    }
    high_readings = slices.rows.withColumns(boundary_flags).where(
        F.col("temperature") > threshold
    )
    aggs = {**_EPISODE_AGGS, "opens_slice": F.max, "closes_slice": F.max}
    return fold(
        high_readings.withColumns(episode_columns), [*slices.group, "piece_no"], aggs
    )


def _merge_boundary_episodes(partial_episodes: DataFrame, gap_s: int) -> DataFrame:
    """Merge partial episodes that continue across slice boundaries.

    Only boundary episodes (at most two per slice) share a per-sensor window partition. Interior
    episodes stay partitioned by slice.
    """
    is_interior = ~F.col("opens_slice") & ~F.col("closes_slice")
    window = Window.partitionBy("id", "inner_slice").orderBy(SLICE_COLUMN, "piece_no")
    continues = (
        F.col("opens_slice")
        & F.lag("closes_slice").over(window)
        & (F.col(SLICE_COLUMN) - F.lag(SLICE_COLUMN).over(window) == 1)
        & (F.col("start_epoch_s") - F.lag("end_epoch_s").over(window) <= gap_s)
    )
    numbered_episodes = (
        partial_episodes.withColumn(
            "inner_slice", F.when(is_interior, F.col(SLICE_COLUMN))
        )
        .withColumn("continues", null_as_false(continues))
        .withColumn("episode_no", run_number("continues", window))
        .withColumn("first_seq", F.when(~F.col("continues"), F.col("first_seq")))
    )
    return fold(numbered_episodes, ["id", "inner_slice", "episode_no"], _EPISODE_AGGS)
