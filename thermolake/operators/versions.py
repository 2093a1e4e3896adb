"""Version history and resampling for measurements that are sent more than once.

A measurement is keyed by sensor and epoch second. A reading that repeats the measurement's latest
temperature is a *resend*. Any other is a *correction*, which creates a new version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermolake.functions.times import window_start
from thermolake.operators.grouping import before, cumulative_frame
from thermolake.operators.timeline import CONTEXT_COLUMN, SLICE_COLUMN, Slices, Timeline

MEASUREMENT_KEY = ("epoch_s", "id")

VERSION_SCHEMA = """seq BIGINT, id STRING, epoch_s BIGINT, temperature DOUBLE, version_no BIGINT,
                    resend_count BIGINT, replaced_by_seq BIGINT"""

# Size of a resampling time block, as a multiple of the maximum gap.
GAPS_PER_BLOCK = 64


def build_version_history(
    readings: DataFrame,
    current_df: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply new readings to the versions in ``current_df``, returning both those and new versions.

    A sensor with a stuck clock produces a hot measurement key. Its versions are numbered per slice,
    and only those versions are merged. ``materialize`` stores a result that is read more than once.
    """
    base_cols = ("seq", *MEASUREMENT_KEY, "temperature")
    incoming_df = readings.selectExpr(*base_cols, "1L AS version_no", "1L AS sent")
    combined_df = incoming_df.union(
        current_df.selectExpr(*base_cols, "version_no", "resend_count + 1")
    )
    slices = Timeline(combined_df, MEASUREMENT_KEY, ["seq"]).cut(lookback=1)
    slice_versions_df = _build_slice_versions(slices)

    split_df = materialize(slice_versions_df.where(slices.is_split))
    preceding_frame = before(Window.partitionBy(*MEASUREMENT_KEY).orderBy(SLICE_COLUMN))
    offsets_df = split_df.groupBy(*slices.group).agg(
        F.sum(F.max("version_no")).over(preceding_frame).alias("n")
    )
    renumbered_df = split_df.join(offsets_df, list(slices.group))
    renumbered_df = renumbered_df.withColumn(
        "version_no", F.col("version_no") + F.zeroifnull("n")
    )
    return (
        slice_versions_df.where(~slices.is_split)
        .drop(SLICE_COLUMN)
        .unionByName(_merge_version_runs(renumbered_df, *MEASUREMENT_KEY))
        .withColumn("resend_count", F.col("sent") - 1)
        .drop("sent")
    )


def resample(readings: DataFrame, step_s: int = 10, max_gap_s: int = 60) -> DataFrame:
    """Resample each sensor's latest versions to multiples of ``step_s``, interpolating short gaps.

    Each point is paired with the next within a time block, and a block's first points are copied
    to the previous block. This limits each window partition to one block of one sensor.
    """
    block_s = GAPS_PER_BLOCK * (max_gap_s + 1)
    epoch_s = F.col("epoch_s")
    grid_s = F.col("grid_epoch_s")
    next_s = F.col("next_s")
    block_start = window_start(epoch_s, block_s)
    blocks = F.array_distinct(
        F.array(block_start, window_start(epoch_s - max_gap_s, block_s))
    )
    block_window = Window.partitionBy("id", "block").orderBy("epoch_s")
    lead_cols = {
        "next_s": F.lead("epoch_s").over(block_window),
        "next_temperature": F.lead("temperature").over(block_window),
    }
    first_s = window_start(epoch_s + step_s - 1, step_s)
    last_s = F.when(next_s - epoch_s <= max_gap_s, next_s - 1).otherwise(epoch_s)
    fraction = (grid_s - epoch_s) / (next_s - epoch_s)
    interpolated = (1 - fraction) * F.col("temperature") + fraction * F.col(
        "next_temperature"
    )
    temperature = F.when(grid_s == epoch_s, F.col("temperature")).otherwise(
        interpolated
    )
    return (
        readings.groupBy(*MEASUREMENT_KEY)
        .agg(F.max_by("temperature", "seq").alias("temperature"))
        .withColumn("block", F.explode(blocks))
        .withColumns(lead_cols)
        .where((F.col("block") == block_start) & (first_s <= last_s))
        .withColumn(
            "grid_epoch_s", F.explode(F.sequence(first_s, last_s, F.lit(step_s)))
        )
        .withColumns({"temperature": temperature, "is_measured": grid_s == epoch_s})
        .select("id", "grid_epoch_s", "temperature", "is_measured")
    )


def _build_slice_versions(slices: Slices) -> DataFrame:
    """Return one row per version and slice. Resends continuing the previous slice get version 0.

    A version's send count is the difference between the slice's remaining send count at its first
    reading and at the next version's. This takes a single sort and avoids grouping by version.
    """
    window = slices.window
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_resend = F.col("temperature") == F.lag("temperature").over(window)
    prior_send_count = F.zeroifnull(F.sum("sent").over(before(window)))
    reading_cols = {
        "version_no": F.when(is_resend, 0).otherwise(F.col("version_no")),
        "follows_context": F.lag(CONTEXT_COLUMN).over(window),
        "remainder": F.sum("sent").over(full_frame) - prior_send_count,
    }
    version_cols = {
        "version_no": F.sum("version_no").over(cumulative_frame(window)),
        "sent": F.col("remainder") - F.lead("remainder", default=0).over(window),
        "replaced_by_seq": slices.successor("seq"),
    }
    return (
        slices.rows.withColumns(reading_cols)
        .where(
            ~F.col(CONTEXT_COLUMN)
            & ((F.col("version_no") > 0) | F.col("follows_context"))
        )
        .withColumns(version_cols)
        .drop(CONTEXT_COLUMN, "follows_context", "remainder")
    )


def _merge_version_runs(runs_df: DataFrame, *group_cols: str) -> DataFrame:
    """Merge each version's consecutive runs of readings into a single row."""
    return runs_df.groupBy(*group_cols, "version_no").agg(
        F.min("seq").alias("seq"),
        F.min_by("temperature", "seq").alias("temperature"),
        F.sum("sent").alias("sent"),
        F.max_by("replaced_by_seq", "seq").alias("replaced_by_seq"),
    )
