"""Per-sensor profiles holding the most recent readings and all-time extremes.

Partial profiles can be merged in any order, so they can be used as streaming state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.operators.aggregates import EXTREMES_AGGS, to_partial_extremes
from thermolake.operators.grouping import fold, top_n_per_group
from thermolake.operators.timeline import ARRIVAL_ORDER

PROFILE_SCHEMA = """id STRING, recent ARRAY<STRUCT<seq BIGINT, epoch_s BIGINT, temperature DOUBLE>>,
                    max_epoch_s BIGINT, min_temperature DOUBLE"""


def build_profiles(readings: DataFrame, recent_count: int) -> DataFrame:
    """Return each sensor's extremes and its last ``recent_count`` arrivals, newest first."""
    recent = top_n_per_group(readings, ["id"], ARRIVAL_ORDER, recent_count).select(
        "id", F.array(F.struct("seq", "epoch_s", "temperature")).alias("recent")
    )
    extremes = fold(to_partial_extremes(readings, "id"), ["id"], EXTREMES_AGGS)
    return merge_profiles(
        recent.unionByName(extremes, allowMissingColumns=True), recent_count
    )


def merge_profiles(profiles: DataFrame, recent_count: int) -> DataFrame:
    """Merge each sensor's partial profiles into one. Expects only a few per sensor."""

    def merge_recent_readings(array_col: str) -> Column:
        newest_first = F.sort_array(F.flatten(F.collect_list(array_col)), asc=False)
        return F.slice(newest_first, 1, recent_count)

    return fold(profiles, ["id"], {"recent": merge_recent_readings, **EXTREMES_AGGS})


def format_profiles(profiles: DataFrame) -> DataFrame:
    """Select the last temperature, extremes and comma-separated timestamps in arrival order."""
    recent_epochs = F.reverse("recent.epoch_s").cast("array<string>")
    return profiles.select(
        "id",
        F.col("recent")[0]["temperature"].alias("last_temperature"),
        F.array_join(recent_epochs, ",").alias("recent_epochs"),
        *EXTREMES_AGGS,
    )
