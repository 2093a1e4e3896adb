"""Changelogs that encode result updates as retractions and additions.

Every row carries the ``seq`` of the reading that caused it. A consumer that applies the changelog
in ``seq`` order, retractions (``is_add`` false) first, always has the current result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from thermolake.operators.grouping import before, top_n_per_group
from thermolake.operators.ranking import second_or_default
from thermolake.operators.rolling import RunningAggregator
from thermolake.operators.timeline import (
    SLICE_COLUMN,
    Slices,
    Timeline,
    drop_context_rows,
    running_per_sensor,
)


def to_changelog_rows(
    df: DataFrame, output_col: str, old: Column, new: Column
) -> DataFrame:
    """Explode each row into a retraction of ``old`` and an addition of ``new`` in ``output_col``.

    The retraction is omitted if ``old`` is null, and the addition is omitted if ``new`` is null.
    """
    return (
        df.withColumn("is_add", F.explode(F.lit([False, True])))
        .withColumn(output_col, F.when(F.col("is_add"), new).otherwise(old))
        .where(F.isnotnull(output_col))
    )


def build_count_changelog(
    readings: DataFrame, aggregator: RunningAggregator = running_per_sensor
) -> DataFrame:
    """Build the changelog of each sensor's reading count."""
    increments = readings.select("seq", "id", F.lit(1).cast("bigint").alias("cnt"))
    count = F.col("cnt")
    changelog = to_changelog_rows(
        aggregator(increments, {"cnt": F.sum}),
        "cnt",
        F.when(count > 1, count - 1),
        count,
    )
    return changelog.select("seq", "is_add", "id", "cnt")


def build_average_changelog(timeline: Timeline) -> DataFrame:
    """Build the changelog of each sensor's running mean from a timeline in arrival order."""
    return sums_to_average_changelog(with_running_sums(timeline.select(*mean_terms())))


def mean_terms() -> tuple[Column, Column]:
    """Return a reading's contribution to a mean: its temperature as ``total`` and 1 as ``n``."""
    return F.col("temperature").alias("total"), F.lit(1).cast("bigint").alias("n")


def with_running_sums(terms: Timeline) -> DataFrame:
    """Compute running sums of :func:`mean_terms`, with the sensor's next ``seq`` as ``next_seq``."""
    slices = terms.cut()
    return slices.running(
        {"total": F.sum, "n": F.sum}, next_seq=slices.successor("seq")
    )


def sums_to_average_changelog(sums: DataFrame) -> DataFrame:
    """Convert the output of :func:`with_running_sums` to a changelog of means.

    Each mean is computed once, then added at its own reading and retracted at the next one. The
    retracted value is therefore bit-identical to the added one.
    """
    changelog = to_changelog_rows(sums, "seq", old=F.col("next_seq"), new=F.col("seq"))
    return changelog.select(
        "seq", "is_add", "id", (F.col("total") / F.col("n")).alias("temp_avg")
    )


def build_top_two_changelog(timeline: Timeline) -> DataFrame:
    """Build the changelog of each sensor's top two temperatures. Unchanged ranks emit no rows."""
    slices = timeline.select("temperature").cut()
    rows = slices.with_context(_get_top_two_before_slices(slices))

    def rank_struct(rank: int, old: Column, new: Column) -> Column:
        return F.struct(
            F.lit(rank).alias("temp_rank"), old.alias("old"), new.alias("new")
        )

    prev_second = F.when(F.isnotnull("old_highest"), second_or_default("old_second"))
    ranks = F.array(
        rank_struct(1, F.col("old_highest"), F.col("highest")),
        rank_struct(2, prev_second, second_or_default("second")),
    )
    changed = (
        drop_context_rows(_with_running_top_two(rows, slices.window))
        .select("seq", "id", F.inline(ranks))
        .where(~F.col("old").eqNullSafe(F.col("new")))
    )
    changelog = to_changelog_rows(changed, "temperature", F.col("old"), F.col("new"))
    return changelog.select("seq", "temp_rank", "is_add", "id", "temperature")


def compute_net_changes(changelog: DataFrame, *columns: str) -> DataFrame:
    """Count additions minus retractions, grouped by ``columns``, dropping groups that net to zero.

    Applied to a full changelog and all its value columns, this returns the current result.
    """
    net = F.sum(F.when(F.col("is_add"), 1).otherwise(-1))
    return changelog.groupBy(*columns).agg(net.alias("net")).where(F.col("net") != 0)


def _with_running_top_two(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the two highest temperatures before and after each row.

    Each row's candidate for second place is the lower of its temperature and the previous running
    maximum. The second-highest temperature is the running maximum of these candidates.
    """
    second_candidate = F.when(
        F.isnotnull("old_highest"), F.least("old_highest", "temperature")
    )
    top_two_cols = {
        "highest": F.greatest("old_highest", "temperature"),
        "second": F.greatest("old_second", second_candidate),
    }
    return (
        df.withColumn("old_highest", F.max("temperature").over(before(window)))
        .withColumn("old_second", F.max(second_candidate).over(before(window)))
        .withColumns(top_two_cols)
    )


def _get_top_two_before_slices(slices: Slices) -> DataFrame:
    """Return context rows with the two highest temperatures across a sensor's earlier slices."""
    candidates = top_n_per_group(slices.split_rows, slices.group, ["temperature"], 2)
    return (
        _with_running_top_two(
            candidates, Window.partitionBy(*slices.keys).orderBy(*slices.order)
        )
        .groupBy(*slices.group)
        .agg(F.array(F.max("highest"), F.max("second")).alias("leaders"))
        .select(
            "id",
            (F.col(SLICE_COLUMN) + 1).alias(SLICE_COLUMN),
            F.explode("leaders").alias("temperature"),
        )
        .where(F.isnotnull("temperature"))
    )
