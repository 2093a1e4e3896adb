"""Sessionization and inactivity detection.

A *span* is a run of one sensor's readings without a long gap: ``id``, ``first_s``, ``last_s``,
``reading_count`` and ``min_temperature``. A single reading is a span, and so is a whole session.
Spark's ``session_window`` is not used because it sorts all readings of a sensor in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermolake.functions.times import window_start
from thermolake.operators.alerts import SILENCE_TIMEOUT_S
from thermolake.operators.grouping import Aggregations, fold, run_number

SESSION_GAP_S = 30

SPAN_SCHEMA = "id STRING, first_s BIGINT, last_s BIGINT, reading_count BIGINT, min_temperature DOUBLE"

# Aggregations for merging adjacent spans.
SPAN_AGGS = {
    "first_s": F.min,
    "last_s": F.max,
    "reading_count": F.sum,
    "min_temperature": F.min,
}

CELLS_PER_BLOCK = 1024


def sessions(readings: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Return each sensor's sessions: runs of readings that are at most ``gap_s`` apart."""
    return sessions_from_spans(merge_spans(to_spans(readings), gap_s), gap_s)


def find_silences(spans: DataFrame, timeout_s: int = SILENCE_TIMEOUT_S) -> DataFrame:
    """Find each timestamp after which a sensor was inactive for more than ``timeout_s``."""
    return merge_spans(spans, timeout_s).select(
        "id",
        F.col("last_s").alias("last_epoch_s"),
        (F.col("last_s") + timeout_s).alias("alert_epoch_s"),
        F.col("next_s").alias("resumed_epoch_s"),
    )


def to_spans(readings: DataFrame) -> DataFrame:
    """Convert each reading to a single-reading span."""
    return readings.select(
        "id",
        F.col("epoch_s").alias("first_s"),
        F.col("epoch_s").alias("last_s"),
        F.lit(1).cast("bigint").alias("reading_count"),
        F.col("temperature").alias("min_temperature"),
    )


def sessions_from_spans(spans: DataFrame, gap_s: int) -> DataFrame:
    """Convert merged spans to sessions, which end ``gap_s`` after their last reading."""
    return spans.select(
        "id",
        F.col("first_s").alias("session_start"),
        (F.col("last_s") + gap_s).alias("session_end"),
        "reading_count",
        "min_temperature",
    )


def sessionize(
    df: DataFrame, time_col: str, max_gap: int, aggs: Aggregations
) -> DataFrame:
    """Group each sensor's rows into sessions, splitting at gaps longer than ``max_gap``.

    ``time_col`` is an integer column in any unit. Each session has its ``first`` and ``last``
    time and the aggregated columns in ``aggs``.
    """
    spans = df.select(
        "id", F.col(time_col).alias("first_s"), F.col(time_col).alias("last_s"), *aggs
    )
    merged = merge_spans(spans, max_gap, {"first_s": F.min, "last_s": F.max, **aggs})
    return merged.withColumnsRenamed({"first_s": "first", "last_s": "last"}).drop(
        "next_s"
    )


def aggregate_spans_by_cell(
    spans: DataFrame, cell_s: int, aggs: Aggregations = SPAN_AGGS
) -> DataFrame:
    """Aggregate a sensor's spans that end in the same cell, a time bucket of ``cell_s`` seconds."""
    return fold(spans, ["id", window_start("last_s", cell_s).alias("cell")], aggs).drop(
        "cell"
    )


def merge_spans(
    spans: DataFrame, gap_s: int, aggs: Aggregations = SPAN_AGGS
) -> DataFrame:
    """Merge spans that are at most ``gap_s`` apart and add ``next_s``, the next span's start.

    A sensor's spans may share a second but must not otherwise overlap. They are merged in three
    steps, so that no single task receives all readings of a hot key:

    1. Aggregate each cell (a time bucket too short to contain a gap) into one span.
    2. Merge the cells of each block, at most ``CELLS_PER_BLOCK``, in time order.
    3. Merge across blocks using only each block's first and last span, as no others can continue.
    """
    cell_s = gap_s + 1
    cells = aggregate_spans_by_cell(spans, cell_s, aggs).withColumns(
        {
            "block": window_start("last_s", cell_s * CELLS_PER_BLOCK),
            "next_s": F.lit(None).cast("bigint"),
        }
    )
    is_interior = (F.col("span_no") > 1) & F.isnotnull("next_s")
    block_spans = _merge_within_block(cells, gap_s, aggs)
    rekeyed_spans = block_spans.withColumn("block", F.when(is_interior, F.col("block")))
    return _merge_within_block(rekeyed_spans, gap_s, aggs).drop("block", "span_no")


def _merge_within_block(spans: DataFrame, gap_s: int, aggs: Aggregations) -> DataFrame:
    block_window = Window.partitionBy("id", "block").orderBy("last_s")
    adjacency_columns = {
        "next_s": F.coalesce("next_s", F.lead("first_s").over(block_window)),
        "continues": F.col("first_s") - F.lag("last_s").over(block_window) <= gap_s,
    }
    return (
        spans.withColumns(adjacency_columns)
        .withColumn("span_no", run_number("continues", block_window))
        .groupBy("id", "block", "span_no")
        .agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggs.items()),
            F.max_by("next_s", "last_s").alias("next_s"),
        )
    )
