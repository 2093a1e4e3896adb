"""Tumbling, sliding, calendar and row-frame windows per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolake.functions.columns import ColumnOrName
from thermolake.functions.times import (
    LOCAL_OFFSET_S,
    format_interval,
    local_day,
    window_start,
)
from thermolake.operators.aggregates import (
    COUNT_AND_EXTREMES_AGGS,
    to_partial_extremes,
    coldest,
)
from thermolake.operators.grouping import fold
from thermolake.operators.timeline import (
    CONTEXT_COLUMN,
    SLICE_COLUMN,
    Timeline,
    in_event_order,
    drop_context_rows,
)

WINDOW_KEY = ("id", "window_start")

EXTREMES_SCHEMA = """id STRING, window_start TIMESTAMP, reading_count BIGINT, max_epoch_s BIGINT,
                     min_temperature DOUBLE"""
TOTALS_SCHEMA = "id STRING, window_start BIGINT, reading_count BIGINT, temp_sum DOUBLE, min_epoch_s BIGINT"

# Aggregate functions that merge the partial results of ``to_partial_window_totals``.
TOTALS_AGGS = {"reading_count": F.sum, "temp_sum": F.sum, "min_epoch_s": F.min}


def tumbling_minimum(readings: DataFrame, size_s: int = 15) -> DataFrame:
    """Return the coldest record and latest event time per sensor and tumbling window."""
    windowed_df = readings.withColumn("window_start", window_start("epoch_s", size_s))
    # Whole records use sort-based aggregation, which is faster with a numeric leading key.
    return coldest(windowed_df, ["window_start", "id"]).select(
        *WINDOW_KEY, "max_epoch_s", "min_temperature", "coldest_seq", "coldest_epoch_s"
    )


def tumbling_stats(readings: DataFrame, size_s: int = 10) -> DataFrame:
    """Compute count, mean temperature and earliest event time per sensor and tumbling window."""
    return stats_from_totals(
        fold(to_partial_window_totals(readings, size_s), WINDOW_KEY, TOTALS_AGGS),
        size_s,
    )


def tumbling_stats_sql(spark: SparkSession, view: str, size_s: int = 10) -> DataFrame:
    """Run the Spark SQL equivalent of :func:`tumbling_stats` on a named view of readings."""
    query = """
        SELECT id, window.end AS window_end, count(*) AS id_cnt, avg(temperature) AS temp_avg,
               min(ts) AS ts_min
        FROM (SELECT id, temperature, timestamp_seconds(epoch_s) AS ts FROM IDENTIFIER(:view))
        GROUP BY id, window(ts, :size)
    """
    return spark.sql(query, args={"view": view, "size": format_interval(size_s)})


def to_partial_window_totals(readings: DataFrame, size_s: int) -> DataFrame:
    """Map each reading to a partial tumbling-window aggregate, to be merged with ``TOTALS_AGGS``."""
    return readings.select(
        "id",
        window_start("epoch_s", size_s).alias("window_start"),
        F.lit(1).cast("bigint").alias("reading_count"),
        F.col("temperature").alias("temp_sum"),
        F.col("epoch_s").alias("min_epoch_s"),
    )


def stats_from_totals(totals_df: DataFrame, size_s: int) -> DataFrame:
    """Convert the totals of completed windows to count, mean and earliest event time."""
    return totals_df.select(
        "id",
        F.timestamp_seconds(F.col("window_start") + size_s).alias("window_end"),
        F.col("reading_count").alias("id_cnt"),
        (F.col("temp_sum") / F.col("reading_count")).alias("temp_avg"),
        F.timestamp_seconds("min_epoch_s").alias("ts_min"),
    )


def window_extremes(
    readings: DataFrame,
    time_col: ColumnOrName,
    size_s: int,
    slide_s: int,
    offset_s: int = 0,
) -> DataFrame:
    """Compute count, latest event time and minimum temperature per sensor and ``time_col`` window.

    Windows start ``offset_s`` after each multiple of ``slide_s``; ``window_start`` is a timestamp.
    For streaming input, ``time_col`` must name the watermarked column.
    """
    window = F.window(
        time_col,
        format_interval(size_s),
        format_interval(slide_s),
        format_interval(offset_s % slide_s),
    )
    extremes_df = fold(
        to_partial_extremes(readings, "id", window),
        ["id", "window"],
        COUNT_AND_EXTREMES_AGGS,
    )
    return extremes_df.select(
        "id", F.col("window.start").alias("window_start"), *COUNT_AND_EXTREMES_AGGS
    )


def sliding_extremes(
    readings: DataFrame, size_s: int = 15, slide_s: int = 5, offset_s: int = 0
) -> DataFrame:
    """Apply :func:`window_extremes` to event time, returning ``window_start`` in epoch seconds."""
    extremes_df = window_extremes(
        readings, F.timestamp_seconds("epoch_s"), size_s, slide_s, offset_s
    )
    return extremes_df.withColumn("window_start", F.unix_seconds("window_start"))


def daily_extremes(
    readings: DataFrame, utc_offset_s: int = LOCAL_OFFSET_S
) -> DataFrame:
    """Compute count, latest event time and minimum temperature per sensor and local calendar day."""
    day = local_day("epoch_s", utc_offset_s).alias("local_day")
    return fold(
        to_partial_extremes(readings, "id", day),
        ["id", "local_day"],
        COUNT_AND_EXTREMES_AGGS,
    )


def moving_average(timeline: Timeline, preceding: int = 2) -> DataFrame:
    """Add ``ts`` and the count and mean over each reading and the ``preceding`` rows before it."""
    slices = timeline.cut(lookback=preceding)
    frame = slices.window.rowsBetween(-preceding, Window.currentRow)
    output_cols = {
        "ts": F.timestamp_seconds("epoch_s"),
        "id_cnt": F.count("*").over(frame),
        "temp_avg": F.avg("temperature").over(frame),
    }
    return drop_context_rows(slices.rows.withColumns(output_cols))


def moving_average_sql(spark: SparkSession, view: str, preceding: int = 2) -> DataFrame:
    """Run the Spark SQL equivalent of :func:`moving_average` on a named view of readings.

    The view is sliced first, so the SQL window also avoids sending a skewed sensor to a single task.
    """
    slices = in_event_order(spark.table(view)).cut(lookback=preceding)
    query = f"""
        SELECT seq, id, ts, id_cnt, temp_avg
        FROM (
            SELECT seq, id, timestamp_seconds(epoch_s) AS ts, {CONTEXT_COLUMN},
                   count(*) OVER frame AS id_cnt, avg(temperature) OVER frame AS temp_avg
            FROM {{sliced_view}}
            WINDOW frame AS (
                PARTITION BY id, {SLICE_COLUMN} ORDER BY epoch_s, seq
                ROWS BETWEEN {preceding:d} PRECEDING AND CURRENT ROW
            )
        )
        WHERE NOT {CONTEXT_COLUMN}
    """
    return spark.sql(query, sliced_view=slices.rows)
