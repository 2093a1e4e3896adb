"""Grouped aggregations that reduce data before the shuffle, and common window frames."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from thermolake.functions.columns import ColumnOrName, null_as_false

# Maps each column name to the aggregate that merges its partial results, such as F.sum or F.min.
Aggregations = Mapping[str, Callable[[str], Column]]


def fold(
    df: DataFrame, group_by: Sequence[ColumnOrName], aggs: Aggregations
) -> DataFrame:
    """Return one row per group, reducing each column in ``aggs`` with its aggregate function.

    Column names are preserved, so the result can be aggregated again with more rows.
    """
    return df.groupBy(*group_by).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggs.items())
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows of each group by descending ``order_by``.

    ``rank`` names an optional output column for the row number. Spark also applies the limit
    before the shuffle, so a large group shuffles only ``n`` rows from each input partition.
    """
    rank_col = rank or "_rank"
    window = Window.partitionBy(*group_by).orderBy(*map(F.desc, order_by))
    top_rows = df.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= n
    )
    return top_rows if rank else top_rows.drop(rank_col)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering the current row and all preceding rows."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def run_number(continues_col: str, window: WindowSpec) -> Column:
    """Number runs of rows from 1, starting a new run wherever ``continues_col`` is not true."""
    return F.count_if(~null_as_false(F.col(continues_col))).over(
        cumulative_frame(window)
    )
