"""Look up a row's index among sorted boundaries without a range join.

The binary search is unrolled into one projection per step, which Spark compiles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from thermolake.functions.columns import prevent_inlining, array_literal


def with_bucket_index(
    df: DataFrame,
    output_col: str,
    value: Column,
    boundaries: Sequence[object],
    data_type: DataType,
) -> DataFrame:
    """Add ``output_col``: the number of sorted ``boundaries`` less than or equal to ``value``.

    Each step embeds only the boundaries it can probe, so each boundary appears once in the query
    plan and in every task.
    """

    def is_at_or_above(index: Column, bit: int) -> Column:
        candidates = array_literal(boundaries[2**bit - 1 :: 2 ** (bit + 1)], data_type)
        return value >= F.get(candidates, F.shiftright(index, bit + 1))

    return _binary_search(df, output_col, len(boundaries), is_at_or_above)


def with_lower_bound_index(
    df: DataFrame, output_col: str, value: Column, array_col: str, max_size: int
) -> DataFrame:
    """Add ``output_col``: the number of elements in the sorted ``array_col`` less than ``value``.

    Arrays must have at most ``max_size`` elements.
    """

    def is_above(index: Column, bit: int) -> Column:
        return value > F.get(array_col, index + (2**bit - 1))

    return _binary_search(df, output_col, max_size, is_above)


def _binary_search(
    df: DataFrame,
    output_col: str,
    size: int,
    can_advance: Callable[[Column, int], Column],
) -> DataFrame:
    """Build each row's index bit by bit, adding ``2**bit`` if ``can_advance(index, bit)``."""
    index = F.lit(0)
    for bit in reversed(range(size.bit_length())):
        df = df.withColumn(
            output_col, index + F.when(can_advance(index, bit), 2**bit).otherwise(0)
        )
        index = F.col(output_col)
    return df.withColumn(output_col, prevent_inlining(index))
