"""Ordered per-key processing that stays parallel under data skew.

``Window.partitionBy("id")`` sends all rows of a sensor to one task. A :class:`Timeline` instead
range-partitions each hot key into consecutive *slices* of roughly equal size, and window functions
run per key and slice::

    slices = in_event_order(readings).cut(lookback=1)
    previous = F.lag("temperature").over(slices.window)
    lagged_df = drop_context_rows(slices.rows.withColumn("previous", previous))

State from earlier slices is carried forward in a few extra *context rows*: either copies of the
immediately preceding rows, or one row that aggregates all preceding rows. Context rows are included
in the window and dropped afterwards.

The data is shuffled once. Slice boundaries are chosen by sampling, so they adapt to any skew, even
a sensor with a stuck clock. Results never depend on the choice of boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermolake import settings
from thermolake.functions.columns import ColumnOrName, array_literal, is_one_of
from thermolake.operators.grouping import Aggregations, before, fold, cumulative_frame
from thermolake.operators.search import with_bucket_index

SLICE_COLUMN = "_slice"
CONTEXT_COLUMN = "_context"

ARRIVAL_ORDER = ("seq",)
EVENT_ORDER = ("epoch_s", "seq")

# Use many slices per shuffle partition so that hash partitioning balances the load.
SLICES_PER_PARTITION = 16
SAMPLES_PER_SLICE = 16

# Upper bound on sampled positions, regardless of input size. Sampling targets at most half of it,
# leaving headroom for sampling variance and an underestimated row count.
MAX_SAMPLES = 2**20


class SliceBoundary(NamedTuple):
    """Start positions of a slice and its context. A position is a row's key and order values."""

    context_start: tuple
    start: tuple


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Key and order columns must be strings or finite numbers.

    Slicing reads ``rows`` more than once, so it should be a table scan or be persisted. Passing
    ``row_count``, even an estimate, avoids a count job.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    row_count: int | None = None

    def select(self, *columns: ColumnOrName) -> Timeline:
        """Project the timeline to its key and order columns plus ``columns``."""
        return replace(self, rows=self.rows.select(*self.keys, *self.order, *columns))

    def cut(self, lookback: int = 0, slices: int | None = None) -> Slices:
        """Split into about ``slices`` ranges, each with context for ``lookback`` preceding rows."""
        boundaries = self._choose_cuts(lookback, slices)
        position_type = StructType(
            [self.rows.schema[name] for name in (*self.keys, *self.order)]
        )
        starts = [boundary.start for boundary in boundaries]
        is_split = F.lit(bool(boundaries))
        if self.keys and boundaries:
            is_split = is_one_of(self.keys[0], {start[0] for start in starts})

        position = F.col("_position")
        rows = self.rows.withColumn(
            "_position", F.when(is_split, F.struct(*position_type.names))
        )
        rows = with_bucket_index(rows, SLICE_COLUMN, position, starts, position_type)
        if lookback and boundaries:
            context_starts = array_literal(
                [boundary.context_start for boundary in boundaries], position_type
            )
            rows = _copy_to_next_slice(
                rows, position >= F.get(context_starts, SLICE_COLUMN)
            )
        else:
            rows = rows.withColumn(CONTEXT_COLUMN, F.lit(False))
        start_array = array_literal(starts, position_type)
        return Slices(
            rows.drop("_position"), self.keys, self.order, start_array, is_split
        )

    def running(self, folds: Aggregations) -> DataFrame:
        """Replace each column in ``folds`` with its running sum, minimum or maximum."""
        return self.cut().running(folds)

    def _choose_cuts(self, lookback: int, slices: int | None) -> list[SliceBoundary]:
        """Return sorted slice boundaries. Only keys large enough for two or more slices are split.

        Sampled positions are actual rows, so a context that starts ``lookback`` samples before its
        slice contains at least that many rows.
        """
        spark = self.rows.sparkSession
        row_count = self.rows.count() if self.row_count is None else self.row_count
        if slices is None:
            slices = min(
                settings.shuffle_partitions(spark) * SLICES_PER_PARTITION,
                row_count // settings.get_min_rows_per_slice(spark),
            )
        samples_per_slice = SAMPLES_PER_SLICE * max(lookback, 1)
        slices = min(slices, row_count, MAX_SAMPLES // 2 // samples_per_slice)
        if slices < 2:
            return []

        fraction = min(1.0, slices * samples_per_slice / row_count)
        sampled_df = self.rows.select(*self.keys, *self.order).sample(fraction, seed=0)
        positions = sorted(
            set(zip(*sampled_df.limit(MAX_SAMPLES).toArrow().to_pydict().values()))
        )
        slice_size = max(len(positions) // slices, lookback, 1)
        boundaries = []
        for _, group in groupby(
            positions, key=lambda position: position[: len(self.keys)]
        ):
            key_positions = list(group)
            num_key_slices = min(len(key_positions) // slice_size, slices)
            starts = (
                len(key_positions) * i // num_key_slices
                for i in range(1, num_key_slices)
            )
            boundaries += [
                SliceBoundary(key_positions[start - lookback], key_positions[start])
                for start in starts
            ]
        return boundaries


@dataclass(frozen=True)
class Slices:
    """Timeline rows with a slice index (``SLICE_COLUMN``) and a context flag (``CONTEXT_COLUMN``).

    Each element of ``starts`` is the position of a slice's first row. A key's slices therefore have
    consecutive indices and are never empty.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    starts: Column
    is_split: Column

    @property
    def group(self) -> tuple[str, ...]:
        """The grouping columns that identify one slice of one key."""
        return (*self.keys, SLICE_COLUMN)

    @cached_property
    def window(self) -> WindowSpec:
        """The ordered window spec, partitioned by key and slice."""
        return Window.partitionBy(*self.group).orderBy(*self.order)

    @property
    def split_rows(self) -> DataFrame:
        """The rows whose key spans multiple slices."""
        return self.rows.where(self.is_split)

    def with_context(self, context_df: DataFrame) -> DataFrame:
        """Union the rows with context rows, which sort first in their slice if their order is null."""
        flagged_df = context_df.withColumn(CONTEXT_COLUMN, F.lit(True))
        return self.rows.unionByName(flagged_df, allowMissingColumns=True)

    def running(self, folds: Aggregations, **extra_columns: Column) -> DataFrame:
        """Compute running aggregates, adding the windowed ``extra_columns`` in the same pass.

        Per-slice totals are computed first, to seed each slice with the aggregate of earlier ones.
        """
        preceding_frame = before(Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN))
        totals_df = fold(self.split_rows, self.group, folds)
        context_df = totals_df.withColumns(
            _aggregate_over_window(folds, preceding_frame)
        )
        columns = {
            **_aggregate_over_window(folds, cumulative_frame(self.window)),
            **extra_columns,
        }
        return drop_context_rows(self.with_context(context_df).withColumns(columns))

    def successor(self, column: str) -> Column:
        """Return the key's next value of an order column across slices, or null if there is none."""
        next_start = F.get(self.starts, SLICE_COLUMN)
        is_same_key = F.lit(True)
        for key in self.keys:
            is_same_key &= next_start[key] == F.col(key)
        return F.coalesce(
            F.lead(column).over(self.window), F.when(is_same_key, next_start[column])
        )


def in_event_order(readings: DataFrame, row_count: int | None = None) -> Timeline:
    """Build a per-sensor timeline ordered by event time."""
    return Timeline(readings, ["id"], EVENT_ORDER, row_count)


def in_arrival_order(readings: DataFrame, row_count: int | None = None) -> Timeline:
    """Build a per-sensor timeline ordered by arrival."""
    return Timeline(readings, ["id"], ARRIVAL_ORDER, row_count)


def in_global_arrival_order(rows: DataFrame, row_count: int | None = None) -> Timeline:
    """Build a single timeline across all sensors, ordered by arrival."""
    return Timeline(rows, [], ARRIVAL_ORDER, row_count)


def running_per_sensor(
    rows: DataFrame, folds: Aggregations, row_count: int | None = None
) -> DataFrame:
    """Compute running aggregates per sensor in arrival order."""
    return in_arrival_order(rows, row_count).running(folds)


def drop_context_rows(rows: DataFrame) -> DataFrame:
    """Drop the context rows and the internal slicing columns."""
    return rows.where(~F.col(CONTEXT_COLUMN)).drop(CONTEXT_COLUMN, SLICE_COLUMN)


def _copy_to_next_slice(rows: DataFrame, should_copy: Column) -> DataFrame:
    context_flags = F.when(should_copy, F.lit([False, True])).otherwise(F.lit([False]))
    exploded_df = rows.withColumn(CONTEXT_COLUMN, F.explode(context_flags))
    return exploded_df.withColumn(
        SLICE_COLUMN, F.col(SLICE_COLUMN) + F.col(CONTEXT_COLUMN).cast("int")
    )


def _aggregate_over_window(folds: Aggregations, frame: WindowSpec) -> dict[str, Column]:
    return {name: agg_func(name).over(frame) for name, agg_func in folds.items()}
