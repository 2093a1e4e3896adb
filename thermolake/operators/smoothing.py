"""Exponential smoothing, an order-dependent aggregation over each sensor's readings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermolake.operators.timeline import CONTEXT_COLUMN, SLICE_COLUMN, Slices, Timeline


def smoothed(timeline: Timeline, weight: float = 0.2) -> DataFrame:
    """Compute each sensor's exponential moving average with smoothing factor ``weight``.

    The level is initialized to the first temperature. Each later slice of a skewed sensor is seeded
    with a context row holding the preceding level, so slices can be smoothed in parallel.
    """
    if not 0 < weight <= 1:
        raise ValueError("the weight must be above 0 and at most 1")
    slices = timeline.cut()
    sorted_df = (
        slices.with_context(_compute_initial_levels(slices, weight))
        .repartition(*slices.group)
        .sortWithinPartitions(*slices.group, *slices.order)
        .select("seq", "id", "temperature", CONTEXT_COLUMN)
    )
    return sorted_df.mapInArrow(
        lambda batches: _smooth_partition(batches, weight),
        "seq BIGINT, id STRING, smoothed DOUBLE",
    )


def _compute_initial_levels(slices: Slices, weight: float) -> DataFrame:
    """Compute each slice's initial level. A slice maps a level to ``kept * level + added``."""
    descending_window = Window.partitionBy(*slices.group).orderBy(
        *map(F.desc, slices.order)
    )
    coefficients_df = (
        slices.split_rows.withColumn("age", F.row_number().over(descending_window) - 1)
        .groupBy(*slices.group)
        .agg(
            F.pow(1 - weight, F.count("*")).alias("kept"),
            F.sum(weight * F.pow(1 - weight, "age") * F.col("temperature")).alias(
                "added"
            ),
            F.max_by("temperature", "age").alias("opening"),
        )
    )

    def propagate_levels(sensor_slices: pa.Table) -> pa.Table:
        coeffs = sensor_slices.sort_by(SLICE_COLUMN)
        levels = _solve_recurrence(
            coeffs["kept"].to_numpy(),
            coeffs["added"].to_numpy(),
            coeffs["opening"][0].as_py(),
        )
        return coeffs.select(["id", SLICE_COLUMN])[1:].append_column(
            "temperature", pa.array(levels[:-1])
        )

    return coefficients_df.groupBy("id").applyInArrow(
        propagate_levels, f"id STRING, {SLICE_COLUMN} INT, temperature DOUBLE"
    )


def _smooth_partition(
    batches: Iterator[pa.RecordBatch], weight: float
) -> Iterator[pa.RecordBatch]:
    """Smooth sorted rows one Arrow batch at a time, resetting at each new sensor or slice."""
    last_id, level = None, 0.0
    for batch in batches:
        ids = batch["id"]
        is_context = batch[CONTEXT_COLUMN]
        previous_ids = pa.concat_arrays([pa.array([last_id], ids.type), ids[:-1]])
        is_new_sensor = pc.not_equal(ids, previous_ids).fill_null(True)
        reset_mask = pc.or_(is_new_sensor, is_context).to_numpy(zero_copy_only=False)
        weights = np.where(reset_mask, 1.0, weight)
        levels = _solve_recurrence(
            1 - weights, weights * batch["temperature"].to_numpy(), level
        )
        last_id, level = ids[-1].as_py(), levels[-1]
        result = pa.record_batch({"seq": batch["seq"], "id": ids, "smoothed": levels})
        yield result.filter(pc.invert(is_context))


def _solve_recurrence(
    decay: np.ndarray, offset: np.ndarray, initial_level: float
) -> np.ndarray:
    """Solve ``level[i] = decay[i] * level[i - 1] + offset[i]`` by recursive doubling."""
    decay, offset = decay.copy(), offset.copy()
    stride = 1
    while stride < len(offset):
        offset[stride:] += decay[stride:] * offset[:-stride]
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return decay * initial_level + offset
