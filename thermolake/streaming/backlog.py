"""Split a backlog that is too large for one batch into consecutive parts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake import settings
from thermolake.folders import Folder
from thermolake.operators.timeline import SLICE_COLUMN, Timeline

# Each task writes one file per part, so above this many parts the rows are rebalanced first.
MAX_FILES_PER_TASK = 4

# Each part combines this many slices so that their sampling errors average out.
SLICES_PER_PART = 16

# Spark's default limit on the number of file bytes read into a single partition.
BYTES_PER_PARTITION = 128 * 2**20


@contextmanager
def in_bounded_parts(
    rows: DataFrame, order: Column, folder: Folder, name: str
) -> Iterator[list[DataFrame]]:
    """Yield ``rows`` as roughly batch-sized parts, range-partitioned by the integer ``order``.

    The parts are staged as ``name`` in ``folder`` until all of them are processed successfully, so
    a resumed job gets the same parts. Input that fits in one batch is not copied.
    """

    def stage_parts(staging_dir: Folder) -> None:
        spark = rows.sparkSession
        max_input_bytes = rows.rdd.getNumPartitions() * BYTES_PER_PARTITION
        row_count = (
            rows.count() if max_input_bytes > settings.get_bytes_per_batch(spark) else 0
        )
        if row_count > settings.rows_per_batch(spark):
            num_parts = math.ceil(row_count / settings.rows_per_batch(spark))
            write_in_parts(rows, order, num_parts, staging_dir, row_count)
        else:
            staging_dir.create()

    created_dir = (
        None if (folder / name).exists() else folder.publish(name, stage_parts)
    )
    reader = rows.sparkSession.read.schema(rows.schema)
    yield [reader.parquet(part.path) for part in list_parts(folder / name)] or [rows]
    if created_dir:
        created_dir.remove()


def write_in_parts(
    rows: DataFrame,
    order: Column,
    num_parts: int,
    folder: Folder,
    row_count: int | None = None,
) -> None:
    """Split the rows into about ``num_parts`` ranges of ``order`` and write each to a subfolder."""
    row_count = rows.count() if row_count is None else row_count
    num_slices = max(min(num_parts * SLICES_PER_PART, row_count), 1)
    sliced = Timeline(rows.withColumn("_order", order), [], ["_order"], row_count).cut(
        slices=num_slices
    )
    part_id = F.floor(
        F.col(SLICE_COLUMN) / (F.size(sliced.starts) + 1) * num_parts
    ).alias("part")
    partitioned = sliced.rows.select(*rows.columns, part_id)
    if num_parts > MAX_FILES_PER_TASK:
        partitioned = partitioned.hint("rebalance", "part")
    partitioned.write.parquet(folder.path, partitionBy="part")


def list_parts(folder: Folder) -> list[Folder]:
    """Return the subfolders written by :func:`write_in_parts`, ordered by part number."""
    return [
        folder / name
        for name in sorted(folder.names(), key=lambda name: (len(name), name))
    ]
