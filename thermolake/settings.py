"""Spark settings read by the library. None of them affects query results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHARED_FOLDER_KEY = "spark.checkpoint.dir"
MIN_ROWS_PER_SLICE_KEY = "spark.thermolake.minRowsPerSlice"
BYTES_PER_BATCH_KEY = "spark.thermolake.bytesPerBatch"
MIN_DELIVERIES_KEY = "spark.thermolake.minDeliveries"
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
FILE_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"

BATCH_BYTES_PER_CORE = 256 * 2**20

# Approximate size of one reading in Parquet.
STORED_BYTES_PER_ROW = 16

# Approximate bytes of text that can be parsed in the time it takes to open a file.
TEXT_OPEN_COST_BYTES = 128 * 2**10


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_min_rows_per_slice(spark: SparkSession) -> int:
    """Return the row count below which splitting a key into slices is not worthwhile."""
    return int(spark.conf.get(MIN_ROWS_PER_SLICE_KEY, "1000"))


def get_bytes_per_batch(spark: SparkSession) -> int:
    """Return the target bytes of stored input per micro-batch when processing a backlog."""
    default = spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
    return int(spark.conf.get(BYTES_PER_BATCH_KEY, str(default)))


def rows_per_batch(spark: SparkSession) -> int:
    """Convert the micro-batch byte limit to a row limit for row-based sources."""
    return max(get_bytes_per_batch(spark) // STORED_BYTES_PER_ROW, 1)


def get_min_deliveries(spark: SparkSession) -> int:
    """Return the minimum number of input chunks per replay; the job restarts after each chunk."""
    return int(spark.conf.get(MIN_DELIVERIES_KEY, "1"))


def get_file_scan_settings(spark: SparkSession, is_text: bool) -> dict[str, int]:
    """Return settings that scale scan tasks with cores and input size rather than file count.

    By default, Spark starts one listing task per path and assumes a 4 MiB open cost per file.
    """
    listing_settings = {LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    return (
        {**listing_settings, FILE_OPEN_COST_KEY: TEXT_OPEN_COST_BYTES}
        if is_text
        else listing_settings
    )


@contextmanager
def defaults(spark: SparkSession, values: Mapping[str, int]) -> Iterator[None]:
    """Temporarily apply ``values`` to config keys that are not already set in the session."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, str(values[key]))
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
