"""Input table definitions with explicit schemas, for batch and streaming reads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.folders import Folder
from thermolake.functions.columns import is_finite

READING_SCHEMA = "seq BIGINT, id STRING, epoch_s BIGINT, temperature DOUBLE"

# The largest ten-digit timestamp. Larger values were sent in the wrong unit.
MAX_EPOCH_S = 9_999_999_999

# Parquet is split at row groups, so a table below this size per core may leave cores idle.
REPARTITION_THRESHOLD_BYTES_PER_CORE = 16 * 2**20


@dataclass(frozen=True)
class Table:
    """A Parquet table stored as a file or directory at ``<data_dir>/<name>.parquet``."""

    name: str
    schema: str

    def location(self, spark: SparkSession, data_dir: str) -> Folder:
        return Folder(spark, data_dir) / f"{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            self.location(spark, data_dir).path
        )

    def row_count(self, spark: SparkSession, data_dir: str) -> int:
        """Return the row count, which Parquet metadata provides without scanning any column."""
        return self.read(spark, data_dir).count()

    def read_spread(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table for expensive per-row work, repartitioning across all cores if small."""
        df = self.read(spark, data_dir)
        cores = spark.sparkContext.defaultParallelism
        is_small = (
            self.location(spark, data_dir).size()
            < cores * REPARTITION_THRESHOLD_BYTES_PER_CORE
        )
        return (
            df.repartition(cores) if is_small and len(df.inputFiles()) < cores else df
        )

    def stream(
        self, spark: SparkSession, location: str, max_bytes: int | None = None
    ) -> DataFrame:
        """Stream files as they arrive at ``location``: a directory, a glob or a single file."""
        reader = spark.readStream.schema(self.schema)
        if max_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        if Folder(spark, location).is_file():
            # The file source requires a directory or a glob, so match the single file with a glob.
            directory, separator, file_name = location.rpartition("/")
            location = f"{directory}{separator}{{{file_name}}}"
        return reader.parquet(location)


READINGS = Table("sensor_readings", f"{READING_SCHEMA}, arrived_at TIMESTAMP")
LINES = Table(
    "sensor_lines", "seq BIGINT, file_name STRING, line_no BIGINT, line STRING"
)
MESSAGES = Table("sensor_messages", "seq BIGINT, arrived_at TIMESTAMP, payload STRING")
TICKS = Table(
    "sensor_ticks", "seq BIGINT, id STRING, epoch_ms BIGINT, temperature DOUBLE"
)
STORED_TEMPERATURES = Table("sensor_temp", "id STRING, temperature DOUBLE")
STORED_COUNTS = Table("sensor_count", "id STRING, cnt BIGINT")
TEXT_LINES = Table("text_lines", "seq BIGINT, line STRING")
DOCUMENTS = Table("documents", "doc_id BIGINT, text STRING")


def has_valid_timestamp() -> Column:
    return F.col("epoch_s").between(-MAX_EPOCH_S, MAX_EPOCH_S)


def filter_valid_readings(rows: DataFrame) -> DataFrame:
    """Keep typed rows with a non-null ID, a timestamp in epoch seconds and a finite temperature."""
    return rows.where(
        F.isnotnull("id") & has_valid_timestamp() & is_finite("temperature")
    )


def stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows from the typed readings table."""
    return filter_valid_readings(READINGS.read(spark, data_dir))
