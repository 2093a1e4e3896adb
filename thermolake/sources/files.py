"""Sources for plain UTF-8 text files and in-memory records."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import compress
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.folders import Folder
from thermolake.functions.columns import is_one_of
from thermolake.functions.text import BYTE_ORDER_MARK
from thermolake.operators.timeline import Timeline
from thermolake.sources.records import TAB, parse_readings
from thermolake.sources.tables import READING_SCHEMA, TEXT_LINES

# With paths of a few hundred bytes, this many file splits take about 32 MiB.
MAX_BROADCAST_SPLITS = 100_000

MAX_CONCURRENT_BOM_CHECKS = 16

_SPLIT_KEY = ("modified_us", "file_name", "split_start")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` into a ``line`` column, one row per line."""
    return spark.read.text(path).toDF("line")


def read_readings(spark: SparkSession, path: str, delimiter: str = TAB) -> DataFrame:
    """Read the valid ``(id, epoch_s, temperature)`` records from delimited text files."""
    return parse_readings(read_lines(spark, path), "line", delimiter)


def stream_lines(spark: SparkSession, path: str, max_bytes: int) -> DataFrame:
    """Stream lines from text files as they arrive, with file and split metadata."""
    return (
        spark.readStream.option("maxBytesPerTrigger", max_bytes)
        .text(path)
        .select(
            F.unix_micros("_metadata.file_modification_time").alias("modified_us"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("_metadata.file_size").alias("file_size"),
            F.col("value").alias("line"),
        )
    )


def stream_unnumbered_lines(
    spark: SparkSession, path: str, max_bytes: int
) -> DataFrame:
    """Return :func:`stream_lines` with null ``seq`` and ``line_no`` placeholder columns."""
    null_col = F.lit(None).cast("bigint")
    return stream_lines(spark, path, max_bytes).withColumns(
        {"seq": null_col, "line_no": null_col}
    )


def restore_byte_order_marks(lines_df: DataFrame) -> DataFrame:
    """Restore the leading BOMs (U+FEFF) that Spark strips, for a batch of :func:`stream_lines`.

    Reads the first bytes of a file only if its size leaves enough unaccounted bytes for a BOM.
    """
    bom = BYTE_ORDER_MARK.encode()
    # Every line but the last is followed by a line break of at least one byte.
    extra_bytes = F.max("file_size") - (F.sum(F.octet_length("line") + 1) - 1)
    candidates_df = (
        lines_df.groupBy("file_name")
        .agg(extra_bytes.alias("room"))
        .where(F.col("room") >= len(bom))
    )
    candidate_files = [name for (name,) in candidates_df.select("file_name").collect()]

    def has_bom(file_name: str) -> bool:
        return (
            Folder(lines_df.sparkSession, unquote(file_name)).first_bytes(len(bom))
            == bom
        )

    with ThreadPoolExecutor(MAX_CONCURRENT_BOM_CHECKS) as pool:
        bom_files = list(compress(candidate_files, pool.map(has_bom, candidate_files)))
    if not bom_files:
        return lines_df
    is_bom_split = is_one_of("file_name", bom_files) & (F.col("split_start") == 0)
    indexed_df = _with_read_order(lines_df)
    first_rows = (
        indexed_df.where(is_bom_split)
        .groupBy("file_name")
        .agg(F.min("read_order"))
        .collect()
    )
    needs_bom = is_one_of("read_order", (read_order for _, read_order in first_rows))
    restored_line = F.when(
        needs_bom, F.concat(F.lit(BYTE_ORDER_MARK), "line")
    ).otherwise(F.col("line"))
    return indexed_df.withColumn("line", restored_line).drop("read_order")


def count_lines_per_split(lines_df: DataFrame) -> DataFrame:
    """Count the lines in each file split for a batch of :func:`stream_lines`."""
    by_split = _with_read_order(lines_df).groupBy(*_SPLIT_KEY)
    return by_split.agg(
        F.count("*").alias("size"), F.max("read_order").alias("last_read")
    )


def number_lines(
    lines_df: DataFrame, splits_df: DataFrame, after_seq: int = 0
) -> DataFrame:
    """Assign each line a per-file ``line_no`` and a global ``seq``, oldest file first.

    Cumulative line counts give each split's end position, and lines are numbered by their offset
    from it. Even a single large file is therefore numbered in parallel, and without a shuffle as
    long as the split metadata is small enough to broadcast.
    """
    split_count = splits_df.count()
    size = F.col("size")
    offsets_df = splits_df.withColumns(
        {"feed": F.lit(0), "feed_end": size, "file_end": size}
    )
    offsets_df = Timeline(offsets_df, ["feed"], _SPLIT_KEY, split_count).running(
        {"feed_end": F.sum}
    )
    offsets_df = Timeline(
        offsets_df, ["file_name"], ["split_start"], split_count
    ).running({"file_end": F.sum})
    if split_count <= MAX_BROADCAST_SPLITS:
        offsets_df = F.broadcast(offsets_df)
    remaining_lines = F.col("last_read") - F.col("read_order")
    return (
        _with_read_order(lines_df)
        .join(offsets_df, list(_SPLIT_KEY))
        .select(
            (after_seq + F.col("feed_end") - remaining_lines).alias("seq"),
            "file_name",
            (F.col("file_end") - remaining_lines).alias("line_no"),
            "line",
        )
    )


def create_readings(
    spark: SparkSession, records: Iterable[tuple[str, int, float]]
) -> DataFrame:
    """Create readings from ``(id, epoch_s, temperature)`` tuples, with ``seq`` in input order."""
    rows = [
        (seq, sensor_id, epoch_s, float(temperature))
        for seq, (sensor_id, epoch_s, temperature) in enumerate(records, start=1)
    ]
    return spark.createDataFrame(rows, READING_SCHEMA)


def create_lines(spark: SparkSession, values: Iterable[object]) -> DataFrame:
    """Create a DataFrame of numbered text lines from values of any type."""
    rows = [(seq, str(value)) for seq, value in enumerate(values, start=1)]
    return spark.createDataFrame(rows, TEXT_LINES.schema)


def _with_read_order(lines_df: DataFrame) -> DataFrame:
    """Add ``read_order``, which is deterministic as tasks read the same splits in a fixed order."""
    return lines_df.withColumn("read_order", F.monotonically_increasing_id())
