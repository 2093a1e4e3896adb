"""Helpers for building small test inputs and collecting results as plain tuples."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from thermolake.streaming.job import StreamJob

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", tz="UTC"),
}


def to_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    """Convert rows to an Arrow table. Timestamps are given in microseconds."""
    columns = [column.split() for column in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[sql_type])
            for index, (name, sql_type) in enumerate(columns)
        }
    )


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(schema, rows))


def write_rows(path: Path, schema: str, rows: Sequence[tuple]) -> None:
    pq.write_table(to_arrow_table(schema, rows), path)


def lines(first_seq, *readings):
    return [
        (seq, "gateway.txt", seq, "\t".join(map(str, reading)))
        for seq, reading in enumerate(readings, first_seq)
    ]


def messages(first_seq, *readings, arrived_s=0):
    return [
        (seq, arrived_s * 1_000_000, ",".join(map(str, reading)))
        for seq, reading in enumerate(readings, first_seq)
    ]


def typed(first_seq, *readings):
    return [(seq, *reading, 0) for seq, reading in enumerate(readings, first_seq)]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, selecting only the given SQL expressions, if any."""
    rows = [tuple(row) for row in df.selectExpr(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class JobHarness:
    """Manage a job's source, output and progress paths. Each run simulates a job restart."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        job_class: type[StreamJob],
        **options: Any,
    ) -> None:
        self.spark = spark
        self.job_class = job_class
        self.options = options
        self.source, self.output, self.progress = (
            folder / n for n in ("in", "out", "progress")
        )
        self.source.mkdir()

    def job(self) -> StreamJob:
        paths = (str(path) for path in (self.source, self.output, self.progress))
        return self.job_class(self.spark, *paths, **self.options)

    def deliver(self, rows: Sequence[tuple]) -> None:
        file_index = len(list(self.source.iterdir()))
        write_rows(
            self.source / f"{file_index}.parquet", self.job_class.feed.schema, rows
        )

    def run(self, rows: Sequence[tuple] = (), final: bool = False) -> None:
        if rows:
            self.deliver(rows)
        self.job().run(final=final)

    def read(self, output: str, *columns: str) -> list[tuple]:
        return collect_sorted(self.job().read(output), *columns)
