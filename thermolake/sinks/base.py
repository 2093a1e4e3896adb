"""Base classes for job output sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType, VarcharType

from thermolake.folders import Folder, create_empty_df


class Sink(ABC):
    """Base class for sinks that write one batch at a time, identified by batch ID."""

    accepts_updates = False
    # Whether the sink skips batch IDs it has already seen, which restricts it to a single job.
    remembers_batches = False

    @abstractmethod
    def write(self, rows: DataFrame, batch: int) -> None:
        """Write one batch. Spark retries the same batch after a failure."""

    def attach(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer with this sink as the query's only output."""
        return stream_df.writeStream.foreachBatch(self.write)


class FolderSink(Sink):
    """A readable, directory-backed sink with a declared schema."""

    file_format = "parquet"
    options: dict[str, str] = {}

    def __init__(self, folder: Folder, schema: str) -> None:
        self.folder = folder
        self.schema = StructType.fromDDL(schema)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all committed rows."""

    def claim(self, job_id: str) -> None:
        """Reserve the directory for one job, as another job's batches would look like retries."""
        if self.folder.settle("_owner", job_id) != job_id:
            raise RuntimeError(
                f"{self.folder.path} was written with another progress folder"
            )

    def _save(self, rows: DataFrame, target: Folder, *partition_by: str) -> None:
        writer = rows.write.format(self.file_format).options(**self.options)
        writer.save(target.path, partitionBy=list(partition_by))

    def _load(self, paths: list[str], schema: StructType, **options: str) -> DataFrame:
        if not paths:
            return create_empty_df(self.folder.spark, schema)
        reader = self.folder.spark.read.format(self.file_format).schema(schema)
        return reader.options(**self.options, **options).load(paths)


def satisfies_constraints(schema_ddl: str) -> Column:
    """Build a predicate that checks a DDL schema's ``NOT NULL`` and ``VARCHAR`` constraints."""
    is_valid = F.lit(True)
    for field in StructType.fromDDL(schema_ddl):
        if not field.nullable:
            is_valid &= F.isnotnull(field.name)
        if isinstance(field.dataType, VarcharType):
            is_valid &= F.isnull(field.name) | (
                F.length(field.name) <= field.dataType.length
            )
    return is_valid
