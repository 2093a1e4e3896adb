"""Utilities for paths on any file system Spark is configured for, and for shared scratch space."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing
from functools import cached_property

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from thermolake.settings import SHARED_FOLDER_KEY


class Folder:
    """A file or directory path accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, for use by non-Spark readers."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of entries visible to Spark, or ``[]`` if the path is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> Folder:
        self._files.mkdirs(self._path)
        return self

    def move_to(self, target: Folder) -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def publish(self, name: str, write_fn: Callable[[Folder], None]) -> PublishedPath:
        """Call ``write_fn`` on a hidden staging path, then rename that path to ``name``.

        Readers never see partial output, and existing paths are never overwritten.
        """
        staging_path = self / f"_draft-{uuid.uuid4().hex}"
        write_fn(staging_path)
        staging_path.move_to(self / name)
        return PublishedPath(self / name)

    def settle(self, name: str, text: str) -> str:
        """Return the contents of the file ``name``, creating it with ``text`` if it is missing."""
        if not (self / name).exists():
            self.publish(name, lambda staging_path: staging_path.write_text(text))
            return text
        return (self / name).read_text()

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def first_bytes(self, num_bytes: int) -> bytes:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def write_text(self, text: str) -> None:
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())


class PublishedPath:
    """A handle to a path written by this process. Only such paths can be deleted."""

    def __init__(self, path: Folder) -> None:
        self._entry = path

    def remove(self) -> None:
        self._entry._files.delete(self._entry._path, True)


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a :meth:`Folder.uri` to a PyArrow file system and path, without a SparkSession."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def new_scratch_path(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique scratch path in the directory shared by all cluster nodes."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_KEY} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="thermolake-"))
        shared_dir = spark.sparkContext.getCheckpointDir()
    return Folder(spark, shared_dir) / f"{prefix}-{uuid.uuid4().hex}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. The limit lets Catalyst prune it and downstream joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to a scratch table that survives executor loss.

    The table also gives Spark accurate size statistics for choosing a join strategy.
    """
    return _stored(df, new_scratch_path(df.sparkSession, prefix))


class Workspace:
    """Context manager that stores intermediate results in scratch tables and deletes them on exit::

    with Workspace(spark, "ranks") as workspace:
        intermediate = workspace.store(df)
        return materialize(transform(intermediate), "ranks")
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._folder = new_scratch_path(spark, prefix)
        self._numbers = itertools.count()

    def __enter__(self) -> Workspace:
        self._made = PublishedPath(self._folder.create())
        return self

    def __exit__(self, *error: object) -> None:
        self._made.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the result is only readable until the workspace exits."""
        return _stored(df, self._folder / str(next(self._numbers)))


def _stored(df: DataFrame, output_dir: Folder) -> DataFrame:
    df.write.parquet(output_dir.path)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir.path)
