"""A streaming source that replays a recorded table with a configurable micro-batch size::

    record(ticks_df, path)
    df = stream_recording(spark, path, schema, rows_per_batch=10_000, cursor=f"{checkpoint}/cursor")

Batches are planned from a row group index. Executors read the data, one task per row group.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermolake.folders import Folder, resolve_file_system
from thermolake.sources.tables import TICKS

_INITIAL_OFFSET = {"file": 0, "row": 0}
_INDEX_FILE_NAME = "_row-groups.json"


def record(df: DataFrame, path: str) -> None:
    """Write ``df`` for replay, sorted by ``seq`` within and across files, plus a row group index."""
    spark = df.sparkSession
    directory = Folder(df.sparkSession, path)
    df.orderBy("seq").write.parquet(path)
    files_df = spark.createDataFrame(
        pa.table({"name": pa.array(directory.names(), pa.string())})
    )
    read_sizes = partial(_read_row_group_sizes, directory.uri())
    index_entries = files_df.mapInArrow(
        read_sizes, "name STRING, sizes ARRAY<BIGINT>"
    ).collect()
    sorted_entries = sorted(
        index_entries, key=lambda entry: (len(entry.name), entry.name)
    )
    (directory / _INDEX_FILE_NAME).write_text(json.dumps(sorted_entries))


def stream_recording(
    spark: SparkSession, path: str, schema: str, rows_per_batch: int, cursor: str
) -> DataFrame:
    """Stream a recording. ``cursor`` is an offset file to keep with the query's checkpoint."""
    if rows_per_batch < 1:
        raise ValueError("a batch must hold at least one row")
    spark.dataSource.register(RecordingSource)
    reader = spark.readStream.format(RecordingSource.name()).schema(schema)
    return reader.load(
        Folder(spark, path).uri(),
        rowsPerBatch=rows_per_batch,
        cursor=Folder(spark, cursor).uri(),
    )


class RecordingSource(DataSource):
    """The ``recording`` data source, with the options ``path``, ``rowsPerBatch`` and ``cursor``."""

    @classmethod
    def name(cls) -> str:
        return "recording"

    def schema(self) -> str:
        """Return the ticks schema, used when the reader does not specify one."""
        return TICKS.schema

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        options = self.options
        return _RecordingStreamReader(
            options["path"], options["cursor"], int(options["rowsPerBatch"]), schema
        )


@dataclass
class _RowGroupPartition(InputPartition):
    """An input partition covering rows ``[start, stop)`` of one row group."""

    file: str
    row_group: int
    start: int
    stop: int


@dataclass
class _RecordingStreamReader(DataSourceStreamReader):
    """A stream reader whose offsets identify the next row by file index and row index in that file.

    Spark requests the latest offset without passing a restarted query's position, so the end offset
    of the last planned batch is persisted in the cursor file. Only Spark's offset log determines
    which rows a batch contains, so a retried batch reads the same rows.
    """

    path: str
    cursor: str
    rows_per_batch: int
    schema: StructType

    def initialOffset(self) -> dict:
        return _INITIAL_OFFSET

    def latestOffset(self) -> dict:
        offset = self._read_cursor()
        file_index = offset["file"]
        row_index = offset["row"] + self.rows_per_batch
        while file_index < len(self._files):
            row_count = sum(self._files[file_index][1])
            if row_index < row_count:
                return {"file": file_index, "row": row_index}
            file_index = file_index + 1
            row_index = row_index - row_count
        return {"file": file_index, "row": 0}

    def partitions(self, start: dict, end: dict) -> list[_RowGroupPartition]:
        self._write_cursor(end)
        partitions = []
        for file_index in range(start["file"], min(end["file"] + 1, len(self._files))):
            path, sizes = self._files[file_index]
            start_row = start["row"] if file_index == start["file"] else 0
            end_row = end["row"] if file_index == end["file"] else sum(sizes)
            for row_group, size in enumerate(sizes):
                if start_row < size and end_row > 0:
                    partitions.append(
                        _RowGroupPartition(
                            path, row_group, max(start_row, 0), min(end_row, size)
                        )
                    )
                start_row = start_row - size
                end_row = end_row - size
        return partitions

    def read(self, partition: _RowGroupPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        filesystem, _ = resolve_file_system(self.path)
        schema = to_arrow_schema(self.schema)
        start_row = partition.start
        end_row = partition.stop
        with pq.ParquetFile(partition.file, filesystem=filesystem) as parquet:
            batches = parquet.iter_batches(
                row_groups=[partition.row_group], columns=schema.names
            )
            for batch in batches:
                if end_row <= 0:
                    return
                if start_row < batch.num_rows:
                    yield batch[max(start_row, 0) : end_row].cast(schema)
                start_row, end_row = (
                    start_row - batch.num_rows,
                    end_row - batch.num_rows,
                )

    @cached_property
    def _files(self) -> list[tuple[str, list[int]]]:
        """Each file's path and row count per row group, loaded from the index."""
        filesystem, directory = resolve_file_system(self.path)
        with filesystem.open_input_stream(f"{directory}/{_INDEX_FILE_NAME}") as stream:
            return [
                (f"{directory}/{name}", sizes)
                for name, sizes in json.loads(stream.read())
            ]

    def _read_cursor(self) -> dict:
        filesystem, path = resolve_file_system(self.cursor)
        if filesystem.get_file_info(path).type == fs.FileType.NotFound:
            return _INITIAL_OFFSET
        with filesystem.open_input_stream(path) as stream:
            return json.loads(stream.read())

    def _write_cursor(self, offset: dict) -> None:
        filesystem, path = resolve_file_system(self.cursor)
        filesystem.create_dir(posixpath.dirname(path))
        with filesystem.open_output_stream(f"{path}.draft") as stream:
            stream.write(json.dumps(offset).encode())
        filesystem.move(f"{path}.draft", path)


def _read_row_group_sizes(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, directory = resolve_file_system(location)
    for batch in batches:
        for name in batch["name"].to_pylist():
            footer = pq.read_metadata(f"{directory}/{name}", filesystem=filesystem)
            sizes = [footer.row_group(i).num_rows for i in range(footer.num_row_groups)]
            sizes_array = pa.array([sizes], pa.list_(pa.int64()))
            yield pa.record_batch({"name": [name], "sizes": sizes_array})
