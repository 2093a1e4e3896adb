"""Append-only sinks. Readers never see partial or duplicate batches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from thermolake.folders import Folder
from thermolake.functions.text import BYTE_ORDER_MARK
from thermolake.sinks.base import FolderSink

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


class AppendLog(FolderSink):
    """An append-only Parquet table.

    Uses Spark's built-in file sink when it is a streaming query's only sink. Jobs with multiple
    sinks or custom steps cannot use that, and write one ``batch=<id>`` directory per batch.
    In both cases the table tracks batch IDs, so it is tied to a single checkpoint location.
    """

    remembers_batches = True

    def write(self, df: DataFrame, batch: int) -> None:
        dir_name = f"batch={batch}"
        if not (self.folder / dir_name).exists():
            output_df = df.select(*self.schema.names)
            self.folder.publish(
                dir_name, lambda staging_dir: self._save(output_df, staging_dir)
            )

    def attach(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.format(self.file_format)
        return writer.options(path=self.folder.path, **self.options)

    def read(self) -> DataFrame:
        paths = [self.folder.path] if self.folder.exists() else []
        return self._load(paths, self.schema).select(*self.schema.names)

    def batches(self) -> list[int]:
        """Return the IDs of the batches committed by :meth:`write`."""
        return _list_folder_numbers(self.folder, "batch=")

    def folder_of(self, batch: int) -> Folder:
        """Return the batch's directory, which exists once :meth:`write` has committed it."""
        return self.folder / f"batch={batch}"

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the rows that :meth:`write` committed for the given batch IDs."""
        return self._load(
            [(self.folder / f"batch={batch}").path for batch in batch_ids], self.schema
        )


class TextLog(AppendLog):
    """Append-only text files with one ``line`` per row.

    Readers strip a file's leading BOM (U+FEFF), so it is doubled if the first line starts with one.
    """

    file_format = "text"

    def __init__(self, folder: Folder, schema: str = "line STRING") -> None:
        super().__init__(folder, schema)

    def attach(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.write)

    def _line(self) -> Column:
        is_first_line = F.monotonically_increasing_id() % 2**_ROW_BITS == 0
        needs_bom = is_first_line & F.col("line").startswith(BYTE_ORDER_MARK)
        return F.when(needs_bom, F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(
            F.col("line")
        )

    def _save(self, df: DataFrame, target: Folder) -> None:
        df.select(self._line()).write.option("maxRecordsPerFile", 0).text(target.path)


class JsonLog(AppendLog):
    """An append-only collection of JSON documents, one per line."""

    file_format = "json"


class CsvLog(TextLog):
    """Append-only, headerless delimited files in which strings round-trip unchanged.

    A field is quoted if it contains the delimiter or a quote, or starts with U+FEFF. Embedded
    quotes are doubled. Null strings cannot be represented: an empty field is an empty string.
    """

    file_format = "csv"

    def __init__(self, folder: Folder, schema: str, delimiter: str = ",") -> None:
        super().__init__(folder, schema)
        self.delimiter = delimiter
        self.options = {"sep": delimiter, "escape": '"'}

    def read(self) -> DataFrame:
        return super().read().fillna("")

    def _line(self) -> Column:
        return F.concat_ws(self.delimiter, *map(self._field, self.schema.names))

    def _field(self, name: str) -> Column:
        text = F.coalesce(F.col(name).cast("string"), F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        needs_quoting = text.contains(self.delimiter) | text.contains('"')
        return F.when(
            needs_quoting | text.startswith(BYTE_ORDER_MARK), quoted
        ).otherwise(text)


class PartitionedTable(FolderSink):
    """A table with dynamic partition overwrite: a write replaces only the partitions in its input.

    Each write atomically commits a new version of those partitions, and readers use the latest
    version of each. A failed rerun therefore leaves the previous results intact.
    """

    def __init__(self, folder: Folder, schema: str, column: str) -> None:
        super().__init__(folder, schema)
        self.column = column

    def write(self, df: DataFrame, batch: int | None = None) -> None:
        # Rebalancing colocates each partition's rows and splits skewed partitions.
        rebalanced_df = df.select(*self.schema.names).hint("rebalance", self.column)
        dir_name = f"edition={max(self._editions(), default=0) + 1}"
        self.folder.publish(
            dir_name,
            lambda staging_dir: self._save(rebalanced_df, staging_dir, self.column),
        )

    def read(self) -> DataFrame:
        latest_paths = {}
        for version in self._editions():
            version_dir = self.folder / f"edition={version}"
            latest_paths.update(
                {name: (version_dir / name).path for name in version_dir.names()}
            )
        df = self._load(
            list(latest_paths.values()), self.schema, basePath=self.folder.create().path
        )
        return df.select(*self.schema.names)

    def _editions(self) -> list[int]:
        return _list_folder_numbers(self.folder, "edition=")


def _list_folder_numbers(folder: Folder, prefix: str) -> list[int]:
    return sorted(int(name.removeprefix(prefix)) for name in folder.names())
