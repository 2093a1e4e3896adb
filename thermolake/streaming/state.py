"""State that a micro-batch job persists between batches.

Batch ``n`` reads only state written by earlier batches and stores its own results under ``n``.
When Spark retries a batch after a failure, it therefore recomputes the same rows, and writes
that already succeeded are skipped. All state is stored in the job's progress directory, so
executors hold nothing that cannot be recomputed.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.folders import Folder, PublishedPath
from thermolake.sinks.base import Sink
from thermolake.sinks.keyed import KeyedTable


@dataclass(frozen=True)
class StateTable:
    """A batch's view of a keyed table: reads the prior snapshot and writes once if ``needed``."""

    table: KeyedTable
    version: int
    needed: bool = True

    def is_new(self) -> bool:
        return self.table.is_new(before=self.version)

    def read(self) -> DataFrame:
        return self.table.read(before=self.version)

    def look_up(self, keys: DataFrame) -> DataFrame:
        return self.table.look_up(keys, before=self.version)

    def upsert(self, rows: DataFrame, delete: Column | bool = False) -> None:
        if self.needed:
            self.table.upsert(rows, self.version, delete)

    def replace(self, rows: DataFrame) -> None:
        if self.needed:
            self.table.replace(rows, self.version)


@dataclass(frozen=True)
class DeliveryLog:
    """Log of delivered ``seq`` values, with one directory per batch named after its range."""

    folder: Folder
    batch: int

    def add(self, messages: DataFrame, min_seq: int, max_seq: int) -> None:
        name = f"{self.batch}_{min_seq}_{max_seq}"
        if not (self.folder / name).exists():
            writer = messages.select("seq").write
            self.folder.publish(name, lambda staging: writer.parquet(staging.path))

    def unseen(self, messages: DataFrame, min_seq: int, max_seq: int) -> DataFrame:
        """Drop messages in the given ``seq`` range that were delivered in an earlier batch."""
        overlapping_paths = []
        for name in self.folder.names():
            batch_id, first_seq, last_seq = map(int, name.split("_"))
            if batch_id < self.batch and first_seq <= max_seq and min_seq <= last_seq:
                overlapping_paths.append((self.folder / name).path)
        if not overlapping_paths:
            return messages
        seen = messages.sparkSession.read.schema("seq BIGINT").parquet(
            *overlapping_paths
        )
        return messages.join(
            seen.where(F.col("seq").between(min_seq, max_seq)), "seq", "left_anti"
        )


class MicroBatch:
    """Per-batch context for accessing the job's outputs and state.

    ``marks`` are a few named integers, such as the maximum timestamp, checkpointed with the
    batch. ``is_last`` is true for the final batch of the input. ``row_count`` is set by steps
    that already count the batch, so that others can avoid an extra count.
    """

    def __init__(
        self, batch_id: int, marks: dict[str, int], state: JobState, cleanup: ExitStack
    ):
        self.number = batch_id
        self.deliveries = DeliveryLog(state.progress / "delivered", batch_id)
        self.marks = marks
        self.is_last = batch_id == state.last_batch()
        self.row_count: int | None = None
        self._state = state
        self._cleanup = cleanup

    def write(self, output: str, rows: DataFrame) -> None:
        """Select the columns declared for ``output`` from ``rows`` and write them to its sink."""
        projected = rows.select(*self._state.columns_of[output])
        self._state.sinks[output].write(projected, self.number)

    def set_aside(self, output: str, rows: DataFrame) -> None:
        """Like :meth:`write`, but rebalance a small subset of the batch to avoid small files."""
        self.write(
            output, rows.select(*self._state.columns_of[output]).hint("rebalance")
        )

    def hold(self, rows: DataFrame) -> DataFrame:
        """Persist ``rows`` until the batch ends."""
        self._cleanup.callback(rows.unpersist)
        return rows.persist()

    def hold_for_state(self, rows: DataFrame) -> DataFrame:
        """Persist ``rows`` used by both an output and the state, unless this is the last batch."""
        return rows if self.is_last else self.hold(rows)

    def freeze(self, name: str, rows: DataFrame) -> DataFrame:
        """Like :meth:`hold_for_state`, but write to storage so that a retry gets the same rows."""
        if self.is_last:
            return rows
        table = self._state.table(name, rows.schema.simpleString(), key=["seq"])
        table.replace(rows, self.number)
        return table.read()

    def state(self, name: str, schema: str, key: Sequence[str] = ("id",)) -> StateTable:
        """Return a state table whose writes are read only by later batches."""
        return StateTable(
            self._state.table(name, schema, key), self.number, not self.is_last
        )

    def published(self, output: str) -> StateTable:
        """Claim a keyed output and return it for use as job state."""
        sink = self._state.sinks[output]
        if not isinstance(sink, KeyedTable):
            raise TypeError(
                f"the job reads its output {output!r}, which must be a KeyedTable"
            )
        sink.claim(job_id(self._state.progress))
        return StateTable(sink, self.number)

    def advance(self, mark: str, value: int | None) -> None:
        """Advance a high-water mark to ``value`` if it exceeds the current value."""
        if value is not None:
            self.marks[mark] = max(value, self.marks.get(mark, value))


class JobState:
    """The checkpointed marks and state tables of one job."""

    def __init__(
        self,
        progress: Folder,
        sinks: Mapping[str, Sink],
        output_columns: Mapping[str, list[str]],
    ) -> None:
        self.sinks = sinks
        self.columns_of = output_columns
        self.progress = progress
        self._marks = progress / "marks"
        self._tables: dict[str, KeyedTable] = {}
        self._saved: deque[PublishedPath] = deque()

    def table(self, name: str, schema: str, key: Sequence[str]) -> KeyedTable:
        if name not in self._tables:
            self._tables[name] = KeyedTable(self.progress / "state" / name, schema, key)
        return self._tables[name]

    @contextmanager
    def batch(self, batch_id: int) -> Iterator[MicroBatch]:
        with ExitStack() as cleanup:
            batch = MicroBatch(batch_id, self._load_marks(batch_id - 1), self, cleanup)
            yield batch
            self._save_marks(batch_id, batch.marks)

    def completed_batch(self) -> int:
        return max(map(int, self._marks.names()), default=-1)

    def last_batch(self) -> int | None:
        """Return the ID of the final batch, or ``None`` if it has not been declared yet."""
        marker_file = self.progress / "last-batch"
        return int(marker_file.read_text()) if marker_file.exists() else None

    def declare_last_batch(self, batch_id: int) -> None:
        self.progress.settle("last-batch", str(batch_id))

    def has_ended(self) -> bool:
        return self.last_batch() == self.completed_batch()

    def completed_marks(self) -> dict[str, int]:
        return self._load_marks(self.completed_batch())

    def _load_marks(self, batch_id: int) -> dict[str, int]:
        return (
            json.loads((self._marks / str(batch_id)).read_text())
            if batch_id >= 0
            else {}
        )

    def _save_marks(self, batch_id: int, marks: dict[str, int]) -> None:
        if (self._marks / str(batch_id)).exists():
            return
        text = json.dumps(marks)
        self._saved.append(
            self._marks.publish(str(batch_id), lambda staging: staging.write_text(text))
        )
        if len(self._saved) > 2:
            self._saved.popleft().remove()


def job_id(progress: Folder) -> str:
    """Return the ID a job claims its outputs with. It moves with the progress directory."""
    return progress.settle("job-id", uuid.uuid4().hex)
