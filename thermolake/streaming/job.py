"""Base classes for the two types of streaming job.

A :class:`QueryJob` writes one streaming DataFrame to one sink, with state managed by Spark. It
suits row-wise transformations and aggregations, which Spark partially aggregates before they
reach the state store.

A :class:`MicroBatchJob` runs batch operators on each micro-batch and persists state between
batches in small tables. It suits order-dependent processing: Spark's arbitrary stateful operators
would send a hot sensor's entire batch to a single Python task, and do not support a watermark
that advances with every row.
"""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import KW_ONLY, dataclass, field
from typing import Any, ClassVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from thermolake import settings
from thermolake.folders import Folder, create_empty_df
from thermolake.sinks.base import Sink
from thermolake.sources.files import stream_unnumbered_lines
from thermolake.sources.tables import LINES, TEXT_LINES, Table
from thermolake.streaming.backlog import in_bounded_parts
from thermolake.streaming.state import JobState, MicroBatch, job_id

log = logging.getLogger(__name__)

# Rows are cached for a single batch, too briefly to benefit from compression. Let AQE coalesce
# small cached partitions as it does for any other shuffle, to avoid writing many small files.
_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@dataclass
class StreamJob(ABC):
    """A streaming job that can be stopped at any time and resumed from its ``progress`` checkpoint.

    ``source`` is either a streaming DataFrame or a directory of incoming Parquet files, with the
    schema of ``feed``. Each output is written to a subdirectory of ``output`` unless ``sinks``
    overrides its destination.

    A backlog is processed in batches of bounded size. A job with ``needs_order`` must first stage
    the backlog in ``seq`` ranges, unless ``ordered_files`` indicates that the files were written
    in ``seq`` order.

    With ``plain_text``, the source is a directory of text files. These have no ``seq`` column, so
    the option is only supported by line-based jobs whose results do not depend on ``seq``.

    During :meth:`run` and :meth:`serve`, :func:`settings.get_file_scan_settings` supplies defaults
    for options that are not already set on the session.
    """

    spark: SparkSession
    source: str | DataFrame
    output: str
    progress: str
    _: KW_ONLY
    sinks: Mapping[str, Sink] = field(default_factory=dict)
    ordered_files: bool = False
    plain_text: bool = False

    feed: ClassVar[Table]
    output_mode: ClassVar[str] = "append"
    # Whether each batch's seq values must be greater than those of all previous batches.
    needs_order: ClassVar[bool] = False
    # Whether results depend on seq, even if batches may arrive in any order.
    needs_seq: ClassVar[bool] = False
    # Whether the source is a directory of text files regardless of ``plain_text``.
    reads_text: ClassVar[bool] = False

    def __post_init__(self) -> None:
        supports_text = self.feed in (LINES, TEXT_LINES) and not (
            self.needs_order or self.needs_seq
        )
        if self.plain_text and not supports_text:
            raise ValueError(f"{type(self).__name__} cannot read plain text files")
        output_dir = Folder(self.spark, self.output)
        default_sinks = {**self.outputs(output_dir), **self.side_outputs(output_dir)}
        for name, sink in self.sinks.items():
            if name not in default_sinks:
                raise ValueError(
                    f"no output {name!r}; there are {sorted(default_sinks)}"
                )
            if default_sinks[name].accepts_updates and not sink.accepts_updates:
                raise ValueError(
                    f"{name!r} is an updating result, but its sink can only append"
                )
        self.sinks = {**default_sinks, **self.sinks}
        self.columns_of = {
            name: sink.schema.names for name, sink in default_sinks.items()
        }

    @abstractmethod
    def outputs(self, output_dir: Folder) -> dict[str, Sink]:
        """Return the job's default sinks under ``output_dir``, keyed by output name."""

    def side_outputs(self, output_dir: Folder) -> dict[str, Sink]:
        """Return additional sinks common to a family of jobs."""
        return {}

    def declare_tables(self) -> None:
        """Register or refresh the tables that expose the job's stored data to SQL."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the transformations that run as part of the streaming query."""
        return df

    @abstractmethod
    def _connect(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that sends the transformed stream to the sinks."""

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume in the background, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        owner_id = job_id(Folder(self.spark, self.progress))
        for sink in self.sinks.values():
            if sink.remembers_batches:
                sink.claim(owner_id)
        writer = self._connect(self.transform(self.open(self.source, self.feed)))
        writer = writer.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", f"{self.progress}/stream")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def run(self, final: bool = False, restarts: int = 0, pause_s: float = 5.0) -> None:
        """Process all available input and stop, retrying up to ``restarts`` times on failure.

        ``final`` marks the end of the input, which flushes any pending results.
        """
        self._resuming(lambda: self._drain(final), restarts, pause_s)

    def serve(self, interval: str, restarts: int = 0, pause_s: float = 5.0) -> None:
        """Trigger a batch every ``interval`` (e.g. ``"1 minute"``) until the query is stopped."""
        self._resuming(
            lambda: self.start(processingTime=interval).awaitTermination(),
            restarts,
            pause_s,
        )

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a file-based output."""
        return self.sinks[name].read()

    def open(self, source: str | DataFrame, feed: Table) -> DataFrame:
        if isinstance(source, DataFrame):
            return source
        max_bytes = (
            None if self._takes_all_files else settings.get_bytes_per_batch(self.spark)
        )
        if self.plain_text:
            return stream_unnumbered_lines(self.spark, source, max_bytes)
        return feed.stream(self.spark, source, max_bytes)

    @property
    def _takes_all_files(self) -> bool:
        """Whether all available files must be read together to cover a complete ``seq`` range."""
        return (
            self.needs_order and not self.ordered_files and isinstance(self.source, str)
        )

    def _drain(self, final: bool) -> None:
        self.start(availableNow=True).awaitTermination()

    def _resuming(
        self, run_query: Callable[[], None], restarts: int, pause_s: float
    ) -> None:
        # File listing and splitting use the caller's session config, not the query's cloned session.
        scan_conf = settings.get_file_scan_settings(
            self.spark, self.plain_text or self.reads_text
        )
        with settings.defaults(self.spark, scan_conf):
            for _ in range(restarts):
                try:
                    return run_query()
                except Exception as exc:
                    job_name, reason = type(self).__name__, str(exc).partition("\n")[0]
                    log.warning(
                        "%s resumes in %s s after: %s", job_name, pause_s, reason
                    )
                    time.sleep(pause_s)
            return run_query()


class QueryJob(StreamJob):
    """A job that writes the result of ``transform`` to a single sink."""

    def _connect(self, stream_df: DataFrame) -> DataStreamWriter:
        (sink,) = self.sinks.values()
        return sink.attach(stream_df)


class MicroBatchJob(StreamJob):
    """A job that processes each micro-batch as a static DataFrame using ``foreachBatch``."""

    needs_order = True

    def __post_init__(self) -> None:
        super().__post_init__()
        self._state = JobState(
            Folder(self.spark, self.progress), self.sinks, self.columns_of
        )
        self._may_repeat_a_batch = self._state.progress.exists()
        self._ends_with_next_delivery = False

    @abstractmethod
    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        """Process one micro-batch, writing its outputs and updating state."""

    def arrival_order(self) -> Column:
        """Return the integer column used to range-partition a transformed backlog into batches."""
        return F.col("seq")

    def start(self, **trigger: Any) -> StreamingQuery:
        if self._state.last_batch() is not None:
            raise self._ended_error()
        self._may_repeat_a_batch = True
        return super().start(**trigger)

    def _connect(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query runs in a cloned session, so this does not affect the caller's config.
            for key, value in _CACHE_SETTINGS.items():
                batch_df.sparkSession.conf.set(key, value)
            if self.needs_order:
                self._process_in_parts(batch_df, batch_id)
            else:
                self._process_numbered(batch_df, batch_id)

        self.declare_tables()
        return stream_df.writeStream.foreachBatch(process_batch)

    def _drain(self, final: bool) -> None:
        # Order-independent jobs buffer no results, so there is nothing to flush at end of input.
        if not (final and self.needs_order):
            super()._drain(final)
        elif not self._state.has_ended():
            self._end_input()
        self._may_repeat_a_batch = False

    def _end_input(self) -> None:
        """End on the next Spark batch if it must contain all remaining input, else an empty one."""
        self._ends_with_next_delivery = (
            self._takes_all_files and not self._may_repeat_a_batch
        )
        self._may_repeat_a_batch = True
        try:
            super().start(availableNow=True).awaitTermination()
        finally:
            self._ends_with_next_delivery = False
        if not self._state.has_ended():
            batch_id = self._state.completed_batch() + 1
            self._state.declare_last_batch(batch_id)
            schema = self.transform(self.open(self.source, self.feed)).schema
            self._process_numbered(create_empty_df(self.spark, schema), batch_id)

    def _process_in_parts(self, df: DataFrame, spark_batch_id: int) -> None:
        """Split a Spark micro-batch into job batches of bounded size and process them in order."""
        marks = self._state.completed_marks()
        parts_left = (
            marks["parts_left"] if marks.get("delivery") == spark_batch_id else None
        )
        if parts_left == 0:
            return
        if self._state.has_ended():
            raise self._ended_error()
        backlog_dir = self._state.progress / "backlog"
        with in_bounded_parts(
            df, self.arrival_order(), backlog_dir, str(spark_batch_id)
        ) as parts:
            for remaining in reversed(range(parts_left or len(parts))):
                batch_id = self._state.completed_batch() + 1
                if self._ends_with_next_delivery and not remaining:
                    self._state.declare_last_batch(batch_id)
                self._process_numbered(
                    parts[-1 - remaining],
                    batch_id,
                    delivery=spark_batch_id,
                    parts_left=remaining,
                )

    def _process_numbered(self, df: DataFrame, batch_id: int, **marks: int) -> None:
        with self._state.batch(batch_id) as batch:
            batch.marks.update(marks)
            self.process(df, batch)
        self.declare_tables()
        log.info(
            "%s has completed batch %d at %s",
            type(self).__name__,
            batch_id,
            batch.marks,
        )

    def _ended_error(self) -> RuntimeError:
        return RuntimeError(
            f"the input of the job at {self.progress} has been declared ended"
        )


def run_concurrently(
    spark: SparkSession, func: Callable[[Any], Any], items: Collection
) -> list:
    """Apply ``func`` to each item in a separate thread and return the results in input order."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [pool.submit(make_inheritable(func), item) for item in items]
    return [future.result() for future in futures]
