"""Playback of recorded ticks through the custom streaming source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.folders import Folder
from thermolake.sinks.base import Sink
from thermolake.sinks.logs import AppendLog
from thermolake.sources import recording
from thermolake.sources.tables import TICKS, Table
from thermolake.streaming.job import MicroBatchJob
from thermolake.streaming.state import MicroBatch


@dataclass(kw_only=True)
class TickPlayback(MicroBatchJob):
    """Replay recorded ticks in fixed-size batches, tagging each tick with its batch number."""

    rows_per_batch: int = 100_000

    feed = TICKS
    needs_order = False

    def outputs(self, output_dir: Folder) -> dict[str, Sink]:
        return {
            "ticks": AppendLog(output_dir / "ticks", f"{TICKS.schema}, batch_no BIGINT")
        }

    def open(self, source: str, feed: Table) -> DataFrame:
        cursor_path = f"{self.progress}/cursor"
        return recording.stream_recording(
            self.spark, source, feed.schema, self.rows_per_batch, cursor_path
        )

    def process(self, ticks: DataFrame, batch: MicroBatch) -> None:
        batch.write(
            "ticks", ticks.withColumn("batch_no", F.lit(batch.number).cast("bigint"))
        )

    def play_one_batch(self) -> None:
        """Process the next batch and stop; the source exposes only one batch at a time."""
        self.start(availableNow=True).awaitTermination()

    def _drain(self, final: bool) -> None:
        query = self.start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
