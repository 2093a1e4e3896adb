"""Monitoring jobs that read the topic once and write to multiple sinks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.folders import Folder
from thermolake.operators.aggregates import get_latest_temperatures
from thermolake.operators.windows import window_extremes
from thermolake.sinks.base import Sink
from thermolake.sinks.keyed import KeyedTable
from thermolake.sinks.logs import AppendLog
from thermolake.sources.tables import READINGS, STORED_TEMPERATURES
from thermolake.streaming.alerts import JumpAlerts, RiseAlerts
from thermolake.streaming.rollups import create_extremes_table, merge_extremes
from thermolake.streaming.state import MicroBatch
from thermolake.streaming.steps import CLOCK_KEY, MIN_TIMESTAMP


class Monitor(JumpAlerts):
    """Archive readings, upsert each sensor's latest temperature and emit jump alerts.

    The three writes do not share a transaction, but each is idempotent. If a batch fails between
    writes, the retry completes the missing ones without creating duplicates.
    """

    def outputs(self, output_dir: Folder) -> dict[str, Sink]:
        self._archive = AppendLog(output_dir / "archive", READINGS.schema)
        return {
            "archive": self._archive,
            "temperatures": KeyedTable(
                output_dir / "temperatures", STORED_TEMPERATURES.schema
            ),
            **super().outputs(output_dir),
        }

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        readings = self._archived(df, batch)
        batch.write("temperatures", get_latest_temperatures(readings))
        self.alert(readings, batch)

    def _archived(self, df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Deduplicate and archive the readings, and return them cached for this batch.

        A retried batch reloads its archived readings to avoid parsing and shuffling the messages
        again. This does not apply to custom sinks, which may alter rows or not support reads.
        """
        batch_dir = self._archive.folder_of(batch.number)
        if self.sinks["archive"] is self._archive and batch_dir.exists():
            reader = df.sparkSession.read.schema(self._archive.schema)
            return self._unseen(reader.parquet(batch_dir.path), batch)
        readings = self.once(df, batch)
        batch.write("archive", readings)
        return readings


@dataclass(kw_only=True)
class WallClockMonitor(RiseAlerts):
    """Compute tumbling windows, sliding windows and rise alerts in processing time.

    Readings get their micro-batch's timestamp, which Spark checkpoints, so it is stable across
    retries. A heartbeat stream forces a batch on every trigger so that timers fire even when the
    topic is idle. Start the job with a ``processingTime`` trigger.
    """

    size_s: int = 15
    slide_s: int = 5
    offset_s: int = 3

    def outputs(self, output_dir: Folder) -> dict[str, Sink]:
        tables = {
            name: create_extremes_table(output_dir / name)
            for name in ("tumbling", "sliding")
        }
        return {**tables, **super().outputs(output_dir)}

    def transform(self, messages: DataFrame) -> DataFrame:
        rate_reader = self.spark.readStream.format("rate-micro-batch")
        heartbeat = rate_reader.load(rowsPerBatch=1, numPartitions=1).select(
            F.lit(None).alias("seq")
        )
        df = (
            super().transform(messages).unionByName(heartbeat, allowMissingColumns=True)
        )
        return df.withColumn("arrived_at", F.current_timestamp())

    def arrival_order(self) -> Column:
        return F.coalesce("seq", F.lit(MIN_TIMESTAMP))

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        now_us = F.unix_micros("arrived_at")
        batch.advance(CLOCK_KEY, df.limit(1).agg(F.max(now_us)).first()[0])
        readings = self.once(df.where(F.isnotnull("seq")), batch)
        for name, slide_s in (("tumbling", self.size_s), ("sliding", self.slide_s)):
            updates = window_extremes(
                readings, "arrived_at", self.size_s, slide_s, self.offset_s
            )
            merge_extremes(updates, name, batch)
        self.alert(readings.withColumn("clock_us", now_us), batch)
