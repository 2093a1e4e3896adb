"""A versioned history of measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame

from thermolake.folders import Folder
from thermolake.operators.versions import (
    MEASUREMENT_KEY,
    VERSION_SCHEMA,
    build_version_history,
)
from thermolake.sinks.base import Sink
from thermolake.sinks.keyed import HistoryTable
from thermolake.sources.tables import READINGS, filter_valid_readings
from thermolake.streaming.job import MicroBatchJob
from thermolake.streaming.state import MicroBatch

CURRENT_TABLE = "current_measurements"

_IS_CURRENT = "replaced_by_seq IS NULL"


class CorrectedHistory(MicroBatchJob):
    """Store all measurement versions: resends are deduplicated and corrections add a new version.

    The stored history is the job's state, so corrections are applied however late they arrive.
    The ``current_measurements`` view exposes the versions that have not been superseded.
    """

    feed = READINGS

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        key = (*MEASUREMENT_KEY, "version_no")
        return {
            "history": HistoryTable(folder / "history", VERSION_SCHEMA, key, "epoch_s")
        }

    def declare_tables(self) -> None:
        current_versions = (
            self.read("history").where(_IS_CURRENT).drop("replaced_by_seq")
        )
        current_versions.createOrReplaceTempView(CURRENT_TABLE)

    def transform(self, df: DataFrame) -> DataFrame:
        return filter_valid_readings(df).drop("arrived_at")

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        readings = batch.hold(df)
        history = batch.published("history")
        current_versions = history.look_up(readings.select(*MEASUREMENT_KEY)).where(
            _IS_CURRENT
        )
        if not history.is_new():
            current_versions = batch.hold(current_versions)
        history.upsert(build_version_history(readings, current_versions, batch.hold))
