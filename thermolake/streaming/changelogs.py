"""Streaming jobs that write a per-reading changelog of retractions and additions.

Their output matches running :mod:`thermolake.operators.changelog` on the entire input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.folders import Folder
from thermolake.operators import changelog
from thermolake.operators.timeline import in_arrival_order
from thermolake.sinks.base import Sink
from thermolake.sinks.logs import AppendLog
from thermolake.sources.records import parse_line_readings
from thermolake.sources.tables import LINES, READINGS, filter_valid_readings
from thermolake.streaming.job import MicroBatchJob
from thermolake.streaming.state import MicroBatch
from thermolake.streaming.steps import (
    is_in_current_batch,
    continue_running,
    load_sensor_state,
    union_with_previous_top_n,
)


class CountChangelog(MicroBatchJob):
    """Log each sensor's reading count: a reading retracts the old count and adds the new one."""

    feed = LINES

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = "seq BIGINT, is_add BOOLEAN, id STRING, cnt BIGINT"
        return {"changes": AppendLog(folder / "changes", schema)}

    def transform(self, lines: DataFrame) -> DataFrame:
        return parse_line_readings(lines).select("seq", "id")

    def process(self, readings: DataFrame, batch: MicroBatch) -> None:
        running_agg_fn = partial(continue_running, batch=batch)
        batch.write(
            "changes",
            changelog.build_count_changelog(batch.hold(readings), running_agg_fn),
        )


class AverageChangelog(MicroBatchJob):
    """Log each sensor's mean temperature: a reading retracts the old mean and adds the new one."""

    feed = READINGS

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = "seq BIGINT, is_add BOOLEAN, id STRING, temp_avg DOUBLE"
        return {"changes": AppendLog(folder / "changes", schema)}

    def transform(self, df: DataFrame) -> DataFrame:
        return filter_valid_readings(df).select("id", "seq", *changelog.mean_terms())

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        terms = batch.hold(df)
        is_new = is_in_current_batch(terms, batch)
        state = batch.state("totals", terms.schema.simpleString())
        combined = terms.unionByName(load_sensor_state(state, terms, batch))
        # Materialize the sums: a later batch must retract exactly the value this batch adds, and
        # floating-point sums can differ in the last bit when recomputed.
        sums = batch.freeze(
            "sums",
            changelog.with_running_sums(in_arrival_order(combined, batch.row_count)),
        )
        batch.write("changes", changelog.sums_to_average_changelog(sums).where(is_new))
        state.upsert(sums.where(F.isnull("next_seq")))


class TopTwoChangelog(MicroBatchJob):
    """Log each sensor's two highest temperatures, retracting and re-adding each changed rank."""

    feed = READINGS

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = (
            "seq BIGINT, temp_rank INT, is_add BOOLEAN, id STRING, temperature DOUBLE"
        )
        return {"changes": AppendLog(folder / "changes", schema)}

    def transform(self, df: DataFrame) -> DataFrame:
        return filter_valid_readings(df).select("id", "seq", "temperature")

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        readings = batch.hold(df)
        is_new = is_in_current_batch(readings, batch)
        combined = union_with_previous_top_n(
            readings, batch, order=["temperature"], count=2
        )
        changes = changelog.build_top_two_changelog(
            in_arrival_order(combined, batch.row_count)
        )
        batch.write("changes", changes.where(is_new))
