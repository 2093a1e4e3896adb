"""Streaming aggregation jobs that maintain a result per key and emit only the updated keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.folders import Folder
from thermolake.functions.text import format_decimal
from thermolake.operators import profiles
from thermolake.operators.aggregates import get_latest_temperatures, count_readings
from thermolake.operators.changelog import compute_net_changes, to_changelog_rows
from thermolake.operators.grouping import fold
from thermolake.operators.tokens import count_characters
from thermolake.sinks.base import Sink, satisfies_constraints
from thermolake.sinks.keyed import DocumentTable, KeyedTable
from thermolake.sources.records import parse_line_readings
from thermolake.sources.tables import (
    LINES,
    READINGS,
    STORED_COUNTS,
    STORED_TEMPERATURES,
    TEXT_LINES,
    TICKS,
    filter_valid_readings,
)
from thermolake.streaming.files import READINGS_VIEW, register_readings
from thermolake.streaming.job import MicroBatchJob, QueryJob
from thermolake.streaming.state import MicroBatch
from thermolake.streaming.steps import update_top_two

AVERAGES_VIEW = "sensor_averages"


class CountCharacters(QueryJob):
    """Count the characters in any stream with a ``line`` column, such as files or a socket."""

    feed = TEXT_LINES
    output_mode = "update"

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        return {
            "counts": KeyedTable(
                folder / "counts", "token STRING, cnt BIGINT", ["token"]
            )
        }

    def transform(self, lines: DataFrame) -> DataFrame:
        return count_characters(lines.where("line <> ''"))


@dataclass(kw_only=True)
class CountIntoDocuments(QueryJob):
    """Maintain one JSON document per sensor with its reading count."""

    collection: str = "sensor_table"

    feed = LINES
    output_mode = "update"

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        return {"counts": DocumentTable(folder / self.collection, STORED_COUNTS.schema)}

    def transform(self, lines: DataFrame) -> DataFrame:
        return count_readings(parse_line_readings(lines))


@dataclass(kw_only=True)
class CountIntoTable(MicroBatchJob):
    """Upsert each sensor's reading count into a table with column constraints.

    IDs that violate the constraints go to ``rejected`` with their counts and are not truncated.
    """

    columns: str = "id VARCHAR(32) NOT NULL, cnt BIGINT NOT NULL"

    feed = LINES
    output_mode = "update"
    needs_order = False

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        names = ("counts", "rejected")
        return {name: KeyedTable(folder / name, STORED_COUNTS.schema) for name in names}

    def transform(self, lines: DataFrame) -> DataFrame:
        return count_readings(parse_line_readings(lines)).withColumn(
            "fits", satisfies_constraints(self.columns)
        )

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        counts = batch.hold(df)
        batch.write("counts", counts.where("fits"))
        batch.set_aside("rejected", counts.where(~F.col("fits")))


class AverageTemperatures(QueryJob):
    """Maintain each sensor's mean temperature, also exposed as the ``sensor_averages`` view."""

    feed = LINES
    output_mode = "update"

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        return {
            "averages": KeyedTable(folder / "averages", "id STRING, temp_avg DOUBLE")
        }

    def transform(self, lines: DataFrame) -> DataFrame:
        register_readings(lines)
        query = (
            f"SELECT id, avg(temperature) AS temp_avg FROM {READINGS_VIEW} GROUP BY id"
        )
        self.spark.sql(query).createOrReplaceTempView(AVERAGES_VIEW)
        return self.spark.table(AVERAGES_VIEW)


@dataclass(kw_only=True)
class LatestIntoHash(QueryJob):
    """Store each sensor's most recently sent temperature as a string in a key-value hash."""

    hash_name: str = "sensor_temp"

    feed = LINES
    needs_seq = True
    output_mode = "update"

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = "hash_name STRING, id STRING, temperature_text STRING"
        return {"hash": KeyedTable(folder / "hash", schema, ["hash_name", "id"])}

    def transform(self, lines: DataFrame) -> DataFrame:
        return get_latest_temperatures(parse_line_readings(lines)).select(
            F.lit(self.hash_name).alias("hash_name"),
            "id",
            format_decimal("temperature").alias("temperature_text"),
        )


class UpsertTicks(QueryJob):
    """Upsert each sensor's most recently polled temperature into a keyed table."""

    feed = TICKS
    output_mode = "update"

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        return {
            "temperatures": KeyedTable(
                folder / "temperatures", STORED_TEMPERATURES.schema
            )
        }

    def transform(self, ticks: DataFrame) -> DataFrame:
        return get_latest_temperatures(ticks).drop("seq")


class TopTwoTemperatures(MicroBatchJob):
    """Maintain each sensor's two highest temperatures as two ranked rows."""

    feed = LINES
    needs_order = False

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = "id STRING, temp_rank INT, temperature DOUBLE"
        return {"ranks": KeyedTable(folder / "ranks", schema, ["id", "temp_rank"])}

    def transform(self, lines: DataFrame) -> DataFrame:
        return parse_line_readings(lines).select("id", "temperature")

    def process(self, readings: DataFrame, batch: MicroBatch) -> None:
        batch.write("ranks", update_top_two(readings, batch))


@dataclass(kw_only=True)
class SensorProfiles(MicroBatchJob):
    """Maintain a profile per sensor: last temperature, recent timestamps and all-time extremes."""

    recent_count: int = 3

    feed = READINGS
    needs_order = False

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = """id STRING, last_temperature DOUBLE, recent_epochs STRING, max_epoch_s BIGINT,
                     min_temperature DOUBLE"""
        return {"profiles": KeyedTable(folder / "profiles", schema)}

    def transform(self, df: DataFrame) -> DataFrame:
        return filter_valid_readings(df).drop("arrived_at")

    def process(self, readings: DataFrame, batch: MicroBatch) -> None:
        updated = batch.hold(profiles.build_profiles(readings, self.recent_count))
        state = batch.state("profiles", profiles.PROFILE_SCHEMA)
        if not state.is_new():
            combined = updated.unionByName(state.look_up(updated.select("id")))
            updated = batch.hold_for_state(
                profiles.merge_profiles(combined, self.recent_count)
            )
        state.upsert(updated)
        batch.write("profiles", profiles.format_profiles(updated))


class CountHistogram(MicroBatchJob):
    """Maintain the number of sensors per reading count, using the changelog of their counts."""

    feed = READINGS
    needs_order = False

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = "cnt BIGINT, sensor_count BIGINT"
        return {"histogram": KeyedTable(folder / "histogram", schema, ["cnt"])}

    def transform(self, df: DataFrame) -> DataFrame:
        return filter_valid_readings(df).select("id")

    def process(self, readings: DataFrame, batch: MicroBatch) -> None:
        deltas = compute_net_changes(self._count_changes(readings, batch), "cnt").toDF(
            "cnt", "sensor_count"
        )
        histogram = batch.published("histogram")
        combined = deltas.unionByName(histogram.look_up(deltas.select("cnt")))
        updated = fold(combined, ["cnt"], {"sensor_count": F.sum})
        histogram.upsert(updated, delete=F.col("sensor_count") == 0)

    def _count_changes(self, readings: DataFrame, batch: MicroBatch) -> DataFrame:
        """Update the counts of the batch's sensors and return the retractions and additions."""
        state = batch.state("counts", STORED_COUNTS.schema)
        previous_counts = state.read().withColumnRenamed("cnt", "old_cnt")
        total = F.coalesce("old_cnt", F.lit(0)) + F.col("cnt")
        batch_counts = count_readings(readings)
        counts = batch.hold(
            batch_counts.join(previous_counts, "id", "left").withColumn("cnt", total)
        )
        state.upsert(counts)
        return to_changelog_rows(counts, "cnt", old=F.col("old_cnt"), new=F.col("cnt"))
