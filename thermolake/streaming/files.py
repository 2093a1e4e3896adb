"""Streaming jobs that ingest gateway files and write their readings downstream, row by row."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake import settings
from thermolake.folders import Folder
from thermolake.functions.columns import quote_sql_string
from thermolake.functions.ids import HASH_FACTOR, register_id_functions
from thermolake.functions.text import (
    format_decimal,
    format_reading_line,
    format_record_string,
)
from thermolake.operators.grouping import fold
from thermolake.sinks.base import Sink
from thermolake.sinks.keyed import KeyedTable
from thermolake.sinks.logs import AppendLog, CsvLog, JsonLog, TextLog
from thermolake.sources.files import (
    count_lines_per_split,
    number_lines,
    stream_lines,
    restore_byte_order_marks,
)
from thermolake.sources.records import (
    OK,
    TAB,
    validate_records,
    is_valid_record,
    parse_line_readings,
)
from thermolake.sources.tables import LINES, READING_SCHEMA, Table
from thermolake.streaming.job import MicroBatchJob, QueryJob, StreamJob
from thermolake.streaming.state import MicroBatch

READINGS_VIEW = "file_readings"

_SUMMARY_AGGS = {
    "reading_count": F.sum,
    "file_count": F.sum,
    "temp_sum": F.sum,
    "max_epoch_s": F.max,
}


def register_readings(lines: DataFrame) -> DataFrame:
    """Register parsed readings as a temp view with event time ``ts`` and processing time ``pt``."""
    time_columns = {"ts": F.timestamp_seconds("epoch_s"), "pt": F.current_timestamp()}
    readings = parse_line_readings(lines).withColumns(time_columns)
    readings.createOrReplaceTempView(READINGS_VIEW)
    return readings


def read_validated_records(ingest_job: StreamJob) -> DataFrame:
    """Return an ingest job's valid and quarantined records, each with its ``status``."""
    readings = ingest_job.read("readings").withColumn("status", F.lit(OK))
    return readings.unionByName(ingest_job.read("quarantine"), allowMissingColumns=True)


class NumberLines(MicroBatchJob):
    """Convert plain text files into the numbered lines that the other file jobs take as input."""

    feed = LINES
    needs_order = False
    reads_text = True

    @property
    def numbered_lines(self) -> str:
        """The path glob to use as the ``source`` of a downstream job."""
        return f"{self.output}/lines/batch=*"

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        return {"lines": AppendLog(folder / "lines", LINES.schema)}

    def open(self, source: str, feed: Table) -> DataFrame:
        return stream_lines(
            self.spark, source, settings.get_bytes_per_batch(self.spark)
        )

    def process(self, lines: DataFrame, batch: MicroBatch) -> None:
        splits = batch.hold(count_lines_per_split(lines))
        line_offset = batch.marks.get("lines", 0)
        batch.write("lines", number_lines(lines, splits, after_seq=line_offset))
        batch.marks["lines"] = line_offset + (splits.agg(F.sum("size")).first()[0] or 0)


class IngestLines(MicroBatchJob):
    """Store each line once: as a typed reading, or quarantined with its location and error."""

    feed = LINES
    needs_order = False

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        return {
            "readings": AppendLog(folder / "readings", READING_SCHEMA),
            "quarantine": AppendLog(
                folder / "quarantine", f"{LINES.schema}, status STRING"
            ),
        }

    def transform(self, lines: DataFrame) -> DataFrame:
        # Only invalid lines need their raw text later; null the rest to keep the cache small.
        quarantine_columns = {
            name: F.when(~is_valid_record(), F.col(name))
            for name in ("file_name", "line")
        }
        return validate_records(lines, "line", TAB).withColumns(quarantine_columns)

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        validated = batch.hold(df)
        batch.write("readings", validated.where(is_valid_record()))
        batch.set_aside("quarantine", validated.where(~is_valid_record()))


class WatchTextFolder(MicroBatchJob):
    """Archive the readings from new text files in a folder and summarize them per sensor.

    A file must be complete when it appears. It is read once and within one batch, in splits if it
    is large. Lines are preserved verbatim, including a byte order mark (U+FEFF) at the start of
    the file.
    """

    feed = LINES
    needs_order = False
    reads_text = True

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        archive_schema = (
            "file_name STRING, id STRING, epoch_s BIGINT, temperature DOUBLE"
        )
        quarantine_schema = "file_name STRING, line STRING, status STRING"
        summary_schema = """id STRING, reading_count BIGINT, file_count BIGINT, temp_sum DOUBLE,
                     temp_avg DOUBLE, max_epoch_s BIGINT"""
        return {
            "archive": AppendLog(folder / "archive", archive_schema),
            "quarantine": AppendLog(folder / "quarantine", quarantine_schema),
            "summaries": KeyedTable(folder / "summaries", summary_schema),
        }

    def open(self, source: str, feed: Table) -> DataFrame:
        return stream_lines(
            self.spark, source, settings.get_bytes_per_batch(self.spark)
        )

    def process(self, lines: DataFrame, batch: MicroBatch) -> None:
        validated = validate_records(
            restore_byte_order_marks(lines).select("file_name", "line"), "line", TAB
        )
        validated = batch.hold(
            validated.withColumn("line", F.when(~is_valid_record(), F.col("line")))
        )
        batch.write("archive", validated.where(is_valid_record()))
        batch.set_aside("quarantine", validated.where(~is_valid_record()))

        file_stats = (
            validated.where(is_valid_record())
            .groupBy("id", "file_name")
            .agg(
                F.count("*").alias("reading_count"),
                F.lit(1).alias("file_count"),
                F.sum("temperature").alias("temp_sum"),
                F.max("epoch_s").alias("max_epoch_s"),
            )
        )
        summaries = batch.published("summaries")
        totals = fold(file_stats, ["id"], _SUMMARY_AGGS)
        if not summaries.is_new():
            previous_totals = summaries.look_up(batch.hold(totals).select("id")).drop(
                "temp_avg"
            )
            totals = fold(totals.unionByName(previous_totals), ["id"], _SUMMARY_AGGS)
        summaries.upsert(
            totals.withColumn("temp_avg", F.expr("temp_sum / reading_count"))
        )

    def report(self) -> DataFrame:
        """Return each sensor's summary joined with its count of archived readings."""
        archived_counts = (
            self.read("archive").groupBy("id").agg(F.count("*").alias("archived_count"))
        )
        summaries = self.read("summaries").drop("temp_sum")
        return summaries.join(archived_counts, "id", "left").fillna(
            0, ["archived_count"]
        )


class ExportText(MicroBatchJob):
    """Export the readings to a folder of tab-separated lines and a folder of record strings."""

    feed = LINES
    needs_order = False

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        return {name: TextLog(folder / name) for name in ("tsv", "records")}

    def transform(self, lines: DataFrame) -> DataFrame:
        return parse_line_readings(lines).drop("seq")

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        readings = batch.hold(df)
        batch.write("tsv", readings.select(format_reading_line(TAB).alias("line")))
        batch.write("records", readings.select(format_record_string().alias("line")))


@dataclass(kw_only=True)
class ExportDocuments(QueryJob):
    """Append every reading to a collection as a JSON document whose fields are all strings."""

    collection: str = "sensor"

    feed = LINES

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = "id STRING, timestamp STRING, temperature STRING"
        return {"documents": JsonLog(folder / self.collection, schema)}

    def transform(self, lines: DataFrame) -> DataFrame:
        return parse_line_readings(lines).select(
            "id",
            F.col("epoch_s").cast("string").alias("timestamp"),
            format_decimal("temperature").alias("temperature"),
        )


@dataclass(kw_only=True)
class ExportTemperatures(QueryJob):
    """Append the ID and temperature from the ``file_readings`` view to delimited files.

    The sink is append-only, so jobs that produce updates reject it.
    """

    delimiter: str = ";"

    feed = LINES

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = "id STRING, temperature DOUBLE"
        return {"temperatures": CsvLog(folder / "temperatures", schema, self.delimiter)}

    def transform(self, lines: DataFrame) -> DataFrame:
        register_readings(lines)
        return self.spark.table(READINGS_VIEW).select("id", "temperature")


@dataclass(kw_only=True)
class LookUpSensor(QueryJob):
    """Select one sensor's temperatures and processing times, using expression strings or SQL."""

    sensor_id: str = "s1"
    use_sql: bool = False

    feed = LINES

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = "seq BIGINT, id STRING, temperature DOUBLE, pt TIMESTAMP"
        return {"temperatures": AppendLog(folder / "temperatures", schema)}

    def transform(self, lines: DataFrame) -> DataFrame:
        readings = register_readings(lines)
        if self.use_sql:
            query = f"SELECT seq, id, temperature, pt FROM {READINGS_VIEW} WHERE id = :sensor_id"
            return self.spark.sql(query, args={"sensor_id": self.sensor_id})
        selected = readings.selectExpr("seq", "id", "temperature", "pt")
        return selected.where(f"id = {quote_sql_string(self.sensor_id)}")


@dataclass(kw_only=True)
class DescribeIds(QueryJob):
    """Compute each reading's scaled ID hash code and its ID with the tag suffix appended."""

    factor: int = HASH_FACTOR

    feed = LINES

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = "seq BIGINT, id STRING, ts TIMESTAMP, id_hash INT, id_tagged STRING"
        return {"ids": AppendLog(folder / "ids", schema)}

    def transform(self, lines: DataFrame) -> DataFrame:
        register_id_functions(self.spark)
        register_readings(lines)
        query = f"""SELECT seq, id, ts, id_hash(id, :factor) AS id_hash, id_tagged(id) AS id_tagged
                    FROM {READINGS_VIEW}"""
        return self.spark.sql(query, args={"factor": self.factor})


@dataclass(kw_only=True)
class SplitIds(QueryJob):
    """Explode each reading into one row per word in its ID."""

    separator: str = "_"

    feed = LINES

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = "seq BIGINT, id STRING, ts TIMESTAMP, word STRING, word_length INT"
        return {"words": AppendLog(folder / "words", schema)}

    def transform(self, lines: DataFrame) -> DataFrame:
        register_id_functions(self.spark)
        register_readings(lines)
        query = f"""SELECT seq, id, ts, word, word_length
                    FROM {READINGS_VIEW}, LATERAL id_words(id, :separator)"""
        return self.spark.sql(query, args={"separator": self.separator})
