"""Jobs that consume the sensor topic and forward its readings downstream."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.folders import Folder
from thermolake.functions.text import format_decimal, format_record_string
from thermolake.operators import routing
from thermolake.sinks.base import FolderSink, Sink
from thermolake.sinks.logs import AppendLog
from thermolake.sources.catalog import (
    register_file_table,
    register_topic_table,
    explain_query,
)
from thermolake.sources.records import (
    COMMA,
    TAB,
    validate_records,
    is_valid_record,
    parse_line_readings,
    parse_message_readings,
    ticks_to_readings,
)
from thermolake.sources.tables import LINES, MESSAGES, READING_SCHEMA, READINGS, TICKS
from thermolake.streaming.job import MicroBatchJob
from thermolake.streaming.state import MicroBatch
from thermolake.streaming.steps import has_duplicate_skew, filter_new_messages

FILE_TABLE = "file_table"
TOPIC_TABLE = "topic_table"
FORWARDED_TABLE = "forwarded_table"

OUT_OF_ORDER = "overtaken"


@dataclass(kw_only=True)
class TopicJob(MicroBatchJob):
    """Base class for jobs that process each reading of a topic exactly once.

    By default ``seq`` increases across the whole topic and messages may be redelivered. In a
    ``partitioned`` topic, which is how Spark reads a broker, ``seq`` increases only within a
    partition and there are no duplicates. A source with a ``partition`` column is treated as such.

    A message can first arrive after a batch with a higher ``seq``. Order-dependent jobs can no
    longer process it and write it to the ``overtaken`` side output.
    """

    delimiter: str = COMMA
    partitioned: bool = False

    feed = MESSAGES
    # Whether message order affects the result values, not just the output order.
    compares_messages: ClassVar[bool] = False

    def __post_init__(self) -> None:
        super().__post_init__()
        if isinstance(self.source, DataFrame) and "partition" in self.source.columns:
            self.partitioned = True

    def side_outputs(self, folder: Folder) -> dict[str, Sink]:
        sink = AppendLog(folder / OUT_OF_ORDER, f"{READINGS.schema}, reason STRING")
        return {OUT_OF_ORDER: sink} if self.compares_messages else {}

    def transform(self, messages: DataFrame) -> DataFrame:
        return parse_message_readings(messages, self.delimiter)

    def arrival_order(self) -> Column:
        return F.unix_micros("arrived_at") if self.partitioned else F.col("seq")

    def once(self, rows: DataFrame, batch: MicroBatch) -> DataFrame:
        """Deduplicate redelivered messages and persist the rows for the batch."""
        return self._unseen(
            rows if self.partitioned else rows.dropDuplicates(["seq"]), batch
        )

    def once_where(
        self, is_message: Column, rows: DataFrame, batch: MicroBatch
    ) -> DataFrame:
        """Apply :meth:`once` to the rows from the topic; other rows pass through."""
        return self.once(rows.where(is_message), batch).unionByName(
            rows.where(~is_message)
        )

    def with_few_copies(self, rows: DataFrame, batch: MicroBatch) -> DataFrame:
        """Like :meth:`once`, for operations unaffected by duplicates within the batch.

        The deduplication shuffle runs only if one message has enough duplicates to skew a task.
        """
        messages = self._unseen(rows, batch)
        if self.partitioned or not has_duplicate_skew(messages, batch.row_count):
            return messages
        return batch.hold(messages.dropDuplicates(["seq"]))

    def _unseen(self, rows: DataFrame, batch: MicroBatch) -> DataFrame:
        if self.partitioned:
            return batch.hold(rows)
        in_order, out_of_order = filter_new_messages(batch.hold(rows), batch)
        if out_of_order is None:
            return in_order
        if not self.compares_messages:
            return in_order.unionByName(out_of_order)
        reason = F.lit("came after a message with a greater seq")
        batch.set_aside(
            OUT_OF_ORDER,
            out_of_order.dropDuplicates(["seq"]).withColumn("reason", reason),
        )
        return in_order


class IngestTopic(TopicJob):
    """Store each message exactly once, as a typed reading or in quarantine with the reason."""

    needs_order = False

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        return {
            "readings": AppendLog(folder / "readings", READINGS.schema),
            "quarantine": AppendLog(
                folder / "quarantine", f"{MESSAGES.schema}, status STRING"
            ),
        }

    def transform(self, messages: DataFrame) -> DataFrame:
        validated = validate_records(messages, "payload", self.delimiter)
        return validated.withColumn(
            "payload", F.when(~is_valid_record(), F.col("payload"))
        )

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        deduplicated = self.once(rows, batch)
        batch.write("readings", deduplicated.where(is_valid_record()))
        batch.set_aside("quarantine", deduplicated.where(~is_valid_record()))


@dataclass(kw_only=True)
class PublishRecords(TopicJob):
    """Publish the topic's tab-separated readings to a second topic as record strings."""

    delimiter: str = TAB
    topic: str = "sinktest"

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = "seq BIGINT, topic STRING, payload STRING"
        return {"messages": AppendLog(folder / self.topic, schema)}

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        message_columns = {
            "topic": F.lit(self.topic),
            "payload": format_record_string(),
        }
        batch.write("messages", self.once(rows, batch).withColumns(message_columns))


@dataclass(kw_only=True)
class ForwardSensor(TopicJob):
    """Forward one sensor's id and temperature to a second topic as comma-separated messages.

    The input topic is exposed to SQL as ``topic_table``. When a folder sink is used in place of
    the output topic, ``forwarded_table`` exposes the published records.
    """

    sensor_id: str = "s1"

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        return {
            "messages": AppendLog(folder / "messages", "seq BIGINT, payload STRING")
        }

    def transform(self, messages: DataFrame) -> DataFrame:
        register_topic_table(TOPIC_TABLE, messages, self.delimiter)
        readings = routing.filter_by_id(
            self.spark.table(f"{TOPIC_TABLE}_feed"), self.sensor_id
        )
        return readings.select("id", "temperature", "seq")

    def declare_tables(self) -> None:
        if isinstance(self.sinks["messages"], FolderSink):
            temperature = F.substring_index("payload", COMMA, -1)
            sensor_id = F.left(
                "payload", F.length("payload") - F.length(temperature) - 1
            )
            fields = sensor_id.alias("id"), temperature.cast("double").alias(
                "temperature"
            )
            self.read("messages").select(*fields, "seq").createOrReplaceTempView(
                FORWARDED_TABLE
            )

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        payload = F.concat_ws(COMMA, "id", format_decimal("temperature"))
        batch.write("messages", self.once(rows, batch).withColumn("payload", payload))


@dataclass(kw_only=True)
class SplitAtThreshold(TopicJob):
    """Route readings above the threshold to the major output and all others to the minor one."""

    threshold: float = routing.HIGH_THRESHOLD_DEGREES

    needs_order = False

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        return {
            name: AppendLog(folder / name, READING_SCHEMA)
            for name in ("major", "minor")
        }

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        tagged = routing.tag_by_temperature(self.once(rows, batch), self.threshold)
        batch.write("major", routing.filter_by_tags(tagged, routing.HIGH))
        batch.write("minor", routing.filter_by_tags(tagged, routing.LOW))


@dataclass(kw_only=True)
class UniteFeeds(TopicJob):
    """Append readings from the topic, the gateway files and the pollers to one table.

    Each feed arrives in size-limited batches and in any order. Only the topic's rows are persisted.
    """

    lines: str | DataFrame
    ticks: str | DataFrame

    needs_order = False

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        return {
            "readings": AppendLog(folder / "readings", f"feed STRING, {READING_SCHEMA}")
        }

    def transform(self, messages: DataFrame) -> DataFrame:
        topic = super().transform(messages).drop("arrived_at")
        files = parse_line_readings(self.open(self.lines, LINES))
        ticks = ticks_to_readings(self.open(self.ticks, TICKS))
        return routing.union_labelled(
            "feed", {"topic": topic, "file": files, "tick": ticks}
        )

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        batch.write("readings", self.once_where(F.col("feed") == "topic", rows, batch))


@dataclass(kw_only=True)
class QueryDeclaredTables(TopicJob):
    """Forward all records from the topic, and one sensor's records from a directory of text files.

    Both are registered as tables with the same record schema and queried with SQL. The schema and
    plan of the file query are written to ``<output>/file-query.txt``.
    """

    text_files: str
    sensor_id: str = "s1"

    needs_order = False

    def outputs(self, folder: Folder) -> dict[str, Sink]:
        schema = "origin STRING, id STRING, epoch_s BIGINT, temperature DOUBLE"
        return {"records": AppendLog(folder / "records", schema)}

    def file_query(self, table: str) -> DataFrame:
        query = f"SELECT 'file' AS origin, id, temperature FROM {table} WHERE id = :sensor_id"
        return self.spark.sql(query, args={"sensor_id": self.sensor_id})

    def declare_tables(self) -> None:
        register_file_table(self.spark, FILE_TABLE, self.text_files)

    def transform(self, messages: DataFrame) -> DataFrame:
        self.declare_tables()
        register_topic_table(TOPIC_TABLE, messages, self.delimiter)
        topic_records = self.spark.sql(
            f"SELECT 'topic' AS origin, * FROM {TOPIC_TABLE}_feed"
        )
        query_plan = explain_query(self.file_query(FILE_TABLE))
        Folder(self.spark, self.output).settle("file-query.txt", query_plan)
        file_records = self.file_query(f"{FILE_TABLE}_feed")
        return topic_records.unionByName(file_records, allowMissingColumns=True)

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        batch.write("records", self.once_where(F.col("origin") == "topic", rows, batch))
