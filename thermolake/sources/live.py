"""Live sources with schemas compatible with the stored tables, so streaming jobs can use either."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A message's seq packs the Kafka partition into this many low bits and the offset into the rest.
PARTITION_BITS = 16

# Caps the micro-batch size when catching up on a topic's backlog after an outage.
MESSAGES_PER_BATCH = 50_000_000


def build_topic_options(
    bootstrap_servers: str,
    topic: str = "sensor",
    group_id: str | None = None,
    starting_offsets: str = "latest",
    client: Mapping[str, str] | None = None,
    messages_per_batch: int = MESSAGES_PER_BATCH,
) -> dict[str, str]:
    """Build Spark Kafka source options. ``client`` holds consumer config such as credentials."""
    config = {"bootstrap.servers": bootstrap_servers, **(client or {})}
    if group_id is not None:
        config["group.id"] = group_id
    return {
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "maxOffsetsPerTrigger": str(messages_per_batch),
        **{f"kafka.{name}": value for name, value in config.items()},
    }


def to_messages(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka records to ``seq``, ``arrived_at``, ``payload`` and ``partition`` columns.

    ``seq`` is unique and increases within a topic partition, so it gives each sensor's arrival
    order as long as the topic is partitioned by sensor.
    """
    return kafka_df.select(
        (F.shiftleft("offset", PARTITION_BITS) + F.col("partition")).alias("seq"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
        "partition",
    )


def stream_topic_messages(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream a Kafka topic. Requires the ``spark-sql-kafka`` package."""
    return to_messages(spark.readStream.format("kafka").options(**options).load())


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a text socket. Socket data cannot be replayed after a failure."""
    return spark.readStream.format("socket").load(host=host, port=port).toDF("line")


def resolve_source(spark: SparkSession, uri: str) -> DataFrame | str:
    """Open ``kafka://servers/topic`` or ``socket://host:port``; return other paths unchanged."""
    parts = urlsplit(uri)
    if parts.scheme == "kafka":
        return stream_topic_messages(
            spark, build_topic_options(parts.netloc, parts.path.lstrip("/"))
        )
    if parts.scheme == "socket":
        return stream_socket_lines(spark, parts.hostname, parts.port)
    return uri
