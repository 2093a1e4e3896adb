"""Default routes connecting jobs to Kafka, a socket, a database, and document/key-value stores."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from thermolake.sinks.live import (
    MYSQL,
    DatabaseTable,
    Dialect,
    DocumentIndex,
    KafkaTopic,
    KeyValueHash,
    LiveSink,
    post_json,
    publish_to_broker,
)
from thermolake.sources.live import (
    stream_socket_lines,
    stream_topic_messages,
    build_topic_options,
)
from thermolake.sources.tables import MESSAGES, TEXT_LINES
from thermolake.streaming import aggregates, files, topics
from thermolake.streaming.job import StreamJob


def _raise_not_configured() -> Any:
    raise RuntimeError("no connection has been configured for this route")


class Route(NamedTuple):
    """A job class and the external sink that overrides one of its outputs."""

    job_class: type[StreamJob]
    output: str
    sink: LiveSink


@dataclass(frozen=True, kw_only=True, repr=False)
class LiveConnectionConfig:
    """Endpoints and credentials for external systems, required only for the routes in use."""

    broker: str = ""
    broker_client: Mapping[str, str] = field(default_factory=dict)
    publish: Callable[..., None] = publish_to_broker
    input_topic: str = "sensor"
    socket: tuple[str, int] = ("", 0)
    connect_database: Callable[[], Any] = _raise_not_configured
    dialect: Dialect = MYSQL
    documents_url: str = ""
    documents_headers: Mapping[str, str] = field(default_factory=dict)
    post_documents: Callable[..., dict] = post_json
    connect_key_value: Callable[[], Any] = _raise_not_configured

    def routes(self) -> dict[str, Route]:
        """Return all routes, keyed by destination as ``<type>/<name>``."""
        return {
            "topic/sinktest": Route(
                topics.PublishRecords, "messages", self._topic("sinktest")
            ),
            "topic/kafka_sink": Route(
                topics.ForwardSensor, "messages", self._topic("kafka_sink")
            ),
            "table/sensor_temp": Route(
                aggregates.UpsertTicks,
                "temperatures",
                self._table("sensor_temp", rename={"temperature": "temp"}),
            ),
            "table/sensor_count": Route(
                aggregates.CountIntoTable, "counts", self._table("sensor_count")
            ),
            "table/char_count": Route(
                aggregates.CountCharacters,
                "counts",
                self._table("char_count", key=["token"]),
            ),
            "index/sensor": Route(
                files.ExportDocuments, "documents", self._index("sensor")
            ),
            "index/sensor_table": Route(
                aggregates.CountIntoDocuments,
                "counts",
                self._index("sensor_table", key="id"),
            ),
            "hash/sensor_temp": Route(
                aggregates.LatestIntoHash, "hash", KeyValueHash(self.connect_key_value)
            ),
        }

    def attach(
        self,
        spark: SparkSession,
        route: str,
        output: str,
        progress: str,
        source: str | None = None,
    ) -> StreamJob:
        """Create the job for a route without starting it.

        If no ``source`` path is given, message jobs consume the Kafka input topic and free-text
        jobs read from the socket.
        """
        job_class, output_name, sink = self.routes()[route]
        if source is None and job_class.feed is MESSAGES:
            options = build_topic_options(
                self.broker, self.input_topic, client=self.broker_client
            )
            source = stream_topic_messages(spark, options)
        elif source is None and job_class.feed is TEXT_LINES:
            source = stream_socket_lines(spark, *self.socket)
        elif source is None:
            raise ValueError(
                f"the route {route} needs the location of its {job_class.feed.name}"
            )
        return job_class(spark, source, output, progress, sinks={output_name: sink})

    def _topic(self, name: str) -> KafkaTopic:
        return KafkaTopic(self.broker, name, self.broker_client, self.publish)

    def _table(self, name: str, **options: Any) -> DatabaseTable:
        return DatabaseTable(
            self.connect_database, name, dialect=self.dialect, **options
        )

    def _index(self, name: str, key: str | None = None) -> DocumentIndex:
        url = self.documents_url
        headers = self.documents_headers
        return DocumentIndex(url, name, key, headers, self.post_documents)
