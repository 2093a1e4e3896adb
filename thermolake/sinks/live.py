"""Sinks for external systems. Any of them can replace a job's file-based sink.

Endpoints and credentials are passed as arguments. Executors write their own partitions, using one
connection per partition and batched calls. Keyed writes are idempotent; appends to a topic or an
index have at-least-once delivery.
"""

from __future__ import annotations

import json
import urllib.request
from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from thermolake.sinks.base import Sink

ROWS_PER_CALL = 1000


@dataclass
class ConsoleSink(Sink):
    """Prints the first rows of each batch under a label, for debugging."""

    label: str = "output"
    rows_shown: int = 20
    accepts_updates = True

    def write(self, df: DataFrame, batch: int) -> None:
        # A stateful query commits state only for the partitions that are computed.
        df.persist()
        try:
            print(f"{self.label}> batch {batch}, {df.count()} rows")
            df.show(self.rows_shown, truncate=False)
        finally:
            df.unpersist()


@dataclass
class CatalogTable(Sink):
    """Appends to a Spark catalog table, or upserts into it if ``key`` is set.

    Upserts use ``MERGE``, which requires a table format such as Delta Lake or Iceberg.
    """

    name: str
    key: Sequence[str] = ()

    @property
    def accepts_updates(self) -> bool:
        return bool(self.key)

    def write(self, df: DataFrame, batch: int) -> None:
        df = df.select(*df.sparkSession.table(self.name).columns)
        if self.key:
            condition = " AND ".join(
                f"{self.name}.{name} = changes.{name}" for name in self.key
            )
            merge = df.alias("changes").mergeInto(self.name, F.expr(condition))
            merge.whenMatched().updateAll().whenNotMatched().insertAll().merge()
        else:
            df.write.insertInto(self.name)


class LiveSink(Sink):
    """Base class for sinks that convert rows to requests and send them to an external system."""

    @abstractmethod
    def requests(self, df: DataFrame) -> DataFrame:
        """Convert rows to the format the target system expects."""

    @abstractmethod
    def send(self, requests_df: DataFrame) -> None:
        """Send the result of :meth:`requests`."""

    def write(self, df: DataFrame, batch: int) -> None:
        self.send(self.requests(df))


def publish_to_broker(records: DataFrame, options: Mapping[str, str]) -> None:
    records.write.format("kafka").options(**options).save()


@dataclass
class KafkaTopic(LiveSink):
    """Publishes each row's ``payload`` to Kafka. Requires the ``spark-sql-kafka`` package.

    The row's ``seq`` is sent as a header so that consumers can deduplicate messages.
    """

    servers: str
    topic: str
    client: Mapping[str, str] = field(default_factory=dict, repr=False)
    publish: Callable[[DataFrame, Mapping], None] = field(
        default=publish_to_broker, repr=False
    )

    def options(self) -> dict[str, str]:
        config = {"bootstrap.servers": self.servers, **self.client}
        return {
            "topic": self.topic,
            **{f"kafka.{name}": value for name, value in config.items()},
        }

    def requests(self, df: DataFrame) -> DataFrame:
        seq_bytes = F.col("seq").cast("string").cast("binary")
        header = F.struct(F.lit("seq").alias("key"), seq_bytes.alias("value"))
        return df.select(
            F.col("payload").alias("value"), F.array(header).alias("headers")
        )

    def send(self, requests_df: DataFrame) -> None:
        self.publish(requests_df, self.options())


@dataclass(frozen=True)
class Dialect:
    """A database's SQL syntax for identifier quoting, parameter placeholders and upserts."""

    quote: str
    parameter: str
    on_conflict: str
    new_value: str


MYSQL = Dialect("`", "%s", "ON DUPLICATE KEY UPDATE", "VALUES({column})")
POSTGRESQL = Dialect(
    '"', "%s", "ON CONFLICT ({key}) DO UPDATE SET", "excluded.{column}"
)
SQLITE = Dialect('"', "?", "ON CONFLICT ({key}) DO UPDATE SET", "excluded.{column}")


@dataclass
class DatabaseTable(LiveSink):
    """Upserts rows into a relational table that has a unique index on ``key``.

    ``connect`` opens a DB-API connection, for example ``partial(pymysql.connect, host=...)``.
    ``rename`` maps source column names to target column names where they differ. IDs are compared
    exactly, so the key column needs a binary collation.
    """

    connect: Callable[[], Any] = field(repr=False)
    table: str
    key: Sequence[str] = ("id",)
    dialect: Dialect = MYSQL
    rename: Mapping[str, str] = field(default_factory=dict)
    max_connections: int = 16
    accepts_updates = True

    def create(self, columns_ddl: str) -> None:
        """Create the table if it does not exist, from column DDL in the database's dialect."""
        with closing(self.connect()) as connection:
            connection.cursor().execute(
                f"CREATE TABLE IF NOT EXISTS {self._table_name()} "
                f"({columns_ddl}, PRIMARY KEY ({self._names(self.key)}))"
            )
            connection.commit()

    def statement(self, columns: Sequence[str]) -> str:
        dialect = self.dialect
        update_cols = [
            self._names([column]) for column in columns if column not in self.key
        ]
        updates = ", ".join(
            f"{name} = {dialect.new_value.format(column=name)}" for name in update_cols
        )
        return (
            f"INSERT INTO {self._table_name()} ({self._names(columns)}) "
            f"VALUES ({', '.join([dialect.parameter] * len(columns))}) "
            f"{dialect.on_conflict.format(key=self._names(self.key))} {updates}"
        )

    def requests(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.max_connections, *self.key)

    def send(self, requests_df: DataFrame) -> None:
        connect = self.connect
        statement = self.statement(requests_df.columns)

        def upsert_partition(partition: Iterator[Row]) -> None:
            with closing(connect()) as connection:
                for chunk in _iter_chunks(partition):
                    connection.cursor().executemany(
                        statement, [tuple(row) for row in chunk]
                    )
                    connection.commit()

        requests_df.foreachPartition(upsert_partition)

    def _table_name(self) -> str:
        return ".".join(self._quoted(part) for part in self.table.split("."))

    def _names(self, columns: Sequence[str]) -> str:
        return ", ".join(
            self._quoted(self.rename.get(column, column)) for column in columns
        )

    def _quoted(self, identifier: str) -> str:
        quote = self.dialect.quote
        return quote + identifier.replace(quote, quote * 2) + quote


def post_json(url: str, body: bytes, headers: Mapping[str, str]) -> dict:
    """Send an HTTP POST request and return the parsed JSON response."""
    with urllib.request.urlopen(
        urllib.request.Request(url, body, headers), timeout=120
    ) as response:
        return json.load(response)


@dataclass
class DocumentIndex(LiveSink):
    """Sends rows as JSON documents to the Elasticsearch or OpenSearch bulk API.

    Documents are upserted if a ``key`` column is set, and appended otherwise.
    The document ID is a hash of the key, since these stores reject empty and very long IDs.
    """

    url: str
    index: str
    key: str | None = None
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    post: Callable[[str, bytes, Mapping[str, str]], dict] = field(
        default=post_json, repr=False
    )

    @property
    def accepts_updates(self) -> bool:
        return self.key is not None

    def requests(self, df: DataFrame) -> DataFrame:
        metadata = [F.lit(self.index).alias("_index")]
        if self.key is not None:
            metadata.append(F.sha2(self.key, 256).alias("_id"))
        action = F.to_json(F.struct(F.struct(*metadata).alias("index")))
        return df.select(
            action.alias("action"), F.to_json(F.struct("*")).alias("document")
        )

    def send(self, requests_df: DataFrame) -> None:
        post = self.post
        url = f"{self.url.rstrip('/')}/_bulk"
        headers = {"Content-Type": "application/x-ndjson", **self.headers}

        def index_partition(partition: Iterator[Row]) -> None:
            for chunk in _iter_chunks(partition):
                body = "".join(f"{action}\n{document}\n" for action, document in chunk)
                response = post(url, body.encode(), headers)
                if response["errors"]:
                    results = (item["index"] for item in response["items"])
                    reason = next(
                        result["error"] for result in results if "error" in result
                    )
                    raise RuntimeError(f"the index refused a document: {reason}")

        requests_df.foreachPartition(index_partition)


@dataclass
class KeyValueHash(LiveSink):
    """Sets one field of a Redis hash per row.

    ``connect`` opens a client with ``hset`` and ``close`` methods, for example
    ``partial(redis.Redis, host=..., password=...)``.
    """

    connect: Callable[[], Any] = field(repr=False)
    hash_column: str = "hash_name"
    field_column: str = "id"
    value_column: str = "temperature_text"
    accepts_updates = True

    def requests(self, df: DataFrame) -> DataFrame:
        return df.select(self.hash_column, self.field_column, self.value_column)

    def send(self, requests_df: DataFrame) -> None:
        connect = self.connect

        def write_partition(partition: Iterator[Row]) -> None:
            with closing(connect()) as client:
                for chunk in _iter_chunks(partition):
                    hashes: dict[str, dict[str, str]] = {}
                    for hash_name, field_name, value in chunk:
                        hashes.setdefault(hash_name, {})[field_name] = value
                    for hash_name, fields in hashes.items():
                        client.hset(hash_name, mapping=fields)

        requests_df.foreachPartition(write_partition)


def _iter_chunks(rows: Iterable[Row]) -> Iterator[list[Row]]:
    row_iter = iter(rows)
    while chunk := list(islice(row_iter, ROWS_PER_CALL)):
        yield chunk
