"""Fake clients for dry-running sinks without connecting to external systems."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.folders import resolve_file_system


@dataclass
class FakeClientJournal:
    """A fake Kafka, DB-API, Elasticsearch and Redis client that logs to a shared directory.

    As with the real systems, a retried batch sends its requests again.
    """

    uri: str
    calls: int = 0

    def read(self, spark: SparkSession) -> DataFrame:
        """Read each logged ``request`` and the ``target`` it was sent to."""
        return spark.read.schema("target STRING, request STRING").json(self.uri)

    def publish(self, records: DataFrame, options: Mapping[str, str]) -> None:
        target = F.lit(
            f"{options['kafka.bootstrap.servers']}/{options['topic']}"
        ).alias("target")
        records.select(target, F.col("value").alias("request")).write.json(
            self.uri, mode="append"
        )

    def post(self, url: str, body: bytes, headers: Mapping[str, str]) -> dict:
        self._note(url, body.decode().split("\n")[1::2])
        return {"errors": False}

    def connect(self) -> FakeClientJournal:
        return self

    def cursor(self) -> FakeClientJournal:
        return self

    def executemany(self, statement: str, rows: Sequence[tuple]) -> None:
        self._note(statement, map(json.dumps, rows))

    def hset(self, name: str, mapping: Mapping[str, str]) -> None:
        self._note(name, map(json.dumps, mapping.items()))

    def commit(self) -> None:
        """No-op: every call is logged immediately."""

    def close(self) -> None:
        """No-op: there are no open resources."""

    def _note(self, target: str, requests: Iterable[str]) -> None:
        """Log requests to a JSON Lines file. A retried task overwrites the same files."""
        context, (filesystem, directory) = TaskContext.get(), resolve_file_system(
            self.uri
        )
        self.calls += 1
        lines = (
            json.dumps({"target": target, "request": request}) for request in requests
        )
        file_name = f"{context.stageId()}-{context.partitionId()}-{self.calls}.json"
        with filesystem.open_output_stream(f"{directory}/{file_name}") as stream:
            stream.write("\n".join(lines).encode())
