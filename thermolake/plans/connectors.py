"""Dry runs of the live connectors, without contacting external systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermolake.folders import new_scratch_path
from thermolake.operators.routing import union_labelled
from thermolake.sinks.rehearsal import FakeClientJournal
from thermolake.streaming.job import run_concurrently
from thermolake.streaming.live import LiveConnectionConfig


def live_connectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run every live route on the stored feeds and return its payloads and destinations.

    The routes run concurrently, as they do in production. Only the clients are replaced with fakes.
    """

    def dry_run_route(route: str) -> DataFrame:
        work_dir = new_scratch_path(spark, "rehearsal")
        journal = FakeClientJournal((work_dir / "journal").create().uri())
        config = LiveConnectionConfig(
            broker="broker.invalid:9092",
            publish=journal.publish,
            connect_database=journal.connect,
            documents_url="https://documents.invalid",
            post_documents=journal.post,
            connect_key_value=journal.connect,
        )
        source_dir = config.routes()[route].job_class.feed.location(spark, data_dir)
        paths = (
            folder.path
            for folder in (work_dir / "output", work_dir / "progress", source_dir)
        )
        config.attach(spark, route, *paths).run(final=True)
        return journal.read(spark)

    routes = list(LiveConnectionConfig().routes())
    return union_labelled(
        "route", dict(zip(routes, run_concurrently(spark, dry_run_route, routes)))
    )
