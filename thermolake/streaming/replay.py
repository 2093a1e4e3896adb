"""Replay a stored table through a streaming job to simulate live input."""

from __future__ import annotations

from typing import Any, Generic, TypeVar

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from thermolake import settings
from thermolake.folders import new_scratch_path
from thermolake.streaming.backlog import list_parts, write_in_parts
from thermolake.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)


class ReplayRunner(Generic[Job]):
    """Run a job in a scratch directory, reading its ``feed`` table from ``data_dir``.

    By default the table is streamed in place. With multiple ``deliveries``, it is split into
    ``seq`` ranges that are fed to the job one at a time. The job stops after each range and
    resumes from its checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        job_class: type[Job],
        deliveries: int = 1,
        **options: Any,
    ) -> None:
        table_location = job_class.feed.location(spark, data_dir)
        deliveries = max(deliveries, settings.get_min_deliveries(spark))
        scratch_dir = new_scratch_path(spark, job_class.__name__)
        self._staged = scratch_dir / "staged"
        self._inbox = scratch_dir / "inbox"
        source_path = table_location.path
        if deliveries > 1:
            df = job_class.feed.read(spark, data_dir)
            write_in_parts(df, F.col("seq"), deliveries, self._staged)
            source_path = f"{self._inbox.create().path}/*"
        output_dir = scratch_dir / "output"
        checkpoint_dir = scratch_dir / "progress"
        self.job = job_class(
            spark, source_path, output_dir.path, checkpoint_dir.path, **options
        )

    def run(self, restarts: int = 0) -> Job:
        """Replay the whole table, mark the end of the input and return the completed job."""
        part_dirs = list_parts(self._staged)
        for part_number, part_dir in enumerate(part_dirs, 1):
            part_dir.move_to(self._inbox / str(part_number))
            if part_number < len(part_dirs):
                self.job.run(restarts=restarts, pause_s=0)
        self.job.run(final=True, restarts=restarts, pause_s=0)
        return self.job


def run_replay(
    spark: SparkSession,
    data_dir: str,
    job_class: type[Job],
    deliveries: int = 1,
    **options: Any,
) -> Job:
    """Create a :class:`ReplayRunner` and run it to completion."""
    return ReplayRunner(spark, data_dir, job_class, deliveries, **options).run()
