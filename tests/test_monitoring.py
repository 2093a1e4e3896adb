"""Tests that the monitor recovers from a failure with correct outputs and no repeated work."""

from tests.building import messages
from thermolake.folders import Folder
from thermolake.sinks.logs import AppendLog
from thermolake.streaming.monitoring import Monitor


def test_retried_batch_resumes_from_archived_readings(deploy, crash_after_publishing):
    deduplicated_batch_ids = []

    class CountingMonitor(Monitor):
        def once(self, df, batch):
            deduplicated_batch_ids.append(batch.number)
            return super().once(df, batch)

    # Synthetic messages: duplicates, an empty id, malformed and null payloads, and a late arrival.
    first = messages(2, ("a", 0, 1), ("", 0, 1), ("garbled",)) * 2 + [(5, 0, None)]
    second = first + messages(1, ("a", 0, 99)) + messages(6, ("a", 0, 20))
    third = second + messages(7, ("", 0, 12), ("a", 0, 21))
    job = deploy(CountingMonitor)
    for batch_rows in (first, second, second, third):
        job.deliver(batch_rows)
        crash_after_publishing.add("archive")
        job.job().run(restarts=1, pause_s=0)
        assert not crash_after_publishing

    assert job.read("archive", "seq") == [(2,), (3,), (6,), (7,), (8,)]
    assert job.read("temperatures") == [("", 12.0), ("a", 21.0)]
    assert job.read("alerts") == [(6, "a", 1.0, 20.0), (7, "", 1.0, 12.0)]
    assert job.read("overtaken", "seq") == [(1,)]
    assert deduplicated_batch_ids == [0, 1, 2, 3]


def test_custom_archive_sink_is_not_read_on_retry(
    spark, deploy, tmp_path, crash_after_publishing
):
    archive_sink = AppendLog(
        Folder(spark, str(tmp_path / "out" / "archive")), "seq BIGINT"
    )
    job = deploy(Monitor, sinks={"archive": archive_sink})
    job.deliver(messages(1, ("a", 0, 1), ("a", 0, 20)))
    crash_after_publishing.add("archive")
    job.job().run(restarts=1, pause_s=0)
    assert job.read("archive") == [(1,), (2,)]
    assert job.read("alerts") == [(2, "a", 1.0, 20.0)]
