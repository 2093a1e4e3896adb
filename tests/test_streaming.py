"""Tests for streaming job output across micro-batches, restarts and failures."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import lines, messages, collect_sorted, typed
from tests.comparing import assert_matches_sql
from thermolake import settings
from thermolake.folders import Folder
from thermolake.operators import event_time
from thermolake.operators.changelog import compute_net_changes
from thermolake.plans import file_feed, topic_feed, typed_feeds
from thermolake.plans.expected import load_expected_sql, with_shared_relations
from thermolake.sinks.logs import CsvLog
from thermolake.sources.tables import LINES
from thermolake.streaming import (
    aggregates,
    alerts,
    changelogs,
    files,
    monitoring,
    rollups,
    topics,
    windows,
)
from thermolake.streaming.replay import run_replay
from thermolake.streaming.state import MicroBatch


def test_ingest_quarantines_with_location_and_reason_and_is_idempotent(deploy):
    job = deploy(files.IngestLines)
    job.run(lines(1, ("a", 5, 1.5), ("a", "soon", 1.5)))
    job.run()
    assert job.read("readings") == [(1, "a", 5, 1.5)]
    assert job.read("quarantine") == [
        (2, "gateway.txt", 2, "a\tsoon\t1.5", "bad_timestamp")
    ]


def test_redelivered_messages_are_deduplicated_across_restarts(deploy):
    job = deploy(topics.IngestTopic)
    first_batch = messages(1, ("a", 5, 1.5), ("broken",))
    job.run(first_batch)
    job.run(first_batch + messages(3, ("a", 5, 1.5)) * 2)
    assert job.read("readings", "seq") == [(1,), (3,)]
    assert job.read("quarantine", "seq", "payload", "status") == [
        (2, "broken", "too_few_fields")
    ]


def test_windows_are_appended_on_close_and_flushed_at_end_of_input(deploy):
    job = deploy(windows.TumblingStats)
    columns = ("id", "bigint(window_end)", "id_cnt")
    job.run(lines(1, ("a", 1, 1), ("b", 11, 1)))
    assert job.read("windows") == []
    job.run(lines(3, ("a", 2, 1), ("b", 12, 1), ("a", 3, 1)))
    assert job.read("windows", *columns) == [("a", 10, 2)]

    job.run(final=True)
    job.run(final=True)
    assert job.read("windows", *columns) == [("a", 10, 2), ("b", 20, 2)]
    with pytest.raises(RuntimeError, match="declared ended"):
        job.run()


def test_final_run_retries_failed_batch_first(deploy, crash_after_publishing):
    job = deploy(windows.TumblingStats)
    crash_after_publishing.add("windows")
    with pytest.raises(StreamingQueryException, match="planned"):
        job.run(lines(1, ("a", 1, 1), ("a", 15, 1)))
    job.run(lines(3, ("a", 16, 1)), final=True)
    assert job.read("windows", "bigint(window_end)", "id_cnt") == [(10, 1), (20, 2)]


def test_late_reading_updates_published_window_within_allowed_lateness(deploy):
    job = deploy(windows.WindowMinimum)
    job.run(messages(1, ("a", 1, 5), ("b", 18, 1)))
    assert job.read("windows") == [("a", 0, 1, 5.0)]
    job.run(messages(3, ("b", 77, 1), ("a", 2, 4), ("b", 78, 1), ("a", 3, 3)))
    assert job.read("windows") == [("a", 0, 2, 4.0), ("b", 15, 18, 1.0)]
    assert job.read("late") == [(6, "a", 3, 3.0)]


def test_low_offset_partition_does_not_make_other_partitions_late(deploy, tiny_slices):
    def create_on_time_messages(first_seq, sensor_id, seconds):
        return [(first_seq + s, s * 1_000_000, f"{sensor_id},{s},1") for s in seconds]

    job = deploy(windows.SeparateLateReadings, partitioned=True)
    job.run(
        create_on_time_messages(0, "low", [0, 200])
        + create_on_time_messages(9000, "high", [100, 300])
    )
    job.run(
        create_on_time_messages(0, "low", [400])
        + messages(9999, ("high", 7, 1), arrived_s=350)
    )

    accepted = job.read("accepted", "seq", "epoch_s")
    assert accepted == [(1, 0), (2, 100), (3, 200), (4, 300), (6, 400)]
    assert job.read("late", "seq", "epoch_s") == [(5, 7)]


def test_late_reading_merges_two_sessions(deploy):
    job = deploy(windows.SessionWindows)
    job.run(typed(1, ("a", 0, 3.0), ("a", 60, 2.0), ("b", 93, 1.0)))
    assert job.read("sessions") == []
    job.run(typed(4, ("a", 30, 1.0), ("b", 154, 1.0)))
    assert job.read("sessions") == [("a", 0, 90, 3, 1.0)]


def test_initial_temperature_applies_only_to_first_reading_per_sensor(deploy):
    job = deploy(alerts.JumpAlerts, initial=0.0)
    job.run(messages(1, ("warm", 0, 20), ("cool", 0, 10)))
    job.run(messages(3, ("warm", 0, 21), ("new", 0, -11)))
    assert job.read("alerts") == [(1, "warm", 0.0, 20.0), (4, "new", 0.0, -11.0)]


def test_rise_alert_fires_once_when_due_even_if_sensor_is_idle(deploy):
    job = deploy(alerts.RiseAlerts)
    job.run(
        messages(1, ("quiet", 0, 1), ("quiet", 0, 2), ("falls", 0, 1), ("falls", 0, 2))
    )
    assert job.read("alerts") == []

    job.run(
        messages(5, ("falls", 0, 2), arrived_s=9)
        + messages(6, ("other", 0, 1), arrived_s=10)
    )
    assert job.read("alerts", "seq", "bigint(alert_at)") == [(2, 10)]
    job.run(messages(7, ("quiet", 0, 3), arrived_s=11), final=True)
    assert job.read("alerts", "seq", "message") == [(2, "传感器quiet温度连续10秒上升")]


def test_silence_alert_fires_when_other_sensors_advance_watermark_past_timeout(deploy):
    job = deploy(alerts.SilenceAlerts)
    job.run(typed(1, ("quiet", 0, 1.0), ("back", 0, 1.0), ("other", 63, 1.0)))
    assert job.read("alerts") == []
    job.run(typed(4, ("back", 60, 1.0), ("other", 64, 1.0)))
    assert job.read("alerts") == [("quiet", 0, 60)]


def test_late_reading_updates_window_and_hourly_rollup(deploy):
    job = deploy(rollups.HourlyRollup)
    job.run(typed(1, ("a", 0, 50.0), ("a", 10, 30.0), ("a", 7200, 1.0)))
    job.run(typed(4, ("a", 9, -20.0)))
    assert job.read("windows", "window_start", "reading_count") == [
        (0, 2),
        (10, 1),
        (7200, 1),
    ]
    assert job.read("hours") == [
        ("a", 0, 2, 3, 20.0, 30.0),
        ("a", 7200, 1, 1, 1.0, 1.0),
    ]


def test_negative_reading_replaces_second_rank_placeholder(deploy):
    job = deploy(aggregates.TopTwoTemperatures)
    job.run(lines(1, ("a", 0, -5)))
    assert job.read("ranks") == [("a", 1, -5.0), ("a", 2, 0.0)]
    job.run(lines(2, ("a", 0, -7)))
    assert job.read("ranks") == [("a", 1, -5.0), ("a", 2, -7.0)]


def test_retraction_exactly_matches_emitted_average_across_failures(
    deploy, tiny_slices, crash_after_publishing
):
    job = deploy(changelogs.AverageChangelog)
    job.deliver(typed(0, *(("a", 0, n / 7) for n in range(50))))
    crash_after_publishing.add("changes")
    job.job().run(restarts=1, pause_s=0)
    job.run(typed(50, *(("a", 0, n / 7) for n in range(50, 99))))

    net_changes_df = compute_net_changes(job.job().read("changes"), "id", "temp_avg")
    assert collect_sorted(net_changes_df) == [("a", pytest.approx(7.0), 1)]


def test_monitor_recovers_from_failure_after_each_write(deploy, crash_after_publishing):
    job = deploy(monitoring.Monitor)
    job.run(messages(1, ("a", 0, 1), ("b", 0, 1)))
    job.deliver(messages(3, ("a", 0, 20), ("a", 0, 40)))
    crash_after_publishing.update(
        {"archive", "temperatures", "last_readings", "alerts", "marks"}
    )
    job.job().run(restarts=5, pause_s=0)
    job.run(messages(5, ("a", 0, 41), ("b", 0, 12)))

    assert not crash_after_publishing
    assert job.read("archive", "seq") == [(seq,) for seq in range(1, 7)]
    assert job.read("temperatures") == [("a", 41.0), ("b", 12.0)]
    assert job.read("alerts") == [
        (3, "a", 1.0, 20.0),
        (4, "a", 20.0, 40.0),
        (6, "b", 1.0, 12.0),
    ]


def test_serve_resumes_after_failure_and_returns_when_stopped(
    spark, deploy, crash_after_publishing
):
    job = deploy(files.IngestLines)
    job.deliver(lines(1, ("a", 5, 1.5), ("broken",)))
    crash_after_publishing.add("readings")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.job().serve, "1 second", restarts=1, pause_s=0)
        try:
            while not (future.done() or job.read("quarantine")):
                time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    future.result()
    assert job.read("readings") == [(1, "a", 5, 1.5)]


def test_retried_batch_updates_histogram_only_once(deploy, crash_after_publishing):
    job = deploy(aggregates.CountHistogram)
    job.run(typed(1, ("a", 0, 1.0), ("b", 0, 1.0), ("b", 0, 1.0)))
    job.deliver(typed(4, ("a", 0, 1.0)))
    crash_after_publishing.add("histogram")
    job.job().run(restarts=1, pause_s=0)
    assert not crash_after_publishing
    assert job.read("histogram") == [(2, 2)]


@pytest.mark.parametrize(
    "plan", [topic_feed.topic_rise_alerts, typed_feeds.count_histogram_stream]
)
def test_persisted_dataframes_are_safe_to_recompute(
    spark, awkward_tables, configure, monkeypatch, plan
):
    configure(settings.MIN_DELIVERIES_KEY, 4)
    monkeypatch.setattr(MicroBatch, "hold", lambda batch, df: df)
    assert_matches_sql(
        plan(spark, awkward_tables), awkward_tables, load_expected_sql(plan.__name__)
    )


@pytest.mark.parametrize(
    "plan", [typed_feeds.window_firings_stream, typed_feeds.watermark_punctuated_stream]
)
def test_broadcast_watermark_is_preserved_across_restarts(
    spark, awkward_tables, configure, monkeypatch, plan
):
    configure(settings.MIN_DELIVERIES_KEY, 3)
    monkeypatch.setattr(event_time, "MIN_READINGS_PER_STEP", 1)
    assert_matches_sql(
        plan(spark, awkward_tables), awkward_tables, load_expected_sql(plan.__name__)
    )


def test_append_only_sink_rejects_updating_result(spark, deploy, tmp_path):
    table = CsvLog(Folder(spark, str(tmp_path / "csv")), "id STRING, cnt BIGINT", ";")
    with pytest.raises(ValueError, match="can only append"):
        deploy(aggregates.CountIntoDocuments, sinks={"counts": table}).job()


def test_ids_violating_table_constraints_are_routed_to_rejected_sink(deploy):
    job = deploy(aggregates.CountIntoTable)
    job.run(lines(1, ("x" * 32, 0, 1), ("x" * 33, 0, 1), ("x" * 33, 0, 1)))
    assert job.read("counts") == [("x" * 32, 1)]
    assert job.read("rejected") == [("x" * 33, 2)]


def test_ordered_file_backlog_is_processed_in_size_limited_batches(deploy, configure):
    configure(settings.BYTES_PER_BATCH_KEY, 1)
    job = deploy(windows.TumblingStats, ordered_files=True)
    for index, epoch_s in enumerate([1, 15, 2]):
        job.deliver(lines(index, ("a", epoch_s, 1)))
        os.utime(job.source / f"{index}.parquet", (index, index))
    job.run(final=True)

    assert job.job().sinks["windows"].batches() == [0, 1, 2, 3]
    assert job.read("windows", "bigint(window_end)", "id_cnt") == [(10, 1), (20, 1)]


def test_table_larger_than_one_batch_is_replayed_in_order(
    spark, stored_tables, configure
):
    rows_per_batch = LINES.row_count(spark, stored_tables) // 2 + 1
    configure(
        settings.BYTES_PER_BATCH_KEY, rows_per_batch * settings.STORED_BYTES_PER_ROW
    )
    job = run_replay(spark, stored_tables, windows.TumblingStats)
    assert job.sinks["windows"].folder.names() == ["batch=0", "batch=1"]
    assert_matches_sql(
        job.read("windows"), stored_tables, load_expected_sql("file_tumbling_stats")
    )


@pytest.mark.parametrize(
    "plan", [file_feed.file_sensor_lookup, file_feed.file_sensor_lookup_sql]
)
def test_lookup_selects_one_sensor_and_adds_processing_time(
    spark, awkward_tables, plan
):
    start_time = time.time()
    result_df = plan(spark, awkward_tables)
    query = "SELECT seq, id, temperature FROM file_readings WHERE id = 's1'"
    assert_matches_sql(
        result_df.drop("pt"), awkward_tables, with_shared_relations(query)
    )
    assert all(
        start_time <= timestamp <= time.time()
        for (timestamp,) in collect_sorted(result_df, "double(pt)")
    )


def test_wall_clock_windows_assign_all_readings_by_processing_time(
    spark, awkward_tables
):
    start_time = time.time()
    result_df = topic_feed.wall_clock_windows(spark, awkward_tables)
    counts_df = result_df.where("kind <> 'rise'")
    query = """SELECT id, count(*) AS tumbling, 3 * count(*) AS sliding
               FROM topic_readings GROUP BY id"""
    totals_df = (
        counts_df.groupBy("id")
        .pivot("kind", ["tumbling", "sliding"])
        .sum("reading_count")
    )

    assert_matches_sql(totals_df, awkward_tables, with_shared_relations(query))
    for kind, window_start in collect_sorted(counts_df, "kind", "bigint(window_start)"):
        assert window_start % (15 if kind == "tumbling" else 5) == 3
        assert start_time - 15 < window_start <= time.time()


def test_wall_clock_timer_fires_while_topic_is_idle(deploy):
    job = deploy(monitoring.WallClockMonitor, duration_s=1)
    job.run(messages(1, ("a", 0, 1), ("a", 0, 2)))
    assert job.read("alerts") == []
    time.sleep(1)
    job.run()
    assert job.read("alerts", "seq") == [(2,)]
