"""Batches are bounded, and neither their cuts nor redeliveries change or lose a result."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import lines, messages, collect_sorted, typed, write_rows
from tests.comparing import assert_matches_sql
from thermolake import settings
from thermolake.plans import topic_feed, typed_feeds
from thermolake.plans.expected import load_expected_sql, with_shared_relations
from thermolake.sources.tables import LINES, TICKS
from thermolake.streaming import (
    aggregates,
    alerts,
    files,
    rollups,
    steps,
    topics,
    windows,
)
from thermolake.streaming.replay import run_replay


def make_heartbeats(first_seq, *contacts):
    numbered = enumerate(contacts, first_seq)
    return [
        (seq, sensor, None, None, second * 1_000_000)
        for seq, (sensor, second) in numbered
    ]


def make_messages_at_positions(*positions):
    return [
        message for seq in positions for message in messages(seq, ("s1", 0, 20 * seq))
    ]


@pytest.mark.parametrize(
    "plan",
    [
        typed_feeds.watermarked_windows_stream,
        typed_feeds.sensor_presence_stream,
        topic_feed.topic_rise_alerts,
    ],
)
def test_any_number_of_deliveries_gives_the_same_rows(spark, awkward_tables, plan):
    def check(deliveries):
        session = spark.newSession()
        session.conf.set(settings.MIN_DELIVERIES_KEY, deliveries)
        result = plan(session, awkward_tables)
        assert_matches_sql(result, awkward_tables, load_expected_sql(plan.__name__))

    with ThreadPoolExecutor() as pool:
        list(pool.map(check, [1, 2, 4, 12]))


def test_every_reading_that_no_window_takes_is_in_the_late_output(
    spark, awkward_tables
):
    job = run_replay(spark, awkward_tables, windows.WatermarkedWindows, deliveries=2)
    query = "SELECT seq, id, epoch_s, temperature FROM timed_readings WHERE lateness != 'on_time'"
    assert_matches_sql(job.read("late"), awkward_tables, with_shared_relations(query))


def test_a_window_takes_readings_until_the_watermark_has_passed_it(deploy):
    job = deploy(windows.WatermarkedWindows)
    columns = ("id", "bigint(window_start)", "reading_count", "min_temperature")
    job.run(typed(1, ("a", 1, 5.0), ("b", 17, 1.0)))
    assert job.read("windows") == []

    job.run(typed(3, ("a", 2, 4.0), ("b", 18, 2.0), ("a", 3, 3.0)))
    assert job.read("windows", *columns) == [("a", 0, 2, 4.0)]
    job.run(typed(6, ("b", 33, 3.0)), final=True)
    assert job.read("windows", *columns) == [
        ("a", 0, 2, 4.0),
        ("b", 15, 2, 1.0),
        ("b", 30, 1, 3.0),
    ]
    assert job.read("late") == [(5, "a", 3, 3.0)]


def test_a_late_reading_counts_in_the_sliding_windows_that_are_still_open(deploy):
    job = deploy(windows.WatermarkedWindows, size_s=7, slide_s=5, offset_s=1, delay_s=0)
    job.run(typed(1, ("a", 13, 1.0), ("b", 12, 1.0), ("c", 10, 1.0)), final=True)
    assert job.read("windows", "id", "bigint(window_start)") == [("a", 11), ("b", 11)]
    assert job.read("late", "id") == [("c",)]


def test_a_quiet_sensor_goes_offline_and_a_row_brings_it_back(deploy):
    job = deploy(alerts.SensorPresence, timeout_s=50)
    columns = ("id", "bigint(changed_at)", "is_online")
    job.run(
        make_heartbeats(
            1, ("quiet", 100), ("steady", 100), ("steady", 150), (None, 900)
        )
    )
    assert job.read("changes", *columns) == [
        ("quiet", 100, True),
        ("steady", 100, True),
    ]

    job.run(make_heartbeats(5, ("steady", 151)))
    assert ("quiet", 150, False) in job.read("changes", *columns)
    job.run(make_heartbeats(6, ("delayed", 20), ("quiet", 200)), final=True)
    assert job.read("changes", *columns) == [
        ("delayed", 151, True),
        ("quiet", 100, True),
        ("quiet", 150, False),
        ("quiet", 200, True),
        ("steady", 100, True),
    ]


@pytest.mark.parametrize("cut", [3, 4])
def test_a_fall_with_an_old_arrival_time_does_not_cancel_a_rise_that_was_due(
    deploy, cut
):
    feed = [(1, 100, "a,0,1"), (2, 100, "a,0,2"), (3, 120, "b,0,1"), (4, 105, "a,0,0")]
    feed = [(seq, second * 1_000_000, payload) for seq, second, payload in feed]
    job = deploy(alerts.RiseAlerts)
    job.run(feed[:cut])
    job.run(feed[cut:], final=True)
    assert job.read("alerts", "seq", "bigint(alert_at)") == [(2, 110)]


def test_the_union_takes_each_feed_in_bounded_batches_and_any_order(
    deploy, tmp_path, configure
):
    configure(settings.BYTES_PER_BATCH_KEY, 1)
    for seq in range(3):
        write_rows(
            tmp_path / f"lines-{seq}.parquet", LINES.schema, lines(seq, ("a", 0, 1))
        )
        write_rows(
            tmp_path / f"ticks-{seq}.parquet", TICKS.schema, [(seq, "a", -1, 1.0)]
        )
    job = deploy(
        topics.UniteFeeds, lines=f"{tmp_path}/lines-*", ticks=f"{tmp_path}/ticks-*"
    )
    job.run(make_messages_at_positions(10, 11))
    job.run(make_messages_at_positions(5, 5, 10, 12))
    job.run(make_messages_at_positions(5))

    assert job.read("readings", "feed", "seq", "epoch_s") == [
        *(("file", seq, 0) for seq in range(3)),
        *(("tick", seq, -1) for seq in range(3)),
        *(("topic", seq, 0) for seq in (5, 10, 11, 12)),
    ]
    first_batch = job.job().sinks["readings"].read_batches([0])
    assert collect_sorted(first_batch, "feed") == [
        ("file",),
        ("tick",),
        ("topic",),
        ("topic",),
    ]


@pytest.mark.parametrize(
    ("job_class", "output"),
    [(topics.IngestTopic, "readings"), (topics.ForwardSensor, "messages")],
)
def test_an_overtaken_message_is_passed_on_once(deploy, job_class, output):
    job = deploy(job_class)
    for positions in ([10, 11], [5, 10, 12], [5]):
        job.run(make_messages_at_positions(*positions))
    assert job.read(output, "seq") == [(5,), (10,), (11,), (12,)]


def test_a_job_that_compares_messages_sets_an_overtaken_one_aside(
    deploy, crash_after_publishing
):
    job = deploy(alerts.JumpAlerts)
    job.run(make_messages_at_positions(10, 11, 11))
    job.deliver(make_messages_at_positions(5, 5, 10, 12))
    crash_after_publishing.add("delivered")
    job.job().run(restarts=1, pause_s=0)
    assert job.read("alerts") == [(11, "s1", 200.0, 220.0), (12, "s1", 220.0, 240.0)]
    assert job.read("overtaken", "seq", "temperature", "reason LIKE '%seq'") == [
        (5, 100.0, True)
    ]


@pytest.mark.parametrize(
    ("positions", "compared_rows"),
    [([*range(100)] * 2, 200), ([*range(100), *[50] * 100], 100)],
    ids=["spread", "flood"],
)
def test_copies_are_merged_first_only_if_one_message_floods_the_batch(
    deploy, monkeypatch, tiny_slices, positions, compared_rows
):
    monkeypatch.setattr(steps, "FLOOD_COPIES", 64)
    compared = []

    class CountingAlerts(alerts.JumpAlerts):
        def alert(self, readings, batch):
            compared.append(readings.count())
            super().alert(readings, batch)

    job = deploy(CountingAlerts)
    job.run(make_messages_at_positions(*positions))
    assert compared == [compared_rows]
    assert job.read("alerts", "seq") == [(seq,) for seq in range(1, 100)]


def test_a_backlog_of_interleaved_files_is_cut_by_seq_and_resumed_part_by_part(
    deploy, configure, crash_after_publishing
):
    configure(settings.BYTES_PER_BATCH_KEY, 4 * settings.STORED_BYTES_PER_ROW)
    job = deploy(alerts.JumpAlerts, initial=-20.0)
    job.deliver(make_messages_at_positions(*range(0, 12, 2)))
    crash_after_publishing.add("marks")
    with pytest.raises(StreamingQueryException, match="planned"):
        job.run(make_messages_at_positions(*range(1, 12, 2)), final=True)
    configure(settings.BYTES_PER_BATCH_KEY, 2**30)
    job.run(final=True)

    log = job.job().sinks["alerts"]
    batches = [
        [seq for (seq,) in collect_sorted(log.read_batches([n]), "seq")]
        for n in log.batches()
    ]
    assert batches == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9, 10, 11], []]


def test_lines_are_numbered_in_bounded_batches(deploy, configure):
    configure(settings.BYTES_PER_BATCH_KEY, 1)
    job = deploy(files.NumberLines)
    for age, name in enumerate("cab"):
        (job.source / name).write_text(f"{name}1\n{name}2\n")
        os.utime(job.source / name, (age, age))
    job.run()
    assert job.job().sinks["lines"].batches() == [0, 1, 2]
    assert job.read("lines", "seq", "line") == list(
        enumerate("c1 c2 a1 a2 b1 b2".split(), 1)
    )


def test_played_ticks_respect_the_batch_limit(spark, awkward_tables, configure):
    configure(settings.BYTES_PER_BATCH_KEY, 40 * settings.STORED_BYTES_PER_ROW)
    batches = (
        typed_feeds.tick_replay_source(spark, awkward_tables)
        .groupBy("batch_no")
        .count()
    )
    assert collect_sorted(batches) == [(0, 40), (1, 40), (2, 40), (3, 30)]


def test_windows_of_untouched_hours_are_neither_rewritten_nor_read(deploy):
    job = deploy(rollups.ArrivalWindows, offset_s=0)
    running, written = job.job(), {}
    for seq, hour in enumerate([*range(9), 2]):
        job.deliver([(seq, "a", 0, 1.0, hour * 3600 * 1_000_000)])
        running.run()
        assert all(file.read_bytes() == content for file, content in written.items())
        written = {file: file.read_bytes() for file in job.output.rglob("*.parquet")}

    counts = job.read("windows", "bigint(window_start) DIV 3600", "reading_count")
    assert counts == [(hour, 1 + (hour == 2)) for hour in range(9)]
    keys = job.spark.sql("SELECT timestamp_seconds(2 * 3600) AS window_start")
    opened = {
        file.split("/")[-2]
        for file in job.job().sinks["windows"].look_up(keys).inputFiles()
    }
    assert opened == {"versions=2-2", "versions=9-9"}


@pytest.mark.parametrize(
    ("job_class", "rows"),
    [
        (files.IngestLines, lines(1, ("a", 0, 1))),
        (files.ExportDocuments, lines(1, ("a", 0, 1))),
        (aggregates.CountHistogram, typed(1, ("a", 0, 1.0))),
    ],
)
def test_an_output_refuses_another_progress_folder(deploy, tmp_path, job_class, rows):
    job = deploy(job_class)
    job.run(rows)
    job.progress = tmp_path / "other-progress"
    with pytest.raises(
        (RuntimeError, StreamingQueryException), match="another progress folder"
    ):
        job.run()
