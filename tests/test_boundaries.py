"""Boundary tests with hand-computed results for rows on both sides of each rule's boundary."""

import pytest

from tests.building import create_df, messages, collect_sorted, typed
from thermolake.operators import watermarks
from thermolake.operators.episodes import find_high_episodes
from thermolake.operators.quality import summarize_reading_faults
from thermolake.operators.timeline import in_event_order
from thermolake.operators.versions import GAPS_PER_BLOCK, resample
from thermolake.sources.records import COMMA, validate_records
from thermolake.sources.tables import MESSAGES, READINGS
from thermolake.streaming import alerts, changelogs, history, rolling, topics, windows

SECOND_US = 1_000_000


def readings(spark, *records):
    """Create a readings DataFrame from (id, epoch_s, temperature[, arrival second]) tuples."""
    rows = ((seq, *record, 0)[:5] for seq, record in enumerate(records, 1))
    return create_df(
        spark, READINGS.schema, [(*row[:4], int(row[4] * SECOND_US)) for row in rows]
    )


def test_window_fires_on_close_and_per_late_reading_until_expiry(deploy):
    job = deploy(windows.WindowFirings, window_s=10, delay_s=1, allowed_lateness_s=5)
    job.run(typed(1, ("a", 3, 5.0), ("b", 10, 1.0), ("a", 2, 4.0)))
    assert job.read("firings") == []
    job.run(
        typed(
            4,
            ("b", 11, 2.0),
            ("a", 9, 6.0),
            ("b", 15, 3.0),
            ("c", 0, 7.0),
            ("a", 1, 3.0),
        )
    )
    job.run(typed(9, ("b", 16, 0.0), ("a", 0, -9.0)), final=True)
    assert job.read("firings") == [
        (3, "a", 0, "on_time", 3, 4.0),
        (5, "a", 0, "late", 9, 4.0),
        (7, "c", 0, "late", 0, 7.0),
        (8, "a", 0, "late", 9, 3.0),
        (9, "b", 10, "on_time", 16, 0.0),
    ]


def test_top_two_changelog_retracts_only_changed_ranks(deploy):
    job = deploy(changelogs.TopTwoChangelog)
    job.run(typed(1, ("a", 0, -5.0), ("a", 0, -7.0), ("a", 0, -7.0)))
    job.run(typed(4, ("a", 0, -1.0), ("a", 0, -1.0), ("a", 0, -1.0)))
    assert job.read("changes", "seq", "temp_rank", "is_add", "temperature") == [
        *[(1, 1, True, -5.0), (1, 2, True, 0.0)],
        *[(2, 2, False, 0.0), (2, 2, True, -7.0)],
        *[
            (4, 1, False, -5.0),
            (4, 1, True, -1.0),
            (4, 2, False, -7.0),
            (4, 2, True, -5.0),
        ],
        *[(5, 2, False, -5.0), (5, 2, True, -1.0)],
    ]


def test_count_window_spans_batches_and_fires_only_when_full(deploy):
    job = deploy(rolling.CountWindows, size=2)
    job.run(typed(1, ("a", 9, 3.0), ("b", 1, 1.0)))
    job.run(
        typed(3, ("a", 5, 2.0), ("a", 1, 4.0), ("a", 2, 6.0), ("a", 3, 0.0)), final=True
    )
    assert job.read("windows", "id", "max_epoch_s", "min_temperature") == [
        ("a", 2, 4),
        ("a", 9, 2),
    ]


def test_reading_at_threshold_is_routed_to_minor(deploy):
    job = deploy(topics.SplitAtThreshold, threshold=5.0)
    job.run(messages(1, ("a", 0, 5), ("a", 0, 5.01), ("a", 0, "NaN")))
    assert (job.read("minor", "seq"), job.read("major", "seq")) == ([(1,)], [(2,)])


def test_range_alerts_use_exact_ranks_and_margin(spark, deploy, tmp_path, tiny_slices):
    history_rows = [("twenty", 0, float(n)) for n in range(20)] + [("gone", 0, None)]
    history_rows += [("more", 0, float(n)) for n in [0, 0, *range(2, 21)]]
    readings(spark, *history_rows).write.parquet(str(tmp_path / "history"))
    job = deploy(alerts.RangeAlerts, history=str(tmp_path / "history"), margin=2.0)
    job.run(messages(1, ("twenty", 0, 21), ("twenty", 0, 21.5), ("gone", 0, 1)))
    job.run(
        messages(
            3, ("gone", 0, 1), ("more", 0, -2), ("more", 0, -2.5), ("more", 0, 21.5)
        )
    )
    assert job.read("alerts", "seq", "kind", "low_temperature", "high_temperature") == [
        (2, "above", 0.0, 19.0),
        (3, "no_history", None, None),
        (5, "below", 0.0, 19.0),
        (6, "above", 0.0, 19.0),
    ]


def test_history_counts_resends_and_creates_new_version_for_reverted_value(
    spark, deploy, tiny_slices, crash_after_publishing
):
    job = deploy(history.CorrectedHistory)
    job.run(typed(1, ("a", 5, 0.0), ("a", 5, -0.0), ("a", 5, 2.0), ("a", 99_999, 2.0)))
    job.deliver(typed(5, ("a", 5, 2.0), ("a", 5, 2.0), ("a", 5, 0.0), ("b", 5, 0.0)))
    crash_after_publishing.add("history")
    job.job().run(restarts=1, pause_s=0)
    assert job.read("history") == [
        (1, "a", 5, 0.0, 1, 1, 3),
        (3, "a", 5, 2.0, 2, 2, 7),
        (4, "a", 99_999, 2.0, 1, 0, None),
        (7, "a", 5, 0.0, 3, 0, None),
        (8, "b", 5, 0.0, 1, 0, None),
    ]
    assert collect_sorted(spark.sql("SELECT seq FROM current_measurements")) == [
        (4,),
        (7,),
        (8,),
    ]


def test_resample_interpolates_up_to_max_gap_across_blocks(spark):
    boundary = GAPS_PER_BLOCK * 11
    points = [
        (boundary - 1, 9.0),
        (boundary - 1, 0.0),
        (boundary + 9, 10.0),
        (boundary + 20, 7.0),
        (-4, 1.0),
    ]
    resampled_df = resample(
        readings(spark, *(("a", *point) for point in points)), 4, max_gap_s=10
    )
    assert collect_sorted(resampled_df.drop("id")) == [
        (-4, 1.0, True),
        *(
            (boundary + offset_s, pytest.approx(offset_s + 1), False)
            for offset_s in (0, 4, 8)
        ),
        (boundary + 20, 7.0, True),
    ]


def test_episode_spans_consecutive_readings_above_threshold(spark, tiny_slices):
    readings_df = readings(
        spark, *(("a", n, t) for n, t in enumerate([5.0, 6.0, 8.0, 7.0, 5.0, 9.0]))
    )
    episodes_df = find_high_episodes(in_event_order(readings_df), threshold=5.0)
    columns = ("start_epoch_s", "end_epoch_s", "reading_count", "peak_temperature")
    assert collect_sorted(episodes_df, *columns) == [(1, 3, 3, 8.0), (5, 5, 1, 9.0)]


def test_periodic_watermark_is_emitted_at_end_of_each_non_empty_period(spark):
    readings_df = readings(
        spark, ("a", 50, 1.0, 0), ("a", 70, 1.0, 1.5), ("a", 10, 1.0, 2)
    )
    watermarks_df = watermarks.compute_periodic_watermarks(
        readings_df, period_ms=2000, delay_s=5
    )
    columns = ("bigint(emitted_at)", "reading_count", "watermark_s")
    assert collect_sorted(watermarks_df, *columns) == [(2, 2, 65), (4, 1, 65)]


def test_longer_watermark_delay_reclassifies_late_readings_at_exact_boundary(spark):
    readings_df = readings(
        spark, ("a", 79, 1.0), ("a", 14, 1.0), ("a", 74, 1.0), ("a", 75, 1.0)
    )
    assert collect_sorted(watermarks.sweep_watermark_delays(readings_df, [4, 5])) == [
        (4, 2, 1, 1),
        (5, 3, 1, 0),
    ]


def test_dropped_readings_are_attributed_to_fast_clock_that_advanced_watermark(spark):
    records = [("fast", 700, 1.0, 100), ("a", 101, 1.0, 101), ("a", 701, 1.0, 701)]
    readings_df = readings(spark, *records, ("a", 102, 1.0, 702))
    assert collect_sorted(watermarks.detect_fast_clocks(readings_df)) == [
        ("fast", 1, 600, 1)
    ]


def test_feed_health_counts_messages_by_arrival_hour(spark):
    message_rows = messages(1, ("a", 78, 1), ("broken",), arrived_s=3599) * 2
    message_rows += messages(
        3, ("a", 14, 1), ("a", 15, 1), ("a", 75, 1), arrived_s=3600
    )
    validated_df = validate_records(
        create_df(spark, MESSAGES.schema, message_rows), "payload", COMMA
    )
    report_df = watermarks.summarize_feed_health(validated_df)
    counts = collect_sorted(report_df, "bigint(hour_start)", *report_df.columns[1:])
    assert counts == [(0, 2, 2, 1, 0, 0), (3600, 3, 0, 0, 1, 1)]


def test_fault_summary_counts_faults_and_flags_two_equal_values_as_stuck(spark):
    rows = [
        ("a", 10**10 - 1, 1.0),
        ("a", 10**10, 1.0),
        ("b", None, 1.0),
        ("b", 0, float("inf")),
    ]
    actual = collect_sorted(
        summarize_reading_faults(readings(spark, *rows, (None, 0, None)))
    )
    assert actual == [
        (None, 1, 0, 1, False),
        ("a", 2, 1, 0, True),
        ("b", 2, 1, 1, False),
    ]
