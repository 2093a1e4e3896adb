import datetime
from contextlib import contextmanager
from tempfile import NamedTemporaryFile

import pytest
from pyspark.errors import PythonException

from tests.building import create_df, messages, collect_sorted
from tests.comparing import assert_matches_sql
from thermolake import batch_jobs
from thermolake.folders import Folder
from thermolake.operators import routing, windows
from thermolake.plans.expected import load_expected_sql
from thermolake.sources.tables import (
    LINES,
    READING_SCHEMA,
    READINGS,
    TICKS,
    stored_readings,
)
from thermolake.streaming.windows import WindowMinimum

# File a is valid. The last two lines of file b are deliberately malformed.
TWO_FILES = [
    (1, "a", 1, "s\t1\t2"),
    (2, "b", 1, "s\t1\t3"),
    (3, "b", 2, ""),
    (4, "b", 3, "?"),
]


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))


def test_strict_load_rejects_malformed_file_and_is_idempotent(spark, folder):
    job = batch_jobs.StrictLoad(folder)
    for lines in (TWO_FILES, TWO_FILES, [(5, "c", 1, "s\t1\t4")]):
        job.run(create_df(spark, LINES.schema, lines))

    assert collect_sorted(job.readings.read(), "file_name", "temperature") == [
        ("a", 2.0),
        ("c", 4.0),
    ]
    assert collect_sorted(job.result()) == [
        ("a", 1, 0, None, True, 1),
        ("b", 3, 2, 2, False, 0),
        ("c", 1, 0, None, True, 1),
    ]


def test_strict_load_accepts_corrected_file(spark, folder):
    job = batch_jobs.StrictLoad(folder)
    job.run(create_df(spark, LINES.schema, TWO_FILES))
    job.run(create_df(spark, LINES.schema, TWO_FILES[:2]))
    assert collect_sorted(job.result()) == [
        ("a", 1, 0, None, True, 1),
        ("b", 1, 0, None, True, 1),
    ]


def test_strict_load_recovers_from_failure_between_writes(spark, folder, monkeypatch):
    def fail(rows, batch):
        raise RuntimeError("planned")

    failing_job = batch_jobs.StrictLoad(folder)
    retry_job = batch_jobs.StrictLoad(folder)
    monkeypatch.setattr(failing_job.readings, "write", fail)
    with pytest.raises(RuntimeError, match="planned"):
        failing_job.run(create_df(spark, LINES.schema, TWO_FILES))
    assert collect_sorted(retry_job.result()) == []

    retry_job.run(create_df(spark, LINES.schema, TWO_FILES))
    assert collect_sorted(retry_job.result(), "file_name", "stored_count") == [
        ("a", 1),
        ("b", 0),
    ]


def test_repair_matches_full_recompute_and_is_idempotent(spark, folder, awkward_tables):
    readings_df = stored_readings(spark, awkward_tables)
    columns = ("id", "window_start", "min_temperature", "max_epoch_s")
    expected = collect_sorted(windows.tumbling_minimum(readings_df), *columns)
    job = batch_jobs.RepairWindows(folder)
    job.store_live_results(readings_df)
    assert collect_sorted(job.windows.read(), *columns) != expected

    job.repair()
    report = collect_sorted(job.result())
    repaired_windows = collect_sorted(job.windows.read())
    assert collect_sorted(job.windows.read(), *columns) == expected

    job.repair()
    assert collect_sorted(job.result()) == report
    assert collect_sorted(job.windows.read()) == repaired_windows


@pytest.mark.parametrize("repeats_earlier", [False, True])
def test_incremental_repair_merges_new_readings_and_is_idempotent(
    spark, folder, repeats_earlier
):
    first_batch = [(1, "a", 1, 5.0), (2, "b", 100, 1.0), (3, "a", 2, 4.0)]
    second_batch = first_batch * repeats_earlier + [
        (4, "a", 3, -50.0),
        (5, "b", 101, 0.5),
    ]
    job = batch_jobs.RepairWindows(folder)
    for readings in (first_batch, second_batch, second_batch):
        job.run(create_df(spark, READING_SCHEMA, readings))
    assert collect_sorted(job.windows.read()) == [
        ("a", 0, 2, 5.0, -50.0, 3),
        ("b", 90, 0, 0.5, 0.5, 101),
    ]


def test_repairs_streaming_window_job_output(deploy, folder):
    deployment = deploy(WindowMinimum)
    deployment.run(
        messages(1, ("a", 1, 5), ("b", 100, 1), ("a", 2, 4), ("c", 2, 3)) * 2,
        final=True,
    )
    job = batch_jobs.RepairWindows(folder)
    job.adopt(deployment.job().read("windows"), deployment.job().read("late"))
    job.repair()
    assert collect_sorted(job.result()) == [
        ("a", 0, 1, 5.0, 4.0, 2),
        ("c", 0, 1, None, 3.0, 2),
    ]


def test_record_ticks_rejects_rerun_with_different_ticks(spark, folder):
    job = batch_jobs.RecordTicks(folder)
    ticks = [(1, "a", 0, 1.0), (2, "a", 0, 2.0)]
    for rows in (ticks, ticks[::-1]):
        job.run(create_df(spark, TICKS.schema, rows))
    with pytest.raises(ValueError, match="other ticks"):
        job.run(create_df(spark, TICKS.schema, [ticks[0], (2, "a", 0, 3.0)]))


def test_late_and_repeated_loads_never_overwrite_newer_readings(spark, folder):
    newer_readings = [(5, "a", 100, 1.0), (6, "b", 100, 2.0)]
    late_readings = [(7, "a", 99, 3.0), (8, "b", 100, 4.0), (1, "c", 0, 5.0)]
    job = batch_jobs.MergeLatest(folder)
    for readings in (newer_readings, late_readings, newer_readings):
        job.run(create_df(spark, READING_SCHEMA, readings))
    assert collect_sorted(job.result()) == [
        ("a", 5, 100, 1.0),
        ("b", 8, 100, 4.0),
        ("c", 1, 0, 5.0),
    ]


def test_daily_report_rerun_overwrites_only_affected_days(spark, folder):
    initial_readings = [(1, "a", 0, 1.0), (2, "a", 86_400, 2.0), (3, "b", 86_400, 3.0)]
    job = batch_jobs.DailyReport(folder)
    job.run(create_df(spark, READING_SCHEMA, initial_readings))
    job.run(create_df(spark, READING_SCHEMA, [(4, "a", 86_401, 4.0)]))
    assert collect_sorted(job.result(), "id", "local_day", "temp_avg") == [
        ("a", datetime.date(1970, 1, 1), 1.0),
        ("a", datetime.date(1970, 1, 2), 4.0),
    ]


def test_daily_report_with_start_date_still_uses_earlier_readings(
    spark, folder, stored_tables
):
    job = batch_jobs.DailyReport(folder, since="2025-03-12")
    job.run(READINGS.read(spark, stored_tables))
    query = f"SELECT * FROM ({load_expected_sql('daily_sensor_report')}) WHERE local_day >= '2025-03-12'"
    assert not job.result().isEmpty()
    assert_matches_sql(job.result(), stored_tables, query)


def make_tracked_resource_factory(log_dir):
    @contextmanager
    def open_resource():
        with NamedTemporaryFile("w", dir=log_dir, delete=False) as log_file:
            try:
                yield "degrees"
            finally:
                log_file.write("closed")

    return open_resource


def test_resource_is_opened_and_closed_once_per_partition(spark, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    df = spark.range(12, numPartitions=2).selectExpr("id AS seq", "'s' AS id")
    labelled_df = routing.label_readings(df, make_tracked_resource_factory(tmp_path))

    assert collect_sorted(labelled_df) == [(seq, "s degrees") for seq in range(12)]
    assert [log_file.read_text() for log_file in tmp_path.iterdir()] == [
        "closed",
        "closed",
    ]


def test_resource_is_closed_when_map_function_raises(spark, tmp_path):
    def fail(resource, batch):
        raise ValueError("planned")

    df = spark.range(3, numPartitions=1)
    with pytest.raises(PythonException, match="planned"):
        routing.map_with_resource(
            df, make_tracked_resource_factory(tmp_path), fail, "id BIGINT"
        ).collect()
    assert [log_file.read_text() for log_file in tmp_path.iterdir()] == ["closed"]
