import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from tests.building import create_df, collect_sorted
from thermolake import settings
from thermolake.folders import Folder, new_scratch_path
from thermolake.sinks import keyed
from thermolake.sinks.base import satisfies_constraints
from thermolake.sinks.keyed import DocumentTable, HistoryTable, KeyedTable
from thermolake.sinks.logs import AppendLog, CsvLog, PartitionedTable
from thermolake.sources.catalog import explain_query

COUNT_SCHEMA = "id STRING, cnt BIGINT"
TIMED_COUNT_SCHEMA = "epoch_s BIGINT, id STRING, cnt BIGINT"
TIMED_COUNT_KEY = ("epoch_s", "id")


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "table"))


@pytest.fixture
def history(folder):
    return HistoryTable(folder, TIMED_COUNT_SCHEMA, TIMED_COUNT_KEY, "epoch_s")


@pytest.fixture
def breaking_rows(spark):
    df = spark.range(4, numPartitions=4)
    return df.selectExpr(
        "string(id) AS id", "if(id = 3, raise_error('planned'), id) AS cnt"
    )


def test_keyed_table_matches_reference_dict_across_compactions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(keyed, "FAN_IN", 2)
    rng = random.Random(0)
    table = KeyedTable(folder, COUNT_SCHEMA)
    expected = {}
    for version in range(13):
        previous_snapshot = sorted(expected.items())
        changes = [
            (key, version, rng.random() < 0.3) for key in rng.sample("abcdef", 3)
        ]
        table.upsert(
            create_df(spark, f"{COUNT_SCHEMA}, gone BOOLEAN", changes),
            delete=F.col("gone"),
        )
        for key, value, is_deleted in changes:
            expected[key] = value
            if is_deleted:
                del expected[key]
        assert collect_sorted(table.read()) == sorted(expected.items())
        assert collect_sorted(table.read(before=version)) == previous_snapshot
    assert folder.names() == ["versions=0-7", "versions=12-12", "versions=8-11"]


def test_keyed_table_retains_versions_from_previous_runs(spark, folder):
    for version in range(3):
        KeyedTable(folder, COUNT_SCHEMA).replace(
            create_df(spark, COUNT_SCHEMA, [(str(version), version)])
        )
    assert collect_sorted(KeyedTable(folder, COUNT_SCHEMA).read()) == [("2", 2)]
    assert len(folder.names()) == 3
    assert KeyedTable(folder, COUNT_SCHEMA).superseded() == [
        f"{folder.path}/versions=0-0"
    ]


def test_explicit_version_is_written_once_and_nulls_overwrite_values(spark, folder):
    table = KeyedTable(folder, COUNT_SCHEMA)
    assert collect_sorted(table.read()) == []
    table.initialize(create_df(spark, COUNT_SCHEMA, [("a", 1), ("b", 1)]))
    table.upsert(create_df(spark, COUNT_SCHEMA, [("a", None)]), version=1)
    table.upsert(create_df(spark, COUNT_SCHEMA, [("a", 3)]), version=1)
    table.initialize(create_df(spark, COUNT_SCHEMA, [("c", 1)]))

    assert collect_sorted(table.read()) == [("a", None), ("b", 1)]
    assert collect_sorted(
        table.look_up(create_df(spark, "id STRING", [("b",), ("b",)]))
    ) == [("b", 1)]


def test_failed_upsert_leaves_table_unchanged(spark, folder, breaking_rows):
    table = KeyedTable(folder, COUNT_SCHEMA)
    table.upsert(create_df(spark, COUNT_SCHEMA, [("0", 9)]))
    with pytest.raises(PySparkException, match="planned"):
        table.upsert(breaking_rows)
    assert collect_sorted(table.read()) == [("0", 9)]


def test_history_upsert_records_hours_without_rereading_files(
    spark, history, monkeypatch
):
    df = create_df(
        spark, TIMED_COUNT_SCHEMA, [(-1, "a", 1), (7200, "a", 2), (7200, "", None)]
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameReader, "load", lambda *_: pytest.fail("files were read")
        )
        history.upsert(df)
    for epoch_s in (-1, 7200):
        expected_df = df.where(F.col("epoch_s") == epoch_s)
        assert collect_sorted(
            history.look_up(expected_df.select(*TIMED_COUNT_KEY))
        ) == collect_sorted(expected_df)


def test_history_read_merges_only_overlapping_hours(spark, history):
    history.upsert(create_df(spark, TIMED_COUNT_SCHEMA, [(0, "a", 0), (3600, "a", 0)]))
    history.upsert(create_df(spark, TIMED_COUNT_SCHEMA, [(7200, "a", 1)]))
    assert "Exchange" not in explain_query(history.read())

    history.upsert(create_df(spark, TIMED_COUNT_SCHEMA, [(3600, "a", 2)]))
    assert "GreaterThanOrEqual(epoch_s,3600),LessThan(epoch_s,7200)" in explain_query(
        history.read()
    )
    assert collect_sorted(history.read()) == [
        (0, "a", 0),
        (3600, "a", 2),
        (7200, "a", 1),
    ]


@pytest.mark.parametrize("filters", [1, 16])
def test_history_read_matches_keyed_table(
    spark, history, tmp_path, monkeypatch, filters
):
    monkeypatch.setattr(keyed, "MAX_TIME_FILTERS", filters)
    reference = KeyedTable(
        Folder(spark, str(tmp_path / "plain")),
        TIMED_COUNT_SCHEMA,
        TIMED_COUNT_KEY,
        compacts=False,
    )
    versions = [
        [(-1, "a", 1), (0, None, 1), (3600, "a", 1), (10799, "a", 1), (10800, "a", 1)],
        [(-1, "a", None), (10799, "a", 0), (90000, "a", 0), (90000, "b", 2)],
        [],
        [(None, "a", 3)],
        [(0, None, 4), (10799, "a", 4)],
    ]
    for rows in versions:
        for table in (history, reference):
            table.upsert(
                create_df(spark, TIMED_COUNT_SCHEMA, rows),
                delete=F.col("cnt").eqNullSafe(0),
            )
    for before in range(len(versions) + 1):
        assert collect_sorted(history.read(before)) == collect_sorted(
            reference.read(before)
        )


def test_history_upsert_accepts_empty_query_result(spark, history):
    empty_df = (
        spark.range(4)
        .selectExpr("id AS epoch_s", "string(id) AS id")
        .where("id = 'none'")
    )
    history.upsert(empty_df.groupBy(*TIMED_COUNT_KEY).agg(F.count("*").alias("cnt")))
    assert collect_sorted(history.read()) == []


def test_append_log_writes_are_atomic_and_idempotent(spark, folder, breaking_rows):
    log = AppendLog(folder, COUNT_SCHEMA)
    assert collect_sorted(log.read()) == []
    with pytest.raises(PySparkException, match="planned"):
        log.write(breaking_rows, 0)
    assert collect_sorted(log.read()) == []
    for batch_id in (0, 0, 1):
        log.write(create_df(spark, COUNT_SCHEMA, [("a", batch_id)]), batch_id)
    assert collect_sorted(log.read()) == [("a", 0), ("a", 1)]
    assert collect_sorted(spark.read.parquet(folder.path)) == [("a", 0, 0), ("a", 1, 1)]


def test_partitioned_table_overwrites_only_written_partitions(spark, folder):
    table = PartitionedTable(folder, COUNT_SCHEMA, "cnt")
    assert collect_sorted(table.read()) == []
    table.write(create_df(spark, COUNT_SCHEMA, [("a", 1), ("b", 2), ("c", 2)]))
    table.write(create_df(spark, COUNT_SCHEMA, [("d", 2), ("e", 3)]))
    assert collect_sorted(table.read()) == [("a", 1), ("d", 2), ("e", 3)]


def test_csv_log_round_trips_with_minimal_quoting(spark, folder):
    encoded_fields = {
        "": "",
        " a ": " a ",
        "a;b": '"a;b"',
        '"': '""""',
        "a\\": "a\\",
        "null": "null",
    }
    lines = {text: f"{field};1" for text, field in encoded_fields.items()}
    log = CsvLog(folder, COUNT_SCHEMA, ";")
    log.write(create_df(spark, COUNT_SCHEMA, [(text, 1) for text in lines]), 0)

    assert collect_sorted(spark.read.text(folder.path), "value") == sorted(
        zip(lines.values())
    )
    assert collect_sorted(log.read(), "id") == sorted(zip(lines))


def test_document_table_keeps_one_json_object_per_id(spark, folder):
    table = DocumentTable(folder, COUNT_SCHEMA)
    for count in (1, 2, 2):
        table.write(create_df(spark, COUNT_SCHEMA, [('a"', count)]), batch=count)
    assert collect_sorted(table.documents.read()) == [('a"', '{"id":"a\\"","cnt":2}')]
    assert collect_sorted(table.read()) == [('a"', 2)]


def test_column_constraints_measure_length_in_code_points(spark):
    df = create_df(
        spark,
        COUNT_SCHEMA,
        [("🧊🧊", 1), ("abc", 2), ("ab ", 3), (None, 4), ("a", None)],
    )
    not_null_df = df.where(
        satisfies_constraints("id VARCHAR(2) NOT NULL, cnt BIGINT NOT NULL")
    )
    nullable_df = df.where(satisfies_constraints("id VARCHAR(2), cnt BIGINT"))
    assert collect_sorted(not_null_df, "cnt") == [(1,)]
    assert collect_sorted(nullable_df, "cnt") == [(None,), (1,), (4,)]


def test_scratch_paths_are_unique_and_under_shared_directory(spark):
    first = new_scratch_path(spark, "test").path
    second = new_scratch_path(spark, "test").path
    shared_dir = (
        spark.conf.get(settings.SHARED_FOLDER_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second
    assert first.startswith(shared_dir)
