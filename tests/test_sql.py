"""Tests for declared tables, SQL scripts and streaming SQL windows."""

import pytest
from pyspark.sql import functions as F

from tests.building import lines, messages, collect_sorted
from thermolake import cli
from thermolake.streaming import sql_windows, steps
from thermolake.streaming.sql_script import SqlScript
from thermolake.streaming.sql_windows import SqlWindows
from thermolake.streaming.topics import ForwardSensor

DDL_STATEMENTS = """
    -- Gateways that write commas; it's a comment.
    CREATE TABLE measured (sensor STRING, at BIGINT, degrees DOUBLE)
        USING text OPTIONS (path '{folder}/in', delimiter ',');
    CREATE OR REPLACE TEMPORARY VIEW named AS
        SELECT sensor AS id, degrees AS temperature FROM measured;
    CREATE TABLE copies (id STRING, temperature DOUBLE)
        USING csv OPTIONS (path '{folder}/copies', delimiter ';');
    create table counts (id VARCHAR(2) NOT NULL, cnt BIGINT)
        using parquet options (path = '{folder}/counts', key = 'id');
    CREATE TABLE leaders (id STRING, place BIGINT, temperature DOUBLE)
        USING parquet OPTIONS (path '{folder}/leaders', key 'id, place');
"""

INSERT_STATEMENTS = """
    INSERT INTO copies SELECT * FROM named WHERE id != 'x;y';
    INSERT INTO counts SELECT sensor, count(*) FROM measured GROUP BY sensor;
    INSERT INTO leaders SELECT * FROM top_two(TABLE named)
"""


@pytest.fixture
def declarations(tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)
    (tmp_path / "in").mkdir()
    return DDL_STATEMENTS.format(folder=tmp_path)


def test_script_updates_tables_across_restarts(spark, tmp_path, declarations):
    (tmp_path / "script.sql").write_text(declarations + INSERT_STATEMENTS)

    def run_script():
        cli.main(["sql", str(tmp_path / "script.sql"), str(tmp_path / "progress")])

    (tmp_path / "in" / "1.txt").write_text("a,1,-5\nx;y,1,1\nmalformed\n")
    run_script()
    assert collect_sorted(spark.table("leaders").where("id = 'a'")) == [
        ("a", 1, -5.0),
        ("a", 2, 0.0),
    ]
    (tmp_path / "in" / "2.txt").write_text("a,2,-7\nx;y,1,1\n")
    run_script()
    run_script()

    assert collect_sorted(spark.table("copies")) == [("a", -7.0), ("a", -5.0)]
    assert collect_sorted(spark.read.text(str(tmp_path / "copies")), "value") == [
        ("a;-5.0",),
        ("a;-7.0",),
    ]
    assert collect_sorted(spark.table("counts")) == [("a", 2)]
    assert collect_sorted(spark.table("counts_rejected")) == [("x;y", 2)]
    expected_leaders = [
        ("a", 1, -5.0),
        ("a", 2, -7.0),
        ("x;y", 1, 1.0),
        ("x;y", 2, 1.0),
    ]
    assert collect_sorted(spark.table("leaders")) == expected_leaders


@pytest.mark.parametrize(
    ("insert", "reason"),
    [
        ("copies SELECT id FROM named", "has the columns"),
        ("copies SELECT temperature, id FROM named", "has the columns"),
        (
            "counts SELECT id, avg(temperature) FROM named GROUP BY id",
            "has the columns",
        ),
        ("copies SELECT id, count(*) FROM named GROUP BY id", "can only append"),
        ("copies SELECT id, temperature FROM top_two(TABLE named)", "can only append"),
        ("counts SELECT id, 1 FROM named", "must aggregate"),
        (
            "counts SELECT id, count(*) FROM named GROUP BY id HAVING count(*) < 3",
            "only select",
        ),
        (
            "counts SELECT id, count(*) FROM top_two(TABLE named) GROUP BY id",
            "only select",
        ),
        ("copies SELECT 'a', 1D", "reads no input"),
        ("measured SELECT * FROM measured", "declared output"),
    ],
)
def test_invalid_insert_is_rejected_before_any_write(
    spark, tmp_path, declarations, insert, reason
):
    script = (
        f"{declarations} {INSERT_STATEMENTS.splitlines()[-1]}; INSERT INTO {insert}"
    )
    with pytest.raises(ValueError, match=reason):
        SqlScript(spark, script, str(tmp_path / "progress")).run()
    assert [entry.name for entry in tmp_path.iterdir()] == ["in"]


def test_sql_windows_append_finalized_rows_and_flush_at_end_of_input(
    deploy, tiny_slices
):
    job = deploy(
        SqlWindows,
        delay_s=1,
        tumble_sql="""SELECT bigint(window.start) AS start, max(temperature) AS highest
                      FROM file_readings GROUP BY window(ts, '1 minute')""",
        over_sql="""select seq, sum(temperature) over (partition by id order by ts, seq
                        rows between 1 preceding and current row) as total from file_readings""",
    )
    job.run(lines(1, ("a", 58, 1), ("a", 60, 2), ("a", 59, 4), ("a", 57, 8)))
    assert job.read("tumble") == []
    assert job.read("over") == [(1, 1.0), (3, 5.0)]
    job.run(lines(5, ("a", 61, 16), ("a", 59, 32)))
    assert job.read("tumble") == [(0, 8.0)]

    job.run(final=True)
    assert job.read("tumble") == [(0, 8.0), (60, 16.0)]
    assert job.read("over") == [(1, 1.0), (2, 6.0), (3, 5.0), (5, 18.0)]
    assert job.read("late", "seq", "in_tumble", "in_over") == [
        (4, True, False),
        (6, False, False),
    ]


def test_sql_windows_compute_watermark_once_per_reading(spark, deploy, monkeypatch):
    evaluation_count = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def count_evaluation(max_event_time_s):
        evaluation_count.add(1)
        return max_event_time_s

    def track_event_time_spy(readings, batch):
        tracked_df = steps.track_event_time(readings, batch)
        return tracked_df.withColumn(
            "newest_s", count_evaluation.asNondeterministic()("newest_s")
        )

    monkeypatch.setattr(sql_windows, "track_event_time", track_event_time_spy)
    job = deploy(SqlWindows)
    job.run(lines(1, ("a", 20, 1), ("a", 1, 2), ("a", 21, 3)), final=True)
    assert job.read("late", "seq") == [(2,)]
    assert evaluation_count.value == 3


def test_sql_windows_report_buffered_late_reading_only_once(deploy):
    # Synthetic edge cases: an empty id, a duplicated late line, a malformed line and a null line.
    edge_cases = (
        lines(1, ("", 8, 1)) + lines(2, ("", 1, 4)) * 2 + lines(3, ("garbled",))
    )
    job = deploy(SqlWindows)
    job.run([*edge_cases, (4, "gateway.txt", 4, None)])
    job.run(lines(5, ()), final=True)
    assert job.read("late", "seq", "in_tumble", "in_over") == [(2, True, False)] * 2
    assert job.read("tumble", "seq", "id", "id_cnt", "temp_avg") == [(1, "", 3, 3.0)]
    assert job.read("over", "seq", "id_cnt") == [(1, 1)]


@pytest.mark.parametrize(
    "query",
    [
        {"tumble_sql": "SELECT id, count(*) FROM file_readings GROUP BY id"},
        {
            "over_sql": "SELECT count(*) OVER (PARTITION BY id ORDER BY ts) FROM file_readings"
        },
    ],
)
def test_query_without_bounded_window_is_rejected(deploy, query):
    with pytest.raises(ValueError, match="query must"):
        deploy(SqlWindows, **query).job()


def test_sql_tables_deduplicate_messages_and_expose_only_published_output(
    spark, deploy
):
    job = deploy(ForwardSensor, sensor_id="a,b", delimiter=";")
    first_batch = messages(1, ("a,b;0;1",), ("other;0;2",))
    job.run(first_batch * 2)
    job.run(first_batch + messages(3, ("a,b;0;4e-4",)))
    job.deliver(messages(4, ("a,b;0;5",)))
    assert collect_sorted(spark.table("forwarded_table")) == [
        ("a,b", 0.0004, 3),
        ("a,b", 1.0, 1),
    ]

    stream_writer = spark.sql("SELECT seq FROM topic_table").writeStream.format(
        "memory"
    )
    stream_writer.queryName("followed").trigger(
        availableNow=True
    ).start().awaitTermination()
    assert collect_sorted(spark.table("followed")) == [(1,), (2,), (3,), (4,)]
