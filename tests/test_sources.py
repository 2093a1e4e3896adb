import os
from itertools import groupby

from tests.building import JobHarness, create_df, collect_sorted
from tests.comparing import assert_matches_sql
from thermolake.plans import text, typed_feeds
from thermolake.sinks.live import CatalogTable
from thermolake.sources import catalog, recording
from thermolake.sources.tables import TICKS
from thermolake.streaming.files import ExportTemperatures, NumberLines
from thermolake.streaming.playback import TickPlayback
from thermolake.streaming.topics import QueryDeclaredTables


def test_ticks_are_delivered_once_and_in_order_across_a_restart(spark, awkward_tables):
    result_df = typed_feeds.tick_replay_source(spark, awkward_tables)
    assert_matches_sql(
        result_df.drop("batch_no"), awkward_tables, "SELECT * FROM sensor_ticks"
    )
    batch_ids = [
        batch_id for _, batch_id in collect_sorted(result_df, "seq", "batch_no")
    ]
    assert [batch_id for batch_id, _ in groupby(batch_ids)] == [0, 1, 2]


def test_playback_preserves_batch_size_across_files_and_row_groups(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 3)
    configure("parquet.block.size", 1)
    source, output, checkpoint = (
        str(tmp_path / name) for name in ("in", "out", "progress")
    )
    recording.record(
        create_df(spark, TICKS.schema, [(-n, "a", n, 1.0) for n in range(1000)]), source
    )
    job = TickPlayback(spark, source, output, checkpoint, rows_per_batch=450)
    job.run()
    delivered = collect_sorted(job.read("ticks"), "seq", "batch_no")
    assert delivered == [(n - 999, n // 450) for n in range(1000)]


def test_lines_are_numbered_across_splits_files_and_restarts(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 200)
    job = JobHarness(spark, tmp_path, NumberLines)
    contents = {
        "b": [f"é{n}" for n in range(200)],
        "a": ["", "x" * 500, ""],
        "c": ["last"],
    }
    for mtime, (name, lines) in enumerate(contents.items()):
        (job.source / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
        os.utime(job.source / name, (mtime, mtime))
        if name != "b":
            job.run()

    numbered_lines = [
        (name, *line)
        for name, lines in contents.items()
        for line in enumerate(lines, 1)
    ]
    assert job.read("lines", "seq", "right(file_name, 1)", "line_no", "line") == [
        (seq, *row) for seq, row in enumerate(numbered_lines, 1)
    ]


def test_char_count_reads_text_directory(spark, tmp_path):
    (tmp_path / "a.txt").write_text("a🌡\n\n🌡 ", encoding="utf-8")
    assert collect_sorted(text.char_count(spark, str(tmp_path))) == [
        ("", 1),
        (" ", 1),
        ("a", 1),
        ("🌡", 2),
    ]


def test_declared_tables_share_schema_and_support_sql_queries(
    spark, tmp_path, text_files
):
    job = JobHarness(spark, tmp_path, QueryDeclaredTables, text_files=str(text_files))
    job.run([(1, 0, "a,7,8"), (1, 0, "a,7,8"), (2, 0, None)])
    (text_files / "later.txt").write_text("s1\t4\t5")
    job.run([(3, 0, "a,7,8")])

    assert job.read("records") == [
        ("file", "s1", None, 2.5),
        ("file", "s1", None, 4.0),
        ("file", "s1", None, 5.0),
        ("topic", "a", 7, 8.0),
        ("topic", "a", 7, 8.0),
    ]
    assert collect_sorted(spark.sql("SELECT count(*) FROM file_table")) == [(4,)]
    assert (
        spark.table("topic_table").drop("seq").dtypes
        == spark.table("file_table").dtypes
    )
    description = (job.output / "file-query.txt").read_text(encoding="utf-8")
    assert "temperature: double" in description
    assert "Scan text" in description


def test_job_inserts_into_registered_external_table(spark, tmp_path):
    table_dir = tmp_path / "it's here"
    table_dir.mkdir()
    options = {"path": str(table_dir), "sep": ";"}
    catalog.register_external_table(
        spark, "export", "csv", options, "temperature DOUBLE, id STRING"
    )
    sinks = {"temperatures": CatalogTable("export")}
    JobHarness(spark, tmp_path, ExportTemperatures, sinks=sinks).run(
        [(1, "f", 1, "s1\t7\t2.5")]
    )

    spark.catalog.refreshTable("export")
    assert collect_sorted(spark.table("export")) == [(2.5, "s1")]
    assert collect_sorted(spark.read.text(str(table_dir))) == [("2.5;s1",)]
