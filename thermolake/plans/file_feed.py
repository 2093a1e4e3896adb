"""Jobs that process lines from gateway files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermolake.batch_jobs import StrictLoad
from thermolake.folders import new_scratch_path
from thermolake.functions.columns import quote_sql_string
from thermolake.operators.routing import union_labelled
from thermolake.sources.records import RECORD_COLUMNS
from thermolake.sources.tables import LINES, STORED_COUNTS
from thermolake.streaming import aggregates, changelogs, files, rolling, windows
from thermolake.streaming.replay import ReplayRunner, run_replay
from thermolake.streaming.sql_script import SqlScript
from thermolake.streaming.sql_windows import SqlWindows

EXPORT_SCRIPT = """
    CREATE TABLE sensor_input (id STRING, epoch_s BIGINT, temperature DOUBLE)
        USING lines OPTIONS (path {lines});
    CREATE TABLE file_output (id STRING, temperature DOUBLE)
        USING csv OPTIONS (path {file_output}, delimiter ';');
    CREATE TABLE count_output (id VARCHAR(32) NOT NULL, cnt BIGINT NOT NULL)
        USING parquet OPTIONS (path {count_output}, key 'id');
    CREATE TABLE top_output (id STRING, temp_rank INT, temperature DOUBLE)
        USING parquet OPTIONS (path {top_output}, key 'id, temp_rank');

    INSERT INTO file_output SELECT id, temperature FROM sensor_input;
    INSERT INTO count_output SELECT id, count(*) FROM sensor_input GROUP BY id;
    INSERT INTO top_output SELECT id, temp_rank, temperature FROM top_two(TABLE sensor_input);
"""


def file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each line as a typed reading or a quarantined record with its rejection reason."""
    records_df = files.read_validated_records(
        run_replay(spark, data_dir, files.IngestLines)
    )
    return records_df.select("seq", "status", *RECORD_COLUMNS)


def file_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files, rejecting any that contain a malformed line, and return the load report."""
    job = StrictLoad(new_scratch_path(spark, "strict-load"))
    job.run(LINES.read(spark, data_dir))
    return job.result()


def file_rolling_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the running minimum record and latest timestamp per reading for ids starting with s1."""
    return run_replay(spark, data_dir, rolling.RollingMinimum).read("minima")


def file_to_text_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both text exports across a job restart and return their lines."""
    job = run_replay(spark, data_dir, files.ExportText, deliveries=2)
    return union_labelled(
        "folder", {name: job.read(name) for name in ("tsv", "records")}
    )


def file_to_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each reading as a JSON document and read the collection back."""
    documents_df = run_replay(spark, data_dir, files.ExportDocuments).read("documents")
    return documents_df.toDF("id", "timestamp_text", "temperature_text")


def file_to_latest_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the last temperature sent by each sensor in a key-value hash."""
    return run_replay(spark, data_dir, aggregates.LatestIntoHash).read("hash")


def file_to_semicolon_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ids and temperatures as semicolon-delimited CSV and read them back."""
    return run_replay(spark, data_dir, files.ExportTemperatures).read("temperatures")


def file_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of retractions and additions for each sensor's reading count."""
    return run_replay(spark, data_dir, changelogs.CountChangelog).read("changes")


def file_count_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each sensor's reading count as a JSON document and return the parsed counts."""
    return run_replay(spark, data_dir, aggregates.CountIntoDocuments).read("counts")


def file_count_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reading counts into a copy of the stored count table across a job restart."""
    runner = ReplayRunner(spark, data_dir, aggregates.CountIntoTable, deliveries=2)
    runner.job.sinks["counts"].initialize(STORED_COUNTS.read(spark, data_dir))
    return runner.run().read("counts")


def file_sensor_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select sensor s1's temperatures and processing times using expression strings."""
    return run_replay(spark, data_dir, files.LookUpSensor).read("temperatures")


def file_sensor_lookup_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select sensor s1's temperatures and processing times using SQL."""
    return run_replay(spark, data_dir, files.LookUpSensor, use_sql=True).read(
        "temperatures"
    )


def file_tumbling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ten-second tumbling window statistics per sensor with a two-second watermark delay."""
    return run_replay(spark, data_dir, windows.TumblingStats).read("windows")


def file_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream three-reading moving averages in event time with a two-second watermark delay."""
    return run_replay(spark, data_dir, windows.MovingAverage).read("averages")


def file_id_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash code and tagged form of each reading's id."""
    return run_replay(spark, data_dir, files.DescribeIds).read("ids")


def file_id_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each reading into one row per underscore-separated word in its id."""
    return run_replay(spark, data_dir, files.SplitIds).read("words")


def file_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean temperature as a streaming aggregate."""
    return run_replay(spark, data_dir, aggregates.AverageTemperatures).read("averages")


def file_top_two_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's two highest temperatures as a streaming aggregate."""
    return run_replay(spark, data_dir, aggregates.TopTwoTemperatures).read("ranks")


def sql_insert_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate one append-only and two keyed tables with a SQL script, then read them by name."""
    work_dir = new_scratch_path(spark, "sql-script")
    target_tables = ("file_output", "count_output", "top_output")
    folders = {
        "lines": LINES.location(spark, data_dir),
        **{name: work_dir / name for name in target_tables},
    }
    quoted_paths = {
        name: quote_sql_string(folder.path) for name, folder in folders.items()
    }
    SqlScript(
        spark, EXPORT_SCRIPT.format(**quoted_paths), (work_dir / "progress").path
    ).run()
    return union_labelled("target", {name: spark.table(name) for name in target_tables})


def sql_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query ten-second tumbling windows and three-row window frames in SQL across a job restart."""
    job = run_replay(spark, data_dir, SqlWindows, deliveries=2)
    return union_labelled("kind", {name: job.read(name) for name in ("tumble", "over")})
