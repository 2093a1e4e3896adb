"""Tests for the live connectors using stub clients. All addresses and credentials are fake."""

import json
import sqlite3
from contextlib import closing
from functools import partial
from tempfile import NamedTemporaryFile
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import UnsupportedOperationException

from tests.building import create_df, collect_sorted, write_rows
from thermolake.plans import connectors
from thermolake.sinks import live
from thermolake.sources.live import to_messages, resolve_source, build_topic_options
from thermolake.sources.tables import LINES, MESSAGES, TICKS
from thermolake.streaming.live import LiveConnectionConfig
from thermolake.streaming.topics import IngestTopic

COUNT_SCHEMA = "id STRING, cnt BIGINT"


@pytest.fixture
def journal(tmp_path):
    """Provide a file-backed call log for stub clients running inside Spark tasks."""
    log_dir = tmp_path / "journal"
    log_dir.mkdir()

    def record_call(*args):
        with NamedTemporaryFile("w", dir=log_dir, delete=False) as log_file:
            json.dump(args, log_file)

    def read_calls():
        return [json.loads(path.read_text()) for path in log_dir.iterdir()]

    return SimpleNamespace(note=record_call, calls=read_calls)


@pytest.fixture
def locations(tmp_path):
    (tmp_path / "source").mkdir()
    return {name: str(tmp_path / name) for name in ("source", "output", "progress")}


def test_ticks_are_upserted_into_sqlite_table(spark, tmp_path, locations):
    connect = partial(sqlite3.connect, str(tmp_path / "sensors.db"), timeout=60)
    config = LiveConnectionConfig(connect_database=connect, dialect=live.SQLITE)
    job = config.attach(spark, "table/sensor_temp", **locations)
    job.sinks["temperatures"].create("id TEXT NOT NULL, temp DOUBLE")
    batches = [
        [(1, "a", 0, 1.0), (2, "b'; --", 0, 2.0)],
        [(4, "a", 0, 4.0), (3, "a", 0, 3.0)],
    ]
    for batch_id, ticks in enumerate(batches):
        write_rows(tmp_path / "source" / f"{batch_id}.parquet", TICKS.schema, ticks)
        job.run()

    with closing(connect()) as connection:
        actual = connection.execute(
            "SELECT id, temp FROM sensor_temp ORDER BY id"
        ).fetchall()
    assert actual == [("a", 4.0), ("b'; --", 2.0)]


def test_mysql_upsert_quotes_all_identifiers():
    table = live.DatabaseTable(
        connect=None, table="plant.odd`name", rename={"cnt": "count"}
    )
    assert table.statement(["id", "cnt"]) == (
        "INSERT INTO `plant`.`odd``name` (`id`, `count`) VALUES (%s, %s) "
        "ON DUPLICATE KEY UPDATE `count` = VALUES(`count`)"
    )


def test_postgresql_upsert_specifies_conflict_key():
    table = live.DatabaseTable(connect=None, table="counts", dialect=live.POSTGRESQL)
    assert table.statement(["id", "cnt"]) == (
        'INSERT INTO "counts" ("id", "cnt") VALUES (%s, %s) '
        'ON CONFLICT ("id") DO UPDATE SET "cnt" = excluded."cnt"'
    )


def test_latest_temperatures_are_written_to_key_value_hash(
    spark, tmp_path, locations, journal
):
    record_call = journal.note

    def connect():
        return SimpleNamespace(
            hset=lambda name, mapping: record_call(name, mapping), close=lambda: None
        )

    lines = [(2, "f", 2, "a\t1\t4e-4"), (1, "f", 1, "a\t9\t7")]
    write_rows(tmp_path / "source" / "0.parquet", LINES.schema, lines)
    LiveConnectionConfig(connect_key_value=connect).attach(
        spark, "hash/sensor_temp", **locations
    ).run()
    assert journal.calls() == [["sensor_temp", {"a": "4.0E-4"}]]


@pytest.mark.parametrize("key", [None, "id"])
def test_documents_are_bulk_indexed_with_credentials(spark, journal, key):
    record_call = journal.note

    def post(url, body, headers):
        record_call(url, body.decode(), headers["Authorization"])
        return {"errors": False}

    headers = {"Authorization": "k"}
    index = live.DocumentIndex("https://search.invalid/", "sensor", key, headers, post)
    index.write(
        spark.range(1500, numPartitions=1).selectExpr("string(id) AS id"), batch=0
    )

    calls = journal.calls()
    lines = [json.loads(line) for _, body, _ in calls for line in body.splitlines()]
    urls_and_auth = [(url, auth_header) for url, _, auth_header in calls]
    assert urls_and_auth == [("https://search.invalid/_bulk", "k")] * 2
    assert sorted(int(document["id"]) for document in lines[1::2]) == list(range(1500))
    assert {action["index"]["_index"] for action in lines[::2]} == {"sensor"}
    assert len({action["index"].get("_id") for action in lines[::2]}) == (
        1500 if key else 1
    )
    assert index.accepts_updates == bool(key)


def test_rejected_document_fails_batch(spark):
    def post(url, body, headers):
        return {
            "errors": True,
            "items": [{"index": {}}, {"index": {"error": "disk full"}}],
        }

    index = live.DocumentIndex("https://search.invalid", "sensor", post=post)
    with pytest.raises(Py4JJavaError, match="disk full"):
        index.write(create_df(spark, COUNT_SCHEMA, [("a", 1)]), batch=0)


def test_kafka_options_include_bootstrap_servers_and_credentials():
    client_config = {"sasl.jaas.config": "made-up secret"}
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid",
        "kafka.sasl.jaas.config": "made-up secret",
    }
    topic = live.KafkaTopic("broker.invalid", "out", client_config)

    assert int(build_topic_options("broker.invalid")["maxOffsetsPerTrigger"]) > 0
    assert build_topic_options(
        "broker.invalid", group_id="g", client=client_config, messages_per_batch=9
    ) == {
        **common_options,
        "maxOffsetsPerTrigger": "9",
        **{"subscribe": "sensor", "startingOffsets": "latest", "kafka.group.id": "g"},
    }
    assert topic.options() == {**common_options, "topic": "out"}
    assert "secret" not in repr(topic) + repr(
        LiveConnectionConfig(broker_client=client_config)
    )


def test_kafka_records_convert_to_messages_and_back(spark):
    records_df = spark.sql(
        """SELECT partition, offset, timestamp_seconds(0) AS timestamp, binary(text) AS value
           FROM VALUES (0, 0L, 'é'), (1, 0L, 'b'), (0, 1L, NULL) AS t(partition, offset, text)"""
    )
    messages_df = to_messages(records_df)
    requests_df = live.KafkaTopic("broker.invalid", "out").requests(messages_df)

    assert (
        messages_df.drop("partition").dtypes
        == spark.createDataFrame([], MESSAGES.schema).dtypes
    )
    assert collect_sorted(requests_df, "string(headers[0].value)", "value") == [
        ("0", "é"),
        ("1", "b"),
        ("65536", None),
    ]


def test_lower_offset_in_another_partition_is_not_deduplicated(
    spark, tmp_path, locations
):
    schema = "partition BIGINT, offset BIGINT, timestamp TIMESTAMP, value STRING"
    records_df = spark.readStream.schema(schema).parquet(locations.pop("source"))
    job = IngestTopic(spark, to_messages(records_df), **locations)
    for partition, offset in enumerate([900, 5]):
        record = (partition, offset, 0, f"sensor_{partition},1,2")
        write_rows(tmp_path / "source" / f"{partition}.parquet", schema, [record])
        job.run()
    assert collect_sorted(job.read("readings"), "id") == [("sensor_0",), ("sensor_1",)]


def test_resolve_source_returns_stream_or_path_by_uri_scheme(spark):
    assert resolve_source(spark, "socket://text.invalid:7777").columns == ["line"]
    assert (
        resolve_source(spark, "hdfs://store.invalid/lines")
        == "hdfs://store.invalid/lines"
    )


def test_socket_route_is_planned_without_connecting(spark, locations):
    config = LiveConnectionConfig(socket=("text.invalid", 7777))
    job = config.attach(
        spark, "table/char_count", locations["output"], locations["progress"]
    )
    assert job.source.isStreaming
    assert job.transform(job.source).columns == ["token", "cnt"]


def test_catalog_table_upsert_requires_merge_support(spark):
    spark.sql(f"CREATE TABLE plain_counts ({COUNT_SCHEMA}) USING parquet")
    table = live.CatalogTable("plain_counts", key=["id"])
    assert table.accepts_updates
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        table.write(create_df(spark, COUNT_SCHEMA, [("a", 1)]), batch=0)


def test_console_sink_prints_label_and_rows(spark, capsys):
    live.ConsoleSink("late").write(
        create_df(spark, COUNT_SCHEMA, [("sensor_7", 1)]), batch=3
    )
    stdout = capsys.readouterr().out
    assert "late> batch 3, 1 rows" in stdout
    assert "sensor_7" in stdout


@pytest.fixture(scope="module")
def rehearsed(spark, awkward_tables):
    return connectors.live_connectors(spark, awkward_tables)


# ROUTES maps each route to its target prefix, the plan that defines its expected output, and the
# SQL expressions that extract each of that plan's columns from a request.
FIRST, SECOND = (f"from_json(request, 'ARRAY<STRING>')[{index}]" for index in (0, 1))
PARSE_REQUEST_SQL = (
    "from_json(request, 'id STRING, timestamp STRING, temperature STRING, cnt BIGINT')"
)
ROUTES = {
    "topic/sinktest": (
        "broker.invalid:9092/sinktest",
        "topic_to_record_topic",
        {"payload": "request"},
    ),
    "topic/kafka_sink": (
        "broker.invalid:9092/kafka_sink",
        "topic_filter_to_topic",
        {"payload": "request"},
    ),
    "table/sensor_temp": (
        "INSERT INTO `sensor_temp` (`id`, `temp`)",
        "tick_upsert_temperature WHERE id IN (SELECT id FROM sensor_ticks)",
        {"id": FIRST, "temperature": f"double({SECOND})"},
    ),
    "table/sensor_count": (
        "INSERT INTO `sensor_count` (`id`, `cnt`)",
        "file_count_to_documents WHERE length(id) <= 32",
        {"id": FIRST, "cnt": f"bigint({SECOND})"},
    ),
    "table/char_count": (
        "INSERT INTO `char_count` (`token`, `cnt`)",
        "char_count_stream",
        {"token": FIRST, "cnt": f"bigint({SECOND})"},
    ),
    "index/sensor": (
        "https://documents.invalid/_bulk",
        "file_to_json_documents",
        {
            "id": f"{PARSE_REQUEST_SQL}.id",
            "timestamp_text": f"{PARSE_REQUEST_SQL}.timestamp",
            "temperature_text": f"{PARSE_REQUEST_SQL}.temperature",
        },
    ),
    "index/sensor_table": (
        "https://documents.invalid/_bulk",
        "file_count_to_documents",
        {"id": f"{PARSE_REQUEST_SQL}.id", "cnt": f"{PARSE_REQUEST_SQL}.cnt"},
    ),
    "hash/sensor_temp": (
        "sensor_temp",
        "file_to_latest_hash",
        {"id": FIRST, "temperature_text": SECOND},
    ),
}
