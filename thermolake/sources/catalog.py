"""Temporary SQL views over text files, Kafka topics and external tables."""

from __future__ import annotations

import io
from collections.abc import Mapping
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession

from thermolake import settings
from thermolake.functions.columns import quote_sql_string
from thermolake.sources.files import read_readings, stream_lines
from thermolake.sources.records import (
    COMMA,
    RECORD_COLUMNS,
    TAB,
    parse_message_readings,
    parse_readings,
)


def register_file_table(
    spark: SparkSession, name: str, path: str, delimiter: str = TAB
) -> None:
    """Register temporary views over the valid records in a directory of delimited text files.

    ``name`` is a batch view of the existing files. ``<name>_feed`` is a streaming view that also
    picks up files added later.
    """
    read_readings(spark, path, delimiter).select(
        *RECORD_COLUMNS
    ).createOrReplaceTempView(name)
    lines_df = stream_lines(spark, path, settings.get_bytes_per_batch(spark))
    readings_df = parse_readings(lines_df, "line", delimiter).select(*RECORD_COLUMNS)
    readings_df.createOrReplaceTempView(f"{name}_feed")


def register_topic_table(
    name: str, messages_df: DataFrame, delimiter: str = COMMA
) -> None:
    """Register temporary views over a topic's valid payloads and their sequence numbers.

    ``name`` is deduplicated on ``seq``. ``<name>_feed`` keeps duplicates, for jobs that handle
    redeliveries themselves and so need no streaming deduplication state.
    """
    readings_df = parse_message_readings(messages_df, delimiter).select(
        *RECORD_COLUMNS, "seq"
    )
    readings_df.createOrReplaceTempView(f"{name}_feed")
    readings_df.dropDuplicates(["seq"]).createOrReplaceTempView(name)


def register_external_table(
    spark: SparkSession,
    name: str,
    provider: str,
    options: Mapping[str, str],
    columns_ddl: str = "",
) -> None:
    """Register a temporary view over any Spark data source, for SQL reads and inserts.

    For the ``jdbc`` provider the options are ``url``, ``dbtable``, ``user`` and ``password``, and
    ``columns_ddl`` is omitted because the database supplies the schema.
    """
    schema = f"({columns_ddl})" if columns_ddl else ""
    options_sql = ", ".join(
        f"{quote_sql_string(key)} {quote_sql_string(value)}"
        for key, value in options.items()
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {name} {schema} USING {provider} OPTIONS ({options_sql})"
    )


def explain_query(df: DataFrame) -> str:
    """Return the query's schema and formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.printSchema()
        df.explain("formatted")
    return buffer.getvalue()
