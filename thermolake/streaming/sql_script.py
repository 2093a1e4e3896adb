"""Run SQL scripts that define tables and populate them from streaming sources::

    CREATE TABLE sensor_input (id STRING, epoch_s BIGINT, temperature DOUBLE)
        USING text OPTIONS (path 'gateways');
    CREATE TABLE counts (id VARCHAR(32) NOT NULL, cnt BIGINT)
        USING parquet OPTIONS (path 'out/counts', key 'id');
    INSERT INTO counts SELECT id, count(*) FROM sensor_input GROUP BY id;

*Input* tables specify ``USING text`` for text files or ``USING lines`` for numbered lines in
Parquet; malformed lines are skipped. *Output* tables specify ``USING parquet``, ``csv`` or ``json``
and are append-only, except for Parquet tables with a ``key``. Input and CSV tables accept a
``delimiter`` option.

Spark parses and runs all queries. In addition to Spark's built-in functions, queries can call
those in :mod:`thermolake.functions.ids` and select from ``top_two(TABLE <input>)``, which returns
the top two ``(id, temp_rank, temperature)`` rows per sensor. Other statements, such as view
definitions, are passed to Spark unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StringType, StructField, StructType, VarcharType

from thermolake import settings
from thermolake.folders import Folder
from thermolake.functions.ids import register_id_functions
from thermolake.sinks.base import FolderSink, Sink, satisfies_constraints
from thermolake.sinks.keyed import KeyedTable
from thermolake.sinks.logs import AppendLog, CsvLog, JsonLog
from thermolake.sources.files import stream_lines
from thermolake.sources.records import COMMA, RECORD_COLUMNS, TAB, parse_readings
from thermolake.sources.tables import LINES
from thermolake.streaming.job import MicroBatchJob, run_concurrently
from thermolake.streaming.state import MicroBatch
from thermolake.streaming.steps import update_top_two

_STRING_LITERAL = r"'(?:\\.|[^'\\])*'"
_SQL_TOKEN = re.compile(
    rf"""(?s){_STRING_LITERAL}|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/|."""
)
_CREATE_TABLE = re.compile(
    r"(?is)CREATE\s+TABLE\s+(\w+)\s*\((.*?)\)\s*USING\s+(\w+)\s+OPTIONS\s*\((.*)\)"
)
_OPTION = re.compile(rf"(?s)(\w+)\s*=?\s*({_STRING_LITERAL})")
_INSERT = re.compile(r"(?is)INSERT\s+INTO\s+(\w+)\s+(.*)")
_TOP_TWO = re.compile(r"(?i)\btop_two\s*\(\s*TABLE\s+(\w+)\s*\)")

_RANKS_VIEW = "changed_top_two"
_RANKS_SCHEMA = "id STRING, temp_rank INT, temperature DOUBLE"

_PROJECTION_OPERATORS = ("Project", "SubqueryAlias", "View")

# A numeric value can be inserted into a column of the same type or any type listed after it.
_NUMERIC_WIDENING_ORDER = ("tinyint", "smallint", "int", "bigint", "float", "double")


class SqlScript:
    """Run each ``INSERT`` in a script as a streaming job checkpointed under ``progress``.

    The whole script is validated before anything is written. Each output is registered as a view
    with the same name. Rows that violate its ``VARCHAR`` or ``NOT NULL`` constraints are available
    in ``<name>_rejected``.
    """

    def __init__(self, spark: SparkSession, script: str, progress: str) -> None:
        self.spark, self.progress = spark, progress
        self.tables: dict[str, _OutputTable] = {}
        self.jobs: dict[str, _InsertJob] = {}
        register_id_functions(spark)
        for statement in _split_statements(script):
            if create_match := _CREATE_TABLE.fullmatch(statement):
                self._declare(*create_match.groups())
            elif insert_match := _INSERT.fullmatch(statement):
                self._plan_insert(*insert_match.groups())
            else:
                spark.sql(statement)

    def run(self, restarts: int = 0) -> None:
        """Run all inserts on the available input, then stop."""
        self._for_each_job(lambda job: job.run(restarts=restarts))

    def serve(self, interval: str, restarts: int = 0) -> None:
        """Run all inserts continuously, triggering every ``interval`` (e.g. ``"1 minute"``)."""
        self._for_each_job(lambda job: job.serve(interval, restarts))

    def _for_each_job(self, func: Callable[[_InsertJob], None]) -> None:
        run_concurrently(self.spark, func, self.jobs.values())

    def _declare(self, name: str, schema_ddl: str, fmt: str, options_sql: str) -> None:
        option_exprs = (
            f"{value} AS {key.lower()}" for key, value in _OPTION.findall(options_sql)
        )
        options = (
            self.spark.sql("VALUES (0)").selectExpr(*option_exprs).collect()[0].asDict()
        )
        if "path" not in options or options.keys() - {"path", "key", "delimiter"}:
            raise ValueError(
                f"{name} needs a path, and besides takes only a key and a delimiter"
            )
        if fmt.lower() in ("text", "lines"):
            _read_source(
                self.spark, schema_ddl, fmt.lower(), options
            ).createOrReplaceTempView(name)
        else:
            table = _OutputTable.of(
                self.spark, name.lower(), schema_ddl, fmt.lower(), options
            )
            self.tables[table.name] = table
            table.declare()

    def _plan_insert(self, name: str, query: str) -> None:
        table = self.tables.get(name.lower())
        if table is None or table.name in self.jobs:
            raise ValueError(
                f"{name} must be a declared output, and have only one insert"
            )
        top_two_match = _TOP_TWO.search(query)
        if top_two_match:
            query = _TOP_TWO.sub(_RANKS_VIEW, query, count=1)
            self.spark.createDataFrame([], _RANKS_SCHEMA).createOrReplaceTempView(
                _RANKS_VIEW
            )
        result = self.spark.sql(query)
        if not (top_two_match or result.isStreaming):
            raise ValueError(f"the insert into {name} reads no input")
        operators = [
            op for op in _get_plan_operators(result) if op not in _PROJECTION_OPERATORS
        ]
        emits_updates = bool(top_two_match) or "Aggregate" in operators
        table.check_insert(result.schema, emits_updates)
        if emits_updates and (
            len(operators) > 1 if top_two_match else operators[0] != "Aggregate"
        ):
            # A row that no longer matches a filter would remain in the table with stale values.
            raise ValueError(
                f"the insert into {name} can only select from its updating result"
            )

        source = (
            self.spark.table(top_two_match[1]).select("id", "temperature")
            if top_two_match
            else result
        )
        paths = table.sink.folder.path, f"{self.progress}/{table.name}"
        job = _InsertJob(
            self.spark, source, *paths, table=table, of_ranks=top_two_match and query
        )
        self.jobs[table.name] = job


@dataclass(frozen=True)
class _OutputTable:
    name: str
    columns: str
    sink: FolderSink
    rejected: FolderSink | None

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        name: str,
        schema_ddl: str,
        fmt: str,
        options: dict[str, str],
    ) -> _OutputTable:
        schema = StructType.fromDDL(schema_ddl)
        sink_schema = StructType(
            [StructField(c.name, _varchar_to_string(c.dataType)) for c in schema]
        )
        key_cols = re.findall(r"\w+", options.get("key", ""))
        allowed_formats = ("parquet",) if key_cols else ("parquet", "csv", "json")
        if fmt not in allowed_formats or not set(key_cols) <= set(sink_schema.names):
            raise ValueError(
                f"{name} must use one of {allowed_formats}, and a key among its columns"
            )

        def create_sink(path: str) -> FolderSink:
            table_dir = Folder(spark, path)
            sink_ddl = sink_schema.toDDL()
            if key_cols:
                return KeyedTable(table_dir, sink_ddl, key_cols)
            if fmt == "csv":
                return CsvLog(table_dir, sink_ddl, options.get("delimiter", COMMA))
            return (JsonLog if fmt == "json" else AppendLog)(table_dir, sink_ddl)

        path = options["path"].rstrip("/")
        rejected_sink = (
            None if schema == sink_schema else create_sink(f"{path}-rejected")
        )
        return cls(name, schema_ddl, create_sink(path), rejected_sink)

    def declare(self) -> None:
        self.sink.read().createOrReplaceTempView(self.name)
        if self.rejected:
            self.rejected.read().createOrReplaceTempView(f"{self.name}_rejected")

    def check_insert(self, query_schema: StructType, emits_updates: bool) -> None:
        actual = _get_type_names(query_schema)
        expected = _get_type_names(self.sink.schema)
        if len(actual) != len(expected) or not all(
            map(_is_assignable, actual, expected)
        ):
            raise ValueError(
                f"{self.name} has the columns {expected}, but its insert gives {actual}"
            )
        if emits_updates and not self.sink.accepts_updates:
            raise ValueError(
                f"the insert would update {self.name}, which can only append"
            )
        if self.sink.accepts_updates and not emits_updates:
            raise ValueError(
                f"the insert into {self.name} must aggregate to one row per key"
            )

    def typed(self, df: DataFrame) -> DataFrame:
        """Rename and cast columns by position to match the table schema."""
        return df.toDF(*self.sink.schema.names).to(self.sink.schema)


@dataclass(kw_only=True)
class _InsertJob(MicroBatchJob):
    """Write a streaming query's result, or the result of ``of_ranks`` on its per-sensor top two."""

    table: _OutputTable
    of_ranks: str | None

    feed = LINES
    output_mode = "update"
    needs_order = False

    def outputs(self, output_dir: Folder) -> dict[str, Sink]:
        sinks = {"rows": self.table.sink, "rejected": self.table.rejected}
        return {name: sink for name, sink in sinks.items() if sink}

    def declare_tables(self) -> None:
        self.table.declare()

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        if self.of_ranks:
            update_top_two(df, batch).createOrReplaceTempView(_RANKS_VIEW)
            df = df.sparkSession.sql(self.of_ranks)
        df, sink = self.table.typed(df), self.table.sink
        if self.table.rejected or sink.accepts_updates:
            df = batch.hold(df)
        if (
            sink.accepts_updates
            and df.groupBy(*sink.key).count().where("count > 1").count()
        ):
            raise ValueError(
                f"the insert into {self.table.name} gives several rows for one key"
            )
        is_valid = satisfies_constraints(self.table.columns)
        batch.write("rows", df.where(is_valid))
        if self.table.rejected:
            batch.set_aside("rejected", df.where(~is_valid))


def _split_statements(script: str) -> Iterator[str]:
    """Split a script on unquoted semicolons, stripping comments but preserving query hints."""
    statement = ""
    for token in [*_SQL_TOKEN.findall(script), ";"]:
        if token != ";":
            is_comment = token.startswith(("--", "/*")) and not token.startswith("/*+")
            statement += " " if is_comment else token
        elif statement := statement.strip():
            yield statement
            statement = ""


def _read_source(
    spark: SparkSession, schema_ddl: str, fmt: str, options: dict[str, str]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    max_bytes = settings.get_bytes_per_batch(spark)
    if _get_type_names(schema) != ["string", "bigint", "double"]:
        raise ValueError("an input has three columns: a STRING, a BIGINT and a DOUBLE")
    lines = (stream_lines if fmt == "text" else LINES.stream)(
        spark, options["path"], max_bytes
    )
    readings = parse_readings(
        lines.select("line"), "line", options.get("delimiter", TAB)
    )
    return readings.select(*RECORD_COLUMNS).toDF(*schema.names)


def _get_plan_operators(df: DataFrame) -> list[str]:
    """Return the operator names in the analyzed logical plan, from root to leaves."""
    plan = df._jdf.queryExecution().analyzed().treeString()
    return re.findall(r"(?m)^\W*(\w+)", plan)


def _get_type_names(schema: StructType) -> list[str]:
    return [field.dataType.simpleString() for field in schema]


def _varchar_to_string(data_type: DataType) -> DataType:
    return StringType() if isinstance(data_type, VarcharType) else data_type


def _is_assignable(given: str, wanted: str) -> bool:
    can_widen = (
        given in _NUMERIC_WIDENING_ORDER
        and wanted in _NUMERIC_WIDENING_ORDER[_NUMERIC_WIDENING_ORDER.index(given) :]
    )
    return can_widen or given in (wanted, "void")
