"""Helpers for comparing a DataFrame with a DuckDB reference query over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def query_tables(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that schema and rows match the query result, ignoring row order and float rounding."""
    actual = _normalised(df.toArrow())
    expected = _normalised(query_tables(data_dir, sql))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        _to_pandas(actual, floating=False),
        _to_pandas(expected, floating=False),
        check_exact=True,
    )
    pd.testing.assert_frame_equal(
        _to_pandas(actual, floating=True),
        _to_pandas(expected, floating=True),
        rtol=1e-12,
        atol=1e-8,
    )


def _normalised(table: pa.Table) -> pa.Table:
    def strip_tz(dtype: pa.DataType) -> pa.DataType:
        return pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype

    table = table.cast(
        pa.schema([(field.name, strip_tz(field.type)) for field in table.schema])
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _to_pandas(table: pa.Table, floating: bool) -> pd.DataFrame:
    names = [
        field.name
        for field in table.schema
        if pa.types.is_floating(field.type) == floating
    ]
    return table.select(names).to_pandas(
        types_mapper=None if floating else pd.ArrowDtype
    )
