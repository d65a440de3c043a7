"""Test helpers for building input tables, querying them with DuckDB and comparing results."""

from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cellcast.runtime import create_local_df
from cellcast.sources.tables import TABLE_SCHEMAS

FEED_START = datetime(2024, 2, 20, tzinfo=UTC)

_DEFAULT_READING = {
    "geohash": "qp02z1",
    "day_no": 48,
    "clock": "7:0",
    "demand": 0.5,
    "roadtype": "Street",
    "numberoflanes": "2",
    "largevehicles": "Allowed",
    "landmarks": "No",
    "temperature": "20",
    "weather": "Sunny",
}


def make_reading(row_index: int, **overrides) -> dict:
    """Build a reading from the default values and ``overrides``."""
    return {"row_index": row_index, **_DEFAULT_READING, **overrides}


def make_message(
    message_id: int, row_index: int, minute: float = 0, **overrides
) -> dict:
    """Build a feed message received ``minute`` minutes after ``FEED_START``."""
    received_at = FEED_START + timedelta(minutes=minute)
    return {
        "message_id": message_id,
        "received_at": received_at,
        **make_reading(row_index, **overrides),
    }


def append_rows(data_dir: Path | str, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a table in ``data_dir`` as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        append_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual = actual_df.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    left, right = (
        table.sort_by([(name, "ascending") for name in sort_columns]).to_pandas(
            integer_object_nulls=True
        )
        for table in (actual, expected)
    )
    for name in actual.column_names:
        is_float = pa.types.is_floating(actual[name].type)
        pd.testing.assert_series_equal(
            left[name], right[name], check_exact=not is_float, rtol=1e-9, atol=1e-12
        )


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate an expression over the ``value`` column and return the results in input order."""
    df = create_local_df(spark, enumerate(values), f"position int, value {data_type}")
    return [result for _, result in sorted(df.select("position", expression).collect())]


def index_by_key(table: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dict indexed by a unique key. Composite keys are tuples."""
    rows = table.collect()
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def read_csv_parts(path: Path) -> pd.DataFrame:
    """Read a directory of CSV part files into one pandas DataFrame, in file name order."""
    parts = [
        pd.read_csv(part, float_precision="round_trip")
        for part in sorted(path.glob("part-*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def plan_of(table: DataFrame, mode: str = "simple") -> str:
    """Return the query plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as stdout:
        table.explain(mode)
    return stdout.getvalue()
