"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import os
from datetime import datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeyard.records import RecordKind
from tapeyard.session import BUCKET_BYTES, MERGE_BYTES, REWRITE_BYTES, TASK_ROWS
from tapeyard.sources.files import Folder

ZONE = "Asia/Shanghai"
# Low size thresholds that force small inputs through the code paths for very large inputs.
HUGE_INPUT_SETTINGS = {
    TASK_ROWS.name: 25,
    REWRITE_BYTES.name: 0,
    MERGE_BYTES.name: 0,
    BUCKET_BYTES.name: 18_000,
}
TABLES = [
    *(
        f"{kind}_{table}"
        for kind in ("bar", "tick")
        for table in ("data", "feed", "overview")
    ),
    *(
        "import_lines",
        "load_requests",
        "delete_requests",
        "exchanges",
        "trading_sessions",
    ),
]


class Stopped(Exception):
    """Simulates the application being interrupted mid-operation."""


def stop(*_arguments, **_options):
    raise Stopped


def list_data_files(folder: Folder) -> set[Path]:
    return set(Path(folder.path).rglob("*.parquet"))


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def parse_time(clock: str) -> datetime:
    """Parse an ISO string as a wall-clock datetime. The date defaults to 2024-01-02."""
    return datetime.fromisoformat(clock if "-" in clock else f"2024-01-02 {clock}")


def parse_instant(clock: str) -> datetime:
    """Parse `clock` as a timezone-aware datetime in the store's time zone."""
    return parse_time(clock).replace(tzinfo=ZoneInfo(ZONE))


def record(kind: RecordKind, clock: str, **values) -> dict:
    """Build a valid record with required numeric fields set to 1, applying `values` as overrides."""
    string_defaults = {
        "symbol": "000001",
        "exchange": "XA",
        "interval": "1m",
        "name": "",
    }
    return (
        {name: string_defaults.get(name, 1.0) for name in kind.required}
        | {"datetime": parse_time(clock)}
        | values
    )


def sent(kind: RecordKind, seq: int, clock: str, **values) -> dict:
    """Build a valid feed row, in its own batch unless `values` overrides `batch_id`."""
    envelope = {
        "seq": seq,
        "batch_id": seq,
        "is_stream": False,
        "datetime": parse_instant(clock),
    }
    return record(kind, clock, **(envelope | values))


def create_arrow_table(rows: list[dict], schema: StructType | str) -> pa.Table:
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))


def create_df(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return spark.createDataFrame(create_arrow_table(rows, spark_schema), spark_schema)


def values(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns).collect()), key=_sort_key)


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB against views of a snapshot's tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(folder) / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, column order and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns_floats_last = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return sorted(
        zip(*(column.to_pylist() for column in columns_floats_last)), key=_sort_key
    )


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
