"""Helpers for comparing results and for building small inputs."""

import json
import math
import os
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MESSAGE_SCHEMA = """
    message_id bigint, topic string, arrived_at timestamp_ntz, message_key string,
    payload string, avro_payload binary
"""
LINE_SCHEMA = """
    record_id bigint, feed string, file_name string, file_date date, line_no int, body string
"""
START = datetime(2024, 3, 1)

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


class Interrupted(Exception):
    """Raised to simulate a failure partway through a job."""


def interrupt(*_):
    """Raise ``Interrupted``. Used as a stub for a failing step."""
    raise Interrupted


def data_folder(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def local(path: str) -> Path:
    """Convert a workspace URI to a local filesystem path."""
    return Path(path.removeprefix("file:"))


def day(number: int) -> date:
    """Return the given day of March 2024."""
    return date(2024, 3, number)


def make_df(spark: SparkSession, schema: str, values: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow so that no task needs a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_message_log(
    spark: SparkSession,
    *messages: tuple,
    first_id: int = 1,
    ids: Iterable[int] | None = None,
) -> DataFrame:
    """Build a message log from ``(topic, minutes after START, payload)``. Dicts become JSON."""
    records = []
    for message_id, (topic, minutes, payload) in zip(ids or count(first_id), messages):
        payload_fields = (
            (None, payload)
            if isinstance(payload, bytes)
            else (to_json_if_dict(payload), None)
        )
        records.append(
            (
                message_id,
                topic,
                START + timedelta(minutes=minutes),
                None,
                *payload_fields,
            )
        )
    return make_df(spark, MESSAGE_SCHEMA, records)


def make_landing_records(
    spark: SparkSession, *lines: tuple, first_id: int = 1
) -> DataFrame:
    """Build landing records from ``(feed, day of March, body)``. Dicts become JSON."""
    records = [
        (
            record_id,
            feed,
            f"{feed}_{number}",
            day(number),
            record_id,
            to_json_if_dict(body),
        )
        for record_id, (feed, number, body) in enumerate(lines, start=first_id)
    ]
    return make_df(spark, LINE_SCHEMA, records)


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls last, selecting only ``columns`` if given."""
    records = map(tuple, (result.select(*columns) if columns else result).collect())
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, allowing for rounding error in floating-point sums."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert math.isclose(a, b, rel_tol=1e-11) if both_floats else a == b, (
                actual_row,
                expected_row,
            )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result's schema and rows match a DuckDB query over ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result.collect(), expected.fetchall())


def physical_plan(result: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string, before or after execution."""
    return result._jdf.queryExecution().executedPlan().toString()


def to_json_if_dict(content: dict | str | None) -> str | None:
    """Serialize a dict to JSON and return any other value unchanged."""
    return json.dumps(content) if isinstance(content, dict) else content


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6g}" for value in row if isinstance(value, float)]
