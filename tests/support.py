"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchfloor.schemas import SCHEMAS
from watchfloor.session import run_concurrently

NOON = datetime(2026, 6, 20, 12, tzinfo=timezone.utc)
MICROSECOND = 1e-6
DAY = 86400


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp offset by ``seconds`` from noon UTC on 2026-06-20."""
    return NOON + timedelta(seconds=seconds)


def create_arrow_table(schema: str, records) -> pa.Table:
    """Create an Arrow table from tuples. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record, strict=True)) for record in records],
        arrow_schema,
    )


def create_df(spark: SparkSession, schema: str, records) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, records))


def write_tables(folder: Path, **records_by_table: list[tuple]) -> str:
    """Write every table in ``SCHEMAS`` to ``folder`` as Parquet. Unspecified tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, records_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def create_alarms_df(
    spark: SparkSession, seconds_by_camera: dict[int, list[float]]
) -> DataFrame:
    """Create an alarms DataFrame with sequential IDs in input order, starting at 1."""
    camera_offsets = [
        (camera_id, offset)
        for camera_id, offsets in seconds_by_camera.items()
        for offset in offsets
    ]
    return create_df(
        spark,
        "alarms",
        [
            (n, camera_id, timestamp_at(s), "motion")
            for n, (camera_id, s) in enumerate(camera_offsets, 1)
        ],
    )


def make_payload(
    alarm_id: str, seconds: float = 0, camera_id: str = "CAM-1", **overrides
) -> dict:
    """Build a valid JSON alarm payload, then apply ``overrides``, which may make it invalid."""
    base_fields = {
        "alarm_id": alarm_id,
        "camera_id": camera_id,
        "timestamp": timestamp_at(seconds).isoformat(),
    }
    return {**base_fields, "alarm_type": "motion", **overrides}


def make_write_request(request_id: int, body: dict | list) -> tuple:
    """Build a single or bulk request record, received ``request_id`` seconds after ``NOON``."""
    return (
        request_id,
        timestamp_at(request_id),
        "/alarms/bulk" if isinstance(body, list) else "/alarms",
        json.dumps(body),
    )


def collect_ordered(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order. Timestamps are timezone-aware."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    return list(zip(*(column.to_pylist() for column in result.columns)))


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sorted(
        collect_ordered(result, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, within floating-point tolerance."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, sql: str, data_dirs: list[str]
) -> None:
    """Check a query against reference SQL on all data directories concurrently, each in a separate session."""

    def check_dataset(folder: str) -> None:
        try:
            assert_matches_sql(query(spark.newSession(), folder), folder, sql)
        except Exception as error:
            error.add_note(f"tables: {folder}")
            raise

    run_concurrently(
        spark, *(partial(check_dataset, data_dir) for data_dir in data_dirs)
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return found == wanted
