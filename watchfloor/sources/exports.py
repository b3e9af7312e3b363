"""CSV exports and Parquet snapshots that are superseded by each new run.

Each run writes a new numbered directory under the output path, which becomes current once the write has
committed. Readers never see partial output, a failed run leaves the previous one current, and nothing under
the caller's path is deleted. A CSV export consists of files with headers, whose names sort in row order.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, call_function, col, count, lit

from watchfloor.functions.times import format_utc
from watchfloor.operators.frames import observed
from watchfloor.sources.alarm_csv import CSV_DIALECT
from watchfloor.sources.files import (
    SUCCESS_MARKER_OPTIONS,
    finished_subfolders,
    list_names,
)
from watchfloor.sources.tables import create_parquet_writer

# Export schemas expected by downstream consumers.
EVENT_EXPORT_SCHEMA = "event_id string, camera_id string, start string, end string, alarm_count bigint, alarm_types string"
ANOMALY_EXPORT_SCHEMA = (
    "camera_id string, prior_30d_events bigint, recent_7d_events bigint, prior_daily_rate string, "
    "recent_daily_rate string, rate_ratio string, reason string"
)

_RUN_DIR_PATTERN = re.compile(r"run-(\d+)")


class ExportResult(NamedTuple):
    """The output directory of a CSV export run and the row count observed during the write."""

    folder: str
    rows: int


def get_latest_run_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed run."""
    runs = [
        name
        for name in finished_subfolders(spark, path)
        if _RUN_DIR_PATTERN.fullmatch(name)
    ]
    if not runs:
        raise FileNotFoundError(f"{path} holds no complete output")
    return f"{path}/{runs[-1]}"


def _get_next_run_path(spark: SparkSession, path: str) -> str:
    run_numbers = [
        int(match[1])
        for match in map(_RUN_DIR_PATTERN.fullmatch, list_names(spark, path))
        if match
    ]
    return f"{path}/run-{max(run_numbers, default=0) + 1:08d}"


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a DataFrame as a new Parquet snapshot."""
    create_parquet_writer(df).save(_get_next_run_path(df.sparkSession, path))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(get_latest_run_path(spark, path))


def write_csv(df: DataFrame, path: str) -> str:
    """Write a DataFrame as CSV in row order and return the run directory. Strings are not trimmed or altered."""
    run_path = _get_next_run_path(df.sparkSession, path)
    df.write.options(**SUCCESS_MARKER_OPTIONS).csv(
        run_path, emptyValue="", lineSep="\n", **CSV_DIALECT
    )
    return run_path


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the latest committed run of a CSV export."""
    return read_export_run(spark, get_latest_run_path(spark, path), schema)


def read_export_run(spark: SparkSession, run_path: str, schema: str) -> DataFrame:
    """Read one run of a CSV export, returning empty fields as empty strings."""
    return spark.read.csv(
        run_path,
        schema,
        multiLine=True,
        lineSep="\n",
        enforceSchema=False,
        **CSV_DIALECT,
    ).fillna("")


def export_events(events: DataFrame, path: str) -> ExportResult:
    """Write sorted, numbered events with UTC timestamps and comma-separated alarm types."""
    timestamp_cols = format_utc("start_ts").alias("start"), format_utc("end_ts").alias(
        "end"
    )
    alarm_types = array_join("alarm_types", ",").alias("alarm_types")
    return _write_export(
        events.select(
            "event_id", "camera_id", *timestamp_cols, "alarm_count", alarm_types
        ),
        path,
    )


def export_anomalies(anomalies: DataFrame, path: str) -> ExportResult:
    """Write flagged cameras sorted by ``camera_id``. ``rate_ratio`` is empty for a new spike."""
    rates = (
        _format_four_decimals(name).alias(name)
        for name in ("prior_daily_rate", "recent_daily_rate", "rate_ratio")
    )
    formatted = anomalies.select(
        "camera_id", "prior_30d_events", "recent_7d_events", *rates, "reason"
    )
    return _write_export(formatted.orderBy("camera_id"), path)


def _write_export(df: DataFrame, path: str) -> ExportResult:
    observed_df, observation = observed(df, rows=count("*"))
    return ExportResult(write_csv(observed_df, path), observation.get["rows"])


def _format_four_decimals(col_name: str) -> Column:
    """Round the double's exact value half-even to four decimals; ``format_string`` would round its decimal text up."""
    return call_function("format_number", col(col_name), lit("0.0000"))
