"""Readers for the collector's alarm CSVs: large files that share the same header.

For directories of files with different headers, use :mod:`watchfloor.sources.drop_folder`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from watchfloor.operators.raw_alarms import normalize_timestamps
from watchfloor.sources.csv_records import CsvRecords, read_csv

# Alarm CSV columns, and the Spark CSV options for RFC 4180 quoting.
CSV_COLUMNS = ("alarm_id", "timestamp", "camera_id", "alarm_type")
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_raw_column_mapping(columns: Sequence[str] = CSV_COLUMNS) -> dict[str, str]:
    """Map CSV column names to their names in raw alarm tables."""
    return {name: "timestamp_text" if name == "timestamp" else name for name in columns}


def read_alarm_csv(
    spark: SparkSession, path: str, columns: Sequence[str] = CSV_COLUMNS
) -> DataFrame:
    """Read ``columns`` as strings, plus ``file_no`` and ``line_no``. Raise on a malformed record, citing its line."""
    column_mapping = get_raw_column_mapping(columns)
    records = read_csv(spark, path, column_mapping)
    records.stop_if_rejected()
    return records.rows.select("file_no", "line_no", *column_mapping.values())


def read_timestamped_alarms(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = CSV_COLUMNS,
    strict: bool = False,
) -> CsvRecords:
    """Read all records and parse ``alarm_ts``, rejecting those that are malformed or lack a zoned timestamp.

    With ``strict``, raise on the first rejected record instead.
    """
    records = read_csv(
        spark, path, get_raw_column_mapping(columns), check=normalize_timestamps
    )
    if strict:
        records.stop_if_rejected(coalesce("text", "timestamp_text"))
    return records
