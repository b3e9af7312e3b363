"""The screening job: separate well-formed alarm CSV records from lines with malformed quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchfloor.functions.csv_text import MAX_FIELD_LENGTH
from watchfloor.operators.frames import stack
from watchfloor.session import run_concurrently
from watchfloor.sources.alarm_csv import get_raw_column_mapping
from watchfloor.sources.csv_records import read_csv
from watchfloor.sources.exports import read_snapshot, write_snapshot

_LOCATION_COLUMNS = ["file", "line_no", "line_count"]


def screen_alarm_csv(
    spark: SparkSession,
    input_path: str,
    records_path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
    max_field: int = MAX_FIELD_LENGTH,
) -> DataFrame:
    """Write two snapshots: the fields of valid records, and a quarantine with the ``text`` of each malformed line.

    Returns the ``file``, ``line_no``, ``line_count`` and ``reason`` of every record in both. Together they cover each
    non-empty, non-header line exactly once. Timestamps and field counts are not validated. The quarantine defaults
    to a sibling of ``records_path``. With ``strict``, a malformed line fails the job before anything is written.
    """
    quarantine_path = quarantine_path or f"{records_path.rstrip('/')}-quarantine"
    column_mapping = get_raw_column_mapping()
    is_valid = col("reason").isNull()
    records = read_csv(spark, input_path, column_mapping, max_field=max_field)
    if strict:
        records.stop_if_rejected()
    run_concurrently(
        spark,
        lambda: write_snapshot(
            records.rows.filter(is_valid).select(
                *_LOCATION_COLUMNS, *column_mapping.values()
            ),
            records_path,
        ),
        lambda: write_snapshot(
            records.rows.filter(~is_valid).select(*_LOCATION_COLUMNS, "reason", "text"),
            quarantine_path,
        ),
    )
    return stack(
        read_snapshot(spark, path) for path in (records_path, quarantine_path)
    ).select(*_LOCATION_COLUMNS, "reason")
