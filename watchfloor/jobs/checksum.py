"""Compute a checksum of an alarm CSV's trailing-window counts, for comparing runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from watchfloor.operators.frames import observed
from watchfloor.operators.ordered import first_rows
from watchfloor.operators.raw_alarms import filter_valid_alarms
from watchfloor.operators.trailing import DEFAULT_WINDOW_SECONDS, checksum
from watchfloor.sources.alarm_csv import read_timestamped_alarms
from watchfloor.sources.workspace import materialize_as_table

_FILE_ORDER_COLUMNS = ["file_no", "line_no"]


def recent_count_checksum(
    spark: SparkSession,
    csv_path: str,
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
    limit: int = 0,
) -> DataFrame:
    """Return a single row with ``rows_processed``, ``rows_rejected`` and ``checksum``.

    Rows are rejected if they are malformed or lack a timezone-aware timestamp.
    Only the first ``limit`` input rows are counted; 0 means no limit.
    """
    if window_seconds < 0 or limit < 0:
        raise ValueError(
            f"window and limit must not be negative, got {window_seconds} and {limit}"
        )
    records = read_timestamped_alarms(
        spark, csv_path, columns=("alarm_id", "timestamp", "camera_id")
    )
    input_df, totals = records.rows, {
        "rows_processed": records.accepted,
        "rows_rejected": records.rejected,
    }
    if limit:
        count_exprs = {
            "rows_processed": F.count("alarm_ts"),
            "rows_rejected": F.count("reason"),
        }
        limited_df, observation = observed(
            first_rows(input_df, _FILE_ORDER_COLUMNS, limit), **count_exprs
        )
        input_df, totals = materialize_as_table(limited_df), observation.get
    checksum_df = checksum(
        filter_valid_alarms(input_df), window_seconds, _FILE_ORDER_COLUMNS
    )
    return checksum_df.select(
        *(lit(count).cast("long").alias(name) for name, count in totals.items()),
        "checksum",
    )
