"""Group alarms from a CSV into numbered events, and export the events and anomalous cameras."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from watchfloor.functions.numbers import total
from watchfloor.operators.anomalies import flag_anomalies, event_rates_at_anchor
from watchfloor.operators.events import (
    DEFAULT_GAP_SECONDS,
    numbered_events_with_latest_ts,
)
from watchfloor.operators.frames import scalar_aggregate
from watchfloor.operators.raw_alarms import rejected_rows, filter_valid_alarms
from watchfloor.session import run_concurrently
from watchfloor.sources.alarm_csv import CSV_COLUMNS, read_timestamped_alarms
from watchfloor.sources.exports import (
    ExportResult,
    export_anomalies,
    export_events,
    write_csv,
)


def group_alarms(
    spark: SparkSession,
    input_path: str,
    events_path: str,
    anomalies_path: str,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the grouping job, overwriting previous outputs, and return a summary row like :func:`summarize_run`.

    Counts are collected while reading the input and writing the exports. The row also includes ``events_folder``,
    ``anomalies_folder`` and ``quarantine_folder``, which contain only this run's rows as plain CSV with headers.

    Records that are malformed or lack a timezone-aware timestamp are written with their file and line number to
    ``quarantine_path``, which defaults to a sibling directory of ``events_path``. With ``strict``, the job instead
    fails on the first such record, before anything is written.
    """
    quarantine_path = quarantine_path or f"{events_path.rstrip('/')}-quarantine"
    records = read_timestamped_alarms(spark, input_path, strict=strict)
    rejected_df = rejected_rows(records.rows).withColumnRenamed(
        "timestamp_text", "timestamp"
    )

    def sessionize_and_export() -> tuple[Column, ExportResult, ExportResult]:
        events, latest_ts = numbered_events_with_latest_ts(
            filter_valid_alarms(records.rows), gap_seconds
        )
        return latest_ts, *run_concurrently(
            spark,
            lambda: export_events(events, events_path),
            lambda: export_anomalies(
                flag_anomalies(event_rates_at_anchor(events, latest_ts)), anomalies_path
            ),
        )

    (latest_alarm_ts, event_export, anomaly_export), quarantine_folder = (
        run_concurrently(
            spark,
            sessionize_and_export,
            lambda: write_csv(
                rejected_df.select(*CSV_COLUMNS, "reason", "file", "line_no", "text"),
                quarantine_path,
            ),
        )
    )
    counts = {
        "alarms_read": records.accepted,
        "alarms_rejected": records.rejected,
        "events_written": event_export.rows,
        "anomalies_written": anomaly_export.rows,
    }
    folders = {
        "events": event_export.folder,
        "anomalies": anomaly_export.folder,
        "quarantine": quarantine_folder,
    }
    return spark.sql("VALUES (1)").select(
        *(lit(count).cast("long").alias(name) for name, count in counts.items()),
        latest_alarm_ts.alias("max_timestamp"),
        *(lit(folder).alias(f"{name}_folder") for name, folder in folders.items()),
    )


def summarize_run(
    input_df: DataFrame, events: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Return one row of run totals. Each valid input row belongs to exactly one event, so the rest were rejected."""
    totals = events.agg(
        total("alarm_count").alias("alarms_read"),
        F.count("*").alias("events_written"),
        F.max("end_ts").alias("max_timestamp"),
    )
    return totals.select(
        "alarms_read",
        (scalar_aggregate(input_df, F.count("*")) - col("alarms_read")).alias(
            "alarms_rejected"
        ),
        "events_written",
        scalar_aggregate(anomalies, F.count("*")).alias("anomalies_written"),
        "max_timestamp",
    )
