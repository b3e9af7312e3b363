"""The review job: group the alarm CSV, then compute daily event counts for flagged cameras from the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from watchfloor.functions.times import parse_zoned_timestamp
from watchfloor.jobs.grouping import group_alarms
from watchfloor.operators.anomalies import daily_events_for_flagged_cameras
from watchfloor.operators.events import DEFAULT_GAP_SECONDS
from watchfloor.operators.frames import (
    collect_timestamp_literals,
    with_column_evaluated_once,
)
from watchfloor.sources.exports import (
    ANOMALY_EXPORT_SCHEMA,
    EVENT_EXPORT_SCHEMA,
    read_export_run,
)


def review_anomalies(
    spark: SparkSession,
    input_path: str,
    events_path: str,
    anomalies_path: str,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
) -> DataFrame:
    """Run the grouping job and count daily events per flagged camera from the output folders it reports.

    Reading that run's own folders keeps the counts consistent with what its consumers see, even after a later run.
    """
    report = group_alarms(spark, input_path, events_path, anomalies_path, gap_seconds)
    events_folder, anomalies_folder = report.select(
        "events_folder", "anomalies_folder"
    ).first()
    (latest,) = collect_timestamp_literals(report, F.max("max_timestamp"))
    events = read_export_run(spark, events_folder, EVENT_EXPORT_SCHEMA)
    parsed_events = with_column_evaluated_once(
        events, "start_ts", parse_zoned_timestamp(col("start"))
    )
    return daily_events_for_flagged_cameras(
        parsed_events,
        read_export_run(spark, anomalies_folder, ANOMALY_EXPORT_SCHEMA),
        latest=latest,
    )
