"""Operational reports on sites, cameras, operators and prediction models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchfloor.functions.times import Instant
from watchfloor.jobs.snapshots import (
    ACTIVITY_PERIOD,
    TOP_SITES_PERIOD,
    snapshot_reports,
)
from watchfloor.operators import predictions, reports, response_times
from watchfloor.sources.tables import read_table, read_tables
from watchfloor.sources.workspace import create_scratch_dir


def top_sites(
    spark: SparkSession,
    data_dir: str,
    start: Instant = TOP_SITES_PERIOD[0],
    end: Instant = TOP_SITES_PERIOD[1],
    limit: int = 10,
) -> DataFrame:
    """Return the sites with the most alarms in a period."""
    return reports.top_sites(
        *read_tables(spark, data_dir, "alarms", "cameras", "sites"), start, end, limit
    )


def camera_activity(
    spark: SparkSession,
    data_dir: str,
    start: Instant = ACTIVITY_PERIOD[0],
    end: Instant | None = ACTIVITY_PERIOD[1],
) -> DataFrame:
    """Count alarms and false alarms for every camera in a period."""
    return reports.camera_activity(
        *read_tables(spark, data_dir, "alarms", "dispositions", "cameras"), start, end
    )


def camera_activity_open_ended(
    spark: SparkSession, data_dir: str, start: Instant = ACTIVITY_PERIOD[0]
) -> DataFrame:
    """Count alarms and false alarms for every camera from `start` onward."""
    return camera_activity(spark, data_dir, start, end=None)


def approx_active_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active cameras per day and over trailing 7- and 30-day windows."""
    return reports.active_cameras(read_table(spark, data_dir, "alarms"))


def daily_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dispositioned alarms and false alarms per camera and day, including zero counts."""
    return reports.daily_dispositions(
        *read_tables(spark, data_dir, "alarms", "dispositions", "cameras")
    )


def rolling_false_alarm_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 7-day false-alarm rate and its week-over-week change per camera and day."""
    return reports.rolling_false_alarm_rate(
        *read_tables(spark, data_dir, "alarms", "dispositions", "cameras")
    )


def unconfirmed_cameras(
    spark: SparkSession, data_dir: str, days: int = 14
) -> DataFrame:
    """Return cameras with model predictions but no recent true alarm."""
    tables = read_tables(
        spark,
        data_dir,
        "model_predictions",
        "alarms",
        "dispositions",
        "cameras",
        "sites",
    )
    return reports.unconfirmed_cameras(*tables, days)


def camera_health_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per camera with its anomaly flag, activity, false-alarm trend and unconfirmed flag."""
    tables = read_tables(
        spark,
        data_dir,
        "model_predictions",
        "alarms",
        "dispositions",
        "cameras",
        "sites",
    )
    return reports.camera_scorecard(*tables, *ACTIVITY_PERIOD)


def report_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the five standard reports, and return the size of each snapshot."""
    return snapshot_reports(
        spark, data_dir, output_dir or create_scratch_dir(spark, "snapshots")
    )


def dispatch_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 95th percentile of dispatch time per customer."""
    tables = read_tables(spark, data_dir, "dispositions", "alarms", "cameras", "sites")
    return response_times.dispatch_percentiles(*tables)


def operator_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's workload and the exact median and 95th percentile of their time to acknowledge."""
    return response_times.operator_response_times(
        *read_tables(spark, data_dir, "dispositions", "alarms")
    )


def peak_waiting_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak backlog of unacknowledged alarms, for staffing decisions."""
    return response_times.daily_peak_backlog(
        *read_tables(spark, data_dir, "alarms", "dispositions")
    )


def prediction_outcome_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of predicted classes against operator outcomes for each model version."""
    return predictions.confusion_matrix(
        *read_tables(spark, data_dir, "model_predictions", "dispositions")
    )


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the false and true alarms that would be suppressed at each false-alarm confidence threshold."""
    return predictions.sweep_confidence_thresholds(
        *read_tables(spark, data_dir, "model_predictions", "dispositions")
    )


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of model versions on the alarms that both scored."""
    return predictions.compare_versions(
        *read_tables(spark, data_dir, "model_predictions", "dispositions")
    )
