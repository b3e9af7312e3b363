"""Queries that detect anomalies in camera event rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchfloor.functions.times import Instant
from watchfloor.jobs.grouping import summarize_run
from watchfloor.operators import anomalies, baselines
from watchfloor.operators.anomalies import (
    PRIOR_EVENTS_COL,
    RECENT_EVENTS_COL,
    ComparisonPeriods,
)
from watchfloor.operators.events import event_spans
from watchfloor.operators.raw_alarms import parse_alarms
from watchfloor.operators.upserts import upsert_events
from watchfloor.plans.inputs import logged_payloads
from watchfloor.sources import exports
from watchfloor.sources.tables import read_table, read_tables
from watchfloor.sources.workspace import materialize, create_scratch_dir

_ANOMALY_COLUMNS = [PRIOR_EVENTS_COL, RECENT_EVENTS_COL, "rate_ratio", "reason"]


def event_rates(
    spark: SparkSession,
    data_dir: str,
    recent_days: int = 7,
    prior_days: int = 30,
    anchor: Instant | None = None,
) -> DataFrame:
    """Compute each camera's event count and daily rate for the recent and prior periods."""
    alarms = read_table(spark, data_dir, "alarms")
    return anomalies.event_rates_from_alarms(
        alarms, anchor, ComparisonPeriods(recent_days, prior_days)
    )


def flag_anomalies(
    spark: SparkSession,
    data_dir: str,
    min_events: int = 5,
    high: float = 2.0,
    low: float = 0.5,
) -> DataFrame:
    """Return cameras with an anomalous event rate in the last seven days, with their site and customer where known."""
    cameras, sites = read_tables(spark, data_dir, "cameras", "sites")
    return (
        anomalies.flag_anomalies(event_rates(spark, data_dir), min_events, high, low)
        .join(cameras, "camera_id", "left")
        .join(sites, "site_id", "left")
        .select("camera_id", "site_id", "customer_id", *_ANOMALY_COLUMNS)
    )


def export_anomalies(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Detect anomalous cameras in the raw alarms, export them to CSV and read the export back."""
    path = path or create_scratch_dir(spark, "anomalies")
    _, anomalies_df = _events_and_anomalies(
        parse_alarms(read_table(spark, data_dir, "raw_alarms"))
    )
    exports.export_anomalies(anomalies_df, path)
    return exports.read_export(spark, path, exports.ANOMALY_EXPORT_SCHEMA)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the grouping job's summary metrics for the raw alarms without writing its exports."""
    raw_df = read_table(spark, data_dir, "raw_alarms")
    return summarize_run(raw_df, *_events_and_anomalies(parse_alarms(raw_df)))


def ingested_camera_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous cameras in the ingestion store after upserting all logged requests, including corrections."""
    upserted_df = upsert_events(
        read_table(spark, data_dir, "alarm_events"), logged_payloads(spark, data_dir)
    )
    _, anomalies_df = _events_and_anomalies(
        upserted_df.withColumnRenamed("event_ts", "alarm_ts")
    )
    return anomalies_df.select("camera_id", *_ANOMALY_COLUMNS)


def _events_and_anomalies(alarms: DataFrame) -> tuple[DataFrame, DataFrame]:
    events_df = materialize(event_spans(alarms))
    return events_df, anomalies.flag_anomalies(anomalies.event_rates(events_df))


def anomaly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the anomaly rule, returning the cameras it would have flagged at each past midnight."""
    rates_df = anomalies.rates_at_midnights(read_table(spark, data_dir, "alarms"))
    return anomalies.flag_anomalies(rates_df).select(
        "anchor_date", "camera_id", *_ANOMALY_COLUMNS
    )


def seasonal_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each camera's last seven days against its day-of-week baseline, with lower and upper bounds."""
    return baselines.seasonal_scores(read_table(spark, data_dir, "alarms"))


def event_rate_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of the main change point in each camera's daily event rate."""
    return baselines.change_points(read_table(spark, data_dir, "alarms"))


def clipped_event_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each camera's baseline daily event count, using sigma clipping to exclude spikes."""
    return baselines.sigma_clipped_baselines(read_table(spark, data_dir, "alarms"))
