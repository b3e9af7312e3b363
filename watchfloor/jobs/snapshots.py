"""The snapshot job: run all operational reports and save their results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from watchfloor.functions.times import Instant
from watchfloor.operators import reports
from watchfloor.operators.frames import stack
from watchfloor.operators.response_times import dispatch_percentiles
from watchfloor.schemas import RELATIONAL_TABLES
from watchfloor.session import run_concurrently
from watchfloor.sources.exports import read_snapshot, write_snapshot
from watchfloor.sources.tables import validate_schema, read_tables

# Default reporting periods, as half-open intervals.
TOP_SITES_PERIOD = ("2026-06-01", "2026-06-22")
ACTIVITY_PERIOD = ("2026-06-07", "2026-06-22")

# The schemas that downstream consumers of the snapshots rely on.
REPORT_SCHEMAS = {
    "top_sites": (
        "site_id bigint, customer_id bigint, customer_name string, site_name string, region string, "
        "alarm_count bigint"
    ),
    "rolling_false_alarm_rate": (
        "camera_id bigint, camera_name string, alarm_date date, rolling_false_alarms_7d bigint, "
        "rolling_dispositions_7d bigint, false_alarm_rate_7d double, previous_week_false_alarm_rate_7d double, "
        "week_over_week_change double, is_week_over_week_change_gt_50pct boolean"
    ),
    "dispatch_percentiles": (
        "customer_id bigint, customer_name string, dispatched_alarm_count bigint, valid_dispatch_count bigint, "
        "invalid_negative_dispatch_count bigint, p50_dispatch_seconds double, p95_dispatch_seconds double"
    ),
    "unconfirmed_cameras": (
        "camera_id bigint, camera_name string, site_id bigint, site_name string, customer_id bigint, "
        "customer_name string"
    ),
    "camera_activity": "camera_id bigint, camera_name string, recent_alarms bigint, recent_false_alarms bigint",
}


def snapshot_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    top_sites_period: tuple[Instant, Instant] = TOP_SITES_PERIOD,
    activity_period: tuple[Instant, Instant | None] = ACTIVITY_PERIOD,
) -> DataFrame:
    """Overwrite each report's Parquet snapshot under ``output_dir`` and return the row and column counts."""
    sites, cameras, alarms, dispositions, predictions = read_tables(
        spark, data_dir, *RELATIONAL_TABLES
    )
    builders = {
        "top_sites": partial(
            reports.top_sites, alarms, cameras, sites, *top_sites_period
        ),
        "rolling_false_alarm_rate": partial(
            reports.rolling_false_alarm_rate, alarms, dispositions, cameras
        ),
        "dispatch_percentiles": partial(
            dispatch_percentiles, dispositions, alarms, cameras, sites
        ),
        "unconfirmed_cameras": partial(
            reports.unconfirmed_cameras,
            predictions,
            alarms,
            dispositions,
            cameras,
            sites,
        ),
        "camera_activity": partial(
            reports.camera_activity, alarms, dispositions, cameras, *activity_period
        ),
    }

    def save_report(name: str) -> DataFrame:
        report = builders[name]()
        path = f"{output_dir}/{name}"
        validate_schema(name, report.schema, REPORT_SCHEMAS[name])
        write_snapshot(report, path)
        snapshot = read_snapshot(spark, path)
        return snapshot.agg(
            lit(name).alias("report_name"),
            count("*").alias("row_count"),
            lit(len(snapshot.columns)).alias("column_count"),
        )

    return stack(
        run_concurrently(spark, *(partial(save_report, name) for name in builders))
    )
