"""Compare every query that has a SQL equivalent against DuckDB on typical, edge-case and empty tables."""

import json

import pytest

from tests.support import assert_query_matches_sql, get_data_dir, rows
from watchfloor.plans import (
    anomalies,
    anomalies_sql,
    archive,
    archive_sql,
    events,
    events_sql,
    models,
    models_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
)

QUERIES = [
    (events.sessionize, events_sql.EVENTS),
    (events.number_events, events_sql.LABELLED_ALARMS),
    (events.export_events, events_sql.EXPORTED_EVENTS),
    (events.incremental_event_grouping, events_sql.MERGED_EVENTS),
    (events.gap_threshold_sweep, events_sql.GAP_LIMIT_SWEEP),
    (events.learned_gap_thresholds, events_sql.LEARNED_GAP_LIMITS),
    (events.camera_idle_gaps, events_sql.IDLE_INTERVALS),
    (events.event_outcomes, events_sql.EVENT_OUTCOMES),
    (events.noise_reduction_by_site, events_sql.NOISE_REDUCTION),
    (events.site_incidents, events_sql.SITE_INCIDENTS),
    (events.co_firing_camera_pairs, events_sql.CO_OCCURRING_CAMERA_PAIRS),
    (events.co_firing_camera_groups, events_sql.CO_OCCURRING_CAMERA_GROUPS),
    (events.recent_counts, events_sql.RECENT_COUNTS),
    (events.recent_count_windows, events_sql.WINDOW_COUNTS),
    (events.false_alarm_rate_by_recent_count, events_sql.FALSE_ALARM_RATE_BY_BURST),
    (anomalies.event_rates, anomalies_sql.EVENT_RATES),
    (anomalies.flag_anomalies, anomalies_sql.ANOMALOUS_CAMERAS),
    (anomalies.export_anomalies, anomalies_sql.EXPORTED_ANOMALIES),
    (anomalies.run_summary, anomalies_sql.RUN_TOTALS),
    (anomalies.ingested_camera_anomalies, anomalies_sql.INGESTED_ANOMALIES),
    (anomalies.anomaly_backtest, anomalies_sql.ANOMALIES_AT_MIDNIGHTS),
    (anomalies.seasonal_anomaly_scores, anomalies_sql.SEASONAL_SCORES),
    (anomalies.event_rate_change_points, anomalies_sql.CHANGE_POINTS),
    (anomalies.clipped_event_baselines, anomalies_sql.CLIPPED_BASELINES),
    (reports.top_sites, reports_sql.TOP_SITES),
    (reports.camera_activity, reports_sql.ACTIVITY_IN_PERIOD),
    (reports.camera_activity_open_ended, reports_sql.ACTIVITY_SINCE),
    (reports.daily_dispositions, reports_sql.DAILY_DISPOSITIONS),
    (reports.rolling_false_alarm_rate, reports_sql.ROLLING_FALSE_ALARM_RATES),
    (reports.unconfirmed_cameras, reports_sql.UNCONFIRMED_CAMERAS),
    (reports.camera_health_scorecard, reports_sql.CAMERA_SCORECARD),
    (reports.report_snapshots, reports_sql.SNAPSHOT_SIZES),
    (reports.dispatch_percentiles, reports_sql.DISPATCH_PERCENTILES),
    (reports.operator_response_times, reports_sql.OPERATOR_RESPONSE_TIMES),
    (reports.peak_waiting_alarms, reports_sql.PEAK_ALARM_BACKLOG),
    (reports.prediction_outcome_matrix, reports_sql.CONFUSION_MATRIX),
    (reports.confidence_threshold_sweep, reports_sql.CONFIDENCE_THRESHOLDS),
    (reports.model_version_comparison, reports_sql.VERSION_COMPARISON),
    (archive.load_disposition_feed, archive_sql.MESSAGE_VALIDATION_RESULTS),
    (archive.write_disposition_history, archive_sql.LOADED_ARCHIVE),
    (archive.lookup_dispositions, archive_sql.LOOKUP_MATCHES),
    (archive.expire_dispositions, archive_sql.RETENTION_REPORT),
    (archive.archive_partition_comparison, archive_sql.PARTITION_COSTS),
    (archive.monthly_outcome_trend, archive_sql.MONTHLY_OUTCOMES),
    (quality.load_tables, quality_sql.TABLE_PROFILES),
    (quality.audit_constraints, quality_sql.CONSTRAINT_VIOLATIONS),
    (quality.normalize_timestamps, quality_sql.NORMALIZED_TIMESTAMPS),
    (quality.alarm_file_verdicts, quality_sql.FILE_VALIDATION_RESULTS),
    (quality.reconcile_csv_with_store, quality_sql.CSV_STORE_DIFFERENCES),
    (quality.metadata_key_profile, quality_sql.METADATA_KEYS),
    (quality.arrival_lateness_profile, quality_sql.LATENESS_PROFILE),
    (quality.profile_raw_alarms, quality_sql.RAW_PROFILE_BY_CAMERA),
    (models.confidence_calibration, models_sql.CALIBRATION_CURVES),
]

pytestmark = pytest.mark.usefixtures("only_scalable_plans")


@pytest.fixture
def folders(awkward_dir, empty_dir):
    return [get_data_dir("sf0.01"), awkward_dir, empty_dir]


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_sql(spark, folders, query, sql):
    assert_query_matches_sql(spark, query, sql, folders)
