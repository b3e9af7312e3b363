"""Queries that fit a model and return its output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchfloor.functions.times import Instant, timestamp_lit
from watchfloor.models import false_alarms, operator_effects
from watchfloor.models.calibration import calibrate_confidence
from watchfloor.models.forecast import forecast_week
from watchfloor.models.rhythms import cluster_profiles, hourly_profiles
from watchfloor.models.unusual_weeks import rank_unusual_cameras
from watchfloor.sources.tables import read_table, read_tables
from watchfloor.sources.workspace import materialize, create_scratch_dir

log = logging.getLogger(__name__)


def false_alarm_classifier(
    spark: SparkSession,
    data_dir: str,
    cut: Instant = "2026-06-07",
    model_path: str | None = None,
) -> DataFrame:
    """Train on dispositions before the cutoff, score alarms at or after it, and log evaluation metrics."""
    alarms, dispositions = read_tables(spark, data_dir, "alarms", "dispositions")
    alarms = materialize(false_alarms.with_burst_counts(alarms))
    model_path = model_path or create_scratch_dir(spark, "false-alarm-model")
    false_alarms.train(alarms, dispositions, cut, model_path)

    model = false_alarms.FalseAlarmModel(spark, model_path)
    scored = materialize(
        model.score(alarms.filter(col("alarm_ts") >= timestamp_lit(cut)))
    )
    log.info(
        "false-alarm model in %s: %s", model_path, model.evaluate(scored, dispositions)
    )
    return scored


def event_volume_forecast(
    spark: SparkSession, data_dir: str, first_date: Instant = "2026-06-17"
) -> DataFrame:
    """Forecast one week of daily event counts per camera, with prediction intervals."""
    return forecast_week(read_table(spark, data_dir, "alarms"), first_date)


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model version's confidence scores to the probability that operators agree with the prediction."""
    return calibrate_confidence(
        *read_tables(spark, data_dir, "model_predictions", "dispositions")
    )


def adjusted_operator_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each operator's false-alarm rate, adjusted for the cameras they handled."""
    return operator_effects.adjusted_operator_rates(
        *read_tables(spark, data_dir, "dispositions", "alarms")
    )


def camera_rhythm_clusters(
    spark: SparkSession, data_dir: str, centres_path: str | None = None
) -> DataFrame:
    """Cluster cameras into four groups by hourly activity profile."""
    profiles = hourly_profiles(read_table(spark, data_dir, "alarms"))
    return cluster_profiles(
        profiles, centres_path or create_scratch_dir(spark, "rhythm-centres")
    ).drop("profile")


def learned_camera_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cameras by anomaly score for the latest week, with feature attribution."""
    return rank_unusual_cameras(*read_tables(spark, data_dir, "alarms", "dispositions"))
