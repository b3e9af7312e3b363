"""Rank cameras by the anomaly score of their most recent week.

Five deviation features compare each camera-week with that camera's other weeks: volume, burstiness, and
the distributions of hours, alarm types and verdicts. A multivariate Gaussian is fitted to the historical
weeks of all cameras. The most recent week is scored by its Mahalanobis distance from that distribution.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
    xxhash64,
)

from watchfloor.functions.numbers import int_div, sum_where
from watchfloor.functions.times import DAY, micros_between, utc_date, utc_hour
from watchfloor.operators.events import event_starts
from watchfloor.operators.frames import collect_timestamp_literals, stack
from watchfloor.operators.ordered import with_global_row_number
from watchfloor.operators.verdicts import with_verdicts
from watchfloor.sources.workspace import materialize

WEEK = 7 * DAY

_DISTRIBUTION_FEATURES = ("seasonality", "type_mix", "verdicts")
DEVIATION_FEATURES = ("volume", "burstiness", *_DISTRIBUTION_FEATURES)

# Historical weeks beyond this distance are excluded from the refit. It is the square root of the 99.9th
# percentile of the chi-square distribution with five degrees of freedom.
_OUTLIER_DISTANCE = 4.53

# Added to the covariance diagonal so that a zero-variance feature doesn't make every distance infinite.
_VARIANCE_FLOOR = 0.05


def rank_unusual_cameras(alarms: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Return each camera's ``anomaly_score``, 1-based ``anomaly_rank`` and most anomalous feature (``main_factor``).

    Uses the full alarm history and ranks every camera with at least one alarm.
    """
    features = materialize(_weekly_deviations(alarms, dispositions))
    history = features.filter((col("week") > 0) & (col("other_length") > 0))
    mean, covariance = _fit_gaussian(
        history.filter(
            _mahalanobis_distance(*_fit_gaussian(history)) <= _OUTLIER_DISTANCE
        )
    )

    abs_z_scores = [
        struct(
            (F.abs(col(name) - float(feature_mean)) / float(stddev)).alias("size"),
            lit(name).alias("name"),
        )
        for name, feature_mean, stddev in zip(
            DEVIATION_FEATURES, mean, np.sqrt(covariance.diagonal())
        )
    ]
    scored = features.filter(col("week") == 0).select(
        "camera_id",
        _mahalanobis_distance(mean, covariance).alias("anomaly_score"),
        greatest(*abs_z_scores)["name"].alias("main_factor"),
        col("events").alias("last_week_events"),
        "usual_weekly_events",
    )
    return with_global_row_number(
        scored.orderBy(desc("anomaly_score"), "camera_id"), "anomaly_rank"
    )


def _weekly_deviations(alarms: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Compute the deviation features per camera and ``week``.

    Weeks are numbered backwards from the latest alarm overall (week 0) to the camera's first alarm. Each week
    is compared with a leave-one-out baseline of historical weeks, which never includes week 0.
    """
    (latest,) = collect_timestamp_literals(alarms, F.max("alarm_ts"))
    starts = event_starts(alarms).withColumn(
        "week", int_div(micros_between("start_ts", latest), WEEK)
    )
    event_counts = starts.groupBy("camera_id", "week").agg(F.count("*").alias("events"))
    labelled_alarms = with_verdicts(alarms, dispositions).withColumn(
        "week", int_div(micros_between("alarm_ts", latest), WEEK)
    )
    total_cols = ("length", "events", "alarms")
    weekly_stats = (
        stack(
            [
                event_counts,
                _distribution_log_ratios(labelled_alarms),
                _observed_weeks(alarms, latest),
            ]
        )
        .groupBy("camera_id", "week")
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in (*total_cols, *_DISTRIBUTION_FEATURES)
            )
        )
        .withColumns(
            {
                f"other_{name}": _sum_over_other_weeks(name, "camera_id")
                for name in total_cols
            }
        )
    )

    event_count, alarm_count, other_events, other_alarms = map(
        col, ("events", "alarms", "other_events", "other_alarms")
    )
    baseline_rate = coalesce(
        try_divide(other_events, col("other_length") / WEEK), lit(0.0)
    )
    expected = baseline_rate * col("length") / WEEK
    alarms_per_event = (alarm_count + 1) / (event_count + 1)
    baseline_per_event = (other_alarms + 1) / (other_events + 1)

    def distribution_deviation(name: str) -> Column:
        # Square root of the G statistic, scaled down because alarms within an event aren't independent.
        deviance = 2 * (
            col(name) - alarm_count * log((alarm_count + 1) / (other_alarms + 1))
        )
        return sqrt(greatest(deviance / alarms_per_event, lit(0.0))).alias(name)

    return weekly_stats.select(
        "camera_id",
        "week",
        "events",
        "other_length",
        baseline_rate.alias("usual_weekly_events"),
        # The Anscombe transform stabilizes the variance of Poisson counts at about 1.
        (2 * (sqrt(event_count + 0.375) - sqrt(expected + 0.375))).alias("volume"),
        (
            log(alarms_per_event / baseline_per_event)
            * sqrt(least(event_count, other_events))
        ).alias("burstiness"),
        *map(distribution_deviation, _DISTRIBUTION_FEATURES),
    )


def _observed_weeks(alarms: DataFrame, latest: Column) -> DataFrame:
    """Return each camera's weeks, including those without alarms, with their ``length`` in microseconds.

    The oldest historical week starts at the camera's first alarm and has a minimum length of one day.
    """
    ages = alarms.groupBy("camera_id").agg(
        micros_between(F.min("alarm_ts"), latest).alias("age")
    )
    weeks = ages.withColumn(
        "week", explode(sequence(lit(0), int_div(col("age"), WEEK)))
    )
    duration = greatest(least(col("age") - col("week") * WEEK, lit(WEEK)), lit(DAY))
    return weeks.select(
        "camera_id",
        "week",
        when(col("week") > 0, duration).otherwise(WEEK).alias("length"),
    )


def _distribution_log_ratios(labelled_alarms: DataFrame) -> DataFrame:
    """Count ``alarms`` per camera and week, and sum n * log(n / n in other weeks) over each feature's categories."""
    categories = {
        "seasonality": xxhash64(
            int_div(utc_hour("alarm_ts"), 6), weekday(utc_date("alarm_ts")) >= 5
        ),
        "type_mix": xxhash64("alarm_type"),
        "verdicts": xxhash64("is_false", "is_true"),
    }
    count = col("count")
    feature_index = col("mix")
    return (
        labelled_alarms.select(
            "camera_id",
            "week",
            posexplode(array(*map(categories.get, _DISTRIBUTION_FEATURES))).alias(
                "mix", "value"
            ),
        )
        .groupBy("camera_id", "week", "mix", "value")
        .count()
        .withColumn(
            "evidence",
            count
            * log(
                count
                / (_sum_over_other_weeks("count", "camera_id", "mix", "value") + 0.5)
            ),
        )
        .groupBy("camera_id", "week")
        .agg(
            sum_where(feature_index == 0, count).alias("alarms"),
            *(
                sum_where(feature_index == i, "evidence").alias(name)
                for i, name in enumerate(_DISTRIBUTION_FEATURES)
            ),
        )
    )


def _sum_over_other_weeks(value_col: str, *keys: str) -> Column:
    historical_value = when(col("week") > 0, col(value_col)).otherwise(0)
    return F.sum(historical_value).over(Window.partitionBy(*keys)) - historical_value


def _fit_gaussian(features: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mean and covariance of the features, falling back to a standard normal for empty input."""
    cov_rows = [
        array(*(covar_pop(left, right) for right in DEVIATION_FEATURES))
        for left in DEVIATION_FEATURES
    ]
    count, mean, covariance = features.agg(
        F.count("*"), array(*map(avg, DEVIATION_FEATURES)), array(*cov_rows)
    ).first()
    identity = np.identity(len(DEVIATION_FEATURES))
    if not count:
        return np.zeros(len(DEVIATION_FEATURES)), identity
    return np.array(mean), np.array(covariance) + _VARIANCE_FLOOR * identity


def _mahalanobis_distance(mean: np.ndarray, covariance: np.ndarray) -> Column:
    centred = [
        col(name) - feature_mean
        for name, feature_mean in zip(DEVIATION_FEATURES, mean.tolist())
    ]
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    return sqrt(
        sum(
            sum(value * weight for value, weight in zip(centred, row)) ** 2
            for row in whitening
        )
    )
