"""Operational reports on sites and cameras.

Alarms are pre-aggregated to one row per camera, or per camera and day, before being joined to the camera and site
tables, so high-volume cameras don't skew those joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from watchfloor.functions.numbers import widen_to_decimal, rounded_fraction
from watchfloor.functions.times import (
    DAY,
    Instant,
    timestamp_lit,
    add_micros,
    utc_date,
    utc_day,
)
from watchfloor.operators.anomalies import event_rates_from_alarms, flag_anomalies
from watchfloor.operators.days import day_span, fill_following_days, sum_over_days
from watchfloor.operators.frames import no_broadcast, scalar_aggregate, stack
from watchfloor.operators.verdicts import alarm_verdicts, camera_owners, with_verdicts
from watchfloor.schemas import FALSE_ALARM, TRUE_ALARM
from watchfloor.session import SHUFFLE_PARTITIONS_KEY

RATE_DECIMALS = 4

# Sketches of 2**14 buckets have a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def in_period(start: Instant, end: Instant | None) -> Column:
    """Return a predicate for ``alarm_ts`` in ``[start, end)``, with no upper bound if ``end`` is None."""
    on_or_after_start = col("alarm_ts") >= timestamp_lit(start)
    return (
        on_or_after_start
        if end is None
        else on_or_after_start & (col("alarm_ts") < timestamp_lit(end))
    )


def top_sites(
    alarms: DataFrame,
    cameras: DataFrame,
    sites: DataFrame,
    start: Instant,
    end: Instant,
    limit: int = 10,
) -> DataFrame:
    """Return the sites with the most alarms in ``[start, end)``, breaking ties by ascending site id."""
    per_camera = alarms.filter(in_period(start, end)).groupBy("camera_id").count()
    per_site = (
        per_camera.join(cameras, "camera_id")
        .groupBy("site_id")
        .agg(F.sum("count").alias("alarm_count"))
    )
    return (
        per_site.join(sites, "site_id")
        .select(
            "site_id",
            "customer_id",
            "customer_name",
            "site_name",
            "region",
            "alarm_count",
        )
        .orderBy(desc("alarm_count"), "site_id")
        .limit(limit)
    )


def camera_activity(
    alarms: DataFrame,
    dispositions: DataFrame,
    cameras: DataFrame,
    start: Instant,
    end: Instant | None = None,
) -> DataFrame:
    """Count alarms and false alarms in ``[start, end)`` for every camera, sorted by false alarms descending."""
    # Deduplicating the ids reuses the join's shuffle. Spark may filter this scan by the period's alarm ids.
    false_alarm_ids = (
        dispositions.filter(col("outcome") == FALSE_ALARM).groupBy("alarm_id").count()
    )
    per_camera = (
        alarms.filter(in_period(start, end))
        .join(no_broadcast(false_alarm_ids), "alarm_id", "left")
        .groupBy("camera_id")
        .agg(count("*").alias("alarms"), count("count").alias("false_alarms"))
    )
    count_exprs = (
        f"coalesce({name}, 0) AS recent_{name}" for name in ("alarms", "false_alarms")
    )
    return (
        cameras.join(no_broadcast(per_camera), "camera_id", "left")
        .selectExpr("camera_id", "camera_name", *count_exprs)
        .orderBy(desc("recent_false_alarms"), desc("recent_alarms"), "camera_id")
    )


def active_cameras(
    alarms: DataFrame, periods_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """For each date with alarms, return the exact alarm count and approximate distinct cameras over trailing windows.

    Each day is aggregated into one HyperLogLog sketch, and each window is estimated from the union of its sketches.
    """
    day_offset = col("days_later")
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(day_offset < days, col("sketch")))
        ).alias(f"cameras_{days}d")
        for days in periods_days
    ]
    return (
        alarms.groupBy(utc_date("alarm_ts").alias("fired_on"))
        .agg(
            count("*").alias("alarms"),
            hll_sketch_agg("camera_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .withColumn("days_later", explode(sequence(lit(0), lit(max(periods_days) - 1))))
        .groupBy(date_add("fired_on", day_offset).alias("alarm_date"))
        .agg(
            F.sum(when(day_offset == 0, col("alarms"))).alias("alarm_count"), *estimates
        )
        .filter(col("alarm_count").isNotNull())
    )


def daily_verdict_counts(alarms: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Count reviewed and false alarms per camera and UTC ``day`` number of the alarm. Days with none are omitted."""
    return (
        alarms.join(no_broadcast(alarm_verdicts(dispositions)), "alarm_id")
        .groupBy("camera_id", utc_day("alarm_ts").alias("day"))
        .agg(
            count("*").alias("disposition_count"),
            count_if("is_false").alias("false_alarm_count"),
        )
    )


def daily_dispositions(
    alarms: DataFrame, dispositions: DataFrame, cameras: DataFrame
) -> DataFrame:
    """Count reviewed and false alarms for every camera and every date between the first and last alarm."""
    # Repartition before exploding, because the date spine is far larger than the cameras table.
    repartitioned = cameras.repartition(
        int(cameras.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)), "camera_id"
    )
    date_spine = repartitioned.select(
        "camera_id", "camera_name", sequence(*day_span(alarms)).alias("day")
    )
    return (
        date_spine.withColumn("day", explode("day"))
        .join(daily_verdict_counts(alarms, dispositions), ["camera_id", "day"], "left")
        .withColumn("alarm_date", date_from_unix_date("day"))
        .select(
            "camera_id",
            "camera_name",
            "alarm_date",
            "disposition_count",
            "false_alarm_count",
        )
        .fillna(0, ["disposition_count", "false_alarm_count"])
    )


def rolling_false_alarm_rate(
    alarms: DataFrame,
    dispositions: DataFrame,
    cameras: DataFrame,
    days: int = 7,
    lag_days: int = 7,
    threshold: float = 0.5,
) -> DataFrame:
    """Compute each camera's false-alarm rate over the last ``days`` days and compare it with ``lag_days`` earlier.

    Only dates whose window contains a reviewed alarm are included. Column names always reflect the default settings.
    """
    daily = daily_verdict_counts(alarms, dispositions).join(
        cameras.select("camera_id", "camera_name"), "camera_id"
    )
    # Range partitioning by camera suits both the windows and the output order, avoiding a sort of the larger result.
    gap_filled = fill_following_days(
        daily.repartitionByRange("camera_id"),
        ["disposition_count", "false_alarm_count"],
        days - 1,
    )
    previous_window = (1 - days - lag_days, -lag_days)
    rolling_sums = {
        "false_now": sum_over_days("false_alarm_count", 1 - days, 0),
        "judged_now": sum_over_days("disposition_count", 1 - days, 0),
        "false_before": sum_over_days("false_alarm_count", *previous_window),
        "judged_before": sum_over_days("disposition_count", *previous_window),
    }
    return (
        gap_filled.withColumns(rolling_sums)
        .filter(col("day") <= scalar_aggregate(alarms, utc_day(F.max("alarm_ts"))))
        .sortWithinPartitions("camera_id", "day")
        .select(
            "camera_id",
            "camera_name",
            date_from_unix_date("day").alias("alarm_date"),
            col("false_now").alias("rolling_false_alarms_7d"),
            col("judged_now").alias("rolling_dispositions_7d"),
            _rate("now").alias("false_alarm_rate_7d"),
            _rate("before").alias("previous_week_false_alarm_rate_7d"),
            rounded_fraction(*_relative_change(), RATE_DECIMALS).alias(
                "week_over_week_change"
            ),
            _changed_by_more_than(threshold).alias("is_week_over_week_change_gt_50pct"),
        )
    )


def _rate(period: str) -> Column:
    return rounded_fraction(
        col(f"false_{period}"), col(f"judged_{period}"), RATE_DECIMALS
    )


def _relative_change() -> tuple[Column, Column]:
    """Return the relative rate change as an integer fraction; doubles would misclassify changes of exactly 50%."""
    baseline = widen_to_decimal("false_before") * col("judged_now")
    return widen_to_decimal("false_now") * col("judged_before") - baseline, baseline


def _changed_by_more_than(threshold: float) -> Column:
    exact_threshold = Fraction(str(threshold))
    change, baseline = _relative_change()
    return (baseline > 0) & (
        F.abs(change) * exact_threshold.denominator
        > baseline * exact_threshold.numerator
    )


def unconfirmed_cameras(
    predictions: DataFrame,
    alarms: DataFrame,
    dispositions: DataFrame,
    cameras: DataFrame,
    sites: DataFrame,
    days: int = 14,
) -> DataFrame:
    """Return cameras with a model prediction at any time but no true alarm in the last ``days`` days of data."""
    # Union the predictions and true-alarm dispositions so that the alarms are scanned and shuffled only once.
    alarm_flags = stack(
        [
            predictions.select("alarm_id", lit(True).alias("predicted")),
            dispositions.filter(col("outcome") == TRUE_ALARM).select(
                "alarm_id", lit(True).alias("is_true")
            ),
        ]
    )
    per_alarm = alarm_flags.groupBy("alarm_id").agg(
        bool_or("predicted").alias("predicted"), bool_or("is_true").alias("is_true")
    )
    unconfirmed = (
        alarms.join(no_broadcast(per_alarm), "alarm_id")
        .withColumn("latest", scalar_aggregate(alarms, F.max("alarm_ts")))
        .groupBy("camera_id")
        .agg(_is_unconfirmed(days).alias("unconfirmed"))
        .filter("unconfirmed")
    )
    return camera_owners(
        cameras.join(unconfirmed, "camera_id", "left_semi"), sites
    ).orderBy("camera_id")


def _is_unconfirmed(days: int) -> Column:
    """Return an aggregate predicate: some alarm is ``predicted``, and none is true within ``days`` of ``latest``."""
    is_confirmed = col("is_true") & (
        col("alarm_ts") >= add_micros("latest", -days * DAY)
    )
    return (count_if("predicted") > 0) & (count_if(is_confirmed) == 0)


def camera_scorecard(
    predictions: DataFrame,
    alarms: DataFrame,
    dispositions: DataFrame,
    cameras: DataFrame,
    sites: DataFrame,
    start: Instant,
    end: Instant | None = None,
    confirmation_days: int = 14,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per camera: anomaly flag, activity in ``[start, end)``, false-alarm trend and confirmation status.

    The metrics match the individual reports, but are computed from a single join of alarms and verdicts.
    """
    predicted_ids = (
        predictions.select("alarm_id").distinct().withColumn("predicted", lit(True))
    )
    days_ago = utc_day("latest") - utc_day("alarm_ts")
    week_filters = {"now": days_ago < 7, "before": days_ago.between(7, 13)}
    count_conditions = {
        "recent_alarms": in_period(start, end),
        "recent_false_alarms": in_period(start, end) & col("is_false"),
        **{
            f"judged_{name}": in_week & col("judged")
            for name, in_week in week_filters.items()
        },
        **{
            f"false_{name}": in_week & col("is_false")
            for name, in_week in week_filters.items()
        },
    }
    per_camera = (
        with_verdicts(alarms, dispositions)
        .join(no_broadcast(predicted_ids), "alarm_id", "left")
        .withColumn("latest", scalar_aggregate(alarms, F.max("alarm_ts")))
        .groupBy("camera_id")
        .agg(
            _is_unconfirmed(confirmation_days).alias("unconfirmed"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    anomalies = flag_anomalies(event_rates_from_alarms(alarms)).select(
        "camera_id", "reason"
    )
    return (
        cameras.join(
            sites.select("site_id", lit(True).alias("site_known")), "site_id", "left"
        )
        .join(per_camera, "camera_id", "left")
        .join(anomalies, "camera_id", "left")
        .fillna(0, list(count_conditions))
        .select(
            "camera_id",
            "site_id",
            "status",
            col("reason").alias("anomaly_reason"),
            "recent_alarms",
            "recent_false_alarms",
            _rate("now").alias("false_alarm_rate_7d"),
            _changed_by_more_than(threshold).alias("rate_changed"),
            coalesce(col("unconfirmed") & col("site_known"), lit(False)).alias(
                "unconfirmed"
            ),
        )
    )
