"""Daily event count forecasts per camera, modelled as a recent level times a day-of-week factor.

The level is an exponentially weighted mean of the counts, adjusted for weekly seasonality. Most cameras have too
few events to estimate seven separate factors, so each day's factor is shrunk towards the workday or weekend
factor, which is in turn shrunk towards 1. Sums over days without events are computed in closed form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    greatest,
    lit,
    pmod,
    posexplode,
    sqrt,
    struct,
    weekday,
)

from watchfloor.functions.numbers import int_div, sum_where
from watchfloor.functions.times import Instant, timestamp_lit, to_utc, utc_day
from watchfloor.operators.events import daily_event_counts

# Shrinkage strengths: the event counts at which a camera's observed seasonality weighs as much as the coarser prior.
_WEEKEND_PRIOR_EVENTS = 5
_WEEKDAY_PRIOR_EVENTS = 60

# Prediction intervals allow for Poisson noise, 10% level drift, and inactive cameras becoming active again.
_LEVEL_DRIFT = 0.1
_VARIANCE_FLOOR = 0.25


def forecast_week(
    alarms: DataFrame,
    start_date: Instant,
    half_life_days: float = 14,
    num_stddevs: float = 1.8,
) -> DataFrame:
    """Forecast seven days from ``start_date`` for every camera with earlier alarms, using only those alarms."""
    origin = timestamp_lit(to_utc(start_date).date())
    decay = 0.5 ** (1 / half_life_days)
    weekday_totals = _weekday_sums(
        alarms.filter(col("alarm_ts") < origin), utc_day(origin), decay
    )

    camera_window = Window.partitionBy("camera_id")
    day_type_window = Window.partitionBy("camera_id", weekday("forecast_date") >= 5)
    expected_events = (
        col("days")
        * F.sum("events").over(camera_window)
        / F.sum("days").over(camera_window)
    )
    day_type_factor = _smoothed_ratio(
        F.sum("events").over(day_type_window),
        F.sum("at_mean_rate").over(day_type_window),
        _WEEKEND_PRIOR_EVENTS,
    )
    weekday_factor = _smoothed_ratio(
        col("events"), col("at_mean_rate") * col("factor"), _WEEKDAY_PRIOR_EVENTS
    )
    level = F.sum("weighted_events").over(camera_window) / F.sum(
        col("weighted_days") * col("factor")
    ).over(camera_window)

    forecast = col("forecast")
    margin = num_stddevs * sqrt(
        forecast + (_LEVEL_DRIFT * forecast) ** 2 + _VARIANCE_FLOOR
    )
    return (
        weekday_totals.withColumn("at_mean_rate", expected_events)
        .withColumn("factor", day_type_factor)
        .withColumn("factor", col("factor") * weekday_factor)
        .select("camera_id", "forecast_date", (level * col("factor")).alias("forecast"))
        .withColumns(
            {
                "band_low": greatest(forecast - margin, lit(0.0)),
                "band_high": forecast + margin,
            }
        )
    )


def _weekday_sums(alarms: DataFrame, origin_day: Column, decay: float) -> DataFrame:
    """Return raw and decay-weighted event and day counts per camera and forecast date, over that weekday's history.

    A camera's history starts with its first event, but is at least a week long.
    """
    age = origin_day - col("day")
    sums = [
        struct(
            sum_where(pmod(-age, lit(7)) == days_ahead, "events").alias("events"),
            sum_where(
                pmod(-age, lit(7)) == days_ahead, col("events") * decay**age
            ).alias("weighted_events"),
        )
        for days_ahead in range(7)
    ]
    min_age = 7 - col("ahead")
    return (
        daily_event_counts(alarms)
        .groupBy("camera_id")
        .agg(greatest(F.max(age), lit(7)).alias("history"), array(*sums).alias("sums"))
        .select("camera_id", "history", posexplode("sums").alias("ahead", "sums"))
        .select(
            "*",
            "sums.*",
            date_from_unix_date(origin_day + col("ahead")).alias("forecast_date"),
        )
        .withColumn("days", int_div(col("history") - min_age, 7) + 1)
        .withColumn(
            "weighted_days",
            decay**min_age * (1 - decay ** (7 * col("days"))) / (1 - decay**7),
        )
    )


def _smoothed_ratio(observed: Column, expected: Column, prior_events: float) -> Column:
    return (observed + prior_events) / (expected + prior_events)
