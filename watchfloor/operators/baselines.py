"""Statistics on each camera's daily event counts: weekday baselines, change points and robust means.

Each series is sparse: it has at most one row per day, and days without events are implicit zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    date_from_unix_date,
    greatest,
    inline,
    least,
    lit,
    max_by,
    sort_array,
    sqrt,
    struct,
    when,
)

from watchfloor.functions.numbers import widen_to_decimal, decimal_int_div, sum_where
from watchfloor.operators.days import day_span
from watchfloor.operators.events import daily_event_counts


def _daily_series(alarms: DataFrame) -> DataFrame:
    """Return daily event counts with the ``first_day`` and ``last_day`` of the whole dataset."""
    first_day, last_day = day_span(alarms)
    return daily_event_counts(alarms).withColumns(
        {"first_day": first_day, "last_day": last_day}
    )


def seasonal_scores(
    alarms: DataFrame, weeks: int = 4, band_width: float = 3.0
) -> DataFrame:
    """Score each camera's last seven days against the same weekday in the preceding ``weeks`` weeks.

    Counts are assumed Poisson, so the standard deviation is the square root of the expected count, with a minimum of 1.
    """
    age = col("last_day") - col("day")
    daily_stats = [
        struct(
            date_from_unix_date(col("last_day") - days_ago).alias("event_date"),
            sum_where(age == days_ago, "events").alias("observed"),
            (
                sum_where(
                    age.isin([days_ago + 7 * n for n in range(1, weeks + 1)]), "events"
                )
                / weeks
            ).alias("expected"),
        )
        for days_ago in reversed(range(7))
    ]
    observed = col("observed")
    expected = col("expected")
    stddev = sqrt(greatest(expected, lit(1.0)))
    return (
        _daily_series(alarms)
        .groupBy("camera_id", "last_day")
        .agg(array(*daily_stats).alias("week"))
        .select("camera_id", inline("week"))
        .withColumns(
            {
                "score": (observed - expected) / stddev,
                "band_low": greatest(expected - band_width * stddev, lit(0.0)),
                "band_high": expected + band_width * stddev,
            }
        )
        .withColumn(
            "outside_band", ~observed.between(col("band_low"), col("band_high"))
        )
    )


def change_points(
    alarms: DataFrame, min_events: int = 5, min_segment_days: int = 3
) -> DataFrame:
    """Find the date that splits each camera's daily counts into two segments with the least squared error.

    The error is concave across consecutive empty days, so only splits adjacent to a day with events or at
    either end of the allowed range are evaluated. Ties are detected exactly and resolve to the earliest date.
    """
    days = col("days")
    split = col("split")
    events_before = col("before")
    total_events = col("total")
    day_offset = col("day") - col("first_day")

    def make_candidate(offset: Column, added_events: Column) -> Column:
        bounded_offset = greatest(offset, lit(min_segment_days))
        # Events after the last allowed split never fall in the first segment.
        increment = when(
            bounded_offset <= days - min_segment_days, added_events
        ).otherwise(0)
        return struct(
            least(bounded_offset, days - min_segment_days).alias("split"),
            increment.alias("added"),
        )

    split_window = Window.partitionBy("camera_id").orderBy("split")
    candidates = (
        _daily_series(alarms)
        .withColumn("days", (col("last_day") - col("first_day") + 1).cast("long"))
        .withColumn("total", F.sum("events").over(Window.partitionBy("camera_id")))
        .filter((total_events >= min_events) & (days >= 2 * min_segment_days))
        .select(
            "*",
            inline(
                array(
                    make_candidate(day_offset, lit(0)),
                    make_candidate(day_offset + 1, col("events")),
                )
            ),
        )
        .withColumn("before", F.sum("added").over(split_window))
    )
    # A split reduces the error by imbalance**2 / (size_product * days). Compare by quotient and remainder for exactness.
    imbalance = widen_to_decimal(days * events_before - split * total_events)
    size_product = split * (days - split)
    quotient = decimal_int_div(imbalance * imbalance, size_product)
    gain = struct(
        quotient,
        (imbalance * imbalance - widen_to_decimal(quotient) * size_product).cast("long")
        / size_product,
        -split,
    )
    change_point = struct(
        date_from_unix_date((col("first_day") + split).cast("int")).alias(
            "change_date"
        ),
        (events_before / split).alias("rate_before"),
        ((total_events - events_before) / (days - split)).alias("rate_after"),
    )
    return (
        candidates.groupBy("camera_id")
        .agg(max_by(change_point, gain).alias("best"))
        .select("camera_id", "best.*")
    )


def sigma_clipped_baselines(
    alarms: DataFrame, min_events: int = 5, n_sigma: int = 3
) -> DataFrame:
    """Compute the mean and standard deviation of each camera's daily events after iterative sigma clipping.

    A day is removed as a spike if it has at least ``min_events`` events and is more than ``n_sigma`` standard
    deviations above the mean of the remaining days. The largest counts are always removed first, so a single
    pass over the sorted counts reproduces every iteration.
    """

    def is_spike(count: Column, moments: Column) -> Column:
        days = widen_to_decimal(moments["days"])
        events = widen_to_decimal(moments["events"])
        sum_squares = moments["squares"]
        excess = days * count - events
        return (excess > 0) & (
            excess * excess > (days * sum_squares - events * events) * n_sigma**2
        )

    def make_moments(days: Column, events: Column, sum_squares: Column) -> Column:
        return struct(
            days.alias("days"), events.alias("events"), sum_squares.alias("squares")
        )

    def make_state(remaining: Column, round_moments: Column, rounds: Column) -> Column:
        return struct(
            remaining.alias("left"),
            round_moments.alias("judged_by"),
            rounds.alias("rounds"),
        )

    def clip(state: Column, count: Column) -> Column:
        remaining = state["left"]
        round_moments = state["judged_by"]
        rounds = state["rounds"]
        updated = make_moments(
            remaining["days"] - 1,
            remaining["events"] - count,
            remaining["squares"] - count * count,
        )
        return (
            when(
                (rounds > 0) & is_spike(count, round_moments),
                make_state(updated, round_moments, rounds),
            )
            .when(
                is_spike(count, remaining), make_state(updated, remaining, rounds + 1)
            )
            .otherwise(state)
        )

    count = col("events")
    series = (
        _daily_series(alarms)
        .groupBy(
            "camera_id",
            (col("last_day") - col("first_day") + 1).cast("long").alias("days"),
        )
        .agg(
            F.sum(count).alias("total"),
            F.sum(count * count).alias("squares"),
            sort_array(collect_list(when(count >= min_events, count)), asc=False).alias(
                "busy_days"
            ),
        )
    )
    initial_moments = make_moments(col("days"), col("total"), col("squares"))
    clipped = series.withColumn(
        "end",
        aggregate(
            "busy_days", make_state(initial_moments, initial_moments, lit(0)), clip
        ),
    )
    remaining = col("end.left")
    scaled_variance = (
        widen_to_decimal(remaining["days"]) * remaining["squares"]
        - widen_to_decimal(remaining["events"]) * remaining["events"]
    )
    return clipped.select(
        "camera_id",
        (remaining["events"] / remaining["days"]).alias("baseline_mean"),
        (sqrt(scaled_variance) / remaining["days"]).alias("baseline_stddev"),
        (col("days") - remaining["days"]).alias("days_removed"),
        "end.rounds",
    )
