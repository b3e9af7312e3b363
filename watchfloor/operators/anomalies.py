"""Rule-based anomaly detection that compares each camera's recent event rate with its prior rate.

The count columns are named after the default periods (30 and 7 days) regardless of the configured lengths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from watchfloor.functions.numbers import int_div
from watchfloor.functions.times import (
    DAY,
    Instant,
    timestamp_lit,
    micros_between,
    add_micros,
    to_micros,
    utc_day,
)
from watchfloor.operators.days import fill_following_days, sum_over_days, time_span
from watchfloor.operators.events import DEFAULT_GAP_SECONDS, event_starts
from watchfloor.operators.frames import collect_timestamp_literals

PRIOR_EVENTS_COL = "prior_30d_events"
RECENT_EVENTS_COL = "recent_7d_events"

# Reason codes for flagged cameras. Consumers of the anomaly export depend on these values.
NEW_SPIKE = "new_spike"
RATE_INCREASE = "recent_rate_at_least_2x_prior"
RATE_DECREASE = "recent_rate_at_most_half_prior"


@dataclass(frozen=True)
class ComparisonPeriods:
    """A recent period ending at an anchor time (inclusive) and the prior period immediately before it."""

    recent_days: int = 7
    prior_days: int = 30

    def __post_init__(self) -> None:
        if self.recent_days < 1 or self.prior_days < 1:
            raise ValueError("both periods must be at least one day long")

    @property
    def days(self) -> int:
        return self.recent_days + self.prior_days

    def recent_start(self, anchor: Column) -> Column:
        return add_micros(anchor, -self.recent_days * DAY)

    def prior_start(self, anchor: Column) -> Column:
        return add_micros(anchor, -self.days * DAY)

    def in_recent(self, timestamp: Column, anchor: Column) -> Column:
        return timestamp.between(self.recent_start(anchor), anchor)

    def in_prior(self, timestamp: Column, anchor: Column) -> Column:
        return (timestamp >= self.prior_start(anchor)) & (
            timestamp < self.recent_start(anchor)
        )

    def with_rates(self, counts: DataFrame) -> DataFrame:
        """Add daily rates, dividing by the full period length even if a camera has less history."""
        return counts.withColumns(
            {
                "prior_daily_rate": col(PRIOR_EVENTS_COL) / self.prior_days,
                "recent_daily_rate": col(RECENT_EVENTS_COL) / self.recent_days,
            }
        )


def event_rates(
    events: DataFrame,
    anchor: Instant | None = None,
    periods: ComparisonPeriods = ComparisonPeriods(),
) -> DataFrame:
    """Compute event counts and daily rates per camera for both periods, assigning events by start time.

    The anchor defaults to the latest alarm rather than the current time, so results on old data are reproducible.
    """
    anchor_ts = (
        collect_timestamp_literals(events, F.max("end_ts"))[0]
        if anchor is None
        else timestamp_lit(anchor)
    )
    return event_rates_at_anchor(events, anchor_ts, periods)


def event_rates_from_alarms(
    alarms: DataFrame,
    anchor: Instant | None = None,
    periods: ComparisonPeriods = ComparisonPeriods(),
    gap_seconds: float = DEFAULT_GAP_SECONDS,
) -> DataFrame:
    """Compute :func:`event_rates` from raw alarms, skipping those too old to affect either period."""
    anchor_ts = (
        collect_timestamp_literals(alarms, F.max("alarm_ts"))[0]
        if anchor is None
        else timestamp_lit(anchor)
    )
    # A lookback of one session gap is enough to determine whether an alarm starts an event.
    relevant = alarms.filter(
        col("alarm_ts")
        >= add_micros(periods.prior_start(anchor_ts), -to_micros(gap_seconds))
    )
    return event_rates_at_anchor(
        event_starts(relevant, gap_seconds), anchor_ts, periods
    )


def event_rates_at_anchor(
    events: DataFrame, anchor: Column, periods: ComparisonPeriods = ComparisonPeriods()
) -> DataFrame:
    """Compute :func:`event_rates` for an anchor given as a literal column."""
    start = col("start_ts")
    counts = (
        events.filter(start.between(periods.prior_start(anchor), anchor))
        .withColumn("is_recent", start >= periods.recent_start(anchor))
        .groupBy("camera_id")
        .agg(
            count_if(~col("is_recent")).alias(PRIOR_EVENTS_COL),
            count_if("is_recent").alias(RECENT_EVENTS_COL),
        )
    )
    return periods.with_rates(counts)


def classify_rate_changes(
    rates: DataFrame, min_events: int = 5, high: float = 2.0, low: float = 0.5
) -> DataFrame:
    """Add ``rate_ratio`` and a ``reason`` code, which is null unless the rate change is anomalous.

    Either period must have at least ``min_events`` events, so low-volume cameras aren't flagged for going
    from one event to two. A camera with no prior events has a null ratio and is classified as a new spike.
    """
    ratio = try_divide("recent_daily_rate", "prior_daily_rate")
    reason = (
        when(col(PRIOR_EVENTS_COL) == 0, NEW_SPIKE)
        .when(ratio >= high, RATE_INCREASE)
        .when(ratio <= low, RATE_DECREASE)
    )
    return rates.withColumns(
        {
            "rate_ratio": ratio,
            "reason": when(
                greatest(PRIOR_EVENTS_COL, RECENT_EVENTS_COL) >= min_events, reason
            ),
        }
    )


def flag_anomalies(
    rates: DataFrame, min_events: int = 5, high: float = 2.0, low: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`classify_rate_changes` flags with a reason code."""
    return classify_rate_changes(rates, min_events, high, low).filter(
        col("reason").isNotNull()
    )


def daily_events_for_flagged_cameras(
    events: DataFrame,
    flagged: DataFrame,
    periods: ComparisonPeriods = ComparisonPeriods(),
    latest: Column | None = None,
) -> DataFrame:
    """Return each flagged camera's event count for every day of both periods, with the period's daily rate.

    Days are 24-hour intervals numbered from 1. The last one ends at the latest alarm (inclusive). Pass that
    timestamp as a literal in ``latest``, if already known, to avoid an extra scan of the events.
    """
    anchor = (
        collect_timestamp_literals(events, F.max("end_ts"))[0]
        if latest is None
        else latest
    )
    prior_start = periods.prior_start(anchor)
    day_no = col("day_no")
    event_day = least(
        int_div(micros_between(prior_start, "start_ts"), DAY) + 1, lit(periods.days)
    ).cast("int")
    is_prior = day_no <= periods.prior_days
    daily_counts = array(
        *(count_if(day_no == day) for day in range(1, periods.days + 1))
    )
    # Aggregate before the join so that each task shuffles one row per camera, regardless of its event count.
    counts = (
        events.filter(col("start_ts") >= prior_start)
        .select("camera_id", event_day.alias("day_no"))
        .groupBy("camera_id")
        .agg(
            daily_counts.alias("by_day"),
            count_if(is_prior).alias(PRIOR_EVENTS_COL),
            count_if(~is_prior).alias(RECENT_EVENTS_COL),
        )
    )
    cameras = (
        flagged.select("camera_id", "reason")
        .join(counts, "camera_id", "left")
        .fillna(0, [PRIOR_EVENTS_COL, RECENT_EVENTS_COL])
    )
    camera_days = periods.with_rates(cameras).withColumn(
        "day_no", explode(sequence(lit(1), lit(periods.days)))
    )
    return camera_days.select(
        "camera_id",
        "day_no",
        add_micros(prior_start, (day_no - 1) * DAY).alias("day_start"),
        when(is_prior, "prior").otherwise("recent").alias("period"),
        coalesce(get("by_day", day_no - 1), lit(0)).alias("event_count"),
        when(is_prior, col("prior_daily_rate"))
        .otherwise(col("recent_daily_rate"))
        .alias("period_daily_rate"),
        "reason",
    )


def rates_at_midnights(
    alarms: DataFrame,
    periods: ComparisonPeriods = ComparisonPeriods(),
    gap_seconds: float = DEFAULT_GAP_SECONDS,
) -> DataFrame:
    """Compute event rates anchored at each UTC midnight for which the data covers both periods.

    All anchors are computed in a single pass over daily counts. Events starting exactly at midnight
    belong to that anchor's recent period, so they are counted separately.
    """
    at_midnight = unix_micros("start_ts") % DAY == 0
    daily = (
        event_starts(alarms, gap_seconds)
        .groupBy("camera_id", utc_day("start_ts").alias("day"))
        .agg(count("*").alias("events"), count_if(at_midnight).alias("at_midnight"))
    )
    counts = fill_following_days(daily, ["events", "at_midnight"], periods.days).select(
        "camera_id",
        "day",
        sum_over_days("events", -periods.days, -periods.recent_days - 1).alias(
            PRIOR_EVENTS_COL
        ),
        (sum_over_days("events", -periods.recent_days, -1) + col("at_midnight")).alias(
            RECENT_EVENTS_COL
        ),
    )
    min_ts, max_ts = time_span(alarms)
    anchor = timestamp_micros(col("day") * DAY)
    in_range = counts.filter(
        anchor.between(add_micros(min_ts, periods.days * DAY), max_ts)
    )
    anchor_counts = in_range.select(
        date_from_unix_date("day").alias("anchor_date"),
        "camera_id",
        PRIOR_EVENTS_COL,
        RECENT_EVENTS_COL,
    )
    return periods.with_rates(
        anchor_counts.filter(greatest(PRIOR_EVENTS_COL, RECENT_EVENTS_COL) > 0)
    )
