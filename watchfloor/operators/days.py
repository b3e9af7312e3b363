"""Helpers for sparse daily time series, which store only non-zero days.

The sparse representation prevents a single outlier date far in the past from inflating every series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from watchfloor.functions.times import utc_day
from watchfloor.operators.frames import scalar_aggregate


def time_span(alarms: DataFrame) -> tuple[Column, Column]:
    """Return the earliest and latest alarm timestamps in the dataset."""
    bounds = scalar_aggregate(
        alarms,
        struct(F.min("alarm_ts").alias("first"), F.max("alarm_ts").alias("last")),
    )
    return bounds["first"], bounds["last"]


def day_span(alarms: DataFrame) -> tuple[Column, Column]:
    """Return the UTC day numbers of the earliest and latest alarms in the dataset."""
    min_ts, max_ts = time_span(alarms)
    return utc_day(min_ts), utc_day(max_ts)


def fill_following_days(
    daily: DataFrame, count_cols: Sequence[str], num_days: int
) -> DataFrame:
    """Add zero-filled rows for any missing days in the ``num_days`` days after each of a camera's rows."""
    day, filled_day = col("day"), col("_filled")
    next_day = lead(day).over(Window.partitionBy("camera_id").orderBy(day))
    filled_counts = {
        name: when(filled_day == day, col(name)).otherwise(0) for name in count_cols
    }
    return (
        daily.withColumn("_until", least(day + num_days, next_day - 1))
        .withColumn("_filled", explode(sequence(day, col("_until"))))
        .withColumns({**filled_counts, "day": filled_day})
        .drop("_until", "_filled")
    )


def sum_over_days(count_col: str, start_offset: int, end_offset: int) -> Column:
    """Return a per-camera rolling sum between two inclusive day offsets. Negative offsets precede the current row."""
    window = (
        Window.partitionBy("camera_id")
        .orderBy("day")
        .rangeBetween(start_offset, end_offset)
    )
    return coalesce(F.sum(count_col).over(window), lit(0))
