"""Analyse the time between a camera's consecutive alarms to help choose the gap limit for events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, log, max_by, rint, struct

from watchfloor.functions.times import SECOND, micros_between
from watchfloor.operators.floods import has_hot_block, with_balanced_blocks
from watchfloor.operators.ordered import running_sums, time_block, with_lag
from watchfloor.operators.percentiles import approximate_percentiles
from watchfloor.sources.workspace import materialize

# Running sums over a camera's distinct gap lengths use log-scale blocks that each span a factor of about 1.28.
_BLOCKS_PER_LOG_UNIT = 4

# Thresholds whose scores agree to this many decimals are tied; smaller differences are floating-point noise.
_TIE_DECIMALS = 9


def alarm_gaps(alarms: DataFrame) -> DataFrame:
    """Add the ``gap`` in microseconds since the camera's previous alarm, dropping each camera's first alarm."""
    order = ["alarm_ts", "alarm_id"]
    if has_hot_block(alarms):
        alarms_with_block = with_balanced_blocks(alarms, ["camera_id", *order])
    else:
        alarms_with_block = alarms.withColumn("block", time_block("alarm_ts"))
    lagged = with_lag(
        alarms_with_block,
        "previous_ts",
        col("alarm_ts"),
        ["camera_id"],
        order,
        col("block"),
    )
    alarms_with_previous = lagged.filter(col("previous_ts").isNotNull())
    return alarms_with_previous.select(
        *alarms.columns, micros_between("previous_ts", "alarm_ts").alias("gap")
    )


def gap_quantiles(
    alarms: DataFrame, percents: Sequence[int] = (25, 50, 90)
) -> DataFrame:
    """Compute approximate quantiles of the gap before an alarm, grouped by that alarm's type."""
    return approximate_percentiles(
        alarm_gaps(alarms), ["alarm_type"], "gap", percents, "gap_count"
    )


def learn_gap_thresholds(alarms: DataFrame, min_gaps: int = 30) -> DataFrame:
    """Find the gap limit for each camera that best separates gaps within bursts from gaps between them.

    Uses Otsu's method: the threshold minimises the within-class squared error of the log gaps. Every candidate is
    evaluated using running sums over the camera's distinct gap lengths. Ties go to the lowest threshold.
    """
    gap_counts = materialize(
        alarm_gaps(alarms).filter(col("gap") > 0).groupBy("camera_id", "gap").count()
    )
    log_gap = log(col("gap") / SECOND)
    candidates = running_sums(
        gap_counts,
        ["camera_id"],
        ["gap"],
        floor(log_gap * _BLOCKS_PER_LOG_UNIT),
        gaps=col("count"),
        logs=col("count") * log_gap,
    )
    short_count = col("gaps")
    total_count = col("gaps_total")
    long_count = total_count - short_count
    mean_diff = (col("logs_total") - col("logs")) / long_count - col(
        "logs"
    ) / short_count
    error_reduction = rint(
        mean_diff
        * mean_diff
        * short_count
        * long_count
        / total_count
        * 10**_TIE_DECIMALS
    )
    candidate = struct(
        (col("gap") / SECOND).alias("threshold_seconds"),
        (long_count + 1).alias("event_count"),
    )
    return (
        candidates.filter((total_count >= min_gaps) & (long_count > 0))
        .groupBy("camera_id", total_count.alias("gap_count"))
        .agg(max_by(candidate, struct(error_reduction, -col("gap"))).alias("cut"))
        .select("camera_id", "gap_count", "cut.*")
    )
