"""Response-time metrics: operator acknowledgement time, guard dispatch time and alarm backlog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    inline,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from watchfloor.functions.numbers import floor_div, rounded_fraction
from watchfloor.functions.times import DAY, SECOND, micros_between
from watchfloor.operators.busy_keys import salted_join
from watchfloor.operators.frames import no_broadcast
from watchfloor.operators.percentiles import approximate_percentiles, exact_percentiles
from watchfloor.operators.verdicts import alarm_verdicts, camera_owners
from watchfloor.sources.workspace import materialize

# All cameras share one queue. Deltas are pre-aggregated per microsecond, so this bounds rows per block even in a burst.
_QUEUE_BLOCK_MICROS = 5 * SECOND


def dispatch_percentiles(
    dispositions: DataFrame,
    alarms: DataFrame,
    cameras: DataFrame,
    sites: DataFrame,
    percents: Sequence[int] = (50, 95),
) -> DataFrame:
    """Compute exact percentiles of acknowledgement-to-dispatch time per customer, in seconds to two decimals.

    Negative durations are recording errors: they are counted, but excluded from the percentiles.
    """
    customer_keys = ["customer_id", "customer_name"]
    duration = col("duration")
    dispatched = dispositions.filter(col("dispatched_at").isNotNull()).join(
        no_broadcast(alarms), "alarm_id"
    )
    enriched = salted_join(
        dispatched,
        camera_owners(cameras, sites),
        "camera_id",
        spread_by="alarm_id",
        counted=alarms,
    )
    durations = materialize(enriched.select(*customer_keys, _dispatch_duration()))
    counts = durations.groupBy(*customer_keys).agg(
        count("*").alias("dispatched_alarm_count"),
        count_if(duration >= 0).alias("valid_dispatch_count"),
        count_if(duration < 0).alias("invalid_negative_dispatch_count"),
    )
    percentiles = exact_percentiles(
        durations.filter(duration >= 0), customer_keys, "duration", percents
    )
    seconds = [
        rounded_fraction(col(f"p{percent}_x100"), lit(100 * SECOND), 2).alias(
            f"p{percent}_dispatch_seconds"
        )
        for percent in percents
    ]
    return (
        counts.join(percentiles, customer_keys, "left")
        .select(*counts.columns, *seconds)
        .orderBy(*customer_keys)
    )


def approximate_dispatch_percentiles(
    history: DataFrame,
    cameras: DataFrame,
    sites: DataFrame,
    percents: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Compute approximate dispatch-time percentiles per customer in a single pass over the archive."""
    dispatched = history.filter(col("dispatched_at") >= col("acknowledged_at"))
    enriched = salted_join(
        dispatched, camera_owners(cameras, sites), "camera_id", spread_by="alarm_id"
    )
    durations = enriched.select("customer_id", _dispatch_duration())
    return approximate_percentiles(
        durations, ["customer_id"], "duration", percents, "valid_dispatch_count"
    )


def _dispatch_duration() -> Column:
    return micros_between("acknowledged_at", "dispatched_at").alias("duration")


def operator_response_times(
    dispositions: DataFrame, alarms: DataFrame, percents: Sequence[int] = (50, 95)
) -> DataFrame:
    """Compute each operator's workload and exact percentiles of alarm-to-acknowledgement time in seconds."""
    wait_times = materialize(
        dispositions.join(no_broadcast(alarms), "alarm_id").select(
            "operator_id",
            col("dispatched_at").isNotNull().alias("dispatched"),
            micros_between("alarm_ts", "acknowledged_at").alias("wait"),
        )
    )
    counts = wait_times.groupBy("operator_id").agg(
        count("*").alias("disposition_count"),
        count_if("dispatched").alias("dispatched_count"),
        count_if(col("wait") < 0).alias("negative_wait_count"),
    )
    percentiles = exact_percentiles(
        wait_times.filter(col("wait") >= 0), ["operator_id"], "wait", percents
    )
    seconds = [
        (col(f"p{percent}_x100").cast("double") / (100 * SECOND)).alias(
            f"p{percent}_wait_seconds"
        )
        for percent in percents
    ]
    return counts.join(percentiles, "operator_id", "left").select(
        *counts.columns, *seconds
    )


def daily_peak_backlog(alarms: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Return the peak number of alarms awaiting acknowledgement per UTC date, and when it was first reached.

    Queue length is a running sum of +1 and -1 deltas. Each time block is aggregated to its net change and
    local peak, and the daily peak is derived from this much smaller set of block summaries.
    """
    block_window = Window.partitionBy("block").orderBy("at")
    block_stats = (
        _queue_length_deltas(
            alarms.join(no_broadcast(alarm_verdicts(dispositions)), "alarm_id")
        )
        .withColumn("block", floor_div(col("at"), _QUEUE_BLOCK_MICROS))
        .withColumns(
            {"length": F.sum("step").over(block_window), "earliness": -col("at")}
        )
        .groupBy("block")
        .agg(
            F.sum("step").alias("net"),
            F.max(struct("length", "earliness")).alias("peak"),
        )
        .withColumn(
            "day", floor_div(col("block"), DAY // _QUEUE_BLOCK_MICROS).cast("int")
        )
    )
    starting_backlog = F.sum("net").over(
        Window.partitionBy("day").orderBy("block")
    ) - col("net")
    return (
        block_stats.select(
            "day",
            (starting_backlog + col("peak.length")).alias("length"),
            "peak.earliness",
        )
        .groupBy("day")
        .agg(F.max(struct("length", "earliness")).alias("peak"))
        .select(
            date_from_unix_date("day").alias("wait_date"),
            col("peak.length").alias("peak_waiting"),
            timestamp_micros(-col("peak.earliness")).alias("peak_at"),
        )
    )


def _queue_length_deltas(reviewed_alarms: DataFrame) -> DataFrame:
    """Return queue-length deltas (``step``) by timestamp (``at``), with each day starting from an empty queue.

    An alarm still waiting past midnight is re-enqueued at midnight. These carry-overs are aggregated by first and
    last midnight before being exploded across the days between, so long waits don't cause a row explosion.
    """
    start = unix_micros("alarm_ts")
    end = unix_micros("acknowledged_at")
    first_midnight = (floor_div(start, DAY) + 1) * DAY
    last_midnight = floor_div(end - 1, DAY) * DAY

    def build_delta_range(first: Column, last: Column, delta: int) -> Column:
        return struct(
            first.alias("first"), last.alias("last"), lit(delta).alias("step")
        )

    delta_ranges = array(
        build_delta_range(start, start, 1),
        when(end % DAY != 0, build_delta_range(end, end, -1)),
        when(first_midnight < end, build_delta_range(first_midnight, last_midnight, 1)),
    )
    return (
        reviewed_alarms.filter(end > start)
        .select(inline(delta_ranges))
        .filter(col("step").isNotNull())
        .groupBy("first", "last")
        .agg(F.sum("step").alias("step"))
        .select(explode(sequence("first", "last", lit(DAY))).alias("at"), "step")
    )
