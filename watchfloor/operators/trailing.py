"""Trailing window counts: for each alarm, the number of preceding alarms on the same camera.

The window for an alarm at ``t`` is ``[t - W, t)``: an alarm exactly ``W`` earlier is included, and alarms
with the same timestamp are excluded.

Each camera's alarms are partitioned into time blocks that are counted independently. An alarm is assigned to
its own block and replicated, without its payload columns, to the block in which it leaves the window. Blocks in
between, which only exist for long windows, include it through a pre-aggregated carryover count. The cost per
alarm is therefore independent of both the window length and the camera's alarm volume.

When there is a hot block, rows with equal timestamps are aggregated into one weighted row and blocks shrink to
one second, which bounds the rows per block for any input. The counts are then joined back to the alarms, relying
on Spark's skew join handling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    try_divide,
    unix_micros,
    when,
)

from watchfloor.functions.numbers import (
    floor_div,
    floor_log2,
    power_of_two,
    total,
    sum_where,
)
from watchfloor.functions.times import SECOND, to_micros
from watchfloor.operators.floods import has_hot_block
from watchfloor.operators.frames import null_safe_join, no_broadcast
from watchfloor.operators.ordered import BLOCK, last_per_key
from watchfloor.operators.verdicts import with_verdicts

DEFAULT_WINDOW_SECONDS = 60.0


def recent_counts(
    alarms: DataFrame,
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
    flooded: bool | None = None,
) -> DataFrame:
    """Add ``recent_count`` for a single trailing window. Fractional seconds are supported."""
    return trailing_counts(alarms, {"recent_count": window_seconds}, flooded=flooded)


def trailing_counts(
    alarms: DataFrame,
    windows_seconds: Mapping[str, float],
    keys: Sequence[str] = ("camera_id",),
    flooded: bool | None = None,
) -> DataFrame:
    """Add one count column per named window. All windows share one shuffle and one sort.

    Null keys are grouped together like any other key value.
    ``flooded`` turns skew handling on or off; by default, skew is detected by sampling. It does not affect the counts.
    """
    windows = {name: to_micros(seconds) for name, seconds in windows_seconds.items()}
    if flooded is None:
        flooded = has_hot_block(alarms, keys)
    if not flooded:
        return _count_in_blocks(alarms, windows, keys, BLOCK, weight=lit(1))
    per_timestamp_df = alarms.groupBy(*keys, "alarm_ts").agg(
        F.count("*").alias("_copies")
    )
    counts_df = _count_in_blocks(
        per_timestamp_df, windows, keys, SECOND, weight=col("_copies")
    )
    return null_safe_join(alarms, no_broadcast(counts_df), [*keys, "alarm_ts"]).select(
        *alarms.columns, *windows
    )


def _count_in_blocks(
    alarms: DataFrame,
    windows: Mapping[str, int],
    keys: Sequence[str],
    block_micros: int,
    weight: Column,
) -> DataFrame:
    weighted_df = alarms.withColumns(
        {"_at": unix_micros("alarm_ts"), "_weight": weight}
    )
    source_block = _block_at_offset(0, block_micros)
    expiry_blocks = {
        name: _block_at_offset(width, block_micros) for name, width in windows.items()
    }
    is_source_block = col("_block") == source_block
    target_blocks = [
        source_block,
        *(expiry_blocks[name] for name in sorted(windows, key=windows.get)),
    ]
    distinct_blocks = array(
        source_block,
        *(when(curr > prev, curr) for prev, curr in pairwise(target_blocks)),
    )
    payload_cols = [
        when(is_source_block, col(name)).alias(name)
        for name in alarms.columns
        if name not in keys
    ]
    exploded_df = (
        weighted_df.withColumn("_block", explode(distinct_blocks))
        .filter(col("_block").isNotNull())
        .select(*keys, "_block", "_at", "_weight", *payload_cols)
    )

    long_windows = {
        name: width for name, width in windows.items() if width > block_micros
    }
    if long_windows:
        carryover_df = _carryover_counts(weighted_df, long_windows, keys, block_micros)
        exploded_df = null_safe_join(
            exploded_df, no_broadcast(carryover_df), [*keys, "_block"]
        )

    block_window = Window.partitionBy(*keys, "_block").orderBy("_at")
    counts = {}
    for name, width in windows.items():
        window_weight = when(
            is_source_block | (col("_block") == expiry_blocks[name]), col("_weight")
        )
        counts[name] = _sliding_sum(window_weight, block_window, -width, -1)
        if name in long_windows:
            counts[name] += col(name)
    return (
        exploded_df.withColumns(counts)
        .filter(is_source_block)
        .select(*alarms.columns, *windows)
    )


def _block_at_offset(offset_micros: int, block_micros: int) -> Column:
    return floor_div(col("_at") + offset_micros, block_micros)


def _sliding_sum(value: Column, window: WindowSpec, start: int, end: int) -> Column:
    """Compute a sliding sum as the difference of two cumulative sums, which Spark evaluates incrementally."""

    def cumulative_sum(offset: int) -> Column:
        return coalesce(
            F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, offset)),
            lit(0),
        )

    return cumulative_sum(end) - cumulative_sum(start - 1)


def _carryover_counts(
    weighted_df: DataFrame,
    windows: Mapping[str, int],
    keys: Sequence[str],
    block_micros: int,
) -> DataFrame:
    """For each non-empty block and window, count alarms from earlier blocks that leave the window in a later block."""
    source_block = _block_at_offset(0, block_micros)
    per_block_df = weighted_df.groupBy(*keys, source_block.alias("_block")).agg(
        F.sum("_weight").alias("_alarms"),
        # Alarms near the end of their block stay in the window for one extra block.
        *(
            sum_where(
                _block_at_offset(width, block_micros)
                > source_block + width // block_micros,
                "_weight",
            ).alias(name)
            for name, width in windows.items()
        ),
    )
    key_window = Window.partitionBy(*keys).orderBy("_block")
    carryover_cols = []
    for name, width in windows.items():
        lookback_blocks = width // block_micros
        full_block_sum = _sliding_sum(
            col("_alarms"), key_window, 1 - lookback_blocks, -1
        )
        carryover_cols.append(
            (
                full_block_sum
                + _sliding_sum(
                    col(name), key_window, -lookback_blocks, -lookback_blocks
                )
            ).alias(name)
        )
    return per_block_df.select(*keys, "_block", *carryover_cols)


def checksum(
    alarms: DataFrame,
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
    order_by: Sequence[str] = ("line_no",),
) -> DataFrame:
    """Return one row with the run's ``checksum``: the sum of trailing counts, deduplicated by alarm id.

    The last row in ``order_by`` order is used for each id. Its duplicates still count toward other rows' windows.
    """
    counts_df = recent_counts(
        alarms.select(*order_by, "alarm_id", "camera_id", "alarm_ts"), window_seconds
    )
    return last_per_key(counts_df, ["alarm_id"], order_by).agg(
        total("recent_count").alias("checksum")
    )


def false_alarm_rate_by_burst(
    alarms: DataFrame,
    dispositions: DataFrame,
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
) -> DataFrame:
    """Compute false-alarm rates by alarm type and trailing count, with counts rounded down to a power of two."""
    count = col("recent_count")
    bucket = when(count > 0, power_of_two(floor_log2(count))).otherwise(0)
    return (
        with_verdicts(recent_counts(alarms, window_seconds), dispositions)
        .groupBy("alarm_type", bucket.alias("count_bucket"))
        .agg(
            F.count("*").alias("alarm_count"),
            count_if("judged").alias("disposition_count"),
            count_if("is_false").alias("false_alarm_count"),
        )
        .withColumn(
            "false_alarm_rate", try_divide("false_alarm_count", "disposition_count")
        )
    )
