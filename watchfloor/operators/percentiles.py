"""Exact and approximate percentiles of durations, for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. Here a histogram locates
the few narrow buckets that contain the target ranks, and only the values in those buckets are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, percentile_approx, when

from watchfloor.functions.numbers import widen_to_decimal, int_div
from watchfloor.functions.times import SECOND
from watchfloor.operators.frames import broadcast_if_small
from watchfloor.sources.workspace import materialize

# Buckets are about 1.6% wide, so 64-bit values fall into fewer than 2,800 of them.
_BUCKETS_PER_LOG_UNIT = 64

# The relative rank error of an estimate is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1000


def approximate_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    micros_col: str,
    percents: Sequence[int],
    count_col: str,
) -> DataFrame:
    """Compute each group's row count and ``p<percent>_seconds`` of a duration, using sketches that merge map-side."""
    estimates = percentile_approx(
        micros_col, [percent / 100 for percent in percents], _SKETCH_ACCURACY
    )
    percentile_cols = [
        (col("estimates")[i] / SECOND).alias(f"p{percent}_seconds")
        for i, percent in enumerate(percents)
    ]
    aggregated = rows.groupBy(*keys).agg(
        count("*").alias(count_col), estimates.alias("estimates")
    )
    return aggregated.select(*keys, count_col, *percentile_cols)


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute each group's ``p<percent>_x100``: the percentile of a non-negative integer column, scaled by 100.

    The percentile is the value at position ``percent / 100 * (n - 1)`` among the n sorted values,
    interpolated linearly. Scaling by 100 makes it an integer, so callers can round it without error.
    ``rows`` is read twice; materialize it first if it is expensive to compute.
    """
    bucket_keys = [*keys, "bucket"]
    values = rows.select(
        *keys,
        value_col,
        floor(log1p(value_col) * _BUCKETS_PER_LOG_UNIT).alias("bucket"),
    )
    target_buckets = materialize(
        _select_percentile_buckets(values.groupBy(*bucket_keys).count(), keys, percents)
    )

    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = (
        values.join(broadcast_if_small(target_buckets), bucket_keys)
        .groupBy(*bucket_keys, "group_size", "below", value_col)
        .count()
        .withColumn(
            "below", col("below") + F.sum("count").over(bucket_window) - col("count")
        )
    )
    return ranked.groupBy(*keys).agg(
        *(
            F.sum(widen_to_decimal(value_col) * _interpolation_weight(percent)).alias(
                f"p{percent}_x100"
            )
            for percent in percents
        )
    )


def _select_percentile_buckets(
    histogram: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return the buckets that contribute to a percentile, with the group size and the count of values ``below`` each."""
    group_window = Window.partitionBy(*keys).orderBy("bucket")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_histogram = histogram.withColumns(
        {
            "group_size": F.sum("count").over(unbounded_window),
            "below": F.sum("count").over(group_window) - col("count"),
        }
    )
    return cumulative_histogram.filter(
        sum(map(_interpolation_weight, percents)) > 0
    ).drop("count")


def _interpolation_weight(percent: int) -> Column:
    """Return the interpolation weight, in hundredths, of the ``count`` values starting at zero-based rank ``below``."""
    position = (col("group_size") - 1) * percent
    lower_rank = int_div(position, 100)
    fraction = position % 100

    def weight_if_in_range(rank: Column, weight: Column) -> Column:
        return when(
            (rank >= col("below")) & (rank < col("below") + col("count")), weight
        ).otherwise(0)

    return weight_if_in_range(lower_rank, 100 - fraction) + weight_if_in_range(
        lower_rank + 1, fraction
    )
