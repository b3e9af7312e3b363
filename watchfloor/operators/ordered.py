"""Order-dependent operations that stay parallel under key skew.

A window function sorts all rows of a key in one task. Here a key's rows are split into *blocks* along the sort
order, usually ten minutes each. Blocks are sorted independently, and only one or two summary rows per block are
combined per key, so the size of the largest group depends on the time range and not on the number of rows.

Global orderings use the range partitions of Spark's distributed sort as blocks, with one summary value each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    when,
)

from watchfloor.functions.times import MINUTE, time_bucket
from watchfloor.operators.frames import no_broadcast
from watchfloor.session import SHUFFLE_PARTITIONS_KEY
from watchfloor.sources.workspace import materialize

BLOCK = 10 * MINUTE

# Maximum rows of one key to shuffle to a single task, and the number of salt buckets used above that limit.
_ROWS_PER_KEY = 1_000_000
_TOP_N_SALT_BUCKETS = 256

_SMALL_LIMIT_THRESHOLD = 10_000
_LONG_MIN = -(2**63)

# Computes a DataFrame once and stores it durably, so that executor loss cannot change the result.
Materializer = Callable[[DataFrame], DataFrame]


def time_block(time: Column | str) -> Column:
    return time_bucket(time, BLOCK)


def with_preceding_max(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Column,
    block: Column | None,
) -> DataFrame:
    """Add the maximum ``value`` among the key's rows with a strictly lower integer ``order``.

    ``block`` must be non-decreasing in ``order``. It may be None if each key is known to have few rows.
    """

    def preceding_window(
        partition_cols: Sequence[str], order_col: Column | str
    ) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rangeBetween(Window.unboundedPreceding, -1)
        )

    if block is None:
        return rows.withColumn(name, F.max(value).over(preceding_window(keys, order)))
    block_keys = [*keys, "_block"]
    rows = rows.withColumn("_block", block)
    preceding_maxima = (
        rows.groupBy(*block_keys)
        .agg(F.max(value).alias("_carried"))
        .withColumn(
            "_carried", F.max("_carried").over(preceding_window(keys, "_block"))
        )
    )
    max_in_block = F.max(value).over(preceding_window(block_keys, order))
    joined = rows.join(no_broadcast(preceding_maxima), block_keys)
    return joined.withColumn(name, greatest(max_in_block, "_carried")).drop(
        "_block", "_carried"
    )


def running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **values: Column,
) -> DataFrame:
    """Add each value's running sum per key, and its total per key as ``<name>_total``.

    ``block`` must be non-decreasing in ``order``. Rows that tie in ``order`` are included in each other's sums.
    """
    block_keys = [*keys, "_block"]
    rows = rows.withColumn("_block", block)
    key_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = (
        rows.groupBy(*block_keys)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            *block_keys,
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
                for name in values
            ),
            *(
                F.sum(name).over(unbounded_window).alias(f"{name}_total")
                for name in values
            ),
        )
    )
    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    sums = {
        name: col(name) + F.sum(value).over(block_window)
        for name, value in values.items()
    }
    return (
        rows.join(no_broadcast(block_offsets), block_keys)
        .withColumns(sums)
        .drop("_block")
    )


def with_lag(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
) -> DataFrame:
    """Add the ``value`` of the key's previous row, as ``lag`` would. ``order`` must be unique within a key.

    The lag is first computed within each block. Only each block's first and last rows are then regrouped
    per key to resolve it across block boundaries.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    lagged = rows.withColumn("_block", block).withColumns(
        {
            name: lag(value).over(block_window),
            "_first": lag("_block").over(block_window).isNull(),
            "_last": lead("_block").over(block_window).isNull(),
        }
    )
    # Set the block to null on boundary rows so that they share one window partition per key.
    regrouped = lagged.withColumn(
        "_block", when(~col("_first") & ~col("_last"), col("_block"))
    )
    previous = when(col("_first"), lag(value).over(block_window)).otherwise(col(name))
    return regrouped.withColumn(name, previous).drop("_block", "_first", "_last")


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep each key's first ``limit`` rows in ``order``, numbered from 1.

    Spark applies the limit to each input partition before the shuffle, but only up to a threshold, and a hot key
    still shuffles ``limit`` rows from each one. If that is too many, a salted top-N pass runs first.
    """

    def take_top_n(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)

    conf = rows.sparkSession.conf
    has_limit_pushdown = limit <= int(
        conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if (
        not has_limit_pushdown
        or limit * int(conf.get(SHUFFLE_PARTITIONS_KEY)) > _ROWS_PER_KEY
    ):
        rows = take_top_n(
            rows.withColumn("_salt", spark_partition_id() % _TOP_N_SALT_BUCKETS),
            [*keys, "_salt"],
        ).drop("_salt")
    return take_top_n(rows, keys)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's last row in ``order``; nulls sort lowest."""
    return top_n_per_key(
        rows, keys, [desc(column) for column in order], 1, "_rank"
    ).drop("_rank")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's first row in ``order``; nulls sort lowest."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def with_global_row_number(
    sorted_rows: DataFrame, name: str, keep: Materializer = materialize
) -> DataFrame:
    """Number sorted rows consecutively from 1. The default ``keep`` also preserves row order."""
    indexed_rows = _materialize_row_positions(sorted_rows, keep)
    row_counts, min_ids = _collect_partition_aggregates(
        indexed_rows, F.count("*"), F.min("_place"), default=0
    )
    offsets = [
        rows_before - min_id
        for rows_before, min_id in zip(accumulate(row_counts, initial=0), min_ids)
    ]
    return indexed_rows.withColumn(
        name, _lookup_partition_value(offsets) + col("_place") + 1
    ).drop("_range", "_place")


def first_rows(rows: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the first ``count`` rows in a unique ``order``. Only small counts use ``limit``, as it ends in one task."""
    if count <= _SMALL_LIMIT_THRESHOLD:
        return rows.orderBy(*order).limit(count)
    return (
        with_global_row_number(rows.orderBy(*order), "_number")
        .filter(col("_number") <= count)
        .drop("_number")
    )


def with_global_running_sum(
    sorted_rows: DataFrame, name: str, value: Column, keep: Materializer = materialize
) -> DataFrame:
    """Add the running sum of an integer column over all sorted rows, including the current row."""
    indexed_rows = _materialize_row_positions(sorted_rows, keep)
    (sums,) = _collect_partition_aggregates(indexed_rows, F.sum(value), default=0)
    preceding_sum = _lookup_partition_value(accumulate(sums, initial=0))
    return _with_column_per_partition(
        indexed_rows,
        len(sums),
        name,
        preceding_sum + F.sum(value).over(_partition_running_window()),
    )


def with_global_running_max(
    sorted_rows: DataFrame, name: str, value: Column
) -> DataFrame:
    """Add the running maximum of an integer column over all sorted rows, including the current row."""
    indexed_rows = _materialize_row_positions(sorted_rows)
    (maxima,) = _collect_partition_aggregates(
        indexed_rows, F.max(value), default=_LONG_MIN
    )
    preceding_max = _lookup_partition_value(accumulate(maxima, max, initial=_LONG_MIN))
    return _with_column_per_partition(
        indexed_rows,
        len(maxima),
        name,
        greatest(preceding_max, F.max(value).over(_partition_running_window())),
    )


def _materialize_row_positions(
    sorted_rows: DataFrame, keep: Materializer = materialize
) -> DataFrame:
    """Add each row's partition id and position, and materialize them so that task retries cannot change them."""
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return keep(sorted_rows.withColumns(position_cols))


def _collect_partition_aggregates(
    indexed_rows: DataFrame, *aggregates: Column, default: int
) -> list[tuple[int, ...]]:
    """Collect each aggregate's value for every partition, using ``default`` for empty partitions."""
    by_partition = {
        partition_id: values
        for partition_id, *values in indexed_rows.groupBy("_range")
        .agg(*aggregates)
        .collect()
    }
    defaults = [default] * len(aggregates)
    return list(
        zip(
            *(
                by_partition.get(partition_id, defaults)
                for partition_id in range(max(by_partition, default=0) + 1)
            )
        )
    )


def _lookup_partition_value(values: Iterable[int]) -> Column:
    """Look up the value for the row's partition. The values are encoded as a string so the plan needs only one literal."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")[
        col("_range")
    ]


def _partition_running_window() -> WindowSpec:
    return (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _with_column_per_partition(
    indexed_rows: DataFrame, num_partitions: int, name: str, value: Column
) -> DataFrame:
    """Add a column using one task per range. Hash partitioning would give some tasks several ranges and others none."""
    repartitioned = (
        indexed_rows.repartitionById(num_partitions, "_range")
        if num_partitions > 1
        else indexed_rows
    )
    return repartitioned.withColumn(name, value).drop("_range", "_place")
