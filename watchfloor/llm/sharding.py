"""Hilbert curve sharding in Spark SQL.

Each metadata dimension is quantised into equal-frequency cells, and rows are sorted by their cell's index on a
Hilbert curve over all dimensions. A contiguous range of the curve covers a compact region, so readers can use
per-shard min/max statistics for data skipping, whichever dimensions they filter on.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from watchfloor.llm.frames import (
    let,
    pack_row,
    save_step,
    shuffle_partitions,
    unpack_row,
)
from watchfloor.operators.frames import scalar_aggregate
from watchfloor.operators.ordered import with_global_row_number, with_global_running_sum
from watchfloor.session import run_concurrently

_OUTPUT_COLUMNS = ("curve_index", "shard", "slot")


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int = 16,
    ties: Sequence[Column | str] = ("doc_id",),
    weight: Column | None = None,
    row_bytes: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the zero-based row number within a shard in curve order.

    Shard row counts differ by at most one. If a positive ``weight`` is given, such as row size in bytes, shards are
    balanced by total weight instead, to within plus or minus the largest row weight. Each dimension has ``2 ** bits``
    cells, with nulls in the first. Rows within a cell are ordered by their dimensions and then by ``ties``, so a
    skewed cell can be split like any other range. Duplicate rows get distinct slots.

    Sorting by size clusters the largest rows together. For large rows, pass ``row_bytes`` to balance the sort
    partitions by bytes instead of row count. This does not affect the result.
    """
    if shards < 1 or not 1 <= bits <= 16 or not 1 <= len(dimensions) * bits <= 63:
        raise ValueError(
            "at least one shard and one dimension are needed, with 1 to 16 bits each and 63 in all"
        )
    sort_exprs = {f"order_{i}": expr for i, expr in enumerate([*dimensions, *ties])}
    dimension_names = list(sort_exprs)[: len(dimensions)]
    sort_cols = [
        (col(expr) if isinstance(expr, str) else expr).alias(name)
        for name, expr in sort_exprs.items()
    ]
    size_cols = _at_least_one(weight).alias("weight"), _at_least_one(row_bytes).alias(
        "bytes"
    )
    rows = docs.select(pack_row(docs), *sort_cols, *size_cols)

    metadata = save_step(rows.select(*sort_exprs, "bytes"))
    total, has_skewed_key = _count_rows_and_detect_skew(metadata, list(sort_exprs))
    if has_skewed_key:
        # Range partitioning can't split equal keys. Add a unique id as a tiebreaker and materialise it so it is stable.
        sort_exprs["serial"] = monotonically_increasing_id()
        rows = metadata = save_step(rows.withColumn("serial", sort_exprs["serial"]))
    cells = run_concurrently(
        docs.sparkSession,
        *(partial(_cell, metadata, name, total, bits) for name in dimension_names),
    )
    curve_index = hilbert_index(cells, bits)
    sort_keys = ["curve_index", *sort_exprs]
    rows, metadata = rows.withColumn("curve_index", curve_index), metadata.withColumn(
        "curve_index", curve_index
    )
    sorted_rows = (
        rows.orderBy(*sort_keys)
        if row_bytes is None
        else _range_sort_by_bytes(rows, metadata, sort_keys)
    )
    numbered = with_global_row_number(
        sorted_rows.drop(*sort_exprs), "number", keep=save_step
    ).withColumn("number", col("number") - 1)

    if weight is None:
        shard_by_start = {-(-shard * total // shards): shard for shard in range(shards)}
    else:
        shard_by_start = dict(
            sorted(
                _compute_partition_bounds(
                    numbered, col("number"), "weight", shards
                ).collect()
            )
        ) or {0: 0}
    range_index = _binary_search_floor(lit(list(shard_by_start)), col("number"))
    return numbered.withColumn("run", range_index).select(
        *unpack_row(docs, _OUTPUT_COLUMNS),
        "curve_index",
        lit(list(shard_by_start.values()))[col("run")].cast("int").alias("shard"),
        (col("number") - lit(list(shard_by_start))[col("run")]).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new path. Each file holds a contiguous range of its shard's slots."""
    sharded.orderBy("shard", "slot").write.parquet(path, partitionBy="shard")


def shard_ranges(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard statistics for pruning: ``rows``, ``<dimension>_min`` and ``<dimension>_max``."""
    min_max_cols = [
        agg_fn(name).alias(f"{name}_{agg_fn.__name__}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return sharded.groupBy("shard").agg(count("*").alias("rows"), *min_max_cols)


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Compute a point's Hilbert index using Skilling's transform ("Programming the Hilbert curve", 2004)."""
    num_dimensions = len(cells)

    def bit_mask(step: Column) -> Column:
        """Return the mask for a step. Steps iterate over the dimensions at each bit, most significant bit first."""
        return call_function(
            "shiftright", lit(2 ** (bits - 1)), floor(step / num_dimensions).cast("int")
        )

    def is_bit_set(axes: Column, step: Column) -> Column:
        return axes[step % num_dimensions].bitwiseAND(bit_mask(step)) != 0

    def invert_or_swap(axes: Column, step: Column) -> Column:
        """Invert the first axis's lower bits if this step's bit is set; otherwise swap them with the current axis's."""
        low_mask = bit_mask(step) - 1
        dim = step % num_dimensions
        swap_mask = axes[0].bitwiseXOR(axes[dim]).bitwiseAND(low_mask)
        inverted = transform(
            axes,
            lambda axis, i: when(i == 0, axis.bitwiseXOR(low_mask)).otherwise(axis),
        )
        swapped = transform(
            axes,
            lambda axis, i: when(
                (i == 0) | (i == dim), axis.bitwiseXOR(swap_mask)
            ).otherwise(axis),
        )
        return when(is_bit_set(axes, step), inverted).otherwise(swapped)

    def decode_gray_code(axes: Column) -> Column:
        def append_bit(acc: Column, step: Column) -> Column:
            return acc * 2 + (acc + is_bit_set(axes, step).cast("long")) % 2

        return aggregate(steps, lit(0).cast("long"), append_bit)

    steps = sequence(lit(0), lit(num_dimensions * bits - 1))
    return let(
        aggregate(steps, array(*cells).cast("array<int>"), invert_or_swap),
        decode_gray_code,
    )


def _count_rows_and_detect_skew(
    metadata: DataFrame, keys: list[str]
) -> tuple[int, bool]:
    """Return the row count and whether any duplicate key holds more bytes than an average shuffle partition."""
    key_stats = metadata.groupBy(*keys).agg(
        count("*").alias("rows"), F.sum("bytes").alias("bytes")
    )
    skew_condition = F.max(when(col("rows") > 1, col("bytes"))) > F.sum(
        "bytes"
    ) / shuffle_partitions(metadata)
    total, is_skewed = key_stats.agg(F.sum("rows"), skew_condition).first()
    return total or 0, bool(is_skewed)


def _cell(metadata: DataFrame, name: str, total: int, bits: int) -> Column:
    """Map each value to a quantile cell by its global midrank. Only each cell's minimum is collected to the driver."""
    counts = with_global_running_sum(
        metadata.groupBy(name).count().orderBy(name), "upto", col("count")
    )
    cell = floor((col("upto") - col("count") / 2) * 2**bits / max(total, 1))
    min_by_cell = dict(
        sorted(counts.dropna(subset=name).groupBy(cell).agg(F.min(name)).collect())
    )
    if not min_by_cell:
        return lit(0)
    matched_cell = lit(list(min_by_cell))[
        _binary_search_floor(lit(list(min_by_cell.values())), col(name))
    ]
    return when(col(name).isNull(), 0).otherwise(matched_cell)


def _at_least_one(size: Column | None) -> Column:
    return greatest(lit(size), lit(1)).cast("long")


def _compute_partition_bounds(
    df: DataFrame, key: Column, size_col: str, num_partitions: int
) -> DataFrame:
    """Return the ``first`` key of each ``part`` of roughly equal size. Rows are assigned by their midpoint offset."""
    key_sizes = save_step(df.select(key.alias("key"), size_col))
    total = key_sizes.agg(F.sum(size_col)).first()[0] or 1
    cumulative = with_global_running_sum(
        key_sizes.orderBy("key"), "upto", col(size_col), keep=save_step
    )
    partition_id = floor(
        (col("upto") - col(size_col) / 2) * num_partitions / total
    ).alias("part")
    return (
        cumulative.groupBy(partition_id)
        .agg(F.min("key").alias("first"))
        .select("first", "part")
    )


def _range_sort_by_bytes(
    df: DataFrame, metadata: DataFrame, keys: list[str]
) -> DataFrame:
    """Range-partition and sort the rows, using byte-balanced bounds computed from the narrow metadata."""
    num_partitions = shuffle_partitions(df)
    key = struct(*keys)
    bounds = scalar_aggregate(
        save_step(_compute_partition_bounds(metadata, key, "bytes", num_partitions)),
        sort_array(collect_list("first")),
    )
    partition_id = let(
        col("bounds"), lambda lower_bounds: _binary_search_floor(lower_bounds, key)
    )
    assigned = (
        df.withColumn("bounds", bounds).withColumn("task", partition_id).drop("bounds")
    )
    return assigned.repartitionById(num_partitions, "task").sortWithinPartitions(*keys)


def _binary_search_floor(sorted_values: Column, value: Column) -> Column:
    """Binary-search an ascending array for the index of the last element <= ``value``, or 0 if there is none."""

    def advance(index: Column, exponent: Column) -> Column:
        candidate = index + F.pow(2, exponent).cast("int")
        return when(get(sorted_values, candidate) <= value, candidate).otherwise(index)

    return aggregate(
        sequence(floor(log2(F.size(sorted_values) + 1)), lit(0)), lit(0), advance
    )
