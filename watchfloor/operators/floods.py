"""Handle data skew from alarm floods: millions of alarms from one camera within minutes, or one alarm resent repeatedly.

Time blocks split a busy camera's rows evenly, but a flood creates hot blocks. Operators therefore sample large
inputs and fall back to a slower, skew-tolerant method if they detect one. Results are the same either way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from watchfloor.operators.ordered import time_block
from watchfloor.sources.tables import is_scan_smaller_than
from watchfloor.sources.workspace import materialize

# A block with more rows than this is hot. Inputs below the size limit aren't worth checking for skew.
FLOOD_ROWS = 1_000_000
UNSEARCHED_BYTES = 16 * 2**20

_SAMPLES_PER_HOT_BLOCK = 100


def has_hot_block(
    rows: DataFrame,
    keys: Sequence[str] = ("camera_id",),
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> bool:
    """Estimate from a sample whether any key has more than ``FLOOD_ROWS`` rows in one time block.

    ``parse`` converts raw rows to alarms. It is applied only to the sample.
    """
    if is_scan_smaller_than(rows, UNSEARCHED_BYTES):
        return False
    fraction = min(1.0, _SAMPLES_PER_HOT_BLOCK / FLOOD_ROWS)
    sample = rows.sample(fraction, seed=0)
    block_counts = (
        (parse(sample) if parse else sample)
        .groupBy(*keys, time_block("alarm_ts"))
        .count()
    )
    return not block_counts.filter(col("count") > FLOOD_ROWS * fraction).isEmpty()


def with_balanced_blocks(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows by a unique ``order`` into similarly sized blocks, adding the partition id as ``block``."""
    return materialize(
        rows.repartitionByRange(*order).withColumn("block", spark_partition_id())
    )
