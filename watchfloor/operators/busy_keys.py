"""Skew-aware joins of alarms to camera or type dimension tables, where one key may hold a third of the rows.

Small tables are broadcast. Otherwise, hot keys (those with more rows than the average shuffle partition) are salted,
and only their dimension rows are replicated, once per salt value. Adaptive query execution can also split a skewed
join, but only after the shuffle and only with settings that the session may not have enabled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from watchfloor.operators.frames import scalar_aggregate
from watchfloor.session import SHUFFLE_PARTITIONS_KEY
from watchfloor.sources.tables import is_scan_smaller_than
from watchfloor.sources.workspace import materialize

# Broadcast threshold on a table's total file size, set well below Spark's default of 10 MB.
BROADCAST_FILE_BYTES = 4 * 2**20


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a dimension ``table`` with few rows per ``key``, using an ``inner`` or ``left`` join.

    ``spread_by`` is a column that varies within a key, such as an id. The salt is derived from its hash, so it is
    deterministic across task retries. Hot keys are detected in ``rows`` by default. If ``rows`` is expensive to compute
    and derives from a larger but cheaper DataFrame, pass that as ``counted``. The counts never affect the result.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', got {how!r}")
    if is_scan_smaller_than(table, BROADCAST_FILE_BYTES):
        return rows.join(broadcast(table), key, how)

    num_partitions = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    hot_keys = broadcast(
        materialize(
            _hot_key_salt_counts(
                rows if counted is None else counted, key, num_partitions
            )
        )
    )
    num_salts = coalesce("_parts", lit(1))
    # Null keys never match, so their rows can be spread across all partitions.
    salt = pmod(
        xxhash64(spread_by),
        when(col(key).isNull(), num_partitions).otherwise(num_salts),
    )
    salted = rows.join(hot_keys, key, "left").withColumn("_part", salt).drop("_parts")
    replicated = table.join(hot_keys, key, "left").withColumn(
        "_part", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated.drop("_parts"), [key, "_part"], how).drop("_part")


def _hot_key_salt_counts(rows: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Return each hot key with the number of salt values it needs. The result has fewer than ``num_partitions`` rows."""
    counts = rows.groupBy(key).count()
    num_salts = ceil(
        col("count") / scalar_aggregate(counts, F.sum("count")) * num_partitions
    )
    return counts.select(key, num_salts.alias("_parts")).filter(col("_parts") > 1)
