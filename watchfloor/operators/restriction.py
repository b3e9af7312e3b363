"""Look up a batch of keys in a large table, at a cost proportional to the batch size.

The keys become a predicate that is pushed down to Parquet row group and page statistics. If the table is sorted by
the key columns, only pages that contain a key are read, however sparse the keys are.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from watchfloor.operators.frames import BROADCAST_ROWS, broadcast_if_small
from watchfloor.session import (
    IN_FILTER_THRESHOLD_KEY,
    RECOMMENDED_SETTINGS,
    sql_settings,
)
from watchfloor.sources.workspace import materialize

# Per-column limits on IN-list values and range predicates. Above MOST_LISTED values, dense clusters become ranges.
MOST_LISTED = 4096
MOST_RANGES = 32

_MAX_IN_LIST_SIZE = int(RECOMMENDED_SETTINGS[IN_FILTER_THRESHOLD_KEY])
_COMPARISON_PREFIX_BYTES = 32

# Templates for each supported type: (expression collected to the driver, SQL literal). Dates and timestamps are
# collected as integers to avoid Python's time zone and range limits, and strings as bytes to avoid escaping.
_CODECS = {
    "int": ("{}", "{}"),
    "bigint": ("{}", "{}L"),
    "string": ("binary({})", "string(X'{}')"),
    "timestamp": ("unix_micros({})", "timestamp_micros({}L)"),
    "date": ("unix_date({})", "date_from_unix_date({})"),
}


class SemiJoinFilter:
    """Left semi join on all columns of ``keys_df``, with predicate pushdown. Null keys never match.

    ``keys_df`` is read more than once, so it should be materialized. The scan is filtered on the table's sort columns,
    ``ordered_by`` (default: all key columns). A small ``keys_df`` is broadcast, so the join runs before any shuffle.
    """

    def __init__(
        self, keys_df: DataFrame, ordered_by: Sequence[str] | None = None
    ) -> None:
        filter_cols = ordered_by or keys_df.columns
        codecs = {
            name: _CODECS[dtype]
            for name, dtype in keys_df.dtypes
            if dtype in _CODECS and name in filter_cols
        }
        encoded_df = keys_df.select(
            *(
                expr(encode.format(name)).alias(name)
                for name, (encode, _) in codecs.items()
            )
        )
        count, *bounds = encoded_df.agg(
            F.count("*"), *(array(F.min(name), F.max(name)) for name in codecs)
        ).first()
        if count <= BROADCAST_ROWS:
            filter_specs = [
                compute_covering_ranges(sorted(values.drop_null().unique().to_pylist()))
                for values in encoded_df.toArrow().columns
            ]
        else:
            filter_specs = [
                ([], [] if None in min_max else [min_max]) for min_max in bounds
            ]
        predicates = (
            _build_predicate_sql(name, template, *spec)
            for (name, (_, template)), spec in zip(codecs.items(), filter_specs)
        )
        self._filter = " AND ".join(["true", *predicates])
        self._wanted = broadcast_if_small(keys_df, count)

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Materialize and return the matching rows."""
        spark = rows.sparkSession
        threshold_sufficient = (
            int(spark.conf.get(IN_FILTER_THRESHOLD_KEY)) >= _MAX_IN_LIST_SIZE
        )
        with sql_settings(
            spark,
            (
                {}
                if threshold_sufficient
                else {IN_FILTER_THRESHOLD_KEY: str(_MAX_IN_LIST_SIZE)}
            ),
        ):
            matched_df = rows.filter(self._filter).join(
                self._wanted, self._wanted.columns, "left_semi"
            )
            return materialize(matched_df.select(*rows.columns))


def compute_covering_ranges(values: list) -> tuple[list, list[tuple]]:
    """Return IN-list values and inclusive ranges that cover the sorted ``values`` with few false positives.

    Values are split into clusters at the widest gaps. The largest clusters become ranges; the rest go in the IN list.
    """
    if len(values) <= MOST_LISTED:
        return values, []
    ordinals = [_to_ordinal(value) for value in values]
    split_points = nlargest(
        MOST_LISTED, range(1, len(values)), key=lambda i: ordinals[i] - ordinals[i - 1]
    )
    while True:
        clusters = sorted(
            (
                values[start:stop]
                for start, stop in pairwise([0, *sorted(split_points), None])
            ),
            key=len,
        )
        in_values = [value for cluster in clusters[:-MOST_RANGES] for value in cluster]
        if len(in_values) <= MOST_LISTED:
            return sorted(in_values), [
                (cluster[0], cluster[-1]) for cluster in clusters[-MOST_RANGES:]
            ]
        del split_points[len(split_points) * 3 // 4 :]


def _to_ordinal(value: int | bytes) -> int:
    return (
        value
        if isinstance(value, int)
        else int.from_bytes(
            value[:_COMPARISON_PREFIX_BYTES].ljust(_COMPARISON_PREFIX_BYTES, b"\0")
        )
    )


def _build_predicate_sql(
    name: str, literal_template: str, in_values: list, ranges: list[tuple]
) -> str:
    """Build the predicate as a SQL string, which takes one JVM call. The Column API would take several per value."""

    def format_literals(values: Sequence) -> list[str]:
        return [
            literal_template.format(value if isinstance(value, int) else value.hex())
            for value in values
        ]

    in_lists = (
        format_literals(in_values[start : start + _MAX_IN_LIST_SIZE])
        for start in range(0, len(in_values), _MAX_IN_LIST_SIZE)
    )
    predicates = [f"{name} IN ({', '.join(values)})" for values in in_lists]
    predicates += [
        f"{name} >= {lower} AND {name} <= {upper}"
        for lower, upper in map(format_literals, ranges)
    ]
    return f"({' OR '.join(['false', *predicates])})"
