"""Small DataFrame helpers that several operators share."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
)

# Assumes narrow rows (a few keys and numbers), for which the broadcast hash table is tens of megabytes.
BROADCAST_ROWS = 500_000


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row.

    The optimizer inlines an ordinary column's expression into every filter that references it. It
    cannot do so through a generator.
    """
    return rows.withColumn(name, explode(array(value)))


def broadcast_if_small(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized, narrow DataFrame if it is small. Counts rows unless ``count`` is given.

    Spark doesn't know the size of an intermediate result in advance. Without the hint, it would shuffle the
    large side of a join before discovering that it could broadcast the small side.
    """
    return (
        broadcast(rows)
        if (rows.count() if count is None else count) <= BROADCAST_ROWS
        else rows
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with null-safe equality, so null keys match each other as they do in ``groupBy``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_conditions).drop(
        *right_aliases.values()
    )


def no_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast. Use it when both sides grow with alarm volume.

    Ids compress so well that Spark would broadcast millions of them, which is slower than a shuffle.
    """
    return rows.hint("merge")


def scalar_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery for use in other expressions."""
    return rows.agg(aggregate).scalar()


def observed(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach metrics to be computed during a write. Return the DataFrame and the Observation to ``get`` them from.

    No shuffle may follow: Spark counts each final-stage task once, but counts earlier tasks again on every rerun.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        ),
        observation,
    )


def collect_timestamp_literals(rows: DataFrame, *aggregates: Column) -> list[Column]:
    """Eagerly compute timestamp aggregates and return them as literals, which allows predicate pushdown."""
    micros = rows.agg(*map(unix_micros, aggregates)).first()
    return [timestamp_micros(lit(value).cast("long")) for value in micros]
