"""Data-quality checks that count violations of the constraints a database would enforce on write."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from watchfloor.functions.json_values import JSON_OBJECT, json_type, parse_strict
from watchfloor.functions.numbers import total, sum_where
from watchfloor.operators.frames import no_broadcast, stack
from watchfloor.operators.ordered import last_per_key
from watchfloor.schemas import CAMERA_STATUSES, OUTCOMES


@dataclass(frozen=True)
class Constraints:
    """Constraints for one table. Its foreign key to ``parent`` has the same name as the parent's primary key."""

    key: str
    parent: str | None = None
    one_per_alarm: bool = False
    domain: tuple[str, tuple[str, ...]] | None = None
    nullable: tuple[str, ...] = ()


_DISPOSITION_CONSTRAINTS = Constraints(
    "disposition_id",
    parent="alarms",
    one_per_alarm=True,
    domain=("outcome", OUTCOMES),
    nullable=("dispatched_at",),
)

CONSTRAINTS = {
    "sites": Constraints("site_id"),
    "cameras": Constraints(
        "camera_id", parent="sites", domain=("status", CAMERA_STATUSES)
    ),
    "alarms": Constraints("alarm_id", parent="cameras"),
    "dispositions": _DISPOSITION_CONSTRAINTS,
    "model_predictions": Constraints("prediction_id", parent="alarms"),
    "disposition_feed": _DISPOSITION_CONSTRAINTS,
}


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, the min and max of its first column, and its null count across all columns."""
    return stack(
        table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(table.columns[0]).cast("long").alias("min_key"),
            F.max(table.columns[0]).cast("long").alias("max_key"),
            total(_null_count(table.columns)).alias("null_values"),
        )
        for name, table in tables.items()
    )


def audit_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count violations per table and constraint, including zero counts. ``tables`` must include their parent tables."""
    violation_counts = []
    for name, table in tables.items():
        constraints = CONSTRAINTS[name]
        violation_counts.append(
            _unpivot_violation_counts(name, _audit_rows(table, constraints))
        )
        if constraints.parent:
            violation_counts.append(
                _unpivot_violation_counts(
                    name,
                    _audit_references(table, constraints, tables[constraints.parent]),
                )
            )
    return stack(violation_counts)


def _null_count(columns: list[str]) -> Column:
    return sum(col(name).isNull().cast("int") for name in columns)


def _unpivot_violation_counts(table_name: str, counts: DataFrame) -> DataFrame:
    by_rule = counts.unpivot([], counts.columns, "rule", "violations")
    return by_rule.select(lit(table_name).alias("table_name"), "rule", "violations")


def _audit_rows(table: DataFrame, constraints: Constraints) -> DataFrame:
    """Count primary key, not-null and domain violations in a single scan."""
    violation_conditions = {
        "not_null": _null_count(
            [name for name in table.columns if name not in constraints.nullable]
        )
        > 0
    }
    if constraints.domain:
        column, allowed = constraints.domain
        violation_conditions["domain"] = ~col(column).isin(*allowed)
    duplicate_count = count(constraints.key) - count_distinct(constraints.key)
    return table.agg(
        duplicate_count.alias("primary_key"),
        *(
            count_if(condition).alias(rule)
            for rule, condition in violation_conditions.items()
        ),
    )


def _audit_references(
    table: DataFrame, constraints: Constraints, parent: DataFrame
) -> DataFrame:
    """Count orphaned rows and duplicate references. Rows are pre-aggregated by foreign key to avoid join skew."""
    foreign_key = CONSTRAINTS[constraints.parent].key
    counts = [sum_where(col("has_parent").isNull(), "count").alias("foreign_key")]
    if constraints.one_per_alarm:
        counts.append(total(col("count") - 1).alias("unique_alarm"))
    parent_keys = (
        parent.select(foreign_key).distinct().withColumn("has_parent", lit(True))
    )
    child_counts = (
        table.filter(col(foreign_key).isNotNull()).groupBy(foreign_key).count()
    )
    return child_counts.join(no_broadcast(parent_keys), foreign_key, "left").agg(
        *counts
    )


def reconcile(csv_alarms: DataFrame, stored_alarms: DataFrame) -> DataFrame:
    """Return alarms that exist only in the CSV, exist only in the store, or differ between the two.

    The CSV is deduplicated to the last line per alarm id, matching the result of a backfill.
    """
    fields = ["alarm_type", "camera_id", "event_ts"]
    deduplicated_csv = last_per_key(
        csv_alarms.filter(col("alarm_id") != ""), ["alarm_id"], ["line_no"]
    )
    csv, store = col("csv"), col("store")
    differing_fields = concat_ws(
        ",", *(when(csv[name] != store[name], name) for name in fields)
    )
    return (
        deduplicated_csv.withColumnRenamed("alarm_ts", "event_ts")
        .select("alarm_id", struct(*fields).alias("csv"))
        .join(
            stored_alarms.select("alarm_id", struct(*fields).alias("store")),
            "alarm_id",
            "full",
        )
        .filter(~csv.eqNullSafe(store))
        .select(
            "alarm_id",
            when(store.isNull(), "csv_only")
            .when(csv.isNull(), "store_only")
            .otherwise("differs")
            .alias("status"),
            when(csv != store, differing_fields).alias("differing_fields"),
        )
    )


def profile_metadata(stored_alarms: DataFrame) -> DataFrame:
    """Return the alarm count, camera count and numeric range for each top-level metadata key and JSON type."""
    entries = stored_alarms.select(
        "camera_id",
        explode(parse_strict(col("metadata"), JSON_OBJECT)).alias(
            "metadata_key", "value"
        ),
    )
    numeric_value = when(col("json_type") == "number", col("value").try_cast("double"))
    return (
        entries.withColumn("json_type", json_type(col("value")))
        .withColumn("number", numeric_value)
        .groupBy("metadata_key", "json_type")
        .agg(
            count("*").alias("alarm_count"),
            count_distinct("camera_id").alias("camera_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
    )
