"""Upserts keyed on alarm id. The last write wins, based on arrival order rather than event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, exists, lit, struct, when

from watchfloor.functions.json_values import (
    JSON_OBJECT,
    canonical_object,
    number_value,
    parse_strict,
    same_json,
)
from watchfloor.operators.frames import no_broadcast, stack, with_column_evaluated_once
from watchfloor.operators.ordered import last_per_key, with_lag
from watchfloor.operators.raw_alarms import TEXT_FIELDS, normalize_timestamps
from watchfloor.operators.requests import ARRIVAL_ORDER_COLUMNS, arrival_block

ALARM_VALUE_COLUMNS = ["camera_id", "event_ts", "alarm_type", "metadata"]
STORE_COLUMNS = ["alarm_id", *ALARM_VALUE_COLUMNS, "ingested_at"]


def latest_incoming_per_alarm(
    incoming: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER_COLUMNS
) -> DataFrame:
    """Return the latest incoming row for each alarm, with ``ingested_at`` set to ``received_at``."""
    return last_per_key(incoming, ["alarm_id"], order_by).withColumn(
        "ingested_at", col("received_at")
    )


def upsert_events(
    stored: DataFrame,
    incoming: DataFrame,
    order_by: Sequence[str] = ARRIVAL_ORDER_COLUMNS,
) -> DataFrame:
    """Return ``stored`` with ``incoming`` upserted in ``order_by`` order. Each update replaces the entire row."""
    # Stored rows have null arrival columns and nulls sort first, so incoming rows take precedence.
    versions_df = stack(
        [stored, incoming.withColumn("ingested_at", col("received_at"))]
    )
    return last_per_key(versions_df, ["alarm_id"], order_by).select(*STORE_COLUMNS)


def with_confidence(stored: DataFrame) -> DataFrame:
    """Add the top-level ``confidence`` from each stored alarm's metadata, or null if it is not a JSON number."""
    parsed_df = with_column_evaluated_once(
        stored, "confidence", parse_strict(col("metadata"), JSON_OBJECT)["confidence"]
    )
    confidence = number_value(col("confidence")).alias("confidence")
    return parsed_df.select("alarm_id", *ALARM_VALUE_COLUMNS, confidence, "ingested_at")


def validate_csv_rows(raw_df: DataFrame) -> DataFrame:
    """Validate raw CSV rows against the payload rules, adding ``alarm_ts`` and a ``reason`` for each invalid row."""
    has_missing_field = exists(
        array(*TEXT_FIELDS), lambda text: text.isNull() | (text == "")
    )
    return normalize_timestamps(raw_df).withColumn(
        "reason", when(has_missing_field, "bad_field").otherwise(col("reason"))
    )


def with_replaced_version(payloads: DataFrame, stored: DataFrame) -> DataFrame:
    """Add a ``replaced`` struct with the value and arrival columns of the version that each payload overwrites.

    Uses the alarm's previous payload, falling back to its stored row (with null arrival columns), then to null.
    """
    version = struct(*ALARM_VALUE_COLUMNS, *ARRIVAL_ORDER_COLUMNS)
    lagged_df = with_lag(
        payloads.distinct(),
        "replaced",
        version,
        ["alarm_id"],
        ARRIVAL_ORDER_COLUMNS,
        arrival_block(),
    )
    null_arrival_cols = {
        name: lit(None).cast(payloads.schema[name].dataType)
        for name in ARRIVAL_ORDER_COLUMNS
    }
    stored_versions_df = stored.withColumns(null_arrival_cols).select(
        col("alarm_id").alias("lookup"), version.alias("original")
    )
    # Only an alarm's first payload needs the stored row. Later payloads join on their request id, and any
    # match is ignored, so that a frequently resent alarm doesn't skew the join.
    join_key = when(col("replaced").isNull(), col("alarm_id")).otherwise(
        col("request_id").cast("string")
    )
    return (
        lagged_df.withColumn("lookup", join_key)
        .join(no_broadcast(stored_versions_df), "lookup", "left")
        .select(*payloads.columns, coalesce("replaced", "original").alias("replaced"))
    )


def change_log(payloads: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each payload as an ``insert``, a ``retry`` (values unchanged) or a ``correction``."""
    previous = col("replaced")
    # Payload metadata is already canonical JSON; stored metadata may have arbitrary formatting.
    previous_metadata = when(
        previous["request_id"].isNull(), canonical_object(previous["metadata"])
    ).otherwise(previous["metadata"])
    is_unchanged = (
        (previous["camera_id"] == col("camera_id"))
        & (previous["event_ts"] == col("event_ts"))
        & (previous["alarm_type"] == col("alarm_type"))
        & same_json(previous_metadata, col("metadata"))
    )
    return with_replaced_version(payloads, stored).select(
        "request_id",
        "payload_index",
        "alarm_id",
        when(previous.isNull(), "insert")
        .when(is_unchanged, "retry")
        .otherwise("correction")
        .alias("action"),
        previous["camera_id"].alias("previous_camera_id"),
        previous["event_ts"].alias("previous_event_ts"),
    )
