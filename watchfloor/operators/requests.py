"""Parse and validate the ingestion service's requests.

A request log has ``request_id``, ``received_at``, ``path`` and ``body``; rows with the same id are duplicates.
Payloads are validated within their request's row, so accepting or rejecting a whole request needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    floor,
    get,
    is_variant_null,
    lit,
    map_keys,
    nullif,
    posexplode,
    regexp_extract,
    size,
    struct,
    timestamp_seconds,
    to_json,
    transform,
    try_variant_get,
    when,
)

from watchfloor.functions.json_values import (
    JSON_OBJECT,
    exact_members,
    is_object,
    may_be_rounded,
    number_value,
    parse_strict,
    string_value,
)
from watchfloor.functions.times import (
    SECOND,
    parse_zoned_timestamp,
    time_bucket,
    timestamp_error_reason,
)
from watchfloor.operators.frames import with_column_evaluated_once

# Service endpoints, allowed payload keys, and read limits.
SINGLE_PATH = "/alarms"
BULK_PATH = "/alarms/bulk"
READ_PATH_PATTERN = r"(?s)\A/cameras/([^/]+)/recent(\?limit=.*)?\z"
PAYLOAD_KEYS = ("alarm_id", "camera_id", "timestamp", "alarm_type", "metadata")
DEFAULT_READ_LIMIT = 20
MAX_READ_LIMIT = 1000

MAX_EPOCH_SECONDS = 10**10

# The order in which payloads are applied. It must be stored in columns, because DataFrames are unordered.
ARRIVAL_ORDER_COLUMNS = ["received_at", "request_id", "payload_index"]

_REQUIRED_TEXT_FIELDS = ("alarm_id", "camera_id", "alarm_type")
_TYPED_FIELDS = ("alarm_id", "camera_id", "event_ts", "alarm_type")


def arrival_block() -> Column:
    """Bucket arrival times into blocks for ordered operations. Blocks are short enough to split even a retry storm."""
    return time_bucket("received_at", 10 * SECOND)


def validate_write_requests(requests: DataFrame) -> DataFrame:
    """Filter to write requests and validate each one. Supports streaming DataFrames.

    Adds the validated ``payloads`` and the receipt columns: ``status`` (accepted, empty or invalid),
    ``ingested_count``, ``first_bad_index`` and ``reason``. Only rejected requests keep their ``body``.
    If parsing may have lost numeric precision, ``exact_metadata`` holds each payload's metadata with numbers as sent.
    """
    body = col("body")
    objects = when(
        col("path") == BULK_PATH, parse_strict(body, f"array<{JSON_OBJECT}>")
    ).otherwise(array(parse_strict(body, JSON_OBJECT)))
    parsed = with_column_evaluated_once(
        requests.filter(col("path").isin(SINGLE_PATH, BULK_PATH)), "objects", objects
    )

    # Treat a non-array bulk body as a single malformed payload.
    payloads = coalesce("objects", array(lit(None).cast(JSON_OBJECT)))
    for step in (_extract_payload_fields, _with_event_time, _with_rejection_reason):
        payloads = transform(payloads, step)
    validated = with_column_evaluated_once(parsed, "payloads", payloads)

    first_bad_pos = array_position(
        transform("payloads", lambda payload: payload["reason"].isNotNull()), True
    )
    validated = with_column_evaluated_once(
        validated, "first_bad", nullif(first_bad_pos.cast("int") - 1, lit(-1))
    )
    is_invalid = col("first_bad").isNotNull()
    is_empty = size("payloads") == 0
    body_as_array = when(col("path") == BULK_PATH, body).otherwise(
        concat(lit("["), body, lit("]"))
    )
    return validated.select(
        "request_id",
        "received_at",
        "path",
        when(is_invalid | is_empty, body).alias("body"),
        "payloads",
        when(
            ~is_invalid & may_be_rounded(body), exact_members(body_as_array, "metadata")
        ).alias("exact_metadata"),
        when(is_invalid, "invalid")
        .when(is_empty, "empty")
        .otherwise("accepted")
        .alias("status"),
        when(is_invalid, 0)
        .otherwise(size("payloads"))
        .cast("long")
        .alias("ingested_count"),
        when(col("objects").isNotNull(), col("first_bad")).alias("first_bad_index"),
        when(is_invalid, get("payloads", "first_bad")["reason"])
        .when(is_empty, "empty_bulk")
        .alias("reason"),
    )


def _extract_payload_fields(payload: Column) -> Column:
    """Extract a JSON payload's fields into a struct. Text fields with the wrong JSON type become null."""
    known_keys = array(*map(lit, PAYLOAD_KEYS))
    metadata = payload["metadata"]
    return struct(
        payload.isNotNull().alias("is_object"),
        (size(array_except(map_keys(payload), known_keys)) > 0).alias(
            "has_unknown_key"
        ),
        *(string_value(payload[name]).alias(name) for name in _REQUIRED_TEXT_FIELDS),
        payload["timestamp"].alias("timestamp"),
        string_value(payload["timestamp"]).alias("time_text"),
        when(~is_variant_null(metadata), metadata).alias("metadata"),
    )


def _with_event_time(fields: Column) -> Column:
    """Add ``event_ts``, parsed from a zoned timestamp string or numeric epoch seconds."""
    text = fields["time_text"]
    seconds = number_value(fields["timestamp"], "decimal(38,27)")
    from_epoch = when(
        seconds.between(0, MAX_EPOCH_SECONDS), timestamp_seconds(floor(seconds, lit(6)))
    )
    return fields.withField(
        "event_ts",
        when(text.isNull(), from_epoch).otherwise(parse_zoned_timestamp(text)),
    )


def _with_rejection_reason(fields: Column) -> Column:
    """Return the typed fields with the ``reason`` for the payload's first validation failure, if any."""
    missing_text = (
        sum(
            (coalesce(fields[name], lit("")) == "").cast("int")
            for name in _REQUIRED_TEXT_FIELDS
        )
        > 0
    )
    metadata = fields["metadata"]
    reason = (
        when(~fields["is_object"], "malformed_json")
        .when(fields["has_unknown_key"], "unknown_field")
        .when(missing_text, "bad_field")
        .when(fields["event_ts"].isNull(), timestamp_error_reason(fields["time_text"]))
        .when(metadata.isNotNull() & ~is_object(metadata), "bad_metadata")
    )
    return struct(
        reason.alias("reason"),
        *(fields[name].alias(name) for name in (*_TYPED_FIELDS, "metadata")),
    )


def explode_validated_payloads(validated: DataFrame) -> DataFrame:
    """Explode validated requests into one row per payload, with its typed values or its rejection ``reason``."""
    payload = col("payload")
    values = [
        when(payload["reason"].isNull(), payload[name]).alias(name)
        for name in _TYPED_FIELDS
    ]
    exploded = validated.select(
        "request_id", posexplode("payloads").alias("payload_index", "payload")
    )
    return exploded.select(
        "request_id", "payload_index", "payload.reason", *values
    ).distinct()


def receipts(validated: DataFrame) -> DataFrame:
    """Return one receipt per validated request, dropping duplicates."""
    return validated.select(
        "request_id", "status", "ingested_count", "first_bad_index"
    ).distinct()


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Return deduplicated rejected requests with their original fields and rejection reason."""
    rejected = validated.filter(col("status") != "accepted")
    return rejected.select(
        "request_id", "received_at", "path", "body", "reason"
    ).distinct()


def extract_rejected_alarm_ids(rejected: DataFrame) -> DataFrame:
    """Return each ``alarm_id`` found in rejected request bodies, with its request count and latest arrival time.

    A body may be a single item or an array, regardless of path. Items may be invalid, but the body must be valid JSON.
    """
    parsed = with_column_evaluated_once(rejected, "document", parse_strict(col("body")))
    items = coalesce(col("document").try_cast("array<variant>"), array("document"))
    ids = transform(
        items, lambda item: string_value(try_variant_get(item, "$.alarm_id", "variant"))
    )
    return (
        parsed.select("request_id", "received_at", explode(ids).alias("alarm_id"))
        .filter(col("alarm_id") != "")
        .groupBy("alarm_id")
        .agg(
            count_distinct("request_id").alias("rejected_requests"),
            F.max("received_at").alias("last_rejected_at"),
        )
    )


def accepted_payloads(validated: DataFrame) -> DataFrame:
    """Return the payloads of accepted requests as typed rows with arrival-order columns. Does not deduplicate."""
    zipped = arrays_zip("payloads", coalesce("exact_metadata", array()).alias("exact"))
    return (
        validated.filter(col("status") == "accepted")
        .select(
            "received_at",
            "request_id",
            posexplode(zipped).alias("payload_index", "pair"),
        )
        .select(
            *ARRIVAL_ORDER_COLUMNS,
            *(f"pair.payloads.{name}" for name in _TYPED_FIELDS),
            coalesce("pair.exact", to_json("pair.payloads.metadata")).alias("metadata"),
        )
    )


def parse_read_requests(requests: DataFrame) -> DataFrame:
    """Return deduplicated recent-alarm requests with their parsed ``camera_id`` and ``limit`` (null if invalid)."""
    query = regexp_extract("path", READ_PATH_PATTERN, 2)
    parsed_limit = regexp_extract(query, r"\A\?limit=0*(\d{1,9})\z", 1).try_cast("int")
    limit = when(query == "", DEFAULT_READ_LIMIT).when(
        parsed_limit.between(1, MAX_READ_LIMIT), parsed_limit
    )
    camera_id = regexp_extract("path", READ_PATH_PATTERN, 1)
    reads = requests.filter(col("path").rlike(READ_PATH_PATTERN))
    return reads.select(
        "request_id", "received_at", camera_id.alias("camera_id"), limit.alias("limit")
    ).distinct()
