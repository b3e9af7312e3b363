"""Parse raw alarm rows into typed alarms, and profile their lateness and data quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    inline,
    lit,
    min_by,
    raise_error,
    struct,
    unix_micros,
    when,
)

from watchfloor.functions.numbers import floor_div, total
from watchfloor.functions.times import (
    SECOND,
    micros_between,
    parse_zoned_timestamp,
    timestamp_error_reason,
    to_micros,
)
from watchfloor.operators.frames import stack, with_column_evaluated_once
from watchfloor.operators.ordered import (
    with_preceding_max,
    with_global_running_max,
    time_block,
    with_lag,
)
from watchfloor.sources.workspace import materialize_as_table

TEXT_FIELDS = ["alarm_id", "camera_id", "alarm_type"]

_UTC_SUFFIX_PATTERN = r"(?:Z|[+-]00(?::?00)?)\z"
_LINES_PER_BLOCK = 2**20


def normalize_timestamps(
    rows: DataFrame, column: str = "timestamp_text", strict: bool = False
) -> DataFrame:
    """Parse a string column into ``alarm_ts``, and set a rejection ``reason`` where parsing fails.

    Timestamps must include a time zone. With ``strict``, the query fails with an error naming the first invalid value.
    """
    text = col(column)
    parsed_ts = parse_zoned_timestamp(text)
    if strict:
        message = format_string(
            "%s: '%s' is not an ISO-8601 time with a zone",
            timestamp_error_reason(text),
            text,
        )
        parsed_ts = coalesce(parsed_ts, raise_error(message))
    parsed_rows = with_column_evaluated_once(rows, "alarm_ts", parsed_ts)
    return parsed_rows.withColumn(
        "reason", when(col("alarm_ts").isNull(), timestamp_error_reason(text))
    )


def filter_valid_alarms(validated: DataFrame) -> DataFrame:
    """Return rows with no rejection ``reason``. Null text fields become empty strings, matching empty CSV fields."""
    text_columns = [name for name in TEXT_FIELDS if name in validated.columns]
    return (
        validated.filter(col("reason").isNull())
        .drop("reason", "timestamp_text")
        .fillna("", text_columns)
    )


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return rows that have a rejection ``reason``, with their raw values."""
    return validated.filter(col("reason").isNotNull()).drop("alarm_ts")


def parse_alarms(raw: DataFrame) -> DataFrame:
    """Parse raw rows into typed alarms, dropping rows without a valid zoned timestamp."""
    return filter_valid_alarms(normalize_timestamps(raw))


def validate_timeliness(raw: DataFrame, allowance_seconds: float) -> DataFrame:
    """Apply :func:`normalize_timestamps` and also flag timestamps too far from ``received_at``.

    Future timestamps are rejected as well as late ones, because they would advance a stream's watermark too far.
    """
    delay = micros_between("alarm_ts", "received_at")
    allowance = to_micros(allowance_seconds)
    timeliness_reason = when(delay > allowance, "late").when(
        delay < -allowance, "clock_ahead"
    )
    return normalize_timestamps(raw).withColumn(
        "reason", coalesce("reason", timeliness_reason)
    )


def lateness_profile(
    alarms: DataFrame,
    allowances_seconds: Sequence[int] = (0, 60, 600, 3600, 21600, 86400),
) -> DataFrame:
    """For each candidate watermark delay, count the alarms that would be dropped and the cameras affected.

    An alarm's lag is measured from the maximum event time of all earlier arrivals, across all cameras.
    """
    # Break arrival ties by event time so that simultaneous arrivals don't make each other look late.
    # Including the line number lets the sort spread many identical rows across partitions.
    arrivals = alarms.orderBy("received_at", "alarm_ts", "line_no").select(
        "camera_id", "alarm_ts"
    )
    lag = col("newest_seen") - unix_micros("alarm_ts")
    per_camera = (
        with_global_running_max(arrivals, "newest_seen", unix_micros("alarm_ts"))
        .groupBy("camera_id")
        .agg(
            count("*").alias("rows"),
            *(
                count_if(lag > to_micros(seconds)).alias(f"late_{seconds}")
                for seconds in allowances_seconds
            ),
        )
    )
    profiles = [
        struct(
            lit(seconds).alias("allowance_seconds"),
            total(f"late_{seconds}").alias("late_rows"),
            count_if(col(f"late_{seconds}") > 0).alias("late_cameras"),
            (F.sum(f"late_{seconds}") / F.sum("rows")).alias("late_share"),
        )
        for seconds in allowances_seconds
    ]
    return per_camera.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def profile_by_camera(raw: DataFrame) -> DataFrame:
    """Profile each camera's raw data: invalid timestamps, offsets, out-of-order rows, duplicates, reused ids and gaps.

    All metrics except the first two use only rows with a valid zoned timestamp, and compare each with earlier lines.
    A row is *resent* if it duplicates an earlier row; otherwise its id is *reused* if an earlier row has that id.
    Duplicates are counted as total minus distinct rows, which avoids collecting all rows for a camera or id.
    """
    has_offset = col("alarm_ts").isNotNull() & ~col("timestamp_text").rlike(
        _UTC_SUFFIX_PATTERN
    )
    validated = normalize_timestamps(raw).fillna("", TEXT_FIELDS)
    rows = materialize_as_table(
        validated.select(
            "line_no", *TEXT_FIELDS, "alarm_ts", has_offset.alias("has_offset")
        )
    )
    valid_rows = rows.dropna(subset="alarm_ts")
    ts = col("alarm_ts")
    line = col("line_no")

    in_file_order = with_preceding_max(
        valid_rows, "newest", ts, ["camera_id"], line, floor_div(line, _LINES_PER_BLOCK)
    )
    distinct_times = valid_rows.select("camera_id", "alarm_ts").distinct()
    in_time_order = with_lag(
        distinct_times, "previous", ts, ["camera_id"], ["alarm_ts"], time_block(ts)
    )
    deduped = valid_rows.groupBy(*TEXT_FIELDS, "alarm_ts").agg(
        F.min("line_no").alias("line_no")
    )
    has_id = col("alarm_id") != ""
    first_uses = (
        deduped.filter(has_id)
        .groupBy("alarm_id")
        .agg(min_by("camera_id", "line_no").alias("camera_id"))
    )

    metric_specs = [
        (
            rows,
            {"rows": count("*"), "zoned": count(ts), "offsets": count_if("has_offset")},
        ),
        (in_file_order, {"disordered": count_if(ts < col("newest"))}),
        (
            in_time_order,
            {
                "instants": count("*"),
                "longest_gap": F.max(micros_between("previous", ts)),
            },
        ),
        (deduped, {"variants": count("line_no"), "named_variants": count_if(has_id)}),
        (first_uses, {"first_uses": count("*")}),
    ]
    per_camera = stack(
        source.groupBy("camera_id").agg(
            *(expr.alias(name) for name, expr in metrics.items())
        )
        for source, metrics in metric_specs
    )
    return per_camera.groupBy("camera_id").agg(
        total("rows").alias("row_count"),
        (total("rows") - total("zoned")).alias("bad_time_count"),
        total("offsets").alias("offset_count"),
        total("disordered").alias("out_of_order_count"),
        (total("zoned") - total("instants")).alias("same_time_count"),
        (total("zoned") - total("variants")).alias("resent_count"),
        (total("named_variants") - total("first_uses")).alias("reused_id_count"),
        when(total("zoned") > 1, total("longest_gap") / SECOND).alias(
            "longest_gap_seconds"
        ),
    )
