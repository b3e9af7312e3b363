"""Validate console messages, prepare dispositions for archiving, and query the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    month,
    sequence,
    trunc,
    when,
    year,
)

from watchfloor.functions.numbers import total
from watchfloor.functions.times import (
    DAY,
    HOUR,
    micros_between,
    add_micros,
    time_bucket,
    utc_date,
    utc_month,
)
from watchfloor.operators.frames import scalar_aggregate, stack
from watchfloor.operators.ordered import first_per_key
from watchfloor.schemas import FALSE_ALARM, OUTCOMES, TRUE_ALARM

REQUIRED_FIELDS = [
    "disposition_id",
    "alarm_id",
    "outcome",
    "operator_id",
    "acknowledged_at",
]
DISPOSITION_COLUMNS = [*REQUIRED_FIELDS, "dispatched_at"]
MESSAGE_ORDER_COLUMNS = ["received_at", "message_id"]


def validate_dispositions(dispositions: DataFrame, alarms: DataFrame) -> DataFrame:
    """Add the alarm's ``camera_id`` and ``alarm_ts``, and a ``reason`` for the first failed check (null if valid)."""
    reason = (
        when(
            sum(col(name).isNull().cast("int") for name in REQUIRED_FIELDS) > 0,
            "missing_field",
        )
        .when(~col("outcome").isin(*OUTCOMES), "bad_outcome")
        .when(col("alarm_ts").isNull(), "unknown_alarm")
    )
    enriched = dispositions.join(
        alarms.select("alarm_id", "camera_id", "alarm_ts"), "alarm_id", "left"
    )
    return enriched.select(
        *dispositions.columns, "camera_id", "alarm_ts", reason.alias("reason")
    )


def classify_messages(messages: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Assign each message a ``verdict`` from its validation ``reason`` and the two unique key constraints.

    ``messages`` must already be validated and distinct. ``existing_keys`` holds the disposition and alarm ids
    in use. A valid message is accepted if both ids are new and it is the first valid message with each.
    A message rejected as a duplicate on one id still blocks later messages that share its other id.
    """
    valid = messages.filter(col("reason").isNull())

    def first_per_new_key(key: str) -> DataFrame:
        earliest = first_per_key(
            valid.select(key, *MESSAGE_ORDER_COLUMNS), [key], MESSAGE_ORDER_COLUMNS
        )
        return earliest.join(existing_keys, key, "left_anti").select("message_id")

    new_key_counts = (
        stack([first_per_new_key("disposition_id"), first_per_new_key("alarm_id")])
        .groupBy("message_id")
        .count()
    )
    verdict = coalesce(
        "reason", when(col("count") == 2, "accepted").otherwise("duplicate")
    )
    joined = messages.join(new_key_counts, "message_id", "left")
    return joined.select(
        "message_id", "received_at", *DISPOSITION_COLUMNS, verdict.alias("verdict")
    )


def clip_lookups_to_archive(
    lookups: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Clip lookups to the archive's time range ``[start, end)``, dropping incomplete lookups and empty ranges."""
    complete = lookups.dropna(subset=["camera_id", "start_ts", "end_ts"])
    clipped = complete.withColumns(
        {"start_ts": greatest("start_ts", start), "end_ts": least("end_ts", end)}
    )
    return clipped.filter(col("start_ts") < col("end_ts"))


def match_lookups(lookups: DataFrame, history: DataFrame) -> DataFrame:
    """Range-join valid lookups to their camera's archived rows in ``[start_ts, end_ts)``.

    Joining on camera and time bucket compares each lookup only with rows near its range and partitions a
    high-volume camera's rows by time. Ranges shorter than a day use hourly buckets; the rest use weekly buckets.
    """
    bucket_width = when(micros_between("start_ts", "end_ts") < DAY, HOUR).otherwise(
        7 * DAY
    )
    buckets = sequence(
        time_bucket("start_ts", bucket_width),
        time_bucket(add_micros("end_ts", -1), bucket_width),
    )
    bucketed_lookups = lookups.withColumnRenamed("outcome", "wanted_outcome").select(
        "*", bucket_width.alias("width"), explode(buckets).alias("cell")
    )
    bucketed_history = (
        history.withColumn(
            "width", scalar_aggregate(lookups, collect_set(bucket_width))
        )
        .withColumn("width", explode("width"))
        .withColumn("cell", time_bucket("alarm_ts", col("width")))
    )
    return (
        bucketed_history.join(bucketed_lookups, ["camera_id", "width", "cell"])
        .filter(
            (col("alarm_ts") >= col("start_ts")) & (col("alarm_ts") < col("end_ts"))
        )
        .filter(
            col("wanted_outcome").isNull() | (col("wanted_outcome") == col("outcome"))
        )
        .select("lookup_id", *history.columns)
    )


def compare_partitionings(history: DataFrame, lookups: DataFrame) -> DataFrame:
    """Compare monthly, weekly and daily archive partitioning by partition size and scan cost for the logged lookups.

    Finer partitions let a lookup prune more rows but require opening more directories. Lookups per partition are
    counted with a running sum of range starts and ends, which avoids exploding the ranges.
    """
    valid_lookups = lookups.filter(
        col("camera_id").isNotNull() & (col("start_ts") < col("end_ts"))
    )
    increments = stack(
        [
            history.select(utc_date("alarm_ts").alias("date"), lit(1).alias("rows")),
            valid_lookups.select(
                utc_date("start_ts").alias("date"), lit(1).alias("opening")
            ),
            valid_lookups.select(
                utc_date(add_micros("end_ts", -1)).alias("date"),
                lit(1).alias("closing"),
            ),
        ]
    )
    sum_exprs = [total(name).alias(name) for name in ("rows", "opening", "closing")]
    partition_starts = {
        "month": trunc("date", "month"),
        "week": trunc("date", "week"),
        "day": col("date"),
    }
    date_window = Window.partitionBy("partitioned_by").orderBy("first_date")
    overlap_count = F.sum(col("opening") - col("closing")).over(date_window) + col(
        "closing"
    )
    return (
        increments.groupBy("date")
        .agg(*sum_exprs)
        .withColumns(partition_starts)
        .unpivot(
            ["rows", "opening", "closing"],
            list(partition_starts),
            "partitioned_by",
            "first_date",
        )
        .groupBy("partitioned_by", "first_date")
        .agg(*sum_exprs)
        .withColumn("searches", overlap_count)
        .filter(col("rows") > 0)
        .groupBy("partitioned_by")
        .agg(
            count("*").alias("partition_count"),
            F.max("rows").alias("largest_partition_rows"),
            F.sum("searches").alias("partitions_opened"),
            F.sum(col("searches").cast("double") * col("rows")).alias(
                "rows_in_opened_partitions"
            ),
        )
    )


def monthly_outcome_trend(history: DataFrame, camera_owners: DataFrame) -> DataFrame:
    """Compute each customer's false-alarm rate by alarm month, with the rate for the same month of the prior year."""
    count_exprs = {
        "disposition_count": count("*"),
        "false_alarm_count": count_if(col("outcome") == FALSE_ALARM),
        "true_alarm_count": count_if(col("outcome") == TRUE_ALARM),
    }
    month_number = year("alarm_month") * 12 + month("alarm_month")
    prior_year_window = (
        Window.partitionBy("customer_id").orderBy(month_number).rangeBetween(-12, -12)
    )
    return (
        history.groupBy("camera_id", utc_month("alarm_ts").alias("alarm_month"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .join(camera_owners, "camera_id")
        .groupBy("customer_id", "alarm_month")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
        .withColumn(
            "false_alarm_rate", col("false_alarm_count") / col("disposition_count")
        )
        .withColumn(
            "prior_year_rate", F.max("false_alarm_rate").over(prior_year_window)
        )
    )
