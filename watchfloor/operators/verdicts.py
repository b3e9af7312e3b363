"""Enrich alarms with operator verdicts, and cameras with site and customer details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from watchfloor.operators.frames import no_broadcast
from watchfloor.schemas import FALSE_ALARM, TRUE_ALARM


def alarm_verdicts(dispositions: DataFrame) -> DataFrame:
    """Aggregate dispositions per alarm into ``is_false``, ``is_true``, ``dispatched`` and ``acknowledged_at``.

    The source files enforce no unique key, so multiple dispositions for an alarm are merged into one row to avoid
    double counting. The downstream join on ``alarm_id`` reuses this aggregation's shuffle.
    """
    return dispositions.groupBy("alarm_id").agg(
        bool_or(col("outcome") == FALSE_ALARM).alias("is_false"),
        bool_or(col("outcome") == TRUE_ALARM).alias("is_true"),
        bool_or(col("dispatched_at").isNotNull()).alias("dispatched"),
        F.min("acknowledged_at").alias("acknowledged_at"),
    )


def with_verdicts(alarms: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Left join alarms to :func:`alarm_verdicts` and add a ``judged`` flag. Flags are never null."""
    verdicts_df = no_broadcast(
        alarm_verdicts(dispositions).withColumn("judged", lit(True))
    )
    return alarms.join(verdicts_df, "alarm_id", "left").fillna(
        False, ["judged", "is_false", "is_true", "dispatched"]
    )


def camera_owners(cameras: DataFrame, sites: DataFrame) -> DataFrame:
    """Join each camera to its site name and customer, dropping cameras with no matching site."""
    return cameras.join(sites, "site_id").select(
        "camera_id",
        "camera_name",
        "site_id",
        "site_name",
        "customer_id",
        "customer_name",
    )
