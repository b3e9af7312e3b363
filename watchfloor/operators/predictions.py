"""Evaluate prediction models using operator verdicts as ground truth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from watchfloor.functions.numbers import sum_where
from watchfloor.operators.frames import no_broadcast
from watchfloor.operators.ordered import last_per_key
from watchfloor.schemas import FALSE_ALARM, TRUE_ALARM


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction for each alarm and model version."""
    return last_per_key(
        predictions, ["alarm_id", "model_version"], ["predicted_at", "prediction_id"]
    )


def predictions_with_outcomes(
    predictions: DataFrame, dispositions: DataFrame
) -> DataFrame:
    """Join the latest predictions to each alarm's ``outcome``, dropping alarms without a disposition."""
    return latest_predictions(predictions).join(
        no_broadcast(dispositions.select("alarm_id", "outcome")), "alarm_id"
    )


def confusion_matrix(predictions: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Compute each model version's confusion matrix. On the diagonal, the two shares are precision and recall."""

    def share_of(column: str) -> Column:
        return col("alarm_count") / F.sum("alarm_count").over(
            Window.partitionBy("model_version", column)
        )

    return (
        predictions_with_outcomes(predictions, dispositions)
        .groupBy("model_version", "predicted_class", "outcome")
        .agg(count("*").alias("alarm_count"))
        .withColumns(
            {
                "share_of_class": share_of("predicted_class"),
                "share_of_outcome": share_of("outcome"),
            }
        )
    )


def sweep_confidence_thresholds(
    predictions: DataFrame,
    dispositions: DataFrame,
    percents: Sequence[int] = range(50, 101, 5),
) -> DataFrame:
    """Count the false and true alarms that false-alarm predictions would suppress at each confidence threshold.

    Predictions are pre-aggregated by whole percent of confidence before being exploded across the thresholds.
    """
    can_suppress = (col("predicted_class") == FALSE_ALARM) & (col("confidence") <= 1)
    confidence_percent = when(can_suppress, floor(col("confidence") * 100)).alias(
        "confidence_percent"
    )
    is_false = col("outcome") == FALSE_ALARM
    is_true = col("outcome") == TRUE_ALARM
    is_suppressed = col("confidence_percent") >= col("threshold_percent")
    return (
        predictions_with_outcomes(predictions, dispositions)
        .filter(is_false | is_true)
        .groupBy("model_version", "outcome", confidence_percent)
        .count()
        .withColumn("threshold_percent", explode(lit(list(percents))))
        .groupBy("model_version", "threshold_percent")
        .agg(
            sum_where(is_false, "count").alias("false_alarms"),
            sum_where(is_true, "count").alias("true_alarms"),
            sum_where(is_false & is_suppressed, "count").alias("suppressed_false"),
            sum_where(is_true & is_suppressed, "count").alias("suppressed_true"),
        )
    )


def compare_versions(predictions: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Compare each pair of model versions on the alarms that both scored.

    Alarms are pre-aggregated by their combination of predictions and outcomes, which has low cardinality.
    Version pairs are then generated per combination rather than per alarm.
    """
    version_predictions = sort_array(
        collect_list(struct("model_version", "predicted_class"))
    ).alias("answers")
    outcomes = sort_array(collect_set("outcome")).alias("outcomes")
    combination_counts = (
        latest_predictions(predictions)
        .groupBy("alarm_id")
        .agg(version_predictions)
        .filter(size("answers") > 1)
        .join(
            no_broadcast(dispositions.groupBy("alarm_id").agg(outcomes)),
            "alarm_id",
            "left",
        )
        .groupBy("answers", coalesce("outcomes", array()).alias("outcomes"))
        .count()
    )
    a_correct, b_correct = (
        array_contains("outcomes", col(f"{side}.predicted_class")) for side in "ab"
    )
    return (
        combination_counts.select("*", posexplode("answers").alias("place", "b"))
        .withColumn("a", explode(F.slice("answers", 1, col("place"))))
        .groupBy(
            col("a.model_version").alias("version_a"),
            col("b.model_version").alias("version_b"),
        )
        .agg(
            F.sum("count").alias("shared_alarms"),
            sum_where(
                col("a.predicted_class") == col("b.predicted_class"), "count"
            ).alias("agreed"),
            sum_where(a_correct & ~b_correct, "count").alias("only_a_right"),
            sum_where(b_correct & ~a_correct, "count").alias("only_b_right"),
        )
    )
