"""Calibration of model confidence against operator dispositions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    inline,
    lit,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from watchfloor.operators.predictions import predictions_with_outcomes
from watchfloor.schemas import FALSE_ALARM, TRUE_ALARM


def calibrate_confidence(predictions: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Fit an isotonic regression of hit rate on confidence for each model version and predicted class.

    Confidence has three decimal places, so aggregation leaves at most 1,001 points per curve to fit.
    """
    group_cols = ["model_version", "predicted_class"]
    classes = (FALSE_ALARM, TRUE_ALARM)
    points = (
        predictions_with_outcomes(predictions, dispositions)
        .filter(col("confidence").between(0, 1))
        .filter(col("predicted_class").isin(*classes) & col("outcome").isin(*classes))
        .groupBy(
            *group_cols,
            (col("confidence") * 1000).cast("int").alias("confidence_milli"),
        )
        .agg(
            count("*").alias("prediction_count"),
            count_if(col("predicted_class") == col("outcome")).alias("hit_count"),
        )
    )
    point = struct("confidence_milli", "prediction_count", "hit_count")
    return (
        points.groupBy(*group_cols)
        .agg(sort_array(collect_list(point)).alias("point"))
        .withColumn("calibrated", _isotonic_rates(col("point")))
        .select(*group_cols, inline(arrays_zip("point", "calibrated")))
        .select(*group_cols, "point.*", "calibrated")
    )


def _isotonic_rates(points: Column) -> Column:
    """Run pool adjacent violators (PAVA): merge each point with preceding pools while their hit rate is higher."""

    def make_pool(hits: Column, trials: Column, width: Column) -> Column:
        return struct(hits.alias("hits"), trials.alias("trials"), width.alias("width"))

    def hit_rate(pool: Column) -> Column:
        return pool["hits"] / pool["trials"]

    def merge_if_violating(acc: Column, previous_pool: Column) -> Column:
        merged_pool = make_pool(
            *(
                acc["pool"][name] + previous_pool[name]
                for name in ("hits", "trials", "width")
            )
        )
        merged_acc = struct(
            merged_pool.alias("pool"), (acc["absorbed"] + 1).alias("absorbed")
        )
        return when(
            hit_rate(previous_pool) > hit_rate(acc["pool"]), merged_acc
        ).otherwise(acc)

    def push_point(pool_stack: Column, point: Column) -> Column:
        def replace_merged_pools(acc: Column) -> Column:
            return array_prepend(
                F.slice(pool_stack, acc["absorbed"] + 1, size(pool_stack)), acc["pool"]
            )

        new_pool = make_pool(point["hit_count"], point["prediction_count"], lit(1))
        return aggregate(
            pool_stack,
            struct(new_pool.alias("pool"), lit(0).alias("absorbed")),
            merge_if_violating,
            replace_merged_pools,
        )

    pools = aggregate(
        points,
        array().cast("array<struct<hits: bigint, trials: bigint, width: int>>"),
        push_point,
    )
    return flatten(
        transform(
            reverse(pools), lambda pool: array_repeat(hit_rate(pool), pool["width"])
        )
    )
