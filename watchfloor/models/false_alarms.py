"""False-alarm probability model trained on operator dispositions.

A logistic regression uses target encodings of the camera and alarm type, the time of day and trailing burst
counts. The encodings are lookup tables joined to the alarms, so the number of coefficients stays small
regardless of the number of cameras. Unseen cameras and alarm types fall back to the overall rate.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    cos,
    count_if,
    lit,
    log,
    log1p,
    pmod,
    sin,
    unix_micros,
    xxhash64,
)

from watchfloor.functions.times import DAY, Instant, timestamp_lit, utc_day
from watchfloor.operators.busy_keys import salted_join
from watchfloor.operators.frames import no_broadcast
from watchfloor.operators.trailing import trailing_counts
from watchfloor.schemas import FALSE_ALARM, TRUE_ALARM
from watchfloor.session import run_concurrently
from watchfloor.sources.exports import write_snapshot
from watchfloor.sources.tables import create_parquet_writer
from watchfloor.sources.workspace import materialize

_TARGET_ENCODING_KEYS = ("camera_id", "alarm_type")
_BURST_WINDOWS = {"last_minute": 60, "last_10_minutes": 600}
_BURST_THRESHOLDS = (1, 2, 4, 6, 10)
_DAILY_HARMONICS = (1, 2, 3)

# Pseudo-count that smooths each target encoding towards the overall rate.
_PRIOR_ALARMS = 8

# Training uses out-of-fold encodings, with folds assigned by day, to prevent target leakage.
_NUM_FOLDS = 7


@dataclass(frozen=True)
class EvaluationMetrics:
    """Metrics comparing scores with dispositions. The baseline always predicts the training false-alarm rate."""

    judged_alarms: int
    area_under_roc: float | None
    squared_error: float | None
    baseline_squared_error: float | None


def with_burst_counts(alarms: DataFrame) -> DataFrame:
    """Add the trailing window counts required for training and scoring. They use no future data."""
    return trailing_counts(alarms, _BURST_WINDOWS)


def train(
    alarms: DataFrame, dispositions: DataFrame, cutoff: Instant, path: str
) -> None:
    """Train on alarms and dispositions from before ``cutoff``, and save the model to the new directory ``path``.

    ``alarms`` must come from :func:`with_burst_counts`.
    """
    spark = alarms.sparkSession
    cutoff_ts = timestamp_lit(cutoff)
    labels = _build_labels(dispositions.filter(col("acknowledged_at") < cutoff_ts))
    fold = pmod(xxhash64(utc_day("alarm_ts")), lit(_NUM_FOLDS)).cast("int")
    training_alarms = alarms.filter(col("alarm_ts") < cutoff_ts)
    examples = materialize(
        training_alarms.join(no_broadcast(labels), "alarm_id").withColumn("fold", fold)
    )
    labelled_count, false_count = examples.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()

    def save_target_encoding(key: str) -> None:
        create_parquet_writer(
            _fit_target_encoding(
                examples, key, (false_count + 1) / (labelled_count + 2)
            )
        ).save(f"{path}/{key}")

    def save_base_rate() -> None:
        create_parquet_writer(examples.agg(avg("label").alias("false_share"))).save(
            f"{path}/training"
        )

    run_concurrently(
        spark,
        save_base_rate,
        *(partial(save_target_encoding, key) for key in _TARGET_ENCODING_KEYS),
    )
    # Laplace smoothing: one all-zero example per class keeps the fit finite however few labels there are.
    zero_features = array_to_vector(
        array_repeat(lit(0.0), len(_feature_columns()))
    ).alias("features")
    prior_examples = spark.range(0, 2, 1, numPartitions=1).select(
        zero_features, col("id").cast("double").alias("label")
    )
    training_data = materialize(
        _with_features(examples, path).select("features", "label").union(prior_examples)
    )
    # The features already share a scale. Standardising would under-regularise those with low training variance.
    LogisticRegression(regParam=1e-4, tol=1e-4, standardization=False).fit(
        training_data
    ).save(f"{path}/regression")


class FalseAlarmModel:
    """A false-alarm classifier loaded from the output of :func:`train`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.regression = LogisticRegressionModel.load(f"{path}/regression")

    def score(self, alarms: DataFrame) -> DataFrame:
        """Predict ``p_false`` for each alarm. ``alarms`` must come from :func:`with_burst_counts`."""
        predictions = self.regression.transform(
            _with_features(alarms.withColumn("fold", lit(_NUM_FOLDS)), self.path)
        )
        return predictions.select(
            "alarm_id", "camera_id", vector_to_array("probability")[1].alias("p_false")
        )

    def evaluate(
        self, predictions: DataFrame, dispositions: DataFrame
    ) -> EvaluationMetrics:
        """Evaluate predictions on alarms that operators labelled true or false, and save the metrics with the model."""
        (base_rate,) = (
            self.spark.read.schema("false_share double")
            .parquet(f"{self.path}/training")
            .first()
        )
        labelled_predictions = predictions.join(
            no_broadcast(_build_labels(dispositions)), "alarm_id"
        )
        label = col("label")
        count, mse, baseline_mse = labelled_predictions.agg(
            F.count("*"),
            avg((col("p_false") - label) ** 2),
            avg((base_rate - label) ** 2),
        ).first()
        auc = (
            BinaryClassificationEvaluator(rawPredictionCol="p_false").evaluate(
                labelled_predictions
            )
            if count
            else None
        )
        metrics = EvaluationMetrics(count, auc, mse, baseline_mse)
        metric_cols = [
            lit(value).cast("double").alias(name)
            for name, value in asdict(metrics).items()
        ]
        write_snapshot(
            self.spark.range(0, 1, 1, numPartitions=1).select(*metric_cols),
            f"{self.path}/quality",
        )
        return metrics


def _build_labels(dispositions: DataFrame) -> DataFrame:
    binary_dispositions = dispositions.filter(
        col("outcome").isin(FALSE_ALARM, TRUE_ALARM)
    )
    return binary_dispositions.select(
        "alarm_id", (col("outcome") == FALSE_ALARM).cast("double").alias("label")
    )


def _fit_target_encoding(examples: DataFrame, key: str, prior_rate: float) -> DataFrame:
    """Compute each key's smoothed false-alarm log odds minus the overall log odds, holding out each fold in turn.

    The array's last entry includes all folds and is used for scoring.
    """

    def log_odds_ratio(held_out_fold: int) -> Column:
        is_included = col("fold") != held_out_fold
        false_count = (
            count_if(is_included & (col("label") == 1)) + _PRIOR_ALARMS * prior_rate
        )
        true_count = count_if(is_included & (col("label") == 0)) + _PRIOR_ALARMS * (
            1 - prior_rate
        )
        return log(false_count / true_count) - math.log(prior_rate / (1 - prior_rate))

    return examples.groupBy(key).agg(
        array(*map(log_odds_ratio, range(_NUM_FOLDS + 1))).alias(f"{key}_record")
    )


def _with_features(alarms: DataFrame, path: str) -> DataFrame:
    encoded_alarms = alarms
    for key in _TARGET_ENCODING_KEYS:
        encodings = alarms.sparkSession.read.parquet(f"{path}/{key}")
        encoded_alarms = salted_join(
            encoded_alarms,
            encodings,
            key,
            spread_by="alarm_id",
            how="left",
            counted=alarms,
        )
    return encoded_alarms.withColumn(
        "features", array_to_vector(array(*_feature_columns()))
    )


def _feature_columns() -> list[Column]:
    angle = pmod(unix_micros("alarm_ts"), lit(DAY)) * (2 * math.pi / DAY)
    return [
        *(
            coalesce(col(f"{key}_record")[col("fold")], lit(0.0))
            for key in _TARGET_ENCODING_KEYS
        ),
        *(
            trig_fn(angle * harmonic)
            for harmonic in _DAILY_HARMONICS
            for trig_fn in (sin, cos)
        ),
        *(
            (col("last_minute") >= threshold).cast("double")
            for threshold in _BURST_THRESHOLDS
        ),
        *map(log1p, _BURST_WINDOWS),
    ]
