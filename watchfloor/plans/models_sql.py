"""DuckDB SQL for confidence calibration, the only fitted model with a closed-form solution."""

from watchfloor.plans.inputs_sql import LATEST_PREDICTIONS_CTE

# Max-min formula for isotonic regression: the fitted value at point i is the maximum over start <= i
# of the minimum over end >= i of the pooled hit rate on [start, end].
CALIBRATION_CURVES = f"""
WITH {LATEST_PREDICTIONS_CTE},
points AS (
    SELECT model_version, predicted_class, (confidence * 1000)::INT AS confidence_milli, count(*) AS prediction_count,
           count(*) FILTER (predicted_class = outcome) AS hit_count
    FROM latest JOIN dispositions USING (alarm_id)
    WHERE confidence BETWEEN 0 AND 1 AND predicted_class IN ('false_alarm', 'true_alarm')
      AND outcome IN ('false_alarm', 'true_alarm')
    GROUP BY ALL
),
runs AS (
    SELECT upto.*, origin.confidence_milli AS first_milli,
           sum(upto.hit_count) OVER run / sum(upto.prediction_count) OVER run AS rate
    FROM points AS origin JOIN points AS upto USING (model_version, predicted_class)
    WHERE origin.confidence_milli <= upto.confidence_milli
    WINDOW run AS (PARTITION BY model_version, predicted_class, origin.confidence_milli ORDER BY upto.confidence_milli)
)
SELECT model_version, predicted_class, confidence_milli, prediction_count, hit_count, max(lowest) AS calibrated
FROM (
    SELECT *, min(rate) OVER (
        PARTITION BY model_version, predicted_class, first_milli ORDER BY confidence_milli DESC) AS lowest
    FROM runs
)
GROUP BY ALL"""
