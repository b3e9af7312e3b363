"""DuckDB SQL that defines the expected results of the operational reports."""

from watchfloor.plans.anomalies_sql import ANOMALOUS_CAMERAS
from watchfloor.plans.inputs_sql import ALARM_CALENDAR_CTE, LATEST_PREDICTIONS_CTE

TOP_SITES = """
SELECT sites.* EXCLUDE (timezone), count(*) AS alarm_count
FROM sites JOIN cameras USING (site_id) JOIN alarms USING (camera_id)
WHERE timezone('UTC', alarm_ts)::DATE BETWEEN '2026-06-01' AND '2026-06-21'
GROUP BY ALL ORDER BY -alarm_count, sites.site_id LIMIT 10"""

_ACTIVITY_TEMPLATE = """
SELECT cameras.camera_id, camera_name, count(alarm_id) AS recent_alarms,
       count(*) FILTER (alarm_id IN (SELECT alarm_id FROM dispositions WHERE outcome = 'false_alarm'))
           AS recent_false_alarms
FROM cameras LEFT JOIN alarms ON alarms.camera_id = cameras.camera_id AND timezone('UTC', alarm_ts)::DATE {period}
GROUP BY ALL"""

ACTIVITY_IN_PERIOD = _ACTIVITY_TEMPLATE.format(
    period="BETWEEN '2026-06-07' AND '2026-06-21'"
)

ACTIVITY_SINCE = _ACTIVITY_TEMPLATE.format(period=">= '2026-06-07'")

DAILY_DISPOSITIONS = f"""
WITH {ALARM_CALENDAR_CTE},
judged AS (SELECT *, timezone('UTC', alarm_ts)::DATE AS alarm_date FROM alarms JOIN dispositions USING (alarm_id))
SELECT camera_id, camera_name, alarm_date, count(DISTINCT alarm_id) AS disposition_count,
       count(DISTINCT alarm_id) FILTER (outcome = 'false_alarm') AS false_alarm_count
FROM cameras CROSS JOIN calendar LEFT JOIN judged USING (camera_id, alarm_date) GROUP BY ALL"""

ROLLING_FALSE_ALARM_RATES = f"""
WITH reach AS (
    SELECT camera_id, alarm_id, outcome = 'false_alarm' AS is_false, age,
           timezone('UTC', alarm_ts)::DATE + age::INT AS alarm_date
    FROM alarms JOIN dispositions USING (alarm_id), range(14) AS ages(age)
),
weeks AS (
    SELECT camera_id, alarm_date,
           count(DISTINCT alarm_id) FILTER (age < 7 AND is_false) AS f, count(DISTINCT alarm_id) FILTER (age < 7) AS n,
           count(DISTINCT alarm_id) FILTER (age >= 7 AND is_false) AS g, count(DISTINCT alarm_id) FILTER (age >= 7) AS m
    FROM reach WHERE alarm_date <= (SELECT timezone('UTC', max(alarm_ts))::DATE FROM alarms) GROUP BY ALL
)
SELECT camera_id, camera_name, alarm_date, f AS rolling_false_alarms_7d, n AS rolling_dispositions_7d,
       (20000 * f + n) // (2 * n) / 1e4 AS false_alarm_rate_7d,
       (20000 * g + m) // nullif(2 * m, 0) / 1e4 AS previous_week_false_alarm_rate_7d,
       sign(f * m - g * n) * ((20000 * abs(f * m - g * n) + g * n) // nullif(2 * g * n, 0)) / 1e4
           AS week_over_week_change,
       g > 0 AND 2 * abs(f * m - g * n) > g * n AS is_week_over_week_change_gt_50pct
FROM weeks JOIN cameras USING (camera_id) WHERE n > 0"""

UNCONFIRMED_CAMERAS = """
SELECT camera_id, camera_name, site_id, site_name, customer_id, customer_name FROM cameras JOIN sites USING (site_id)
WHERE camera_id IN (
    SELECT camera_id FROM alarms SEMI JOIN model_predictions USING (alarm_id)
    EXCEPT
    SELECT camera_id FROM alarms JOIN dispositions USING (alarm_id)
    WHERE outcome = 'true_alarm'
      AND epoch_us(alarm_ts) >= (SELECT epoch_us(max(alarm_ts)) - 14 * 86400000000 FROM alarms)
)"""

CAMERA_SCORECARD = f"""
WITH last_rates AS (
    FROM ({ROLLING_FALSE_ALARM_RATES}) WHERE alarm_date = (SELECT timezone('UTC', max(alarm_ts))::DATE FROM alarms)
)
SELECT camera_id, cameras.site_id, status, reason AS anomaly_reason, recent_alarms, recent_false_alarms,
       false_alarm_rate_7d, coalesce(is_week_over_week_change_gt_50pct, false) AS rate_changed,
       camera_id IN (SELECT camera_id FROM ({UNCONFIRMED_CAMERAS})) AS unconfirmed
FROM cameras JOIN ({ACTIVITY_IN_PERIOD}) USING (camera_id)
LEFT JOIN ({ANOMALOUS_CAMERAS}) USING (camera_id) LEFT JOIN last_rates USING (camera_id)"""

# Interpolated percentile of the sorted list `valid`, scaled by 100 to keep it an integer.
_SCALED_PERCENTILE = """(
    valid[({percent} * (len(valid) - 1)) // 100 + 1]::HUGEINT * (100 - {percent} * (len(valid) - 1) % 100)
    + coalesce(valid[({percent} * (len(valid) - 1)) // 100 + 2], 0)::HUGEINT * ({percent} * (len(valid) - 1) % 100))"""

DISPATCH_PERCENTILES = f"""
WITH durations AS (
    SELECT customer_id, customer_name, epoch_us(dispatched_at) - epoch_us(acknowledged_at) AS micros
    FROM sites JOIN cameras USING (site_id) JOIN alarms USING (camera_id) JOIN dispositions USING (alarm_id)
),
customers AS (
    SELECT customer_id, customer_name, count(micros) AS n, count(*) FILTER (micros < 0) AS negative,
           list_sort(list(micros) FILTER (micros >= 0)) AS valid
    FROM durations GROUP BY ALL
)
SELECT customer_id, customer_name, n AS dispatched_alarm_count, n - negative AS valid_dispatch_count,
       negative AS invalid_negative_dispatch_count,
       ({_SCALED_PERCENTILE.format(percent=50)} + 500000) // 1000000 / 1e2 AS p50_dispatch_seconds,
       ({_SCALED_PERCENTILE.format(percent=95)} + 500000) // 1000000 / 1e2 AS p95_dispatch_seconds
FROM customers WHERE n > 0"""

SNAPSHOT_SIZES = f"""
SELECT 'top_sites' AS report_name, count(*) AS row_count, 6 AS column_count FROM ({TOP_SITES})
UNION ALL SELECT 'rolling_false_alarm_rate', count(*), 9 FROM ({ROLLING_FALSE_ALARM_RATES})
UNION ALL SELECT 'dispatch_percentiles', count(*), 7 FROM ({DISPATCH_PERCENTILES})
UNION ALL SELECT 'unconfirmed_cameras', count(*), 6 FROM ({UNCONFIRMED_CAMERAS})
UNION ALL SELECT 'camera_activity', count(*), 4 FROM ({ACTIVITY_IN_PERIOD})"""

OPERATOR_RESPONSE_TIMES = """
SELECT operator_id, count(*) AS disposition_count, count(dispatched_at) AS dispatched_count,
       count(*) FILTER (wait < 0) AS negative_wait_count,
       quantile_cont(wait, 0.5) FILTER (wait >= 0) AS p50_wait_seconds,
       quantile_cont(wait, 0.95) FILTER (wait >= 0) AS p95_wait_seconds
FROM (
    SELECT *, (epoch_us(acknowledged_at) - epoch_us(alarm_ts)) / 1e6 AS wait
    FROM dispositions JOIN alarms USING (alarm_id)
)
GROUP BY operator_id"""

PEAK_ALARM_BACKLOG = """
WITH waits AS (
    SELECT epoch_us(alarm_ts) AS opened, epoch_us(min(acknowledged_at)) AS closed
    FROM alarms JOIN dispositions USING (alarm_id) GROUP BY alarm_id, alarm_ts HAVING closed > opened
),
steps AS (
    SELECT unnest([opened, closed]) AS t, unnest([1, -1]) AS step FROM waits
    UNION ALL
    SELECT unnest(generate_series(min(opened) // 86400000000, max(closed) // 86400000000)) * 86400000000, 0 FROM waits
)
SELECT make_timestamp(t)::DATE AS wait_date, max(waiting)::BIGINT AS peak_waiting,
       timezone('UTC', make_timestamp(first(t ORDER BY waiting DESC, t))) AS peak_at
FROM (SELECT t, sum(step) OVER (ORDER BY t) AS waiting FROM steps) WHERE waiting > 0 GROUP BY wait_date"""

CONFUSION_MATRIX = f"""
WITH {LATEST_PREDICTIONS_CTE}
SELECT model_version, predicted_class, outcome, count(*) AS alarm_count,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version, predicted_class) AS share_of_class,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version, outcome) AS share_of_outcome
FROM latest JOIN dispositions USING (alarm_id) GROUP BY 1, 2, 3"""

CONFIDENCE_THRESHOLDS = f"""
WITH {LATEST_PREDICTIONS_CTE},
trials AS (
    SELECT *, predicted_class = 'false_alarm' AND confidence * 100 BETWEEN threshold_percent AND 100 AS suppressed
    FROM latest JOIN dispositions USING (alarm_id), (SELECT unnest(range(50, 101, 5))::INT AS threshold_percent)
    WHERE outcome IN ('false_alarm', 'true_alarm')
)
SELECT model_version, threshold_percent, count(*) FILTER (outcome = 'false_alarm') AS false_alarms,
       count(*) FILTER (outcome = 'true_alarm') AS true_alarms,
       count(*) FILTER (suppressed AND outcome = 'false_alarm') AS suppressed_false,
       count(*) FILTER (suppressed AND outcome = 'true_alarm') AS suppressed_true
FROM trials GROUP BY ALL"""

VERSION_COMPARISON = f"""
WITH {LATEST_PREDICTIONS_CTE},
answers AS (
    SELECT *, (alarm_id, predicted_class) IN (SELECT (alarm_id, outcome) FROM dispositions) AS correct FROM latest
)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS shared_alarms,
       count(*) FILTER (a.predicted_class = b.predicted_class) AS agreed,
       count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
       count(*) FILTER (b.correct AND NOT a.correct) AS only_b_right
FROM answers AS a JOIN answers AS b USING (alarm_id) WHERE a.model_version < b.model_version GROUP BY ALL"""
