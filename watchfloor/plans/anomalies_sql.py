"""DuckDB reference SQL for the anomaly queries."""

from watchfloor.plans.inputs_sql import (
    ALARM_CALENDAR_CTE,
    ALARM_VERSIONS_CTE,
    SESSIONIZED_ALARMS_CTE,
    FLAGGED_COUNTS_CTE,
    PERIOD_COUNTS_CTE,
    RAW_EVENTS_CTE,
    STORED_EVENTS_CTE,
)

EVENT_RATES = f"""
WITH {STORED_EVENTS_CTE}, {PERIOD_COUNTS_CTE}
SELECT *, prior_30d_events / 30 AS prior_daily_rate, recent_7d_events / 7 AS recent_daily_rate FROM counts"""

ANOMALOUS_CAMERAS = f"""
WITH {STORED_EVENTS_CTE}, {PERIOD_COUNTS_CTE}, {FLAGGED_COUNTS_CTE}
SELECT camera_id, site_id, customer_id, prior_30d_events, recent_7d_events, rate_ratio, reason
FROM flagged LEFT JOIN cameras USING (camera_id) LEFT JOIN sites USING (site_id)"""

EXPORTED_ANOMALIES = f"""
WITH {RAW_EVENTS_CTE}, {PERIOD_COUNTS_CTE}, {FLAGGED_COUNTS_CTE}
SELECT camera_id, prior_30d_events, recent_7d_events, printf('%.4f', prior_30d_events / 30) AS prior_daily_rate,
       printf('%.4f', recent_7d_events / 7) AS recent_daily_rate,
       coalesce(printf('%.4f', rate_ratio), '') AS rate_ratio, reason
FROM flagged"""

RUN_TOTALS = f"""
WITH {RAW_EVENTS_CTE}, {PERIOD_COUNTS_CTE}, {FLAGGED_COUNTS_CTE}
SELECT count(*) AS alarms_read, (SELECT count(*) FROM raw_alarms) - count(*) AS alarms_rejected,
       (SELECT count(*) FROM camera_events) AS events_written, (SELECT count(*) FROM flagged) AS anomalies_written,
       max(alarm_ts) AS max_timestamp
FROM used"""

INGESTED_ANOMALIES = f"""
WITH {ALARM_VERSIONS_CTE}, used AS (SELECT camera_id, event_ts AS alarm_ts, alarm_type FROM store),
{SESSIONIZED_ALARMS_CTE}, {PERIOD_COUNTS_CTE}, {FLAGGED_COUNTS_CTE}
FROM flagged"""

ANOMALIES_AT_MIDNIGHTS = f"""
WITH {STORED_EVENTS_CTE}, {ALARM_CALENDAR_CTE},
ages AS (
    SELECT alarm_date AS anchor_date, camera_id, epoch_us(alarm_date) - epoch_us(start_ts) AS age
    FROM calendar, camera_events
    WHERE epoch_us(alarm_date) >= (SELECT epoch_us(min(alarm_ts)) + 37 * 86400000000 FROM alarms)
),
counts AS (
    SELECT anchor_date, camera_id, count(*) FILTER (age > 7 * 86400000000) AS prior_30d_events,
           count(*) FILTER (age <= 7 * 86400000000) AS recent_7d_events
    FROM ages WHERE age BETWEEN 0 AND 37 * 86400000000 GROUP BY ALL
), {FLAGGED_COUNTS_CTE}
FROM flagged"""

SEASONAL_SCORES = f"""
WITH {STORED_EVENTS_CTE},
week AS (SELECT timezone('UTC', max(alarm_ts))::DATE - unnest(range(7))::INT AS event_date FROM alarms),
days AS (
    SELECT camera_id, event_date, count(*) FILTER (start_date = event_date) AS observed,
           count(*) FILTER (event_date - start_date IN (7, 14, 21, 28)) / 4 AS expected
    FROM camera_events, week GROUP BY ALL
)
SELECT * EXCLUDE (s), (observed - expected) / s AS score, greatest(expected - 3 * s, 0) AS band_low,
       expected + 3 * s AS band_high, observed < band_low OR observed > band_high AS outside_band
FROM (SELECT *, sqrt(greatest(expected, 1)) AS s FROM days)"""

_DAILY_SERIES = f"""{STORED_EVENTS_CTE}, {ALARM_CALENDAR_CTE},
series AS MATERIALIZED (
    SELECT camera_id, start_date, count(event_no) AS n
    FROM (SELECT DISTINCT camera_id FROM alarms) CROSS JOIN (SELECT alarm_date AS start_date FROM calendar)
    LEFT JOIN camera_events USING (camera_id, start_date) GROUP BY ALL
)"""

CHANGE_POINTS = f"""
WITH {_DAILY_SERIES},
splits AS (
    SELECT camera_id, start_date, count(*) OVER earlier AS days_before, count(*) OVER later AS days_after,
           avg(n) OVER earlier AS rate_before, avg(n) OVER later AS rate_after,
           days_before * var_pop(n) OVER earlier + days_after * var_pop(n) OVER later AS error
    FROM series
    WINDOW earlier AS (PARTITION BY camera_id ORDER BY start_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY camera_id ORDER BY start_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY days_before >= 3 AND days_after >= 3 AND sum(n) OVER (PARTITION BY camera_id) >= 5
)
SELECT camera_id, start_date AS change_date, rate_before, rate_after FROM splits
QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY round(error, 8), start_date) = 1"""

CLIPPED_BASELINES = f"""
WITH RECURSIVE {_DAILY_SERIES},
remaining AS (
    SELECT camera_id, n, 0 AS rounds FROM series
    UNION ALL
    SELECT camera_id, n, rounds + 1
    FROM (
        SELECT *, n * count(*) OVER c - sum(n) OVER c AS excess,
               count(*) OVER c * sum(n * n) OVER c - sum(n) OVER c * sum(n) OVER c AS spread,
               n >= 5 AND excess > 0 AND excess * excess > 9 * spread AS spike
        FROM remaining WINDOW c AS (PARTITION BY camera_id)
    )
    QUALIFY bool_or(spike) OVER (PARTITION BY camera_id) AND NOT spike
)
SELECT camera_id, avg(n) AS baseline_mean, stddev_pop(n) AS baseline_stddev,
       (SELECT count(*) FROM calendar) - count(*) AS days_removed, rounds
FROM (FROM remaining QUALIFY rounds = max(rounds) OVER (PARTITION BY camera_id)) GROUP BY camera_id, rounds"""
