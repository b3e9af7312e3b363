"""DuckDB reference SQL for the event queries."""

from watchfloor.plans.inputs_sql import (
    RAW_EVENTS_CTE,
    STORED_EVENTS_CTE,
    TZ_AWARE_RAW_ALARMS_CTE,
)

EVENTS = f"WITH {STORED_EVENTS_CTE} SELECT camera_id, start_ts, end_ts, alarm_count, alarm_types FROM camera_events"

LABELLED_ALARMS = f"""
WITH {STORED_EVENTS_CTE}
SELECT alarm_id, camera_id, event_id, row_number() OVER (PARTITION BY event_id ORDER BY alarm_ts, alarm_id) AS seq_no
FROM chained JOIN camera_events USING (camera_id, event_no)"""

EVENT_EXPORT_ROWS = """
SELECT event_id, camera_id::VARCHAR AS camera_id,
       replace(strftime(timezone('UTC', start_ts), '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '') AS start_utc,
       replace(strftime(timezone('UTC', end_ts), '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '') AS end_utc,
       alarm_count, alarm_types
FROM camera_events"""

EXPORTED_EVENTS = f"WITH {STORED_EVENTS_CTE} {EVENT_EXPORT_ROWS}"

MERGED_EVENTS = f"""
WITH {RAW_EVENTS_CTE},
marked AS (
    SELECT *, received_at >= TIMESTAMPTZ '2026-06-14 00:00:00+00' AS added,
           epoch_us(alarm_ts) - epoch_us(lag(alarm_ts) OVER (PARTITION BY camera_id, added ORDER BY alarm_ts)) AS gap
    FROM chained
)
SELECT camera_id, start_ts, end_ts, alarm_count, alarm_types, count(*) FILTER (added) AS added_alarms,
       count(*) FILTER (NOT added AND (gap IS NULL OR gap > 60000000)) AS stored_events
FROM marked JOIN camera_events USING (camera_id, event_no) GROUP BY ALL"""

GAP_LIMIT_SWEEP = """
WITH limits AS (SELECT unnest([0, 15, 30, 60, 120, 300, 900]) AS gap_seconds),
gaps AS (
    SELECT camera_id, epoch_us(alarm_ts) AS t, t - lag(t) OVER (PARTITION BY camera_id ORDER BY t) AS gap FROM alarms
),
numbered AS (
    SELECT *, count(*) FILTER (gap > gap_seconds * 1e6) OVER (PARTITION BY gap_seconds, camera_id ORDER BY t) AS n
    FROM gaps, limits
),
sizes AS (
    SELECT gap_seconds, count(*) AS size, max(t) - min(t) AS span FROM numbered GROUP BY gap_seconds, camera_id, n
)
SELECT gap_seconds, count(size) AS event_count, count(*) FILTER (size = 1) AS single_alarm_events,
       max(size) AS max_alarm_count, max(span) / 1e6 AS max_duration_seconds
FROM limits LEFT JOIN sizes USING (gap_seconds) GROUP BY gap_seconds"""

LEARNED_GAP_LIMITS = """
WITH gaps AS (
    SELECT camera_id, (t - lag(t) OVER (PARTITION BY camera_id ORDER BY t)) / 1e6 AS gap
    FROM (SELECT DISTINCT camera_id, epoch_us(alarm_ts) AS t FROM alarms) QUALIFY gap IS NOT NULL
),
cuts AS (
    SELECT camera_id, gap, count(*) OVER short AS shorts, count(*) OVER long AS longs,
           shorts * var_pop(ln(gap)) OVER short + longs * var_pop(ln(gap)) OVER long AS error
    FROM gaps
    WINDOW short AS (PARTITION BY camera_id ORDER BY gap),
           long AS (PARTITION BY camera_id ORDER BY gap GROUPS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT camera_id, shorts + longs AS gap_count, gap AS threshold_seconds, longs + 1 AS event_count
FROM cuts WHERE longs > 0 AND shorts + longs >= 30
QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY round(error, 9), gap) = 1"""

IDLE_INTERVALS = """
SELECT camera_id, alarm_ts AS idle_from, coalesce(lead(alarm_ts) OVER w, max(alarm_ts) OVER ()) AS idle_until,
       (epoch_us(idle_until) - epoch_us(idle_from)) / 1e6 AS idle_seconds, lead(alarm_ts) OVER w IS NULL AS still_idle
FROM (SELECT DISTINCT camera_id, alarm_ts FROM alarms)
WINDOW w AS (PARTITION BY camera_id ORDER BY alarm_ts) QUALIFY idle_seconds > 72 * 3600"""

EVENT_OUTCOMES = f"""
WITH {STORED_EVENTS_CTE}
SELECT camera_id, min(alarm_ts) AS start_ts, count(DISTINCT alarm_id) AS alarm_count,
       count(DISTINCT alarm_id) FILTER (outcome IS NOT NULL) AS judged_count,
       CASE WHEN bool_or(outcome = 'true_alarm') THEN 'true_alarm'
            WHEN bool_or(outcome = 'false_alarm') THEN 'false_alarm' ELSE 'unresolved' END AS verdict,
       (epoch_us(min(acknowledged_at)) - epoch_us(min(alarm_ts))) / 1e6 AS first_ack_seconds,
       count(dispatched_at) > 0 AS dispatched
FROM chained LEFT JOIN dispositions USING (alarm_id) GROUP BY camera_id, event_no"""

NOISE_REDUCTION = f"""
WITH {STORED_EVENTS_CTE}
SELECT site_id, customer_id, count(DISTINCT camera_id) AS camera_count,
       coalesce(sum(alarm_count), 0)::BIGINT AS alarm_count, count(event_no) AS event_count,
       1 - count(event_no) / sum(alarm_count) AS reduction
FROM sites LEFT JOIN cameras USING (site_id) LEFT JOIN camera_events USING (camera_id) GROUP BY site_id, customer_id"""

SITE_INCIDENTS = """
WITH gaps AS (
    SELECT *, epoch_us(alarm_ts) - epoch_us(lag(alarm_ts) OVER (PARTITION BY site_id ORDER BY alarm_ts)) AS gap
    FROM alarms JOIN cameras USING (camera_id)
)
SELECT site_id, min(alarm_ts) AS start_ts, max(alarm_ts) AS end_ts, count(*) AS alarm_count,
       count(DISTINCT camera_id) AS camera_count, first(camera_id ORDER BY alarm_ts, camera_id) AS first_camera_id
FROM (SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY site_id ORDER BY alarm_ts) AS n FROM gaps)
GROUP BY site_id, n HAVING camera_count >= 2"""

CO_OCCURRING_CAMERA_PAIRS = f"""
WITH {STORED_EVENTS_CTE},
starts AS (
    SELECT site_id, camera_id, epoch_us(start_ts) AS t, count(*) OVER (PARTITION BY camera_id) AS events
    FROM camera_events JOIN cameras USING (camera_id)
)
SELECT a.camera_id AS camera_a, b.camera_id AS camera_b, site_id, count(*) AS match_count,
       a.events AS events_a, b.events AS events_b
FROM starts AS a JOIN starts AS b USING (site_id)
WHERE a.camera_id < b.camera_id AND abs(a.t - b.t) <= 60000000 GROUP BY ALL HAVING count(*) >= 3"""

CO_OCCURRING_CAMERA_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([camera_a, camera_b]) AS here, unnest([camera_b, camera_a]) AS there FROM ({CO_OCCURRING_CAMERA_PAIRS})
),
reached AS (
    SELECT camera_id, site_id, camera_id AS here FROM cameras
    UNION SELECT camera_id, site_id, there FROM reached JOIN links USING (here)
)
SELECT camera_id, site_id, min(here) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL"""

TRAILING_MINUTE_COUNT = """
count(*) OVER (PARTITION BY camera_id ORDER BY epoch_us(alarm_ts) RANGE BETWEEN 60000000 PRECEDING AND 1 PRECEDING)"""

RECENT_COUNTS = f"""
WITH {TZ_AWARE_RAW_ALARMS_CTE} SELECT line_no, alarm_id, camera_id, alarm_ts, {TRAILING_MINUTE_COUNT} AS recent_count FROM zoned"""

WINDOW_COUNTS = """
SELECT alarm_id, camera_id,
       count(*) OVER (w RANGE BETWEEN 2500000 PRECEDING AND 1 PRECEDING) AS count_2500ms,
       count(*) OVER (w RANGE BETWEEN 60000000 PRECEDING AND 1 PRECEDING) AS count_1m,
       count(*) OVER (w RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING) AS count_1h,
       count(*) OVER (w RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING) AS count_1d
FROM alarms WINDOW w AS (PARTITION BY camera_id ORDER BY epoch_us(alarm_ts))"""

FALSE_ALARM_RATE_BY_BURST = f"""
SELECT alarm_type, CASE WHEN n = 0 THEN 0 ELSE 2 ** floor(log2(n)) END::BIGINT AS count_bucket,
       count(DISTINCT alarm_id) AS alarm_count,
       count(DISTINCT alarm_id) FILTER (outcome IS NOT NULL) AS disposition_count,
       count(DISTINCT alarm_id) FILTER (outcome = 'false_alarm') AS false_alarm_count,
       false_alarm_count / nullif(disposition_count, 0) AS false_alarm_rate
FROM (SELECT *, {TRAILING_MINUTE_COUNT} AS n FROM alarms) LEFT JOIN dispositions USING (alarm_id) GROUP BY 1, 2"""
