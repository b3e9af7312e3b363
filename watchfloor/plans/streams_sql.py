"""DuckDB SQL that defines the expected output of the streaming jobs after all input is processed."""

from watchfloor.plans.events_sql import TRAILING_MINUTE_COUNT
from watchfloor.plans.ingestion_sql import LATEST_PER_CAMERA_TEMPLATE
from watchfloor.plans.inputs_sql import (
    SESSIONIZED_ALARMS_CTE,
    VALIDATED_PAYLOADS_CTE,
    FLAGGED_COUNTS_CTE,
    PERIOD_COUNTS_CTE,
    TZ_AWARE_RAW_ALARMS_CTE,
)

HOURLY_INGEST_METRICS = f"""
WITH {VALIDATED_PAYLOADS_CTE}, sizes AS (SELECT request_id, count(*) AS size FROM accepted GROUP BY request_id)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour_start, path,
       count(*) AS request_count, count(*) - count(size) AS rejected_count,
       rejected_count / request_count AS error_rate, coalesce(sum(size), 0)::BIGINT AS ingested_count
FROM bodies LEFT JOIN sizes USING (request_id) GROUP BY 1, 2"""

LATEST_50_PER_CAMERA = LATEST_PER_CAMERA_TEMPLATE.format(
    values="alarm_type", table="alarm_events", size=50
)

_ON_TIME_ALARMS_CTE = f"""{TZ_AWARE_RAW_ALARMS_CTE},
used AS (FROM zoned WHERE abs(epoch_us(received_at) - epoch_us(alarm_ts)) <= 3600000000)"""

ON_TIME_EVENTS = f"""
WITH {_ON_TIME_ALARMS_CTE}, {SESSIONIZED_ALARMS_CTE}
SELECT camera_id, start_ts, end_ts, alarm_count, alarm_types FROM camera_events"""

ON_TIME_RECENT_COUNTS = f"""
WITH {_ON_TIME_ALARMS_CTE} SELECT line_no, camera_id, alarm_ts, {TRAILING_MINUTE_COUNT} AS recent_count FROM used"""

ON_TIME_ANOMALIES = f"""
WITH {_ON_TIME_ALARMS_CTE}, {SESSIONIZED_ALARMS_CTE}, {PERIOD_COUNTS_CTE}, {FLAGGED_COUNTS_CTE}
SELECT * EXCLUDE (rate_ratio) FROM flagged"""

ARCHIVED_MESSAGES = """
SELECT alarm_id, disposition_id, camera_id, alarm_ts, outcome, operator_id, acknowledged_at, dispatched_at,
       received_at AS created_at, date_trunc('month', timezone('UTC', alarm_ts))::DATE AS alarm_month
FROM disposition_feed JOIN alarms USING (alarm_id) ANTI JOIN disposition_history USING (alarm_id, alarm_ts)
WHERE disposition_id IS NOT NULL AND operator_id IS NOT NULL AND acknowledged_at IS NOT NULL
  AND outcome IN ('false_alarm', 'true_alarm', 'ignored')
QUALIFY row_number() OVER (PARTITION BY alarm_id ORDER BY received_at, message_id) = 1"""

OVERDUE_ALARMS = """
SELECT * FROM (SELECT alarm_id, camera_id, alarm_ts, alarm_ts + INTERVAL 300 SECOND AS deadline FROM alarms) AS raised
ANTI JOIN dispositions ON dispositions.alarm_id = raised.alarm_id AND acknowledged_at <= deadline"""

SITE_FALSE_ALARM_RATES = """
SELECT site_id, timezone('UTC', alarm_ts)::DATE + later::INT AS last_date, count(*) AS disposition_count,
       count(*) FILTER (outcome = 'false_alarm') AS false_alarm_count,
       false_alarm_count / disposition_count AS false_alarm_rate
FROM dispositions JOIN alarms USING (alarm_id) JOIN cameras USING (camera_id), range(7) AS days(later) GROUP BY 1, 2"""

DAILY_SITE_LEADERBOARDS = """
SELECT alarm_date, (row_number() OVER (PARTITION BY alarm_date ORDER BY -alarm_count, site_id))::INT AS site_rank,
       site_id, customer_id, alarm_count
FROM (
    SELECT timezone('UTC', alarm_ts)::DATE AS alarm_date, site_id, customer_id, count(*) AS alarm_count
    FROM alarms JOIN cameras USING (camera_id) JOIN sites USING (site_id) GROUP BY ALL
)
QUALIFY site_rank <= 10"""
