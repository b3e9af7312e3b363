"""DuckDB reference SQL for the disposition and archive queries."""

MESSAGE_VALIDATION_RESULTS = """
WITH checked AS (
    SELECT DISTINCT *,
           CASE WHEN disposition_id IS NULL OR alarm_id IS NULL OR outcome IS NULL OR operator_id IS NULL
                  OR acknowledged_at IS NULL THEN 'missing_field'
                WHEN outcome NOT IN ('false_alarm', 'true_alarm', 'ignored') THEN 'bad_outcome'
                WHEN alarm_id NOT IN (SELECT alarm_id FROM alarms) THEN 'unknown_alarm' END AS fault
    FROM disposition_feed
)
SELECT message_id, disposition_id, alarm_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN disposition_id IN (SELECT disposition_id FROM dispositions)
              OR alarm_id IN (SELECT alarm_id FROM dispositions)
              OR row_number() OVER (PARTITION BY fault, disposition_id ORDER BY received_at, message_id) > 1
              OR row_number() OVER (PARTITION BY fault, alarm_id ORDER BY received_at, message_id) > 1 THEN 'duplicate'
            ELSE 'accepted' END AS verdict
FROM checked"""

LOADED_ARCHIVE = """
SELECT *, date_trunc('month', timezone('UTC', alarm_ts))::DATE AS alarm_month
FROM (
    FROM disposition_history
    UNION ALL BY NAME
    SELECT * EXCLUDE (alarm_type), TIMESTAMPTZ '2026-06-26 00:00:00+00' AS created_at
    FROM dispositions JOIN alarms USING (alarm_id)
    ANTI JOIN disposition_history AS by_alarm USING (alarm_id, alarm_ts)
    ANTI JOIN disposition_history AS by_id USING (disposition_id, alarm_ts)
    WHERE outcome IN ('false_alarm', 'true_alarm', 'ignored')
    QUALIFY disposition_id = min(disposition_id) OVER (PARTITION BY alarm_id)
)"""

LOOKUP_MATCHES = """
SELECT lookup_id, alarm_id, alarm_ts, disposition_id, camera_id, found.outcome, operator_id, acknowledged_at,
       dispatched_at
FROM history_lookups AS asked JOIN disposition_history AS found USING (camera_id)
WHERE start_ts <= alarm_ts AND alarm_ts < end_ts AND coalesce(asked.outcome = found.outcome, true)"""

RETENTION_REPORT = """
SELECT date_trunc('month', timezone('UTC', alarm_ts))::DATE AS alarm_month,
       if(alarm_month < '2024-07-01', 'dropped', 'kept') AS action, count(*) AS rows_before,
       if(action = 'kept', count(*), 0) AS rows_after
FROM disposition_history GROUP BY alarm_month"""

PARTITION_COSTS = """
WITH parts AS (
    SELECT unit, date_trunc(unit, timezone('UTC', alarm_ts)) AS first_time, count(*) AS size,
           first_time + ('1 ' || unit)::INTERVAL AS end_time
    FROM disposition_history, (VALUES ('month'), ('week'), ('day')) AS units(unit) GROUP BY 1, 2
),
opened AS (
    SELECT unit, size, (
        SELECT count(camera_id) FROM history_lookups
        WHERE start_ts < end_ts AND timezone('UTC', start_ts) < end_time AND timezone('UTC', end_ts) > first_time
    ) AS searches
    FROM parts
)
SELECT unit AS partitioned_by, count(*) AS partition_count, max(size) AS largest_partition_rows,
       sum(searches)::BIGINT AS partitions_opened, sum(searches * size)::DOUBLE AS rows_in_opened_partitions
FROM opened GROUP BY unit"""

MONTHLY_OUTCOMES = """
WITH months AS (
    SELECT customer_id, date_trunc('month', timezone('UTC', alarm_ts))::DATE AS alarm_month,
           count(*) AS disposition_count, count(*) FILTER (outcome = 'false_alarm') AS false_alarm_count,
           count(*) FILTER (outcome = 'true_alarm') AS true_alarm_count,
           false_alarm_count / disposition_count AS false_alarm_rate
    FROM disposition_history JOIN cameras USING (camera_id) JOIN sites USING (site_id) GROUP BY 1, 2
)
SELECT this.*, earlier.false_alarm_rate AS prior_year_rate
FROM months AS this LEFT JOIN months AS earlier
    ON earlier.customer_id = this.customer_id AND earlier.alarm_month + INTERVAL 12 MONTH = this.alarm_month"""
