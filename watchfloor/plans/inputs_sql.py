"""DuckDB SQL shared across queries. Each constant defines one or more common table expressions (CTEs)."""

# Sessionize the alarms in `used`: assign each an event number, then aggregate them into `camera_events`.
SESSIONIZED_ALARMS_CTE = """
chained AS (
    SELECT *, sum(opens) OVER (PARTITION BY camera_id ORDER BY alarm_ts) AS event_no
    FROM (
        SELECT *, CASE WHEN epoch_us(alarm_ts) - epoch_us(lag(alarm_ts) OVER w) <= 60000000 THEN 0 ELSE 1 END AS opens
        FROM used WINDOW w AS (PARTITION BY camera_id ORDER BY alarm_ts)
    )
),
camera_events AS (
    SELECT camera_id, event_no, min(alarm_ts) AS start_ts, max(alarm_ts) AS end_ts, count(*) AS alarm_count,
           string_agg(DISTINCT alarm_type, ',' ORDER BY alarm_type) AS alarm_types,
           timezone('UTC', min(alarm_ts))::DATE AS start_date,
           printf('EVT-%06d', row_number() OVER (ORDER BY camera_id, event_no)) AS event_id
    FROM chained GROUP BY camera_id, event_no
)"""

STORED_EVENTS_CTE = f"used AS (FROM alarms), {SESSIONIZED_ALARMS_CTE}"

# Parse each string in `time_texts` into `ts`. Each is also parsed with a Z appended to detect naive timestamps.
PARSED_TIMESTAMPS_CTE = r"""
time_parts AS (
    SELECT text, suffix, regexp_extract(
        regexp_replace(text || suffix, '^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)([Z+-])', '\1-\2-\3T\4:\5:\6\7'),
        '^(\d{4}-\d\d-\d\d)[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?'
            || '(?:Z|([+-])(\d\d)(?::?([0-5]\d))?)$',
        ['d', 'h', 'm', 's', 'f', 'sign', 'oh', 'om']) AS p
    FROM (SELECT DISTINCT text FROM time_texts), (VALUES (''), ('Z')) AS endings(suffix)
),
time_values AS (
    SELECT text, suffix, ('0' || p.oh)::BIGINT * 60 + ('0' || p.om)::BIGINT AS offset_minutes,
           epoch_us(try_cast(p.d AS DATE)) + rpad(left(p.f, 6), 6, '0')::BIGINT + 1000000 * (
               ('0' || p.h)::BIGINT * 3600 + ('0' || p.m)::BIGINT * 60 + ('0' || p.s)::BIGINT
               - if(p.sign = '-', -60, 60) * offset_minutes) AS micros,
           CASE WHEN offset_minutes <= 1080 AND p.d >= '0001'
                 AND micros BETWEEN -62135596800000000 AND 253402300799999999
                THEN timezone('UTC', make_timestamp(micros)) END AS ts
    FROM time_parts
),
times AS (
    SELECT text, max(ts) FILTER (suffix = '') AS ts,
           CASE WHEN count(ts) = 0 THEN 'bad_timestamp'
                WHEN count(ts) FILTER (suffix = '') = 0 THEN 'naive_timestamp' END AS fault
    FROM time_values GROUP BY text
)"""

# Raw alarms with a valid timezone-aware timestamp, as `zoned`.
TZ_AWARE_RAW_ALARMS_CTE = f"""
time_texts AS (SELECT timestamp_text AS text FROM raw_alarms), {PARSED_TIMESTAMPS_CTE},
zoned AS (
    SELECT line_no, received_at, ts AS alarm_ts, coalesce(alarm_id, '') AS alarm_id,
           coalesce(camera_id, '') AS camera_id, coalesce(alarm_type, '') AS alarm_type
    FROM raw_alarms JOIN times ON timestamp_text = text WHERE ts IS NOT NULL
)"""

RAW_EVENTS_CTE = (
    f"{TZ_AWARE_RAW_ALARMS_CTE}, used AS (FROM zoned), {SESSIONIZED_ALARMS_CTE}"
)

# Event counts per camera for the 7 days ending at the latest alarm and the 30 days before that, as `counts`.
PERIOD_COUNTS_CTE = """
counts AS (
    SELECT camera_id, count(*) FILTER (age > 7 * 86400000000) AS prior_30d_events,
           count(*) FILTER (age <= 7 * 86400000000) AS recent_7d_events
    FROM (SELECT *, epoch_us(max(end_ts) OVER ()) - epoch_us(start_ts) AS age FROM camera_events)
    WHERE age <= 37 * 86400000000 GROUP BY camera_id
)"""

# The rows of `counts` that the anomaly rule flags.
FLAGGED_COUNTS_CTE = """
flagged AS (
    SELECT *, (recent_7d_events / 7) / (nullif(prior_30d_events, 0) / 30) AS rate_ratio,
           CASE WHEN prior_30d_events = 0 THEN 'new_spike'
                WHEN rate_ratio >= 2 THEN 'recent_rate_at_least_2x_prior'
                WHEN rate_ratio <= 0.5 THEN 'recent_rate_at_most_half_prior' END AS reason
    FROM counts WHERE (prior_30d_events >= 5 OR recent_7d_events >= 5) AND reason IS NOT NULL
)"""

ALARM_CALENDAR_CTE = """
calendar AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS alarm_date
    FROM (SELECT timezone('UTC', alarm_ts)::DATE AS d FROM alarms)
)"""

# Parsed write requests (`bodies`), their `payloads` with any rejection reason, and the payloads of `accepted` requests.
# DuckDB's JSON parser allows trailing commas, NaN and infinities, so the regex rejects them explicitly.
VALIDATED_PAYLOADS_CTE = rf"""
writes AS (
    SELECT DISTINCT request_id, received_at, path, CASE WHEN json_valid(body) AND NOT regexp_matches(
        regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]') THEN body END::JSON AS lax
    FROM api_requests WHERE path IN ('/alarms', '/alarms/bulk')
),
repeating AS (
    SELECT request_id FROM writes, json_tree(lax) AS node
    GROUP BY request_id, node.parent, node.key HAVING count(*) > 1
),
bodies AS (
    SELECT request_id, received_at, path,
           CASE WHEN request_id IN (FROM repeating) THEN NULL WHEN path = '/alarms' THEN [lax]
                WHEN json_type(lax) = 'ARRAY' THEN json_extract(lax, '$[*]') END AS elements
    FROM writes
),
fields AS (
    SELECT *, json_extract_string(doc, 'timestamp') AS text, json_type(doc, 'timestamp') AS time_type
    FROM (
        SELECT request_id, received_at, unnest(listed) AS doc, generate_subscripts(listed, 1)::INT - 1 AS payload_index
        FROM (SELECT *, coalesce(elements, [NULL]) AS listed FROM bodies)
    )
),
time_texts AS (SELECT text FROM fields), {PARSED_TIMESTAMPS_CTE},
payloads AS (
    SELECT request_id, received_at, payload_index, json_extract_string(doc, 'alarm_id') AS alarm_id,
           json_extract_string(doc, 'camera_id') AS camera_id, json_extract_string(doc, 'alarm_type') AS alarm_type,
           json_extract_string(doc, 'metadata') AS metadata,
           CASE WHEN time_type = 'VARCHAR' THEN ts
                WHEN time_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(text AS DOUBLE) BETWEEN 0 AND 1e10
                THEN timezone('UTC', make_timestamp(floor(try_cast(text AS DECIMAL(28, 17)) * 1000000)::BIGINT))
           END AS event_ts,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
                WHEN NOT list_has_all(['alarm_id', 'camera_id', 'timestamp', 'alarm_type', 'metadata'], json_keys(doc))
                    THEN 'unknown_field'
                WHEN json_type(doc, ['alarm_id', 'camera_id', 'alarm_type'])
                        IS DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR']
                    OR '' IN (alarm_id, camera_id, alarm_type) THEN 'bad_field'
                WHEN event_ts IS NULL THEN coalesce(fault, 'bad_timestamp')
                WHEN json_type(doc, 'metadata') NOT IN ('OBJECT', 'NULL') THEN 'bad_metadata' END AS reason
    FROM fields LEFT JOIN times USING (text)
),
accepted AS (FROM payloads QUALIFY count(reason) OVER (PARTITION BY request_id) = 0)"""

# The full version history of each alarm as `versions`, and its latest version as `store`.
ALARM_VERSIONS_CTE = f"""{VALIDATED_PAYLOADS_CTE},
versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY alarm_id ORDER BY received_at NULLS FIRST, request_id, payload_index) AS version_no
    FROM (FROM alarm_events UNION ALL BY NAME SELECT *, received_at AS ingested_at FROM accepted)
),
store AS (FROM versions QUALIFY version_no = max(version_no) OVER (PARTITION BY alarm_id))"""

# Read requests with their camera ID and limit `k` (null if the limit is invalid).
READ_REQUESTS_CTE = """
reads AS (
    SELECT DISTINCT request_id, received_at, split_part(path, '/', 3) AS camera_id,
           substr(path, length('/cameras//recent' || camera_id) + 1) AS rest,
           CASE WHEN rest = '' THEN 20
                WHEN regexp_full_match(rest[8:], '[0-9]+') AND try_cast(rest[8:] AS DOUBLE) BETWEEN 1 AND 1000
                THEN try_cast(rest[8:] AS INT) END AS k
    FROM api_requests WHERE regexp_full_match(path, '(?s)/cameras/[^/]+/recent([?]limit=.*)?')
)"""

LATEST_PREDICTIONS_CTE = """
latest AS (
    FROM model_predictions
    QUALIFY row_number() OVER (PARTITION BY alarm_id, model_version ORDER BY predicted_at DESC, prediction_id DESC) = 1
)"""
