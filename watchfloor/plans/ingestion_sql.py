"""DuckDB SQL that defines the expected results of the ingestion queries."""

from watchfloor.plans.inputs_sql import (
    ALARM_VERSIONS_CTE,
    VALIDATED_PAYLOADS_CTE,
    READ_REQUESTS_CTE,
    TZ_AWARE_RAW_ALARMS_CTE,
)

PAYLOAD_VALIDATION_RESULTS = f"""
WITH {VALIDATED_PAYLOADS_CTE}
SELECT request_id, payload_index, reason, alarm_id, camera_id, event_ts, alarm_type FROM payloads WHERE reason IS NULL
UNION ALL BY NAME SELECT request_id, payload_index, reason FROM payloads WHERE reason IS NOT NULL"""

BULK_RESPONSES = f"""
WITH {VALIDATED_PAYLOADS_CTE},
faults AS (SELECT request_id, min(payload_index) AS place FROM payloads WHERE reason IS NOT NULL GROUP BY request_id)
SELECT request_id,
       CASE WHEN place IS NOT NULL THEN 'invalid' WHEN len(elements) = 0 THEN 'empty' ELSE 'accepted' END AS status,
       if(place IS NULL, len(elements), 0) AS ingested_count, if(elements IS NULL, NULL, place) AS first_bad_index
FROM bodies LEFT JOIN faults USING (request_id) WHERE path = '/alarms/bulk'"""

# Metadata JSON formatting is unspecified, so the next two queries select its confidence value instead of the raw text.
_CONFIDENCE = """
CASE WHEN json_type(try_cast(metadata AS JSON), '$.confidence') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
     THEN json_extract(try_cast(metadata AS JSON), '$.confidence')::DOUBLE END AS confidence"""

FINAL_STORE_STATE = f"""
WITH {ALARM_VERSIONS_CTE} SELECT alarm_id, camera_id, event_ts, alarm_type, {_CONFIDENCE}, ingested_at FROM store"""

ROWS_STORED_BY_LOAD = f"""
WITH {VALIDATED_PAYLOADS_CTE}
SELECT 1 + (received_at >= '2026-06-08 00:00:00Z')::INT + (received_at >= '2026-06-15 00:00:00Z')::INT AS load_no,
       alarm_id, camera_id, event_ts, alarm_type, {_CONFIDENCE}
FROM accepted
QUALIFY row_number() OVER (PARTITION BY load_no, alarm_id ORDER BY (received_at, request_id, payload_index) DESC) = 1"""

REJECTED_REQUEST_ALARMS = f"""
WITH {ALARM_VERSIONS_CTE},
items AS (
    SELECT request_id, received_at, unnest(if(json_type(lax) = 'ARRAY', json_extract(lax, '$[*]'), [lax])) AS item
    FROM writes WHERE request_id NOT IN (FROM repeating) AND request_id NOT IN (SELECT request_id FROM accepted)
),
named AS (
    SELECT json_extract_string(item, '$.alarm_id') AS alarm_id, count(DISTINCT request_id) AS rejected_requests,
           max(received_at) AS last_rejected_at
    FROM items WHERE json_type(item, '$.alarm_id') = 'VARCHAR' AND alarm_id != '' GROUP BY alarm_id
)
SELECT named.*, store.alarm_id IS NOT NULL AS found, camera_id, event_ts, alarm_type, ingested_at
FROM named LEFT JOIN store ON store.alarm_id = named.alarm_id"""

CHANGE_LOG = f"""
WITH {ALARM_VERSIONS_CTE},
shapes AS (
    SELECT alarm_id, version_no, list_sort(list(concat(node.fullkey, '=', CASE
               WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (node.atom::DOUBLE + 0)::VARCHAR
               ELSE concat(node.type, node.atom) END))) AS nodes
    FROM versions, json_tree(try_cast(metadata AS JSON)) AS node
    WHERE json_type(try_cast(metadata AS JSON)) = 'OBJECT' GROUP BY ALL
),
shaped AS (FROM versions LEFT JOIN shapes USING (alarm_id, version_no))
SELECT this.request_id, this.payload_index, this.alarm_id,
       CASE WHEN previous.alarm_id IS NULL THEN 'insert'
            WHEN (this.camera_id, this.event_ts, this.alarm_type, this.nodes) IS NOT DISTINCT FROM
                 (previous.camera_id, previous.event_ts, previous.alarm_type, previous.nodes) THEN 'retry'
            ELSE 'correction' END AS action,
       previous.camera_id AS previous_camera_id, previous.event_ts AS previous_event_ts
FROM shaped AS this
LEFT JOIN shaped AS previous ON previous.alarm_id = this.alarm_id AND previous.version_no = this.version_no - 1
WHERE this.request_id IS NOT NULL"""

LATEST_PER_CAMERA_TEMPLATE = """
SELECT camera_id, (row_number() OVER (PARTITION BY camera_id ORDER BY event_ts, alarm_id))::INT AS seq_no,
       alarm_id, event_ts, {values}
FROM (FROM {table} QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY (event_ts, alarm_id) DESC) <= {size})"""

LATEST_STORED_ALARMS = LATEST_PER_CAMERA_TEMPLATE.format(
    values="alarm_type, metadata", table="alarm_events", size=20
)

LATEST_ALARMS_AFTER_INGESTION = f"""
WITH {ALARM_VERSIONS_CTE} {LATEST_PER_CAMERA_TEMPLATE.format(values="alarm_type", table="store", size=20)}"""

READ_RESPONSES = f"""
WITH {READ_REQUESTS_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY (event_ts, alarm_id) DESC) AS place FROM alarm_events
)
SELECT request_id, reads.camera_id, if(k IS NULL, 'invalid_limit', 'ok') AS status,
       if(k IS NULL, NULL, count(alarm_id)) AS returned_count,
       if(k IS NULL, NULL, coalesce(string_agg(alarm_id, ',' ORDER BY place DESC), '')) AS alarm_ids
FROM reads LEFT JOIN ranked ON ranked.camera_id = reads.camera_id AND place <= k
GROUP BY request_id, reads.camera_id, k"""

# Point-in-time join of each read request to the alarms stored for its camera when the request arrived.
_VISIBLE_ALARMS_CTE = f"""{ALARM_VERSIONS_CTE}, {READ_REQUESTS_CTE},
lives AS (
    SELECT *, if(request_id IS NULL, NULL, (received_at, request_id)) AS born,
           lead(born) OVER (PARTITION BY alarm_id ORDER BY version_no) AS died
    FROM versions
),
visible AS (
    SELECT reads.request_id, k, camera_id, alarm_id, event_ts, alarm_type
    FROM reads JOIN lives USING (camera_id)
    WHERE (born IS NULL OR born < (reads.received_at, reads.request_id))
      AND (died IS NULL OR died > (reads.received_at, reads.request_id))
)"""

REPLAYED_READS = f"""
WITH {_VISIBLE_ALARMS_CTE}
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY event_ts, alarm_id))::INT AS seq_no,
       camera_id, alarm_id, event_ts, alarm_type
FROM (FROM visible QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY (event_ts, alarm_id) DESC) <= k)"""

CACHE_HIT_RATES = f"""
WITH {_VISIBLE_ALARMS_CTE}, stocks AS (SELECT request_id, count(*) AS stock FROM visible GROUP BY request_id)
SELECT cache_size, count(k) AS read_count, count(*) FILTER (k <= cache_size AND k <= stock) AS hit_count,
       hit_count / nullif(read_count, 0) AS hit_rate
FROM (SELECT unnest([5, 10, 20, 50, 100, 1000]) AS cache_size)
LEFT JOIN (FROM reads LEFT JOIN stocks USING (request_id)) ON true GROUP BY cache_size"""

BACKFILLED_STORE = f"""
WITH {TZ_AWARE_RAW_ALARMS_CTE},
winners AS (
    SELECT alarm_id, camera_id, alarm_ts AS event_ts, alarm_type, received_at AS ingested_at FROM zoned
    WHERE '' NOT IN (alarm_id, camera_id, alarm_type) QUALIFY line_no = max(line_no) OVER (PARTITION BY alarm_id)
)
FROM alarm_events ANTI JOIN winners USING (alarm_id) UNION ALL BY NAME FROM winners"""
