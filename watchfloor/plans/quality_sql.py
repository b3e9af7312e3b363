"""DuckDB SQL that defines the expected results of the data-quality queries."""

from watchfloor.plans.inputs_sql import PARSED_TIMESTAMPS_CTE, TZ_AWARE_RAW_ALARMS_CTE
from watchfloor.schemas import RELATIONAL_TABLES

TABLE_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, min(id) AS min_key, max(id) AS max_key,
           coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_values
    FROM (SELECT #1::BIGINT AS id, [*COLUMNS(*)] AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}))"""
    for table in RELATIONAL_TABLES
)

_DUPLICATE_COUNT = "SELECT count({column}) - count(DISTINCT {column}) FROM {table}"
_NULL_COUNT = "SELECT (SELECT count(*) FROM {table}) - count(*) FROM {table} WHERE COLUMNS({columns}) IS NOT NULL"
_ORPHAN_COUNT = (
    "SELECT count({column}) FROM {table} ANTI JOIN {parent} USING ({column})"
)
_INVALID_OUTCOME_COUNT = "SELECT count(*) FROM {table} WHERE outcome NOT IN ('false_alarm', 'true_alarm', 'ignored')"

_CHECKS = [
    ("sites", "primary_key", _DUPLICATE_COUNT, {"column": "site_id"}),
    ("sites", "not_null", _NULL_COUNT, {"columns": "*"}),
    ("cameras", "primary_key", _DUPLICATE_COUNT, {"column": "camera_id"}),
    ("cameras", "not_null", _NULL_COUNT, {"columns": "*"}),
    ("cameras", "foreign_key", _ORPHAN_COUNT, {"column": "site_id", "parent": "sites"}),
    (
        "cameras",
        "domain",
        "SELECT count(*) FROM {table} WHERE status NOT IN ('active', 'inactive')",
        {},
    ),
    ("alarms", "primary_key", _DUPLICATE_COUNT, {"column": "alarm_id"}),
    ("alarms", "not_null", _NULL_COUNT, {"columns": "*"}),
    (
        "alarms",
        "foreign_key",
        _ORPHAN_COUNT,
        {"column": "camera_id", "parent": "cameras"},
    ),
    ("model_predictions", "primary_key", _DUPLICATE_COUNT, {"column": "prediction_id"}),
    ("model_predictions", "not_null", _NULL_COUNT, {"columns": "*"}),
    (
        "model_predictions",
        "foreign_key",
        _ORPHAN_COUNT,
        {"column": "alarm_id", "parent": "alarms"},
    ),
    *(
        (table, *check)
        for table in ("dispositions", "disposition_feed")
        for check in [
            ("primary_key", _DUPLICATE_COUNT, {"column": "disposition_id"}),
            ("unique_alarm", _DUPLICATE_COUNT, {"column": "alarm_id"}),
            ("not_null", _NULL_COUNT, {"columns": "* EXCLUDE (dispatched_at)"}),
            ("foreign_key", _ORPHAN_COUNT, {"column": "alarm_id", "parent": "alarms"}),
            ("domain", _INVALID_OUTCOME_COUNT, {}),
        ]
    ),
]

CONSTRAINT_VIOLATIONS = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, ({template.format(table=table, **params)}) AS violations"
    for table, rule, template, params in _CHECKS
)

NORMALIZED_TIMESTAMPS = f"""
WITH {TZ_AWARE_RAW_ALARMS_CTE}
SELECT line_no, timestamp_text, ts AS alarm_ts, if(timestamp_text IS NULL, 'bad_timestamp', fault) AS reason
FROM raw_alarms LEFT JOIN times ON timestamp_text = text"""

# Parse each CSV file into `cells`, the `header` positions of the four required columns, and `records` if all exist.
FILE_RECORDS_CTE = rf"""
tokens AS (
    SELECT file_name, unnest(found) AS token, generate_subscripts(found, 1) AS n
    FROM (
        SELECT file_name, regexp_extract_all(content || chr(10), '(?:(?:"[^"]*")+\r?|[^,\n]*)[,\n]') AS found
        FROM alarm_files
    )
),
cells AS (
    SELECT file_name, line, row_number() OVER (PARTITION BY file_name, line ORDER BY n) AS place,
           regexp_replace(token, '(,|\r?\n)$', '') AS raw,
           if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw) AS value
    FROM (
        SELECT *, count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY file_name ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
        FROM tokens
    )
    QUALIFY raw <> '' OR count(*) OVER (PARTITION BY file_name, line) > 1
),
header AS (
    SELECT file_name, line AS header_line, value AS name, max(place) AS place
    FROM (FROM cells QUALIFY line = min(line) OVER (PARTITION BY file_name))
    WHERE value IN ('alarm_id', 'timestamp', 'camera_id', 'alarm_type') GROUP BY ALL
),
complete AS (SELECT file_name, header_line FROM header GROUP BY ALL HAVING count(*) = 4),
time_texts AS (
    SELECT file_name, coalesce(max(value) FILTER (name = 'alarm_id'), '') AS alarm_id,
           coalesce(max(value) FILTER (name = 'camera_id'), '') AS camera_id,
           coalesce(max(value) FILTER (name = 'alarm_type'), '') AS alarm_type,
           max(value) FILTER (name = 'timestamp') AS text
    FROM cells JOIN complete USING (file_name) LEFT JOIN header USING (file_name, place)
    WHERE line > complete.header_line GROUP BY file_name, line
), {PARSED_TIMESTAMPS_CTE},
records AS (
    SELECT file_name, alarm_id, camera_id, alarm_type, ts AS alarm_ts FROM time_texts LEFT JOIN times USING (text)
)"""

FILE_VALIDATION_RESULTS = f"""
WITH {FILE_RECORDS_CTE},
counts AS (
    SELECT file_name, count(alarm_id) AS record_count, count(alarm_id) - count(alarm_ts) AS bad_time_count
    FROM complete LEFT JOIN records USING (file_name) GROUP BY file_name
)
SELECT file_name,
       CASE WHEN file_name NOT IN (SELECT file_name FROM cells) THEN 'empty'
            WHEN record_count IS NULL THEN 'missing_column'
            WHEN bad_time_count > 0 THEN 'bad_timestamp' ELSE 'accepted' END AS verdict,
       record_count, bad_time_count
FROM alarm_files LEFT JOIN counts USING (file_name)"""

CSV_STORE_DIFFERENCES = f"""
WITH {TZ_AWARE_RAW_ALARMS_CTE},
csv AS (FROM zoned WHERE alarm_id <> '' QUALIFY line_no = max(line_no) OVER (PARTITION BY alarm_id))
SELECT alarm_id,
       CASE WHEN event_ts IS NULL THEN 'csv_only' WHEN alarm_ts IS NULL THEN 'store_only' ELSE 'differs' END AS status,
       nullif(concat_ws(',', if(csv.alarm_type <> alarm_events.alarm_type, 'alarm_type', NULL),
                        if(csv.camera_id <> alarm_events.camera_id, 'camera_id', NULL),
                        if(alarm_ts <> event_ts, 'event_ts', NULL)), '') AS differing_fields
FROM csv FULL JOIN alarm_events USING (alarm_id) WHERE status <> 'differs' OR differing_fields IS NOT NULL"""

METADATA_KEYS = """
WITH nodes AS (
    SELECT alarm_id, camera_id, node.*, count(*) OVER (PARTITION BY alarm_id, node.parent, node.key) AS uses
    FROM alarm_events, json_tree(try_cast(metadata AS JSON)) AS node
    WHERE json_type(try_cast(metadata AS JSON)) = 'OBJECT'
),
entries AS (
    SELECT *, CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS kind
    FROM nodes QUALIFY max(uses) OVER (PARTITION BY alarm_id) = 1 AND parent = 0
)
SELECT key AS metadata_key, kind AS json_type, count(*) AS alarm_count, count(DISTINCT camera_id) AS camera_count,
       min(if(kind = 'number', atom, NULL)::DOUBLE) AS min_number,
       max(if(kind = 'number', atom, NULL)::DOUBLE) AS max_number
FROM entries GROUP BY ALL"""

LATENESS_PROFILE = f"""
WITH {TZ_AWARE_RAW_ALARMS_CTE},
lags AS (
    SELECT camera_id, epoch_us(max(alarm_ts) OVER earlier) - epoch_us(alarm_ts) AS behind FROM zoned
    WINDOW earlier AS (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT allowance_seconds, count(behind) AS late_rows, count(DISTINCT camera_id) AS late_cameras,
       count(behind) / (SELECT nullif(count(*), 0) FROM zoned) AS late_share
FROM (SELECT unnest([0, 60, 600, 3600, 21600, 86400]) AS allowance_seconds)
LEFT JOIN lags ON behind > allowance_seconds::BIGINT * 1000000 GROUP BY allowance_seconds"""

RAW_PROFILE_BY_CAMERA = f"""
WITH {TZ_AWARE_RAW_ALARMS_CTE},
judged AS (
    SELECT line_no, alarm_ts < max(alarm_ts) OVER (PARTITION BY camera_id ORDER BY line_no) AS is_disordered,
           line_no > min(line_no) OVER (PARTITION BY camera_id, alarm_ts) AS has_same_time,
           line_no > min(line_no) OVER (PARTITION BY alarm_id, camera_id, alarm_ts, alarm_type) AS is_resent,
           alarm_id <> '' AND line_no > min(line_no) OVER (PARTITION BY alarm_id) AS has_known_id,
           epoch_us(alarm_ts) - epoch_us(lag(alarm_ts) OVER (PARTITION BY camera_id ORDER BY alarm_ts)) AS gap
    FROM zoned
)
SELECT coalesce(camera_id, '') AS camera_id, count(*) AS row_count, count(*) - count(is_resent) AS bad_time_count,
       count(is_resent) FILTER (NOT regexp_matches(timestamp_text, '(Z|[+-]00(:?00)?)$')) AS offset_count,
       count(*) FILTER (is_disordered) AS out_of_order_count, count(*) FILTER (has_same_time) AS same_time_count,
       count(*) FILTER (is_resent) AS resent_count, count(*) FILTER (has_known_id AND NOT is_resent) AS reused_id_count,
       max(gap) / 1e6 AS longest_gap_seconds
FROM raw_alarms LEFT JOIN judged USING (line_no) GROUP BY 1"""
