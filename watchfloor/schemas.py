"""Declared schemas and value domains of the alarm tables."""

FALSE_ALARM = "false_alarm"
TRUE_ALARM = "true_alarm"

# Values allowed by the tables' check constraints.
OUTCOMES = (FALSE_ALARM, TRUE_ALARM, "ignored")
CAMERA_STATUSES = ("active", "inactive")

# Operational data model: sites have cameras, cameras raise alarms, and alarms have dispositions and predictions.
RELATIONAL_TABLES = ("sites", "cameras", "alarms", "dispositions", "model_predictions")

SCHEMAS = {
    "sites": (
        "site_id bigint, customer_id bigint, customer_name string, site_name string, region string, "
        "timezone string"
    ),
    "cameras": "camera_id bigint, site_id bigint, camera_name string, status string, installed_at date",
    "alarms": "alarm_id bigint, camera_id bigint, alarm_ts timestamp, alarm_type string",
    "dispositions": (
        "disposition_id bigint, alarm_id bigint, outcome string, operator_id bigint, "
        "acknowledged_at timestamp, dispatched_at timestamp"
    ),
    "model_predictions": (
        "prediction_id bigint, alarm_id bigint, predicted_class string, confidence decimal(4,3), "
        "model_version string, predicted_at timestamp"
    ),
    "disposition_history": (
        "disposition_id bigint, alarm_id bigint, camera_id bigint, alarm_ts timestamp, outcome string, "
        "operator_id bigint, acknowledged_at timestamp, dispatched_at timestamp, created_at timestamp"
    ),
    "disposition_feed": (
        "message_id bigint, received_at timestamp, disposition_id bigint, alarm_id bigint, outcome string, "
        "operator_id bigint, acknowledged_at timestamp, dispatched_at timestamp"
    ),
    "history_lookups": (
        "lookup_id bigint, camera_id bigint, start_ts timestamp, end_ts timestamp, outcome string"
    ),
    "raw_alarms": (
        "line_no bigint, alarm_id string, timestamp_text string, camera_id string, alarm_type string, "
        "received_at timestamp"
    ),
    "alarm_files": "file_name string, delivered_at timestamp, content string",
    "alarm_events": (
        "alarm_id string, camera_id string, event_ts timestamp, alarm_type string, metadata string, "
        "ingested_at timestamp"
    ),
    "api_requests": "request_id bigint, received_at timestamp, path string, body string",
}
