"""Schemas of the flattened telemetry tables and their raw source tables.

Time columns named ``*_unix_nano`` and ``window_*`` are BIGINT nanoseconds since the epoch. Columns named
``*_attributes`` and ``*_labels`` hold JSON objects as strings.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]


def _parse_ddl(ddl: str) -> Schema:
    return dict(column.split() for column in ddl.split(","))


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {type_}" for name, type_ in schema.items())


def fill_missing_columns(
    schema: Schema, expressions: Mapping[str, str]
) -> dict[str, str]:
    """Return an expression for each column in ``schema`` order, using a typed null for missing columns."""
    return {
        name: expressions.get(name, f"CAST(NULL AS {type_})")
        for name, type_ in schema.items()
    }


LOGS = _parse_ddl("""
    time_unix_nano BIGINT, observed_time_unix_nano BIGINT, trace_id STRING, span_id STRING, service_name STRING,
    service_namespace STRING, service_instance_id STRING, severity_number INT, severity_text STRING,
    event_name STRING, body STRING, resource_attributes STRING, scope_name STRING, scope_version STRING,
    scope_attributes STRING, log_attributes STRING, dropped_attributes_count INT, flags INT
""")

METRICS = _parse_ddl("""
    time_unix_nano BIGINT, start_time_unix_nano BIGINT, name STRING, description STRING, unit STRING,
    int_value BIGINT, double_value DOUBLE, service_name STRING, service_namespace STRING,
    service_instance_id STRING, resource_attributes STRING, scope_name STRING, scope_version STRING,
    scope_attributes STRING, metric_attributes STRING, flags INT, exemplars_json STRING
""")

INCIDENTS = _parse_ddl("""
    incident_id STRING, policy_id STRING, policy_name STRING, state STRING, summary STRING, resource_type STRING,
    resource_labels STRING, opened_at TIMESTAMP_LTZ, closed_at TIMESTAMP_LTZ, alert_name STRING,
    policy_severity STRING, policy_user_labels STRING, resource_system_labels STRING, resource_user_labels STRING,
    metric_type STRING, metric_labels STRING, log_extracted_labels STRING
""")

POLICIES = _parse_ddl("""
    policy_id STRING, display_name STRING, enabled BOOLEAN, severity STRING, combiner STRING, condition_count INT,
    notification_channels ARRAY<STRING>, user_labels STRING, documentation STRING, created_at TIMESTAMP_LTZ,
    updated_at TIMESTAMP_LTZ
""")

DEPENDENCIES = _parse_ddl("""
    provider STRING, source_service STRING, target_service STRING, source_type STRING, target_type STRING,
    edge_type STRING, environment STRING, window_start BIGINT, window_end BIGINT, request_count BIGINT,
    error_count BIGINT, fault_count BIGINT, throttle_count BIGINT, total_response_time_seconds DOUBLE,
    source_attributes STRING, target_attributes STRING, edge_attributes STRING
""")

# Provider name that identifies rows read by this library in multi-provider tables.
PROVIDER = "gcloud"

# Schemas of the telemetry archive tables, keyed by table name.
ARCHIVE: Mapping[str, Schema] = {
    "log_entries": _parse_ddl(
        "entry_id BIGINT, parent STRING, landed_at TIMESTAMP_LTZ, entry STRING"
    ),
    "metric_series": _parse_ddl(
        "record_id BIGINT, project STRING, fetched_at TIMESTAMP_LTZ, series STRING"
    ),
    "alert_records": _parse_ddl(
        "record_id BIGINT, project STRING, polled_at TIMESTAMP_LTZ, alert STRING"
    ),
    "policy_records": _parse_ddl(
        "record_id BIGINT, project STRING, polled_at TIMESTAMP_LTZ, policy STRING"
    ),
    "api_pages": _parse_ddl("""
        page_id BIGINT, scan_id BIGINT, kind STRING, project STRING, page_token STRING, fetched_at TIMESTAMP_LTZ,
        status INT, body STRING
    """),
    "topology_snapshots": _parse_ddl(
        "snapshot_id BIGINT, project STRING, taken_at TIMESTAMP_LTZ, content BINARY"
    ),
    "otlp_logs": {
        **_parse_ddl("row_id BIGINT, provider STRING"),
        **LOGS,
        **_parse_ddl(
            "log_name STRING, log_id STRING, resource_type STRING, insert_id STRING, trace_sampled BOOLEAN"
        ),
    },
    "otlp_metrics": _parse_ddl("""
        point_id BIGINT, time_unix_nano BIGINT, start_time_unix_nano BIGINT, name STRING, description STRING,
        unit STRING, metric_kind STRING, int_value BIGINT, double_value DOUBLE, service_name STRING,
        service_namespace STRING, service_instance_id STRING, resource_type STRING, resource_attributes STRING,
        metric_attributes STRING
    """),
    "legacy_logs": _parse_ddl("""
        host STRING, timestamp BIGINT, service STRING, severity STRING, status STRING, message STRING, trace_id STRING
    """),
    "legacy_metrics": _parse_ddl("""
        host STRING, metric STRING, metric_type STRING, metrickind STRING, value BIGINT, start_time BIGINT,
        end_time TIMESTAMP_LTZ, service STRING, attributes STRING
    """),
    "peer_dependencies": DEPENDENCIES,
}
