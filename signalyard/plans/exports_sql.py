"""DuckDB reference queries for the jobs in :mod:`signalyard.plans.exports`.

Generated insert ids, lanes and request numbers are implementation details of the exporter, so the queries omit them.
"""

from signalyard.plans.settings import EXPORT_PROJECT, NOW
from signalyard.plans.terms_sql import (
    DISTINCT_ENTRIES,
    ENTRIES,
    EXPORT_SERIES_KEY,
    LOG_COLUMNS,
    MERGED_POINTS,
    OUTGOING_ENTRIES,
    OUTGOING_POINTS,
    SECOND,
    SERIES_KEY,
    STATUS,
    build_entries_cte,
    export_severity,
    format_rfc3339,
    pairs_to_json,
    build_outgoing_entries_cte,
    build_outgoing_points_cte,
    period_end,
    build_query,
    string_members,
    null_if_rejected,
)

_PERIOD = 300 * SECOND
_SERIES_WINDOW = f"(PARTITION BY {EXPORT_SERIES_KEY} ORDER BY time_unix_nano, point_id)"

ROUTE_LOGS = build_query(
    OUTGOING_ENTRIES,
    f"SELECT row_id, reason, {null_if_rejected('log_name')} FROM checked_entries",
)

EXPORT_LOG_HEADERS = build_query(
    OUTGOING_ENTRIES,
    "SELECT row_id, entry_time, severity, given_insert_id, trace, span_id, trace_sampled FROM outgoing_entries",
)

BUILD_LOG_ENTRIES = build_query(
    OUTGOING_ENTRIES,
    "SELECT row_id, resource_type, resource_labels, labels, text_payload, payload_keys FROM outgoing_entries",
)

BATCH_LOGS = build_query(
    OUTGOING_ENTRIES, "SELECT row_id, estimated_bytes FROM outgoing_entries"
)

VALIDATE_POINTS = build_query(
    OUTGOING_POINTS, "SELECT point_id, metric_type, reason FROM checked_points"
)

EXPORT_SERIES_IDENTITY = build_query(
    OUTGOING_POINTS,
    f"""SELECT {EXPORT_SERIES_KEY}, count(*) AS points, min(time_unix_nano) AS first_time_unix_nano,
        max(time_unix_nano) AS last_time_unix_nano
    FROM outgoing_points GROUP BY ALL""",
)

BUILD_TIME_SERIES = build_query(
    OUTGOING_POINTS,
    """SELECT point_id, metric_kind, value_type, unit, description, start_time, end_time, int64_value, double_value
    FROM outgoing_points""",
)

BATCH_METRICS = build_query(
    OUTGOING_POINTS,
    f"SELECT point_id, row_number() OVER {_SERIES_WINDOW} AS series_seq FROM outgoing_points",
)

AUDIT_POINTS = build_query(
    OUTGOING_POINTS,
    f"""SELECT point_id, time_unix_nano, lag(time_unix_nano) OVER {_SERIES_WINDOW} AS previous_time_unix_nano,
        time_unix_nano < {NOW - 25 * 3600 * SECOND} AS too_old, time_unix_nano > {NOW + _PERIOD} AS too_new,
        coalesce(time_unix_nano::HUGEINT - previous_time_unix_nano < {5 * SECOND}, false) AS too_close
    FROM outgoing_points""",
)

METRIC_DESCRIPTORS = build_query(
    OUTGOING_POINTS,
    """descriptors AS (
    SELECT metric_type, metric_kind, value_type, unit, description, json_keys(metric_labels) AS label_keys
    FROM outgoing_points QUALIFY row_number() OVER (PARTITION BY metric_type ORDER BY time_unix_nano, point_id) = 1)""",
    """SELECT descriptors.*, count(DISTINCT (metric_labels, resource_type, resource_labels)) AS series,
        count(*) AS points,
        count(*) FILTER (point.metric_kind <> descriptors.metric_kind OR point.value_type <> descriptors.value_type
            OR NOT list_has_all(label_keys, json_keys(metric_labels))) AS conflicting_points
    FROM descriptors JOIN outgoing_points AS point ON point.metric_type = descriptors.metric_type GROUP BY ALL""",
)

SEND_LOGS = build_query(
    OUTGOING_ENTRIES,
    f"SELECT row_id, {STATUS}, reason, {null_if_rejected('log_name', 'entry_time', 'severity')} FROM checked_entries",
)

SEND_METRICS = build_query(
    OUTGOING_POINTS,
    f"SELECT point_id, {STATUS}, reason, {null_if_rejected(*EXPORT_SERIES_KEY.split(', '), 'end_time')} FROM checked_points",
)

SEND_LEGACY_LOGS = f"""
    SELECT 'projects/{EXPORT_PROJECT}/logs/spark' AS log_name, 'global' AS resource_type,
        {format_rfc3339("instant")} AS entry_time, {export_severity("severity")} AS severity,
        nullif(service, '') AS service_label, nullif(message, '') AS text_payload, nullif(trace_id, '') AS trace
    FROM (SELECT *, coalesce(TRY_CAST(timestamp::HUGEINT * 1000000 AS BIGINT), {NOW}) AS instant FROM legacy_logs)"""

_MISSING_POINT_COLUMNS = ", ".join(
    f"NULL::VARCHAR AS {name}"
    for name in ("unit", "description", "service_namespace", "service_instance_id")
)

SEND_LEGACY_METRICS = build_query(
    build_outgoing_points_cte(
        f"""SELECT host, metric AS name, metrickind AS metric_kind, value::DOUBLE AS double_value,
            NULL::BIGINT AS int_value, TRY_CAST(epoch_us(end_time)::HUGEINT * 1000 AS BIGINT) AS time_unix_nano,
            TRY_CAST(start_time::HUGEINT * 1000000 AS BIGINT) AS start_time_unix_nano, service AS service_name,
            attributes AS metric_attributes, NULL::VARCHAR AS resource_type, NULL::VARCHAR AS resource_attributes,
            {_MISSING_POINT_COLUMNS}
        FROM legacy_metrics""",
        "host",
    ),
    f"""SELECT reason,
        {null_if_rejected("metric_type", "metric_labels", "metric_kind", "start_time", "end_time", "double_value")}
    FROM checked_points""",
)

COPY_LOGS = build_query(
    ENTRIES,
    build_outgoing_entries_cte(
        f"""SELECT entry_id, {LOG_COLUMNS}, NULL::VARCHAR AS log_name, NULL::VARCHAR AS log_id,
            NULL::VARCHAR AS resource_type, NULL::VARCHAR AS insert_id, NULL::BOOLEAN AS trace_sampled FROM entries""",
        "entry_id",
    ),
    f"""SELECT entry_id, {STATUS}, {null_if_rejected("log_name", "entry_time", "severity", "given_insert_id")},
        {null_if_rejected("resource_type", "resource_labels", "text_payload", "payload_keys")}
    FROM checked_entries""",
)

_RESOURCE_LABEL_PAIRS = f"[{{'key': 'gcp.label.' || r.key, 'value': r.value}} FOR r IN {string_members('resource_labels')}]"

COPY_METRICS = build_query(
    MERGED_POINTS,
    build_outgoing_points_cte(
        f"""SELECT struct_pack({SERIES_KEY}, time_unix_nano) AS source, name, metric_kind, double_value, int_value,
            time_unix_nano, start_time_unix_nano, resource_type, metric_labels AS metric_attributes,
            {pairs_to_json(_RESOURCE_LABEL_PAIRS)} AS resource_attributes, NULL::VARCHAR AS service_name, {_MISSING_POINT_COLUMNS}
        FROM merged_points""",
        "source",
    ),
    f"""SELECT source.*, reason, {null_if_rejected("type", "metric_labels", "resource_labels", "kind", prefix="sent_")},
        {null_if_rejected("start_time", "int64_value", "double_value", prefix="sent_")}
    FROM (SELECT *, metric_type AS type, metric_kind AS kind FROM checked_points)""",
)

LOGS_TO_METRICS = build_query(
    DISTINCT_ENTRIES,
    f"""SELECT 'custom.googleapis.com/logs/entry_count' AS metric_type, metric_labels,
        period_end - {_PERIOD} AS start_time_unix_nano, period_end AS time_unix_nano, count(*) AS int_value
    FROM (
        SELECT {period_end("time_unix_nano", _PERIOD)} AS period_end,
            '{{' || concat_ws(',', '"parent":' || to_json(nullif(parent, '')),
                '"service.name":' || to_json(nullif(service_name, '')),
                '"severity":' || to_json({export_severity("severity_text")})) || '}}' AS metric_labels
        FROM distinct_entries WHERE time_unix_nano IS NOT NULL)
    GROUP BY metric_labels, period_end""",
)

METRIC_ROLLUP_EXPORT = build_query(
    OUTGOING_POINTS,
    f"""SELECT {EXPORT_SERIES_KEY}, period_end AS time_unix_nano, avg(value) AS double_value, count(*) AS source_points
    FROM (
        SELECT {EXPORT_SERIES_KEY}, {period_end("time_unix_nano", _PERIOD)} AS period_end,
            coalesce(double_value, int64_value::DOUBLE) AS value
        FROM outgoing_points WHERE metric_kind = 'GAUGE')
    WHERE period_end BETWEEN {NOW - 25 * 3600 * SECOND} AND {NOW + _PERIOD} GROUP BY ALL""",
)

LOG_ROUND_TRIP = build_query(
    OUTGOING_ENTRIES,
    build_entries_cte(
        """SELECT json_object('timestamp', entry_time, 'severity', severity, 'trace', trace, 'spanId', span_id,
        'traceSampled', trace_sampled, 'resource', json_object('labels', resource_labels::JSON),
        'labels', labels::JSON, 'textPayload', text_payload, 'jsonPayload', json_payload::JSON) AS doc
        FROM outgoing_entries"""
    ),
    """SELECT time_unix_nano, trace_id, span_id, flags, service_name, service_namespace, service_instance_id,
        severity_number, severity_text, body FROM entries""",
)


def _exported_label_sql(label: str) -> str:
    return f"""coalesce(resource_labels ->> '$."{label}"', metric_labels ->> '$."{label}"')
        AS {label.replace(".", "_")}"""


METRIC_ROUND_TRIP = build_query(
    OUTGOING_POINTS,
    f"""SELECT metric_type AS name, unit, time_unix_nano, start_nanos AS start_time_unix_nano,
        int64_value::BIGINT AS int_value, double_value,
        {_exported_label_sql("service.name")}, {_exported_label_sql("service.namespace")}, {_exported_label_sql("service.instance.id")}
    FROM outgoing_points""",
)

RESUME_LOG_EXPORT = build_query(
    OUTGOING_ENTRIES,
    "SELECT row_id, log_name, count(*) AS input_rows, count(*) AS delivered_entries FROM outgoing_entries GROUP BY ALL",
)

RESUME_METRIC_EXPORT = build_query(
    OUTGOING_POINTS,
    f"SELECT point_id, 1::BIGINT AS deliveries, row_number() OVER {_SERIES_WINDOW} AS series_seq FROM outgoing_points",
)
