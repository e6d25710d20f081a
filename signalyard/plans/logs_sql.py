"""DuckDB SQL equivalents of the jobs in :mod:`signalyard.plans.logs`."""

from signalyard.plans.settings import MAIN_PROJECT, NOW
from signalyard.plans.terms_sql import (
    DISTINCT_ENTRIES,
    ENTRIES,
    HTTP_ATTRIBUTES,
    ORIGIN_ATTRIBUTES,
    SECOND,
    build_query,
    string,
    timestamp,
)

_HOUR = 3600 * SECOND
_HTTP_COLUMNS = [name.replace(".", "_") for name in HTTP_ATTRIBUTES]
_ORIGIN_COLUMNS = [name.replace(".", "_") for name in ORIGIN_ATTRIBUTES]

_REQUESTS = f"""{DISTINCT_ENTRIES}, requests AS (
    SELECT parent, service_name, {timestamp("time_unix_nano", _HOUR)} AS hour_start,
        coalesce(http_response_status_code >= 500, false) AS failed, http_request_server_duration AS latency
    FROM distinct_entries WHERE is_request AND time_unix_nano IS NOT NULL)"""

RECENT_WARNINGS = build_query(
    ENTRIES,
    f"""SELECT (row_number() OVER (ORDER BY time_unix_nano DESC, entry_id))::INT AS position,
        entry_id, time_unix_nano, severity_text, service_name, body
    FROM entries WHERE severity_number >= 13 AND time_unix_nano BETWEEN {NOW - _HOUR} AND {NOW}
    ORDER BY position LIMIT 20""",
)

LOG_HEADER_FIELDS = build_query(
    ENTRIES,
    """SELECT entry_id, time_unix_nano, observed_time_unix_nano, severity_text, severity_number, trace_id, span_id,
        flags FROM entries""",
)

LOG_SERVICE_AND_BODY = build_query(
    ENTRIES,
    "SELECT entry_id, service_name, service_namespace, service_instance_id, body FROM entries",
)

LOG_RESOURCE_ATTRIBUTES = build_query(
    ENTRIES,
    """SELECT entry_id, unnest(resource_pairs).key AS attribute,
        (generate_subscripts(resource_pairs, 1) - 1)::INT AS position, unnest(resource_pairs).value AS value
    FROM entries""",
)

LOG_HTTP_ATTRIBUTES = build_query(
    ENTRIES,
    f"SELECT entry_id, {', '.join(_HTTP_COLUMNS)} FROM entries WHERE is_request",
)

LOG_ORIGIN_ATTRIBUTES = build_query(
    ENTRIES,
    f"""SELECT entry_id, {", ".join(_ORIGIN_COLUMNS)} FROM entries
    WHERE {" OR ".join(f"{name} IS NOT NULL" for name in _ORIGIN_COLUMNS)}""",
)

LOG_ATTRIBUTE_ROWS = build_query(
    ENTRIES,
    """SELECT entry_id, pair.key AS attribute, kind AS json_type,
        CASE WHEN kind NOT IN ('number', 'null') THEN pair.value ->> '$' END AS text_value,
        CASE WHEN kind = 'number' THEN TRY_CAST(pair.value ->> '$' AS DOUBLE) END AS number_value
    FROM (
        SELECT *, CASE WHEN json_type(pair.value) = 'VARCHAR' THEN 'string'
            WHEN json_type(pair.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(pair.value)) END AS kind
        FROM (SELECT entry_id, unnest(log_pairs) AS pair FROM entries))""",
)

SCOPED_LOG_WINDOW = build_query(
    ENTRIES,
    f"""SELECT entry_id, resource_name, substr(log_name, length(resource_name) + 7) AS log_id, time_unix_nano,
        service_name
    FROM entries
    JOIN (VALUES ('projects/{MAIN_PROJECT}'), ('folders/4400170001'), ('organizations/7100420001'),
        ('billingAccounts/00A0A0-00B0B0-00C0C0')) AS named(resource_name) ON log_name LIKE resource_name || '/logs/_%'
    WHERE time_unix_nano BETWEEN {NOW - 24 * _HOUR} AND epoch_ns(TIMESTAMP '2024-01-30 23:00:00')""",
)

FILTER_LOGS = build_query(
    ENTRIES,
    f"""SELECT * FROM (
        SELECT unnest([
            if(severity_text IN ('ERROR', 'CRITICAL'), 'severity_in', NULL),
            if(severity_number >= 13, 'min_severity', NULL),
            if(log_name = 'projects/{MAIN_PROJECT}/logs/stdout' AND {string("jsonPayload", "tenant")} = 'amber',
                'log_and_payload', NULL),
            if(http_response_status_code BETWEEN 500 AND 599, 'server_error', NULL)]) AS selection,
            entry_id, time_unix_nano, severity_text, service_name
        FROM entries)
    WHERE selection IS NOT NULL""",
)

LOG_COUNTS = build_query(
    ENTRIES,
    """SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY entries DESC, label NULLS LAST) AS position
    FROM (
        SELECT 'all' AS dimension, NULL::VARCHAR AS label, count(*) AS entries FROM entries
        UNION ALL SELECT 'severity', severity_text, count(*) FROM entries GROUP BY severity_text
        UNION ALL SELECT 'service', service_name, count(*) FROM entries GROUP BY service_name)""",
)

SERVER_ERRORS_BY_METHOD = build_query(
    ENTRIES,
    f"""SELECT coalesce(http_request_method, {string("jsonPayload", "http.request.method")}) AS method,
        count(*) AS entries
    FROM entries WHERE http_response_status_code >= 500 GROUP BY ALL""",
)

UNION_PROVIDER_ERRORS = build_query(
    ENTRIES,
    """SELECT *, severity_number >= 21 AS is_fatal FROM (
        SELECT 'gcloud' AS provider, entry_id AS source_id, time_unix_nano, service_name, severity_number,
            severity_text, trace_id, body FROM entries
        UNION ALL
        SELECT provider, row_id, time_unix_nano, service_name, severity_number, severity_text, trace_id, body
        FROM otlp_logs)
    WHERE severity_number >= 17""",
)

SERVICE_HTTP_HEALTH = build_query(
    _REQUESTS,
    """SELECT parent, service_name, hour_start, count(*) AS requests, count(*) FILTER (failed) AS server_errors,
        count(*) FILTER (failed) / count(*) AS error_ratio,
        list_sort(list(latency))[(count(latency) * 50 + 99) // 100] AS p50_seconds,
        list_sort(list(latency))[(count(latency) * 95 + 99) // 100] AS p95_seconds,
        list_sort(list(latency))[(count(latency) * 99 + 99) // 100] AS p99_seconds
    FROM requests GROUP BY parent, service_name, hour_start""",
)

SLO_BURN_RATES = build_query(
    _REQUESTS,
    """seen AS (
    SELECT here.*, earlier.failed, date_diff('hour', earlier.hour_start, here.hour_start) AS age
    FROM (SELECT DISTINCT parent, service_name, hour_start FROM requests) AS here
    JOIN requests AS earlier ON earlier.parent = here.parent
        AND earlier.service_name IS NOT DISTINCT FROM here.service_name AND earlier.hour_start <= here.hour_start)""",
    f"""SELECT parent, service_name, hour_start,
        {", ".join(f"avg(failed::INT) FILTER (age < {hours}) / 0.001 AS burn_{hours}h" for hours in (1, 6, 24))},
        count(*) FILTER (age < 24) AS requests_24h
    FROM seen GROUP BY ALL""",
)

TRACE_SUMMARIES = build_query(
    DISTINCT_ENTRIES,
    """SELECT trace_id, count(*) AS entries, count(DISTINCT nullif(span_id, '')) AS spans,
        count(DISTINCT nullif(service_name, '')) AS services,
        min(time_unix_nano) AS first_time_unix_nano, max(time_unix_nano) AS last_time_unix_nano,
        max(severity_number) AS max_severity_number,
        first(service_name ORDER BY time_unix_nano NULLS LAST, entry_id) AS first_service,
        first(service_name ORDER BY time_unix_nano NULLS LAST, entry_id) FILTER (severity_number >= 17)
            AS first_error_service
    FROM distinct_entries WHERE trace_id IS NOT NULL GROUP BY trace_id""",
)

OPERATION_DURATIONS = build_query(
    ENTRIES,
    """SELECT parent, coalesce(gcp_operation_producer, '') AS producer, gcp_operation_id AS operation_id,
        min(time_unix_nano) FILTER (gcp_operation_first) AS start_time_unix_nano,
        max(time_unix_nano) FILTER (gcp_operation_last) AS end_time_unix_nano,
        (end_time_unix_nano::HUGEINT - start_time_unix_nano) / 1e9 AS seconds,
        count(*) FILTER (severity_number >= 17) > 0 AS failed
    FROM entries WHERE time_unix_nano IS NOT NULL AND gcp_operation_id IS NOT NULL GROUP BY 1, 2, 3""",
)

LOG_DELIVERY_REPORT = build_query(
    DISTINCT_ENTRIES,
    f"""SELECT raw.parent, entries.log_name, count(*) AS deliveries,
        sum(coalesce(strlen(entry), 0))::BIGINT AS stored_bytes, count(*) - count(entries.entry_id) AS broken,
        count(*) FILTER (strlen(entry) > 262144) AS oversized,
        count(entries.entry_id) - count(distinct_entries.entry_id) AS replays,
        count(*) FILTER (epoch_ns(landed_at)::HUGEINT - entries.time_unix_nano > {600 * SECOND}) AS late,
        max(epoch_ns(landed_at)::HUGEINT - entries.time_unix_nano) / 1e9 AS max_delay_seconds
    FROM log_entries AS raw
    LEFT JOIN entries ON entries.entry_id = raw.entry_id
    LEFT JOIN distinct_entries ON distinct_entries.entry_id = raw.entry_id
    GROUP BY 1, 2""",
)

ERROR_GROUPS = build_query(
    DISTINCT_ENTRIES,
    """SELECT service_name,
        regexp_replace(split_part(body, chr(10), 1), '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS signature,
        count(*) AS entries, count(DISTINCT parent) AS parents, min(time_unix_nano) AS first_time_unix_nano,
        max(time_unix_nano) AS last_time_unix_nano, min(entry_id) AS example_entry_id
    FROM distinct_entries WHERE severity_number >= 17 AND body IS NOT NULL GROUP BY 1, 2""",
)
