"""DuckDB SQL equivalents of the jobs in :mod:`signalyard.plans.reading`."""

from signalyard.plans.metrics_sql import build_increases_cte
from signalyard.plans.settings import NOW, REQUEST_METRIC, SENT_BYTES_METRIC
from signalyard.plans.terms_sql import (
    ENTRIES,
    INCIDENT_COLUMNS,
    LOG_COLUMNS,
    METRIC_COLUMNS,
    POLICY_COLUMNS,
    SAMPLES,
    SECOND,
    SERIES_KEY,
    build_entries_cte,
    filled,
    build_incidents_cte,
    build_points_cte,
    build_policies_cte,
    build_query,
    string,
    try_parse_json_object,
)

_SCAN_KEY = "scan_id, kind, project"
_TWO_DAYS_AGO = NOW - 48 * 3600 * SECOND

_RESPONSES = f"""answers AS (
    SELECT * EXCLUDE (body), json_type(doc, '$.' || kind) AS array_type,
        if(array_type = 'ARRAY', json_extract(json_extract(doc, '$.' || kind), '$[*]'), []) AS listed,
        kind = 'timeSeries' AND array_type IS NOT NULL
            AND (array_type <> 'ARRAY' OR len([i FOR i IN listed IF json_type(i) <> 'OBJECT']) > 0) AS misshapen
    FROM (SELECT *, {try_parse_json_object("body")} AS doc FROM api_pages))"""

# Resolve each request to its final response, then list each scan's requests as ``steps`` numbered from 1.
SCAN_STEPS = f"""{_RESPONSES}, tried AS (
    SELECT *, row_number() OVER request AS attempt, count(*) FILTER (status = 401) OVER request AS refusals
    FROM answers WINDOW request AS (PARTITION BY {_SCAN_KEY}, page_token ORDER BY fetched_at, page_id)),
settled AS (
    SELECT *, coalesce(status BETWEEN 200 AND 299 AND doc IS NOT NULL, false) AS is_read,
        nullif(coalesce({string("nextPageToken")}, if(kind LIKE 'alert%', {string("next_page_token")}, NULL)), '')
            AS next_token
    FROM tried
    QUALIFY attempt = coalesce(
        min(attempt) FILTER (
            (status = 401 AND refusals = 1 OR attempt <= 4 AND coalesce(status = 429 OR status >= 500, true))
                IS NOT TRUE) OVER (PARTITION BY {_SCAN_KEY}, page_token),
        max(attempt) OVER (PARTITION BY {_SCAN_KEY}, page_token))),
chain AS (
    SELECT DISTINCT {_SCAN_KEY}, NULL::VARCHAR AS token, []::VARCHAR[] AS asked FROM answers
    UNION ALL
    SELECT {_SCAN_KEY}, next_token, list_append(asked, next_token) FROM chain JOIN settled USING ({_SCAN_KEY})
    WHERE page_token IS NOT DISTINCT FROM token AND is_read AND next_token IS NOT NULL
        AND NOT list_contains(asked, next_token)),
steps AS (
    SELECT chain.*, len(asked) + 1 AS step, settled.* EXCLUDE ({_SCAN_KEY}) FROM chain
    LEFT JOIN settled ON settled.scan_id = chain.scan_id AND settled.kind = chain.kind
        AND settled.project = chain.project AND page_token IS NOT DISTINCT FROM token)"""


def select_page_records(kind: str, steps: str = "steps") -> str:
    """Build a query that returns one row per JSON object on each page, excluding failed scans."""
    return f"""SELECT * FROM (
        SELECT scan_id, project, step, page_id, (generate_subscripts(listed, 1) - 1)::INT AS item, unnest(listed) AS doc
        FROM (SELECT * FROM {steps} WHERE kind = '{kind}'
            QUALIFY bool_and(coalesce(is_read AND NOT misshapen, false)) OVER (PARTITION BY {_SCAN_KEY})))
    WHERE json_type(doc) = 'OBJECT'"""


SCAN_OUTCOMES = build_query(
    SCAN_STEPS,
    f"""SELECT {_SCAN_KEY},
        arg_max(CASE WHEN is_read IS NOT TRUE THEN 'failed' WHEN next_token IS NULL THEN 'complete'
            ELSE 'repeated_cursor' END, step) AS outcome,
        count(*) FILTER (is_read) AS pages, coalesce(sum(attempt), 0)::BIGINT AS answers
    FROM steps GROUP BY ALL""",
)

READ_LOGS = build_query(
    SCAN_STEPS,
    build_entries_cte(select_page_records("entries")),
    f"SELECT page_id, item AS position, {LOG_COLUMNS} FROM entries",
)

READ_LOGS_NARROWED = build_query(
    SCAN_STEPS,
    build_entries_cte(select_page_records("entries")),
    """SELECT page_id, item AS position, time_unix_nano, severity_text, service_name, body FROM entries
    WHERE time_unix_nano >= epoch_ns(TIMESTAMP '2024-01-29 03:00:00.25')
        AND time_unix_nano < epoch_ns(TIMESTAMP '2024-01-30 21:00:00.75') AND severity_text IN ('ERROR', 'CRITICAL')""",
)

READ_LOGS_CAPPED = build_query(
    SCAN_STEPS,
    f"""needed AS (
    SELECT * FROM steps
    QUALIFY coalesce(sum(len([i FOR i IN listed IF json_type(i) = 'OBJECT'])) OVER (
        PARTITION BY {_SCAN_KEY} ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) < 10)""",
    build_entries_cte(select_page_records("entries", "needed")),
    """SELECT * FROM (
        SELECT scan_id, (row_number() OVER (PARTITION BY scan_id, project ORDER BY step, item))::INT AS row_no,
            page_id, item AS position, time_unix_nano, severity_number, service_name, body
        FROM entries)
    WHERE row_no <= 10 AND severity_number >= 13""",
)

SCANNED_POINTS = f"""{SCAN_STEPS}, {build_points_cte(select_page_records("timeSeries"), "page_id, item")},
spoilt AS (
    SELECT scan_id, project FROM series WHERE name IS NULL OR listed IS NULL
    UNION SELECT scan_id, project FROM all_points WHERE flaw IS NOT NULL),
scanned_points AS (SELECT * FROM points ANTI JOIN spoilt USING (scan_id, project))"""

READ_METRICS = build_query(
    SCANNED_POINTS,
    f"SELECT page_id, item AS series_position, position, {METRIC_COLUMNS} FROM scanned_points",
)

READ_OPEN_ALERTS = build_query(
    SCAN_STEPS,
    build_incidents_cte(select_page_records("alerts")),
    f"SELECT page_id, item AS position, {INCIDENT_COLUMNS} FROM incidents WHERE is_open",
)

READ_ALERT_POLICIES = build_query(
    SCAN_STEPS,
    build_policies_cte(select_page_records("alertPolicies")),
    f"SELECT page_id, item AS position, {POLICY_COLUMNS} FROM policies",
)

UNPACK_PAGES = build_query(
    _RESPONSES,
    """SELECT page_id, position, kind, item::VARCHAR AS record, len(json_keys(item))::INT AS member_count
    FROM (
        SELECT page_id, kind, (generate_subscripts(listed, 1) - 1)::INT AS position, unnest(listed) AS item
        FROM answers WHERE status BETWEEN 200 AND 299 AND NOT misshapen)
    WHERE json_type(item) = 'OBJECT'""",
)

SQL_LOG_SEARCH = build_query(
    ENTRIES,
    f"found AS (SELECT * FROM entries WHERE severity_number >= 13 AND time_unix_nano >= {_TWO_DAYS_AGO})",
    f"""SELECT search, {LOG_COLUMNS} FROM (
        SELECT 'all' AS search, * FROM found
        UNION ALL (SELECT 'newest', * FROM found ORDER BY time_unix_nano DESC, entry_id LIMIT 20)
        UNION ALL (SELECT 'oldest', * FROM found ORDER BY time_unix_nano, entry_id LIMIT 20))""",
)


def _service_label_column(label: str) -> str:
    label_expr = f"coalesce({filled(label, of='resource_labels')}, {filled(label, of='metric_labels')})"
    return f"{label_expr} AS {label.replace('.', '_')}"


SQL_AGGREGATED_METRICS = build_query(
    SAMPLES,
    f"recent AS (SELECT * FROM samples WHERE time_unix_nano BETWEEN {_TWO_DAYS_AGO} AND {NOW})",
    build_increases_cte("recent"),
    f"""results AS (
    SELECT {SERIES_KEY}, time_unix_nano, time_unix_nano - {3600 * SECOND} AS start_time_unix_nano, delta AS double_value,
        'DELTA' AS kind, '"delta"' AS settings
    FROM increases WHERE name = '{SENT_BYTES_METRIC}'
    UNION ALL
    SELECT project, name, concat('{{', '"service.name":' || (metric_labels -> '$."service.name"'), '}}'), '', '{{}}',
        time_unix_nano, NULL, sum(rate), 'GAUGE', '"rate","crossSeriesReducer":"sum"'
    FROM increases WHERE name = '{REQUEST_METRIC}' GROUP BY ALL)""",
    f"""SELECT {METRIC_COLUMNS} FROM (
        SELECT *, NULL::VARCHAR AS unit, NULL::BIGINT AS int_value,
            {_service_label_column("service.name")}, {_service_label_column("service.namespace")}, {_service_label_column("service.instance.id")},
            concat('{{"cloud.provider":"gcp","gcp.project":', to_json(project),
                ',"gcp.resource_type":' || to_json(nullif(resource_type, '')),
                ',"resource.labels":' || nullif(resource_labels, '{{}}'), '}}') AS resource_attributes,
            concat('{{"metric.labels":', metric_labels, ',"metricKind":"', kind, '","valueType":"DOUBLE",',
                '"alignmentPeriod":"3600s","perSeriesAligner":', settings, '}}') AS metric_attributes
        FROM results)""",
)
