"""DuckDB SQL fragments shared by several jobs: log entries, metric samples, latest incidents, pages read and so on.

The queries in the ``*_sql`` modules reimplement the jobs from the raw tables using a different engine and none of the
library's expressions, so they serve as an independent reference in tests.
"""

from signalyard.plans.settings import EXPORT_PROJECT, NOW

SECOND = 10**9
SERIES_KEY = "project, name, metric_labels, resource_type, resource_labels"
EXPORT_SERIES_KEY = "metric_type, metric_labels, resource_type, resource_labels"

_UPPER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
_LOWER = "'abcdefghijklmnopqrstuvwxyz'"


def build_query(*parts: str) -> str:
    """Combine common table expressions and a final query into one SQL statement."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def upper(text: str) -> str:
    return f"translate({text}, {_LOWER}, {_UPPER})"


def lower(text: str) -> str:
    return f"translate({text}, {_UPPER}, {_LOWER})"


def trim_whitespace(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def try_parse_json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"


def _path(keys: tuple[str, ...]) -> str:
    return "'$" + "".join(f'."{key}"' for key in keys) + "'"


def _extract_typed(
    types: str,
    document: str,
    keys: tuple[str, ...],
    extract_fn: str = "json_extract_string",
) -> str:
    args = f"({document}, {_path(keys)})"
    return f"(CASE WHEN json_type{args} IN ({types}) THEN {extract_fn}{args} END)"


def string(*keys: str, of: str = "doc") -> str:
    return _extract_typed("'VARCHAR'", of, keys)


def filled(*keys: str, of: str = "doc") -> str:
    return f"nullif({string(*keys, of=of)}, '')"


def boolean(*keys: str, of: str = "doc") -> str:
    return _extract_typed("'BOOLEAN'", of, keys) + "::BOOLEAN"


def number_text(*keys: str, of: str = "doc") -> str:
    return _extract_typed("'BIGINT', 'UBIGINT', 'DOUBLE'", of, keys)


def integer(*keys: str, of: str = "doc") -> str:
    from_string = (
        f"TRY_CAST(regexp_extract({string(*keys, of=of)}, '^[+-]?[0-9]+$') AS BIGINT)"
    )
    return f"coalesce({from_string}, TRY_CAST(trunc(TRY_CAST({number_text(*keys, of=of)} AS DECIMAL(38, 9))) AS BIGINT))"


def json_object(*keys: str, of: str = "doc") -> str:
    return _extract_typed("'OBJECT'", of, keys, "json_extract")


def items(*keys: str, of: str = "doc") -> str:
    return (
        f"json_extract({_extract_typed("'ARRAY'", of, keys, 'json_extract')}, '$[*]')"
    )


def members(document: str) -> str:
    """Convert a JSON object to a list of ``key`` and JSON ``value`` structs, preserving key order."""
    pairs = f"list_zip(json_keys({document}), json_extract({document}, '$.*'))"
    return f"coalesce([{{'key': pair[1], 'value': pair[2]}} FOR pair IN {pairs}], [])"


def string_members(document: str) -> str:
    return f"""[{{'key': m.key, 'value': m.value ->> '$'}} FOR m IN {members(document)}
        IF json_type(m.value) = 'VARCHAR']"""


def deduplicate_keys(pairs: str) -> str:
    deduplicated = "list_filter(every, lambda held, place: list_position([e.key FOR e IN every], held.key) = place)"
    return f"[{deduplicated} FOR every IN [{pairs}]][1]"


def pairs_to_json(pairs: str) -> str:
    return f"to_json(map_from_entries({pairs}))::VARCHAR"


def label_text(*keys: str) -> str:
    return pairs_to_json(f"list_sort({string_members(json_object(*keys))})")


def nanos(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"
    offset = r"""coalesce(TRY_CAST(regexp_extract(t, '([+-])\d\d:\d\d$', 1) || '1' AS INT)
        * (TRY_CAST(regexp_extract(t, '[+-](\d\d):\d\d$', 1) AS INT) * 3600 + TRY_CAST(right(t, 2) AS INT) * 60), 0)"""
    fraction = r"rpad(regexp_extract(t, '\.(\d+)', 1), 9, '0')::BIGINT"
    epoch_ns = f"(epoch(TRY_CAST(left(t, 19) AS TIMESTAMP))::HUGEINT - {offset}) * {SECOND} + {fraction}"
    return f"[CASE WHEN regexp_full_match(t, '{pattern}') THEN TRY_CAST({epoch_ns} AS BIGINT) END FOR t IN [{text}]][1]"


def floor_to_multiple(value: str, width: int) -> str:
    return f"(({value})::HUGEINT - (({value}) % {width} + {width}) % {width})"


def period_end(value: str, width: int) -> str:
    return f"{floor_to_multiple(f'{value}::HUGEINT + {width - 1}', width)}::BIGINT"


def timestamp(value: str, width: int = 1000) -> str:
    return f"make_timestamp(({floor_to_multiple(value, width)} // 1000)::BIGINT)"


def format_rfc3339(value: str) -> str:
    fraction = f"({value} - {floor_to_multiple(value, SECOND)})"
    return f"""(strftime({timestamp(value, SECOND)}, '%Y-%m-%dT%H:%M:%S')
        || if({fraction} = 0, '', '.' || lpad({fraction}::VARCHAR, 9, '0')) || 'Z')"""


def export_severity(text: str, number: str = "NULL") -> str:
    name = upper(trim_whitespace(text))
    return f"""CASE
        WHEN {name} IN ('DEFAULT', 'DEBUG', 'INFO', 'NOTICE', 'WARNING', 'ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY')
            THEN {name}
        WHEN {name} = 'TRACE' THEN 'DEBUG' WHEN {name} = 'WARN' THEN 'WARNING'
        WHEN {name} = 'FATAL' THEN 'CRITICAL' WHEN {name} = 'PANIC' THEN 'EMERGENCY'
        WHEN {number} IS NULL OR {number} < 1 OR {number} > 24 THEN 'DEFAULT'
        WHEN {number} < 9 THEN 'DEBUG' WHEN {number} < 13 THEN 'INFO' WHEN {number} < 17 THEN 'WARNING'
        WHEN {number} < 21 THEN 'ERROR' WHEN {number} = 21 THEN 'CRITICAL' WHEN {number} = 22 THEN 'ALERT'
        ELSE 'EMERGENCY' END"""


def _non_null_pairs(values: dict[str, str]) -> str:
    pairs = ", ".join(
        f"{{'key': '{key}', 'value': {value}}}" for key, value in values.items()
    )
    return f"[p FOR p IN [{pairs}] IF p.value IS NOT NULL]"


def _snake_case_labels(*keys: str) -> str:
    chars = "string_split('gcp.label.' || l.key, '')"
    snake_key = f"""array_to_string(list_transform({chars}, lambda c, i: if(c BETWEEN 'A' AND 'Z',
        if({chars}[i - 1] IN ('.', '_'), '', '_') || lower(c), c)), '')"""
    return f"[{{'key': {snake_key}, 'value': l.value}} FOR l IN {string_members(json_object(*keys))} IF l.value <> '']"


_PROTOCOL = string("httpRequest", "protocol")
_HAS_VERSION = f"strpos({_PROTOCOL}, '/') BETWEEN 1 AND length({_PROTOCOL}) - 1"
_PROTOCOL_NAME = f"if({_HAS_VERSION}, split_part({_PROTOCOL}, '/', 1), {_PROTOCOL})"

HTTP_ATTRIBUTES = {
    "http.request.method": filled("httpRequest", "requestMethod"),
    "url.full": filled("httpRequest", "requestUrl"),
    "user_agent.original": filled("httpRequest", "userAgent"),
    "network.peer.address": filled("httpRequest", "remoteIp"),
    "server.address": filled("httpRequest", "serverIp"),
    "http.request.header.referer": filled("httpRequest", "referer"),
    "http.response.status_code": integer("httpRequest", "status"),
    "http.request.body.size": integer("httpRequest", "requestSize"),
    "http.response.body.size": integer("httpRequest", "responseSize"),
    "gcp.cache.fill_bytes": integer("httpRequest", "cacheFillBytes"),
    "http.request.server.duration": (
        f"TRY_CAST(regexp_extract({string('httpRequest', 'latency')}, '^([-+.0-9eE]+)s$', 1) AS DOUBLE)"
    ),
    "network.protocol.name": f"nullif({lower(_PROTOCOL_NAME)}, '')",
    "network.protocol.version": f"if({_HAS_VERSION}, substr({_PROTOCOL}, strpos({_PROTOCOL}, '/') + 1), NULL)",
    "gcp.cache.lookup": boolean("httpRequest", "cacheLookup"),
    "gcp.cache.hit": boolean("httpRequest", "cacheHit"),
    "gcp.cache.validated_with_origin_server": boolean(
        "httpRequest", "cacheValidatedWithOriginServer"
    ),
}

ORIGIN_ATTRIBUTES = {
    "code.file.path": filled("sourceLocation", "file"),
    "code.function.name": filled("sourceLocation", "function"),
    "code.line.number": integer("sourceLocation", "line"),
    "gcp.operation.id": filled("operation", "id"),
    "gcp.operation.producer": filled("operation", "producer"),
    "gcp.operation.first": boolean("operation", "first"),
    "gcp.operation.last": boolean("operation", "last"),
}

LOG_COLUMNS = """time_unix_nano, observed_time_unix_nano, trace_id, span_id, service_name, service_namespace,
    service_instance_id, severity_number, severity_text, NULL::VARCHAR AS event_name, body, resource_attributes,
    NULL::VARCHAR AS scope_name, NULL::VARCHAR AS scope_version, NULL::VARCHAR AS scope_attributes, log_attributes,
    NULL::INT AS dropped_attributes_count, flags"""


def _coalesce_strings(*paths: str) -> str:
    return "coalesce(" + ", ".join(string(*path.split("/")) for path in paths) + ")"


def build_entries_cte(source_query: str) -> str:
    """Build the ``entries`` CTE, with the log columns and derived fields for each non-null ``doc``."""
    typed_attributes = HTTP_ATTRIBUTES | ORIGIN_ATTRIBUTES
    log_name_pattern = (
        "'(?s)^(projects|organizations|billingAccounts|folders)/(.*?)/logs/(.*)$'"
    )
    return f"""entries AS (
    SELECT *,
        {nanos(string("timestamp"))} AS time_unix_nano,
        coalesce({nanos(string("receiveTimestamp"))}, {nanos(string("timestamp"))}) AS observed_time_unix_nano,
        nullif(if(contains({string("trace")}, '/'), regexp_extract({string("trace")}, '(?s)/traces/(.*)', 1),
            {string("trace")}), '') AS trace_id,
        {string("spanId")} AS span_id,
        {boolean("traceSampled")}::INT AS flags,
        {string("severity")} AS severity_text,
        CASE {upper(string("severity"))} WHEN 'DEBUG' THEN 5 WHEN 'INFO' THEN 9 WHEN 'NOTICE' THEN 10
            WHEN 'WARNING' THEN 13 WHEN 'ERROR' THEN 17 WHEN 'CRITICAL' THEN 21 WHEN 'ALERT' THEN 22
            WHEN 'EMERGENCY' THEN 24 ELSE if({string("severity")} IS NULL, NULL, 0) END AS severity_number,
        coalesce({_coalesce_strings("resource/labels/service_name", "jsonPayload/service", "jsonPayload/service_name")},
            {_coalesce_strings("jsonPayload/serviceName", "jsonPayload/service.name", "labels/service_name", "labels/service")},
            {_coalesce_strings("resource/labels/function_name", "resource/labels/container_name", "resource/labels/job")})
            AS service_name,
        {_coalesce_strings("resource/labels/namespace_name", "resource/labels/namespace_id", "labels/service_namespace")}
            AS service_namespace,
        coalesce({_coalesce_strings("resource/labels/instance_id", "resource/labels/pod_name", "resource/labels/revision_name")},
            {_coalesce_strings("resource/labels/task_id", "labels/service_instance_id")}) AS service_instance_id,
        nullif(coalesce({_coalesce_strings("textPayload", "jsonPayload/message", "jsonPayload/msg")},
            {json_object("jsonPayload")}::VARCHAR, {json_object("protoPayload")}::VARCHAR), '') AS body,
        {filled("insertId")} AS insert_id,
        {string("logName")} AS log_name,
        {filled("resource", "type")} AS resource_type,
        {label_text("resource", "labels")} AS resource_labels,
        {json_object("httpRequest")} IS NOT NULL AS is_request,
        nullif({pairs_to_json("resource_pairs")}, '{{}}') AS resource_attributes,
        nullif({pairs_to_json("log_pairs")}, '{{}}') AS log_attributes
    FROM (
        SELECT *,
            {deduplicate_keys(f'''if(owner.id <> '' AND owner.log <> '', [
                {{'key': CASE owner.kind WHEN 'projects' THEN 'gcp.project' WHEN 'folders' THEN 'gcp.folder'
                    WHEN 'organizations' THEN 'gcp.organization' ELSE 'gcp.billing_account' END, 'value': owner.id}},
                {{'key': 'cloud.resource_id', 'value': owner.log}}], [])
                || {_non_null_pairs({"gcp.resource_type": filled("resource", "type")})}
                || {_snake_case_labels("resource", "labels")}''')} AS resource_pairs,
            {deduplicate_keys(f'''{_non_null_pairs({"log.record.uid": f"to_json({filled('insertId')})"})}
                || [{{'key': s.key, 'value': to_json(s.value)}} FOR s IN {_snake_case_labels("labels")}]
                || {_non_null_pairs({name: f"to_json({name.replace('.', '_')})" for name in typed_attributes})}
                || {members(json_object("jsonPayload"))}''')} AS log_pairs
        FROM (
            SELECT *, regexp_extract({string("logName")}, {log_name_pattern}, ['kind', 'id', 'log']) AS owner,
                {", ".join(f"{value} AS {name.replace('.', '_')}" for name, value in typed_attributes.items())}
            FROM ({source_query}) WHERE doc IS NOT NULL)))"""


ENTRIES = build_entries_cte(
    f"SELECT entry_id, parent, {try_parse_json_object('entry')} AS doc FROM log_entries"
)

DISTINCT_ENTRIES = f"""{ENTRIES}, distinct_entries AS (
    SELECT * FROM entries
    QUALIFY time_unix_nano IS NULL OR insert_id IS NULL OR row_number() OVER (
        PARTITION BY parent, time_unix_nano, insert_id ORDER BY observed_time_unix_nano, entry_id) = 1)"""

METRIC_COLUMNS = """time_unix_nano, start_time_unix_nano, name, NULL::VARCHAR AS description, unit, int_value,
    double_value, service_name, service_namespace, service_instance_id, resource_attributes,
    NULL::VARCHAR AS scope_name, NULL::VARCHAR AS scope_version, NULL::VARCHAR AS scope_attributes, metric_attributes,
    NULL::INT AS flags, NULL::VARCHAR AS exemplars_json"""


def build_points_cte(source_query: str, record_key: str) -> str:
    """Build the ``series``, ``all_points`` and ``points`` CTEs from each non-null ``doc``.

    ``all_points`` records each point's validation error in ``flaw``; ``points`` contains only points of valid series.
    """

    def get_service_label(label: str) -> str:
        return f"coalesce({filled('resource', 'labels', label)}, {filled('metric', 'labels', label)})"

    int_text = string("value", "int64Value", of="point")
    double_text = string("value", "doubleValue", of="point")
    return f"""series AS (
    SELECT * EXCLUDE (doc), {filled("metric", "type")} AS name, {filled("unit")} AS unit,
        {string("metricKind")} AS metric_kind, {items("points")} AS listed,
        {label_text("metric", "labels")} AS metric_labels, {label_text("resource", "labels")} AS resource_labels,
        coalesce({string("resource", "type")}, '') AS resource_type,
        {get_service_label("service.name")} AS service_name, {get_service_label("service.namespace")} AS service_namespace,
        {get_service_label("service.instance.id")} AS service_instance_id,
        concat('{{"cloud.provider":"gcp","gcp.project":', to_json(project),
            ',"gcp.resource_type":' || to_json({filled("resource", "type")}),
            ',"resource.labels":' || {json_object("resource", "labels")}, '}}') AS resource_attributes,
        json_object('metric.labels', coalesce({json_object("metric", "labels")}, '{{}}'::JSON),
            'metricKind', coalesce({string("metricKind")}, ''),
            'valueType', coalesce({string("valueType")}, ''))::VARCHAR AS metric_attributes
    FROM ({source_query}) WHERE doc IS NOT NULL),
all_points AS (
    SELECT *, CASE WHEN time_unix_nano IS NULL THEN 'end_time'
        WHEN {string("interval", "startTime", of="point")} IS NOT NULL AND start_time_unix_nano IS NULL
            THEN 'start_time'
        WHEN int_value IS NULL AND double_value IS NULL THEN 'value' END AS flaw
    FROM (
        SELECT *, {nanos(string("interval", "endTime", of="point"))} AS time_unix_nano,
            {nanos(string("interval", "startTime", of="point"))} AS start_time_unix_nano,
            TRY_CAST(regexp_extract({int_text}, '^[+-]?[0-9]+$') AS BIGINT) AS int_value,
            if({int_text} IS NULL,
                TRY_CAST(coalesce({double_text}, {number_text("value", "doubleValue", of="point")}) AS DOUBLE), NULL)
                AS double_value
        FROM (SELECT * EXCLUDE (listed), unnest(listed) AS point, (generate_subscripts(listed, 1) - 1)::INT AS position
            FROM series))),
points AS (SELECT * FROM all_points WHERE name IS NOT NULL QUALIFY count(flaw) OVER (PARTITION BY {record_key}) = 0)"""


POINTS = build_points_cte(
    f"SELECT record_id, project, fetched_at, {try_parse_json_object('series')} AS doc FROM metric_series",
    "record_id",
)

MERGED_POINTS = f"""{POINTS}, merged_points AS (
    SELECT * FROM points
    QUALIFY row_number() OVER (
        PARTITION BY {SERIES_KEY}, time_unix_nano ORDER BY fetched_at DESC, record_id DESC, position) = 1)"""

SAMPLES = f"""{MERGED_POINTS}, samples AS (
    SELECT *, coalesce(int_value::DOUBLE, double_value) AS value FROM merged_points
    WHERE isfinite(coalesce(int_value::DOUBLE, double_value)))"""

INCIDENT_COLUMNS = """incident_id, policy_id, policy_name, state, summary, resource_type, resource_labels, opened_at,
    closed_at, alert_name, policy_severity, policy_user_labels, resource_system_labels, resource_user_labels,
    metric_type, metric_labels, log_extracted_labels"""

POLICY_COLUMNS = """policy_id, display_name, enabled, severity, combiner, condition_count, notification_channels,
    user_labels, documentation, created_at, updated_at"""


def _coalesce_objects(*paths: str) -> str:
    return (
        "coalesce(" + ", ".join(json_object(*path.split("/")) for path in paths) + ")"
    )


def build_incidents_cte(source_query: str) -> str:
    user_labels = _coalesce_objects("metadata/userLabels", "metadata/user_labels")
    return f"""incidents AS (
    SELECT *, regexp_extract({string("name")}, '[^/]*$') AS incident_id, {string("policy", "name")} AS policy_id,
        {_coalesce_strings("policy/displayName", "policy/display_name")} AS policy_name, {string("state")} AS state,
        coalesce({lower(string("state"))} = 'open', true) AS is_open,
        {_coalesce_strings("summaryText", "summary_text")} AS summary, {string("resource", "type")} AS resource_type,
        {json_object("resource", "labels")}::VARCHAR AS resource_labels,
        {label_text("resource", "labels")} AS sorted_resource_labels,
        {timestamp("opened")} AS opened_at, {timestamp("closed")} AS closed_at,
        {string("name")} AS alert_name, {string("policy", "severity")} AS policy_severity,
        {_coalesce_objects("policy/userLabels", "policy/user_labels")}::VARCHAR AS policy_user_labels,
        {_coalesce_objects("metadata/systemLabels", "metadata/system_labels")}::VARCHAR AS resource_system_labels,
        {user_labels}::VARCHAR AS resource_user_labels, {string("service", of=user_labels)} AS service_name,
        {string("metric", "type")} AS metric_type, {json_object("metric", "labels")}::VARCHAR AS metric_labels,
        {_coalesce_objects("log/extractedLabels", "log/extracted_labels")}::VARCHAR AS log_extracted_labels
    FROM (
        SELECT *, {nanos(_coalesce_strings("openTime", "open_time"))} AS opened,
            {nanos(_coalesce_strings("closeTime", "close_time"))} AS closed
        FROM ({source_query}) WHERE doc IS NOT NULL))"""


def build_policies_cte(source_query: str) -> str:
    def get_mutation_time(*record_paths: str) -> str:
        record = _coalesce_objects(*record_paths)
        return nanos(
            f"coalesce({string('mutateTime', of=record)}, {string('mutate_time', of=record)})"
        )

    return f"""policies AS (
    SELECT *, {string("name")} AS policy_id, {_coalesce_strings("displayName", "display_name")} AS display_name,
        {boolean("enabled")} AS enabled, {string("severity")} AS severity, {string("combiner")} AS combiner,
        len({items("conditions")})::INT AS condition_count,
        [c ->> '$' FOR c IN coalesce({items("notificationChannels")}, {items("notification_channels")})
            IF json_type(c) = 'VARCHAR'] AS notification_channels,
        {_coalesce_objects("userLabels", "user_labels")}::VARCHAR AS user_labels,
        {string("documentation", "content")} AS documentation,
        {timestamp("created")} AS created_at, {timestamp("updated")} AS updated_at
    FROM (
        SELECT *, {get_mutation_time("creationRecord", "creation_record")} AS created,
            {get_mutation_time("mutationRecord", "mutation_record")} AS updated
        FROM ({source_query}) WHERE doc IS NOT NULL))"""


INCIDENTS = build_incidents_cte(
    f"SELECT record_id, project, polled_at, {try_parse_json_object('alert')} AS doc FROM alert_records"
)
POLICIES = build_policies_cte(
    f"SELECT record_id, project, polled_at, {try_parse_json_object('policy')} AS doc FROM policy_records"
)

CURRENT_INCIDENTS = f"""{INCIDENTS}, current_incidents AS (
    SELECT *, min(polled_at) OVER (PARTITION BY alert_name) AS first_polled_at FROM incidents WHERE alert_name <> ''
    QUALIFY row_number() OVER (PARTITION BY alert_name ORDER BY polled_at DESC, record_id DESC) = 1)"""

CURRENT_POLICIES = f"""{POLICIES}, current_policies AS (
    SELECT * FROM policies WHERE policy_id <> ''
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY polled_at DESC, record_id DESC) = 1)"""


def _extract_prefixed_labels(document: str) -> str:
    return f"""[{{'key': substr(a.key, 11), 'value': a.value}} FOR a IN {string_members(document)}
        IF a.key LIKE 'gcp.label._%' AND a.value <> '']"""


def _export_resource() -> str:
    labels = deduplicate_keys(
        f"[{{'key': 'project_id', 'value': '{EXPORT_PROJECT}'}}] || {_extract_prefixed_labels('resource')}"
    )
    return f"""coalesce(nullif(resource_type, ''), {filled("gcp.resource_type", of="resource")}, 'global')
        AS resource_type, {pairs_to_json(f"list_sort({labels})")} AS resource_labels"""


def build_outgoing_entries_cte(source_query: str, passthrough_columns: str) -> str:
    """Build the ``checked_entries`` CTE and its valid subset, ``outgoing_entries``.

    ``source_query`` must return the columns of ``otlp_logs``.
    """
    log_id = f"coalesce(nullif(log_id, ''), {filled('cloud.resource_id', of='resource')}, 'spark')"
    service_labels = {
        name: f"nullif({name}, '')"
        for name in ("service_name", "service_namespace", "service_instance_id")
    }
    base_payload = _non_null_pairs(
        {
            "message": "to_json(nullif(body, ''))",
            "service": "to_json(nullif(service_name, ''))",
        }
    )
    size_estimate_columns = """log_name, log_id, body, service_name, service_namespace, service_instance_id, trace_id, span_id,
        resource_type, resource_attributes, log_attributes"""
    return f"""checked_entries AS (
    SELECT {passthrough_columns},
        CASE WHEN resource_attributes <> '' AND resource IS NULL THEN 'resource_attributes'
            WHEN log_attributes <> '' AND attributes IS NULL THEN 'log_attributes'
            WHEN log_name <> '' THEN if(starts_with(log_name, 'projects/{EXPORT_PROJECT}/logs/'), NULL, 'log_name')
            WHEN strlen({log_id}) >= 512 OR NOT regexp_full_match({log_id}, '([A-Za-z0-9_./-]|%[0-9A-Fa-f]{{2}})+')
                THEN 'log_id' END AS reason,
        coalesce(nullif(log_name, ''), 'projects/{EXPORT_PROJECT}/logs/' || replace({log_id}, '/', '%2F')) AS log_name,
        {format_rfc3339("instant")} AS entry_time, level AS severity, given_insert_id,
        nullif(trace_id, '') AS trace, nullif(span_id, '') AS span_id,
        if(trace_id <> '', coalesce(trace_sampled, flags & 1 = 1, false), NULL) AS trace_sampled,
        {_export_resource()},
        {pairs_to_json(f"list_sort({deduplicate_keys(f'{_non_null_pairs(service_labels)} || {_extract_prefixed_labels("attributes")}')})")} AS labels,
        if(len(extra) = 0, nullif(body, ''), NULL) AS text_payload,
        if(len(extra) > 0, {pairs_to_json(deduplicate_keys(f"{base_payload} || extra"))}, NULL) AS json_payload,
        list_sort(json_keys(json_payload)) AS payload_keys,
        1024 + 6 * strlen(concat('{EXPORT_PROJECT}', level, given_insert_id, {size_estimate_columns})) AS estimated_bytes
    FROM (
        SELECT *, coalesce(time_unix_nano, observed_time_unix_nano, {NOW}) AS instant,
            {export_severity("severity_text", "severity_number")} AS level,
            coalesce(nullif(insert_id, ''), {filled("log.record.uid", of="attributes")}) AS given_insert_id,
            [x FOR x IN {members("attributes")} IF x.key <> 'log.record.uid' AND x.key NOT LIKE 'gcp.label.%'] AS extra
        FROM (SELECT *, {try_parse_json_object("resource_attributes")} AS resource, {try_parse_json_object("log_attributes")} AS attributes
            FROM ({source_query})))),
outgoing_entries AS (SELECT * FROM checked_entries WHERE reason IS NULL)"""


def build_outgoing_points_cte(source_query: str, passthrough_columns: str) -> str:
    """Build the ``checked_points`` CTE and its valid subset, ``outgoing_points``.

    ``source_query`` must return the columns of ``otlp_metrics``.
    """
    name = trim_whitespace("name")
    segment_pattern = "[A-Za-z0-9][A-Za-z0-9._:-]*"
    service_labels = _non_null_pairs(
        {
            "service.name": "service_name",
            "service.namespace": "service_namespace",
            "service.instance.id": "service_instance_id",
        }
    )
    labels = deduplicate_keys(
        f"[g FOR g IN {service_labels} || own_labels IF g.value <> '']"
    )
    return f"""checked_points AS (
    SELECT {passthrough_columns},
        CASE WHEN NOT legal THEN 'name' WHEN kind NOT IN ('GAUGE', 'CUMULATIVE', 'DELTA') THEN 'kind'
            WHEN double_value IS NULL AND int_value IS NULL OR NOT isfinite(double_value) THEN 'value'
            WHEN time_unix_nano IS NULL THEN 'end_time'
            WHEN kind <> 'GAUGE' AND start_time_unix_nano IS NULL THEN 'start_missing'
            WHEN start_time_unix_nano > time_unix_nano THEN 'start_after_end'
            WHEN resource_attributes <> '' AND resource IS NULL OR metric_attributes <> '' AND attributes IS NULL
                THEN 'attributes'
            WHEN list_bool_or([NOT regexp_full_match(o.key, '[a-z][a-z0-9_.]{{0,99}}') FOR o IN own_labels])
                THEN 'label_key' END AS reason,
        if(legal, qualified, NULL) AS metric_type, {pairs_to_json(f"list_sort({labels})")} AS metric_labels,
        {_export_resource()},
        kind AS metric_kind, if(double_value IS NULL, 'INT64', 'DOUBLE') AS value_type,
        nullif(unit, '') AS unit, nullif(description, '') AS description, time_unix_nano,
        if(kind = 'GAUGE', NULL, start_time_unix_nano) AS start_nanos,
        if(kind = 'GAUGE', NULL, {format_rfc3339("start_time_unix_nano")}) AS start_time,
        {format_rfc3339("time_unix_nano")} AS end_time,
        if(double_value IS NULL, int_value::VARCHAR, NULL) AS int64_value, double_value
    FROM (
        SELECT *,
            if(contains({name}, '/') AND split_part({name}, '/', 1) LIKE '%.googleapis.com',
                '', 'custom.googleapis.com/') || {name} AS qualified,
            coalesce(strlen(qualified) <= 200 AND regexp_full_match(qualified, '{segment_pattern}(/{segment_pattern})*'), false)
                AS legal,
            coalesce(nullif({upper(trim_whitespace("metric_kind"))}, ''), 'GAUGE') AS kind,
            [{{'key': {lower(r"regexp_replace(x.key, '^gcp\.label\.', '')")},
                'value': if(json_type(x.value) = 'VARCHAR', x.value ->> '$', x.value::VARCHAR)}}
                FOR x IN {members("attributes")}] AS own_labels
        FROM (SELECT *, {try_parse_json_object("resource_attributes")} AS resource, {try_parse_json_object("metric_attributes")} AS attributes
            FROM ({source_query})))),
outgoing_points AS (SELECT * FROM checked_points WHERE reason IS NULL)"""


OUTGOING_ENTRIES = build_outgoing_entries_cte("SELECT * FROM otlp_logs", "row_id")
OUTGOING_POINTS = build_outgoing_points_cte("SELECT * FROM otlp_metrics", "point_id")


def null_if_rejected(*columns: str, prefix: str = "") -> str:
    """Build a select list of receipt columns that are null for rejected rows."""
    return ", ".join(
        f"if(reason IS NULL, {name}, NULL) AS {prefix}{name}" for name in columns
    )


STATUS = "if(reason IS NULL, 'ok', 'rejected') AS status"
