"""Normalize raw log entries into the flat 18-column log table.

The mapping uses one JSON parse and built-in expressions, with no shuffle or Python UDFs, in both batch and streaming.
A member of the wrong JSON type is treated as missing. Attribute names follow the OpenTelemetry conventions.
"""

from pyspark.sql import DataFrame

from signalyard import schemas
from signalyard.functions import text
from signalyard.functions.json import (
    DECIMAL_PATTERN,
    OBJECT,
    VALUE,
    Json,
    fields_to_json,
    deduplicate_keys,
    may_contain,
    merge_json_objects,
    pairs_to_json,
    null_if_empty_object,
    values,
)
from signalyard.functions.severity import severity_number
from signalyard.functions.sql import (
    bind,
    coalesce,
    extend,
    identifier,
    lookup,
    quote,
    struct,
)
from signalyard.functions.time import parse_nanos
from signalyard.operators.ordered import first_per_key
from signalyard.operators.records import RECORD, RecordFormat, resource_key

# Attribute names shared by the reader and the exporter.
LABEL_PREFIX = "gcp.label."
INSERT_ID_ATTRIBUTE = "log.record.uid"
LOG_ID_ATTRIBUTE = "cloud.resource_id"
RESOURCE_TYPE_ATTRIBUTE = "gcp.resource_type"

# Maps each parent resource type that can own logs to the attribute holding its ID.
PARENT_ATTRIBUTES = {
    "projects": "gcp.project",
    "organizations": "gcp.organization",
    "billingAccounts": "gcp.billing_account",
    "folders": "gcp.folder",
}

_SHAPE = {
    **values(
        "timestamp",
        "receiveTimestamp",
        "severity",
        "insertId",
        "logName",
        "trace",
        "spanId",
        "traceSampled",
    ),
    "resource": {"type": VALUE, "labels": OBJECT},
    "labels": OBJECT,
    "textPayload": VALUE,
    "jsonPayload": OBJECT,
    "protoPayload": VALUE,
    "httpRequest": {
        **values(
            "requestMethod",
            "requestUrl",
            "userAgent",
            "remoteIp",
            "serverIp",
            "referer",
            "protocol",
        ),
        **values("status", "requestSize", "responseSize", "cacheFillBytes", "latency"),
        **values("cacheLookup", "cacheHit", "cacheValidatedWithOriginServer"),
    },
    "sourceLocation": values("file", "function", "line"),
    "operation": values("id", "producer", "first", "last"),
}

_RESOURCE_LABELS = RECORD["resource"]["labels"]
_LABELS = RECORD["labels"]
_PAYLOAD = RECORD["jsonPayload"]
_HTTP = RECORD["httpRequest"]

# A log name has the form KIND/ID/logs/LOG_ID, split at the first /logs/; neither ID may be empty.
_LOG_PARENT_PATTERN = rf"(?s)\A(?:{'|'.join(PARENT_ATTRIBUTES)})/(?!/logs/)(?:[^/]++|/(?!logs/))++(?=/logs/.)"
_LOG_ID = f"IF(_parent <> '', substr({RECORD['logName'].string}, length(_parent) + {len('/logs/') + 1}), NULL)"

# Captures the string value of a member named "timestamp", at any nesting depth.
_TIMESTAMP_MEMBER_PATTERN = r'"timestamp(?="\s*+:\s*+"([^"]*+)")'

# Split the protocol into name and version at the first slash, unless that slash is the last character.
_PROTOCOL_PARTS = f"split({_HTTP['protocol'].string}, '(?s)/(?=.)', 2)"

HTTP_ATTRIBUTES = {
    "http.request.method": _HTTP["requestMethod"].filled,
    "url.full": _HTTP["requestUrl"].filled,
    "user_agent.original": _HTTP["userAgent"].filled,
    "network.peer.address": _HTTP["remoteIp"].filled,
    "server.address": _HTTP["serverIp"].filled,
    "http.request.header.referer": _HTTP["referer"].filled,
    "http.response.status_code": _HTTP["status"].integer,
    "http.request.body.size": _HTTP["requestSize"].integer,
    "http.response.body.size": _HTTP["responseSize"].integer,
    "gcp.cache.fill_bytes": _HTTP["cacheFillBytes"].integer,
    "http.request.server.duration": "try_cast({} AS DOUBLE)".format(
        text.extract(_HTTP["latency"].string, rf"\A({DECIMAL_PATTERN})s\z")
    ),
    "network.protocol.name": bind(
        f"{_PROTOCOL_PARTS}[0]", "_name", f"IF(_name = '', NULL, {text.lower('_name')})"
    ),
    "network.protocol.version": f"get({_PROTOCOL_PARTS}, 1)",
    "gcp.cache.lookup": _HTTP["cacheLookup"].boolean,
    "gcp.cache.hit": _HTTP["cacheHit"].boolean,
    "gcp.cache.validated_with_origin_server": _HTTP[
        "cacheValidatedWithOriginServer"
    ].boolean,
}

ORIGIN_ATTRIBUTES = {
    "code.file.path": RECORD["sourceLocation"]["file"].filled,
    "code.function.name": RECORD["sourceLocation"]["function"].filled,
    "code.line.number": RECORD["sourceLocation"]["line"].integer,
    "gcp.operation.id": RECORD["operation"]["id"].filled,
    "gcp.operation.producer": RECORD["operation"]["producer"].filled,
    "gcp.operation.first": RECORD["operation"]["first"].boolean,
    "gcp.operation.last": RECORD["operation"]["last"].boolean,
}


def column_name(attribute: str) -> str:
    """Return the column name that :func:`entry_fields` uses for an HTTP or origin attribute."""
    return attribute.replace(".", "_")


def _time(member: str) -> str:
    """Parse a timestamp member to Unix nanoseconds.

    Uses ``bind`` because inlining several timestamp parses makes a generated method too large for the JVM to compile.
    """
    return bind(RECORD[member].sql, "_text", Json("_text").nanos)


def _non_empty_pairs(attributes: dict[str, str]) -> str:
    """Build an array of ``(key, value)`` structs from key and value expressions, dropping null and empty values."""
    structs = ", ".join(
        struct({"key": key, "value": value}) for key, value in attributes.items()
    )
    return f"filter(array({structs}), _p -> _p.value <> '')"


def _flatten_labels(labels: Json) -> str:
    """Flatten non-empty string labels into ``gcp.label.<snake_case>`` pairs, keeping the first on a key collision."""
    key = f"concat({quote(LABEL_PREFIX)}, {text.to_snake_case('_l.key')})"
    return deduplicate_keys(
        f"transform({labels.filled_members}, _l -> {struct({'key': key, 'value': '_l.value'})})"
    )


def _resource_attributes() -> str:
    """Build the resource attributes JSON from the log's parent, log ID, resource type and labels, in that order."""
    parent_type = "substring_index(_parent, '/', 1)"
    base_attributes = {
        lookup(
            parent_type, PARENT_ATTRIBUTES
        ): f"substr(_parent, length({parent_type}) + 2)",
        quote(LOG_ID_ATTRIBUTE): _LOG_ID,
        quote(RESOURCE_TYPE_ATTRIBUTE): RECORD["resource"]["type"].string,
    }
    return null_if_empty_object(
        pairs_to_json(
            f"concat({_non_empty_pairs(base_attributes)}, {_flatten_labels(_RESOURCE_LABELS)})"
        )
    )


def _log_attributes() -> str:
    """Build the log attributes JSON: insert ID and labels, typed attributes, then non-conflicting payload members."""

    def is_unused_key(name: str) -> str:
        # Only keys containing a dot can conflict, so most members skip the lookup.
        key_exists = f"array_contains(_tags.key, {name}) OR array_contains(json_object_keys(_typed), {name})"
        return f"(contains({name}, '.') AND ({key_exists})) IS NOT TRUE"

    return null_if_empty_object(
        merge_json_objects(
            pairs_to_json("_tags"), "_typed", _PAYLOAD.only(is_unused_key).members_json
        )
    )


_STEPS = {
    "_severity": RECORD["severity"].string,
    "_trace": RECORD["trace"].string,
    "_parent": text.extract(RECORD["logName"].string, _LOG_PARENT_PATTERN, 0),
    "_tags": f"concat({_non_empty_pairs({quote(INSERT_ID_ATTRIBUTE): RECORD['insertId'].string})}, {_flatten_labels(_LABELS)})",
    "_typed": f"""IF({_HTTP.present} OR {RECORD["sourceLocation"].present} OR {RECORD["operation"].present},
        {fields_to_json(HTTP_ATTRIBUTES | ORIGIN_ATTRIBUTES)}, NULL)""",
}

_LOG_COLUMNS = {
    "time_unix_nano": _time("timestamp"),
    "observed_time_unix_nano": coalesce(_time("receiveTimestamp"), _time("timestamp")),
    "trace_id": """CASE WHEN contains(_trace, '/traces/') THEN nullif(substr(_trace, instr(_trace, '/traces/') + 8), '')
        WHEN _trace <> '' AND NOT contains(_trace, '/') THEN _trace END""",
    "span_id": RECORD["spanId"].string,
    # Platforms and loggers store the service identity in different fields; use the first string found.
    "service_name": coalesce(
        _RESOURCE_LABELS.first_string("service_name"),
        _PAYLOAD.first_string("service", "service_name", "serviceName", "service.name"),
        _LABELS.first_string("service_name", "service"),
        _RESOURCE_LABELS.first_string("function_name", "container_name", "job"),
    ),
    "service_namespace": coalesce(
        _RESOURCE_LABELS.first_string("namespace_name", "namespace_id"),
        _LABELS.first_string("service_namespace"),
    ),
    "service_instance_id": coalesce(
        _RESOURCE_LABELS.first_string(
            "instance_id", "pod_name", "revision_name", "task_id"
        ),
        _LABELS.first_string("service_instance_id"),
    ),
    "severity_number": severity_number("_severity"),
    "severity_text": "_severity",
    "body": bind(
        coalesce(
            RECORD["textPayload"].string,
            _PAYLOAD.first_string("message", "msg"),
            _PAYLOAD.members_json,
            RECORD["protoPayload"].object_json,
        ),
        "_body",
        "IF(_body = '', NULL, _body)",
    ),
    "resource_attributes": _resource_attributes(),
    "log_attributes": _log_attributes(),
    "flags": f"CAST({RECORD['traceSampled'].boolean} AS INT)",
}

_OTHER_FIELDS = {
    "insert_id": RECORD["insertId"].filled,
    "log_name": RECORD["logName"].string,
    "resource_name": text.non_empty("_parent"),
    "log_id": _LOG_ID,
    "resource_type": RECORD["resource"]["type"].string,
    "resource_key": resource_key(
        RECORD["resource"]["type"].string, _RESOURCE_LABELS.label_text
    ),
    "is_request": _HTTP.present,
    "payload": _PAYLOAD.sql,
    **{
        column_name(name): value
        for name, value in (HTTP_ATTRIBUTES | ORIGIN_ATTRIBUTES).items()
    },
}

ENTRY_FORMAT = RecordFormat(
    shape=_SHAPE,
    fields=schemas.fill_missing_columns(schemas.LOGS, _LOG_COLUMNS) | _OTHER_FIELDS,
    steps=_STEPS,
    verbatim=("body", "log_attributes"),
    copies_numbers=f"{_PAYLOAD.has_non_strings} OR {RECORD['protoPayload'].present}",
)

# Entries with equal, non-null values in these columns are duplicates; the first by DEDUPE_ORDER is kept.
DEDUPE_KEY = ("time_unix_nano", "insert_id", "parent")
DEDUPE_ORDER = ("observed_time_unix_nano", "entry_id")
DEDUPE_FIELDS = ("time_unix_nano", "observed_time_unix_nano", "insert_id")
HAS_DEDUPE_KEY = "(time_unix_nano IS NOT NULL AND insert_id IS NOT NULL)"
DEDUPE_FALLBACK_ID = f"IF({HAS_DEDUPE_KEY}, NULL, entry_id)"


def normalize_logs(
    raw: DataFrame, *extra_fields: str, column: str = "entry"
) -> DataFrame:
    """Replace the JSON ``column`` with any ``extra_fields`` followed by the 18 log columns, dropping malformed rows."""
    return parse_entries(raw, *extra_fields, *schemas.LOGS, column=column)


def parse_entries(raw: DataFrame, *fields: str, column: str = "entry") -> DataFrame:
    """Replace the JSON ``column`` with the requested fields, parsing only the parts of each entry they need.

    A field is any log column, any HTTP or origin attribute with ``.`` replaced by ``_``, or one of ``insert_id``,
    ``log_name``, its parts ``resource_name`` and ``log_id``, ``resource_type``, ``resource_key``, ``is_request``,
    ``payload`` and ``broken``.
    """
    return ENTRY_FORMAT.table(raw, column, dict.fromkeys(fields))


def entry_fields(
    raw: DataFrame, *fields: str, column: str = "entry", where: str | None = None
) -> DataFrame:
    """Parse entries like :func:`parse_entries`, for fields that will be used in filters or joins.

    ``where`` is a predicate on some of the fields; the remaining fields are computed only for matching rows.
    """
    return ENTRY_FORMAT.values(raw, column, dict.fromkeys(fields), where)


def with_origin(logs: DataFrame) -> DataFrame:
    """Add the raw entry fields that can be recovered from a flat log table's attributes. Spark prunes unused ones.

    Adds ``log_name``, ``http_response_status_code`` and ``string_attributes`` (key-value pairs, including payload
    members). Also adds ``parent`` and a hash-based ``entry_id`` if those columns are missing.
    """

    def get_attribute(column: str, name: str) -> str:
        return f"get_json_object({column}, {quote(f"$['{name}']")})"

    parent_exprs = (
        f"'{parent_type}/' || {get_attribute('resource_attributes', name)}"
        for parent_type, name in PARENT_ATTRIBUTES.items()
    )
    id_columns = {
        "parent": coalesce(*parent_exprs),
        "entry_id": f"xxhash64({', '.join(schemas.LOGS)})",
    }
    members = "map_entries(try_variant_get(try_parse_json(log_attributes), '$', 'MAP<STRING, VARIANT>'))"
    string_members = f"filter({members}, _m -> schema_of_variant(_m.value) = 'STRING')"
    return extend(
        logs,
        **{
            name: value
            for name, value in id_columns.items()
            if name not in logs.columns
        },
        log_name=f"{id_columns['parent']} || '/logs/' || {get_attribute('resource_attributes', LOG_ID_ATTRIBUTE)}",
        http_response_status_code=f"try_cast({get_attribute('log_attributes', 'http.response.status_code')} AS BIGINT)",
        string_attributes=f"nvl(CAST({string_members} AS ARRAY<STRUCT<key: STRING, value: STRING>>), array())",
    )


def prefilter_by_member(
    raw: DataFrame, member: str, column: str = "entry"
) -> DataFrame:
    """Drop raw entries that definitely lack ``member``, without parsing the JSON."""
    return raw.where(may_contain(identifier(column), member))


def prefilter_by_time(
    raw: DataFrame, start: str, end: str, column: str = "entry"
) -> DataFrame:
    """Drop raw entries that are definitely outside the ``start`` and ``end`` expressions, without parsing the JSON.

    The timestamp key and value must appear literally unless the entry uses Unicode escapes, so such entries are kept.
    """
    entry = identifier(column)
    timestamp_strings = (
        f"regexp_extract_all({entry}, {quote(_TIMESTAMP_MEMBER_PATTERN)}, 1)"
    )
    timestamps = f"transform({timestamp_strings}, _text -> {parse_nanos('_text')})"
    is_in_range = f"exists({timestamps}, _time -> _time >= {start} AND _time <= {end})"
    return raw.where(f"{is_in_range} OR contains({entry}, {quote(r'\u00')})")


def dedupe_logs(logs: DataFrame) -> DataFrame:
    """Deduplicate entries by parent, timestamp and insert ID, keeping the earliest received.

    The logging service removes these duplicates from query results but not from exports. Entries without a
    timestamp or insert ID cannot be identified as duplicates, so they are all kept.
    """
    keyed = extend(logs, _alone=DEDUPE_FALLBACK_ID)
    return first_per_key(keyed, [*DEDUPE_KEY, "_alone"], DEDUPE_ORDER).drop("_alone")


def distinct_entries(raw: DataFrame, *fields: str) -> DataFrame:
    """Return deduplicated entries with ``entry_id``, ``parent``, ``time_unix_nano`` and the requested fields."""
    return dedupe_logs(
        entry_fields(raw.select("entry_id", "parent", "entry"), *DEDUPE_FIELDS, *fields)
    )
