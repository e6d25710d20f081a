"""Transform flat log rows into entries for the logging service. This module sends no requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from signalyard.functions import text
from signalyard.functions.json import (
    Json,
    fields_to_json,
    merge_json_objects,
    raw_fields_to_json,
)
from signalyard.functions.severity import canonical_severity
from signalyard.functions.sql import (
    coalesce,
    extend,
    extend_without_pushdown,
    first_match,
    identifier,
    quote,
    select,
)
from signalyard.functions.time import format_nanos
from signalyard.instants import resolve_now
from signalyard.operators.logs import (
    INSERT_ID_ATTRIBUTE,
    LABEL_PREFIX,
    LOG_ID_ATTRIBUTE,
)
from signalyard.operators.ordered import with_row_number
from signalyard.operators.records import fail_on_invalid_rows
from signalyard.operators.union import union_all
from signalyard.sinks import conform
from signalyard.sinks.conform import ATTRIBUTES, RESOURCE
from signalyard.workspace import checkpoint_and_count

DEFAULT_LOG_ID = "spark"

# The service requires log ids to be under this many bytes and to contain only these characters and percent escapes.
_MAX_LOG_ID_BYTES = 512
_LOG_ID_PATTERN = r"(?:[A-Za-z0-9_./-]|%[0-9A-Fa-f]{2})*+"

# An entry's size in a request is estimated as a fixed envelope plus its text with worst-case escaping (\u00XX).
_ENVELOPE_BYTES = 1024
_ESCAPED_BYTES_PER_BYTE = 6

_SERVICE_COLUMNS = ("service_name", "service_namespace", "service_instance_id")
_SIZE_ESTIMATE_COLUMNS = (
    *("severity", "given_insert_id", "log_name", "log_id", "body", *_SERVICE_COLUMNS),
    *("trace_id", "span_id", "resource_type", "resource_attributes", "log_attributes"),
)

# Options that keep a row's JSON, and therefore its fingerprint, exact and deterministic across sessions.
_STABLE_JSON_OPTIONS = """map('timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS',
    'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', 'ignoreNullFields', 'true')"""

# Serializes a prepared row as a JSON log entry. Requires the insert_id column.
ENTRY_JSON = merge_json_objects(
    fields_to_json(
        {
            "logName": "log_name",
            "timestamp": "entry_time",
            "severity": "severity",
            "insertId": "insert_id",
            "trace": "trace",
            "spanId": "span_id",
            "traceSampled": "trace_sampled",
            "textPayload": "text_payload",
        }
    ),
    raw_fields_to_json(
        {
            "resource": conform.RESOURCE_JSON,
            "labels": "labels",
            "jsonPayload": "json_payload",
        }
    ),
)


def prepare_logs(
    rows: DataFrame,
    project: str,
    keep: Sequence[str] = (),
    *,
    quarantine: bool = False,
    default_log_id: str = DEFAULT_LOG_ID,
    now: int | None = None,
) -> DataFrame:
    """Validate log rows and return the ``keep`` columns, a rejection ``reason`` (null if valid) and the entry fields.

    The fields are ``log_name``, ``entry_time``, ``severity``, ``given_insert_id``, ``trace``, ``span_id``,
    ``trace_sampled``, ``resource_type``, ``resource_labels``, ``labels``, either ``text_payload`` or
    ``json_payload`` with its ``payload_keys``, the ``estimated_bytes`` and, if no id is given, a ``fingerprint`` of
    the input row. Rows with no timestamp default to ``now``. Invalid rows fail the job unless ``quarantine`` is set.
    """
    conform.check_project(project)
    conformed_df = conform.conform_to_schema(
        extend(rows, _input="struct(*)"), conform.LOG_FIELDS, [*keep, "_input"]
    )
    parsed_df = conform.parse_attributes(conformed_df, "log_attributes")

    logs_prefix = quote(f"projects/{project}/logs/")
    log_id = coalesce(
        "log_id", RESOURCE[LOG_ID_ATTRIBUTE].filled, quote(default_log_id)
    )
    is_valid_id = f"octet_length({log_id}) < {_MAX_LOG_ID_BYTES} AND {text.full_match(log_id, _LOG_ID_PATTERN)}"
    rejection_rules = {
        "resource_attributes": conform.is_malformed("resource_attributes", RESOURCE),
        "log_attributes": conform.is_malformed("log_attributes", ATTRIBUTES),
        "log_name": f"NOT startswith(log_name, {logs_prefix})",
        "log_id": f"log_name IS NULL AND NOT ({is_valid_id})",
    }
    staged_df = extend(
        extend_without_pushdown(parsed_df, reason=first_match(rejection_rules)),
        severity=canonical_severity("severity_text", "severity_number"),
        given_insert_id=coalesce("insert_id", ATTRIBUTES[INSERT_ID_ATTRIBUTE].filled),
        _time=coalesce(
            "time_unix_nano", "observed_time_unix_nano", f"{resolve_now(now)}L"
        ),
        _payload=ATTRIBUTES.only(_belongs_in_payload).sql,
    )
    text_bytes = " + ".join(
        f"coalesce(octet_length({name}), 0)" for name in _SIZE_ESTIMATE_COLUMNS
    )
    prepared_df = select(
        staged_df,
        *map(identifier, keep),
        "reason",
        log_name=f"IF(reason IS NULL, coalesce(log_name, concat({logs_prefix}, replace({log_id}, '/', '%2F'))), NULL)",
        entry_time=format_nanos("_time"),
        severity="severity",
        given_insert_id="given_insert_id",
        trace="trace_id",
        span_id="span_id",
        trace_sampled="IF(trace_id IS NULL, NULL, coalesce(trace_sampled, flags % 2 <> 0, false))",
        **conform.monitored_resource(project),
        labels=conform.merge_attribute_labels(
            ATTRIBUTES, {name: name for name in _SERVICE_COLUMNS}
        ),
        **_build_payload(),
        estimated_bytes=f"{_ENVELOPE_BYTES} + {_ESCAPED_BYTES_PER_BYTE} * ({len(project.encode())}L + {text_bytes})",
        fingerprint=f"IF(given_insert_id IS NULL, substr(sha2(to_json(_input, {_STABLE_JSON_OPTIONS}), 256), 1, 32), NULL)",
    )
    return (
        prepared_df
        if quarantine
        else fail_on_invalid_rows(prepared_df, "log row", *keep)
    )


def _belongs_in_payload(name: str) -> str:
    return f"{name} <> {quote(INSERT_ID_ATTRIBUTE)} AND NOT startswith({name}, {quote(LABEL_PREFIX)})"


def _build_payload() -> dict[str, str]:
    """Build the payload expressions: JSON if the row has payload attributes, otherwise plain text.

    In a JSON payload, non-null ``message`` and ``service`` come first and override attributes with the same key.
    """
    base_fields = {"message": "body", "service": "service_name"}
    attributes = Json("_payload")

    def is_unused_key(name: str) -> str:
        return " AND ".join(
            f"({name} <> {quote(key)} OR {column} IS NULL)"
            for key, column in base_fields.items()
        )

    json_payload = merge_json_objects(
        fields_to_json(base_fields), attributes.only(is_unused_key).members_json
    )
    keys = f"sort_array(array_union({conform.column_pairs(base_fields)}.key, {attributes.names}))"
    return {
        "text_payload": "IF(size(_payload) > 0, NULL, body)",
        "payload_keys": f"IF(size(_payload) > 0, {keys}, NULL)",
        "json_payload": f"IF(size(_payload) > 0, {json_payload}, NULL)",
    }


def with_insert_id(prepared_df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Replace ``fingerprint`` with ``insert_id``: the given id, or the fingerprint plus a row number among duplicates.

    The service deduplicates entries by timestamp and id. Generated ids are therefore unique even for identical rows,
    and deterministic across runs so that replays are idempotent.
    """
    if row_count is None:
        prepared_df, row_count = checkpoint_and_count(prepared_df)
    given_id_df = extend(
        prepared_df.where("given_insert_id IS NOT NULL"), insert_id="given_insert_id"
    )
    missing_id_df = prepared_df.where("given_insert_id IS NULL")
    numbered_df = with_row_number(
        missing_id_df,
        ["fingerprint"],
        ["fingerprint"],
        "insert_id",
        stored_rows=row_count,
    )
    generated_id_df = extend(
        numbered_df, insert_id="concat(fingerprint, '-', CAST(insert_id AS STRING))"
    )
    return union_all([given_id_df, generated_id_df]).drop("fingerprint")
