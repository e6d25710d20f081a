"""Input schema mapping and label helpers shared by the log and metric exports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from signalyard.functions.json import (
    OBJECT,
    Json,
    to_json_string,
    label_text,
    raw_fields_to_json,
    parse_objects,
)
from signalyard.functions.sql import coalesce, identifier, quote, select, struct
from signalyard.functions.time import from_timestamp, parse_nanos
from signalyard.operators.logs import LABEL_PREFIX, RESOURCE_TYPE_ATTRIBUTE

TEXT, TIME = "STRING", "TIME"

# Maps each export field to its type, followed by its column aliases in priority order.
Fields = Mapping[str, tuple[str, ...]]

LOG_FIELDS: Fields = {
    "time_unix_nano": (TIME, "timestamp"),
    "observed_time_unix_nano": (TIME,),
    "body": (TEXT, "message"),
    "service_name": (TEXT, "service"),
    "service_namespace": (TEXT,),
    "service_instance_id": (TEXT,),
    "severity_text": (TEXT, "severity", "status"),
    "severity_number": ("BIGINT",),
    "trace_id": (TEXT,),
    "span_id": (TEXT,),
    "flags": ("BIGINT",),
    "trace_sampled": ("BOOLEAN",),
    "insert_id": (TEXT,),
    "log_name": (TEXT,),
    "log_id": (TEXT,),
    "resource_type": (TEXT,),
    "resource_attributes": (TEXT,),
    "log_attributes": (TEXT,),
}

POINT_FIELDS: Fields = {
    "name": (TEXT, "metric_name", "metric", "metric_type"),
    "description": (TEXT,),
    "unit": (TEXT,),
    "metric_kind": (TEXT, "metrickind"),
    "double_value": ("DOUBLE", "value"),
    "int_value": ("BIGINT",),
    "time_unix_nano": (TIME, "timestamp", "end_time"),
    "start_time_unix_nano": (TIME, "start_time"),
    "service_name": (TEXT, "service"),
    "service_namespace": (TEXT,),
    "service_instance_id": (TEXT,),
    "resource_type": (TEXT,),
    "resource_attributes": (TEXT,),
    "metric_attributes": (TEXT, "attributes"),
}

# Reserved names: the export adds these columns itself, so they cannot be passed through from the input.
_ADDED_COLUMNS = {
    *(
        "entry_time",
        "severity",
        "given_insert_id",
        "trace",
        "labels",
        "resource_labels",
        "estimated_bytes",
    ),
    *("text_payload", "json_payload", "payload_keys", "fingerprint"),
    *(
        "metric_type",
        "metric_labels",
        "value_type",
        "start_time",
        "end_time",
        "int64_value",
        "series_seq",
    ),
    *(
        "reason",
        "lane",
        "request_no",
        "slot",
        "status",
        "detail",
        "request_id",
        "run_no",
        "attempts",
    ),
}

RESOURCE = Json("_resource")
ATTRIBUTES = Json("_attributes")

# The monitored resource of a prepared row, as JSON.
RESOURCE_JSON = raw_fields_to_json(
    {"type": to_json_string("resource_type"), "labels": "resource_labels"}
)


def check_project(project: str) -> None:
    """Require an explicit destination project; it is never inferred from credentials or input data."""
    if not isinstance(project, str) or not project.strip():
        raise ValueError("an explicit destination project is required")


def find_column(df: DataFrame, field: str, fields: Fields) -> StructField | None:
    """Resolve a field to its first matching name or alias (case-insensitive), even if that column is all null."""
    columns = {column.name.lower(): column for column in reversed(df.schema.fields)}
    return next(
        (columns[name] for name in (field, *fields[field][1:]) if name in columns), None
    )


def conform_to_schema(
    df: DataFrame, fields: Fields, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep``, then cast all ``fields``. Missing columns, empty strings and failed casts become null."""
    if conflicts := [
        name for name in keep if name.lower() in {*fields, *_ADDED_COLUMNS}
    ]:
        raise ValueError(
            f"copy {', '.join(conflicts)} to another name in order to keep it"
        )
    cast_exprs = {
        name: _cast(find_column(df, name, fields), type_)
        for name, (type_, *_) in fields.items()
    }
    return select(df, *map(identifier, keep), **cast_exprs)


def _cast(column: StructField | None, type_: str) -> str:
    if column is None:
        return f"CAST(NULL AS {'BIGINT' if type_ == TIME else type_})"
    value = identifier(column.name)
    if type_ == TIME:
        return _to_unix_nanos(column)
    if type_ != TEXT:
        return f"try_cast({value} AS {type_})"
    if isinstance(column.dataType, StructType | MapType | ArrayType):
        return f"to_json({value})"
    return f"nullif(CAST({value} AS STRING), '')"


def _to_unix_nanos(column: StructField) -> str:
    """Convert a time column to Unix nanoseconds.

    Integers are read as milliseconds unless the column name ends in ``_unix_nano``. Naive timestamps are read as UTC.
    """
    value = identifier(column.name)
    match column.dataType:
        case IntegralType():
            nanos_per_unit = (
                1 if column.name.lower().endswith("_unix_nano") else 1_000_000
            )
            return f"try_multiply(CAST({value} AS BIGINT), {nanos_per_unit}L)"
        case TimestampType():
            return from_timestamp(value)
        case StringType() | TimestampNTZType() | DateType():
            text = f"CAST({value} AS STRING)"
            return coalesce(
                parse_nanos(text), parse_nanos(f"concat({text}, ' 00:00:00')")
            )
    return "CAST(NULL AS BIGINT)"


def parse_attributes(df: DataFrame, column: str) -> DataFrame:
    """Parse ``resource_attributes`` into :data:`RESOURCE` and ``column`` into :data:`ATTRIBUTES`."""
    with_resource_df = parse_objects(df, "resource_attributes", OBJECT, RESOURCE.sql)
    return parse_objects(
        with_resource_df,
        column,
        OBJECT,
        ATTRIBUTES.sql,
        exact_if=ATTRIBUTES.has_non_strings,
    )


def is_malformed(column: str, parsed: Json) -> str:
    return f"({column} IS NOT NULL AND NOT {parsed.present})"


def column_pairs(labels: Mapping[str, str]) -> str:
    """Build an array of ``(key, value)`` label structs from column expressions, dropping null values."""
    structs = ", ".join(
        struct({"key": quote(key), "value": value}) for key, value in labels.items()
    )
    return f"filter(array({structs}), _c -> _c.value IS NOT NULL)"


def merge_attribute_labels(attributes: Json, overrides: Mapping[str, str]) -> str:
    """Merge the ``gcp.label.NAME`` attributes with ``overrides``, which take precedence, and serialize the labels."""
    prefix = quote(LABEL_PREFIX)
    is_label = f"startswith(_a.key, {prefix}) AND _a.key <> {prefix}"
    unprefixed = struct(
        {"key": f"substr(_a.key, {len(LABEL_PREFIX) + 1})", "value": "_a.value"}
    )
    labels = f"transform(filter({attributes.filled_members}, _a -> {is_label}), _a -> {unprefixed})"
    return label_text(f"concat({column_pairs(overrides)}, {labels})")


def monitored_resource(project: str) -> dict[str, str]:
    """Build the ``resource_type`` and ``resource_labels`` expressions; ``project_id`` is always the destination."""
    return {
        "resource_type": coalesce(
            "resource_type", RESOURCE[RESOURCE_TYPE_ATTRIBUTE].filled, "'global'"
        ),
        "resource_labels": merge_attribute_labels(
            RESOURCE, {"project_id": quote(project)}
        ),
    }
