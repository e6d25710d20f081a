"""Normalize raw metric time series into the flat 17-column point table, or into one sample per series and timestamp."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from signalyard import schemas
from signalyard.functions.json import (
    OBJECT,
    VALUE,
    Json,
    to_json_string,
    may_contain,
    raw_fields_to_json,
    parse_objects,
    values,
)
from signalyard.functions.sql import (
    coalesce,
    extend,
    extend_without_pushdown,
    first_match,
    identifier,
    quote,
    select,
    struct,
)
from signalyard.functions.text import non_empty
from signalyard.operators.joins import lookup_join
from signalyard.operators.logs import RESOURCE_TYPE_ATTRIBUTE
from signalyard.operators.ordered import last_per_key
from signalyard.operators.records import RECORD, RecordFormat, get_valid_rows
from signalyard.workspace import (
    estimate_row_bytes,
    compute_sort_task_count,
    write_and_measure,
    write_table,
)

# Columns that uniquely identify a series. Labels are sorted JSON text, so label order does not affect the key.
SERIES_KEY = ("project", "name", "metric_labels", "resource_type", "resource_labels")

_VALIDATION_FIELDS = ("broken", "name", "points")

# Surrogate key used within summarize_samples: the first 16 bytes of the series key's SHA-256.
SERIES_ID = "series_id"
_SERIES_DIGEST = f"unhex(left(sha2(to_json(array({', '.join(SERIES_KEY)})), 256), 32))"

# When polls report several points for the same series and timestamp, the greatest by this ordering is kept.
POLL_ORDER = ("fetched_at", "record_id", "-position")

# Maps each service identity column to its label key.
SERVICE_LABELS = {
    "service_name": "service.name",
    "service_namespace": "service.namespace",
    "service_instance_id": "service.instance.id",
}

SERIES_COLUMNS = ("unit", *SERVICE_LABELS, "resource_attributes", "metric_attributes")

_SHAPE = {
    "metric": {"type": VALUE, "labels": OBJECT},
    "resource": {"type": VALUE, "labels": OBJECT},
    **values("metricKind", "valueType", "unit"),
    "points": [
        {
            "interval": values("startTime", "endTime"),
            "value": values("int64Value", "doubleValue"),
        }
    ],
}

_METRIC = RECORD["metric"]
_RESOURCE = RECORD["resource"]


def resource_attributes(project: str, resource_type: str, labels_json: str) -> str:
    """Build the ``resource_attributes`` expression for a point, omitting the type and labels when they are null."""
    return raw_fields_to_json(
        {
            "cloud.provider": quote('"gcp"'),
            "gcp.project": to_json_string(project),
            RESOURCE_TYPE_ATTRIBUTE: f"IF({resource_type} <> '', {to_json_string(resource_type)}, NULL)",
            "resource.labels": labels_json,
        }
    )


def metric_attributes(
    labels_json: str, kind: str, value_type: str, aggregation: Mapping[str, str]
) -> str:
    """Build the ``metric_attributes`` expression for a point, appending the non-null ``aggregation`` settings."""
    settings = {
        name: f"IF({value} IS NULL, NULL, {to_json_string(value)})"
        for name, value in aggregation.items()
    }
    base_fields = {
        "metric.labels": labels_json,
        "metricKind": to_json_string(kind),
        "valueType": to_json_string(value_type),
    }
    return raw_fields_to_json(base_fields | settings)


def _parse_points() -> str:
    """Build an expression that parses the timestamps and values of a record's points; unparseable ones become null."""
    interval = Json("_p")["interval"]
    value = Json("_p")["value"]
    int_value = value["int64Value"]
    point = struct(
        {
            "time_unix_nano": interval["endTime"].nanos,
            "start_time_unix_nano": interval["startTime"].nanos,
            "int_value": f"IF({int_value.is_string}, {int_value.integer}, NULL)",
            "double_value": f"IF({int_value.is_string}, NULL, {value['doubleValue'].numeric})",
            "has_start": interval["startTime"].is_string,
        }
    )
    return f"transform({RECORD['points'].sql}, _p -> {point})"


def _series_format(aggregation: Mapping[str, str]) -> RecordFormat:
    resource_labels = _RESOURCE["labels"]
    metric_labels = _METRIC["labels"]
    fields = {
        "name": _METRIC["type"].filled,
        "unit": RECORD["unit"].filled,
        "metric_kind": RECORD["metricKind"].string,
        "metric_labels": metric_labels.label_text,
        "resource_type": coalesce(_RESOURCE["type"].string, "''"),
        "resource_labels": resource_labels.label_text,
        **{
            name: coalesce(resource_labels[key].filled, metric_labels[key].filled)
            for name, key in SERVICE_LABELS.items()
        },
        "resource_attributes": resource_attributes(
            "project", _RESOURCE["type"].string, resource_labels.members_json
        ),
        "metric_attributes": metric_attributes(
            coalesce(metric_labels.members_json, "'{}'"),
            coalesce(RECORD["metricKind"].string, "''"),
            coalesce(RECORD["valueType"].string, "''"),
            {name: quote(value) for name, value in aggregation.items()},
        ),
        "points": _parse_points(),
    }
    return RecordFormat(
        _SHAPE,
        fields,
        verbatim=("resource_attributes", "metric_attributes"),
        copies_numbers=f"{resource_labels.has_non_strings} OR {metric_labels.has_non_strings}",
    )


def parse_series_fields(
    raw: DataFrame,
    *fields: str,
    column: str = "series",
    aggregation: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace the JSON ``column`` with the requested fields, returning one row per well-formed record.

    Each field must be in :data:`SERIES_COLUMNS` or :data:`SERIES_KEY`, or be ``metric_kind`` or ``points``.
    ``resource_attributes`` requires a ``project`` column in ``raw``.
    """
    return _series_format(aggregation or {}).values(raw, column, dict.fromkeys(fields))


def label_map(label_text: str) -> str:
    """Build an expression that parses a JSON label column, such as ``metric_labels``, into a map."""
    return f"from_json({label_text}, 'MAP<STRING, STRING>')"


def series_service_expr(column: str) -> str:
    """Build an expression that derives a :data:`SERVICE_LABELS` column from the labels in the series key."""
    label_values = (
        f"{label_map(labels)}[{quote(SERVICE_LABELS[column])}]"
        for labels in ("resource_labels", "metric_labels")
    )
    return coalesce(*map(non_empty, label_values))


def filter_by_metric(
    raw: DataFrame, metric_type: str, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Filter raw records by metric type and metric ``labels`` without parsing their points."""
    candidates_df = raw.where(may_contain("series", metric_type))
    headers_df = parse_series_fields(
        candidates_df, "series", "name", *(["metric_labels"] if labels else [])
    )
    labels_expr = label_map("metric_labels")
    label_filters = (
        f"{labels_expr}[{quote(key)}] = {quote(value)}"
        for key, value in (labels or {}).items()
    )
    return headers_df.where(
        " AND ".join([f"name = {quote(metric_type)}", *label_filters])
    ).select(*raw.columns)


def validate_series(
    raw: DataFrame,
    *fields: str,
    column: str = "series",
    aggregation: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return every record with its ``name``, ``points``, requested fields and rejection ``reason`` (null if valid).

    One invalid point rejects the whole record, because a series with unknown gaps is worse than a missing series.
    """
    return _with_rejection_reason(
        parse_series_fields(
            raw, *_VALIDATION_FIELDS, *fields, column=column, aggregation=aggregation
        )
    )


def validate_series_items(
    items_df: DataFrame, column: str, aggregation: Mapping[str, str]
) -> DataFrame:
    """Validate the items of an already parsed page like :func:`validate_series`, with all :data:`SERIES_COLUMNS`."""
    fields = dict.fromkeys([*_VALIDATION_FIELDS, *SERIES_COLUMNS])
    return _with_rejection_reason(
        extend_without_pushdown(
            _series_format(aggregation).of_items(items_df, column, fields),
            points="points",
        )
    )


def _with_rejection_reason(records_df: DataFrame) -> DataFrame:
    rejection_rules = {
        "broken": "broken",
        "metric_type": "name IS NULL",
        "points": "points IS NULL",
        "end_time": "exists(points, _p -> _p.time_unix_nano IS NULL)",
        "start_time": "exists(points, _p -> _p.has_start AND _p.start_time_unix_nano IS NULL)",
        "value": "exists(points, _p -> _p.int_value IS NULL AND _p.double_value IS NULL)",
    }
    return extend_without_pushdown(
        records_df, reason=first_match(rejection_rules)
    ).drop("broken")


def explode_points(records_df: DataFrame) -> DataFrame:
    """Explode ``points`` into one row per point, with its ``position``, timestamps and value."""
    passthrough_cols = [
        identifier(name) for name in records_df.columns if name != "points"
    ]
    point_cols = [
        f"_point.{name}"
        for name in (
            "time_unix_nano",
            "start_time_unix_nano",
            "int_value",
            "double_value",
        )
    ]
    return records_df.selectExpr(
        *passthrough_cols, "posexplode(points) AS (position, _point)"
    ).selectExpr(*passthrough_cols, "position", *point_cols)


def repartition_records(records_df: DataFrame) -> DataFrame:
    """Materialize parsed records and repartition them so that each task can sort its points in memory.

    Every point repeats its record's labels, so exploding can grow a file split a hundredfold. Records are shuffled
    before exploding, so their labels are shuffled only once.
    """
    return _partition_by_size(records_df)[0].drop("_share")


def _partition_by_size(records_df: DataFrame) -> tuple[DataFrame, int | None]:
    """Return the materialized records and, if several tasks are needed, the task count (one ``_share`` per task)."""
    stored_df, stats = write_and_measure(
        records_df,
        size=f"sum(greatest(size(points), 1) * {estimate_row_bytes(records_df)})",
    )
    if not (num_partitions := compute_sort_task_count(stored_df, stats.size)):
        return stored_df, None
    partition_id = f"int(pmod(xxhash64(_metadata.file_name, _metadata.row_index), {num_partitions}))"
    return (
        extend(stored_df, _share=partition_id).repartitionById(
            num_partitions, "_share"
        ),
        num_partitions,
    )


def as_point_table(points_df: DataFrame) -> DataFrame:
    """Move the 17 metric columns to the end in schema order, filling missing ones with nulls."""
    extra_cols = (
        identifier(name) for name in points_df.columns if name not in schemas.METRICS
    )
    return select(
        points_df,
        *extra_cols,
        **schemas.fill_missing_columns(
            schemas.METRICS, {name: name for name in points_df.columns}
        ),
    )


def normalize_metrics(
    raw: DataFrame, column: str = "series", quarantine: str | None = None
) -> DataFrame:
    """Flatten the JSON ``column`` into one row per point, with its ``position`` and the 17 metric columns.

    An invalid record fails the job unless a ``quarantine`` directory is given.
    """
    validated_df = validate_series(raw, *SERIES_COLUMNS, column, column=column)
    return as_point_table(
        explode_points(
            get_valid_rows(validated_df, "time series", quarantine, *raw.columns).drop(
                column
            )
        )
    )


def validate_keyed_series(raw: DataFrame, *fields: str) -> DataFrame:
    """Run :func:`validate_series`, including each record's series key and ``metric_kind``."""
    return validate_series(raw, *SERIES_KEY[1:], "metric_kind", *fields)


def explode_valid_points(records_df: DataFrame) -> DataFrame:
    """Explode the points of validated records that have no rejection ``reason``."""
    return explode_points(records_df.where("reason IS NULL").drop("reason"))


def get_series_key_columns(points_df: DataFrame) -> tuple[str, ...]:
    """Return the columns that identify a series in ``points_df``: the full series key or its surrogate ID."""
    return SERIES_KEY if "metric_labels" in points_df.columns else (SERIES_ID,)


def dedupe_points(points_df: DataFrame) -> DataFrame:
    """Keep the latest point per series and timestamp. Polls overlap, and a later poll may correct a value."""
    return last_per_key(
        points_df, ["time_unix_nano", *get_series_key_columns(points_df)], POLL_ORDER
    )


def extract_distinct_points(records_df: DataFrame) -> DataFrame:
    """Explode valid records and apply :func:`dedupe_points` in size-bounded tasks; see :func:`repartition_records`.

    Each task deduplicates locally first, so it shuffles only one row per point regardless of the number of duplicates.
    """
    records_df, num_partitions = _partition_by_size(records_df)
    points_df = explode_points(records_df)
    key_cols = ["time_unix_nano", *get_series_key_columns(records_df)]
    if num_partitions:
        points_df = (
            last_per_key(points_df, [*key_cols, "_share"], POLL_ORDER)
            .drop("_share")
            .repartition(num_partitions, *key_cols)
        )
    return dedupe_points(points_df)


def parse_distinct_points(raw: DataFrame) -> DataFrame:
    """Apply :func:`extract_distinct_points` to the valid raw records, keeping their series key and ``metric_kind``."""
    return extract_distinct_points(
        validate_keyed_series(raw).where("reason IS NULL").drop("reason")
    )


def extract_samples(raw: DataFrame, metric_type: str | None = None) -> DataFrame:
    """Return the deduplicated, finite values per series and timestamp, optionally for a single metric.

    The output columns are the series key, ``metric_kind``, ``time_unix_nano``, ``start_time_unix_nano`` and ``value``.
    """
    return _select_finite_values(
        parse_distinct_points(
            raw if metric_type is None else filter_by_metric(raw, metric_type)
        )
    )


def summarize_samples(
    raw: DataFrame, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``summarize(extract_samples(raw))`` without sorting and shuffling the labels with every point.

    ``summarize`` receives samples keyed by :data:`SERIES_ID` instead of the series key, and must preserve that column.
    The full key is joined back onto its result. The parsed records are materialized so the JSON is parsed only once.
    """
    records_df = write_table(
        extend(
            validate_keyed_series(raw).where("reason IS NULL"),
            **{SERIES_ID: _SERIES_DIGEST},
        )
    )
    summary_df = summarize(
        _select_finite_values(
            dedupe_points(explode_points(records_df.drop("reason", *SERIES_KEY)))
        )
    )
    keyed_df = lookup_join(
        summary_df, records_df.select(SERIES_ID, *SERIES_KEY).distinct(), [SERIES_ID]
    )
    return keyed_df.select(
        *SERIES_KEY, *map(identifier, summary_df.drop(SERIES_ID).columns)
    )


def with_series_key(points_df: DataFrame) -> DataFrame:
    """Add the series key and ``metric_kind`` to a 17-column point table by parsing its attribute columns."""
    resource = Json("_resource")
    metric = Json("_metric")
    resource_shape = {
        **values("gcp.project", RESOURCE_TYPE_ATTRIBUTE),
        "resource.labels": OBJECT,
    }
    parsed_df = parse_objects(
        points_df, "resource_attributes", resource_shape, resource.sql
    )
    parsed_df = parse_objects(
        parsed_df,
        "metric_attributes",
        {"metric.labels": OBJECT, "metricKind": VALUE},
        metric.sql,
    )
    keyed_df = extend(
        parsed_df,
        project=coalesce(resource["gcp.project"].string, "''"),
        metric_labels=metric["metric.labels"].label_text,
        resource_type=coalesce(resource[RESOURCE_TYPE_ATTRIBUTE].string, "''"),
        resource_labels=resource["resource.labels"].label_text,
        metric_kind=metric["metricKind"].filled,
    )
    return keyed_df.drop(resource.sql, metric.sql)


def extract_table_samples(points_df: DataFrame) -> DataFrame:
    """Like :func:`extract_samples`, but for a point table (e.g. from a live read). Duplicates keep the highest value."""
    key_cols = ["time_unix_nano", *SERIES_KEY]
    keyed_df = with_series_key(points_df).select(
        *key_cols, "metric_kind", "start_time_unix_nano", "int_value", "double_value"
    )
    return _select_finite_values(
        last_per_key(keyed_df, key_cols, ["int_value", "double_value"])
    )


def _select_finite_values(points_df: DataFrame) -> DataFrame:
    passthrough_cols = (
        *get_series_key_columns(points_df),
        "metric_kind",
        "time_unix_nano",
        "start_time_unix_nano",
    )
    return select(
        points_df,
        *passthrough_cols,
        value="coalesce(CAST(int_value AS DOUBLE), double_value)",
    ).where(is_finite("value"))


def is_finite(value: str) -> str:
    """Build a predicate for finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"(abs({value}) < double('inf'))"
