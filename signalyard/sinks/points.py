"""Convert flat metric rows to single-point time series for the monitoring service. This module sends no requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from signalyard.functions import text
from signalyard.functions.json import (
    fields_to_json,
    to_json_string,
    label_text,
    merge_json_objects,
    raw_fields_to_json,
)
from signalyard.functions.sql import (
    aggregate,
    extend,
    extend_without_pushdown,
    first_match,
    identifier,
    is_in,
    quote,
    select,
    struct,
)
from signalyard.functions.time import format_nanos, saturating_add
from signalyard.instants import HOUR, MINUTE, SECOND
from signalyard.operators.joins import lookup_join
from signalyard.operators.logs import LABEL_PREFIX
from signalyard.operators.metrics import SERVICE_LABELS, is_finite
from signalyard.operators.ordered import (
    first_per_key,
    max_before,
    with_running_aggregates,
)
from signalyard.operators.records import fail_on_invalid_rows
from signalyard.sinks import conform
from signalyard.sinks.conform import ATTRIBUTES, RESOURCE, is_malformed
from signalyard.workspace import checkpoint

# Columns that uniquely identify a series at the destination.
EXPORT_SERIES_KEY = ("metric_type", "metric_labels", "resource_type", "resource_labels")

# Service constraints on metric types, kinds and label keys.
_CUSTOM_DOMAIN = "custom.googleapis.com/"
_DOMAIN_PATTERN = r"\A[^/]*\.googleapis\.com/"
_MAX_TYPE_BYTES = 200
_TYPE_ELEMENT_PATTERN = "[A-Za-z0-9][A-Za-z0-9._:-]*+"
_TYPE_PATTERN = f"{_TYPE_ELEMENT_PATTERN}(?:/{_TYPE_ELEMENT_PATTERN})*+"
_KINDS = ("GAUGE", "CUMULATIVE", "DELTA")
_LABEL_KEY_PATTERN = "[a-z][a-z0-9_.]{0,99}"

# Service constraints on point timestamps.
MAX_AGE = 25 * HOUR
MAX_FUTURE_SKEW = 5 * MINUTE
MIN_SPACING = 5 * SECOND

_POINT = struct(
    {
        "interval": struct({"startTime": "start_time", "endTime": "end_time"}),
        "value": struct({"int64Value": "int64_value", "doubleValue": "double_value"}),
    }
)

# SQL expression that serializes a prepared row as a JSON time series.
SERIES_JSON = merge_json_objects(
    raw_fields_to_json(
        {
            "metric": raw_fields_to_json(
                {"type": to_json_string("metric_type"), "labels": "metric_labels"}
            ),
            "resource": conform.RESOURCE_JSON,
        }
    ),
    fields_to_json(
        {
            "metricKind": "metric_kind",
            "valueType": "value_type",
            "unit": "unit",
            "description": "description",
            "points": f"array({_POINT})",
        }
    ),
)


def prepare_points(
    df: DataFrame, project: str, keep: Sequence[str] = (), *, quarantine: bool = False
) -> DataFrame:
    """Validate metric rows and return the ``keep`` columns, the first rejection ``reason`` and the time series fields.

    The fields are :data:`EXPORT_SERIES_KEY`, ``metric_kind``, ``value_type``, ``unit``, ``description``, the end time
    as ``time_unix_nano``, ``start_time`` and ``end_time`` as strings, and ``int64_value`` or ``double_value``. Unlike a
    log entry, a point has no fallback field for nonconforming data, so invalid names are rejected and never rewritten.
    An invalid row fails the job unless ``quarantine`` is set.
    """
    conform.check_project(project)
    if conform.find_column(df, "name", conform.POINT_FIELDS) is None:
        raise ValueError(
            "a metric table needs a column called name, metric_name, metric or metric_type"
        )
    parsed = conform.parse_attributes(
        conform.conform_to_schema(df, conform.POINT_FIELDS, keep), "metric_attributes"
    )

    name = text.trim("name")
    label = struct(
        {
            "key": text.lower(text.remove_prefix("_a.key", LABEL_PREFIX)),
            "value": "_a.value",
        }
    )
    staged = extend(
        parsed,
        _type=f"concat(IF({name} RLIKE {quote(_DOMAIN_PATTERN)}, '', {quote(_CUSTOM_DOMAIN)}), {name})",
        _kind=f"coalesce({text.non_empty(text.upper(text.trim('metric_kind')))}, 'GAUGE')",
        _labels=f"transform({ATTRIBUTES.text_members}, _a -> {label})",
    )
    rejection_rules = {
        "name": f"(octet_length(_type) <= {_MAX_TYPE_BYTES} AND {text.full_match('_type', _TYPE_PATTERN)}) IS NOT TRUE",
        "kind": f"NOT {is_in('_kind', _KINDS)}",
        "value": f"NOT coalesce({is_finite('double_value')}, int_value IS NOT NULL)",
        "end_time": "time_unix_nano IS NULL",
        "start_missing": "_kind <> 'GAUGE' AND start_time_unix_nano IS NULL",
        "start_after_end": "start_time_unix_nano > time_unix_nano",
        "attributes": f"{is_malformed('resource_attributes', RESOURCE)} OR {is_malformed('metric_attributes', ATTRIBUTES)}",
        "label_key": f"exists(_labels, _l -> NOT {text.full_match('_l.key', _LABEL_KEY_PATTERN)})",
    }
    service_labels = conform.column_pairs(
        {label: column for column, label in SERVICE_LABELS.items()}
    )
    prepared = select(
        extend_without_pushdown(staged, reason=first_match(rejection_rules)),
        *map(identifier, keep),
        "reason",
        metric_type="IF(reason = 'name', NULL, _type)",
        metric_labels=label_text(
            f"concat({service_labels}, filter(_labels, _l -> _l.value <> ''))"
        ),
        **conform.monitored_resource(project),
        metric_kind="_kind",
        value_type="IF(double_value IS NULL, 'INT64', 'DOUBLE')",
        unit="unit",
        description="description",
        time_unix_nano="time_unix_nano",
        start_time=f"IF(_kind = 'GAUGE', NULL, {format_nanos('start_time_unix_nano')})",
        end_time=format_nanos("time_unix_nano"),
        int64_value="IF(double_value IS NULL, CAST(int_value AS STRING), NULL)",
        double_value="double_value",
    )
    return prepared if quarantine else fail_on_invalid_rows(prepared, "point", *keep)


def summarize_export_series(points: DataFrame) -> DataFrame:
    """Group prepared points by series and return the point count and the first and last timestamps."""
    return aggregate(
        points,
        EXPORT_SERIES_KEY,
        points="count(*)",
        first_time_unix_nano="min(time_unix_nano)",
        last_time_unix_nano="max(time_unix_nano)",
    )


def audit_points(
    points: DataFrame, now: int, tiebreak_cols: Sequence[str] = ()
) -> DataFrame:
    """Flag prepared points the service would reject: ``too_old``, ``too_new`` or ``too_close`` to the previous one."""
    order_cols = ["time_unix_nano", *tiebreak_cols]
    point_times = points.select(*order_cols, *EXPORT_SERIES_KEY)
    return extend(
        with_running_aggregates(
            point_times,
            EXPORT_SERIES_KEY,
            order_cols,
            previous_time_unix_nano=max_before("time_unix_nano"),
        ),
        too_old=f"time_unix_nano < {now - MAX_AGE}",
        too_new=f"time_unix_nano > {now + MAX_FUTURE_SKEW}",
        too_close=f"time_unix_nano < {saturating_add('previous_time_unix_nano', MIN_SPACING)} IS TRUE",
    )


def infer_metric_descriptors(
    points: DataFrame, tiebreak_cols: Sequence[str] = ()
) -> DataFrame:
    """Infer each metric's descriptor from its first point, as the service would, and count conflicting points."""
    order_cols = ["time_unix_nano", *tiebreak_cols]
    variant_key = [*EXPORT_SERIES_KEY, "metric_kind", "value_type"]
    first_points = first_per_key(
        points.select(*variant_key, "unit", "description", *order_cols),
        variant_key,
        order_cols,
        points="count(*)",
    )
    variants = checkpoint(
        extend(first_points, label_keys="json_object_keys(metric_labels)")
    )

    first_descriptor = f"min_by(struct(metric_kind, value_type, unit, description, label_keys), struct({', '.join(order_cols)}))"
    has_conflict = """metric_kind <> descriptor.metric_kind OR value_type <> descriptor.value_type
        OR size(array_except(label_keys, descriptor.label_keys)) > 0"""
    series = aggregate(
        lookup_join(
            variants,
            aggregate(variants, ["metric_type"], descriptor=first_descriptor),
            ["metric_type"],
        ),
        [*EXPORT_SERIES_KEY, "descriptor"],
        points="sum(points)",
        conflicts=f"sum(IF({has_conflict}, points, 0))",
    )
    totals = {
        "series": "count(*)",
        "points": "sum(points)",
        "conflicting_points": "sum(conflicts)",
    }
    return aggregate(series, ["metric_type", "descriptor"], **totals).select(
        "metric_type", "descriptor.*", *totals
    )
