"""Derived metric tables for export: log counts, downsampled gauges and copies of polled series."""

from pyspark.sql import DataFrame

from signalyard.functions.json import fields_to_json
from signalyard.functions.severity import canonical_severity
from signalyard.functions.sql import aggregate, extend, quote, select
from signalyard.functions.time import period_end
from signalyard.operators.filters import between
from signalyard.operators.logs import LABEL_PREFIX, distinct_entries
from signalyard.operators.metrics import label_map
from signalyard.sinks.points import EXPORT_SERIES_KEY, MAX_AGE, MAX_FUTURE_SKEW


def with_label_attributes(points_df: DataFrame) -> DataFrame:
    """Add the two attribute columns an export needs to preserve ``metric_labels`` and ``resource_labels``.

    The point table nests its labels, but an export expects them flat. To preserve them, pass the table through
    :func:`signalyard.operators.metrics.with_series_key` and then this function before exporting it.
    """
    return extend(
        points_df,
        metric_attributes="metric_labels",
        resource_attributes=_prefix_label_keys("resource_labels"),
    )


def _prefix_label_keys(labels_json: str) -> str:
    return f"to_json(transform_keys({label_map(labels_json)}, (_key, _value) -> concat({quote(LABEL_PREFIX)}, _key)))"


def count_entries(raw_df: DataFrame, metric_name: str, period: int) -> DataFrame:
    """Count distinct log entries per parent, service, severity and period, as DELTA points."""
    entries_df = distinct_entries(raw_df, "service_name", "severity_text").where(
        "time_unix_nano IS NOT NULL"
    )
    keyed_df = select(
        entries_df,
        "parent",
        service_name="nullif(service_name, '')",
        severity=canonical_severity("severity_text"),
        time_unix_nano=period_end("time_unix_nano", period),
    )
    return select(
        aggregate(keyed_df, keyed_df.columns, int_value="count(*)"),
        *("service_name", "time_unix_nano", "int_value"),
        name=quote(metric_name),
        metric_kind="'DELTA'",
        start_time_unix_nano=f"try_subtract(time_unix_nano, {period})",
        metric_attributes=fields_to_json({"parent": "parent", "severity": "severity"}),
    )


def roll_up_gauges(points_df: DataFrame, period: int, now: int) -> DataFrame:
    """Average prepared gauge points per series and period, for the periods that the service still accepts."""
    gauges_df = extend(
        points_df.where("metric_kind = 'GAUGE'"),
        time_unix_nano=period_end("time_unix_nano", period),
    )
    means_df = aggregate(
        between(gauges_df, now - MAX_AGE, now + MAX_FUTURE_SKEW),
        [*EXPORT_SERIES_KEY, "time_unix_nano"],
        double_value="avg(coalesce(double_value, CAST(int64_value AS DOUBLE)))",
        source_points="count(*)",
    )
    # These labels were already mapped by an export, so prefix them to pass through the next one unchanged.
    return extend(
        means_df,
        metric_attributes=_prefix_label_keys("metric_labels"),
        resource_attributes=_prefix_label_keys("resource_labels"),
    )
