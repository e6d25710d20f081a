"""Telemetry profiling: resource inventory, log attribute statistics and metric label cardinality."""

from pyspark.sql import DataFrame

from signalyard.functions.sql import aggregate, extend, select, struct
from signalyard.operators.alerts import IS_OPEN
from signalyard.operators.attributes import explode_attributes
from signalyard.operators.joins import lookup_join
from signalyard.operators.metrics import SERIES_KEY, label_map
from signalyard.operators.records import resource_key
from signalyard.operators.union import union_all
from signalyard.workspace import write_table


def build_resource_inventory(
    entries: DataFrame, samples: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Return each resource's log entry, series and incident counts, with its first-seen and last-seen times.

    ``entries`` and ``incidents`` must have the columns ``resource_key``, ``resource_type`` and ``service_name``.
    """
    id_cols = ("resource_key", "resource_type", "service_name")
    series = aggregate(
        samples,
        SERIES_KEY,
        first_sample="min(time_unix_nano)",
        last_sample="max(time_unix_nano)",
    )
    series = extend(
        series, resource_key=resource_key("resource_type", "resource_labels")
    )
    logs = select(entries, *id_cols, "time_unix_nano", entry="1")
    alerts = select(incidents, *id_cols, open=IS_OPEN)
    signals = union_all([logs, series, alerts])
    agg_exprs = {
        "entries": "count(entry)",
        "series": "count(last_sample)",
        "incidents": "count(open)",
        "open_incidents": "count_if(open)",
        "services": "sort_array(collect_set(nullif(service_name, '')))",
        "first_seen_unix_nano": "least(min(time_unix_nano), min(first_sample))",
        "last_log_unix_nano": "max(time_unix_nano)",
        "last_sample_unix_nano": "max(last_sample)",
    }
    resources = aggregate(
        signals.where("resource_key IS NOT NULL"),
        ["resource_key", "resource_type"],
        **agg_exprs,
    )
    labels_expr = "left(resource_key, length(resource_key) - length(resource_type)) AS resource_labels"
    return resources.selectExpr("resource_type", labels_expr, *agg_exprs)


def profile_attributes(entries: DataFrame) -> DataFrame:
    """Profile each ``log_attributes`` key per service: frequency, JSON types, and first-seen and last-seen times.

    ``main_type`` is the most frequent non-null type; ``conflicting_entries`` counts entries with other non-null types.
    """
    exploded = explode_attributes(entries, "log_attributes", outer=True)
    time_aggs = {
        "first_time_unix_nano": "min(time_unix_nano)",
        "last_time_unix_nano": "max(time_unix_nano)",
    }
    # Count each entry once in its service's total, using its first attribute row (or null row if it has no attributes).
    count_aggs = {
        "entries": "count(*)",
        "leading": "count_if(nvl(attribute_position, 0) = 0)",
    }
    by_type = write_table(
        aggregate(
            exploded,
            ["service_name", "attribute", "json_type"],
            **count_aggs,
            **time_aggs,
        )
    )
    by_type = extend(
        by_type,
        service="struct(service_name)",
        valued="IF(json_type = 'null', 0, entries)",
    )
    profiles = aggregate(
        by_type.where("attribute IS NOT NULL"),
        ["service", "attribute"],
        entries="sum(entries)",
        json_types="sort_array(collect_list(json_type))",
        main_type="min_by(json_type, struct(-valued, json_type))",
        conflicting_entries="sum(valued) - max(valued)",
        first_time_unix_nano="min(first_time_unix_nano)",
        last_time_unix_nano="max(last_time_unix_nano)",
    )
    return lookup_join(
        profiles, aggregate(by_type, ["service"], total="sum(`leading`)"), ["service"]
    ).selectExpr(
        *("service.service_name", "attribute", "entries", "entries / total AS share"),
        *("json_types", "main_type", "conflicting_entries", *time_aggs),
    )


def compute_label_cardinality(samples: DataFrame) -> DataFrame:
    """Compute each label's cardinality per project and metric, and the series count if only that label were dropped."""
    metric_cols = ["project", "name"]
    label_cols = ["project", "name", "side", "label_key"]
    series = write_table(samples.select(*SERIES_KEY).distinct())
    without_label = union_all(
        _drop_each_label(series, label_type) for label_type in ("metric", "resource")
    )

    # Dropping a label can produce the key of an existing series that never had it; avoid counting that series twice.
    new_series = (
        without_label.drop("value")
        .distinct()
        .join(series, list(SERIES_KEY), "left_anti")
    )
    value_counts = aggregate(without_label, [*label_cols, "value"], holders="count(*)")
    sort_key = struct({"rank": "-holders", "value": "value"})
    label_stats = aggregate(
        union_all([value_counts, select(new_series, *label_cols, remainder="1")]),
        label_cols,
        labelled_series="sum(holders)",
        distinct_values="count(holders)",
        top_value=f"min(IF(holders IS NULL, NULL, {sort_key})).value",
        top_value_series="max(holders)",
        remainders="count(remainder)",
    )
    return lookup_join(
        label_stats, aggregate(series, metric_cols, series="count(*)"), metric_cols
    ).selectExpr(
        *label_cols,
        *(
            "series",
            "labelled_series",
            "distinct_values",
            "top_value",
            "top_value_series",
        ),
        "series - labelled_series + remainders AS series_if_dropped",
    )


def _drop_each_label(series: DataFrame, label_type: str) -> DataFrame:
    labels = label_map(f"{label_type}_labels")
    df = series.selectExpr(
        "*", f"'{label_type}' AS side", f"explode({labels}) AS (label_key, value)"
    )
    return extend(
        df,
        **{
            f"{label_type}_labels": f"to_json(map_filter({labels}, (_key, _value) -> _key <> label_key))"
        },
    )
