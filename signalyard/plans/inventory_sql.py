"""DuckDB SQL equivalents of the jobs in :mod:`signalyard.plans.inventory`."""

from signalyard.plans.terms_sql import (
    CURRENT_INCIDENTS,
    DISTINCT_ENTRIES,
    SAMPLES,
    SERIES_KEY,
    build_query,
    string_members,
)

RESOURCE_INVENTORY = build_query(
    DISTINCT_ENTRIES,
    SAMPLES,
    CURRENT_INCIDENTS,
    f"""SELECT resource_type, resource_labels, count(entry_id) AS entries, count(DISTINCT series_key) AS series,
        count(alert_name) AS incidents, count(*) FILTER (is_open) AS open_incidents,
        list_sort(list_distinct(list(nullif(service_name, '')))) AS services,
        min(coalesce(logged, sampled)) AS first_seen_unix_nano, max(logged) AS last_log_unix_nano,
        max(sampled) AS last_sample_unix_nano
    FROM (
        SELECT resource_type, resource_labels, entry_id, service_name, time_unix_nano AS logged FROM distinct_entries
        UNION ALL BY NAME
        SELECT resource_type, resource_labels, [{SERIES_KEY}] AS series_key, time_unix_nano AS sampled FROM samples
        UNION ALL BY NAME
        SELECT resource_type, sorted_resource_labels AS resource_labels, alert_name, service_name, is_open
        FROM current_incidents)
    WHERE resource_type <> '' GROUP BY ALL""",
)

LOG_SCHEMA_PROFILE = build_query(
    DISTINCT_ENTRIES,
    """typed AS (
    SELECT *, pair.key AS attribute, CASE WHEN json_type(pair.value) = 'VARCHAR' THEN 'string'
            WHEN json_type(pair.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(pair.value)) END AS kind,
        count(*) OVER (PARTITION BY service_name, attribute, kind) AS of_kind
    FROM (
        SELECT service_name, time_unix_nano, total, unnest(log_pairs) AS pair
        FROM (SELECT *, count(*) OVER (PARTITION BY service_name) AS total FROM distinct_entries)))""",
    """SELECT service_name, attribute, count(*) AS entries, count(*) / min(total) AS share,
        list_sort(list(DISTINCT kind)) AS json_types, main AS main_type,
        count(*) FILTER (kind NOT IN (main, 'null')) AS conflicting_entries,
        min(time_unix_nano) AS first_time_unix_nano, max(time_unix_nano) AS last_time_unix_nano
    FROM (
        SELECT *, first(kind) OVER (PARTITION BY service_name, attribute ORDER BY kind = 'null', -of_kind, kind) AS main
        FROM typed)
    GROUP BY ALL""",
)

METRIC_LABEL_CARDINALITY = build_query(
    SAMPLES,
    f"""sides AS (
    SELECT project, name, resource_type, unnest(['metric', 'resource']) AS side,
        unnest([{string_members("metric_labels")}, {string_members("resource_labels")}]) AS labels,
        unnest([resource_labels, metric_labels]) AS other_side
    FROM (SELECT DISTINCT {SERIES_KEY} FROM samples))""",
    """compared AS (
    SELECT *, [l.value FOR l IN labels IF l.key = label_key][1] AS held,
        count(held) OVER (PARTITION BY project, name, side, label_key, held) AS holders
    FROM sides JOIN (SELECT DISTINCT project, name, side, unnest(labels).key AS label_key FROM sides)
        USING (project, name, side))""",
    """SELECT project, name, side, label_key, count(*) AS series, count(held) AS labelled_series,
        count(DISTINCT held) AS distinct_values, first(held ORDER BY holders DESC, held) AS top_value,
        max(holders) AS top_value_series,
        count(DISTINCT (resource_type, other_side, [l FOR l IN labels IF l.key <> label_key])) AS series_if_dropped
    FROM compared GROUP BY ALL""",
)
