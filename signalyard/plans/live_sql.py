"""DuckDB SQL equivalents of the jobs in :mod:`signalyard.plans.live`, including the expected request parameters."""

from signalyard.plans.live import SEARCH_COLUMNS, SEARCHES
from signalyard.plans.reading_sql import SCAN_STEPS, SCANNED_POINTS, select_page_records
from signalyard.plans.settings import FLEET_METRICS
from signalyard.plans.terms_sql import (
    LOG_COLUMNS,
    METRIC_COLUMNS,
    build_entries_cte,
    build_query,
)

_SCANNED_ENTRIES = f"{SCAN_STEPS}, {build_entries_cte(select_page_records('entries'))}"

SQL_LIVE_LOGS = build_query(
    _SCANNED_ENTRIES,
    f"""SELECT scan_id, project, ['projects/' || project] AS sent_resource_names,
        '(severity >= WARNING OR resource.labels.project_id = "' || project
            || '") AND timestamp >= "2024-01-29T00:00:00Z"' AS sent_filter,
        'timestamp desc' AS sent_order_by, 1000 AS sent_page_size, {LOG_COLUMNS}
    FROM entries""",
)

SQL_LIVE_METRICS = build_query(
    SCANNED_POINTS,
    """aggregated AS (
    SELECT * REPLACE (left(metric_attributes, -1) || ',"alignmentPeriod":"180s","perSeriesAligner":"ALIGN_MAX"'
        || ',"crossSeriesReducer":"REDUCE_SUM"}' AS metric_attributes)
    FROM scanned_points)""",
    f"""SELECT scan_id, project, [
        'aggregation.alignmentPeriod=180s', 'aggregation.crossSeriesReducer=REDUCE_SUM',
        'aggregation.groupByFields=metric.labels."service.name"', 'aggregation.groupByFields=resource.type',
        'aggregation.perSeriesAligner=ALIGN_MAX', 'filter={FLEET_METRICS}', 'interval.endTime=2024-01-31T00:00:00Z',
        'interval.startTime=2024-01-29T00:00:00Z', 'pageSize=10000', 'view=FULL'] AS sent_parameters, {METRIC_COLUMNS}
    FROM aggregated""",
)

_SEARCH_RESULTS = " UNION ALL ".join(
    f"SELECT '{name}' AS selection, * FROM entries WHERE {condition}"
    for name, condition in SEARCHES.items()
)

LIVE_CATALOG_SEARCH = build_query(
    _SCANNED_ENTRIES,
    f"""SELECT selection, if(selection = 'errors', ['CRITICAL', 'ERROR'], NULL) AS sent_severities,
        if(selection = 'window', '2024-01-29T06:00:00Z', NULL) AS sent_from,
        if(selection = 'window', '2024-01-30T20:00:01Z', NULL) AS sent_to, {", ".join(SEARCH_COLUMNS)}
    FROM ({_SEARCH_RESULTS})""",
)
