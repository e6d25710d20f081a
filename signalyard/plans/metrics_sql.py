"""DuckDB SQL equivalents of the jobs in :mod:`signalyard.plans.metrics`."""

from signalyard.plans.settings import (
    CPU_METRIC,
    DISK_METRIC,
    LAST_DAY_START,
    NOW,
    REQUEST_METRIC,
)
from signalyard.plans.terms_sql import (
    ENTRIES,
    METRIC_COLUMNS,
    POINTS,
    SAMPLES,
    SECOND,
    SERIES_KEY,
    period_end,
    build_query,
)

_FIFTEEN_MINUTES = 900 * SECOND
_HOUR_END = period_end("time_unix_nano", 3600 * SECOND)
_SERIES_TIME_WINDOW = f"(PARTITION BY {SERIES_KEY} ORDER BY time_unix_nano)"


def build_increases_cte(samples: str) -> str:
    """Build the ``increases`` CTE: the hourly ``delta`` and ``rate`` of each counter in the table ``samples``."""
    return f"""increases AS (
    SELECT {SERIES_KEY}, hour_end AS time_unix_nano, sum(increase) AS delta, sum(increase) / 3600 AS rate
    FROM (
        SELECT {SERIES_KEY}, {_HOUR_END} AS hour_end, value AS increase FROM {samples} WHERE metric_kind = 'DELTA'
        UNION ALL
        SELECT {SERIES_KEY}, {_HOUR_END},
            if(lag(start_time_unix_nano) OVER earlier IS DISTINCT FROM start_time_unix_nano,
                value, value - lag(value) OVER earlier)
        FROM {samples} WHERE metric_kind = 'CUMULATIVE'
        WINDOW earlier AS {_SERIES_TIME_WINDOW} QUALIFY row_number() OVER earlier > 1)
    GROUP BY ALL)"""


_INCREASES = f"{SAMPLES}, {build_increases_cte('samples')}"

METRIC_SERIES_ATTRIBUTES = build_query(
    POINTS,
    """SELECT record_id, service_name, service_namespace, service_instance_id, resource_attributes, metric_attributes
    FROM series""",
)

INVALID_SERIES = build_query(
    POINTS,
    """SELECT record_id, raw.project, name,
        CASE WHEN parsed.project IS NULL THEN 'broken' WHEN name IS NULL THEN 'metric_type'
            WHEN listed IS NULL OR len([p FOR p IN listed IF json_type(p) NOT IN ('OBJECT', 'NULL')]) > 0 THEN 'points'
            ELSE flaw END AS reason
    FROM metric_series AS raw
    LEFT JOIN series AS parsed USING (record_id)
    LEFT JOIN (SELECT record_id, min(flaw) AS flaw FROM all_points GROUP BY record_id) USING (record_id)
    WHERE reason IS NOT NULL""",
)

SELECT_SERIES = build_query(
    POINTS,
    f"""SELECT record_id, position, project, service_name, start_time_unix_nano, time_unix_nano, int_value, double_value
    FROM points WHERE name = '{REQUEST_METRIC}' AND (metric_labels ->> 'response_class') = '5xx'
        AND time_unix_nano BETWEEN {NOW - _FIFTEEN_MINUTES} AND {NOW}""",
)

ALIGN_SERIES = build_query(
    SAMPLES,
    f"""SELECT {SERIES_KEY}, hour_end AS time_unix_nano, avg(value) AS mean_value, sum(value) AS sum_value,
        min(value) AS min_value, max(value) AS max_value, count(*) AS sample_count,
        arg_max(value, sampled_at) AS last_value
    FROM (SELECT {SERIES_KEY}, value, time_unix_nano AS sampled_at, {_HOUR_END} AS hour_end FROM samples) GROUP BY ALL""",
)

ALIGN_COUNTERS = build_query(_INCREASES, "SELECT * FROM increases")

REDUCE_SERIES = build_query(
    SAMPLES,
    f"""SELECT project, name, metric_labels ->> '$."service.name"' AS service_label, hour_end AS time_unix_nano,
        avg(mean) AS mean_value, sum(mean) AS sum_value, min(mean) AS min_value, max(mean) AS max_value,
        count(*) AS series_count
    FROM (SELECT {SERIES_KEY}, {_HOUR_END} AS hour_end, avg(value) AS mean FROM samples GROUP BY ALL) GROUP BY ALL""",
)

REQUEST_RATE_POINTS = build_query(
    _INCREASES,
    f"""SELECT {METRIC_COLUMNS} FROM (
        SELECT *, NULL::BIGINT AS start_time_unix_nano, NULL::VARCHAR AS unit, NULL::BIGINT AS int_value,
            nullif(service, '') AS service_name, NULL::VARCHAR AS service_namespace,
            NULL::VARCHAR AS service_instance_id,
            json_object('cloud.provider', 'gcp', 'gcp.project', project)::VARCHAR AS resource_attributes,
            '{{"metric.labels":{{'
                || concat_ws(',', '"response_class":' || to_json(class), '"service.name":' || to_json(service))
                || '}},"metricKind":"GAUGE","valueType":"DOUBLE","alignmentPeriod":"3600s",'
                || '"perSeriesAligner":"ALIGN_RATE","crossSeriesReducer":"REDUCE_SUM"}}' AS metric_attributes
        FROM (
            SELECT project, name, time_unix_nano, metric_labels ->> '$."service.name"' AS service,
                metric_labels ->> 'response_class' AS class, sum(rate) AS double_value
            FROM increases WHERE name = '{REQUEST_METRIC}' GROUP BY ALL))""",
)

METRIC_GAPS = build_query(
    SAMPLES,
    f"""SELECT *, (coalesce(next_time_unix_nano, {NOW}) - last_time_unix_nano) / 1e9 AS gap_seconds
    FROM (
        SELECT {SERIES_KEY}, time_unix_nano AS last_time_unix_nano,
            lead(time_unix_nano) OVER {_SERIES_TIME_WINDOW} AS next_time_unix_nano
        FROM samples WHERE time_unix_nano <= {NOW})
    WHERE coalesce(next_time_unix_nano, {NOW}) - last_time_unix_nano > {_FIFTEEN_MINUTES}""",
)

THRESHOLD_EPISODES = build_query(
    SAMPLES,
    f"""marked AS (
    SELECT *, value <= 0.8 OR time_unix_nano - lag(time_unix_nano) OVER {_SERIES_TIME_WINDOW} > {_FIFTEEN_MINUTES} AS breaks
    FROM samples WHERE name = '{CPU_METRIC}')""",
    f"""SELECT {SERIES_KEY}, min(time_unix_nano) AS start_time_unix_nano, max(time_unix_nano) AS end_time_unix_nano,
        count(*) AS samples, max(value) AS peak
    FROM (SELECT *, count(*) FILTER (breaks) OVER {_SERIES_TIME_WINDOW} AS run FROM marked)
    WHERE value > 0.8 GROUP BY {SERIES_KEY}, run HAVING max(time_unix_nano) - min(time_unix_nano) >= {600 * SECOND}""",
)

METRIC_ANOMALIES = build_query(
    SAMPLES,
    f"""normal AS (
    SELECT {SERIES_KEY}, baseline, median(abs(value - baseline)) AS spread
    FROM (
        SELECT *, median(value) OVER (PARTITION BY {SERIES_KEY}) AS baseline FROM samples
        WHERE metric_kind = 'GAUGE' AND time_unix_nano < {LAST_DAY_START})
    GROUP BY ALL HAVING count(*) >= 12 AND spread > 0)""",
    f"""SELECT {SERIES_KEY}, time_unix_nano, value, baseline, spread, 0.6745 * (value - baseline) / spread AS score
    FROM samples JOIN normal USING ({SERIES_KEY})
    WHERE metric_kind = 'GAUGE' AND time_unix_nano >= {LAST_DAY_START} AND abs(score) > 3.5""",
)

DISK_FILL_FORECAST = build_query(
    SAMPLES,
    f"""SELECT {SERIES_KEY}, count(*) AS samples, covar_pop(value, hours) / var_pop(hours) AS slope_per_hour,
        avg(value) - slope_per_hour * avg(hours) AS level_now,
        if(slope_per_hour > 0.000001, greatest((1 - level_now) / slope_per_hour, 0), NULL) AS hours_to_full
    FROM (SELECT *, (time_unix_nano - {NOW}) / 3.6e12 AS hours FROM samples WHERE name = '{DISK_METRIC}')
    GROUP BY {SERIES_KEY} HAVING count(*) >= 6""",
)

ERRORS_WITH_CPU = build_query(
    ENTRIES,
    SAMPLES,
    f"""SELECT entry_id, entries.time_unix_nano, entries.service_name, cpu.time_unix_nano AS cpu_time_unix_nano,
        cpu.value AS cpu_utilization
    FROM entries
    LEFT JOIN (SELECT * FROM samples WHERE name = '{CPU_METRIC}') AS cpu
        ON cpu.resource_type = entries.resource_type AND cpu.resource_labels = entries.resource_labels
        AND cpu.time_unix_nano BETWEEN entries.time_unix_nano - {_FIFTEEN_MINUTES} AND entries.time_unix_nano
    WHERE severity_number >= 17 AND entries.time_unix_nano IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY cpu.time_unix_nano DESC, cpu.value DESC) = 1""",
)
