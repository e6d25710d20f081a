"""DuckDB batch queries that compute the final state of the jobs in :mod:`signalyard.plans.streams`."""

from signalyard.plans.terms_sql import (
    DISTINCT_ENTRIES,
    ENTRIES,
    OUTGOING_ENTRIES,
    OUTGOING_POINTS,
    POINTS,
    SECOND,
    SERIES_KEY,
    STATUS,
    floor_to_multiple,
    build_query,
    timestamp,
    null_if_rejected,
)

_FIVE_MINUTES = 300 * SECOND

# Which duplicate the stream keeps depends on arrival order, so select only columns that match across duplicates.
STREAM_LOGS = build_query(
    DISTINCT_ENTRIES, "SELECT parent, insert_id, time_unix_nano FROM distinct_entries"
)

STREAM_ERROR_COUNTS = build_query(
    ENTRIES,
    f"""SELECT parent, service_name, {timestamp("time_unix_nano", _FIVE_MINUTES)} AS window_start, count(*) AS entries,
        count(*) FILTER (severity_number >= 17) AS errors
    FROM entries WHERE time_unix_nano IS NOT NULL GROUP BY ALL""",
)

STREAM_ERROR_BURSTS = build_query(
    ENTRIES,
    f"""marked AS (
    SELECT *, coarse - lag(coarse) OVER (PARTITION BY parent, service_name ORDER BY coarse) > {_FIVE_MINUTES} AS breaks
    FROM (SELECT parent, service_name, time_unix_nano, {floor_to_multiple("time_unix_nano", 1000)} AS coarse FROM entries
        WHERE severity_number >= 17 AND time_unix_nano IS NOT NULL))""",
    """SELECT parent, service_name, min(time_unix_nano) AS start_time_unix_nano,
        max(time_unix_nano) AS end_time_unix_nano, count(*) AS errors
    FROM (
        SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY parent, service_name ORDER BY coarse) AS run FROM marked)
    GROUP BY parent, service_name, run HAVING count(*) >= 3""",
)

STREAM_LATEST_POINTS = build_query(
    POINTS,
    f"""SELECT {SERIES_KEY}, time_unix_nano, int_value, double_value, record_id FROM points
    QUALIFY row_number() OVER (
        PARTITION BY {SERIES_KEY} ORDER BY time_unix_nano DESC, fetched_at DESC, record_id DESC, position) = 1""",
)

STREAM_EXPORT_LOGS = build_query(
    OUTGOING_ENTRIES,
    f"""SELECT DISTINCT row_id, {STATUS}, reason, {null_if_rejected("log_name", "entry_time", "severity")}
    FROM checked_entries""",
)

STREAM_EXPORT_METRICS = build_query(
    OUTGOING_POINTS,
    f"""SELECT point_id, {STATUS}, reason, {null_if_rejected("metric_type", "metric_labels", "end_time")}
    FROM checked_points""",
)
