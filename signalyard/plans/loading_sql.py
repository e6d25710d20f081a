"""DuckDB SQL equivalents of the jobs in :mod:`signalyard.plans.loading`."""

from signalyard.plans.settings import MAIN_PROJECT, NOW
from signalyard.plans.terms_sql import (
    CURRENT_INCIDENTS,
    DISTINCT_ENTRIES,
    ENTRIES,
    LOG_COLUMNS,
    MERGED_POINTS,
    METRIC_COLUMNS,
    POINTS,
    POLICIES,
    SECOND,
    SERIES_KEY,
    build_query,
)

_HOUR = 3600 * SECOND
_POLICY_SETTING_COLUMNS = (
    "display_name, enabled, severity, combiner, condition_count, notification_channels"
)

INGEST_LOG_FILES = build_query(ENTRIES, f"SELECT entry_id, {LOG_COLUMNS} FROM entries")

INGEST_METRIC_SERIES = build_query(
    POINTS, f"SELECT record_id, position, {METRIC_COLUMNS} FROM points"
)

MERGE_LOG_ARCHIVE = build_query(
    DISTINCT_ENTRIES,
    f"SELECT entry_id, parent, insert_id, {LOG_COLUMNS} FROM distinct_entries",
)

MERGE_METRIC_POINTS = build_query(
    MERGED_POINTS,
    f"""SELECT {SERIES_KEY}, time_unix_nano, start_time_unix_nano, metric_kind, int_value, double_value, record_id
    FROM merged_points""",
)

UPSERT_INCIDENTS = build_query(
    CURRENT_INCIDENTS,
    """SELECT alert_name, record_id, project, policy_id, state, is_open, opened_at, closed_at,
        make_timestamp(epoch_us(first_polled_at)) AS first_polled_at,
        make_timestamp(epoch_us(polled_at)) AS last_polled_at
    FROM current_incidents""",
)

POLICY_HISTORY = build_query(
    POLICIES,
    f"""polls AS (
    SELECT *, make_timestamp(epoch_us(polled_at)) AS valid_from, json_array({_POLICY_SETTING_COLUMNS})::VARCHAR AS settings
    FROM policies WHERE policy_id <> ''
    QUALIFY record_id = max(record_id) OVER (PARTITION BY policy_id, polled_at))""",
    """changes AS (
    SELECT * FROM polls
    QUALIFY settings IS DISTINCT FROM lag(settings) OVER (PARTITION BY policy_id ORDER BY valid_from))""",
    f"""SELECT policy_id, (row_number() OVER in_order)::INT AS version, {_POLICY_SETTING_COLUMNS}, valid_from,
        lead(valid_from) OVER in_order AS valid_to
    FROM changes WINDOW in_order AS (PARTITION BY policy_id ORDER BY valid_from)""",
)

SYNC_LOG_ARCHIVE = build_query(
    ENTRIES,
    f"""polls AS (
    SELECT parent, poll_no::INT AS poll_no, {NOW} - (4 - poll_no) * 12 * {_HOUR} AS instant,
        lag(instant, 1, {NOW - 48 * _HOUR}) OVER (PARTITION BY parent ORDER BY poll_no) AS mark
    FROM (SELECT DISTINCT parent FROM log_entries), range(1, 5) AS numbers(poll_no)
    WHERE NOT (poll_no = 2 AND parent = 'projects/{MAIN_PROJECT}'))""",
    f"""SELECT entry_id, parent, insert_id, poll_no, {LOG_COLUMNS}
    FROM entries JOIN (SELECT entry_id, epoch_us(landed_at) AS landed FROM log_entries) USING (entry_id)
    JOIN polls USING (parent)
    WHERE landed <= instant // 1000 AND time_unix_nano BETWEEN mark - {_HOUR} AND instant
        AND (insert_id IS NOT NULL OR time_unix_nano > mark)
    QUALIFY insert_id IS NULL OR row_number() OVER (
        PARTITION BY parent, time_unix_nano, insert_id ORDER BY poll_no, observed_time_unix_nano, entry_id) = 1""",
)
