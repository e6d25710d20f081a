"""DuckDB SQL equivalents of the jobs in :mod:`signalyard.plans.incidents`."""

from signalyard.plans.settings import NOW
from signalyard.plans.terms_sql import (
    CURRENT_INCIDENTS,
    CURRENT_POLICIES,
    DISTINCT_ENTRIES,
    ENTRIES,
    INCIDENT_COLUMNS,
    INCIDENTS,
    POLICIES,
    POLICY_COLUMNS,
    SECOND,
    floor_to_multiple,
    build_query,
)

NORMALIZE_ALERTS = build_query(
    INCIDENTS, f"SELECT record_id, {INCIDENT_COLUMNS} FROM incidents"
)

NORMALIZE_POLICIES = build_query(
    POLICIES, f"SELECT record_id, {POLICY_COLUMNS} FROM policies"
)

NEWEST_OPEN_INCIDENTS = build_query(
    CURRENT_INCIDENTS,
    """SELECT row_number() OVER (ORDER BY opened_at DESC NULLS LAST, alert_name) AS position,
        alert_name, policy_name, policy_severity, metric_type, opened_at
    FROM current_incidents WHERE is_open""",
)

INCIDENTS_WITH_POLICIES = build_query(
    CURRENT_INCIDENTS,
    CURRENT_POLICIES,
    """SELECT alert_name, policy_id, opened_at, current_policies.record_id IS NOT NULL AS policy_found, display_name,
        enabled, severity, condition_count, notification_channels, documentation
    FROM current_incidents LEFT JOIN current_policies USING (policy_id) WHERE is_open""",
)

INCIDENT_LOGS = build_query(
    CURRENT_INCIDENTS,
    ENTRIES,
    f"""SELECT alert_name, entry_id, time_unix_nano, TRY(time_unix_nano - epoch_ns(opened_at)) AS offset_nanos,
        severity_number
    FROM current_incidents AS incident
    JOIN entries ON entries.resource_type = incident.resource_type AND entries.resource_labels = sorted_resource_labels
    WHERE time_unix_nano BETWEEN epoch_ns(opened_at) - {600 * SECOND} AND coalesce(epoch_ns(closed_at), {NOW})""",
)

POLICY_NOISE = build_query(
    CURRENT_INCIDENTS,
    CURRENT_POLICIES,
    f"""spans AS (
    SELECT policy_id, closed_at, epoch_us(opened_at) AS opening, coalesce(epoch_us(closed_at), {NOW // 1000}) AS closing
    FROM current_incidents WHERE opening <= closing)""",
    """sweep AS (
    SELECT policy_id, lead(moment) OVER in_order - moment AS stretch, sum(sum(step)) OVER in_order AS firing
    FROM (SELECT policy_id, unnest([opening, closing]) AS moment, unnest([1, -1]) AS step FROM spans)
    GROUP BY policy_id, moment WINDOW in_order AS (PARTITION BY policy_id ORDER BY moment))""",
    """SELECT policy_id, coalesce(found, false) AS policy_found, coalesce(raised, 0) AS incidents,
        coalesce(still_open, 0) AS open_incidents, mean_close_seconds, coalesce(firing_seconds, 0) AS firing_seconds
    FROM (SELECT policy_id, true AS found FROM current_policies)
    FULL JOIN (
        SELECT policy_id, count(*) AS raised, count(*) FILTER (is_open) AS still_open FROM current_incidents
        WHERE policy_id IS NOT NULL GROUP BY policy_id) USING (policy_id)
    LEFT JOIN (
        SELECT policy_id, avg(closing - opening) / 1e6 AS mean_close_seconds FROM spans
        WHERE closed_at IS NOT NULL GROUP BY policy_id) USING (policy_id)
    LEFT JOIN (
        SELECT policy_id, sum(stretch) / 1e6 AS firing_seconds FROM sweep
        WHERE firing > 0 GROUP BY policy_id) USING (policy_id)""",
)

ALERT_COVERAGE = build_query(
    DISTINCT_ENTRIES,
    CURRENT_INCIDENTS,
    f"""marked AS (
    SELECT *, coarse - lag(coarse) OVER (PARTITION BY parent, service_name ORDER BY coarse) > {300 * SECOND} AS breaks
    FROM (SELECT parent, service_name, time_unix_nano, {floor_to_multiple("time_unix_nano", 1000)} AS coarse FROM distinct_entries
        WHERE severity_number >= 17 AND time_unix_nano IS NOT NULL AND service_name <> ''
            AND starts_with(parent, 'projects/')))""",
    """bursts AS (
    SELECT parent, service_name, min(time_unix_nano) AS start_time_unix_nano, max(time_unix_nano) AS end_time_unix_nano,
        count(*) AS errors
    FROM (
        SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY parent, service_name ORDER BY coarse) AS run FROM marked)
    GROUP BY parent, service_name, run HAVING count(*) >= 3)""",
    f"""spans AS (
    SELECT 'projects/' || project || '/services/' || service_name AS node, alert_name,
        1000::HUGEINT * epoch_us(opened_at) AS opening, coalesce(1000::HUGEINT * epoch_us(closed_at), {NOW}) AS closing
    FROM current_incidents WHERE opening <= closing)""",
    f"""SELECT bursts.*, count(node) AS incidents, first(alert_name ORDER BY opening, alert_name) AS alert_name,
        TRY_CAST(min(opening - start_time_unix_nano) AS BIGINT) AS detect_nanos
    FROM bursts LEFT JOIN spans ON node = parent || '/services/' || service_name
        AND closing >= start_time_unix_nano AND opening - {600 * SECOND} <= end_time_unix_nano
    GROUP BY ALL""",
)
