"""Error burst detection and alert coverage."""

from pyspark.sql import DataFrame

from signalyard.functions.severity import IS_ERROR
from signalyard.functions.sql import aggregate, extend, select
from signalyard.functions.time import floor_div, from_timestamp
from signalyard.instants import MINUTE
from signalyard.operators.ordered import min_before, sum_before, with_running_aggregates
from signalyard.operators.service_health import NodeNaming
from signalyard.operators.union import union_all

SERVICE_KEY = ["parent", "service_name"]


def errors_to_runs(entries: DataFrame) -> DataFrame:
    """Convert each error entry that has a timestamp into a single-error run."""
    bounds = dict.fromkeys(
        ("start_time_unix_nano", "end_time_unix_nano"), "time_unix_nano"
    )
    return select(
        entries.where(f"time_unix_nano IS NOT NULL AND {IS_ERROR}"),
        *SERVICE_KEY,
        **bounds,
        errors="1L",
    )


def merge_runs(runs: DataFrame, key: list[str], max_gap: int) -> DataFrame:
    """Merge runs with the same ``key`` that overlap or are at most ``max_gap`` apart, at microsecond precision.

    Runs that start in the same time bucket of width ``max_gap`` always merge, so they are pre-aggregated. The window
    function then processes one row per bucket, regardless of a service's error volume.
    """
    gap_us = max_gap // 1000
    start = floor_div("start_time_unix_nano", 1000)
    end = floor_div("end_time_unix_nano", 1000)
    agg_exprs = {
        "start_time_unix_nano": "min(start_time_unix_nano)",
        "end_time_unix_nano": "max(end_time_unix_nano)",
        "errors": "sum(errors)",
    }
    buckets = aggregate(
        extend(runs, slot=floor_div(start, gap_us)), [*key, "slot"], **agg_exprs
    )
    window = (
        f"PARTITION BY {', '.join(key)} ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING"
    )
    flagged = extend(
        buckets,
        opens=f"({start} - max({end}) OVER ({window} AND 1 PRECEDING) <= {gap_us}) IS NOT TRUE",
    )
    with_run_ids = extend(
        flagged, run=f"count_if(opens) OVER ({window} AND CURRENT ROW)"
    )
    return aggregate(with_run_ids, [*key, "run"], **agg_exprs).drop("run")


def find_bursts(
    entries: DataFrame, min_errors: int = 3, max_gap: int = 5 * MINUTE
) -> DataFrame:
    """Find each service's runs of at least ``min_errors`` errors, with consecutive errors at most ``max_gap`` apart."""
    return merge_runs(errors_to_runs(entries), SERVICE_KEY, max_gap).where(
        f"errors >= {min_errors}"
    )


def compute_alert_coverage(
    bursts: DataFrame,
    incidents: DataFrame,
    naming: NodeNaming,
    now: int,
    grace_period: int = 10 * MINUTE,
) -> DataFrame:
    """Add to each burst the number of its service's ``incidents`` open during it or up to ``grace_period`` later.

    ``alert_name`` comes from the earliest matching incident, and ``detect_nanos`` is the time from the burst's start
    to that incident's opening. Incidents without a close time end at ``now``. Those with no open time, or that end
    before they open, are ignored.

    A noisy service has many bursts and many incidents, so this uses a sweep line instead of a join. A single pass in
    descending time order counts the incidents that end at or after a burst's start, minus those that open after the
    grace period. If the result is positive, the earliest-opened incident of the first group is always a match.
    """
    bounds = {
        "opening": "unix_micros(opened_at)",
        "closing": f"nvl(unix_micros(closed_at), {now // 1000})",
    }
    intervals = select(
        incidents,
        node_id=naming.of_project(),
        incident="struct(opened_at, alert_name)",
        **bounds,
    )
    endpoints_expr = (
        "stack(2, closing, 0, incident, opening, 3, NULL) AS (moment, turn, incident)"
    )
    alert_events = intervals.where(
        "node_id IS NOT NULL AND opening <= closing"
    ).selectExpr("node_id", endpoints_expr)

    start = f"{floor_div('start_time_unix_nano', 1000)} + sign(pmod(start_time_unix_nano, 1000))::BIGINT"
    end = f"{floor_div('end_time_unix_nano', 1000)} + {grace_period // 1000}"
    burst_events = select(
        bursts,
        f"stack(2, {start}, 1, {end}, 2) AS (moment, turn)",
        "*",
        node_id=naming.of_parent(),
    )
    running_totals = with_running_aggregates(
        union_all([alert_events, burst_events]),
        ["node_id"],
        ["moment DESC", "turn"],
        lasting=sum_before("int(turn = 0)"),
        too_late=sum_before("int(turn = 3)"),
        earliest=min_before("incident"),
    )
    coverage = aggregate(
        running_totals.where("turn IN (1, 2)"),
        bursts.columns,
        incidents="nvl(sum(IF(turn = 1, lasting, -too_late)), 0)",
        earliest="min(IF(turn = 1, earliest, NULL))",
    )
    return select(
        extend(coverage, earliest="IF(incidents > 0, earliest, NULL)"),
        *bursts.columns,
        "incidents",
        alert_name="earliest.alert_name",
        detect_nanos=f"try_subtract({from_timestamp('earliest.opened_at')}, start_time_unix_nano)",
    )
