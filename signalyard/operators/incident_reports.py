"""Enrich incidents with their policies and logs, and summarize alert noise per policy."""

from pyspark.sql import DataFrame

from signalyard.functions.sql import aggregate, extend, select
from signalyard.functions.time import from_timestamp, saturating_add
from signalyard.instants import MINUTE
from signalyard.operators.alerts import IS_OPEN
from signalyard.operators.joins import interval_join, lookup_join
from signalyard.operators.ordered import max_before, with_running_aggregates
from signalyard.operators.union import union_all


def join_incident_policies(incidents: DataFrame, policies: DataFrame) -> DataFrame:
    """Left join incidents to policies and add ``policy_found``; ``policies`` must be unique on ``policy_id``."""
    joined = lookup_join(
        incidents, extend(policies, policy_found="true"), ["policy_id"]
    )
    policy_cols = [name for name in policies.columns if name != "policy_id"]
    return joined.selectExpr(
        *incidents.columns, "policy_found IS NOT NULL AS policy_found", *policy_cols
    )


def join_incident_logs(
    incidents: DataFrame, entries: DataFrame, now: int, lookback: int = 10 * MINUTE
) -> DataFrame:
    """Join each incident to its resource's logs, from ``lookback`` before it opened until it closed (or ``now``).

    Both tables need the join key ``resource_key``. ``offset_nanos`` is the entry's time relative to ``opened_at``.
    """
    df = extend(incidents, _opened=from_timestamp("opened_at"))
    intervals = extend(
        df,
        _from=saturating_add("_opened", -lookback),
        _until=f"coalesce({from_timestamp('closed_at')}, {now})",
    )
    joined = interval_join(
        entries, intervals, ["resource_key"], "time_unix_nano", "_from", "_until"
    )
    return extend(joined, offset_nanos="try_subtract(time_unix_nano, _opened)").drop(
        "_opened", "_from", "_until"
    )


def summarize_policy_noise(
    incidents: DataFrame, policies: DataFrame, now: int
) -> DataFrame:
    """Compute each policy's incident counts, mean time to close and total time with at least one incident firing.

    To avoid double-counting overlaps, incidents are ordered by open time, and each contributes only the firing time
    after the latest end of the preceding incidents.
    """
    intervals = select(
        incidents.where("policy_id IS NOT NULL"),
        "policy_id",
        is_open=IS_OPEN,
        is_closed="closed_at IS NOT NULL",
        opening="unix_micros(opened_at)",
        closing=f"coalesce(unix_micros(closed_at), {now // 1000})",
    )
    intervals = extend(intervals, closing="IF(opening <= closing, closing, NULL)")
    with_prior_end = with_running_aggregates(
        intervals, ["policy_id"], ["opening"], covered=max_before("closing")
    )
    return aggregate(
        union_all([with_prior_end, select(policies, "policy_id", is_policy="true")]),
        ["policy_id"],
        policy_found="count(is_policy) > 0",
        incidents="count(is_open)",
        open_incidents="count_if(is_open)",
        mean_close_seconds="avg(IF(is_closed, closing - opening, NULL)) / 1e6",
        firing_seconds="sum(greatest(closing - greatest(opening, covered), 0)) / 1e6",
    )
