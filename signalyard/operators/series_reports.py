"""Reports over metric samples: data gaps, threshold breaches, anomalies and trends.

The input comes from :func:`signalyard.operators.metrics.extract_samples` or that module's ``summarize_samples``. It
may be heavily skewed toward a single series.
"""

from pyspark.sql import DataFrame

from signalyard.functions.sql import aggregate, extend, select
from signalyard.functions.time import floor_div, seconds_between, saturating_add
from signalyard.instants import MINUTE
from signalyard.operators.joins import lookup_join
from signalyard.operators.metrics import get_series_key_columns
from signalyard.operators.ordered import (
    group_sum,
    max_before,
    sum_before,
    with_previous,
    with_running_aggregates,
)
from signalyard.workspace import checkpoint_and_count

# Converts a distance in median absolute deviations (MAD) to standard deviations of a normal distribution.
_NORMAL_CONSISTENCY = 0.6745

_TIME_ORDER = ["time_unix_nano"]


def gaps(samples: DataFrame, now: int, longer_than: int = 15 * MINUTE) -> DataFrame:
    """Find the gaps in each series that exceed ``longer_than``; a gap with no next sample extends to ``now``.

    No such gap fits inside a time bucket of that length, so the window needs only each bucket's first and last timestamps.
    """
    key_cols = get_series_key_columns(samples)
    buckets_df = aggregate(
        extend(
            samples.where(f"time_unix_nano <= {now}"),
            slot=floor_div("time_unix_nano", longer_than),
        ),
        [*key_cols, "slot"],
        first_time_unix_nano="min(time_unix_nano)",
        last_time_unix_nano="max(time_unix_nano)",
    )
    next_time = f"lead(first_time_unix_nano) OVER (PARTITION BY {', '.join(key_cols)} ORDER BY slot)"
    gaps_df = select(
        buckets_df, *key_cols, "last_time_unix_nano", next_time_unix_nano=next_time
    )
    gap_end = f"coalesce(next_time_unix_nano, {now})"
    long_gaps_df = gaps_df.where(
        f"{gap_end} > {saturating_add('last_time_unix_nano', longer_than)}"
    )
    return extend(
        long_gaps_df, gap_seconds=seconds_between("last_time_unix_nano", gap_end)
    )


def threshold_episodes(
    samples: DataFrame, threshold: float, lasting: int, max_gap: int = 15 * MINUTE
) -> DataFrame:
    """Find runs of samples above ``threshold`` that span at least ``lasting``; a gap over ``max_gap`` ends a run."""
    key_cols = get_series_key_columns(samples)
    lagged_df = with_previous(
        samples.select(*key_cols, "time_unix_nano", "value"),
        key_cols,
        _TIME_ORDER,
        "value",
    )
    continues_episode = f"previous.value > {threshold}D AND time_unix_nano <= {saturating_add('previous.time_unix_nano', max_gap)}"
    breaches_df = extend(
        lagged_df.where(f"value > {threshold}D"),
        opens=f"IF({continues_episode}, NULL, time_unix_nano)",
    )
    sessionized_df = with_running_aggregates(
        breaches_df.drop("previous"), key_cols, _TIME_ORDER, opened=max_before("opens")
    )
    episodes_df = aggregate(
        extend(sessionized_df, start_time_unix_nano="coalesce(opens, opened)"),
        [*key_cols, "start_time_unix_nano"],
        end_time_unix_nano="max(time_unix_nano)",
        samples="count(*)",
        peak="max(value)",
    )
    return episodes_df.where(f"end_time_unix_nano - start_time_unix_nano >= {lasting}")


def detect_anomalies(
    samples: DataFrame,
    training_end: int,
    min_samples: int = 12,
    z_threshold: float = 3.5,
) -> DataFrame:
    """Return samples from ``training_end`` onward whose modified z-score (Iglewicz and Hoaglin) exceeds ``z_threshold``.

    A series' ``baseline`` is the median of its earlier samples and its ``spread`` is their median absolute deviation,
    so both are robust to earlier outliers. Series with too few samples or zero spread are not scored.
    """
    key_cols = get_series_key_columns(samples)
    checkpointed_df, row_count = checkpoint_and_count(
        samples.select(*key_cols, "time_unix_nano", "value")
    )
    training_df = checkpointed_df.where(f"time_unix_nano < {training_end}")
    evaluation_df = checkpointed_df.where(f"time_unix_nano >= {training_end}")

    median_rows_df = _get_median_rows(training_df, "value", row_count).where(
        f"size >= {min_samples}"
    )
    baselines_df = aggregate(median_rows_df, key_cols, baseline="avg(value)")
    deviations_df = extend(
        lookup_join(training_df, baselines_df, key_cols, "inner"),
        distance="abs(value - baseline)",
    )
    stats_df = aggregate(
        _get_median_rows(deviations_df, "distance"),
        [*key_cols, "baseline"],
        spread="avg(distance)",
    )

    joined_df = lookup_join(
        evaluation_df, stats_df.where("spread > 0"), key_cols, "inner"
    )
    scored_df = extend(
        joined_df,
        score=f"try_divide({_NORMAL_CONSISTENCY}D * (value - baseline), spread)",
    )
    return scored_df.where(f"abs(score) > {z_threshold}D")


def _get_median_rows(
    df: DataFrame, column: str, stored_rows: int | None = None
) -> DataFrame:
    """Return each series' one or two middle rows by ``column``, with its ``size``; their mean is the exact median."""
    count_aggs = {"below": sum_before("1"), "size": group_sum("1")}
    ranked_df = with_running_aggregates(
        df, get_series_key_columns(df), [column], stored_rows=stored_rows, **count_aggs
    )
    return ranked_df.where("coalesce(below, 0) IN ((size - 1) div 2, size div 2)")


def fill_forecast(
    samples: DataFrame,
    now: int,
    capacity: float = 1.0,
    min_samples: int = 6,
    min_slope: float = 1e-6,
) -> DataFrame:
    """Fit a least-squares line per series and, if it is rising, estimate the hours from ``now`` to reach ``capacity``."""
    trends_df = aggregate(
        extend(samples, hours=f"{seconds_between(str(now), 'time_unix_nano')} / 3600"),
        get_series_key_columns(samples),
        samples="count(*)",
        slope_per_hour="regr_slope(value, hours)",
        level_now="regr_intercept(value, hours)",
    )
    hours_to_full = f"IF(slope_per_hour > {min_slope}D, greatest(({capacity}D - level_now) / slope_per_hour, 0), NULL)"
    return extend(
        trends_df.where(f"samples >= {min_samples}"), hours_to_full=hours_to_full
    )
