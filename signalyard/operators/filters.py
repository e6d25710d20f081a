"""Filters that reproduce the live services' query semantics on stored telemetry."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from signalyard.functions.json import Json
from signalyard.functions.severity import SEVERITY_NUMBERS
from signalyard.functions.sql import identifier, is_in, quote
from signalyard.instants import resolve_interval, resolve_window
from signalyard.operators import logs, metrics


def between(
    df: DataFrame, start: int | None, end: int | None, column: str = "time_unix_nano"
) -> DataFrame:
    """Filter rows to an inclusive time range; None leaves that side unbounded."""
    if start is not None:
        df = df.where(f"{column} >= {start}")
    return df if end is None else df.where(f"{column} <= {end}")


def window_condition(
    start_time: str | None = None, end_time: str | None = None, now: int | None = None
) -> str:
    """Build a SQL predicate for an inclusive time window.

    Each bound is ``now``, an offset such as ``-15m`` or an RFC 3339 timestamp.
    """
    bounds = zip((">=", "<="), resolve_window(start_time, end_time, now), strict=True)
    return (
        " AND ".join(
            f"time_unix_nano {op} {bound}" for op, bound in bounds if bound is not None
        )
        or "true"
    )


def filter_by_time_window(
    df: DataFrame,
    start_time: str | None = None,
    end_time: str | None = None,
    now: int | None = None,
) -> DataFrame:
    """Return the rows that match :func:`window_condition`."""
    return df.where(window_condition(start_time, end_time, now))


def scope(
    project: str | Sequence[str] | None, resource_names: Sequence[str] | None = None
) -> list[str]:
    """Return the distinct parent resources to read: ``resource_names`` if non-empty, otherwise the given projects."""
    projects = [project] if isinstance(project, str) else project or []
    names = list(resource_names or [f"projects/{name}" for name in projects if name])
    if not names:
        raise ValueError("give a project or resource_names")
    return list(dict.fromkeys(names))


def scope_condition(
    project: str | Sequence[str] | None = None,
    resource_names: Sequence[str] | None = None,
) -> str:
    """Build a SQL predicate matching log entries whose ``resource_name`` is one of the given parent resources."""
    return is_in("resource_name", scope(project, resource_names))


def filter_by_scope(
    entries: DataFrame,
    project: str | Sequence[str] | None = None,
    resource_names: Sequence[str] | None = None,
) -> DataFrame:
    """Return the log entries that match :func:`scope_condition`."""
    return entries.where(scope_condition(project, resource_names))


@dataclass(frozen=True)
class LogFilter:
    """Conditions on log entries, combined with AND. Missing values never match.

    ``severities`` are matched exactly, and ``min_severity`` is compared by severity number. ``payload`` maps top-level
    keys of the structured payload to their required string values. ``status`` is an inclusive HTTP status code range.
    """

    severities: Sequence[str] | None = None
    min_severity: str | None = None
    log_name: str | None = None
    payload: Mapping[str, str] = field(default_factory=dict)
    status: tuple[int, int] | None = None

    def __post_init__(self) -> None:
        if (
            self.min_severity is not None
            and self.min_severity.upper() not in SEVERITY_NUMBERS
        ):
            raise ValueError(
                f"min_severity must be one of {', '.join(SEVERITY_NUMBERS)}"
            )

    def conditions(self) -> dict[str, str]:
        """Return this filter's SQL predicates, keyed by the entry field each one references."""
        conditions = {}
        if self.severities is not None:
            conditions["severity_text"] = is_in("severity_text", self.severities)
        if self.min_severity is not None:
            conditions["severity_number"] = (
                f"severity_number >= {SEVERITY_NUMBERS[self.min_severity.upper()]}"
            )
        if self.log_name is not None:
            conditions["log_name"] = f"log_name = {quote(self.log_name)}"
        if self.payload:
            predicates = (
                f"{Json('payload')[name].string} = {quote(value)}"
                for name, value in self.payload.items()
            )
            conditions["payload"] = " AND ".join(predicates)
        if self.status is not None:
            conditions["http_response_status_code"] = (
                "http_response_status_code BETWEEN {} AND {}".format(*self.status)
            )
        return conditions

    def sql(self) -> str:
        return " AND ".join(self.conditions().values()) or "true"


def filter_logs(raw: DataFrame, log_filter: LogFilter, *fields: str) -> DataFrame:
    """Return the entries that match ``log_filter``, replacing their raw JSON with the requested ``fields``."""
    conditions = log_filter.conditions()
    entries = logs.entry_fields(raw, *fields, *conditions, where=log_filter.sql())
    return entries.drop(*(name for name in conditions if name not in fields))


def search_logs(
    raw: DataFrame, log_filters: Mapping[str, LogFilter], *fields: str
) -> DataFrame:
    """Apply several named filters in one pass, returning one row per match with the filter name in ``selection``."""
    extra_cols = [
        name
        for log_filter in log_filters.values()
        for name in log_filter.conditions()
        if name not in fields
    ]
    entries = logs.entry_fields(raw, *fields, *extra_cols)
    matches = ", ".join(
        f"IF({log_filter.sql()}, {quote(name)}, NULL)"
        for name, log_filter in log_filters.items()
    )
    output_cols = (
        identifier(name) for name in entries.columns if name not in extra_cols
    )
    return entries.selectExpr(
        f"explode(array({matches})) AS selection", *output_cols
    ).where("selection IS NOT NULL")


def select_series(
    raw: DataFrame,
    metric_type: str,
    labels: Mapping[str, str] | None = None,
    start_time: str = "-15m",
    end_time: str = "now",
    now: int | None = None,
) -> DataFrame:
    """Return the point table for one metric's valid series, filtered by metric ``labels`` and time interval."""
    if not (metric_type or "").strip():
        raise ValueError("a metric type is required to select series")
    start, end = resolve_interval(start_time, end_time, now)
    records = metrics.validate_series(
        metrics.filter_by_metric(raw, metric_type, labels), *metrics.SERIES_COLUMNS
    )
    return between(
        metrics.as_point_table(metrics.explode_valid_points(records)), start, end
    )
