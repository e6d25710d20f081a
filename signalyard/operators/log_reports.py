"""Reports over raw log entries: volumes, HTTP health, traces, operations, delivery and recurring errors.

Each report parses only the fields it needs and aggregates before shuffling. Windows run only over hourly aggregates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from signalyard.functions import text
from signalyard.functions.severity import IS_ERROR
from signalyard.functions.sql import aggregate, extend, quote, select, struct
from signalyard.functions.time import seconds_between, window_start
from signalyard.instants import HOUR, MINUTE
from signalyard.operators.logs import (
    DEDUPE_FIELDS,
    dedupe_logs,
    distinct_entries,
    entry_fields,
    prefilter_by_member,
)
from signalyard.operators.ordered import (
    group_sum,
    sum_before,
    with_row_number,
    with_running_aggregates,
)
from signalyard.operators.union import union_all
from signalyard.workspace import checkpoint

IS_SERVER_ERROR = "(http_response_status_code >= 500 IS TRUE)"

# The logging service rejects entries larger than this.
MAX_ENTRY_BYTES = 256 * 1024

# Matches a whole ASCII alphanumeric token that contains a digit, such as a number, hash or ID.
WORD_WITH_DIGIT_PATTERN = "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"

_SERVICE_HOUR_KEY = ["parent", "service_name", "hour_start"]


def count_logs_by_dimension(raw: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    """Count entries per ``dimension`` and ``label`` in one pass, ranked by descending count.

    ``dimensions`` maps each dimension name to the entry field to group by. The ``all`` dimension is always included.
    """
    label_fields = {"all": "NULL", **dimensions}
    pairs = (
        struct({"dimension": quote(name), "label": f"CAST({field} AS STRING)"})
        for name, field in label_fields.items()
    )
    unpivoted = entry_fields(raw, *dimensions.values()).selectExpr(
        f"inline(array({', '.join(pairs)}))", "1 AS entry"
    )
    placeholder = select(raw.sparkSession.range(0, 1, 1, 1), dimension="'all'")
    counts = aggregate(
        union_all([unpivoted, placeholder]),
        ["dimension", "label"],
        entries="count(entry)",
    )
    return with_row_number(counts, ["dimension"], ["entries DESC", "label"], "position")


def _parse_http_requests(raw: DataFrame, *fields: str) -> DataFrame:
    entries = distinct_entries(
        raw, "service_name", "is_request", "http_response_status_code", *fields
    )
    requests = entries.where("is_request AND time_unix_nano IS NOT NULL")
    return extend(requests, hour_start=window_start("time_unix_nano", HOUR))


def summarize_http_health(
    raw: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute request counts, server errors and exact nearest-rank latency percentiles per service and hour.

    Latencies are counted by value and ranked by a running sum, so no task holds all of a busy service's latencies.
    """
    latency_column = "http_request_server_duration"
    latency_counts = aggregate(
        _parse_http_requests(raw, latency_column),
        [*_SERVICE_HOUR_KEY, latency_column],
        requests="count(*)",
        timed=f"count({latency_column})",
        errors=f"count_if({IS_SERVER_ERROR})",
    )
    ranked = with_running_aggregates(
        latency_counts,
        _SERVICE_HOUR_KEY,
        [latency_column],
        faster=sum_before("timed"),
        total=group_sum("timed"),
    )

    def percentile_expr(percent: int) -> str:
        return f"min(IF((coalesce(faster, 0) + timed) * 100 >= total * {percent}, {latency_column}, NULL))"

    return aggregate(
        ranked,
        _SERVICE_HOUR_KEY,
        requests="sum(requests)",
        server_errors="sum(errors)",
        error_ratio="sum(errors) / sum(requests)",
        **{f"p{percent}_seconds": percentile_expr(percent) for percent in percentiles},
    )


def compute_burn_rates(
    raw: DataFrame, budget: float = 0.001, window_hours: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Compute burn rates (error ratio / ``budget``) over trailing windows for each service and hour with requests."""
    hourly = aggregate(
        _parse_http_requests(raw),
        _SERVICE_HOUR_KEY,
        requests="count(*)",
        errors=f"count_if({IS_SERVER_ERROR})",
    )

    def trailing_sum_expr(column: str, hours: int) -> str:
        return f"""sum({column}) OVER (PARTITION BY parent, service_name ORDER BY unix_seconds(hour_start)
            RANGE BETWEEN {(hours - 1) * 3600} PRECEDING AND CURRENT ROW)"""

    def burn_rate_expr(hours: int) -> str:
        return f"{trailing_sum_expr('errors', hours)} / {trailing_sum_expr('requests', hours)} / {budget}D"

    rates = {f"burn_{hours}h": burn_rate_expr(hours) for hours in window_hours}
    max_hours = max(window_hours)
    return select(
        hourly,
        *_SERVICE_HOUR_KEY,
        **rates,
        **{f"requests_{max_hours}h": trailing_sum_expr("requests", max_hours)},
    )


def summarize_traces(raw: DataFrame) -> DataFrame:
    """Summarize each trace's time range, span and service counts, first service and first service to log an error."""
    entries = distinct_entries(
        raw, "trace_id", "span_id", "service_name", "severity_number"
    )
    sort_key = "struct(time_unix_nano IS NULL AS untimed, time_unix_nano, entry_id, service_name)"
    return aggregate(
        entries.where("trace_id IS NOT NULL"),
        ["trace_id"],
        entries="count(*)",
        spans="count(DISTINCT nullif(span_id, ''))",
        services="count(DISTINCT nullif(service_name, ''))",
        first_time_unix_nano="min(time_unix_nano)",
        last_time_unix_nano="max(time_unix_nano)",
        max_severity_number="max(severity_number)",
        first_service=f"min({sort_key}).service_name",
        first_error_service=f"min(IF({IS_ERROR}, {sort_key}, NULL)).service_name",
    )


def compute_operation_durations(raw: DataFrame) -> DataFrame:
    """Compute each long-running operation's duration from its first to last entry. Unfinished ones have a null end."""
    operation_fields = (
        "gcp_operation_id",
        "gcp_operation_producer",
        "gcp_operation_first",
        "gcp_operation_last",
    )
    entries = entry_fields(
        prefilter_by_member(raw, "operation"),
        *operation_fields,
        "time_unix_nano",
        "severity_number",
    )
    events = extend(
        entries,
        producer="coalesce(gcp_operation_producer, '')",
        operation_id="gcp_operation_id",
    )
    operations = aggregate(
        events.where("operation_id IS NOT NULL AND time_unix_nano IS NOT NULL"),
        ["parent", "producer", "operation_id"],
        start_time_unix_nano="min(IF(gcp_operation_first, time_unix_nano, NULL))",
        end_time_unix_nano="max(IF(gcp_operation_last, time_unix_nano, NULL))",
        failed=f"any({IS_ERROR})",
    )
    seconds = seconds_between("start_time_unix_nano", "end_time_unix_nano")
    return operations.selectExpr("* EXCEPT (failed)", f"{seconds} AS seconds", "failed")


def build_delivery_report(raw: DataFrame, late_after: int = 10 * MINUTE) -> DataFrame:
    """Report each log's volume and its counts of malformed, oversized, replayed and late deliveries."""
    with_size = extend(raw, size="coalesce(octet_length(entry), 0)")
    deliveries = checkpoint(
        entry_fields(with_size, "broken", "log_name", *DEDUPE_FIELDS)
    )
    delay = "CAST(unix_micros(landed_at) AS DECIMAL(19, 0)) * 1000 - time_unix_nano"
    deduped = dedupe_logs(
        deliveries.select("entry_id", "parent", "log_name", *DEDUPE_FIELDS)
    )
    combined = union_all(
        [
            extend(deliveries, delay=delay),
            select(deduped, "parent", "log_name", original="true"),
        ]
    )
    return aggregate(
        combined,
        ["parent", "log_name"],
        deliveries="count(size)",
        stored_bytes="sum(size)",
        broken="count_if(broken)",
        oversized=f"count_if(size > {MAX_ENTRY_BYTES})",
        replays="count(size) - count(original)",
        late=f"count_if(delay > {late_after})",
        max_delay_seconds="max(CAST(delay AS DOUBLE)) / 1e9",
    )


def group_errors_by_signature(raw: DataFrame) -> DataFrame:
    """Group errors by service and ``signature``: the message's first line with numbers and IDs replaced by ``#``."""
    entries = entry_fields(
        raw, "service_name", "severity_number", "body", *DEDUPE_FIELDS
    )
    signature = text.regex_replace(
        r"substring_index(body, '\n', 1)", WORD_WITH_DIGIT_PATTERN, "#"
    )
    # Reduce bodies to signatures before the deduplication shuffle.
    with_signature = extend(
        entries, signature=f"IF({IS_ERROR}, {signature}, NULL)"
    ).drop("body", "severity_number")
    return aggregate(
        dedupe_logs(with_signature).where("signature IS NOT NULL"),
        ["service_name", "signature"],
        entries="count(*)",
        parents="count(DISTINCT parent)",
        first_time_unix_nano="min(time_unix_nano)",
        last_time_unix_nano="max(time_unix_nano)",
        example_entry_id="min(entry_id)",
    )
