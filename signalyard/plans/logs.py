"""Jobs that process the archive's raw log entries: field mappings, searches, reports and trained models."""

from pyspark.sql import DataFrame, SparkSession

from signalyard import schemas
from signalyard.functions import severity
from signalyard.functions.sql import extend, quote, select
from signalyard.operators import (
    attributes,
    filters,
    log_reports,
    logs,
    messages,
    sketches,
)
from signalyard.operators.filters import LogFilter
from signalyard.operators.logs import entry_fields
from signalyard.operators.ordered import top_rows
from signalyard.operators.union import union_telemetry
from signalyard.plans.settings import LAST_DAY_START, MAIN_PROJECT, NOW
from signalyard.sources.files import Archive
from signalyard.workspace import checkpoint, new_folder, write_table


def _read_entries(spark: SparkSession, folder: str) -> DataFrame:
    return Archive(spark, folder).table("log_entries")


def _read_entry_fields(
    spark: SparkSession, folder: str, *fields: str, where: str | None = None
) -> DataFrame:
    return entry_fields(
        _read_entries(spark, folder).select("entry_id", "entry"), *fields, where=where
    )


def recent_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 latest entries at WARNING or above from the last hour, for initial triage."""
    columns = ("time_unix_nano", "severity_text", "service_name", "body")
    condition = f"{LogFilter(min_severity='WARNING').sql()} AND {filters.window_condition('-1h', 'now', NOW)}"
    recent_entries = entry_fields(
        _read_entries(spark, folder), *columns, "severity_number", where=condition
    ).select("entry_id", *columns)
    return top_rows(recent_entries, ["time_unix_nano DESC", "entry_id"], 20)


def log_header_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each entry's nanosecond timestamps, severity and trace context."""
    time_columns = ("time_unix_nano", "observed_time_unix_nano")
    return _read_entry_fields(
        spark,
        folder,
        *time_columns,
        "severity_text",
        "severity_number",
        "trace_id",
        "span_id",
        "flags",
    )


def log_service_and_body(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each entry's service and message body from platform- or logger-specific fields."""
    return _read_entry_fields(
        spark,
        folder,
        "service_name",
        "service_namespace",
        "service_instance_id",
        "body",
    )


def log_resource_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per attribute derived from an entry's log name, resource type and resource labels."""
    rows = attributes.explode_attributes(
        _read_entry_fields(spark, folder, "resource_attributes"), "resource_attributes"
    )
    return select(
        rows, "entry_id", "attribute", position="attribute_position", value="text_value"
    )


def log_http_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the 16 typed HTTP attributes from each HTTP request entry."""
    raw_entries = logs.prefilter_by_member(
        _read_entries(spark, folder).select("entry_id", "entry"), "httpRequest"
    )
    requests = logs.parse_entries(
        raw_entries, "is_request", *map(logs.column_name, logs.HTTP_ATTRIBUTES)
    )
    return requests.where("is_request").drop("is_request")


def log_origin_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract source location and operation attributes, dropping entries that have neither."""
    columns = [logs.column_name(attribute) for attribute in logs.ORIGIN_ATTRIBUTES]
    return _read_entry_fields(spark, folder, *columns).dropna(how="all", subset=columns)


def log_attribute_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each entry's log attributes (ID, labels, request, origin and payload fields) into typed rows."""
    rows = attributes.explode_attributes(
        _read_entry_fields(spark, folder, "log_attributes"), "log_attributes"
    )
    return rows.selectExpr(
        "entry_id", "attribute", "json_type", "text_value", "number_value"
    )


def scoped_log_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries of a project, a folder, an organization and a billing account within a time window."""
    parents = [
        f"projects/{MAIN_PROJECT}",
        "folders/4400170001",
        "organizations/7100420001",
        "billingAccounts/00A0A0-00B0B0-00C0C0",
    ]
    time_condition = filters.window_condition("-1d", "2024-01-30T18:00:00-05:00", NOW)
    condition = (
        f"{filters.scope_condition(resource_names=parents)} AND {time_condition}"
    )
    return _read_entry_fields(
        spark,
        folder,
        "resource_name",
        "log_id",
        "time_unix_nano",
        "service_name",
        where=condition,
    )


def filter_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Run four saved searches in one pass: by severity list, minimum severity, log and payload, and HTTP status."""
    searches = {
        "severity_in": LogFilter(severities=["ERROR", "CRITICAL"]),
        "min_severity": LogFilter(min_severity="WARNING"),
        "log_and_payload": LogFilter(
            log_name=f"projects/{MAIN_PROJECT}/logs/stdout", payload={"tenant": "amber"}
        ),
        "server_error": LogFilter(status=(500, 599)),
    }
    raw_entries = _read_entries(spark, folder).select("entry_id", "entry")
    return filters.search_logs(
        raw_entries, searches, "time_unix_nano", "severity_text", "service_name"
    )


def log_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count entries overall, by severity and by service, ranked by descending count."""
    return log_reports.count_logs_by_dimension(
        _read_entries(spark, folder),
        {"severity": "severity_text", "service": "service_name"},
    )


def server_errors_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Server errors by the log attribute ``http.request.method``."""
    raw_entries = logs.prefilter_by_member(_read_entries(spark, folder), "httpRequest")
    entries = logs.parse_entries(
        raw_entries, "http_response_status_code", "log_attributes"
    )
    server_errors = entries.where(log_reports.IS_SERVER_ERROR)
    return attributes.count_attribute_values(
        server_errors, "http.request.method", strings_only=True
    ).toDF("method", "entries")


def union_provider_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Union the error logs of all providers, using one threshold because they share the same severity bands."""
    archive = Archive(spark, folder)
    gcloud_logs = extend(
        logs.normalize_logs(archive.table("log_entries")),
        provider=quote(schemas.PROVIDER),
    )
    tables = [
        extend(gcloud_logs, source_id="entry_id"),
        extend(archive.stored("otlp_logs"), source_id="row_id"),
    ]
    all_logs = union_telemetry(schemas.LOGS, tables, keep=["provider", "source_id"])
    return select(
        all_logs.where(f"severity_number >= {severity.ERROR}"),
        *(
            "provider",
            "source_id",
            "time_unix_nano",
            "service_name",
            "severity_number",
            "severity_text",
        ),
        *("trace_id", "body"),
        is_fatal=f"severity_number >= {severity.FATAL}",
    )


def service_http_health(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each service's hourly request count, error ratio and exact latency percentiles."""
    return log_reports.summarize_http_health(_read_entries(spark, folder))


def slo_burn_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each service's error budget burn rate over 1, 6 and 24 hours for a 99.9% availability SLO."""
    return log_reports.compute_burn_rates(_read_entries(spark, folder), budget=0.001)


def trace_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each trace's time range, services and first error."""
    return log_reports.summarize_traces(_read_entries(spark, folder))


def operation_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the duration of each long-running operation and identify those that never finished."""
    return log_reports.compute_operation_durations(_read_entries(spark, folder))


def log_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each log's volume and its counts of malformed, oversized, replayed and late deliveries."""
    return log_reports.build_delivery_report(_read_entries(spark, folder))


def error_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group each service's errors by message signature, ignoring numbers and IDs."""
    return log_reports.group_errors_by_signature(_read_entries(spark, folder))


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate latency percentiles per parent and across the fleet."""
    return sketches.estimate_latency_quantiles(_read_entries(spark, folder))


def approx_distinct_callers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct caller address counts per parent, by day and overall, from stored daily sketches."""
    daily_sketches = write_table(
        sketches.build_daily_caller_sketches(_read_entries(spark, folder)),
        new_folder(spark, "daily-callers"),
    )
    return sketches.estimate_distinct_callers(daily_sketches)


def frequent_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Find the URLs that account for at least 0.1% of all requests."""
    return sketches.find_frequent_urls(_read_entries(spark, folder), share=0.001)


def infer_log_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Train and store a model on labeled messages before the last day, then predict severity bands for the rest."""
    entries = _read_entry_fields(
        spark, folder, "body", "severity_number", "time_unix_nano"
    ).where("body IS NOT NULL")
    entries_with_band = extend(entries, band=messages.severity_band("severity_number"))
    is_training_example = (
        f"(band IS NOT NULL AND time_unix_nano < {LAST_DAY_START}) IS TRUE"
    )
    dataset = checkpoint(
        select(
            entries_with_band,
            "entry_id",
            "band",
            "body",
            is_example=is_training_example,
        )
    )
    model = write_table(
        messages.train_severity_model(dataset.where("is_example")),
        new_folder(spark, "severity-model"),
    )
    return messages.predict_band(
        select(dataset.where("NOT is_example"), "entry_id", "body", actual_band="band"),
        model,
    )


def mine_log_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's mined template, its frequency and whether it first appeared on the last day."""
    entries = _read_entry_fields(spark, folder, "time_unix_nano", "body").where(
        "body IS NOT NULL"
    )
    entries_with_usage = messages.with_template_usage(messages.with_templates(entries))
    return extend(
        entries_with_usage, is_new=f"first_seen_unix_nano >= {LAST_DAY_START} IS TRUE"
    )
