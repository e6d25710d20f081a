"""Jobs that process the archive's polled incidents and alerting policies."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import alerts, bursts, incident_reports
from signalyard.operators.logs import distinct_entries, entry_fields
from signalyard.operators.ordered import with_row_number
from signalyard.plans.settings import NODE_NAMING, NOW
from signalyard.sources.files import Archive


def _read_incidents(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    return alerts.get_latest_incidents(
        Archive(spark, folder).table("alert_records"), *fields
    )


def _read_open_incidents(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    return alerts.open_incidents(
        _read_incidents(spark, folder, "state", *fields)
    ).selectExpr("alert_name", *fields)


def _read_policies(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    records = Archive(spark, folder).table("policy_records")
    return alerts.get_latest_policies(records, "policy_id", *fields).selectExpr(
        "policy_id", *fields
    )


def normalize_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize every incident record, open or closed, to the 17-column incident schema."""
    return alerts.normalize_alerts(
        Archive(spark, folder).table("alert_records").select("record_id", "alert")
    )


def normalize_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize every policy record to the 11-column policy schema."""
    return alerts.normalize_policies(
        Archive(spark, folder).table("policy_records").select("record_id", "policy")
    )


def newest_open_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all open incidents across the fleet, newest first."""
    incidents = _read_open_incidents(
        spark, folder, "policy_name", "policy_severity", "metric_type", "opened_at"
    )
    ranked = with_row_number(
        incidents, [], ["opened_at DESC", "alert_name"], "position"
    )
    return ranked.selectExpr("position", *incidents.columns)


def incidents_with_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Join each open incident to its policy's latest settings, including notification channels."""
    policy_columns = (
        "display_name",
        "enabled",
        "severity",
        "condition_count",
        "notification_channels",
        "documentation",
    )
    incidents = _read_open_incidents(spark, folder, "policy_id", "opened_at")
    return incident_reports.join_incident_policies(
        incidents, _read_policies(spark, folder, *policy_columns)
    )


def incident_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Join each incident to its resource's logs, from ten minutes before it opened until it closed."""
    incidents = _read_incidents(spark, folder, "resource_key", "opened_at", "closed_at")
    raw_entries = (
        Archive(spark, folder).table("log_entries").select("entry_id", "entry")
    )
    entries = entry_fields(
        raw_entries, "resource_key", "time_unix_nano", "severity_number"
    )
    joined = incident_reports.join_incident_logs(incidents, entries, NOW)
    return joined.selectExpr(
        "alert_name", "entry_id", "time_unix_nano", "offset_nanos", "severity_number"
    )


def policy_noise(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize incident counts, mean time to close and total firing time to find noisy or silent policies."""
    incidents = _read_incidents(
        spark, folder, "policy_id", "state", "opened_at", "closed_at"
    )
    return incident_reports.summarize_policy_noise(
        incidents, _read_policies(spark, folder), NOW
    )


def alert_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Match each service's error bursts to incidents to find bursts that triggered no alert."""
    raw_entries = (
        Archive(spark, folder)
        .table("log_entries")
        .where("startswith(parent, 'projects/')")
    )
    entries = distinct_entries(raw_entries, "severity_number", "service_name").where(
        "service_name <> ''"
    )
    incidents = _read_incidents(spark, folder, "service_name", "opened_at", "closed_at")
    return bursts.compute_alert_coverage(
        bursts.find_bursts(entries), incidents, NODE_NAMING, NOW
    )
