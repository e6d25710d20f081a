"""Jobs that profile the archive's resources, log attributes and metric labels."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import alerts, inventory, metrics
from signalyard.operators.logs import distinct_entries
from signalyard.sources.files import Archive


def resource_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List all resources in logs, metrics or incidents to find those with missing or stale telemetry."""
    archive = Archive(spark, folder)
    fields = ("resource_key", "resource_type", "service_name")
    return inventory.build_resource_inventory(
        distinct_entries(archive.table("log_entries"), *fields),
        metrics.extract_samples(archive.table("metric_series")),
        alerts.get_latest_incidents(archive.table("alert_records"), "state", *fields),
    )


def log_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the types and first-seen times of each service's log attributes to detect schema drift."""
    entries = distinct_entries(
        Archive(spark, folder).table("log_entries"), "service_name", "log_attributes"
    )
    return inventory.profile_attributes(entries)


def metric_label_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each metric label's cardinality and the number of series that would remain if it were dropped."""
    return inventory.compute_label_cardinality(
        metrics.extract_samples(Archive(spark, folder).table("metric_series"))
    )
