"""Jobs that analyze the archive's service graph snapshots, on their own or joined with other telemetry."""

from pyspark.sql import DataFrame, SparkSession

from signalyard import schemas
from signalyard.functions.sql import aggregate, extend, select
from signalyard.operators import (
    alerts,
    attributes,
    graph,
    metrics,
    service_health,
    topology,
)
from signalyard.operators.filters import filter_by_time_window
from signalyard.operators.logs import distinct_entries
from signalyard.operators.union import (
    aggregate_service_calls,
    union_all,
    union_telemetry,
)
from signalyard.plans.settings import NODE_NAMING, NOW
from signalyard.sources import readers
from signalyard.sources.files import Archive
from signalyard.workspace import checkpoint, new_folder


def _read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return Archive(spark, folder).table("topology_snapshots")


def _read_graphs(spark: SparkSession, folder: str) -> DataFrame:
    return topology.decode_graphs(
        _read_snapshots(spark, folder),
        quarantine=new_folder(spark, "malformed-snapshots"),
    )


def _read_current_graphs(spark: SparkSession, folder: str) -> DataFrame:
    return topology.get_current_graphs(
        Archive(spark, folder).stored("topology_snapshots")
    )


def _build_call_graph(spark: SparkSession, folder: str) -> DataFrame:
    return checkpoint(traffic_edges(spark, folder).select("source_id", "target_id"))


def _read_open_incidents(spark: SparkSession, folder: str) -> DataFrame:
    records = Archive(spark, folder).table("alert_records")
    return alerts.open_incidents(
        alerts.get_latest_incidents(records, "state", "service_name")
    )


def read_service_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Read the service dependencies from every snapshot, quarantining malformed snapshots."""
    quarantine_dir = new_folder(spark, "malformed-snapshots")
    return readers.read_service_dependencies(
        spark, _read_snapshots(spark, folder), quarantine=quarantine_dir
    ).drop("project")


def topology_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes of every snapshot with their service name, type and environment."""
    return topology.nodes(_read_graphs(spark, folder)).drop(
        "project", "attributes", "non_finite"
    )


def topology_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges of every snapshot as stored, with their error rate."""
    return topology.edges(_read_graphs(spark, folder)).drop(
        "project", "attributes", "non_finite"
    )


def topology_attribute_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Explode node and edge attributes into one typed row per ID, label list and property."""
    graphs = _read_graphs(spark, folder)
    elements = union_all(
        df.selectExpr(
            "snapshot_id",
            f"'{element_type}' AS element",
            "position",
            "attributes",
            "non_finite",
        )
        for element_type, df in {
            "node": topology.nodes(graphs),
            "edge": topology.edges(graphs),
        }.items()
    )
    exploded = attributes.explode_attributes(elements, "attributes")
    return extend(
        exploded,
        number_value="IF(json_type = 'null', non_finite[attribute], number_value)",
    ).selectExpr(
        *("snapshot_id", "element", "position", "attribute"),
        "IF(number_value IS NULL, json_type, 'number') AS json_type",
        "IF(item_count IS NULL, text_value, NULL) AS text_value",
        *("number_value", "item_count", "json_value"),
    )


def traffic_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fleet-wide call graph from each project's current snapshot."""
    return topology.build_call_graph(_read_current_graphs(spark, folder))


def topology_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dependencies added or removed between consecutive snapshots of each project."""
    return topology.diff_snapshot_edges(_read_graphs(spark, folder))


def union_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate calls between named services across all providers."""
    gcloud_dependencies = topology.build_service_dependencies(
        _read_current_graphs(spark, folder)
    )
    peer_dependencies = Archive(spark, folder).stored("peer_dependencies")
    return aggregate_service_calls(
        union_telemetry(schemas.DEPENDENCIES, [gcloud_dependencies, peer_dependencies])
    )


def dependency_health(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each call with the target service's open incidents and its log and error counts for the last 24 hours."""
    entries = distinct_entries(
        Archive(spark, folder).table("log_entries"), "service_name", "severity_number"
    )
    calls = traffic_edges(spark, folder).drop("edge_count")
    recent_entries = filter_by_time_window(entries, "-24h", "now", NOW)
    return service_health.compute_dependency_health(
        calls, recent_entries, _read_open_incidents(spark, folder), NODE_NAMING
    )


def incident_blast_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Find all services that depend, directly or transitively, on a service with an open incident."""
    return service_health.compute_blast_radius(
        _build_call_graph(spark, folder),
        _read_open_incidents(spark, folder),
        NODE_NAMING,
    )


def service_criticality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each service's criticality by its caller count and its PageRank in the call graph."""
    calls = _build_call_graph(spark, folder)
    scores_and_callers = union_all(
        [graph.page_rank(calls), select(calls, "source_id", node_id="target_id")]
    )
    return aggregate(
        scores_and_callers, ["node_id"], callers="count(source_id)", score="max(score)"
    )


def dependency_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of services with circular dependencies."""
    return graph.find_cycles(_build_call_graph(spark, folder))


def rank_root_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the likely root causes of each incident, with supporting evidence."""
    archive = Archive(spark, folder)
    return service_health.root_causes(
        _build_call_graph(spark, folder),
        alerts.get_latest_incidents(
            archive.table("alert_records"), "service_name", "opened_at"
        ),
        distinct_entries(
            archive.table("log_entries"), "service_name", "severity_number"
        ),
        metrics.extract_samples(archive.table("metric_series")),
        NODE_NAMING,
    )


def correlate_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Group incidents into outages when they opened within ten minutes on the same or adjacent services."""
    incidents = alerts.get_latest_incidents(
        Archive(spark, folder).table("alert_records"), "service_name", "opened_at"
    )
    return service_health.outages(
        _build_call_graph(spark, folder), incidents, NODE_NAMING
    )


def reconcile_service_map(spark: SparkSession, folder: str) -> DataFrame:
    """Find traced calls missing from the service map, and mapped calls missing from the traces."""
    entries = distinct_entries(
        Archive(spark, folder).table("log_entries"),
        "service_name",
        "trace_id",
        "span_id",
    )
    calls = traffic_edges(spark, folder).select("source_id", "target_id")
    return service_health.reconcile_calls(calls, entries, NODE_NAMING)
