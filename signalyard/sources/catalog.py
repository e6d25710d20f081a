"""Expose a project's four tables as SQL views backed by an archive or a live connection."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from signalyard import schemas
from signalyard.functions.sql import check_sql_name, extend, quote
from signalyard.instants import resolve_window
from signalyard.operators import alerts, logs, topology
from signalyard.operators.cutoff import top_k_rows
from signalyard.operators.filters import between
from signalyard.operators.loads import read_valid_rows
from signalyard.operators.ordered import cap_rows
from signalyard.operators.records import fail_on_invalid_rows
from signalyard.operators.topology_messages import decode_snapshots
from signalyard.sources import live_tables
from signalyard.sources.connection import Connection, RetryPolicy
from signalyard.sources.files import Archive
from signalyard.sources.listings import (
    LogListing,
    OpenAlertListing,
    PolicyListing,
    project_list,
)
from signalyard.sources.readers import fetch_snapshots
from signalyard.sources.scan_runner import ScanRunner
from signalyard.sources.transports import find_saved_responses

TABLES = {
    "logs.entries": schemas.LOGS,
    "alerts.open": schemas.INCIDENTS,
    "alerts.policies": schemas.POLICIES,
    "service_map.dependencies": schemas.DEPENDENCIES,
}

# Options accepted by attach, with their defaults. The five after "project" apply only to logs.
_DEFAULTS = {
    "project": "",
    "filter": "",
    "start_time": "",
    "end_time": "",
    "order_by": "timestamp desc",
    "page_size": 1000,
    "max_rows": 0,
    "retries": 4,
    "timeout": 60,
    "app_topology_endpoint": "",
}


def attach(
    spark: SparkSession,
    name: str,
    source: Archive | Connection,
    /,
    now: int | None = None,
    quarantine: str | None = None,
    **options: str | int,
) -> dict[str, str]:
    """Register a project's four tables as read-only views, e.g. ``<name>_logs_entries``, and return view names by table.

    Option names are case-insensitive. ``filter``, ``start_time``, ``end_time``, ``order_by`` and ``page_size`` apply
    to the logs, and ``max_rows``, ``retries`` and ``timeout`` to all four tables. For an archive, ``filter`` is a
    Spark SQL predicate on the log columns; for a connection, it is written in the service's query language.

    Live views refetch on every query. Time bounds and exact severity filters are pushed down to the log requests
    unless ``max_rows`` is set. A failed scan fails the query unless ``quarantine`` names a folder for
    :func:`signalyard.failed_scans`. The project is optional for saved responses; if omitted, all saved scans are read.
    """
    views = _get_view_names(name)
    settings = _resolve_options(options)
    projects = project_list(settings["project"] or None)
    if not projects and (
        isinstance(source, Archive) or not find_saved_responses(source.transport)
    ):
        raise ValueError("a project is required")
    start, end = resolve_window(settings["start_time"], settings["end_time"], now)
    listing = LogListing(
        projects=projects,
        start=start,
        end=end,
        patience=RetryPolicy(settings["retries"], settings["timeout"]),
        **{
            option: settings[option]
            for option in ("filter", "order_by", "page_size", "max_rows")
        },
    )
    if isinstance(source, Archive):
        tables = _read_stored_tables(source, listing)
        live_tables.drop_view(spark, views["logs.entries"])
    else:
        endpoint = settings["app_topology_endpoint"] or source.topology_endpoint
        runner = ScanRunner.of(
            spark, replace(source, topology_endpoint=endpoint), quarantine
        )
        tables = _read_other_live_tables(spark, runner, listing)
        live_tables.create_log_view(spark, views["logs.entries"], listing, runner)

    for table, df in tables.items():
        df.selectExpr(*TABLES[table]).createOrReplaceTempView(views[table])
    return views


def detach(spark: SparkSession, name: str) -> None:
    """Drop the views that :func:`attach` registered under ``name``."""
    for view in _get_view_names(name).values():
        live_tables.drop_view(spark, view)


def _get_view_names(name: str) -> dict[str, str]:
    check_sql_name(name)
    return {table: f"{name}_{table.replace('.', '_')}" for table in TABLES}


def _resolve_options(options: dict) -> dict:
    overrides = {option.lower(): value for option, value in options.items()}
    if len(overrides) < len(options):
        raise ValueError("an option is given twice")
    for option, value in overrides.items():
        if option not in _DEFAULTS:
            raise ValueError(
                f"unknown option {option!r}; the options are {', '.join(_DEFAULTS)}"
            )
        if not isinstance(value, type(_DEFAULTS[option])):
            raise ValueError(
                f"{option} must be of type {type(_DEFAULTS[option]).__name__}, not {value!r}"
            )
    return _DEFAULTS | overrides


def _read_stored_tables(archive: Archive, listing: LogListing) -> dict[str, DataFrame]:
    (project,) = listing.projects
    project_filter = f"project = {quote(project)}"
    if archive.logs:
        in_window = logs.with_origin(
            read_valid_rows(archive.logs, listing.start, listing.end)
        )
    else:
        in_window = between(
            logs.normalize_logs(archive.table("log_entries")),
            listing.start,
            listing.end,
        )
    entries = in_window.where(f"parent = {quote(f'projects/{project}')}").where(
        listing.filter or "true"
    )
    time_sort_key = "~time_unix_nano" if listing.newest_first else "time_unix_nano"
    # An incident or policy belongs to the project that polled it last, so deduplicate across projects before filtering.
    incidents = alerts.get_latest_incidents(archive.table("alert_records")).where(
        project_filter
    )
    policies = alerts.get_latest_policies(archive.table("policy_records")).where(
        project_filter
    )
    dependencies = topology.build_service_dependencies_lazy(
        archive.stored("topology_snapshots").where(project_filter)
    )
    tables_with_order = {
        "logs.entries": (
            entries,
            ["time_unix_nano IS NULL", time_sort_key, "entry_id"],
        ),
        "alerts.open": (alerts.open_incidents(incidents), ["record_id"]),
        "alerts.policies": (policies, ["record_id"]),
        "service_map.dependencies": (dependencies, ["position"]),
    }
    return {
        table: top_k_rows(df, order, listing.max_rows)
        for table, (df, order) in tables_with_order.items()
    }


def _read_other_live_tables(
    spark: SparkSession, runner: ScanRunner, listing: LogListing
) -> dict[str, DataFrame]:
    shared_options = {
        "projects": listing.projects,
        "max_rows": listing.max_rows,
        "patience": listing.patience,
    }
    return {
        "alerts.open": live_tables.live_open_alerts(
            spark, OpenAlertListing(**shared_options), runner
        ),
        "alerts.policies": live_tables.live_policies(
            spark, PolicyListing(**shared_options), runner
        ),
        "service_map.dependencies": _read_live_dependencies(
            spark, runner.connection, listing
        ),
    }


def _read_live_dependencies(
    spark: SparkSession, connection: Connection, listing: LogListing
) -> DataFrame:
    if not listing.projects:
        return spark.createDataFrame([], schemas.to_ddl(schemas.DEPENDENCIES))
    # Nodes and edges reuse this shuffle, so each query fetches the graph only once.
    snapshots = fetch_snapshots(
        spark, connection, listing.projects, listing.patience
    ).repartition("snapshot_id")
    decoded = extend(
        decode_snapshots(snapshots),
        reason="coalesce(reason, IF(graph IS NULL, 'malformed', NULL))",
    )
    dependencies = topology.build_service_dependencies(
        fail_on_invalid_rows(decoded, "topology snapshot", "project")
    )
    return cap_rows(dependencies, ["position"], listing.max_rows)
