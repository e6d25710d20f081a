"""Jobs that backfill the streaming tables from the archive and return their final state.

The archive is replayed in three incremental loads. The streaming job stops after each and restarts from its checkpoint.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from signalyard import schemas
from signalyard.operators.loads import read_valid_rows, split_into_loads
from signalyard.operators.metrics import SERIES_KEY
from signalyard.plans.settings import EXPORT_PROJECT, NOW
from signalyard.sinks.folder_transport import FolderTransport
from signalyard.sources.connection import Connection
from signalyard.sources.files import Archive
from signalyard.streaming import export, logs, metrics
from signalyard.streaming.arrivals import get_output_table, replay
from signalyard.workspace import new_folder

# Sort expression that gives the arrival order of each table's rows.
_ARRIVAL_ORDER = {
    "log_entries": "unix_micros(landed_at)",
    "metric_series": "unix_micros(fetched_at)",
    "otlp_logs": "row_id",
    "otlp_metrics": "point_id",
}


def _run_backfill(
    spark: SparkSession, folder: str, table: str, job: Callable[..., DataStreamWriter]
) -> str:
    """Replay an archive table through ``job`` and return the job's folder."""
    job_folder = new_folder(spark, "stream")
    loads = split_into_loads(
        Archive(spark, folder).table(table), _ARRIVAL_ORDER[table], 3
    )
    replay(loads, table, f"{job_folder}/inbox", partial(job, folder=job_folder))
    return job_folder


def _bind_outbox(
    spark: SparkSession, job: Callable[..., DataStreamWriter], **options
) -> Callable[..., DataStreamWriter]:
    connection = Connection(FolderTransport(spark, new_folder(spark, "outbox")))
    return partial(job, project=EXPORT_PROJECT, connection=connection, **options)


def stream_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the streaming log table, deduplicated regardless of how far apart duplicates arrive."""
    job_folder = _run_backfill(spark, folder, "log_entries", logs.stream_logs)
    return read_valid_rows(get_output_table(spark, job_folder)).selectExpr(
        "parent", "insert_id", "entry_id", *schemas.LOGS
    )


def stream_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count entries and errors per service in five-minute windows."""
    return get_output_table(
        spark, _run_backfill(spark, folder, "log_entries", logs.stream_error_counts)
    ).read()


def stream_error_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of three or more errors per service, such as crash loops."""
    return logs.error_bursts(
        spark, _run_backfill(spark, folder, "log_entries", logs.stream_error_runs)
    )


def stream_latest_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest point for each series."""
    latest_df = get_output_table(
        spark,
        _run_backfill(spark, folder, "metric_series", metrics.stream_latest_points),
    ).read()
    return latest_df.selectExpr(
        *SERIES_KEY, "time_unix_nano", "int_value", "double_value", "record_id"
    )


def stream_export_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming log export and return each row's delivery status."""
    job = _bind_outbox(spark, export.stream_export_logs, keep=["row_id"], now=NOW)
    receipts_df = get_output_table(
        spark, _run_backfill(spark, folder, "otlp_logs", job)
    ).read()
    return receipts_df.selectExpr(
        "row_id", "status", "reason", "log_name", "entry_time", "severity"
    ).distinct()


def stream_export_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming metric export and return each point's delivery status."""
    job = _bind_outbox(spark, export.stream_export_metrics, keep=["point_id"])
    receipts_df = get_output_table(
        spark, _run_backfill(spark, folder, "otlp_metrics", job)
    ).read()
    return receipts_df.selectExpr(
        "point_id", "status", "reason", "metric_type", "metric_labels", "end_time"
    )
