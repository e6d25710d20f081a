"""Jobs that load the archive into stored tables and read the results back.

Merge jobs split the archive into two batches by arrival time and merge the second batch into the first.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from signalyard import schemas
from signalyard.instants import HOUR
from signalyard.operators import loads
from signalyard.operators.alerts import IS_OPEN
from signalyard.operators.metrics import SERIES_KEY
from signalyard.plans.settings import MAIN_PROJECT, NOW
from signalyard.sources.files import Archive
from signalyard.sources.polling import DeliveredLogs, LogSync
from signalyard.storage import StoredTable
from signalyard.workspace import new_folder, write_table

MergeFunction = Callable[[StoredTable, DataFrame, str], None]


def _merge_loads(
    spark: SparkSession, folder: str, source: str, arrival: str, merge: MergeFunction
) -> DataFrame:
    table = StoredTable(spark, new_folder(spark, source))
    batches = loads.split_into_loads(
        Archive(spark, folder).table(source), f"unix_micros({arrival})", 2
    )
    for batch_index, batch in enumerate(batches):
        merge(table, batch, f"backlog-{batch_index}")
    return table.read()


def ingest_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all log deliveries into a stored table, quarantining malformed rows."""
    table = StoredTable(spark, new_folder(spark, "logs"))
    rows = loads.ingest_logs(
        table, Archive(spark, folder).table("log_entries"), "backlog"
    )
    return rows.selectExpr("entry_id", *schemas.LOGS)


def ingest_metric_series(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all polled metric points into a stored table, quarantining invalid records."""
    table = StoredTable(spark, new_folder(spark, "points"))
    rows = loads.ingest_metrics(
        table, Archive(spark, folder).table("metric_series"), "backlog", quarantine=True
    )
    return rows.selectExpr("record_id", "position", *schemas.METRICS)


def merge_log_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Merge logs into an archive table, deduplicating replayed entries."""
    return _merge_loads(spark, folder, "log_entries", "landed_at", loads.merge_logs)


def merge_metric_points(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert metric points by series and timestamp, keeping the value from the latest poll."""
    return _merge_loads(
        spark, folder, "metric_series", "fetched_at", loads.merge_points
    ).selectExpr(
        *SERIES_KEY,
        "time_unix_nano",
        "start_time_unix_nano",
        "metric_kind",
        "int_value",
        "double_value",
        "record_id",
    )


def upsert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest state of each incident, tracking its first and last poll times."""
    return _merge_loads(
        spark, folder, "alert_records", "polled_at", loads.merge_incidents
    ).selectExpr(
        *(
            "alert_name",
            "record_id",
            "project",
            "policy_id",
            "state",
            f"{IS_OPEN} AS is_open",
        ),
        *("opened_at", "closed_at", "first_polled_at", "polled_at AS last_polled_at"),
    )


def policy_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each policy's settings."""
    return _merge_loads(
        spark, folder, "policy_records", "polled_at", loads.merge_policy_history
    ).drop("record_id")


def sync_log_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Sync two days of logs by polling every 12 hours, simulating a main-project outage on the second poll."""
    archive = Archive(spark, folder)
    poll_times = [NOW - hours * HOUR for hours in (36, 24, 12, 0)]
    source = DeliveredLogs(
        archive.table("log_entries"),
        outages=[(f"projects/{MAIN_PROJECT}", poll_times[1])],
    )
    parents = write_table(archive.stored("log_entries").select("parent").distinct())
    path = new_folder(spark, "logs")
    for poll_time in poll_times:
        LogSync(StoredTable(spark, path), start=NOW - 48 * HOUR).poll(
            source, parents, poll_time
        )
    poll_no_expr = f"int(array_position(array({', '.join(map(str, poll_times))}), polled_unix_nano)) AS poll_no"
    valid_rows = loads.read_valid_rows(StoredTable(spark, path))
    return valid_rows.selectExpr(
        "entry_id", "parent", "insert_id", poll_no_expr, *schemas.LOGS
    )
