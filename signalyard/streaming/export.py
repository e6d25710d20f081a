"""Streaming export of flat rows to the services, with at-least-once delivery.

Each micro-batch is a separate export. A batch replayed after a restart reuses its plan and journal, and sends
only what is still pending, with the same timestamps and ids. Receipts are appended to the job's output table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from signalyard.functions.sql import extend, quote
from signalyard.sinks.conform import check_project
from signalyard.sinks.export import Export
from signalyard.sources.connection import Connection
from signalyard.streaming.arrivals import for_each_batch, get_output_table


def stream_export_logs(
    rows: DataFrame,
    project: str,
    connection: Connection,
    folder: str,
    *,
    keep: Sequence[str] = (),
    now: int | None = None,
) -> DataStreamWriter:
    """Export incoming log rows to ``project``. Invalid rows get a ``rejected`` receipt and do not fail the stream."""
    check_project(project)

    def plan_export(export: Export, batch: DataFrame, load: str) -> None:
        # Include the batch name in generated insert ids so that identical rows in different batches get distinct ids.
        export.plan_logs(
            extend(batch, _batch=quote(load)),
            project,
            keep=keep,
            quarantine=True,
            now=now,
        )

    return _export_each_batch(rows, connection, folder, plan_export)


def stream_export_metrics(
    rows: DataFrame,
    project: str,
    connection: Connection,
    folder: str,
    *,
    keep: Sequence[str] = (),
) -> DataStreamWriter:
    """Like :func:`stream_export_logs`, for metrics. Series are ordered within a batch; late points are still sent."""
    check_project(project)

    def plan_export(export: Export, batch: DataFrame, _load: str) -> None:
        export.plan_metrics(batch, project, keep=keep, quarantine=True)

    return _export_each_batch(rows, connection, folder, plan_export)


def _export_each_batch(
    rows: DataFrame,
    connection: Connection,
    folder: str,
    plan_export: Callable[[Export, DataFrame, str], None],
) -> DataStreamWriter:
    def export_batch(batch: DataFrame, load: str) -> None:
        export = Export(batch.sparkSession, f"{folder}/exports/{load}")
        if not export.is_planned():
            plan_export(export, batch, load)
        # A delivery failure stops the stream at this batch, so that a restart sends the pending requests.
        export.deliver(connection)
        get_output_table(batch.sparkSession, folder).append(
            extend(export.receipts(), batch=quote(load)), load
        )

    return for_each_batch(rows, folder, export_batch)
