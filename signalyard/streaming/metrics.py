"""A streaming job that maintains the latest point of each series from metric polls."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from signalyard.operators import loads, metrics
from signalyard.operators.ordered import last_per_key
from signalyard.storage import StoredTable
from signalyard.streaming.arrivals import for_each_batch, get_output_table
from signalyard.workspace import checkpoint


def latest_points(points: DataFrame) -> DataFrame:
    """Return the latest point of each series, breaking timestamp ties by the most recent poll."""
    return last_per_key(
        points, metrics.SERIES_KEY, ["time_unix_nano", *metrics.POLL_ORDER]
    )


def stream_latest_points(raw: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain a table of :func:`latest_points`; invalid records go to a sibling ``quarantine`` table."""

    def upsert_batch(batch: DataFrame, load: str) -> None:
        records = checkpoint(batch)
        invalid = records.where("reason IS NOT NULL").select(
            "record_id", "project", "fetched_at", "reason", "raw"
        )
        StoredTable(
            batch.sparkSession, f"{folder}/{loads.QUARANTINE_PARTITION}"
        ).append(invalid, load)
        table = get_output_table(batch.sparkSession, folder)
        updates = latest_points(
            metrics.explode_valid_points(
                metrics.repartition_records(records.drop("raw"))
            )
        )
        table.upsert(updates, load, metrics.SERIES_KEY, latest_points)

    return for_each_batch(
        loads.keep_raw_if_invalid(
            metrics.validate_keyed_series(raw, "series"), "series"
        ),
        folder,
        upsert_batch,
    )
