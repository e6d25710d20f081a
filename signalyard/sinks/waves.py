"""Delivery for exports whose folder is accessible only through Spark, where tasks cannot write their own journal.

Requests are sent in batches called **waves**, and Spark writes the journal as tables. Before a wave is sent, its
requests are recorded with unknown status, which the actual outcomes then supersede. A retried task cannot tell what its
first attempt sent, so it sends nothing. Delivery is thus at-most-once, and a crash leaves at most one wave to reconcile.
"""

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.sql import extend, quote, select
from signalyard.sinks.delivery import (
    INTERRUPTED,
    JOURNAL_SCHEMA,
    PENDING,
    UNKNOWN,
    RequestSender,
    repartition_by_lane,
)
from signalyard.storage import Folder
from signalyard.tasks import map_partitions
from signalyard.workspace import checkpoint, new_folder


class Waves:
    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark = spark
        self.folder = folder

    def deliver(
        self, requests: DataFrame, sender: RequestSender, num_lanes: int, wave_size: int
    ) -> DataFrame:
        """Send ``wave_size`` requests per lane per wave, skipping stopped lanes, and return this run's journal records."""
        queue = Folder(self.spark, new_folder(self.spark, "waves"))
        stopped_lanes = []
        requests_with_wave = extend(requests, wave=f"(request_no - 1) div {wave_size}")
        requests_with_wave.write.partitionBy("wave").parquet(queue.uri)
        for wave in sorted(
            int(name.removeprefix("wave=")) for name in queue.names(".")
        ):
            wave_path = f"waves/{sender.run_no:06d}-{wave:09d}"
            queued = self.spark.read.schema(requests.schema).parquet(
                f"{queue.uri}/wave={wave}"
            )
            # With no upstream shuffle, the send stage is never resubmitted, so a task can always detect that it is a retry.
            to_send = checkpoint(
                repartition_by_lane(
                    queued.where(~queued["lane"].isin(stopped_lanes)), num_lanes
                )
            )
            unknown_outcome = {
                "status": quote(UNKNOWN),
                "attempts": "int(NULL)",
                "detail": quote(INTERRUPTED),
            }
            self._publish(
                select(
                    to_send,
                    "lane",
                    "request_no",
                    run_no=str(sender.run_no),
                    **unknown_outcome,
                ),
                f"{wave_path}/begun",
            )
            self._publish(
                map_partitions(to_send, sender.post_once, JOURNAL_SCHEMA),
                f"{wave_path}/ended",
            )
            pending_lanes = (
                self._read([f"{wave_path}/ended"])
                .where(f"status = '{PENDING}'")
                .select("lane")
                .distinct()
            )
            stopped_lanes += [row.lane for row in pending_lanes.collect()]
        return self.records().where(f"run_no = {sender.run_no}")

    def records(self) -> DataFrame:
        """Return the last known outcome of each request in each wave."""
        wave_tables = (
            [f"waves/{wave}/{state}" for state in ("ended", "begun")]
            for wave in self.folder.names("waves")
        )
        latest = (
            next((path for path in paths if self.folder.has(f"{path}.whole")), None)
            for paths in wave_tables
        )
        return self._read(list(filter(None, latest)))

    def _publish(self, records: DataFrame, path: str) -> None:
        records.write.parquet(f"{self.folder.uri}/{path}")
        self.folder.publish_text(f"{path}.whole", "")

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(JOURNAL_SCHEMA).parquet(
            *(f"{self.folder.uri}/{path}" for path in paths)
        )
