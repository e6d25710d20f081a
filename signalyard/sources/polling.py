"""Incrementally load a stored log table by polling, with one watermark per parent.

A parent's **watermark** (``mark``) is the time of its last successful poll. The next poll starts slightly before it to
pick up late-arriving entries. A failed poll does not advance the watermark, so the parent catches up on the next one.
"""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from signalyard.functions.sql import (
    aggregate,
    extend,
    extend_without_pushdown,
    is_in,
    select,
)
from signalyard.instants import HOUR
from signalyard.operators import loads, logs
from signalyard.operators.joins import lookup_join
from signalyard.operators.union import union_all
from signalyard.sources.connection import Connection
from signalyard.sources.listings import LogListing
from signalyard.sources.pages import validate_pages, explode_items
from signalyard.sources.paging import scan_live
from signalyard.storage import StoredTable
from signalyard.workspace import compute_balanced_task_count, write_table

_WATERMARKS_PREFIX = "marks/"
_WATERMARK_SCHEMA = "parent STRING, mark BIGINT, reason STRING"

_DELIVERIES_PER_TASK = 250_000

# Takes a DataFrame of ``parent`` and ``since``, and the poll time. Returns the entries in that time range
# (``entry_id``, ``parent``, raw ``entry``) and the failures (``parent``, ``reason``).
LogSource = Callable[[DataFrame, int], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class LiveLogs:
    """Log source for the logging service. The filter, slicing and retry policy of ``listing`` apply to every parent."""

    connection: Connection
    listing: LogListing = LogListing()

    def __call__(self, targets: DataFrame, at: int) -> tuple[DataFrame, DataFrame]:
        spark = targets.sparkSession
        planned_scans = [
            (parent, scan)
            for parent, since in sorted(targets.select("parent", "since").collect())
            for scan in self.listing.of_parent(parent, since, at).scans()
        ]
        scan_result = scan_live(
            spark, self.listing, self.connection, [scan for _, scan in planned_scans]
        )
        parent_rows = [
            (scan_id, parent) for scan_id, (parent, _) in enumerate(planned_scans)
        ]
        parents = spark.createDataFrame(parent_rows, "scan_id BIGINT, parent STRING")
        records = explode_items(
            validate_pages(lookup_join(scan_result.pages, parents, ["scan_id"]))
        )
        failures = scan_result.outcomes.where("outcome = 'failed'").join(
            parents, "scan_id"
        )
        entries = select(
            records,
            "parent",
            entry_id=f"xxhash64({at}L, page_id, position)",
            entry="record",
        )
        return entries, aggregate(failures, ["parent"], reason="min(reason)")


@dataclass(frozen=True)
class DeliveredLogs:
    """Log source backed by a table of raw deliveries. A poll sees the rows that have landed by the poll time.

    ``outages`` lists the (parent, poll time) pairs that fail, to simulate how a schedule recovers.

    Entries outside a parent's time range are filtered out before parsing. The rest tend to be concentrated in a few
    files, so they are first repartitioned across all cores.
    """

    deliveries: DataFrame
    outages: Collection[tuple[str, int]] = ()

    def __call__(self, targets: DataFrame, at: int) -> tuple[DataFrame, DataFrame]:
        is_down = is_in(
            "parent",
            [parent for parent, outage_time in self.outages if outage_time == at],
        )
        landed = self.deliveries.where(f"landed_at <= timestamp_micros({at // 1000})")
        polled = lookup_join(
            landed, targets.where(f"NOT {is_down}"), ["parent"], "inner"
        )
        num_partitions = compute_balanced_task_count(
            landed, landed.count(), _DELIVERIES_PER_TASK
        )
        candidates = logs.prefilter_by_time(polled, "since", f"{at}L").repartition(
            num_partitions, "entry_id"
        )
        df = logs.entry_fields(candidates, "entry", "time_unix_nano").where(
            f"time_unix_nano BETWEEN since AND {at}"
        )
        return df.select("entry_id", "parent", "entry"), select(
            targets.where(is_down), "parent", reason="'outage'"
        )


@dataclass(frozen=True)
class LogSync:
    """Incremental loader for ``table``. ``start`` is the initial watermark and ``lookback`` is the allowed lateness.

    Each poll writes its watermarks to a new folder beside the table and uses that folder as its load id. Entries and
    watermarks therefore commit atomically, and an interrupted poll can be retried with the same or a later poll time.
    """

    table: StoredTable
    start: int
    lookback: int = HOUR

    def marks(self) -> DataFrame:
        """Return each polled ``parent`` with its watermark (``mark``), and the ``reason`` if its last poll failed."""
        if (folder := self.table.last_load(_WATERMARKS_PREFIX)) is None:
            return self.table.spark.createDataFrame([], _WATERMARK_SCHEMA).limit(0)
        return self.table.spark.read.schema(_WATERMARK_SCHEMA).parquet(
            f"{self.table.folder.uri}/{folder}"
        )

    def poll(self, source: LogSource, parents: DataFrame, at: int) -> DataFrame:
        """Load the entries of each ``parent`` up to time ``at`` and return the failed parents with their ``reason``.

        Deduplication keeps the copy from the earliest poll. An entry without an insert id cannot be deduplicated, so it
        is stored only if its timestamp is after the watermark. ``polled_unix_nano`` records each row's poll time.
        """
        previous = self.marks()
        state = parents.select("parent").distinct().join(previous, "parent", "left")
        mark = f"nvl(mark, {self.start}L)"
        targets = write_table(
            select(state, "parent", mark=mark, since=f"{mark} - {self.lookback}")
        )
        fetched, failed = source(targets.drop("mark"), at)

        updates = extend(
            targets.join(failed, "parent", "left"),
            mark=f"IF(reason IS NULL, greatest(mark, {at}), mark)",
        )
        load_id = f"{_WATERMARKS_PREFIX}{uuid.uuid4().hex}"
        watermarks = union_all(
            [previous.join(targets, "parent", "left_anti"), updates.drop("since")]
        )
        write_table(watermarks, f"{self.table.folder.uri}/{load_id}")

        validated = loads.validate_logs(
            lookup_join(fetched, targets.drop("since"), ["parent"]), "insert_id"
        )
        entries = extend_without_pushdown(
            validated, insert_id="insert_id", time_unix_nano="time_unix_nano"
        )
        is_candidate = "time_unix_nano > mark OR time_unix_nano IS NOT NULL AND insert_id IS NOT NULL"
        candidates = entries.where(is_candidate).select(*validated.columns).drop("mark")
        loads.append_new_logs(
            self.table, extend(candidates, polled_unix_nano=f"{at}L"), load_id
        )
        return failed
