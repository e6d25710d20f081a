"""Streaming jobs over raw log entries: ingestion, windowed counts, and error burst detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from signalyard.functions.severity import IS_ERROR
from signalyard.functions.sql import aggregate, extend, select
from signalyard.functions.time import floor_div, window_start
from signalyard.instants import DAY, MINUTE
from signalyard.operators import loads
from signalyard.operators.bursts import SERVICE_KEY, merge_runs, errors_to_runs
from signalyard.operators.logs import entry_fields
from signalyard.streaming.arrivals import for_each_batch, get_output_table

_SERVICE_DAY = [*SERVICE_KEY, "day"]
_SERVICE_WINDOW = [*SERVICE_KEY, "window_start"]


def stream_logs(
    raw: DataFrame, folder: str, lateness: int | None = None
) -> DataStreamWriter:
    """Deduplicate incoming entries and append them to a log table; invalid rows go to the table's quarantine.

    Deduplication runs against the table itself, so the job needs no state or watermark and accepts arbitrarily late
    rows. By default every duplicate is detected; see :func:`loads.append_new_logs` for the ``lateness`` trade-off.
    """

    def append_batch(batch: DataFrame, load: str) -> None:
        loads.append_new_logs(
            get_output_table(batch.sparkSession, folder), batch, load, lateness
        )

    return for_each_batch(loads.validate_logs(raw, "insert_id"), folder, append_batch)


def _parse_timestamped_entries(raw: DataFrame) -> DataFrame:
    return entry_fields(raw, "severity_number", "time_unix_nano", "service_name").where(
        "time_unix_nano IS NOT NULL"
    )


def stream_error_counts(
    raw: DataFrame, folder: str, width: int = 5 * MINUTE
) -> DataStreamWriter:
    """Maintain a table of entry and error counts per service and window.

    Counts are additive, so each batch's counts are merged into the stored totals. This needs no state or watermark: an
    entry updates its window however late it arrives, and only the windows affected by a batch are written.
    """
    window = window_start("time_unix_nano", width)
    increments = select(
        _parse_timestamped_entries(raw),
        *SERVICE_KEY,
        window_start=window,
        entries="1L",
        errors=f"IF({IS_ERROR}, 1L, 0L)",
    )

    def sum_counts(counts: DataFrame) -> DataFrame:
        return aggregate(
            counts, _SERVICE_WINDOW, entries="sum(entries)", errors="sum(errors)"
        )

    def upsert_batch(batch: DataFrame, load: str) -> None:
        day_partition = "unix_seconds(window_start) div 86400"
        get_output_table(batch.sparkSession, folder).upsert(
            sum_counts(batch), load, _SERVICE_WINDOW, sum_counts, day_partition
        )

    return for_each_batch(increments, folder, upsert_batch)


def stream_error_runs(
    raw: DataFrame, folder: str, max_gap: int = 5 * MINUTE
) -> DataStreamWriter:
    """Maintain a table of error runs per service, where consecutive errors are at most ``max_gap`` apart.

    Runs of any size are stored, because a late entry may extend one or merge two; see :func:`error_bursts`. Runs are
    split at midnight, so that a batch recomputes only the (service, day) pairs for which it contains errors.
    """
    single_error_runs = extend(
        errors_to_runs(_parse_timestamped_entries(raw)),
        day=floor_div("start_time_unix_nano", DAY),
    )

    def upsert_batch(batch: DataFrame, load: str) -> None:
        table = get_output_table(batch.sparkSession, folder)
        table.upsert(
            batch,
            load,
            _SERVICE_DAY,
            lambda runs: merge_runs(runs, _SERVICE_DAY, max_gap),
            partition="day",
        )

    return for_each_batch(single_error_runs, folder, upsert_batch)


def error_bursts(
    spark: SparkSession, folder: str, min_errors: int = 3, max_gap: int = 5 * MINUTE
) -> DataFrame:
    """Merge the stored error runs across midnight and return those with at least ``min_errors`` errors.

    ``max_gap`` must match the value passed to :func:`stream_error_runs`.
    """
    runs = get_output_table(spark, folder).read().drop("day")
    margin = max_gap + 1000
    near_midnight = f"least(pmod(start_time_unix_nano, {DAY}), {DAY} - pmod(end_time_unix_nano, {DAY})) <= {margin}"
    merged_runs = runs.where(f"NOT {near_midnight}").unionByName(
        merge_runs(runs.where(near_midnight), SERVICE_KEY, max_gap)
    )
    return merged_runs.where(f"errors >= {min_errors}")
