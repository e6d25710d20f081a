"""Load raw telemetry into stored tables using appends that quarantine invalid records and merges that deduplicate.

Each write is identified by a load name. Loads are idempotent, so an interrupted load can safely be
retried; see :class:`signalyard.storage.StoredTable`.
"""

from pyspark.sql import DataFrame

from signalyard import schemas
from signalyard.functions.sql import extend, identifier, select
from signalyard.functions.time import format_date, from_timestamp
from signalyard.instants import format_instant
from signalyard.operators import alerts, logs, metrics
from signalyard.operators.filters import between
from signalyard.operators.ordered import last_per_key, with_previous, with_row_number
from signalyard.operators.records import fail_on_invalid_rows
from signalyard.operators.sieve import Sieve
from signalyard.storage import StoredTable
from signalyard.workspace import checkpoint_and_measure, write_and_measure

QUARANTINE_PARTITION = "quarantine"

# Duplicates and corrections share the original's timestamp, so they always land in the same daily partition.
DAY_PARTITION_EXPR = f"coalesce({format_date('time_unix_nano')}, 'undated')"

POLICY_SETTINGS = (
    "display_name",
    "enabled",
    "severity",
    "combiner",
    "condition_count",
    "notification_channels",
)


def list_day_partitions(
    table: StoredTable, start: int | None, end: int | None
) -> list[str]:
    """List the daily partitions that overlap a time range. A bound of None leaves that side unbounded."""
    first = "0" if start is None else format_instant(start)[:10]
    last = "9" if end is None else format_instant(end)
    return [day for day in table.partitions() if first <= day <= last]


def read_valid_rows(
    table: StoredTable, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Read valid rows from a day-partitioned table, pruning partitions by the inclusive ``start`` and ``end``."""
    days = (
        None
        if start is None and end is None
        else list_day_partitions(table, start, end)
    )
    return between(table.read(days, without=[QUARANTINE_PARTITION]), start, end).drop(
        "reason", "raw"
    )


def read_quarantined_rows(table: StoredTable) -> DataFrame:
    """Read a table's quarantined records, including their rejection ``reason`` and ``raw`` text."""
    return table.read(only=[QUARANTINE_PARTITION]).drop(
        "position", *schemas.LOGS, *schemas.METRICS
    )


def keep_raw_if_invalid(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` with ``raw``, which retains the original text only for rows with a rejection ``reason``."""
    return extend(df, raw=f"IF(reason IS NULL, NULL, {identifier(column)})").drop(
        column
    )


def partition_or_quarantine(partition_expr: str) -> str:
    """Build a partition expression that quarantines rows with a ``reason``, so all rows are written in one pass."""
    return f"IF(reason IS NULL, {partition_expr}, '{QUARANTINE_PARTITION}')"


def validate_logs(
    raw: DataFrame, *extra_fields: str, column: str = "entry"
) -> DataFrame:
    """Normalize logs without dropping rows. Malformed entries get a ``reason`` and retain their ``raw`` text."""
    normalized = logs.normalize_logs(
        raw, "broken", column, *extra_fields, column=column
    )
    return keep_raw_if_invalid(
        extend(normalized, reason="IF(broken, 'broken', NULL)").drop("broken"), column
    )


def ingest_logs(
    table: StoredTable, raw: DataFrame, load: str, column: str = "entry"
) -> DataFrame:
    """Append raw entries to a day-partitioned log table, quarantining malformed ones, and return its valid rows."""
    table.append(
        validate_logs(raw, column=column),
        load,
        partition_or_quarantine(DAY_PARTITION_EXPR),
    )
    return read_valid_rows(table)


def append_new_logs(
    table: StoredTable, validated: DataFrame, load: str, lateness: int | None = None
) -> None:
    """Append the output of :func:`validate_logs`, which must include ``insert_id``, skipping entries already stored.

    Duplicates share a timestamp, so the lookup reads only key columns near the load's timestamps and joins only the
    stored rows that pass the load's :class:`Sieve`. An entry that arrives more than ``lateness`` nanoseconds after its
    event time is not looked up and may be stored again. Rows are never dropped for being late.
    """
    if table.has_load(load):
        return
    delay = f"try_subtract({from_timestamp('landed_at')}, time_unix_nano)"
    needs_lookup = logs.HAS_DEDUPE_KEY + (
        "" if lateness is None else f" AND ({delay} > {lateness}) IS NOT TRUE"
    )
    staged, stats = write_and_measure(
        validated,
        size="count(*)",
        days=f"collect_set(IF({needs_lookup}, {DAY_PARTITION_EXPR}, NULL))",
    )
    deduped = logs.dedupe_logs(staged.where(logs.HAS_DEDUPE_KEY))
    days = set(stats.days)
    if not days.isdisjoint(table.partitions()):
        key_filter = Sieve.of(
            staged.where(needs_lookup), logs.DEDUPE_KEY, stats.size, len(days)
        )
        deduped = deduped.join(
            key_filter(table.read(only=days).select(*logs.DEDUPE_KEY)),
            list(logs.DEDUPE_KEY),
            "left_anti",
        )
    table.append(
        staged.where(f"NOT {logs.HAS_DEDUPE_KEY}").unionByName(deduped),
        load,
        partition_or_quarantine(DAY_PARTITION_EXPR),
    )


def ingest_metrics(
    table: StoredTable,
    raw: DataFrame,
    load: str,
    column: str = "series",
    quarantine: bool = False,
) -> DataFrame:
    """Append raw series to a day-partitioned point table and return its valid rows.

    An invalid record fails the load, unless ``quarantine`` is set.
    """
    records = keep_raw_if_invalid(
        metrics.validate_series(raw, *metrics.SERIES_COLUMNS, column, column=column),
        column,
    )
    if not quarantine:
        records = fail_on_invalid_rows(records, "time series", raw.columns[0])
    if not table.has_load(load):
        points = explode_points_keeping_invalid(metrics.repartition_records(records))
        table.append(
            metrics.as_point_table(points),
            load,
            partition_or_quarantine(DAY_PARTITION_EXPR),
        )
    return read_valid_rows(table)


def explode_points_keeping_invalid(records: DataFrame) -> DataFrame:
    """Explode valid records into points, and emit one row with a null point for each invalid record."""
    return metrics.explode_points(
        extend(records, points="IF(reason IS NULL, points, array(NULL))")
    )


def merge_logs(table: StoredTable, raw: DataFrame, load: str) -> None:
    """Merge raw entries into a log archive, deduplicating within and across loads."""
    entries = logs.normalize_logs(
        raw.select("entry_id", "parent", "entry"), "insert_id"
    )
    table.merge(
        logs.dedupe_logs(entries),
        load,
        DAY_PARTITION_EXPR,
        [*logs.DEDUPE_KEY, logs.DEDUPE_FALLBACK_ID],
        logs.DEDUPE_ORDER,
    )


def merge_points(table: StoredTable, raw: DataFrame, load: str) -> None:
    """Merge polls into a table with one point per series and timestamp. Later polls overwrite earlier ones."""
    if table.has_load(load):
        return
    points = metrics.parse_distinct_points(raw)
    table.merge(
        points,
        load,
        DAY_PARTITION_EXPR,
        ["time_unix_nano", *metrics.SERIES_KEY],
        metrics.POLL_ORDER,
        greatest=True,
    )


def merge_incidents(table: StoredTable, raw: DataFrame, load: str) -> None:
    """Upsert polls into a table holding each incident's latest state and its ``first_polled_at`` time."""
    incidents = alerts.normalize_alerts(raw).where("alert_name <> ''")

    def get_latest_state(records: DataFrame) -> DataFrame:
        return last_per_key(
            records,
            ["alert_name"],
            alerts.POLL_ORDER,
            first_polled_at="min(first_polled_at)",
        )

    table.upsert(
        extend(incidents, first_polled_at="polled_at"),
        load,
        ["alert_name"],
        get_latest_state,
    )


def merge_policy_history(table: StoredTable, raw: DataFrame, load: str) -> None:
    """Merge polls into an SCD Type 2 history with one row per policy and version of its settings.

    The history stores only polls where a setting changed. A late-arriving poll can turn a later poll into a change, so
    all polls are also stored in a day-partitioned side table, and those since the load's earliest poll are reprocessed.
    Loads may arrive in any order.
    """
    if table.has_load(load):
        return
    polls = alerts.POLICY_FORMAT.table(
        raw, "policy", ["policy_id", *POLICY_SETTINGS]
    ).where("policy_id <> ''")
    time_columns = {
        "valid_from": "polled_at",
        "time_unix_nano": from_timestamp("polled_at"),
    }
    timestamped = select(
        polls, "policy_id", *POLICY_SETTINGS, "record_id", **time_columns
    )
    new_polls, stats = checkpoint_and_measure(timestamped, since="min(time_unix_nano)")

    polls_table = StoredTable(table.spark, f"{table.folder.uri}/polls")
    updates = new_polls
    if polls_table.partitions() and stats.since is not None:
        updates = new_polls.unionByName(
            read_valid_rows(polls_table, stats.since).join(
                new_polls, "policy_id", "left_semi"
            )
        )
    polls_table.append(new_polls, load, DAY_PARTITION_EXPR)
    table.upsert(updates, load, ["policy_id"], policy_versions)


def policy_versions(seen: DataFrame) -> DataFrame:
    """Build numbered versions from settings observed at ``valid_from``. Each version is valid until the next begins."""
    snapshots = seen.select("policy_id", *POLICY_SETTINGS, "valid_from", "record_id")
    polls = last_per_key(snapshots, ["policy_id", "valid_from"], ["record_id"])
    lagged = with_previous(polls, ["policy_id"], ["valid_from"], *POLICY_SETTINGS)
    is_unchanged = " AND ".join(
        f"{setting} <=> previous.{setting}" for setting in POLICY_SETTINGS
    )
    changes = lagged.where(f"previous IS NULL OR NOT ({is_unchanged})").drop("previous")
    versions = with_row_number(changes, ["policy_id"], ["valid_from"], "version")
    end_times = select(
        versions, "policy_id", version="version - 1", valid_to="valid_from"
    )
    return versions.join(end_times, ["policy_id", "version"], "left").selectExpr(
        "policy_id",
        "CAST(version AS INT) AS version",
        *POLICY_SETTINGS,
        "valid_from",
        "valid_to",
        "record_id",
    )


def split_into_loads(
    df: DataFrame, split_column: str, num_loads: int
) -> list[DataFrame]:
    """Split a backlog into ``num_loads`` similarly sized loads, ordered by the non-null integer ``split_column``."""
    quantiles = ", ".join(f"{i / num_loads}D" for i in range(1, num_loads))
    bounds = df.selectExpr(
        f"percentile_approx({split_column}, array({quantiles}), 100)"
    ).first()[0] or [0] * (num_loads - 1)
    starts = [None, *(bound + 1 for bound in bounds)]
    return [
        between(df, start, end, split_column)
        for start, end in zip(starts, [*bounds, None], strict=True)
    ]
