"""Spark data sources for live tables, which call the service APIs on every query."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import asdict, replace
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, datasource

from signalyard import schemas
from signalyard.functions.sql import Query, extend_without_pushdown, quote
from signalyard.operators import alerts, logs
from signalyard.sinks.line_files import LineFiles
from signalyard.sources.connection import Connection
from signalyard.sources.listings import (
    Listing,
    LogListing,
    Narrowing,
    OpenAlertListing,
    PolicyListing,
    Scan,
)
from signalyard.sources.paging import entry_time
from signalyard.sources.scan_runner import Item, ScanRunner
from signalyard.sources.transports import find_saved_responses
from signalyard.storage import Folder
from signalyard.tasks import to_batches
from signalyard.workspace import new_folder

PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"

# Spark only pushes down filters on a source's own columns, so expose the two filterable fields alongside the record.
_SCHEMA = "time_unix_nano BIGINT, severity_text STRING, record STRING"
_ARROW_SCHEMA = pa.schema(
    [
        ("time_unix_nano", pa.int64()),
        ("severity_text", pa.string()),
        ("record", pa.string()),
    ]
)

_BACKING_TABLES_BY_SESSION: WeakKeyDictionary[SparkSession, dict[str, str]] = (
    WeakKeyDictionary()
)


def extract_pushdown_filters(filters: list[datasource.Filter]) -> Narrowing:
    """Extract the tightest time bounds and the severity values from filters combined with AND."""
    lower_bounds = []
    upper_bounds = []
    severities = []
    for predicate in filters:
        match predicate:
            case datasource.EqualTo(("time_unix_nano",), value):
                lower_bounds.append(value)
                upper_bounds.append(value)
            case datasource.GreaterThanOrEqual(("time_unix_nano",), value):
                lower_bounds.append(value)
            case datasource.GreaterThan(("time_unix_nano",), value):
                lower_bounds.append(value + 1)
            case datasource.LessThanOrEqual(("time_unix_nano",), value):
                upper_bounds.append(value)
            case datasource.LessThan(("time_unix_nano",), value):
                upper_bounds.append(value - 1)
            case datasource.EqualTo(("severity_text",), value):
                severities.append(value)
            case datasource.In(("severity_text",), value):
                severities.extend(
                    severity for severity in value if severity is not None
                )
    return Narrowing(
        max(lower_bounds, default=None),
        min(upper_bounds, default=None),
        severities or None,
    )


class _Reader(datasource.DataSourceReader):
    """Reader with one partition per scan, or per saved-response file, covering all scans that start in that file."""

    def __init__(self, listing: Listing, runner: ScanRunner):
        self.listing = listing
        self.runner = runner
        self.saved = find_saved_responses(runner.connection.transport)

    def partitions(self) -> list[datasource.InputPartition]:
        splits = (
            [file_name for _, file_name in self.saved.files]
            if self.saved
            else self.listing.scans()
        )
        return list(map(datasource.InputPartition, splits))

    def read(
        self, partition: datasource.InputPartition | None
    ) -> Iterator[pa.RecordBatch]:
        listing = self._narrowed()
        scans = (
            self._scans(listing, partition.value)
            if partition and not listing.is_void()
            else []
        )
        items = (
            item
            for scan_id, scan in scans
            for item in self.runner.items(listing, scan_id, scan)
        )
        return to_batches(map(_record, items), _ARROW_SCHEMA)

    def _narrowed(self) -> Listing:
        return self.listing

    def _scans(self, listing: Listing, split: Scan | str) -> list[tuple[int, Scan]]:
        if self.saved:
            return [
                (scan_id, listing.scan_of(project))
                for scan_id, project in self.saved.scans_in(split, listing)
            ]
        return [(0, split)]


class _PushdownReader(_Reader):
    """Reader that stores the pushed filters of a single table reference, so it must not be reused."""

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self.listing = replace(
            self.listing, narrowing=extract_pushdown_filters(filters)
        )
        return filters


class _StatementReader(_Reader):
    """Reader for all references to a table within one statement, which Spark serves with a single instance.

    During planning, each reference writes its pushed filters to ``filters_uri``. Tasks then fetch enough to cover all.
    """

    def __init__(self, listing: LogListing, runner: ScanRunner, filters_uri: str):
        super().__init__(listing, runner)
        self.demands = filters_uri

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        with closing(LineFiles(self.demands)) as writer:
            writer.append(
                json.dumps(asdict(extract_pushdown_filters(filters))).encode()
            )
        return filters

    def _narrowed(self) -> LogListing:
        pushed_filters = [
            Narrowing(**json.loads(line)) for line in LineFiles(self.demands).read()
        ]
        return replace(self.listing, narrowing=Narrowing.covering(pushed_filters))

    def _scans(self, listing: LogListing, split: Scan | str) -> list[tuple[int, Scan]]:
        return [
            (id_, pruned)
            for id_, scan in super()._scans(listing, split)
            if (pruned := listing.narrowed(scan))
        ]


def _record(item: Item) -> dict:
    severity = (
        severity if isinstance(severity := item.members.get("severity"), str) else None
    )
    return {
        "time_unix_nano": entry_time(item.members),
        "severity_text": severity,
        "record": item.text,
    }


def _register_data_source(
    spark: SparkSession, reader_factory: Callable[[str], _Reader]
) -> str:
    """Register a data source and return its name. ``reader_factory`` gets a new id each time Spark loads the source."""
    source_name = f"signalyard_{uuid.uuid4().hex}"

    # Capture the connection in the class instead of passing it as an option, because options appear in query plans.
    class LiveDataSource(datasource.DataSource):
        def __init__(self, options: dict[str, str]):
            super().__init__(options)
            self.load_id = uuid.uuid4().hex

        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return _SCHEMA

        def reader(self, schema) -> _Reader:
            return reader_factory(self.load_id)

    spark.dataSource.register(LiveDataSource)
    return source_name


def _read_live_records(spark: SparkSession, reader: _Reader) -> DataFrame:
    return spark.read.format(
        _register_data_source(spark, lambda load_id: reader)
    ).load()


def _to_log_table(records: DataFrame | Query) -> DataFrame | Query:
    return logs.parse_entries(
        records,
        *(name for name in schemas.LOGS if name not in records.columns),
        column="record",
    )


def live_logs(
    spark: SparkSession,
    listing: LogListing,
    connection: Connection,
    where: Column | str | None = None,
) -> DataFrame:
    """Return the log table for a listing, optionally filtered by an arbitrary Spark predicate ``where``.

    With ``spark.sql.python.filterPushdown.enabled`` set, predicates in ``where`` on ``time_unix_nano`` and
    ``severity_text`` are pushed down to the requests before time slicing. Spark still evaluates the full predicate, so
    the result is the same. Filters applied to the returned DataFrame are not pushed down.
    """
    use_pushdown = where is not None and spark.conf.get(PUSHDOWN_SETTING) == "true"
    reader = (_PushdownReader if use_pushdown else _Reader)(
        listing, ScanRunner.of(spark, connection)
    )
    df = _to_log_table(_read_live_records(spark, reader))
    if where is not None:
        df = extend_without_pushdown(
            df.where(where),
            time_unix_nano="time_unix_nano",
            severity_text="severity_text",
        )
    return df.select(*schemas.LOGS)


def create_log_view(
    spark: SparkSession, view: str, listing: LogListing, runner: ScanRunner
) -> None:
    """Create a log view that pushes each statement's WHERE clause down to that statement's requests only.

    A view over a DataFrame would share one reader across statements, so this one is defined in SQL over a catalog
    table, which Spark reloads per statement. Enables Python filter pushdown unless the session has configured it.
    """
    spark.conf.set(PUSHDOWN_SETTING, spark.conf.get(PUSHDOWN_SETTING, None) or "true")
    folder = Folder(spark, new_folder(spark, "live-view"))
    if spark.conf.get(PUSHDOWN_SETTING) == "true" and folder.is_open_to_python(
        "demands"
    ):
        uri = folder.create("demands")
        source = _register_data_source(
            spark, lambda load_id: _StatementReader(listing, runner, f"{uri}/{load_id}")
        )
    else:
        source = _register_data_source(spark, lambda load_id: _Reader(listing, runner))
    drop_view(spark, view)
    table = f"spark_catalog.default.{source}"
    spark.sql(
        f"CREATE TABLE {table} ({_SCHEMA}) USING {source} LOCATION {quote(folder.uri)}"
    )
    # Spark only calls pushFilters for table references that have a filter, so add one to every reference.
    records = Query(
        f"SELECT * FROM {table} WHERE record IS NOT NULL",
        spark.createDataFrame([], _SCHEMA),
    )
    spark.sql(
        f"CREATE TEMPORARY VIEW {view} AS {_to_log_table(records).selectExpr(*schemas.LOGS).sql}"
    )
    _BACKING_TABLES_BY_SESSION.setdefault(spark, {})[view.lower()] = table


def drop_view(spark: SparkSession, view: str) -> None:
    """Drop a view and any backing catalog table that :func:`create_log_view` created for it in this session."""
    spark.catalog.dropTempView(view)
    if table := _BACKING_TABLES_BY_SESSION.get(spark, {}).pop(view.lower(), None):
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def live_open_alerts(
    spark: SparkSession, listing: OpenAlertListing, runner: ScanRunner
) -> DataFrame:
    records = _read_live_records(spark, _Reader(listing, runner)).select("record")
    return alerts.open_incidents(alerts.normalize_alerts(records, "record"))


def live_policies(
    spark: SparkSession, listing: PolicyListing, runner: ScanRunner
) -> DataFrame:
    return alerts.normalize_policies(
        _read_live_records(spark, _Reader(listing, runner)).select("record"), "record"
    )
