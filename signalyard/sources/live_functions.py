"""Expose the live services as SQL table functions.

Each is a SQL function wrapping three small Python UDTFs. The first validates a call's arguments and plans its scans,
which are distributed across the cluster. The second runs each scan, and the third extracts records from its pages one
chunk at a time. The records are then transformed by the same expressions as stored records.

Log scans run in waves: a scan with too many pages splits its remaining time range into slices, which are redistributed
for the next wave. A SQL statement cannot loop, so the number of waves is fixed and the last reads all remaining data.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from signalyard import schemas
from signalyard.functions.json import fields_to_json, merge_json_objects
from signalyard.functions.sql import Query, check_sql_name, extend, identifier, struct
from signalyard.functions.time import from_timestamp
from signalyard.instants import resolve_interval, resolve_window
from signalyard.operators import logs, metrics, topology
from signalyard.operators.records import fail_on_invalid_rows
from signalyard.operators.topology_messages import GraphDecoder
from signalyard.sources.connection import Connection, RetryPolicy, check_range
from signalyard.sources.listings import Listing, LogListing, SeriesListing, project_list
from signalyard.sources.readers import fetch_snapshot
from signalyard.sources.scan_runner import ScanRunner, TimeSlice
from signalyard.sources.transports import find_saved_responses

_SHARED_PARAMETERS = {
    "max_rows": "BIGINT",
    "retries": "INT",
    "timeout": "INT",
    "scan_id": "BIGINT",
}
_SELECTION_PARAMETERS = dict.fromkeys(
    ("project", "filter", "start_time", "end_time"), "STRING"
)
_PAGING_PARAMETERS = {"page_size": "INT", "slices": "INT"}
_AGGREGATION_PARAMETERS = {
    "alignmentPeriod": "alignment_period",
    "perSeriesAligner": "per_series_aligner",
    "crossSeriesReducer": "cross_series_reducer",
}

_SCAN_SCHEMA = "call STRING, part INT, scan_id BIGINT, project STRING"
_SCAN_COLUMNS = "scan.call, scan.part, scan.scan_id, scan.project"
_WINDOW_SCHEMA = "low BIGINT, high BIGINT"
_ITEM_SCHEMA = "record STRING, room BIGINT"

# Every wave except the last can split a time slice into 16, so one initial slice may fan out to 4,096.
_WAVES = 4

# Each edge produces up to three rows of labels and properties: its own, its source node's and its target node's.
_EDGE_KEY = "position, source_id, target_id, edge_type"
_EDGE_PARTS_SCHEMA = """position INT, source_id STRING, target_id STRING, edge_type STRING, role STRING,
    node_id STRING, labels ARRAY<STRING>, properties STRING"""


def register_live_sql(
    spark: SparkSession,
    connection: Connection,
    prefix: str = "live",
    *,
    now: int | None = None,
    quarantine: str | None = None,
) -> None:
    """Register three SQL table functions that read from the services and take named arguments::

        live_logs(project, filter, start_time, end_time, resource_names, log_view, order_by, page_size, slices,
                  split_after)
        live_metrics(project, filter, start_time, end_time,
                     alignment_period, per_series_aligner, cross_series_reducer, group_by_fields, page_size, slices)
        live_service_dependencies(project, app_topology_endpoint)

    All also take ``max_rows``, ``retries``, ``timeout``, and a ``scan_id`` that identifies the call in reports and
    transports. Omitted or null arguments use the defaults of :func:`signalyard.read_logs` and the related readers.
    Filters and aggregations are passed through unchanged and evaluated only by the service.

    ``FROM projects p, LATERAL live_logs(p.name)`` makes one call per row of a table. All calls are validated before
    the first request, and their scans run in parallel. Nothing is sent until a query runs, and every query refetches.
    A log scan of more than ``split_after`` pages is split across additional tasks, and fails if any of them fails. A
    failed scan fails the query unless ``quarantine`` names a folder for :func:`signalyard.failed_scans`.
    """
    functions = LiveFunctions(spark, connection, prefix, now=now, quarantine=quarantine)
    functions.register_logs()
    functions.register_metrics()
    functions.register_dependencies()


class LiveFunctions:
    """Registers the functions described in :func:`register_live_sql` individually."""

    def __init__(
        self,
        spark: SparkSession,
        connection: Connection,
        prefix: str = "live",
        *,
        now: int | None = None,
        quarantine: str | None = None,
    ):
        check_sql_name(prefix)
        self.spark, self.prefix = spark, prefix
        self.runner = ScanRunner.of(spark, connection, quarantine)
        self.clock = from_timestamp("current_timestamp()") if now is None else f"{now}L"

    def register_logs(self) -> None:
        log_parameters = {
            "resource_names": "ARRAY<STRING>",
            "log_view": "STRING",
            "order_by": "STRING",
        }
        parameters = (
            _SELECTION_PARAMETERS
            | log_parameters
            | _PAGING_PARAMETERS
            | _SHARED_PARAMETERS
            | {"split_after": "INT"}
        )
        # Saved responses are looked up by cursor regardless of the requested time range, so their scans cannot be split.
        is_replay = find_saved_responses(self.runner.connection.transport) is not None
        records = self._records(
            "logs", parameters, _build_log_listing, in_waves=not is_replay
        )
        self._create(
            "logs",
            parameters,
            schemas.LOGS,
            logs.normalize_logs(records, column="record").sql,
        )

    def register_metrics(self) -> None:
        metric_parameters = dict.fromkeys(
            _AGGREGATION_PARAMETERS.values(), "STRING"
        ) | {"group_by_fields": "ARRAY<STRING>"}
        parameters = (
            _SELECTION_PARAMETERS
            | metric_parameters
            | _PAGING_PARAMETERS
            | _SHARED_PARAMETERS
        )
        records = self._records("metrics", parameters, _build_series_listing)
        series = self._of_sound_scans(
            metrics.validate_series(records, *metrics.SERIES_COLUMNS, column="record")
        )
        settings = {
            name: f"nullif(get_json_object(call, '$.{param}'), '')"
            for name, param in _AGGREGATION_PARAMETERS.items()
        }
        attributes = merge_json_objects("metric_attributes", fields_to_json(settings))
        points = metrics.explode_points(extend(series, metric_attributes=attributes))
        limited_points = metrics.as_point_table(
            points.where("position >= room IS NOT TRUE")
        )
        self._create("metrics", parameters, schemas.METRICS, limited_points.sql)

    def register_dependencies(self) -> None:
        parameters = {
            "project": "STRING",
            "app_topology_endpoint": "STRING",
        } | _SHARED_PARAMETERS
        runner = self.runner
        fetch_udtf = self._python(
            "edge_parts",
            _EDGE_PARTS_SCHEMA,
            lambda call: _fetch_edge_parts(runner, **_parse_call_options(call, "now")),
        )
        parts = topology.with_services(
            self._query(
                f"SELECT * FROM {fetch_udtf}({self._call(parameters)})",
                _EDGE_PARTS_SCHEMA,
            )
        )
        service = f"struct({', '.join(topology.SERVICE_COLUMNS)})"
        endpoint_cols = ", ".join(
            f"max(IF(role = '{role}', {service}, NULL)) AS {role}"
            for role in ("source", "target")
        )
        edges_sql = f"""SELECT {_EDGE_KEY}, {endpoint_cols}, max(IF(role = 'edge', attributes, NULL)) AS attributes
            FROM ({parts.sql}) GROUP BY {_EDGE_KEY}"""
        columns = ", ".join(
            f"{value} AS {name}"
            for name, value in topology.dependency_columns().items()
        )
        self._create(
            "service_dependencies",
            parameters,
            schemas.DEPENDENCIES,
            f"SELECT {columns} FROM ({edges_sql})",
        )

    def _records(
        self,
        name: str,
        parameters: Mapping[str, str],
        build_listing: Callable[..., Listing],
        in_waves: bool = False,
    ) -> Query:
        runner = self.runner

        def plan_scans(call: str) -> Iterator[tuple]:
            for scan_index, scan in enumerate(
                build_listing(**_parse_call_options(call, "scan_id")).scans()
            ):
                yield call, scan_index, json.loads(call).get(
                    "scan_id", 0
                ), scan.project, *scan.window

        def fetch_chunks(call: str, scan_index: int, scan_id: int) -> Iterable[tuple]:
            listing = build_listing(**_parse_call_options(call, "scan_id"))
            return [
                (chunk,)
                for chunk in runner.chunks(
                    listing, scan_id, listing.scans()[scan_index]
                )
            ]

        def extract_items(call: str, chunk: str) -> Iterable[tuple]:
            return [
                (item.text, item.room)
                for item in runner.items_of(
                    build_listing(**_parse_call_options(call, "scan_id")), chunk
                )
            ]

        scans_sql = f"SELECT * FROM {self._python(f'{name}_scans', f'{_SCAN_SCHEMA}, {_WINDOW_SCHEMA}', plan_scans)}({self._call(parameters)})"
        if in_waves:
            chunks_sql = self._chunks_in_waves(scans_sql)
        else:
            chunks_sql = f"""SELECT {_SCAN_COLUMNS}, chunk FROM ({self._dealt(scans_sql)}) AS scan,
                LATERAL {self._python(f"{name}_chunks", "chunk STRING", fetch_chunks)}(scan.call, part, scan.scan_id)"""
        items_sql = f"""SELECT {_SCAN_COLUMNS}, item.* FROM ({chunks_sql}) AS scan,
            LATERAL {self._python(f"{name}_items", _ITEM_SCHEMA, extract_items)}(scan.call, scan.chunk) AS item"""
        return self._query(items_sql, f"{_SCAN_SCHEMA}, {_ITEM_SCHEMA}")

    def _chunks_in_waves(self, scans_sql: str) -> str:
        """Build SQL that fetches log chunks in waves, drops scans with a failed slice, and repartitions for parsing."""
        runner = self.runner

        def scan_slice(
            call: str,
            scan_index: int,
            scan_id: int,
            low: int,
            high: int,
            wave: int,
            query_start: int,
        ) -> list[TimeSlice]:
            if wave is None:
                return [TimeSlice(low, high)]
            listing = _build_log_listing(
                **_parse_call_options(call, "scan_id")
                | ({"split_after": 0} if wave == _WAVES else {})
            )
            scan = replace(listing.scans()[scan_index], window=(low, high))
            return runner.stretches(
                listing,
                scan_id,
                scan,
                key=json.dumps([query_start, call, scan_index, low, high]),
            )

        slice_udtf = self._python(
            "logs_stretches", f"{_WINDOW_SCHEMA}, chunks ARRAY<STRING>", scan_slice
        )
        sql = f"SELECT *, CAST(NULL AS ARRAY<STRING>) AS chunks FROM ({scans_sql})"
        for wave in range(1, _WAVES + 1):
            sql = f"""SELECT {_SCAN_COLUMNS}, run.low, run.high, coalesce(scan.chunks, run.chunks) AS chunks
                FROM ({self._dealt(sql)}) AS scan, LATERAL {slice_udtf}(scan.call, scan.part, scan.scan_id, scan.low,
                    scan.high, IF(scan.chunks IS NULL, {wave}, NULL), unix_micros(current_timestamp())) AS run"""
        if runner.report_uri is not None:
            min_chunks_sql = f"SELECT *, min(size(chunks)) OVER (PARTITION BY call, part) AS fewest FROM ({sql})"
            sql = f"SELECT * FROM ({min_chunks_sql}) WHERE fewest > 0"
        return self._dealt(
            f"SELECT {_SCAN_COLUMNS}, explode(scan.chunks) AS chunk FROM ({sql}) AS scan"
        )

    def _dealt(self, sql: str) -> str:
        """Repartition with a fixed partition count, since AQE would otherwise coalesce such small input into one task."""
        return f"SELECT /*+ REPARTITION({self.spark.sparkContext.defaultParallelism}) */ * FROM ({sql})"

    def _of_sound_scans(self, series: Query) -> Query:
        """Report and drop scans that contain a malformed series, or fail the query if no quarantine is configured."""
        if (runner := self.runner).report_uri is None:
            return fail_on_invalid_rows(series, "time series", "project")

        @F.arrow_udf("BOOLEAN")
        def check_series(
            scan_ids: pa.Array, projects: pa.Array, reasons: pa.Array
        ) -> pa.Array:
            malformed = (
                column.filter(reasons.is_valid()).to_pylist()
                for column in (scan_ids, projects, reasons)
            )
            for failed_scan_id, failed_project, reason in set(
                zip(*malformed, strict=True)
            ):
                runner.report(
                    failed_scan_id,
                    SeriesListing.kind,
                    failed_project,
                    f"malformed series: {reason}",
                )
            return reasons.is_null()

        self.spark.udf.register(
            udf_name := f"{self.prefix}_series_is_sound", check_series
        )
        validated = extend(series, is_sound=f"{udf_name}(scan_id, project, reason)")
        return extend(
            validated, all_sound="bool_and(is_sound) OVER (PARTITION BY call, part)"
        ).where("all_sound")

    def _call(self, parameters: Mapping[str, str]) -> str:
        """Build a SQL expression that serializes the non-null arguments as JSON."""
        return f"to_json({struct({name: identifier(name) for name in parameters} | {'now': self.clock})})"

    def _python(
        self, name: str, schema: str, generate_rows: Callable[..., Iterable[tuple]]
    ) -> str:
        class TableFunction:
            def eval(self, *args):
                yield from generate_rows(*args)

        # Spark requires a function to be deterministic to take its arguments from a table.
        self.spark.udtf.register(
            f"{self.prefix}_{name}",
            F.udtf(TableFunction, returnType=schema).asDeterministic(),
        )
        return f"{self.prefix}_{name}"

    def _query(self, sql: str, schema: str) -> Query:
        return Query(sql, self.spark.createDataFrame([], schema))

    def _create(
        self,
        name: str,
        parameters: Mapping[str, str],
        schema: schemas.Schema,
        body_sql: str,
    ) -> None:
        parameters_ddl = ", ".join(
            f"{identifier(name)} {type_} DEFAULT NULL"
            for name, type_ in parameters.items()
        )
        self.spark.sql(
            f"""CREATE OR REPLACE TEMPORARY FUNCTION {self.prefix}_{name}({parameters_ddl})
            RETURNS TABLE ({schemas.to_ddl(schema)}) RETURN SELECT {", ".join(schema)} FROM ({body_sql})"""
        )


def _parse_call_options(call: str, excluded_key: str) -> dict:
    return {
        name: value
        for name, value in json.loads(call).items()
        if value is not None and name != excluded_key
    }


def _build_log_listing(
    now: int,
    project: str | None = None,
    resource_names: Sequence[str] = (),
    start_time: str | None = None,
    end_time: str | None = None,
    retries: int = RetryPolicy.retries,
    timeout: int = RetryPolicy.timeout,
    **options,
) -> LogListing:
    start, end = resolve_window(start_time, end_time, now)
    parents = {
        "projects": project_list(project),
        "resource_names": list(dict.fromkeys(filter(None, resource_names))),
    }
    return LogListing(
        start=start,
        end=end,
        now=now,
        patience=RetryPolicy(retries, timeout),
        **parents,
        **options,
    )


def _build_series_listing(
    now: int,
    project: str | None = None,
    start_time: str = "-15m",
    end_time: str = "now",
    group_by_fields: Sequence[str] = (),
    retries: int = RetryPolicy.retries,
    timeout: int = RetryPolicy.timeout,
    **options,
) -> SeriesListing:
    start, end = resolve_interval(start_time, end_time, now)
    base_options = {
        "projects": project_list(project),
        "filter": "",
        "group_by_fields": list(filter(None, group_by_fields)),
    }
    return SeriesListing(
        start=start,
        end=end,
        patience=RetryPolicy(retries, timeout),
        **base_options | options,
    )


def _fetch_edge_parts(
    runner: ScanRunner,
    project: str = "",
    app_topology_endpoint: str = "",
    max_rows: int = 0,
    retries: int = RetryPolicy.retries,
    timeout: int = RetryPolicy.timeout,
    scan_id: int = 0,
) -> Iterator[tuple]:
    """Yield rows for each edge and its endpoints. The graph is a single response, so this task also looks up the nodes."""
    check_range("max_rows", max_rows, 0)
    check_range("retries", retries, 0, 100)
    connection = runner.connection
    connection = replace(
        connection,
        topology_endpoint=app_topology_endpoint or connection.topology_endpoint,
    )
    snapshot = fetch_snapshot(
        connection, *project_list(project), RetryPolicy(retries, timeout)
    )
    if (graph := GraphDecoder().graph(snapshot.get("content"))) is None:
        runner.report(scan_id, "topology", project, snapshot.get("reason", "malformed"))
        return
    nodes = graph["nodes"]
    edges = graph["edges"][: max_rows or None]
    nodes_by_id = {
        node_id: (node_id, labels, properties)
        for node_id, labels, properties, _ in nodes
        if node_id
    }
    for position, (source_id, target_id, edge_type, labels, properties, _) in enumerate(
        edges
    ):
        parts = {
            "edge": ("", labels, properties),
            "source": nodes_by_id.get(source_id),
            "target": nodes_by_id.get(target_id),
        }
        yield from (
            (position, source_id, target_id, edge_type, role, *part)
            for role, part in parts.items()
            if part
        )
