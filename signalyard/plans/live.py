"""Jobs that query the service APIs from SQL, using a transport that replays archived responses.

Each job returns the recorded request parameters alongside its rows. Failed scans are reported and produce no rows.
"""

from pyspark.sql import DataFrame, SparkSession

from signalyard import schemas
from signalyard.functions.sql import aggregate, quote, select
from signalyard.instants import parse_instant
from signalyard.operators.joins import lookup_join
from signalyard.operators.union import union_all
from signalyard.plans.settings import FLEET_METRICS, NOW
from signalyard.sources import catalog
from signalyard.sources.connection import Connection
from signalyard.sources.files import Archive
from signalyard.sources.live_functions import LiveFunctions
from signalyard.sources.transports import IndexedAnswers, RecordingTransport
from signalyard.workspace import new_folder, write_and_measure, write_table

SEARCHES = {
    "errors": "severity_text IN ('ERROR', 'CRITICAL')",
    "window": f"""service_name IS NOT NULL AND time_unix_nano
        BETWEEN {parse_instant("2024-01-29T06:00:00.25Z")} AND {parse_instant("2024-01-30T20:00:00.75Z")}""",
    "either": "severity_text = 'WARNING' OR trace_id IS NOT NULL",
    "all": "true",
}
SEARCH_COLUMNS = ("time_unix_nano", "severity_text", "service_name", "trace_id", "body")

_SCAN_KEY = ["scan_id", "project"]


def _read_api_responses(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return Archive(spark, folder).stored("api_pages").where(f"kind = {quote(kind)}")


def _create_recording_transport(responses: DataFrame) -> RecordingTransport:
    spark = responses.sparkSession
    return RecordingTransport(
        spark, IndexedAnswers.of(responses), new_folder(spark, "requests")
    )


def _create_live_functions(
    spark: SparkSession, service: RecordingTransport
) -> LiveFunctions:
    quarantine_path = new_folder(spark, "failed-scans")
    return LiveFunctions(
        spark, Connection(service), _name(service), now=NOW, quarantine=quarantine_path
    )


def _name(service: RecordingTransport) -> str:
    """Return a SQL identifier unique to this job run within the session."""
    return f"fleet_{service.uri.rpartition('-')[2]}"


def _with_first_request(
    rows: DataFrame, service: RecordingTransport, schema: schemas.Schema, **sent: str
) -> DataFrame:
    materialized = write_table(rows)
    first_requests = service.requests(rows.sparkSession).where(
        "page_token IS NULL AND attempt = 0"
    )
    return lookup_join(
        materialized, select(first_requests, *_SCAN_KEY, **sent).distinct(), _SCAN_KEY
    ).select(*_SCAN_KEY, *sent, *schema)


def sql_live_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Query two days of logs for every project in one SQL statement, using a native server-side filter."""
    service = _create_recording_transport(
        responses := _read_api_responses(spark, folder, "entries")
    )
    _create_live_functions(spark, service).register_logs()
    rows = spark.sql(
        f"""SELECT scans.*, entries.*
        FROM {{scans}} AS scans, LATERAL {_name(service)}_logs(
            project => scans.project, scan_id => scans.scan_id, start_time => '-2d',
            filter => 'severity >= WARNING OR resource.labels.project_id = "' || scans.project || '"') AS entries""",
        scans=responses.select(*_SCAN_KEY).distinct(),
    )
    request_expr = "from_json(body, 'resourceNames ARRAY<STRING>, filter STRING, orderBy STRING, pageSize INT')"
    request_fields = {
        "resource_names": "resourceNames",
        "filter": "filter",
        "order_by": "orderBy",
        "page_size": "pageSize",
    }
    sent_columns = {
        f"sent_{name}": f"{request_expr}.{field}"
        for name, field in request_fields.items()
    }
    return _with_first_request(rows, service, schemas.LOGS, **sent_columns)


def sql_live_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Query two days of metrics for every project in one SQL statement, with server-side alignment and reduction."""
    service = _create_recording_transport(
        responses := _read_api_responses(spark, folder, "timeSeries")
    )
    _create_live_functions(spark, service).register_metrics()
    rows = spark.sql(
        f"""SELECT scans.*, points.*
        FROM {{scans}} AS scans, LATERAL {_name(service)}_metrics(
            project => scans.project, scan_id => scans.scan_id, filter => {quote(FLEET_METRICS)}, start_time => '-2d',
            alignment_period => '180s', per_series_aligner => 'ALIGN_MAX', cross_series_reducer => 'REDUCE_SUM',
            group_by_fields => array('resource.type', 'metric.labels."service.name"')) AS points""",
        scans=responses.select(*_SCAN_KEY).distinct(),
    )
    query_params_expr = "sort_array(transform(split(substring_index(url, '?', -1), '&'), pair -> url_decode(pair)))"
    return _with_first_request(
        rows, service, schemas.METRICS, sent_parameters=query_params_expr
    )


def live_catalog_search(spark: SparkSession, folder: str) -> DataFrame:
    """Run four WHERE-only searches on an attached log table and report the predicates each one pushed down."""
    service = _create_recording_transport(_read_api_responses(spark, folder, "entries"))
    views = catalog.attach(
        spark,
        _name(service),
        Connection(service),
        quarantine=new_folder(spark, "failed-scans"),
    )

    def extract_filter_values(prefix: str) -> str:
        return f"""regexp_extract_all(get_json_object(body, '$.filter'), '{prefix} "(.*?)"')"""

    sent_columns = {
        "sent_severities": f"max(nullif(sort_array({extract_filter_values('severity =')}), array()))",
        "sent_from": f"min(get({extract_filter_values('timestamp >=')}, 0))",
        "sent_to": f"max(get({extract_filter_values('timestamp <=')}, 0))",
    }
    results, last_stage = [], -1
    for name, condition in SEARCHES.items():
        matches = write_table(
            spark.sql(
                f"SELECT {', '.join(SEARCH_COLUMNS)} FROM {views['logs.entries']} WHERE {condition}"
            )
        )
        search_requests = service.requests(spark).where(f"stage > {last_stage}")
        request_summary, stats = write_and_measure(
            aggregate(search_requests, [], **sent_columns, stage="max(stage)"),
            stage="max(stage)",
        )
        last_stage = stats.stage or last_stage
        scalar_subqueries = (
            request_summary.select(column).scalar().alias(column)
            for column in sent_columns
        )
        results.append(
            select(matches, "*", selection=quote(name)).select(
                "selection", *scalar_subqueries, *SEARCH_COLUMNS
            )
        )
    catalog.detach(spark, _name(service))
    return union_all(results)
