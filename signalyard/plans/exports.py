"""Jobs that prepare and send exports to the central project.

They use a transport that accepts and stores every request, so they can be run offline and verified afterwards.
Invalid rows are quarantined: they stay in the export plan, and their receipts record the rejection reason.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.sql import aggregate, extend, select
from signalyard.instants import MINUTE
from signalyard.operators import loads, logs, metrics
from signalyard.operators.joins import lookup_join
from signalyard.operators.ordered import with_row_number
from signalyard.operators.records import fail_on_invalid_rows, get_valid_rows
from signalyard.operators.union import union_all
from signalyard.plans.settings import EXPORT_PROJECT, NOW
from signalyard.sinks import derived, export, log_entries, points, read_back
from signalyard.sinks.export import Export
from signalyard.sinks.faults import FaultyTransport
from signalyard.sinks.folder_transport import ARRIVAL_KEY, FolderTransport
from signalyard.sinks.points import EXPORT_SERIES_KEY
from signalyard.sources.connection import Connection
from signalyard.sources.files import Archive
from signalyard.storage import StoredTable
from signalyard.workspace import checkpoint, new_folder, write_table

_PERIOD = 5 * MINUTE
_ITEM_KEY = ["request_id", "slot"]


def _read_flat_logs(spark: SparkSession, folder: str) -> DataFrame:
    return Archive(spark, folder).table("otlp_logs")


def _read_flat_points(spark: SparkSession, folder: str) -> DataFrame:
    return Archive(spark, folder).table("otlp_metrics")


def _prepare_logs(spark: SparkSession, folder: str) -> DataFrame:
    return log_entries.prepare_logs(
        _read_flat_logs(spark, folder),
        EXPORT_PROJECT,
        ["row_id"],
        quarantine=True,
        now=NOW,
    )


def _prepare_points(spark: SparkSession, folder: str) -> DataFrame:
    return points.prepare_points(
        _read_flat_points(spark, folder), EXPORT_PROJECT, ["point_id"], quarantine=True
    )


def _create_outbox(spark: SparkSession) -> FolderTransport:
    return FolderTransport(spark, new_folder(spark, "outbox"))


def _send_logs(rows: DataFrame, *keep: str) -> DataFrame:
    connection = Connection(_create_outbox(rows.sparkSession))
    folder = new_folder(rows.sparkSession, "log-export")
    return export.send_logs(
        rows, EXPORT_PROJECT, connection, folder, keep=keep, quarantine=True, now=NOW
    )


def _send_metrics(rows: DataFrame, *keep: str) -> DataFrame:
    connection = Connection(_create_outbox(rows.sparkSession))
    folder = new_folder(rows.sparkSession, "metric-export")
    return export.send_metrics(
        rows, EXPORT_PROJECT, connection, folder, keep=keep, quarantine=True
    )


def _plan_log_export(spark: SparkSession, folder: str) -> Export:
    plan = Export(spark, new_folder(spark, "log-export"))
    plan.plan_logs(
        _read_flat_logs(spark, folder),
        EXPORT_PROJECT,
        keep=["row_id"],
        quarantine=True,
        now=NOW,
    )
    return plan


def _plan_metric_export(spark: SparkSession, folder: str) -> Export:
    plan = Export(spark, new_folder(spark, "metric-export"))
    plan.plan_metrics(
        _read_flat_points(spark, folder),
        EXPORT_PROJECT,
        keep=["point_id"],
        quarantine=True,
    )
    return plan


def route_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flat log row's destination log or rejection reason."""
    return _prepare_logs(spark, folder).selectExpr("row_id", "reason", "log_name")


def export_log_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each outgoing entry's timestamp, canonical severity, insert id and trace context."""
    base_cols = ("row_id", "entry_time", "severity", "given_insert_id")
    trace_cols = ("trace", "span_id", "trace_sampled")
    valid = (
        _prepare_logs(spark, folder)
        .where("reason IS NULL")
        .selectExpr(*base_cols, *trace_cols, "fingerprint")
    )
    return log_entries.with_insert_id(valid).selectExpr(
        *base_cols, "insert_id", *trace_cols
    )


def build_log_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Build each outgoing entry's resource, labels, payload and full JSON representation."""
    entries = log_entries.with_insert_id(
        _prepare_logs(spark, folder).where("reason IS NULL")
    )
    entry_cols = (
        "resource_type",
        "resource_labels",
        "labels",
        "text_payload",
        "payload_keys",
    )
    return select(entries, "row_id", *entry_cols, entry=log_entries.ENTRY_JSON)


def batch_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each outgoing entry to a request and write the request bodies as JSON lines."""
    plan = _plan_log_export(spark, folder)
    plan.requests().select("body").write.text(new_folder(spark, "log-requests"))
    valid = plan.planned_rows().where("reason IS NULL")
    return valid.selectExpr(
        "row_id", "estimated_bytes", "CAST(lane AS BIGINT) AS lane", "request_no"
    )


def validate_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flat point's qualified metric type and first rejection reason, if any."""
    return _prepare_points(spark, folder).selectExpr(
        "point_id", "metric_type", "reason"
    )


def export_series_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the outgoing points by series after label normalization."""
    return points.summarize_export_series(
        _prepare_points(spark, folder).where("reason IS NULL")
    )


def build_time_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build each outgoing point's kind, timestamps, value and full time series JSON."""
    return select(
        _prepare_points(spark, folder).where("reason IS NULL"),
        *("point_id", "metric_kind", "value_type", "unit", "description"),
        *("start_time", "end_time", "int64_value", "double_value"),
        item=points.SERIES_JSON,
    )


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each outgoing point to a request and write the request bodies as JSON lines."""
    plan = _plan_metric_export(spark, folder)
    plan.requests().select("body").write.text(new_folder(spark, "metric-requests"))
    valid = plan.planned_rows().where("reason IS NULL")
    return valid.selectExpr(
        "point_id", "series_seq", "CAST(lane AS BIGINT) AS lane", "request_no"
    )


def audit_points(spark: SparkSession, folder: str) -> DataFrame:
    """Flag outgoing points that the service would reject as too old, too far in the future or too close together."""
    audited = points.audit_points(
        _prepare_points(spark, folder).where("reason IS NULL"), NOW, ["point_id"]
    )
    return audited.selectExpr(
        "point_id",
        "time_unix_nano",
        "previous_time_unix_nano",
        "too_old",
        "too_new",
        "too_close",
    )


def metric_descriptors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the descriptors that an export would create, and their conflicts. Descriptors have a per-project quota."""
    return points.infer_metric_descriptors(
        _prepare_points(spark, folder).where("reason IS NULL"), ["point_id"]
    )


def send_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Export the other providers' log rows and return the receipts."""
    receipts = _send_logs(_read_flat_logs(spark, folder), "row_id")
    entry_cols = ("log_name", "entry_time", "severity", "insert_id")
    return receipts.selectExpr("row_id", "status", "reason", *entry_cols, "request_id")


def send_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Export the other providers' points and return the receipts."""
    receipts = _send_metrics(_read_flat_points(spark, folder), "point_id")
    return receipts.selectExpr(
        "point_id", "status", "reason", *EXPORT_SERIES_KEY, "end_time", "request_id"
    )


def send_legacy_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Export legacy agent logs (different column names, millisecond timestamps) and return the sent fields."""
    return _send_logs(Archive(spark, folder).table("legacy_logs")).selectExpr(
        *("log_name", "resource_type", "entry_time", "severity"),
        f"{metrics.label_map('labels')}['service_name'] AS service_label",
        *("text_payload", "trace", "insert_id"),
    )


def send_legacy_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Export legacy agent points (different column names, mixed timestamp types) and return the sent fields."""
    return _send_metrics(Archive(spark, folder).table("legacy_metrics")).selectExpr(
        "reason",
        "metric_type",
        "metric_labels",
        "metric_kind",
        "start_time",
        "end_time",
        "double_value",
    )


def copy_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every project's raw entries into a log table, export them and return the receipts."""
    table = StoredTable(spark, new_folder(spark, "logs"))
    rows = loads.ingest_logs(
        table, Archive(spark, folder).table("log_entries"), "backlog"
    )
    return _send_logs(rows, "entry_id").selectExpr(
        *(
            "entry_id",
            "status",
            "log_name",
            "entry_time",
            "severity",
            "given_insert_id",
        ),
        *("resource_type", "resource_labels", "text_payload", "payload_keys"),
    )


def copy_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Forward every project's polled points with their kinds, labels and resources, and return the receipts."""
    validated = metrics.validate_keyed_series(
        Archive(spark, folder).table("metric_series"), "series"
    )
    records = checkpoint(loads.keep_raw_if_invalid(validated, "series"))
    valid = get_valid_rows(
        records, "time series", new_folder(spark, "invalid-series"), "record_id", "raw"
    ).drop("raw")
    distinct_points = derived.with_label_attributes(
        metrics.extract_distinct_points(valid)
    )
    with_source_key = extend(
        distinct_points,
        source=f"struct({', '.join(metrics.SERIES_KEY)}, time_unix_nano)",
    )
    return select(
        _send_metrics(with_source_key, "source"),
        *("source.*", "reason"),
        sent_type="metric_type",
        sent_metric_labels="metric_labels",
        sent_resource_labels="resource_labels",
        sent_kind="metric_kind",
        sent_start_time="start_time",
        sent_int64_value="int64_value",
        sent_double_value="double_value",
    )


def logs_to_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Export log entry counts per parent, service, severity and five-minute window, and return the sent points."""
    counts = derived.count_entries(
        Archive(spark, folder).table("log_entries"), "logs/entry_count", _PERIOD
    )
    return select(
        _send_metrics(counts).where("status = 'ok'"),
        *("metric_type", "metric_labels"),
        start_time_unix_nano=f"time_unix_nano - {_PERIOD}",
        time_unix_nano="time_unix_nano",
        int_value="CAST(int64_value AS BIGINT)",
    )


def metric_rollup_export(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill gauges as five-minute means that satisfy the age and spacing limits, and return the sent points."""
    required_cols = (
        *EXPORT_SERIES_KEY,
        "metric_kind",
        "time_unix_nano",
        "int64_value",
        "double_value",
    )
    prepared = checkpoint(
        _prepare_points(spark, folder).selectExpr("point_id", "reason", *required_cols)
    )
    valid = get_valid_rows(
        prepared, "point", new_folder(spark, "invalid-points"), "point_id"
    )
    receipts = _send_metrics(
        derived.roll_up_gauges(valid, _PERIOD, NOW), "source_points"
    ).where("status = 'ok'")
    return receipts.selectExpr(
        *EXPORT_SERIES_KEY, "time_unix_nano", "double_value", "source_points"
    )


def _export_and_read_back(plan: Export) -> DataFrame:
    outbox = _create_outbox(plan.spark)
    plan.deliver(Connection(outbox))
    return outbox.items(plan.spark).select("record")


def log_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the log rows and parse them back using only the written requests."""
    return logs.entry_fields(
        _export_and_read_back(_plan_log_export(spark, folder)),
        *(
            "time_unix_nano",
            "trace_id",
            "span_id",
            "flags",
            "service_name",
            "service_namespace",
            "service_instance_id",
        ),
        *("severity_number", "severity_text", "body"),
        column="record",
    )


def metric_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the points and parse them back using only the written requests."""
    records = _export_and_read_back(_plan_metric_export(spark, folder))
    validated = metrics.validate_series(
        records, "unit", *metrics.SERVICE_LABELS, column="record"
    )
    return metrics.explode_points(
        fail_on_invalid_rows(validated, "time series", "name")
    ).selectExpr(
        "name",
        "unit",
        "time_unix_nano",
        "start_time_unix_nano",
        "int_value",
        "double_value",
        *metrics.SERVICE_LABELS,
    )


def _interrupt_and_resume(plan: Export) -> DataFrame:
    """Send half the requests, resume from the export folder alone, and join non-rejected receipts to outbox items."""
    spark = plan.spark
    outbox = _create_outbox(plan.spark)
    plan.deliver(Connection(outbox), max_requests=max(plan.request_count() // 2, 1))
    resumed = Export(spark, plan.folder.uri)
    resumed.deliver(Connection(outbox))
    accepted = outbox.items(spark).select(*_ITEM_KEY, "accepted_unix_nano")
    return (
        resumed.receipts()
        .where(f"status <> '{export.REJECTED}'")
        .join(accepted, _ITEM_KEY, "left")
    )


def resume_log_export(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate resuming a half-finished log export; count each row's deliveries in total and after the restart."""
    deliveries = aggregate(
        _interrupt_and_resume(_plan_log_export(spark, folder)),
        [*_ITEM_KEY, "row_id", "log_name", "run_no"],
        arrivals="count(accepted_unix_nano)",
    )
    return aggregate(
        deliveries,
        ["row_id", "log_name"],
        input_rows="count(*)",
        delivered_entries="sum(arrivals)",
        resumed_entries="sum(IF(run_no = 2, arrivals, 0))",
    )


def resume_metric_export(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate resuming a half-finished metric export; return each point's delivery count and order in its series."""
    deliveries = aggregate(
        _interrupt_and_resume(_plan_metric_export(spark, folder)),
        [*_ITEM_KEY, "point_id", "run_no", *EXPORT_SERIES_KEY],
        deliveries="count(accepted_unix_nano)",
        arrived="min(accepted_unix_nano)",
    )
    ranked = with_row_number(
        deliveries, EXPORT_SERIES_KEY, ["run_no", "arrived"], "series_seq"
    )
    return ranked.selectExpr("point_id", "deliveries", "series_seq", "run_no")


@dataclass(frozen=True)
class _OutageScenario:
    """An export of one ``signal`` during a simulated outage, with the ``outbox`` of requests the service stored."""

    signal: str
    key: str
    kind: str
    folder: str
    outbox: FolderTransport

    @property
    def source(self) -> tuple[str, str]:
        return f"'{self.signal}' AS signal", f"{self.key} AS source_id"

    def read_back(
        self, spark: SparkSession, known: DataFrame | None = None
    ) -> DataFrame:
        """Read the destination's log or point table with each row's request, excluding ``known`` requests."""
        items = select(
            self.outbox.items(spark, known),
            *ARRIVAL_KEY,
            "record",
            project=f"'{EXPORT_PROJECT}'",
        )
        return (
            logs.normalize_logs if self.kind == "entries" else metrics.normalize_metrics
        )(items, column="record")

    def arrivals(
        self, spark: SparkSession, known: DataFrame | None = None
    ) -> DataFrame:
        """Return the request and identity columns of each row from :meth:`read_back`."""
        return read_back.select_identity_columns(
            self.read_back(spark, known), self.kind, *ARRIVAL_KEY
        )

    def with_arrivals(
        self, receipts: DataFrame, arrivals: DataFrame, *keys: str, **count_exprs: str
    ) -> DataFrame:
        """Add counts of the ``arrivals`` that match each receipt's identity columns and ``keys``, defaulting to 0."""
        join_keys = [*keys, *read_back.IDENTITY_COLUMNS[self.kind]]
        joined = lookup_join(
            receipts, aggregate(arrivals, join_keys, **count_exprs), join_keys
        )
        return extend(joined, **{name: f"nvl({name}, 0)" for name in count_exprs})


def _simulate_outages(spark: SparkSession, folder: str) -> Iterator[_OutageScenario]:
    signals = [
        ("log", "row_id", "entries", _plan_log_export, 0.6),
        ("metric", "point_id", "timeSeries", _plan_metric_export, 0.2),
    ]
    for *scenario_args, build_plan, fault_rate in signals:
        plan = build_plan(spark, folder)
        outbox = _create_outbox(spark)
        faulty_connection = Connection(
            FaultyTransport(outbox, fault_rate), wait=lambda seconds: None
        )
        plan.deliver(faulty_connection, strict=False, max_unknown=0)
        yield _OutageScenario(*scenario_args, plan.folder.uri, outbox)


def send_with_lost_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Run both exports with injected faults and return each row's receipt and actual delivery count.

    Explicit failures are retried. A request whose response is lost is not resent, and its rows are marked ``unknown``.
    """

    def audit_deliveries(outage: _OutageScenario) -> DataFrame:
        receipts = Export(spark, outage.folder).store_receipts()
        arrivals = outage.arrivals(spark)
        counts = outage.with_arrivals(
            receipts,
            arrivals,
            "request_id",
            arrivals="count(DISTINCT accepted_unix_nano)",
        )
        return counts.selectExpr(
            *outage.source, "status", "reason", "request_id", "attempts", "arrivals"
        )

    return union_all(map(audit_deliveries, _simulate_outages(spark, folder)))


def settle_failed_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile both exports after a simulated outage; return each row's outcome (kept, found or sent) and copy count.

    Each stored item is parsed once: the rows read for reconciliation are persisted, and only later requests are added.
    """

    def reconcile(outage: _OutageScenario) -> DataFrame:
        prior_arrivals = write_table(outage.arrivals(spark))
        receipts = Export(spark, outage.folder).settle(
            prior_arrivals.drop(*ARRIVAL_KEY), Connection(outage.outbox)
        )
        all_arrivals = union_all(
            [prior_arrivals, outage.arrivals(spark, known=prior_arrivals)]
        )
        counts = outage.with_arrivals(
            receipts.where("outcome IS NOT NULL"),
            all_arrivals,
            stored_copies="count(*)",
        )
        return counts.selectExpr(
            *outage.source, "first_status", "outcome", "stored_copies"
        )

    return union_all(map(reconcile, _simulate_outages(spark, folder)))
