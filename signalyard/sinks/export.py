"""Export a DataFrame to the logging or monitoring service, with a delivery receipt for every row.

Export state is stored in a shared folder. The whole input is first mapped, validated and batched into a persisted
**plan**, so an invalid row fails the job before anything is sent, and timestamps and ids never change afterwards.
Executors then post the plan's requests and record the outcomes in a **journal**. The **receipts** are the plan joined
with the journal. Sending is an action rather than a column, because Spark may evaluate a column any number of times.

:meth:`Export.settle` **reconciles** unconfirmed outcomes against data read back from the destination. Rows that are
missing there are sent as a follow-up export in the subfolder ``rest``.
"""

import json
import uuid
import warnings
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from signalyard.functions.sql import (
    aggregate,
    extend,
    first_match,
    identifier,
    is_in,
    select,
)
from signalyard.functions.time import parse_nanos
from signalyard.operators.joins import lookup_join
from signalyard.operators.ordered import last_per_key, with_row_number
from signalyard.operators.union import union_all
from signalyard.sinks import batching, log_entries, points, read_back
from signalyard.sinks.delivery import (
    JOURNAL_SCHEMA,
    OK,
    PENDING,
    REFUSED,
    UNKNOWN,
    RequestSender,
    Destination,
    Journal,
    repartition_by_lane,
)
from signalyard.sinks.line_files import read_json_files
from signalyard.sinks.waves import Waves
from signalyard.sources.connection import Connection, RetryPolicy, check_range
from signalyard.storage import Folder
from signalyard.tasks import map_partitions, run_indexed_tasks
from signalyard.workspace import write_table

REJECTED = "rejected"

# Columns of the sent row to include in its receipt, by export kind.
_RECEIPT_COLUMNS = {
    "entries": (
        *(
            "log_name",
            "entry_time",
            "severity",
            "given_insert_id",
            "insert_id",
            "trace",
        ),
        *("resource_type", "resource_labels", "labels", "text_payload", "payload_keys"),
    ),
    "timeSeries": (
        *points.EXPORT_SERIES_KEY,
        *(
            "metric_kind",
            "time_unix_nano",
            "start_time",
            "end_time",
            "int64_value",
            "double_value",
        ),
    ),
}

_REQUEST_KEY = ["lane", "request_no"]
_METADATA_FILE = "export.json"
_IS_UNCONFIRMED = is_in("status", [UNKNOWN, REFUSED])

# Join key from a row in the follow-up export to its position in the previous export.
_PREVIOUS_POSITION_COLUMN = "former_place"


class ExportError(RuntimeError):
    """Some requests were not accepted. See :meth:`Export.receipts` for the affected rows."""


@dataclass(frozen=True)
class _ExportMetadata:
    kind: str
    project: str
    keep: list[str]
    lanes: int
    plan: str
    schema: dict


def send_logs(
    df: DataFrame,
    project: str,
    connection: Connection,
    folder: str,
    *,
    keep: Sequence[str] = (),
    quarantine: bool = False,
    default_log_id: str = log_entries.DEFAULT_LOG_ID,
    now: int | None = None,
) -> DataFrame:
    """Write log rows to ``project`` and return the persisted receipts, with the ``keep`` columns first.

    An invalid row fails the job before the first write. With ``quarantine``, it gets a ``rejected`` receipt with a
    reason instead. Raises :class:`ExportError` if the service did not accept everything; see :meth:`Export.deliver`.
    """
    export = Export(df.sparkSession, folder)
    export.plan_logs(
        df,
        project,
        keep=keep,
        quarantine=quarantine,
        default_log_id=default_log_id,
        now=now,
    )
    export.deliver(connection)
    return export.store_receipts()


def send_metrics(
    df: DataFrame,
    project: str,
    connection: Connection,
    folder: str,
    *,
    keep: Sequence[str] = (),
    quarantine: bool = False,
) -> DataFrame:
    """Like :func:`send_logs`, for metric points. Each series is sent ordered by time, then by the ``keep`` columns."""
    export = Export(df.sparkSession, folder)
    export.plan_metrics(df, project, keep=keep, quarantine=quarantine)
    export.deliver(connection)
    return export.store_receipts()


class Export:
    """An export backed by a folder. Resume an interrupted one with ``Export(spark, folder).deliver(connection)``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    def is_planned(self) -> bool:
        return self.folder.has(_METADATA_FILE)

    def plan_logs(
        self,
        df: DataFrame,
        project: str,
        *,
        keep: Sequence[str] = (),
        quarantine: bool = False,
        default_log_id: str = log_entries.DEFAULT_LOG_ID,
        now: int | None = None,
    ) -> None:
        """Validate and batch log rows without sending them. See :func:`send_logs` for the arguments."""
        prepared_df = log_entries.prepare_logs(
            df,
            project,
            keep,
            quarantine=quarantine,
            default_log_id=default_log_id,
            now=now,
        )
        checkpoint_df, row_count = self._freeze(prepared_df)
        entries_df = log_entries.with_insert_id(
            checkpoint_df.where("reason IS NULL"), row_count
        )
        batched_df = batching.batch_logs(
            entries_df, row_count, [identifier(name) for name in keep]
        )
        self._store_plan("entries", project, keep, batched_df, checkpoint_df, row_count)

    def plan_metrics(
        self,
        df: DataFrame,
        project: str,
        *,
        keep: Sequence[str] = (),
        quarantine: bool = False,
    ) -> None:
        """Validate and batch points without sending them. See :func:`send_metrics` for the arguments."""
        checkpoint_df, row_count = self._freeze(
            points.prepare_points(df, project, keep, quarantine=quarantine)
        )
        batched_df = batching.batch_metrics(
            checkpoint_df.where("reason IS NULL"),
            row_count,
            [identifier(name) for name in keep],
        )
        self._store_plan(
            "timeSeries", project, keep, batched_df, checkpoint_df, row_count
        )

    def planned_rows(self) -> DataFrame:
        """Return every input row, with a ``reason`` if rejected, or else its prepared fields and batch position."""
        reader = self.spark.read.schema(StructType.fromJson(self._description.schema))
        return reader.parquet(f"{self.folder.uri}/{self._description.plan}")

    def requests(self) -> DataFrame:
        """Return the ``lane``, ``request_no`` and ``body`` of every planned request."""
        return batching.build_request_bodies(
            self.planned_rows().where("reason IS NULL"), self._description.kind
        )

    def request_count(self) -> int:
        return self.planned_rows().where("slot = 0").count()

    def deliver(
        self,
        connection: Connection,
        *,
        max_requests: int = 0,
        max_unknown: int = 3,
        retries: int = 4,
        timeout: int = 60,
        wave_requests: int = 500,
        strict: bool = True,
    ) -> None:
        """Send the requests that are still pending, or only the first ``max_requests`` of them.

        After ``max_unknown`` consecutive unknown outcomes, a lane assumes the service is down and leaves its remaining
        requests pending; 0 disables this circuit breaker. In ``strict`` mode, :class:`ExportError` is raised at the end
        if any request was not accepted. On storage that only Spark can access, outcomes are persisted after every
        ``wave_requests`` requests per lane; see :mod:`signalyard.sinks.waves`.
        """
        check_range("max_requests", max_requests, 0)
        check_range("wave_requests", wave_requests, 1)
        if self.rest.is_planned():
            raise ExportError(
                f"{self.folder.uri} is being settled, which has taken over its pending rows"
            )
        retry_policy = RetryPolicy(retries, timeout)
        metadata = self._description
        if self.spark.conf.get("spark.speculation", "false") == "true":
            warnings.warn(
                "spark.speculation is on, so two attempts of a task may send the same requests",
                stacklevel=2,
            )
        run_no = len(self.folder.names("runs")) + 1
        self.folder.publish_text(f"runs/{run_no:06d}", "")
        destination = Destination(metadata.kind, metadata.project)
        sender = RequestSender(
            destination,
            connection,
            retry_policy,
            self.folder.create("journal"),
            run_no,
            max_unknown,
        )

        pending_df = self.planned_rows().where("reason IS NULL")
        if run_no > 1:
            pending_df = pending_df.join(
                self._journal().where(f"status <> '{PENDING}'"),
                _REQUEST_KEY,
                "left_anti",
            )
        if max_requests:
            ranked_df = with_row_number(
                pending_df.where("slot = 0").select(*_REQUEST_KEY),
                [],
                ["request_no", "lane"],
                "turn",
            )
            pending_df = pending_df.join(
                ranked_df.where(f"turn <= {max_requests}"), _REQUEST_KEY, "left_semi"
            )
        # Build request bodies across all tasks, so the task that handles a long series only has to post them.
        bodies_df = extend(
            batching.build_request_bodies(pending_df, metadata.kind),
            body="CAST(body AS BINARY)",
        )
        if self.folder.is_open_to_python("journal"):
            unaccepted_df = map_partitions(
                repartition_by_lane(bodies_df, metadata.lanes), sender, JOURNAL_SCHEMA
            )
        else:
            records_df = Waves(self.spark, self.folder).deliver(
                bodies_df, sender, metadata.lanes, wave_requests
            )
            unaccepted_df = records_df.where(f"status <> '{OK}'")
        failures = aggregate(
            unaccepted_df, [], requests="count(*)", example="min(detail)"
        ).first()
        if strict and failures.requests:
            raise ExportError(
                f"{failures.requests} requests of {self.folder.uri} were not accepted: {failures.example}"
            )

    def receipts(self) -> DataFrame:
        """Return one receipt per input row, based on the current journal. Reading receipts sends nothing.

        The ``status`` is ``ok``; ``rejected`` by validation; ``refused`` by the service, which may still have stored
        part of a metric request; ``unknown`` after a 5xx or a lost response; or ``pending``. Only pending rows are ever
        resent. The ``reason`` explains any status other than ``ok``, and the other columns show what was sent.
        """
        return self._receipts(self._journal())

    def store_receipts(self) -> DataFrame:
        """Like :meth:`receipts`, but persisted to a new Parquet table in the export folder.

        The table holds only the outcome of each request. The sent data is already in the plan and is not rewritten.
        """
        return self._receipts(
            self._journal(
                f"{self.folder.uri}/receipts/{len(self.folder.names('receipts')) + 1:06d}"
            )
        )

    def doubtful_window(self) -> tuple[int, int] | None:
        """Return the min and max timestamp of the unconfirmed rows for :meth:`settle`, or None if there are none."""
        time_expr = (
            parse_nanos("entry_time")
            if self._description.kind == "entries"
            else "time_unix_nano"
        )
        start, end = (
            self.receipts()
            .where(_IS_UNCONFIRMED)
            .selectExpr(f"min({time_expr})", f"max({time_expr})")
            .first()
        )
        return None if start is None else (start, end)

    def settle(
        self, destination_df: DataFrame, connection: Connection, **options: int | bool
    ) -> DataFrame:
        """Reconcile against the destination's log or point table and finish the export without writing duplicates.

        An ``unknown`` or ``refused`` row whose identity is in ``destination_df`` is ``found``; see :mod:`.read_back`.
        Unmatched and pending rows are ``sent`` with their original timestamps and ids, passing ``options`` to
        :meth:`deliver`. Only the first call reads ``destination_df``; later calls resume with the same rows. If those
        also end up unconfirmed, call this method on :attr:`rest`. The output of
        :func:`.read_back.select_identity_columns` can be passed instead of the full table.

        Returns the persisted receipts with each row's ``first_status`` and ``outcome``: ``found``, ``sent``, or
        ``kept`` if it was already ok.
        """
        metadata = self._description
        retry_export = self.rest
        outcomes_df = extend(
            self._with_outcomes(self._journal()),
            _place="struct(lane, request_no, slot)",
        )
        if not retry_export.is_planned():
            identities_df = extend(
                read_back.select_identity_columns(
                    destination_df, metadata.kind
                ).distinct(),
                _found="true",
            )
            # Force a sort-merge join: stored identities compress so well that Spark would broadcast millions of rows.
            identities_df = identities_df.hint("merge")
            unconfirmed_df = lookup_join(
                outcomes_df.where(_IS_UNCONFIRMED),
                identities_df,
                read_back.IDENTITY_COLUMNS[metadata.kind],
            )
            missing_df = union_all(
                [
                    unconfirmed_df.where("_found IS NULL"),
                    outcomes_df.where(f"status = '{PENDING}'"),
                ]
            )
            data_columns = [
                name
                for name in self.planned_rows().columns
                if name
                not in (*batching.BATCH_POSITION_COLUMNS, _PREVIOUS_POSITION_COLUMN)
            ]
            retry_export._plan_again(
                metadata,
                select(
                    missing_df,
                    *map(identifier, data_columns),
                    **{_PREVIOUS_POSITION_COLUMN: "_place"},
                ),
            )
        retry_export.deliver(connection, **options)

        retried_df = select(
            retry_export.receipts(),
            _place=_PREVIOUS_POSITION_COLUMN,
            _again="struct(status, reason)",
        )
        reconciled_df = select(
            outcomes_df.join(retried_df, "_place", "left"),
            *map(identifier, metadata.keep),
            *_RECEIPT_COLUMNS[metadata.kind],
            first_status="status",
            outcome=first_match(
                {
                    "sent": "_again IS NOT NULL",
                    "found": _IS_UNCONFIRMED,
                    "kept": f"status = '{OK}'",
                }
            ),
            status=f"nvl(_again.status, IF({_IS_UNCONFIRMED}, '{OK}', status))",
            reason=f"IF(status = '{REJECTED}', reason, _again.reason)",
        )
        return write_table(
            reconciled_df,
            f"{self.folder.uri}/settled/{len(self.folder.names('settled')) + 1:06d}",
        )

    @cached_property
    def rest(self) -> "Export":
        """The follow-up export for the rows that :meth:`settle` sends."""
        return Export(self.spark, f"{self.folder.uri}/rest")

    def _plan_again(self, metadata: _ExportMetadata, missing_df: DataFrame) -> None:
        checkpoint_df, row_count = self._freeze(
            extend(missing_df, reason="string(NULL)")
        )
        batch_fn = (
            batching.batch_logs
            if metadata.kind == "entries"
            else batching.batch_metrics
        )
        keep = list(dict.fromkeys([*metadata.keep, _PREVIOUS_POSITION_COLUMN]))
        self._store_plan(
            metadata.kind,
            metadata.project,
            keep,
            batch_fn(checkpoint_df, row_count, [_PREVIOUS_POSITION_COLUMN]),
            checkpoint_df,
            row_count,
        )

    def _with_outcomes(self, journal_df: DataFrame) -> DataFrame:
        outcomes_df = last_per_key(
            journal_df, _REQUEST_KEY, [f"status <> '{PENDING}'", "run_no"]
        )
        status = f"IF(reason IS NULL, coalesce(status, '{PENDING}'), '{REJECTED}')"
        joined_df = self.planned_rows().join(outcomes_df, _REQUEST_KEY, "left")
        return extend(joined_df, status=status, reason="coalesce(reason, detail)")

    def _receipts(self, journal_df: DataFrame) -> DataFrame:
        return self._with_outcomes(journal_df).selectExpr(
            *map(identifier, self._description.keep),
            *("status", "reason", *_RECEIPT_COLUMNS[self._description.kind]),
            "concat(CAST(lane AS STRING), '-', CAST(request_no AS STRING)) AS request_id",
            *("slot", "run_no", "attempts"),
        )

    def _freeze(self, prepared_df: DataFrame) -> tuple[DataFrame, int]:
        if self.is_planned():
            raise FileExistsError(
                f"{self.folder.uri} holds another export; deliver that one, or choose a new folder"
            )
        return batching.checkpoint_with_row_ids(prepared_df)

    def _store_plan(
        self,
        kind: str,
        project: str,
        keep: Sequence[str],
        batched_df: DataFrame,
        checkpoint_df: DataFrame,
        row_count: int,
    ) -> None:
        plan_df = union_all(
            [
                batched_df,
                checkpoint_df.where("reason IS NOT NULL").selectExpr(
                    *map(identifier, keep), "reason"
                ),
            ]
        )
        plan_name = f"plan-{uuid.uuid4().hex}"
        num_lanes = batching.compute_lane_count(checkpoint_df, row_count)
        plan_df.write.parquet(f"{self.folder.uri}/{plan_name}")
        metadata = _ExportMetadata(
            kind, project, list(keep), num_lanes, plan_name, plan_df.schema.jsonValue()
        )
        self.folder.publish_text(_METADATA_FILE, json.dumps(asdict(metadata)))

    @cached_property
    def _description(self) -> _ExportMetadata:
        if not self.is_planned():
            raise FileNotFoundError(f"{self.folder.uri} holds no export")
        return _ExportMetadata(**json.loads(self.folder.read_text(_METADATA_FILE)))

    def _journal(self, path: str | None = None) -> DataFrame:
        """Load all journal records. Each lane's files are listed and read in a task, as there may be millions."""
        uri = self.folder.create("journal")
        num_lanes = self._description.lanes
        if self.folder.is_open_to_python("journal"):
            records_df = run_indexed_tasks(
                self.spark,
                num_lanes,
                lambda lane: Journal(uri, lane).records(),
                JOURNAL_SCHEMA,
            )
        else:
            records_df = read_json_files(
                self.spark, f"{self.folder.uri}/journal", JOURNAL_SCHEMA
            )
        if self.folder.has("waves"):
            records_df = records_df.unionByName(
                Waves(self.spark, self.folder).records()
            )
        return write_table(records_df, path)
