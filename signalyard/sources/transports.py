"""Transports for testing and auditing live queries: one replays saved responses, the other records requests."""

import hashlib
import json
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, field
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.sql import aggregate, select
from signalyard.operators.union import union_all
from signalyard.sinks.line_files import LineFiles, read_json_files
from signalyard.sources.connection import FATAL, LOST, Response, Request, Transport
from signalyard.sources.listings import Listing
from signalyard.sources.paging import SCAN_KEY
from signalyard.storage import Folder, arrow_location
from signalyard.workspace import new_folder

_ROW_GROUP_BYTES = 128 * 1024
_DIGEST_LENGTH = 20

_RECORDING_SCHEMA = """scan_id BIGINT, kind STRING, project STRING, page_token STRING, attempt INT, stage INT,
    url STRING, body STRING"""


@dataclass
class IndexedAnswers:
    """Transport that replays responses within the requesting task, from a :class:`signalyard.SavedAnswers`-style table.

    ``SavedAnswers`` joins the table to the scans, which a SQL function or a view cannot do. Here it is sorted by a hash
    of scan key and page token, so a lookup reads one small row group. ``files`` holds each file's minimum key and name.
    """

    uri: str
    files: Sequence[tuple[str, str]]
    _ranges: dict[str, list[tuple[str, str]]] = field(default_factory=dict, repr=False)
    _last_read: tuple[str, list[int], pa.Table] | None = field(default=None, repr=False)

    @classmethod
    def of(cls, df: DataFrame) -> "IndexedAnswers":
        spark = df.sparkSession
        scan_digest = _digest_sql("concat_ws('/', scan_id, kind, project)")
        request_digest = f"""concat({scan_digest}, {_digest_sql("nvl(concat('=', page_token), '')")})"""
        responses = select(
            df, "fetched_at", "page_id", "status", "body", key=request_digest
        )
        scans = select(df.select(*SCAN_KEY).distinct(), *SCAN_KEY, key=scan_digest)
        partitioned = union_all([responses, scans]).repartitionByRange("key")
        folder = new_folder(spark, "answers")
        ordered = partitioned.sortWithinPartitions("key", "fetched_at", "page_id")
        ordered.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(folder)
        keys = select(
            spark.read.schema("key STRING").parquet(folder),
            "key",
            name="_metadata.file_name",
        )
        min_keys = aggregate(keys, ["name"], key="min(key)").collect()
        return cls(
            Folder(spark, folder).create("."),
            sorted((row.key, row.name) for row in min_keys),
        )

    def scans_in(self, file_name: str, listing: Listing) -> list[tuple[int, str]]:
        """Return the id and project of each of the listing's scans that starts in the given file."""
        with self._open(file_name) as source:
            rows = pq.ParquetFile(source).read(list(SCAN_KEY), use_threads=False)
        projects = listing.named_projects()
        scans = rows.filter(pc.equal(rows["kind"], listing.kind)).to_pylist()
        return [
            (row["scan_id"], row["project"])
            for row in scans
            if not projects or row["project"] in projects
        ]

    def send(self, request: Request) -> Response:
        key = _digest("/".join(map(str, request.scan))) + _digest(
            "" if request.key is None else f"={request.key}"
        )
        responses = (
            self._rows(key)[request.attempt : request.attempt + 1].to_pylist()
            if self.files
            else []
        )
        if not responses:
            return Response(None, b"none is saved for this request", failure=FATAL)
        status = responses[0]["status"]
        body = responses[0]["body"] or ""
        return Response(status, body.encode(), failure=LOST if status is None else None)

    def _rows(self, key: str) -> pa.Table:
        _, file_name = self.files[bisect_right(self.files, key, key=itemgetter(0)) - 1]
        if file_name not in self._ranges:
            with self._open(file_name) as source:
                footer = pq.read_metadata(source)
            key_index = footer.schema.names.index("key")
            key_stats = (
                footer.row_group(i).column(key_index).statistics
                for i in range(footer.num_row_groups)
            )
            self._ranges[file_name] = [(stats.min, stats.max) for stats in key_stats]
        row_groups = [
            i
            for i, (min_key, max_key) in enumerate(self._ranges[file_name])
            if min_key <= key <= max_key
        ]
        if self._last_read is None or self._last_read[:2] != (file_name, row_groups):
            with self._open(file_name) as source:
                rows = pq.ParquetFile(source).read_row_groups(
                    row_groups, ["key", "status", "body"], use_threads=False
                )
            self._last_read = file_name, row_groups, rows
        return self._last_read[2].filter(pc.equal(self._last_read[2]["key"], key))

    def _open(self, file_name: str) -> pa.NativeFile:
        fs, folder = arrow_location(self.uri)
        return fs.open_input_file(f"{folder}/{file_name}")


class RecordingTransport:
    """Transport that delegates to ``inner`` and records page requests, without their headers, in a shared folder."""

    def __init__(self, spark: SparkSession, inner: Transport, folder: str):
        self.inner = inner
        self.uri = Folder(spark, folder).create(".")
        self._lines: LineFiles | None = None

    def send(self, request: Request) -> Response:
        if request.scan:
            record = dict(zip(SCAN_KEY, request.scan, strict=True)) | {
                "page_token": request.key,
                "attempt": request.attempt,
                "stage": TaskContext.get().stageId(),
                "url": request.url,
                "body": request.body and request.body.decode(),
            }
            self._lines = self._lines or LineFiles(self.uri)
            self._lines.append(json.dumps(record).encode())
        return self.inner.send(request)

    def close(self) -> None:
        """Close the inner transport. The recording file is already flushed and stays open for the task's next scan."""
        if hasattr(self.inner, "close"):
            self.inner.close()

    def requests(self, spark: SparkSession) -> DataFrame:
        """Return the recorded requests: scan key, ``page_token``, ``attempt``, Spark ``stage``, ``url``, ``body``."""
        return read_json_files(spark, self.uri, _RECORDING_SCHEMA)


def find_saved_responses(transport: Transport) -> IndexedAnswers | None:
    """Return the innermost transport if it replays saved responses, otherwise None."""
    while hasattr(transport, "inner"):
        transport = transport.inner
    return transport if isinstance(transport, IndexedAnswers) else None


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:_DIGEST_LENGTH]


def _digest_sql(expr: str) -> str:
    return f"left(sha2({expr}, 256), {_DIGEST_LENGTH})"
