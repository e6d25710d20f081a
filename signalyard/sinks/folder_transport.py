"""A transport that writes requests to a folder, for dry runs, audits and handoff to another uploader."""

import time

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.sql import extend_without_pushdown, select
from signalyard.sinks.line_files import LineFiles
from signalyard.sources.connection import Response, Request
from signalyard.sources.pages import unpack_pages
from signalyard.storage import Folder
from signalyard.workspace import compute_balanced_task_count

# Unique key of an accepted request. The id alone can repeat across retries and exports.
ARRIVAL_KEY = ("request_id", "accepted_unix_nano")

# Parsing a whole file split of requests would take one core about a minute, so use smaller partitions.
_BYTES_PER_TASK = 32 * 1024 * 1024


class FolderTransport:
    """Accepts every request and stores it as a line of tab-separated fields: id, timestamp, URL, size and body."""

    def __init__(self, spark: SparkSession, folder: str):
        self.uri = Folder(spark, folder).create("requests")
        self._lines: LineFiles | None = None
        self._accepted_at = 0

    def send(self, request: Request) -> Response:
        self._lines = self._lines or LineFiles(self.uri)
        self._accepted_at = max(time.time_ns(), self._accepted_at + 1)
        header = (
            f"{request.key}\t{self._accepted_at}\t{request.url}\t{len(request.body)}\t"
        )
        self._lines.append(header.encode() + request.body)
        return Response(200, b"{}")

    def close(self) -> None:
        if self._lines is not None:
            self._lines.close()
            self._lines = None

    def requests(self, spark: SparkSession) -> DataFrame:
        """Return the accepted requests: ``request_id``, ``accepted_unix_nano``, ``url``, ``kind`` and ``body``."""
        lines_df = extend_without_pushdown(
            spark.read.text(self.uri, lineSep="\n"), fields=r"split(value, '\t', 5)"
        )
        # Skip lines truncated by a failed task; those requests were never accepted.
        return select(
            lines_df.where(
                "octet_length(get(fields, 4)) = try_cast(get(fields, 3) AS INT)"
            ),
            request_id="fields[0]",
            accepted_unix_nano="CAST(fields[1] AS BIGINT)",
            url="fields[2]",
            kind="IF(endswith(fields[2], '/timeSeries'), 'timeSeries', 'entries')",
            body="fields[4]",
        )

    def items(
        self, spark: SparkSession, processed_df: DataFrame | None = None
    ) -> DataFrame:
        """Return each accepted entry or time series as a ``record``, with its request and its ``slot`` in it.

        Stored requests are immutable. Those whose :data:`ARRIVAL_KEY` is in ``processed_df`` are skipped unparsed.
        """
        requests_df = self.requests(spark)
        num_tasks = compute_balanced_task_count(
            requests_df, Folder(spark, self.uri).size("."), _BYTES_PER_TASK
        )
        if processed_df is not None:
            requests_df = requests_df.join(
                processed_df.select(*ARRIVAL_KEY).distinct(),
                list(ARRIVAL_KEY),
                "left_anti",
            )
        return unpack_pages(
            requests_df.repartition(num_tasks, *ARRIVAL_KEY)
        ).withColumnRenamed("position", "slot")
