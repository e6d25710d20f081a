"""Executor-side delivery: post each lane's requests in order and record their outcomes."""

import json
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame

from signalyard.sinks.line_files import LineFiles
from signalyard.sources.connection import (
    FATAL,
    UNSENT,
    Response,
    Client,
    Connection,
    RetryPolicy,
    Request,
)

# Request statuses. A pending request is known to have had no effect and is sent by the next run; the others are final.
OK = "ok"
UNKNOWN = "unknown"
REFUSED = "refused"
PENDING = "pending"

INTERRUPTED = "the task that was to send this request was lost"

JOURNAL_SCHEMA = "lane INT, request_no BIGINT, run_no INT, status STRING, attempts INT, detail STRING"

# Errors unrelated to the request payload: authentication, permission, endpoint and quota.
_AUTH_OR_RESOURCE_ERROR_CODES = (401, 403, 404, 429)


@dataclass(frozen=True)
class Destination:
    """The target of an export; ``kind`` is ``entries`` or ``timeSeries``."""

    kind: str
    project: str

    @property
    def service(self) -> str:
        return "logging" if self.kind == "entries" else "monitoring"

    @property
    def path(self) -> str:
        if self.kind == "entries":
            return "/v2/entries:write"
        return f"/v3/projects/{quote(self.project, safe='')}/timeSeries"


def classify_response(response: Response) -> str:
    """Map a response to a request status.

    A 5xx or a lost response is ``unknown``: the write may have succeeded, so a retry could duplicate its rows.
    """
    if response.status is None:
        return PENDING if response.failure in (UNSENT, FATAL) else UNKNOWN
    if response.ok:
        return OK
    if response.status >= 500:
        return UNKNOWN
    return (
        PENDING
        if response.status < 400 or response.status in _AUTH_OR_RESOURCE_ERROR_CODES
        else REFUSED
    )


def repartition_by_lane(requests: DataFrame, num_lanes: int) -> DataFrame:
    """Repartition to one partition per lane, sorted by request number."""
    return requests.repartitionById(num_lanes, "lane").sortWithinPartitions(
        "lane", "request_no"
    )


class Journal:
    """Append-only log of one lane's request outcomes, stored as JSON lines in a per-lane folder."""

    def __init__(self, uri: str, lane: int):
        self._lines = LineFiles(f"{uri}/{lane}")

    def records(self) -> Iterator[dict]:
        return map(json.loads, self._lines.read())

    def add(self, record: dict) -> None:
        self._lines.append(json.dumps(record).encode())

    def close(self) -> None:
        self._lines.close()


@dataclass(frozen=True)
class RequestSender:
    """Posts requests, which must be sorted by lane and request number."""

    destination: Destination
    connection: Connection
    patience: RetryPolicy
    journal_uri: str
    run_no: int
    max_unknown: int

    def __call__(self, requests: Iterator[dict]) -> Iterator[dict]:
        """Post the requests and yield the journal records of those that were not accepted.

        Each outcome is journaled before the next request is sent, and each lane resumes from its journal, so a Spark
        task retry resends at most the one request that was in flight.
        """
        for lane, queue in groupby(requests, itemgetter("lane")):
            with closing(Journal(self.journal_uri, lane)) as journal:
                last_completed = 0
                for record in journal.records():
                    if record["status"] != PENDING:
                        last_completed = max(last_completed, record["request_no"])
                        if record["status"] != OK and record["run_no"] == self.run_no:
                            yield record
                for record in self._post_lane(
                    request
                    for request in queue
                    if request["request_no"] > last_completed
                ):
                    journal.add(record)
                    if record["status"] != OK:
                        yield record

    def post_once(self, requests: Iterator[dict]) -> Iterator[dict]:
        """Post without a journal, on the first task attempt only, and yield a record for every request."""
        if TaskContext.get().attemptNumber():
            yield from (
                self._record(request, UNKNOWN, None, INTERRUPTED)
                for request in requests
            )
        for _, queue in groupby(requests, itemgetter("lane")):
            yield from self._post_lane(queue)
            yield from (self._record(request, PENDING, None, None) for request in queue)

    def _post_lane(self, queue: Iterator[dict]) -> Iterator[dict]:
        url = self.connection.url(self.destination.service, self.destination.path)
        consecutive_unknown = 0
        with Client(
            self.connection, f"{self.destination.service}.write", self.patience
        ) as client:
            for request in queue:
                responses_before, key = (
                    client.answers,
                    f"{request['lane']}-{request['request_no']}",
                )
                response = client.write(Request("POST", url, request["body"], key=key))
                status, detail = classify_response(response), (
                    None if response.ok else client.describe(response)
                )
                yield self._record(
                    request, status, client.answers - responses_before, detail
                )
                consecutive_unknown = (
                    consecutive_unknown + 1 if status == UNKNOWN else 0
                )
                # Continuing past a pending request would deliver the points of a series out of order.
                if status == PENDING or 0 < self.max_unknown <= consecutive_unknown:
                    return

    def _record(
        self, request: dict, status: str, attempts: int | None, detail: str | None
    ) -> dict:
        record_key = {
            "lane": request["lane"],
            "request_no": request["request_no"],
            "run_no": self.run_no,
        }
        return record_key | {"status": status, "attempts": attempts, "detail": detail}
