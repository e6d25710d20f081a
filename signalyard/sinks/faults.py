"""Fault injection for transports, to test how an export and its operators handle an outage."""

import json
import zlib
from dataclasses import dataclass, replace

from signalyard.sources.connection import LOST, UNSENT, Response, Request, Transport

# Failure modes: nothing is written, the write succeeds but its response is lost, or the write is partially applied.
_RETRYABLE_FAILURES = (
    Response(429, retry_after=0),
    Response(401),
    Response(None, b"connection refused", failure=UNSENT),
)
_LOST_RESPONSE = Response(None, b"connection reset", failure=LOST)
_PARTIAL_FAILURES = (Response(503), Response(400))
_FAILURES = (*_RETRYABLE_FAILURES, _LOST_RESPONSE, *_PARTIAL_FAILURES)


@dataclass
class FaultyTransport:
    """Forwards requests to ``inner``, but fails the first attempt for a fraction of them (roughly ``share``).

    Which requests fail, and how, depends only on their ids and the ``seed``, so runs are reproducible.
    On a 400 or a 503, the gauge points of a metric request are still written; log requests are atomic.
    """

    inner: Transport
    share: float
    seed: int = 0

    def send(self, request: Request) -> Response:
        sample_hash, failure_index = divmod(
            zlib.crc32(f"{self.seed}/{request.key}".encode()), len(_FAILURES)
        )
        if request.attempt or sample_hash % 1000 >= self.share * 1000:
            return self.inner.send(request)
        if (failure := _FAILURES[failure_index]) == _LOST_RESPONSE:
            self.inner.send(request)
        elif failure in _PARTIAL_FAILURES:
            series = json.loads(request.body).get("timeSeries", [])
            if gauges := [item for item in series if item["metricKind"] == "GAUGE"]:
                self.inner.send(
                    replace(request, body=json.dumps({"timeSeries": gauges}).encode())
                )
        return failure

    def close(self) -> None:
        if hasattr(self.inner, "close"):
            self.inner.close()
