"""In-process mock transports that return scripted responses without network access."""

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from pathlib import Path
from time import time_ns

from pyspark import TaskContext

from signalyard.instants import parse_instant
from signalyard.sources.connection import Response, Request


@dataclass
class ScriptedTransport:
    """Mock transport that responds using ``script`` and records each request in ``folder`` for later assertions."""

    folder: Path
    script: Callable[[Request], Response | dict]

    def send(self, request: Request) -> Response:
        self.folder.mkdir(parents=True, exist_ok=True)
        request_record = asdict(request) | {
            "body": json.loads(request.body) if request.method == "POST" else None
        }
        request_record["task"] = (
            context := TaskContext.get()
        ) and context.taskAttemptId()
        (self.folder / f"{time_ns()}-{uuid.uuid4().hex}").write_text(
            json.dumps(request_record)
        )
        response = self.script(request)
        return (
            Response(200, json.dumps(response).encode())
            if isinstance(response, dict)
            else response
        )

    def requests(self) -> list[dict]:
        return [json.loads(file.read_text()) for file in sorted(self.folder.glob("*"))]


def make_list_entries_handler(
    entries_by_parent: dict[str, list[dict]],
) -> Callable[[Request], Response | dict]:
    """Return a handler that filters the requested parents' entries by time and severity, with sorting and pagination."""

    def handle_request(request: Request) -> Response | dict:
        request_body = json.loads(request.body)
        filter_expr = request_body.get("filter", "")
        if not set(request_body["resourceNames"]) <= entries_by_parent.keys():
            return Response(403, b"no such parent")
        start = max(
            map(parse_instant, re.findall('timestamp >= "(.*?)"', filter_expr)),
            default=-(2**63),
        )
        end = min(
            map(parse_instant, re.findall('timestamp <= "(.*?)"', filter_expr)),
            default=2**63,
        )
        severities = re.findall('severity = "(.*?)"', filter_expr)
        parent_entries = (
            entry
            for parent in request_body["resourceNames"]
            for entry in entries_by_parent[parent]
        )
        timestamped_entries = [
            (parse_instant(entry["timestamp"]), entry) for entry in parent_entries
        ]
        timestamped_entries.sort(
            key=lambda pair: pair[0], reverse=request_body["orderBy"].endswith("desc")
        )
        matches = [
            entry
            for timestamp, entry in timestamped_entries
            if start <= timestamp <= end
        ]
        matches = [
            entry
            for entry in matches
            if not severities or entry.get("severity") in severities
        ]
        page_end = (page_start := int(request_body.get("pageToken", 0))) + request_body[
            "pageSize"
        ]
        return {"entries": matches[page_start:page_end]} | (
            {"nextPageToken": str(page_end)} if page_end < len(matches) else {}
        )

    return handle_request
