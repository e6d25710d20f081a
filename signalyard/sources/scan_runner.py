"""Run scans during query execution, for the live views and SQL functions.

Partial results would look complete, so a failed scan either fails the query or is reported and returns no rows. In the
latter mode, pages are buffered until the scan finishes, with all but the last megabyte spilled to the shared folder.
"""

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass, replace
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from signalyard.sinks.line_files import LineFiles, read_json_files
from signalyard.sources.connection import Client, Connection
from signalyard.sources.listings import Listing, LogListing, Scan, Window
from signalyard.sources.paging import (
    SCAN_KEY,
    ScanError,
    page_items,
    until_crowded,
    walk,
)
from signalyard.sources.transports import find_saved_responses
from signalyard.storage import Folder, arrow_location
from signalyard.workspace import new_folder

CHUNK_CHARS = 1024 * 1024

# A page's row offset within its scan, and its body.
_Page = tuple[int, str]


class Item(NamedTuple):
    """A JSON object from a page, parsed and as raw text. ``room`` is the remaining row limit, or None if unlimited."""

    members: dict
    text: str
    room: int | None


class TimeSlice(NamedTuple):
    """An inclusive time range within a scan. ``chunks`` is None until the range is read, and empty if that failed."""

    low: int | None
    high: int | None
    chunks: list[str] | None = None


@dataclass(frozen=True)
class ScanRunner:
    connection: Connection
    chunk_uri: str
    report_uri: str | None

    @classmethod
    def of(
        cls, spark: SparkSession, connection: Connection, quarantine: str | None = None
    ) -> "ScanRunner":
        """Create a runner that reports failures to the ``quarantine`` folder, if given. See :func:`failed_scans`."""
        if find_saved_responses(connection.transport):
            connection = replace(connection, wait=lambda seconds: None)
        chunk_uri = Folder(spark, new_folder(spark, "pages")).create(".")
        return cls(
            connection, chunk_uri, quarantine and Folder(spark, quarantine).create(".")
        )

    def items(self, listing: Listing, scan_id: int, scan: Scan) -> Iterator[Item]:
        """Iterate over a scan's items, streaming them unbuffered if a failure would abort the query anyway."""
        if self.report_uri is None:
            return _items(
                listing,
                (
                    _page(event)
                    for event in self._trail(listing, scan_id, scan)
                    if "body" in event
                ),
            )
        return chain.from_iterable(
            self.items_of(listing, chunk)
            for chunk in self.chunks(listing, scan_id, scan)
        )

    def chunks(self, listing: Listing, scan_id: int, scan: Scan) -> list[str]:
        """Run a scan to completion and return serialized chunks for :meth:`items_of`, or an empty list on failure."""
        return [
            json.dumps(chunk)
            for chunk in self._gather(self._trail(listing, scan_id, scan))[0]
        ]

    def stretches(
        self, listing: LogListing, scan_id: int, scan: Scan, key: str
    ) -> list[TimeSlice]:
        """Run a log scan until it is worth splitting. Return the completed time slice, followed by the unread ones.

        A late-arriving entry would shift the split point, making slices inconsistent across task attempts. To keep
        retries idempotent, the first result for a ``key`` is cached in the shared folder and reused without refetching.
        """
        fs, folder = arrow_location(self.chunk_uri)
        cache_name = f"{hashlib.sha256(key.encode()).hexdigest()}.json.zst"
        if not fs.get_file_info(f"{folder}/{cache_name}").is_file:
            temp_name = self._store(self._split(listing, scan_id, scan))
            if not fs.get_file_info(f"{folder}/{cache_name}").is_file:
                fs.move(f"{folder}/{temp_name}", f"{folder}/{cache_name}")
        return [TimeSlice(*fields) for fields in self._load(cache_name)]

    def items_of(self, listing: Listing, chunk: str) -> Iterator[Item]:
        return _items(
            listing,
            self._load(pages) if isinstance(pages := json.loads(chunk), str) else pages,
        )

    def report(self, scan_id: int, kind: str, project: str, reason: str) -> None:
        if self.report_uri is None:
            raise ScanError(f"the scan of {kind} in {project} failed: {reason}")
        with closing(LineFiles(self.report_uri)) as writer:
            writer.append(
                json.dumps(
                    {
                        "scan_id": scan_id,
                        "kind": kind,
                        "project": project,
                        "reason": reason,
                    }
                ).encode()
            )

    def _trail(
        self, listing: Listing, scan_id: int, scan: Scan, splits: bool = False
    ) -> Iterator[dict]:
        """Yield a scan's page and outcome events. On failure, report it and stop without yielding an outcome."""
        with Client(self.connection, listing.scope, listing.patience) as client:
            events = walk(client, listing, scan_id, scan)
            for event in (
                until_crowded(events, client, listing, scan) if splits else events
            ):
                is_malformed = event.get("has_strays") and not listing.tolerates_strays
                if is_malformed or event.get("outcome") == "failed":
                    self.report(
                        *map(event.get, SCAN_KEY),
                        event.get("reason") or "a page is no list of objects",
                    )
                    return
                yield event

    def _gather(
        self, events: Iterator[dict]
    ) -> tuple[list[str | list[_Page]], list[Window]]:
        """Buffer and spill pages. Return the chunks (spill file names, then buffered pages) and the unread windows."""
        spill_files, buffer, buffer_size = [], [], 0
        for event in events:
            if "outcome" in event:
                return [*spill_files, buffer], event.get("pieces", [])
            buffer.append(_page(event))
            if (buffer_size := buffer_size + len(event["body"])) >= CHUNK_CHARS:
                spill_files.append(self._store(buffer))
                buffer, buffer_size = [], 0
        return [], []

    def _split(self, listing: LogListing, scan_id: int, scan: Scan) -> list[TimeSlice]:
        """Split a scan into time slices, spilling every page so that downstream shuffles carry only file names."""
        (chunks, unread), (low, high) = (
            self._gather(self._trail(listing, scan_id, scan, splits=True)),
            scan.window,
        )
        if unread:
            low, high = (
                (unread[-1][1] + 1, high)
                if listing.newest_first
                else (low, unread[0][0] - 1)
            )
        file_names = [
            json.dumps(chunk if isinstance(chunk, str) else self._store(chunk))
            for chunk in chunks
        ]
        return [
            TimeSlice(low, high, file_names),
            *(TimeSlice(*window) for window in unread),
        ]

    def _store(self, content: list) -> str:
        fs, folder = arrow_location(self.chunk_uri)
        with fs.open_output_stream(
            f"{folder}/{(name := f'{uuid.uuid4().hex}.json.zst')}"
        ) as stream:
            stream.write(json.dumps(content).encode())
        return name

    def _load(self, name: str) -> list:
        fs, folder = arrow_location(self.chunk_uri)
        with fs.open_input_stream(f"{folder}/{name}") as stream:
            return json.load(stream)


def failed_scans(spark: SparkSession, quarantine: str) -> DataFrame:
    """Return ``scan_id``, ``kind``, ``project`` and ``reason`` for each failure reported by views and SQL functions."""
    return read_json_files(
        spark, quarantine, "scan_id BIGINT, kind STRING, project STRING, reason STRING"
    ).distinct()


def _page(event: dict) -> _Page:
    return event["rows_before"], event["body"]


def _items(listing: Listing, pages: Iterable[_Page]) -> Iterator[Item]:
    for row_offset, body in pages:
        for parsed, text in page_items(body, listing.kind):
            if isinstance(parsed, dict) and not 0 < listing.max_rows <= row_offset:
                yield Item(
                    parsed,
                    text,
                    listing.max_rows - row_offset if listing.max_rows else None,
                )
                row_offset += listing.rows_in(parsed)
