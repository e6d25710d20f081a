"""Tests for the readers using mocked and archived API responses. All data is synthetic."""

import json
import random

import pytest
from pyspark.errors import SparkRuntimeException

from signalyard import (
    Connection,
)
from signalyard.sources.pages import unpack_pages
from tests.builders import make_archive_df
from tests.compare import collect_sorted_tuples
from tests.transports import ScriptedTransport


def make_log_entries(*bodies: str) -> list[dict]:
    return [{"textPayload": body} for body in bodies]


def make_paginated_transport(tmp_path, pages: dict) -> ScriptedTransport:
    return ScriptedTransport(tmp_path / "requests", lambda request: pages[request.key])


def build_first_page_requests(listing) -> list:
    return [listing.request(Connection(), scan, None, 1) for scan in listing.scans()]


def test_malformed_page_fails_job_unless_quarantined(spark, tmp_path):
    pages_df = make_archive_df(
        spark,
        "api_pages",
        [{"body": {"entries": [1, {"a": 1.5}]}}, {"body": "not json"}, {"body": "{}"}],
    )
    with pytest.raises(SparkRuntimeException, match="reason=broken, page_id=2"):
        unpack_pages(pages_df).count()
    assert collect_sorted_tuples(
        unpack_pages(pages_df, str(tmp_path)), "position", "record"
    ) == [(1, '{"a":1.5}')]
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path)), "body") == [
        ("not json",)
    ]
