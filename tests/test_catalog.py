"""Tests for views and table functions, using a synthetic archive and a stubbed service."""

import pytest
from pyspark.errors import AnalysisException

from signalyard import Archive, Connection, attach, detach
from signalyard.plans.settings import NOW
from signalyard.sources.catalog import TABLES
from signalyard.sources.connection import Response
from tests.builders import (
    rfc3339_ago,
    encode_edge,
    make_series,
    encode_snapshot,
    write_archive,
)
from tests.compare import collect_sorted_tuples
from tests.transports import ScriptedTransport

ENTRIES = [
    {"timestamp": rfc3339_ago(age), "severity": severity, "textPayload": body}
    for age, severity, body in [
        (10, "INFO", "new"),
        (20, "ERROR", "failed"),
        (7200, "ERROR", "old"),
    ]
]
AUDIT_ENTRY = {
    "textPayload": "other",
    "logName": "audit",
    "jsonPayload": {"k": "v", "n": 1},
    "httpRequest": {"status": 503},
}
SHARED_LABELS = {"a": "x"}
COUNTERS = [
    make_series(
        "c",
        (0, 9, 50),
        (30, 4, 50),
        (60, 7, 900),
        (400, 5, 900),
        (500, 1, 900),
        kind="CUMULATIVE",
        labels=SHARED_LABELS,
    ),
    make_series(
        "c",
        (0, 2),
        (301, 3),
        kind="DELTA",
        labels=SHARED_LABELS | {"b": "y"},
        resource={"type": "vm", "labels": SHARED_LABELS},
    ),
]
ALERT = {"name": "a", "policy": {"name": "disk"}}
POLICY = {"name": "disk", "displayName": "Disk"}
GRAPH = encode_snapshot(encode_edge("a", "b"), encode_edge("b", "c"))


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = write_archive(
        tmp_path_factory.mktemp("catalog"),
        log_entries=[
            *({"entry": entry} for entry in ENTRIES),
            {"entry": AUDIT_ENTRY, "parent": "folders/1"},
        ],
        metric_series=[
            {"series": make_series("m", (0, 1), (900, 2), (901, 3))},
            {"series": make_series("m", (0, 4)), "project": "q"},
            *({"series": counter} for counter in COUNTERS * 2),
        ],
        alert_records=[{"alert": ALERT}],
        policy_records=[{"policy": POLICY}],
        topology_snapshots=[{"content": GRAPH}],
    )
    return Archive(spark, str(archive_dir))


@pytest.fixture
def service(tmp_path):
    page = {
        "entries": ENTRIES,
        "alerts": [ALERT | {"state": "CLOSED"}, ALERT],
        "alertPolicies": [POLICY],
    }
    return ScriptedTransport(
        tmp_path,
        lambda request: Response(200, GRAPH) if request.method == "GRPC" else page,
    )


@pytest.mark.parametrize("live", [False, True])
def test_attached_tables_support_joins_and_respect_max_rows(
    spark, archive, service, live
):
    views = attach(
        spark,
        "shop",
        Connection(service) if live else archive,
        now=NOW,
        PROJECT="p",
        Max_Rows=1,
    )
    assert service.requests() == []
    for table, schema in TABLES.items():
        assert spark.table(views[table]).columns == list(schema)
        assert len(collect_sorted_tuples(spark.table(views[table]))) == 1
    assert len(service.requests()) == (4 if live else 0)
    actual = collect_sorted_tuples(
        spark.sql(
            "SELECT display_name FROM shop_alerts_open JOIN shop_alerts_policies USING (policy_id)"
        )
    )
    assert actual == [("Disk",)]
    assert (
        collect_sorted_tuples(
            spark.sql(
                "SELECT body FROM shop_logs_entries WHERE severity_text = 'ERROR'"
            )
        )
        == []
    )


def test_log_options_filter_only_logs_and_tables_are_read_only(spark, archive):
    attach(
        spark,
        "shop",
        archive,
        now=NOW,
        project="p",
        start_time="-1h",
        filter="severity_number >= 17",
    )
    assert collect_sorted_tuples(spark.table("shop_logs_entries"), "body") == [
        ("failed",)
    ]
    assert spark.table("shop_service_map_dependencies").count() == 2
    with pytest.raises(AnalysisException):
        spark.sql("INSERT INTO shop_alerts_open SELECT * FROM shop_alerts_open")
    detach(spark, "shop")
    assert not spark.catalog.tableExists("shop_logs_entries")


@pytest.mark.parametrize(
    "options",
    [
        {"bogus": 1},
        {"max_rows": -1},
        {"page_size": "9"},
        {"start_time": "soon"},
        {"project": ""},
        {"PROJECT": "q"},
    ],
)
def test_attach_rejects_invalid_options(spark, archive, options):
    with pytest.raises(ValueError):
        attach(spark, "shop", archive, **({"project": "p"} | options))
