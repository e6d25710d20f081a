"""Tests for incidents and alert policies, using synthetic records."""

from datetime import UTC, datetime

from signalyard import normalize_alerts, normalize_policies, schemas
from signalyard.operators import alerts, incident_reports
from signalyard.plans.settings import NOW
from tests.builders import rfc3339_ago, make_df, make_raw_df
from tests.compare import column, collect_dicts, collect_sorted_tuples


def test_normalize_alerts_maps_fields_to_incident_schema(spark):
    alert = {
        "name": "projects/p/alerts/0.k3",
        "state": "OPEN",
        "summary_text": "",
        "openTime": "1969-12-31T23:59:59.9999999Z",
        "policy": {
            "name": "projects/p/alertPolicies/4",
            "displayName": 7,
            "display_name": "Disk",
            "userLabels": {},
        },
        "resource": {"type": "vm", "labels": {"zone": "a", "id": "1"}},
        "metadata": {"systemLabels": {"name": "vm-9", "spot": False}},
        "metric": {"type": "disk", "labels": ["not an object"]},
    }
    incidents_df = normalize_alerts(make_df(spark, "alert STRING", [(alert,)]))
    assert incidents_df.columns == list(schemas.INCIDENTS)
    assert {
        name: value
        for name, value in collect_dicts(incidents_df)[0].items()
        if value is not None
    } == {
        "incident_id": "0.k3",
        "policy_id": "projects/p/alertPolicies/4",
        "policy_name": "Disk",
        "state": "OPEN",
        "summary": "",
        "resource_type": "vm",
        "resource_labels": '{"zone":"a","id":"1"}',
        "opened_at": datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        "alert_name": "projects/p/alerts/0.k3",
        "policy_user_labels": "{}",
        "resource_system_labels": '{"name":"vm-9","spot":false}',
        "metric_type": "disk",
    }


def test_normalize_policies_distinguishes_missing_from_empty_settings(spark):
    policies = [
        {
            "enabled": True,
            "conditions": [{}, {}],
            "notification_channels": ["a", 1, "a"],
            "documentation": {"content": "x"},
        },
        {"enabled": False, "conditions": [], "notificationChannels": []},
        {"enabled": "yes", "conditions": {}},
    ]
    policies_df = normalize_policies(make_raw_df(spark, "policy_records", *policies))
    assert collect_sorted_tuples(
        policies_df,
        "record_id",
        "enabled",
        "condition_count",
        "notification_channels",
        "documentation",
    ) == [
        (1, True, 2, ["a", "a"], "x"),
        (2, False, 0, [], None),
        (3, None, None, None, None),
    ]


def test_open_incidents_use_state_from_latest_poll(spark):
    polls = [
        ("a", "OPEN"),
        ("a", "CLOSED"),
        ("b", "CLOSED"),
        ("b", None),
        ("c", "Open"),
        ("d", " OPEN"),
        ("", "OPEN"),
    ]
    raw_df = make_raw_df(
        spark,
        "alert_records",
        *({"name": name, "state": state} for name, state in polls),
    )
    assert column(
        alerts.open_incidents(alerts.get_latest_incidents(raw_df, "state")),
        "alert_name",
    ) == ["b", "c"]


def test_firing_time_does_not_double_count_overlapping_incidents(spark, any_group_size):
    intervals = [(1000, 100), (900, 800), (850, 700), (50, None), (10, 20)]
    records = [
        {"name": str(i), "policy": {"name": "noisy"}, "openTime": rfc3339_ago(opened)}
        | ({"closeTime": rfc3339_ago(closed), "state": "CLOSED"} if closed else {})
        for i, (opened, closed) in enumerate(intervals)
    ]
    policies_df = make_df(spark, "policy_id STRING", [("silent",)])
    noise_df = incident_reports.summarize_policy_noise(
        alerts.get_latest_incidents(make_raw_df(spark, "alert_records", *records)),
        policies_df,
        NOW,
    )
    columns = ("policy_id", "policy_found", "incidents", "open_incidents")
    assert collect_sorted_tuples(
        noise_df, *columns, "round(mean_close_seconds)", "firing_seconds"
    ) == [
        ("noisy", False, 5, 1, 383, 950),
        ("silent", True, 0, 0, None, 0),
    ]
