"""Tests for metric normalization, alignment and series reports, using synthetic series."""

import json

import pytest
from pyspark.errors import SparkRuntimeException

from signalyard import normalize_metrics, schemas
from signalyard.instants import MINUTE, SECOND
from signalyard.operators import filters, metrics, series_reports
from signalyard.plans.settings import NOW
from signalyard.sinks.derived import with_label_attributes
from signalyard.sinks.points import prepare_points
from tests.builders import rfc3339_ago, make_raw_df, make_series
from tests.compare import column, collect_dicts, collect_sorted_tuples

AGE_SECONDS_EXPR = f"({NOW} - time_unix_nano) div {SECOND}"


def make_series_with_value(value: dict) -> dict:
    return {
        "metric": {"type": "m"},
        "points": [{"interval": {"endTime": rfc3339_ago(0)}, "value": value}],
    }


def make_samples_df(spark, *records):
    return metrics.extract_samples(make_raw_df(spark, "metric_series", *records))


def test_normalize_metrics_maps_series_to_metric_schema(spark):
    resource = {
        "type": "vm",
        "labels": {"zone": "a", "service.name": "", "service.namespace": "edge"},
    }
    labels = {"service.name": "api", "a": 1}
    record = make_series(
        "m", (0, 7, 60), kind="DELTA", labels=labels, resource=resource
    ) | {"unit": "By"}
    points_df = normalize_metrics(
        make_raw_df(spark, "metric_series", record, make_series("empty"))
    )
    assert points_df.columns[-17:] == list(schemas.METRICS)
    assert {
        name: value
        for name, value in collect_dicts(points_df.select(*schemas.METRICS))[0].items()
        if value is not None
    } == {
        "time_unix_nano": NOW,
        "start_time_unix_nano": NOW - MINUTE,
        "name": "m",
        "unit": "By",
        "int_value": 7,
        "service_name": "api",
        "service_namespace": "edge",
        "resource_attributes": '{"cloud.provider":"gcp","gcp.project":"p","gcp.resource_type":"vm",'
        '"resource.labels":{"zone":"a","service.name":"","service.namespace":"edge"}}',
        "metric_attributes": '{"metric.labels":{"service.name":"api","a":1},"metricKind":"DELTA","valueType":""}',
    }


def test_validate_series_reports_reason_for_each_invalid_record(spark):
    cases = [
        (make_series_with_value({"doubleValue": 2}), None),
        (make_series_with_value({"doubleValue": "NaN"}), None),
        (make_series_with_value({"int64Value": 7, "doubleValue": 1}), None),
        (make_series_with_value({"int64Value": 7}), "value"),
        (make_series_with_value({"int64Value": "7x", "doubleValue": 1}), "value"),
        (make_series_with_value({"doubleValue": "NaNsense"}), "value"),
        (make_series_with_value({"boolValue": True}), "value"),
        (make_series("m") | {"points": [{"value": {"doubleValue": 1}}]}, "end_time"),
        (
            make_series("m")
            | {
                "points": [
                    {"interval": {"endTime": rfc3339_ago(0), "startTime": "boot"}}
                ]
            },
            "start_time",
        ),
        ({"metric": {"type": "m"}}, "points"),
        (make_series(""), "metric_type"),
        ("not json", "broken"),
    ]
    validated_df = metrics.validate_series(
        make_raw_df(spark, "metric_series", *(record for record, _ in cases))
    )
    assert column(validated_df, "reason") == [reason for _, reason in cases]


def test_invalid_record_raises_on_count_unless_quarantined(spark, tmp_path):
    raw_df = make_raw_df(
        spark, "metric_series", make_series("m", (0, 1)), {"metric": {"type": "m"}}
    )
    with pytest.raises(SparkRuntimeException, match="reason=points, record_id=2"):
        normalize_metrics(raw_df).count()
    assert normalize_metrics(raw_df, quarantine=str(tmp_path)).count() == 1
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path)), "reason", "series"
    ) == [("points", '{"metric": {"type": "m"}}')]


def test_later_poll_overwrites_sample_and_nan_removes_it(spark):
    first_poll = make_series(
        "m", (0, 1.0), (60, 1.0), (120, 1.0), (120, 9.0), labels={"a": "1", "b": "2"}
    )
    second_poll = make_series("m", (0, 2.0), (60, "NaN"), labels={"b": "2", "a": "1"})
    assert collect_sorted_tuples(
        make_samples_df(spark, first_poll, second_poll), AGE_SECONDS_EXPR, "value"
    ) == [(0, 2.0), (120, 1.0)]


def test_duplicate_label_key_keeps_first_value(spark):
    record = json.dumps(
        make_series("m", (0, 1), labels={"a": "first", "b": "second"})
    ).replace('"b"', '"a"')
    assert collect_sorted_tuples(make_samples_df(spark, record), "metric_labels") == [
        ('{"a":"first"}',)
    ]


def test_normalized_points_match_raw_samples_and_export_losslessly(spark):
    resource = {"type": "vm", "labels": {"zone": "a"}}
    counter = make_series(
        "c",
        (0, 7, 60),
        (0, 7, 60),
        kind="DELTA",
        labels={"z": "1", "a": "2"},
        resource=resource,
    )
    raw_df = make_raw_df(
        spark, "metric_series", counter, make_series("g", (0, "NaN"), (1, 0.5))
    )
    points_df = normalize_metrics(raw_df).select(*schemas.METRICS)
    assert collect_sorted_tuples(
        metrics.extract_table_samples(points_df)
    ) == collect_sorted_tuples(metrics.extract_samples(raw_df))

    export_df = prepare_points(
        with_label_attributes(metrics.with_series_key(points_df.where("name = 'c'"))),
        "sink",
    )
    assert set(
        collect_sorted_tuples(
            export_df,
            "metric_kind",
            "metric_labels",
            "resource_type",
            "resource_labels",
        )
    ) == {("DELTA", '{"a":"2","z":"1"}', "vm", '{"project_id":"sink","zone":"a"}')}


@pytest.mark.parametrize(
    "options",
    [
        {"metric_type": " "},
        {"metric_type": "m", "start_time": "now", "end_time": "-1m"},
    ],
)
def test_select_series_rejects_blank_metric_type_or_invalid_interval(spark, options):
    with pytest.raises(ValueError):
        filters.select_series(make_raw_df(spark, "metric_series"), **options)


def test_gap_equal_to_threshold_is_not_reported(spark):
    samples_df = make_samples_df(
        spark, make_series("m", (-60, 1), (901, 1), (1801, 1), (2701.5, 1))
    )
    gaps_df = series_reports.gaps(samples_df, NOW)
    assert collect_sorted_tuples(gaps_df, "gap_seconds", "next_time_unix_nano") == [
        (900.5, NOW - 1801 * SECOND),
        (901, None),
    ]


def test_threshold_episodes_end_at_non_breaching_sample_or_gap(spark, any_group_size):
    values = {
        9000: 0.9,
        8400: 0.95,
        8100: 0.8,
        7800: 0.9,
        7500: 0.9,
        6000: 0.9,
        5100: 0.99,
        5000: 0.85,
    }
    episodes_df = series_reports.threshold_episodes(
        make_samples_df(spark, make_series("m", *values.items())), 0.8, 10 * MINUTE
    )
    assert collect_sorted_tuples(episodes_df, "samples", "peak") == [
        (2, 0.95),
        (3, 0.99),
    ]


def test_anomaly_score_uses_median_absolute_deviation(spark, any_group_size):
    baseline_points = [
        (1000 + i, value)
        for i, value in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 1000])
    ]
    flat_series = make_series(
        "flat", *((age, 1) for age, _ in baseline_points), (0, 99)
    )
    anomalies_df = series_reports.detect_anomalies(
        make_samples_df(
            spark, make_series("m", *baseline_points, (0, 30), (1, 20)), flat_series
        ),
        NOW - MINUTE,
    )
    assert collect_sorted_tuples(
        anomalies_df, "value", "baseline", "spread", "score"
    ) == [(30, 6.5, 3, pytest.approx(0.6745 * 23.5 / 3))]


def test_fill_forecast_requires_increasing_disk_usage(spark):
    def make_disk_series(name: str, usage: float, slope: float) -> dict:
        return make_series(
            name, *((hours * 3600, usage - slope * hours) for hours in range(6))
        )

    forecast_df = series_reports.fill_forecast(
        make_samples_df(
            spark,
            make_disk_series("a", 0.7, 0.1),
            make_disk_series("b", 0.7, -0.1),
            make_disk_series("c", 1.2, 0.1),
        ),
        NOW,
    )
    assert column(forecast_df, "hours_to_full", order="name") == [
        pytest.approx(3),
        None,
        0,
    ]
