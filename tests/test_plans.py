"""Tests for the physical plan properties that jobs need to scale, and for working file locations."""

import re
from types import SimpleNamespace

import pytest

from signalyard import (
    Archive,
    normalize_alerts,
    normalize_logs,
    normalize_metrics,
    normalize_policies,
)
from signalyard.__main__ import main
from signalyard.operators import logs
from signalyard.plans.logs import (
    filter_logs,
    log_counts,
    log_header_fields,
    log_resource_attributes,
    recent_warnings,
)
from signalyard.plans.metrics import select_series
from signalyard.sinks.log_entries import prepare_logs
from signalyard.sinks.points import prepare_points
from signalyard.workspace import (
    SHARED_MOUNTS_SETTING,
    check_shared,
    new_folder,
    get_shared_root,
)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "10000")
    set_conf("spark.sql.debug.maxToStringFields", "10000")


@pytest.mark.parametrize(
    ("table", "mapping"),
    [
        ("log_entries", normalize_logs),
        ("metric_series", normalize_metrics),
        ("alert_records", normalize_alerts),
        ("policy_records", normalize_policies),
        ("otlp_logs", lambda df: prepare_logs(df, "sink")),
        ("otlp_metrics", lambda df: prepare_points(df, "sink")),
    ],
)
def test_mappings_avoid_shuffles_and_python_udfs(spark, sample, table, mapping):
    plan = get_executed_plan(mapping(Archive(spark, str(sample)).stored(table)))
    assert not [
        keyword for keyword in ("Exchange", "Python", "Arrow") if keyword in plan
    ]


def test_filters_parse_entry_once_and_push_down_to_scan(spark, sample):
    logs_df = logs.normalize_logs(Archive(spark, str(sample)).stored("log_entries"))
    plan = get_executed_plan(
        logs_df.where(
            "parent = 'projects/p' AND severity_number > 9 AND time_unix_nano > 0"
        ).select("span_id")
    )
    assert plan.count("from_json(StructField(items") == 1
    assert (
        "EqualTo(parent,projects/p)" in plan
        and "ReadSchema: struct<parent:string,entry:string>" in plan
    )
    assert "gcp.label" not in plan


def test_entry_fields_parses_only_required_json_fields(spark, sample):
    plan = get_executed_plan(
        logs.entry_fields(
            Archive(spark, str(sample)).stored("log_entries"), "severity_text"
        )
    )
    assert "severity" in plan and "httpRequest" not in plan


@pytest.mark.parametrize(
    "job",
    [
        log_counts,
        log_header_fields,
        filter_logs,
        log_resource_attributes,
        select_series,
    ],
)
def test_selecting_any_single_column_yields_valid_plan(spark, sample, job):
    df = job(spark, str(sample))
    for name in df.columns:
        assert not re.search(
            r"(?m)^[ :+-]*!", get_executed_plan(df.select(name))
        ), "an operator lost one of its inputs"


def test_recent_warnings_avoids_global_sort(spark, sample):
    plan = get_executed_plan(recent_warnings(spark, str(sample)))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, sample):
    assert "partial_min_by" in get_executed_plan(
        logs.distinct_entries(Archive(spark, str(sample)).stored("log_entries"))
    )


def test_working_files_use_configured_checkpoint_dir(spark):
    assert new_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_root(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_cluster_rejects_local_paths_not_declared_shared():
    conf = {
        "spark.checkpoint.dir": "file:///mnt/work",
        SHARED_MOUNTS_SETTING: "/nfs/a,/nfs/b",
    }
    mock_spark = SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"), conf=conf)
    for uri in (
        "hdfs://cluster/tmp/export",
        "file:/mnt/work/export",
        "file:/nfs/b/export",
    ):
        check_shared(mock_spark, uri)
    for uri in ("file:/tmp/export", "file:/nfs/bad/export"):
        with pytest.raises(ValueError, match="local to each machine"):
            check_shared(mock_spark, uri)


def test_cli_lists_and_runs_jobs(spark, sample, tmp_path, capsys):
    main([])
    assert "recent_warnings" in capsys.readouterr().out
    main(["recent_warnings", str(sample), "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20
