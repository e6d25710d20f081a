"""Tests for sketches against exact counts, and models against held-out data or ground truth. Messages are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from signalyard import Archive
from signalyard.instants import DAY, MINUTE
from signalyard.operators import alerts, messages, metrics, service_health, sketches
from signalyard.operators.service_health import NodeNaming
from signalyard.plans import logs as jobs
from signalyard.plans import terms_sql, topology
from signalyard.plans.settings import LAST_DAY_START, NOW
from tests.builders import make_df, datetime_ago, make_raw_df, make_series
from tests.compare import column, collect_dicts, run_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def entries(sample):
    columns = "entry_id, parent, time_unix_nano, body, severity_number, url_full, network_peer_address AS caller"
    query = f"SELECT {columns}, http_request_server_duration AS latency FROM entries"
    return run_sql(sample, terms_sql.build_query(terms_sql.ENTRIES, query))


def requests(spark, num_rows: int, **field_exprs: str):
    struct_args = ", ".join(
        f"'{name}', CAST({expr} AS STRING)" for name, expr in field_exprs.items()
    )
    timestamp_expr = "concat('2024-01-0', id % 3 + 1, ' 00:00:00')"
    entry_expr = f"to_json(named_struct('timestamp', {timestamp_expr}, 'httpRequest', named_struct({struct_args})))"
    return spark.range(0, num_rows, 1, 4).selectExpr(
        "'projects/p' AS parent", f"{entry_expr} AS entry"
    )


def test_latency_quantiles_are_within_rank_error_tolerance(spark, sample, entries):
    latencies = defaultdict(list)
    for entry in entries:
        if entry["latency"] is not None:
            latencies[entry["parent"]].append(entry["latency"])
            latencies[None].append(entry["latency"])
    actual = collect_sorted_tuples(jobs.approx_latency_quantiles(spark, str(sample)))
    assert {parent: count for parent, count, *_ in actual} == {
        parent: len(values) for parent, values in latencies.items()
    }
    for parent, count, *estimates in actual:
        sorted_latencies = sorted(latencies[parent])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                sorted_latencies[min_rank - 1]
                <= estimate
                <= sorted_latencies[max_rank - 1]
            )


def test_approx_distinct_callers_are_close_to_exact_counts(spark, sample, entries):
    callers = defaultdict(list)
    for entry in entries:
        if entry["caller"] and entry["time_unix_nano"] is not None:
            day = date.fromordinal(
                date(1970, 1, 1).toordinal() + entry["time_unix_nano"] // DAY
            )
            callers[entry["parent"], day].append(entry["caller"])
            callers[entry["parent"], None].append(entry["caller"])
    actual = collect_sorted_tuples(jobs.approx_distinct_callers(spark, str(sample)))
    assert {(parent, day): counts for parent, day, *counts in actual} == {
        key: [len(addresses), pytest.approx(len(set(addresses)), rel=0.05)]
        for key, addresses in callers.items()
    }


def test_daily_sketches_merge_over_date_range(spark):
    daily_sketches_df = sketches.build_daily_caller_sketches(
        requests(spark, 90_000, remoteIp="id div 2")
    )
    totals_df = sketches.estimate_distinct_callers(
        daily_sketches_df, first_day=date(2024, 1, 2)
    ).where("day IS NULL")
    assert collect_sorted_tuples(totals_df, "requests", "callers") == [
        (60_000, pytest.approx(45_000, rel=0.03))
    ]


def test_finds_frequent_urls_when_cardinality_exceeds_sketch_capacity(spark):
    url_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 60 = 1 THEN 'warm' WHEN id % 300 = 2 THEN 'cool'
        ELSE CAST(id AS STRING) END"""
    actual = collect_sorted_tuples(
        sketches.find_frequent_urls(
            requests(spark, 90_000, requestUrl=url_expr), share=0.01
        )
    )
    assert actual == [
        ("hot", pytest.approx(30_000, abs=225), 90_000),
        ("warm", pytest.approx(1500, abs=225), 90_000),
    ]


def test_frequent_urls_match_exact_counts_on_sample(spark, sample, entries):
    counts = Counter(entry["url_full"] for entry in entries if entry["url_full"])
    expected = [
        (url, count, counts.total())
        for url, count in counts.items()
        if count * 1000 >= counts.total()
    ]
    assert collect_sorted_tuples(jobs.frequent_urls(spark, str(sample))) == sorted(
        expected
    )


def test_severity_model_meets_macro_recall_threshold_on_held_out_entries(
    spark, sample, entries
):
    predictions = {
        row["entry_id"]: row
        for row in collect_dicts(jobs.infer_log_severity(spark, str(sample)))
    }
    labeled_entries = [
        entry
        for entry in entries
        if entry["severity_number"] and entry["time_unix_nano"] is not None
    ]
    training_ids = {
        entry["entry_id"]
        for entry in labeled_entries
        if entry["time_unix_nano"] < LAST_DAY_START
    }
    held_out = [
        entry
        for entry in entries
        if entry["body"] and entry["entry_id"] not in training_ids
    ]
    assert predictions.keys() == {entry["entry_id"] for entry in held_out}
    confusion_matrix = Counter(
        (row["actual_band"], row["predicted_band"]) for row in predictions.values()
    )
    recalls = [
        confusion_matrix[band, band]
        / sum(
            confusion_matrix[band, predicted] for predicted in messages.SEVERITY_BANDS
        )
        for band in messages.SEVERITY_BANDS
    ]
    assert sum(recalls) / 3 >= 0.8
    body_predictions = {
        (entry["body"], predictions[entry["entry_id"]]["predicted_band"])
        for entry in held_out
    }
    assert len(body_predictions) == len({entry["body"] for entry in held_out})


def test_severity_model_handles_class_imbalance_and_defaults_unseen_text_to_low(spark):
    labeled_df = make_df(
        spark,
        "body STRING, band STRING",
        [("disk is fine", "low")] * 99 + [("disk is lost", "error")],
    )
    unlabeled_df = make_df(
        spark,
        "id INT, body STRING",
        list(enumerate(["DISK 7 lost", "fine", "unheard of", "42"])),
    )
    for training_df, expected in [
        (labeled_df, ["error", "low", "low", "low"]),
        (labeled_df.limit(0), ["low"] * 4),
    ]:
        actual = column(
            messages.predict_band(
                unlabeled_df, messages.train_severity_model(training_df)
            ),
            "predicted_band",
        )
        assert actual == expected


def test_template_mining_recovers_known_templates(spark):
    rng = random.Random(11)
    words = ["oak", "elm", "ash", "fir", "yew", "Ölbaum"]
    templates_by_format = {
        "moved {word} to {other} in {number} ms": "moved <*> to <*> in <*> ms",
        "link to {word} is up": "link to <*> is up",
        "link to {word} is down": "link to <*> is down",
        "peer 10.0.{number}.7 left": "peer <*> left",
        "crashed{trace}": "crashed\n  at <*>.run(line <*>)",
        "{number}": "<*>",
    }
    sampled_formats = [rng.choice(list(templates_by_format)) for _ in range(400)]
    bodies = [
        fmt.format(
            word=rng.choice(words),
            other=rng.choice(words),
            number=rng.randrange(999),
            trace="".join(
                f"\n  at {rng.choice(words)}.run(line {depth})"
                for depth in range(rng.randrange(1, 6))
            ),
        )
        for fmt in sampled_formats
    ]
    templates_df = messages.with_templates(
        make_df(spark, "id INT, body STRING", list(enumerate(bodies)))
    )
    assert column(templates_df, "template") == [
        templates_by_format[fmt] for fmt in sampled_formats
    ]


def test_sample_messages_cluster_into_few_matching_templates(spark, sample, entries):
    bodies = {entry["entry_id"]: entry["body"] for entry in entries if entry["body"]}
    rows = collect_dicts(jobs.mine_log_templates(spark, str(sample)))
    template_counts = Counter(row["template"] for row in rows)
    assert (
        sorted(row["entry_id"] for row in rows) == sorted(bodies)
        and len(template_counts) < len(bodies) / 20
    )
    for row in rows:
        assert row["template_entries"] == template_counts[row["template"]]
        patterns = [
            ".+".join(map(re.escape, line.split(messages.WILDCARD)))
            for line in row["template"].split("\n")
        ]
        assert all(
            any(re.fullmatch(pattern, line) for pattern in patterns)
            for line in set(bodies[row["entry_id"]].split("\n"))
        )


def test_injected_root_cause_ranks_first(spark):
    def node_id(service: str) -> str:
        return f"//test/projects/p/services/{service}"

    edges = [("web", "cart"), ("web", "search"), ("cart", "db"), ("client", "web")]
    baseline_logs = [
        (service, NOW - minutes * MINUTE, 9)
        for service in ("web", "cart", "db", "search")
        for minutes in range(0, 2000, 5)
    ]
    baseline_errors = [
        ("search", NOW - minutes * MINUTE, 17) for minutes in range(0, 2000, 5)
    ]
    error_surges = [
        (service, NOW - 65 * MINUTE, 17)
        for service in ("db", "client")
        for _ in range(20)
    ]
    queue_series = make_series(
        "queue",
        *(
            (minutes * 60, 500 if minutes == 70 else minutes % 3)
            for minutes in range(0, 2000, 10)
        ),
        labels={"service.name": "db"},
    )
    ranked_df = service_health.root_causes(
        make_df(
            spark,
            "source_id STRING, target_id STRING",
            [tuple(map(node_id, edge)) for edge in edges],
        ),
        make_df(
            spark,
            "alert_name STRING, project STRING, service_name STRING, opened_at TIMESTAMP",
            [
                ("outage", "p", "web", datetime_ago(3600)),
                ("unexplained", "p", "web", datetime_ago(60_000)),
            ],
        ),
        make_df(
            spark,
            "parent STRING, service_name STRING, time_unix_nano BIGINT, severity_number INT",
            [
                ("projects/p", *entry)
                for entry in baseline_logs + baseline_errors + error_surges
            ],
        ),
        metrics.extract_samples(make_raw_df(spark, "metric_series", queue_series)),
        NodeNaming("//test"),
    )
    candidates = collect_sorted_tuples(
        ranked_df,
        "rank",
        "alert_name",
        "suspect_id",
        "error_surge > 0 AND metric_shift > 0",
    )
    assert candidates[:2] == [
        (1, "outage", node_id("db"), True),
        (1, "unexplained", node_id("web"), False),
    ]
    assert node_id("client") not in {
        candidate_id for _, _, candidate_id, _ in candidates
    }
    assert (
        collect_sorted_tuples(
            ranked_df.where(
                "hops > 0 AND error_surge + metric_shift + other_incidents = 0"
            )
        )
        == []
    )


def test_candidate_count_scales_with_evidence_not_hub_fan_out(spark):
    edges = [(f"in{i}", "hub") for i in range(50)] + [
        ("hub", f"out{i}") for i in range(200)
    ]
    edges_df = make_df(spark, "source_id STRING, target_id STRING", edges)
    origins_df = spark.range(50).selectExpr("concat('in', id) AS node_id")
    evidence_df = spark.range(7).selectExpr("concat('out', id) AS node_id")
    candidates_df = service_health.find_reachable_candidates(
        edges_df, origins_df, evidence_df
    )
    assert collect_sorted_tuples(candidates_df.groupBy("hops").count()) == [
        (0, 50),
        (2, 50 * 7),
    ]


def test_candidates_are_ranked_by_score_for_each_sample_incident(spark, sample):
    candidates_by_incident = defaultdict(list)
    for name, rank, score in collect_sorted_tuples(
        topology.rank_root_causes(spark, str(sample)), "alert_name", "rank", "score"
    ):
        candidates_by_incident[name].append((rank, score))
    incidents_df = alerts.get_latest_incidents(
        Archive(spark, str(sample)).table("alert_records"), "service_name"
    )
    service_by_incident = dict(
        collect_sorted_tuples(incidents_df, "alert_name", "service_name")
    )
    assert candidates_by_incident.keys() == service_by_incident.keys()
    for name, candidates in candidates_by_incident.items():
        expected_ranking = list(
            enumerate(sorted((score for _, score in candidates), reverse=True), 1)
        )
        assert candidates == (
            [(None, None)] if service_by_incident[name] is None else expected_ranking
        )
