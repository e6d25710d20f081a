"""Test URL rules, host graph edges and trust propagation. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from signalyard.llm.frames import BROADCAST_SETTING
from signalyard.llm.jobs import URL_RULES
from signalyard.llm.urls import (
    UrlRule,
    apply_rules,
    build_host_edges,
    classify_pages,
    propagate_trust,
    build_seeds_from_rules,
)
from signalyard.operators.graph import BROADCAST_BYTES_SETTING
from tests.builders import make_df
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "url STRING, html STRING"
SEEDS_SCHEMA = "host STRING, trusted BOOLEAN"


def test_longest_matching_host_and_path_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.NET/en/x?q=/de/#y": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, None),
        "x://planet/a\nb://c.net/": ("planet", "/a\nb://c.net/", None, None),
        "://É.org/fr/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "block"),
        "example.com/de/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rules = [*URL_RULES, UrlRule("allow", "tie.test"), UrlRule("block", "tie.test")]
    actual = collect_dicts(
        apply_rules(make_df(spark, "url STRING", [(url,) for url in expected]), rules)
    )
    assert {row.pop("url"): tuple(row.values()) for row in actual} == expected


def test_host_edges_count_linking_pages_and_connect_subdomains_to_parent_domain(spark):
    links_html = """<A class=x HREF='HTTP://B.test/1'><a href="//b.test"><a href=https://c.test><a href="/own">
        <a data-href="//no.test"><img src="//no.test"><a href="http://m.a.co.uk/">"""
    rows = [("http://m.a.co.uk/", "<p>" * 100_000 + links_html)] * 2 + [
        ("http://10.0.0.1/", None),
        (None, links_html),
    ]
    assert collect_sorted_tuples(
        build_host_edges(make_df(spark, PAGES_SCHEMA, rows), site_weight=0.5)
    ) == [
        ("a.co.uk", "m.a.co.uk", 0.5),
        ("m.a.co.uk", "a.co.uk", 0.5),
        ("m.a.co.uk", "b.test", 2.0),
        ("m.a.co.uk", "c.test", 2.0),
    ]


def test_scores_match_transition_matrix_power_series_with_broadcast_disabled(
    spark, set_conf
):
    set_conf(BROADCAST_BYTES_SETTING, "0")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(1)
    weights = np.zeros((12, 12))
    for _ in range(30):
        weights[tuple(rng.sample(range(12), 2))] = rng.randint(1, 5)
    edges = [
        (str(source), str(target), weights[source, target])
        for source, target in np.argwhere(weights)
    ]
    scores_df = propagate_trust(
        make_df(
            spark,
            "source STRING, target STRING, weight DOUBLE",
            [*edges, ("0", None, 9.0), ("0", "1", None)],
        ),
        make_df(
            spark,
            SEEDS_SCHEMA,
            [
                ("0", True),
                ("0", True),
                ("1", True),
                ("2", False),
                (None, True),
                ("3", None),
            ],
        ),
        steps=6,
    )
    actual = np.zeros((12, 2))
    for host, *host_scores in collect_sorted_tuples(scores_df):
        actual[int(host)] = host_scores
    transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    for score_index, (matrix, seeds, excluded_hosts) in enumerate(
        [(transition_matrix, [0, 1], [2]), (transition_matrix.T, [2], [0, 1, 2])]
    ):
        damped_matrix = 0.85 * matrix
        damped_matrix[:, excluded_hosts] = 0
        power_series = sum(np.linalg.matrix_power(damped_matrix, n) for n in range(7))
        assert actual[:, score_index] == pytest.approx(power_series[seeds].sum(axis=0))


def test_host_linking_to_spam_is_blocked_unless_trusted_or_allowed_by_rule(spark):
    def make_page(url: str | None, *targets: str) -> tuple:
        return url and f"http://{url}", "".join(
            f'<a href="http://{target}/">' for target in targets
        )

    rows = [make_page(f"{name}-casino.test/") for name in "abc"] + [
        make_page("d-casino.test/", "victim.test")
    ]
    rows += [make_page("farm.test/", "a-casino.test", "b-casino.test")] * 2 + [
        make_page("farm.test/ok/")
    ]
    rows += [
        make_page("news.test/", "c-casino.test", "d-casino.test"),
        make_page("victim.test/"),
        make_page(None),
    ]
    rows += [make_page(f"{name}.edu/", "news.test") for name in "xyz"]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, rows), "host", "verdict", "trust", "source"
    )
    seeds_df = build_seeds_from_rules(pages_df, [UrlRule("allow", "edu")], ["casino"])
    scores_df = propagate_trust(build_host_edges(pages_df), seeds_df, steps=2)
    classified_df = classify_pages(
        pages_df, [UrlRule("allow", "farm.test", "/ok/")], scores_df
    )
    assert collect_sorted_tuples(
        classified_df.where("verdict = 'block'"), "host || path"
    ) == [
        *((f"{name}-casino.test/",) for name in "abcd"),
        *[("farm.test/",)] * 2,
    ]
    assert classified_df.where("verdict = 'allow'").count() == 7


def test_blocks_link_farms_of_any_size_but_allows_hosts_with_incidental_spam_link(
    spark, set_conf
):
    set_conf(BROADCAST_SETTING, "0")
    farm_hosts = {
        f"f{size}-{n}.test": [f"casino{size}.test"]
        for size in (1, 10, 1000)
        for n in range(size)
    }
    farm_hosts["feeder.test"] = ["f1000-1.test", "f1000-2.test"]
    legitimate_hosts = {
        "blog.test": ["casino1.test", "a.test", "b.test"],
        "uni.test": ["casino10.test"],
    }
    rows = [
        (f"http://{host}/", "".join(f"<a href=//{target}>" for target in targets))
        for host, targets in (farm_hosts | legitimate_hosts).items()
    ]
    seeds_df = make_df(
        spark,
        SEEDS_SCHEMA,
        [
            ("uni.test", True),
            *((f"casino{size}.test", False) for size in (1, 10, 1000)),
        ],
    )
    pages_df = make_df(spark, PAGES_SCHEMA, rows)
    classified_df = classify_pages(
        pages_df, [], propagate_trust(build_host_edges(pages_df), seeds_df, steps=3)
    )
    assert dict(
        collect_sorted_tuples(classified_df, "host", "verdict")
    ) == dict.fromkeys(farm_hosts, "block") | dict.fromkeys(legitimate_hosts, "allow")


def test_empty_pages_and_rules_return_no_rows(spark):
    pages_df = make_df(spark, PAGES_SCHEMA, [])
    scores_df = propagate_trust(
        build_host_edges(pages_df), build_seeds_from_rules(pages_df, [], []), steps=1
    )
    assert collect_sorted_tuples(classify_pages(pages_df, [], scores_df)) == []
