"""Tests for running aggregates and joins on skewed keys, checked against plain Python loops."""

import random

import pytest

from signalyard.functions.sql import aggregate
from signalyard.instants import DAY, HOUR, MINUTE
from signalyard.operators.joins import as_of_join, interval_join, lookup_join
from signalyard.operators.ordered import (
    GROUP_ROWS_SETTING,
    cap_rows,
    first_per_key,
    group_sum,
    last_per_key,
    max_before,
    sum_before,
    with_row_number,
    with_running_aggregates,
)
from tests.builders import make_df
from tests.compare import collect_sorted_tuples

SKEWED_KEYS = ["hot"] * 6 + ["a", "b", None]


def test_running_aggregates_match_python_loop(spark, any_group_size):
    rng = random.Random(3)
    rows = [
        (position, rng.choice(SKEWED_KEYS), rng.choice([None, *range(-5, 50)]))
        for position in rng.sample(range(60), 60)
    ]
    aggs = {
        "before": sum_before("value"),
        "best": max_before("value"),
        "whole": group_sum("value"),
    }
    result_df = with_running_aggregates(
        make_df(spark, "place INT, key STRING, value INT", rows),
        ["key"],
        ["place DESC"],
        **aggs,
    )

    expected = []
    for position, key, _ in sorted(rows):
        group = [
            (other_pos, value)
            for other_pos, other_key, value in rows
            if other_key == key and value is not None
        ]
        preceding = [value for other_pos, value in group if other_pos > position]
        group_total = sum(value for _, value in group) if group else None
        expected.append(
            (
                position,
                sum(preceding) if preceding else None,
                max(preceding, default=None),
                group_total,
            )
        )
    assert collect_sorted_tuples(result_df, "place", *aggs) == expected


def test_identical_rows_get_distinct_row_numbers(spark, any_group_size):
    numbered_df = with_row_number(
        make_df(spark, "key STRING", [("same",)] * 20), [], ["key"], "number"
    )
    assert collect_sorted_tuples(numbered_df, "number") == [
        (number,) for number in range(1, 21)
    ]


def test_skewed_group_is_split_across_tasks(spark, set_conf):
    set_conf(GROUP_ROWS_SETTING, "1000")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_row_number(
        spark.range(20_000).selectExpr("'hot' AS key"), ["key"], ["key"], "number"
    )
    task_stats_df = aggregate(
        numbered_df.selectExpr("number", "spark_partition_id() AS task"),
        ["task"],
        size="count(number)",
        last="max(number)",
    )
    assert (
        max(size for size, _ in collect_sorted_tuples(task_stats_df, "size", "last"))
        < 12_000
    )
    assert (
        max(last for _, last in collect_sorted_tuples(task_stats_df, "size", "last"))
        == 20_000
    )


def test_first_and_last_per_key_preserve_nulls_and_column_order(spark):
    df = make_df(
        spark,
        "value STRING, key STRING, rank INT",
        [("old", "k", 1), (None, "k", 2), ("only", None, 1)],
    )
    assert collect_sorted_tuples(last_per_key(df, ["key"], ["rank"])) == [
        (None, "k", 2),
        ("only", None, 1),
    ]
    assert collect_sorted_tuples(
        first_per_key(df, ["key"], ["rank"], size="count(*)")
    ) == [("old", "k", 1, 2), ("only", None, 1, 1)]


def test_row_limit_applies_before_downstream_filter(spark):
    df = spark.range(10)
    assert collect_sorted_tuples(cap_rows(df, ["id DESC"], 3).where("id % 2 = 0")) == [
        (8,)
    ]
    assert cap_rows(df, ["id"], 0).count() == 10
    with pytest.raises(ValueError, match="max_rows"):
        cap_rows(df, ["id"], -1)


def test_interval_join_matches_nested_loop_across_interval_lengths(spark):
    rng = random.Random(4)
    lengths = [-1, 0, 15 * MINUTE, 3 * HOUR, 40 * DAY, 20_000 * DAY]
    starts = [rng.randrange(-40, 40) * 15 * MINUTE for _ in range(60)]
    intervals = [
        (i, rng.choice(SKEWED_KEYS), start, start + rng.choice(lengths))
        for i, start in enumerate(starts)
    ]
    intervals += [(60, "hot", -(2**63), 2**63 - 1), (61, "hot", None, 0)]
    times = [
        rng.choice([*starts, 30 * DAY]) + rng.choice([-1, 0, 1]) for _ in range(200)
    ]
    events = [
        (i, rng.choice(SKEWED_KEYS), time) for i, time in enumerate([*times, None])
    ]
    joined_df = interval_join(
        make_df(spark, "event INT, key STRING, time BIGINT", events),
        make_df(spark, "span INT, key STRING, opens BIGINT, closes BIGINT", intervals),
        ["key"],
        *("time", "opens", "closes"),
    )
    assert collect_sorted_tuples(joined_df, "event", "span") == [
        (event_id, interval_id)
        for event_id, key, time in events
        for interval_id, interval_key, start, end in intervals
        if None not in (key, time, start)
        and key == interval_key
        and start <= time <= end
    ]


def test_as_of_join_matches_nested_loop(spark, any_group_size):
    rng = random.Random(5)
    events = [(i, rng.choice(SKEWED_KEYS), rng.randrange(40)) for i in range(40)]
    readings = [
        (rng.choice(SKEWED_KEYS), rng.randrange(40), float(rng.randrange(9)))
        for _ in range(25)
    ]
    joined_df = as_of_join(
        make_df(spark, "event INT, key STRING, time_unix_nano BIGINT", events),
        make_df(spark, "key STRING, time_unix_nano BIGINT, value DOUBLE", readings),
        ["key"],
        tolerance=3,
    )
    assert collect_sorted_tuples(joined_df, "event", "reading_time", "reading") == [
        (
            event_id,
            *max(
                [
                    (reading_time, value)
                    for reading_key, reading_time, value in readings
                    if key and reading_key == key and 0 <= time - reading_time <= 3
                ],
                default=(None, None),
            ),
        )
        for event_id, key, time in events
    ]


def test_aggregated_lookup_allows_skew_join_optimization(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(0, 50_000, 1, 4).selectExpr(
        "IF(id % 50 > 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = aggregate(
        spark.range(100).selectExpr("id % 50 AS key"), ["key"], size="count(*)"
    )
    joined_df = lookup_join(skewed_df, lookup_df, ["key"])
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
