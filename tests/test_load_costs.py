"""Tests that load cost scales with batch size rather than table size. All data is synthetic."""

import json
import random

import pyarrow.parquet as pq
import pytest

from signalyard import StoredTable, storage
from signalyard.functions.sql import quote
from signalyard.instants import DAY, SECOND
from signalyard.operators import loads, logs, metrics, sieve
from signalyard.plans.settings import NOW
from tests.builders import make_df, make_series
from tests.compare import collect_sorted_tuples
from tests.costs import measured

MIDNIGHT, STEP = NOW - DAY, SECOND // 10
SIZES = (60_000, 600_000)
POINTS = 50


@pytest.fixture(autouse=True)
def as_if_large(set_conf):
    """Simulate large tables by disabling automatic broadcast joins and writing small files."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "100")
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "200k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")


def make_log_entries(ids_df, received: int = 5):
    """Build one log entry per ``id``, timestamped ``id`` tenths of a second after midnight."""
    return ids_df.selectExpr(
        *(
            "id AS entry_id",
            "'projects/p' AS parent",
            "string(id) AS insert_id",
            "string(NULL) AS reason",
        ),
        *(
            f"{MIDNIGHT} + id * {STEP} AS time_unix_nano",
            f"{received}L AS observed_time_unix_nano",
        ),
    )


def make_polled_series(spark, count: int, value: int):
    """Build one partition with a record for each of ``count`` series. A higher point ``value`` means a later poll."""
    record = json.dumps(
        make_series(
            "m",
            *((age, value) for age in range(1, POINTS + 1)),
            labels={"long": "x" * 500},
        )
    )
    return spark.range(0, count, 1, 1).selectExpr(
        *("id AS record_id", "string(id) AS project"),
        *(f"timestamp_seconds({value}) AS fetched_at", f"{quote(record)} AS series"),
    )


def merge(table, df, load_id):
    table.merge(
        df, load_id, loads.DAY_PARTITION_EXPR, logs.DEDUPE_KEY, logs.DEDUPE_ORDER
    )


def rows_in(files) -> int:
    return sum(
        pq.read_metadata(file.removeprefix("file://")).num_rows for file in files
    )


def test_log_batch_cost_is_independent_of_partition_size(spark, tmp_path):
    costs = []
    for size in SIZES:
        table = StoredTable(spark, str(tmp_path / str(size)))
        table.append(
            make_log_entries(spark.range(size - 1, -1, -1, size // 20_000)),
            "day",
            loads.DAY_PARTITION_EXPR,
        )
        batch_df = spark.range(size - 100, size + 400).union(spark.range(7, 8))
        with measured(spark) as cost:
            loads.append_new_logs(table, make_log_entries(batch_df), "batch")
        assert collect_sorted_tuples(table.read(), "count(*)", "sum(entry_id)") == [
            (size + 400, sum(range(size + 400)))
        ]
        costs.append(cost)
    small_cost, large_cost = costs
    assert (
        large_cost.shuffled <= 1.1 * small_cost.shuffled < 4000
        and large_cost.written == small_cost.written
    )
    assert large_cost.read <= 1.1 * small_cost.read < SIZES[0]


def test_merge_rewrites_only_files_with_replaced_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    size = SIZES[1]
    merge(table, make_log_entries(spark.range(size)), "day")
    snapshot_df = table.read()
    duplicates_df = make_log_entries(spark.range(0, size, 1000), received=9)
    merge(
        table,
        make_log_entries(spark.range(size, size + 5400)).union(duplicates_df),
        "a hundredth more",
    )
    v1_files = set(snapshot_df.inputFiles())
    v2_files = set(table.read().inputFiles())
    assert (
        len(v1_files) > 20
        and v1_files < v2_files
        and rows_in(v2_files - v1_files) == 5400
    )

    with measured(spark) as cost:
        merge(
            table,
            make_log_entries(spark.range(1000, 1003), received=1),
            "earlier copies",
        )
    v3_files = set(table.read().inputFiles())
    assert len(v2_files - v3_files) == 1 and rows_in(v3_files - v2_files) == rows_in(
        v2_files - v3_files
    )
    assert max(cost.shuffled, cost.written) < size / 10 and cost.read < size / 5
    actual = collect_sorted_tuples(
        table.read().groupBy("observed_time_unix_nano").count()
    )
    assert actual == [(1, 3), (5, size + 5397)] and snapshot_df.count() == size


def test_upsert_shuffles_only_incoming_keys_regardless_of_table_size(spark, tmp_path):
    def upsert_counts(table, ids_df, load_id):
        updates_df = ids_df.selectExpr("format_string('k%07d', id) AS name", "1L AS n")
        table.upsert(
            updates_df,
            load_id,
            ["name"],
            lambda df: df.groupBy("name").sum("n").toDF("name", "n"),
        )

    costs = []
    for size in (5_000, 50_000):
        table = StoredTable(spark, str(tmp_path / str(size)))
        upsert_counts(table, spark.range(size), "all")
        upsert_counts(table, spark.range(0, size, 2), "even")
        with measured(spark) as cost:
            upsert_counts(table, spark.range(4), "few")
        assert [
            n for _, n in collect_sorted_tuples(table.read().where("name < 'k0000006'"))
        ] == [3, 2, 3, 2, 2, 1]
        costs.append(cost)
    assert costs[1].shuffled <= costs[0].shuffled + 4 < 100


def test_bloom_filters_prune_reads_for_late_new_entries(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(
        make_log_entries(spark.range(0, 200_000, 2, 1)),
        "even",
        loads.DAY_PARTITION_EXPR,
    )
    with measured(spark) as cost:
        loads.append_new_logs(
            table, make_log_entries(spark.range(1, 200_000, 5000)), "odd"
        )
    assert cost.read < 1000 and table.read().count() == 100_040


def test_merge_matches_reference_model_across_compactions(
    spark, tmp_path, monkeypatch, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "4")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(storage, "FOLDERS_PER_TIER", 3)
    table = StoredTable(spark, str(tmp_path))
    rng = random.Random(0)
    expected = {}
    keys = [
        (time, name)
        for time in (None, -(2**63), -1, *range(NOW - 3, NOW + 3), 2**63 - 1)
        for name in (None, "a")
    ]
    for load_id in range(5):
        rows = [(*key, rng.randrange(4), load_id) for key in rng.sample(keys, 12)]
        for row in rows:
            if row[:2] not in expected or row[2] > expected[row[:2]][2]:
                expected[row[:2]] = row
        df = make_df(
            spark, "time_unix_nano BIGINT, name STRING, rank INT, load INT", rows
        )
        table.merge(
            df,
            str(load_id),
            loads.DAY_PARTITION_EXPR,
            ["time_unix_nano", "name"],
            ["rank"],
            greatest=True,
        )
        actual = collect_sorted_tuples(table.read())
        assert len(actual) == len(expected) and set(actual) == set(expected.values())


def test_time_predicate_has_bounded_size_and_matches_all_timestamps(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_VALUES", 20)
    rng = random.Random(1)
    burst_times = [
        MIDNIGHT + burst * DAY // 40 + offset
        for burst in range(40)
        for offset in range(5)
    ]
    times = [
        None,
        *burst_times,
        *(rng.randrange(MIDNIGHT - DAY, MIDNIGHT) for _ in range(50)),
    ]
    batch_df = make_df(spark, "time_unix_nano BIGINT", [(time,) for time in times])
    predicate = sieve.build_time_predicate(batch_df, days=2)
    assert predicate.count("BETWEEN") == sieve.MAX_RANGES and predicate.count(",") < 20
    assert batch_df.where(predicate).count() == len(times)
    assert sieve.build_time_predicate(batch_df.limit(0), days=0) == "false"


@pytest.mark.parametrize("count", [200, 800])
def test_points_sorted_per_task_are_bounded_regardless_of_split_size(
    spark, tmp_path, set_conf, count
):
    set_conf("spark.signalyard.sortBytesPerTask", "2000000")
    table = StoredTable(spark, str(tmp_path))
    stored_df = loads.ingest_metrics(table, make_polled_series(spark, count, 1), "poll")
    assert collect_sorted_tuples(
        stored_df, "count(*)", "count(DISTINCT record_id, position)"
    ) == [(count * POINTS,) * 2]
    assert max(rows_in([file]) for file in stored_df.inputFiles()) < 5000
    with measured(spark) as cost:
        loads.ingest_metrics(table, make_polled_series(spark, count, 1), "poll")
    assert cost.written == 0


def test_large_point_merge_bounds_rows_per_task(spark, tmp_path, set_conf):
    set_conf("spark.signalyard.sortBytesPerTask", "2000000")
    set_conf("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "2")
    table = StoredTable(spark, str(tmp_path))
    with measured(spark) as cost:
        for count, value in ((400, 2), (300, 3), (500, 1)):
            loads.merge_points(
                table, make_polled_series(spark, count, value), f"poll {value}"
            )
    actual = collect_sorted_tuples(table.read().groupBy("int_value").count())
    assert actual == [(1, 100 * POINTS), (2, 100 * POINTS), (3, 300 * POINTS)]
    assert cost.most_written < 7500


def test_points_are_partially_deduplicated_before_shuffle(spark, set_conf):
    set_conf("spark.signalyard.sortBytesPerTask", "2000000")
    duplicates_df = make_polled_series(spark, 400, 1).selectExpr(
        "* EXCEPT (project)", "'p' AS project"
    )
    with measured(spark) as cost:
        assert (
            collect_sorted_tuples(
                metrics.parse_distinct_points(duplicates_df), "record_id"
            )
            == [(399,)] * POINTS
        )
    assert cost.shuffled < 400 * POINTS / 10
