"""Tests for alert coverage against a brute-force comparison of every burst with every incident."""

import random
from datetime import UTC, datetime, timedelta

from signalyard.operators.bursts import compute_alert_coverage
from signalyard.operators.service_health import NodeNaming
from tests.builders import make_df
from tests.compare import collect_sorted_tuples

BURSTS_SCHEMA = "parent STRING, service_name STRING, start_time_unix_nano BIGINT, end_time_unix_nano BIGINT"
INCIDENTS_SCHEMA = "project STRING, service_name STRING, alert_name STRING, opened_at TIMESTAMP, closed_at TIMESTAMP"


def test_sweep_line_matches_brute_force_with_inclusive_bounds(spark, any_group_size):
    rng = random.Random(1)
    now = 12_000
    grace_period = 2000
    starts = [
        (service, start)
        for service in "abc"
        for start in rng.sample(range(-20_000, 20_000, 500), 8)
    ]
    bursts = [
        ("projects/p", service, start, start + rng.choice([0, 500, 3000]))
        for service, start in starts
    ]
    incidents = []
    for i in range(24):
        opened = rng.randrange(-20, 20, 2)
        closed = rng.choice(
            [None, *(opened + duration for duration in (-1, 0, 0, 1, 2, 5))]
        )
        incidents.append(
            (
                "p",
                rng.choice(["a", "a", "b", None]),
                f"i{i}",
                opened if i else None,
                closed,
            )
        )

    expected = []
    for burst in sorted(bursts):
        _, service, start, end = burst
        intervals = [
            (1000 * opened, name, now if closed is None else 1000 * closed)
            for _, incident_service, name, opened, closed in incidents
            if incident_service == service and opened is not None
        ]
        overlapping = [
            interval
            for interval in intervals
            if interval[0] <= min(interval[2], end + grace_period)
            and interval[2] >= start
        ]
        first_alert = (
            (min(overlapping)[1], min(overlapping)[0] - start)
            if overlapping
            else (None, None)
        )
        expected.append((*burst, len(overlapping), *first_alert))

    def to_datetime(micros: int | None) -> datetime | None:
        return (
            None
            if micros is None
            else datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
        )

    incidents_df = make_df(
        spark,
        INCIDENTS_SCHEMA,
        [
            (*keys, to_datetime(opened), to_datetime(closed))
            for *keys, opened, closed in incidents
        ],
    )
    assert (
        collect_sorted_tuples(
            compute_alert_coverage(
                make_df(spark, BURSTS_SCHEMA, bursts),
                incidents_df,
                NodeNaming("//x"),
                now,
                grace_period,
            )
        )
        == expected
    )
    assert {row[4] for row in expected} >= {0, 1, 2}
