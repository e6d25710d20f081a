"""Tests for large row limits and SQL time bounds on raw and ingested tables. Generated rows are synthetic."""

import re

import pytest

from signalyard import attach
from signalyard.functions.sql import select
from signalyard.operators import cutoff, loads
from tests.compare import collect_sorted_tuples

ROW_COUNT = 300_000


def get_row_age(row_index: int) -> int:
    """Return a row's age. A third of the rows share one timestamp, and the rest form small groups of ties."""
    return 30_000 if row_index % 3 == 0 else row_index * 7 % 100_000 * 3


def test_top_k_handles_block_boundaries_and_tied_keys(spark, set_conf, monkeypatch):
    set_conf("spark.sql.optimizer.windowGroupLimitThreshold", "-1")
    monkeypatch.setattr(cutoff, "_BLOCK_BITS", 2)
    df = spark.range(90).selectExpr("IF(id < 30, 40, nullif(id div 2, 20)) AS turn")
    for max_rows in (1, 8, 9, 60, 90, 2**40):
        assert (
            collect_sorted_tuples(cutoff.top_k_rows(df, ["turn"], max_rows))
            == collect_sorted_tuples(df)[:max_rows]
        )
    assert (
        collect_sorted_tuples(cutoff.top_k_rows(df.where("turn < 0"), ["turn"], 5))
        == []
    )
