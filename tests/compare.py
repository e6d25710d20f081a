"""Helpers for comparing job output with expected rows."""

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from signalyard import schemas

# JSON columns are compared by parsed value, because their serialized form is not guaranteed.
_JSON_COLUMNS = (
    "log_attributes",
    "record",
    "json_value",
    "source_attributes",
    "target_attributes",
    "edge_attributes",
)


def run_sql(archive: Path, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in schemas.ARCHIVE:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{archive}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str, order: str | None = None) -> list:
    """Collect one column's values, sorted by the ``order`` column or, by default, the first column."""
    return [
        row[name]
        for row in sorted(
            collect_dicts(df), key=lambda row: row[order or df.columns[0]]
        )
    ]


def collect_sorted_tuples(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = [
        tuple(row.values()) for row in collect_dicts(df.selectExpr(*exprs or ["*"]))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_value(name: str, value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if name in _JSON_COLUMNS and value is not None:
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: Iterable[dict], expected: Iterable[dict], ignore: Iterable[str] = ()
) -> None:
    """Assert that both inputs have the same columns and rows, ignoring row order and floating-point rounding."""
    actual, expected = list(actual), list(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    columns = [name for name in actual[0] if name not in ignore]
    assert columns == [name for name in expected[0] if name not in ignore]
    sorted_actual, sorted_expected = (
        sorted(
            (
                tuple(_normalize_value(name, row[name]) for name in columns)
                for row in rows
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(sorted_actual, sorted_expected, strict=True):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row, strict=True)
            if not _values_equal(a, b)
        }
        assert not mismatches, f"{str(mismatches)[:1500]} in {str(actual_row)[:300]}"
