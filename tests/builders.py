"""Builders for small test inputs. All telemetry, tokens and malformed text created here are synthetic."""

import json
import struct
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalyard import schemas
from signalyard.instants import SECOND, format_instant
from signalyard.plans.settings import NOW

SERVICE = "Base/DiscoveredService"
TRAFFIC = "Observability/SENDS_TRAFFIC"


def rfc3339_ago(seconds: float) -> str:
    """Return the RFC 3339 timestamp ``seconds`` before the jobs' reference time, ``NOW``."""
    return format_instant(NOW - round(seconds * SECOND))


def datetime_ago(seconds_ago: float) -> datetime:
    return datetime.fromtimestamp(NOW // SECOND, UTC) - timedelta(seconds=seconds_ago)


def _make_arrow_table(ddl: str, rows: list[dict]) -> pa.Table:
    serialized_rows = [
        {
            name: json.dumps(value) if isinstance(value, dict) else value
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        serialized_rows, to_arrow_schema(StructType.fromDDL(ddl))
    )


def make_df(spark: SparkSession, ddl: str, rows: list[dict] | list[tuple]) -> DataFrame:
    """Build a DataFrame from tuples, or from dicts that may omit columns. Nested dicts are serialized as JSON."""
    column_names = StructType.fromDDL(ddl).names
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(column_names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(_make_arrow_table(ddl, row_dicts), ddl)


def _fill_required_columns(table: str, rows: list) -> list[dict]:
    """Fill in defaults for the non-nullable columns of an archive table."""
    first_column = next(iter(schemas.ARCHIVE[table]))
    defaults = {
        "parent": "projects/p",
        "project": "p",
        "provider": "other",
        "host": "h",
        "scan_id": 1,
        "kind": "entries",
    }
    return [
        ({first_column: row_number} if first_column.endswith("_id") else {})
        | defaults
        | dict.fromkeys(
            ("landed_at", "fetched_at", "polled_at", "taken_at"),
            datetime_ago(100_000 - row_number),
        )
        | row
        for row_number, row in enumerate(rows, 1)
    ]


def make_archive_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return make_df(
        spark,
        schemas.to_ddl(schemas.ARCHIVE[table]),
        _fill_required_columns(table, rows),
    )


def make_raw_df(
    spark: SparkSession, table: str, *records: dict | str | bytes | None
) -> DataFrame:
    """Build an archive DataFrame with ``records`` in its last column, and ids and arrival times in input order."""
    payload_column = list(schemas.ARCHIVE[table])[-1]
    return make_archive_df(
        spark, table, [{payload_column: record} for record in records]
    )


def write_archive(folder: Path, **tables: list[dict]) -> Path:
    """Write an archive with the given rows, leaving the other tables empty."""
    for table, schema in schemas.ARCHIVE.items():
        pq.write_table(
            _make_arrow_table(
                schemas.to_ddl(schema),
                _fill_required_columns(table, tables.get(table, [])),
            ),
            folder / f"{table}.parquet",
        )
    return folder


def make_series(
    name: str,
    *points: tuple,
    kind: str = "GAUGE",
    labels: dict | None = None,
    resource: dict | None = None,
) -> dict:
    """Build a raw time series from ``(end, value)`` or ``(end, value, start)``, with times in seconds before now."""
    raw_points = [
        {
            "interval": {"endTime": rfc3339_ago(end)}
            | ({"startTime": rfc3339_ago(start[0])} if start else {}),
            "value": (
                {"int64Value": str(value)}
                if isinstance(value, int)
                else {"doubleValue": value}
            ),
        }
        for end, value, *start in points
    ]
    series = {
        "metric": {"type": name, "labels": labels or {}},
        "metricKind": kind,
        "points": raw_points,
    }
    return series | ({"resource": resource} if resource else {})


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_field(field_number: int, payload: bytes | str) -> bytes:
    payload = payload.encode() if isinstance(payload, str) else payload
    return encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload


def _encode_value(value) -> bytes:
    match value:
        case None:
            return b"\x08\x00"
        case bool():
            return b"\x20" + bytes([value])
        case int() | float():
            return b"\x11" + struct.pack("<d", value)
        case str():
            return encode_field(3, value)
        case dict():
            return encode_field(5, _encode_properties(value))
    return encode_field(
        6, b"".join(encode_field(1, _encode_value(item)) for item in value)
    )


def _encode_properties(properties: dict) -> bytes:
    return b"".join(
        encode_field(1, encode_field(1, key) + encode_field(2, _encode_value(value)))
        for key, value in properties.items()
    )


def node(
    node_id: str,
    labels: tuple[str, ...] = (SERVICE,),
    properties: dict | None = None,
    extra: bytes = b"",
) -> bytes:
    encoded_labels = b"".join(encode_field(5, label) for label in labels)
    return encode_field(
        1,
        encode_field(3, _encode_properties(properties or {}))
        + encode_field(4, node_id)
        + encoded_labels
        + extra,
    )


def encode_edge(
    source: str,
    target: str,
    kind: str = TRAFFIC,
    properties: dict | None = None,
    labels: tuple[str, ...] = (),
) -> bytes:
    edge_fields = (
        encode_field(6, source) + encode_field(7, target) + encode_field(8, kind)
    )
    return encode_field(
        2,
        encode_field(5, _encode_properties(properties or {}))
        + edge_fields
        + b"".join(encode_field(9, encode_field(1, label)) for label in labels),
    )


def encode_snapshot(*elements: bytes) -> bytes:
    return encode_field(1, b"".join(elements))
