"""Validate response pages and explode them into one raw record per row."""

from pyspark.sql import DataFrame

from signalyard.functions.json import VALUE, Json, parse_objects
from signalyard.functions.sql import (
    extend_without_pushdown,
    first_match,
    identifier,
    quote,
    select,
)
from signalyard.operators.records import get_valid_rows

# Page kinds, each named after the JSON array that holds its records.
KINDS = ("entries", "timeSeries", "alerts", "alertPolicies")

_PAGE = Json("_page")
_ITEM = Json("_item")


def validate_pages(pages: DataFrame) -> DataFrame:
    """Add each page's ``items`` and its validation failure ``reason``, if any. Requires ``kind`` and ``body`` columns.

    A missing array is treated as empty. Non-object items are tolerated except in time series, where skipping one would
    silently corrupt every aggregate.
    """
    parsed = parse_objects(
        pages, "body", {kind: [VALUE] for kind in KINDS}, _PAGE.sql, exact_if="true"
    )
    items = (
        "CASE kind "
        + " ".join(f"WHEN {quote(kind)} THEN {_PAGE[kind].sql}" for kind in KINDS)
        + " END"
    )
    series = _PAGE["timeSeries"]
    is_malformed = f"""IF({series.present}, exists({series.sql}, _item -> NOT {_ITEM.is_object}),
        array_contains(json_object_keys(body), 'timeSeries'))"""
    reason = first_match(
        {
            "broken": f"NOT {_PAGE.present}",
            "time_series": f"kind = 'timeSeries' AND {is_malformed}",
        }
    )
    return extend_without_pushdown(parsed, items=items, reason=reason).drop(_PAGE.sql)


def explode_items(pages: DataFrame) -> DataFrame:
    """Explode ``items`` into one ``record`` per object and drop ``body``. ``position`` also counts skipped items."""
    other_columns = [
        identifier(name) for name in pages.columns if name not in ("body", "items")
    ]
    items = pages.selectExpr(
        *other_columns, "posexplode(items) AS (position, _item)"
    ).where(_ITEM.is_object)
    return select(items, *other_columns, "position", record=_ITEM.object_json)


def explode_page_objects(pages: DataFrame, kind: str) -> DataFrame:
    """Explode the ``kind`` array into one parsed ``item`` per object, with its ``position``, and drop ``body``."""
    cols = [identifier(name) for name in pages.columns if name != "body"]
    parsed = parse_objects(pages, "body", {kind: [VALUE]}, _PAGE.sql, exact_if="true")
    return parsed.selectExpr(
        *cols, f"posexplode({_PAGE[kind].sql}) AS (position, item)"
    ).where(Json("item").is_object)


def unpack_pages(pages: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Extract the records from saved pages. An invalid page fails the job unless a ``quarantine`` folder is given."""
    return explode_items(
        get_valid_rows(validate_pages(pages), "page", quarantine, *pages.columns)
    )
