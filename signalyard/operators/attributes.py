"""Operators for inspecting the JSON attribute columns of any flat telemetry table."""

from pyspark.sql import DataFrame

from signalyard.functions.json import OBJECT, Json, parse_objects
from signalyard.functions.sql import aggregate, identifier, select

_ATTRIBUTES = Json("_attributes")


def _parsed(df: DataFrame, column: str) -> DataFrame:
    return parse_objects(
        df, column, OBJECT, _ATTRIBUTES.sql, exact_if=_ATTRIBUTES.has_non_strings
    )


def count_attribute_values(
    df: DataFrame,
    attribute: str,
    column: str = "log_attributes",
    strings_only: bool = False,
) -> DataFrame:
    """Count rows per value of an attribute, returning the columns ``value`` and ``entries``.

    Dots in the attribute name are literal, not path separators. Rows without the attribute are counted under null.
    Non-string values are also counted under null if ``strings_only`` is set; otherwise they are rendered as JSON.
    """
    member = _ATTRIBUTES[attribute]
    value = (
        member.string if strings_only else f"IF({member.present}, {member.text}, NULL)"
    )
    return aggregate(
        select(_parsed(df, column), value=value), ["value"], entries="count(*)"
    )


def explode_attributes(df: DataFrame, column: str, outer: bool = False) -> DataFrame:
    """Explode the JSON ``column`` into one row per attribute, replacing it with typed, searchable columns.

    The new columns are ``attribute_position`` (zero-based), ``attribute``, ``json_type``, ``text_value`` (the string
    value, or the compact JSON of a boolean, object or array), ``number_value``, ``item_count`` (the size of an
    object or array) and ``json_value``. With ``outer``, rows without attributes are kept with a null ``attribute``.
    """
    other_cols = [identifier(name) for name in df.columns if name != column]
    exploded = _parsed(df, column).selectExpr(
        *other_cols,
        f"posexplode{'_outer' if outer else ''}({_ATTRIBUTES.sql}) AS (attribute_position, _key, _value)",
    )
    value = Json("_value")
    return select(
        exploded,
        *other_cols,
        "attribute_position",
        attribute=Json("_key").string,
        json_type=value.type,
        text_value=f"IF({value.type} IN ('number', 'null'), NULL, {value.text})",
        number_value=value.number,
        item_count=f"""CASE WHEN {value.is_object} THEN size(json_object_keys(_value))
            WHEN {value.is_array} THEN json_array_length(_value) END""",
        json_value=value.json,
    )
