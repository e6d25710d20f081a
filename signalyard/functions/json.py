"""Strict, typed, order-preserving JSON access built on ``from_json``.

Telemetry rules need three things that Spark's JSON functions do not preserve together: value types
(``5`` is not ``"5"``), member order, and whether the input is exactly one valid JSON object.
``from_json`` is the fastest parser and preserves order, but returns every value as a string. To recover types,
a space is inserted after each quote before parsing. JSON ignores it outside strings; inside a string it acts as a
**marker**: ``"5"`` parses as ``' 5'`` and ``5`` as ``'5'``. :class:`Json` infers the type from the first
character and removes the padding. A single pass extracts every member a job needs.

A **shape** is the schema to parse with: :data:`VALUE` is any value, :data:`OBJECT` is an object with arbitrary
keys, a dict is an object with known members, and a single-element list is an array.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from signalyard.functions.sql import (
    bind,
    coalesce,
    extend,
    extend_without_pushdown,
    identifier,
    quote,
    struct,
)
from signalyard.functions.text import full_match, replace, regex_replace
from signalyard.functions.time import parse_nanos

Shape = str | list["Shape"] | dict[str, "Shape"]

VALUE = "STRING"
OBJECT = "MAP<STRING, STRING>"

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'doubt')"

# The parser re-serializes numbers, which alters 2.50, 1e3, 0.0001 and -0. Input containing such a number is
# re-parsed with the number quoted but without the string marker, which preserves its original formatting.
_LOSSLESS_NUMBER = (
    r"(?:0|-?[1-9]\d*+|-?(?:[1-9]\d{0,6}|0(?!\.000))\.(?:0|\d{0,7}[1-9]))(?![\d.eE])"
)
_LOSSY_NUMBER = rf"(?!{_LOSSLESS_NUMBER})-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}}\]])"
_LOSSY_NUMBER_PREFILTER = rf"[:,\[]\s*+(?=[-\d]){_LOSSY_NUMBER}"
_UP_TO_LOSSY_NUMBER = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|{_LOSSLESS_NUMBER})*+)({_LOSSY_NUMBER})'
)

# Matches a quote escaped as \u0022, preceded by any number of escaped backslashes.
_ENCODED_QUOTE = r"(?<!\\)((?:\\\\)*+)\\u0022"


def values(*names: str) -> dict[str, Shape]:
    """Return the shape of an object whose named members can be of any type."""
    return dict.fromkeys(names, VALUE)


def _shape_to_ddl(shape: Shape, *extra_fields: str) -> str:
    if isinstance(shape, dict):
        fields = [
            f"{identifier(' ' + name)}: {_shape_to_ddl(field_shape)}"
            for name, field_shape in shape.items()
        ]
        return f"STRUCT<{', '.join([*fields, *extra_fields])}>"
    if isinstance(shape, list):
        return f"ARRAY<{_shape_to_ddl(shape[0])}>"
    return shape


def _pad_quotes(text: str) -> str:
    """Insert a space after every quote, even Unicode-escaped ones, as :func:`_unpad_quotes` strips one from each."""
    normalized = regex_replace(text, _ENCODED_QUOTE, r'$1\\"')
    return replace(
        f"IF(contains({text}, {quote(r'\u0022')}), {normalized}, {text})", '"', '" '
    )


def _unpad_quotes(text: str) -> str:
    return replace(text, '" ', '"')


def _decode_marked_string(marked_string: str) -> str:
    return _unpad_quotes(f"substr({marked_string}, 2)")


def may_contain(text: str, substring: str) -> str:
    """Build a prefilter that is false only if the JSON ``text`` contains neither ``substring`` nor an escape.

    Substring search is much faster than parsing, so selective jobs can skip parsing most rows.
    """
    return f"(contains({text}, {quote(substring)}) OR contains({text}, {quote('\\')}))"


def parse_objects(
    df: DataFrame,
    column: str,
    shape: Shape,
    output_col: str,
    exact_if: str | None = None,
) -> DataFrame:
    """Parse the JSON in ``column`` with ``shape`` and add it as ``output_col``, for access through :class:`Json`.

    The result is null for **malformed** input, meaning anything other than exactly one valid JSON object. A member
    that does not match the shape becomes null without affecting the others.

    Numeric values are always preserved. Preserving their formatting takes an extra scan, so jobs that output JSON
    pass ``exact_if``, a predicate on the parsed value that selects the rows where formatting could matter.
    """
    text = identifier(column)
    padded = _pad_quotes(text)
    # Spark ignores text after the first value, so wrap the input in an array and append a sentinel. Its key has no
    # marker, so the input cannot forge it. The sentinel is the second element only if the input is exactly one value.
    envelope = f"""concat('{{"items":[', {padded}, ',{{"seal":1}}]}}')"""
    item_ddl = _shape_to_ddl(shape, "seal: STRING")
    envelope_df = extend(
        df,
        _envelope=f"from_json({envelope}, {quote(f'items ARRAY<{item_ddl}>, doubt STRING')}, {_STRICT_JSON_OPTIONS})",
    )
    # Both syntax errors and schema mismatches set the corrupt record column; the variant parser distinguishes them.
    is_valid = f"(_envelope.doubt IS NULL OR try_parse_json({envelope}) IS NOT NULL)"
    parsed = f"IF(get(_envelope.items, 1)['seal'] = '1' AND {is_valid}, get(_envelope.items, 0), NULL)"
    if exact_if:
        needs_exact = f"{output_col} IS NOT NULL AND ({exact_if}) IS TRUE"
        needs_reparse = (
            f"{needs_exact} AND {text} RLIKE {quote(_LOSSY_NUMBER_PREFILTER)}"
        )
        quoted = regex_replace(padded, _UP_TO_LOSSY_NUMBER, '$1"$2"')
        parsed = bind(
            parsed,
            output_col,
            f"IF({needs_reparse}, from_json({quoted}, {quote(item_ddl)}), {output_col})",
        )
    return extend_without_pushdown(envelope_df, **{output_col: parsed}).drop(
        "_envelope"
    )


@dataclass(frozen=True)
class Json:
    """A value in a column produced by :func:`parse_objects`. Accessors return null on a type mismatch."""

    sql: str

    def __getitem__(self, name: str) -> "Json":
        return Json(f"{self.sql}[{quote(' ' + name.replace('"', '" '))}]")

    @property
    def present(self) -> str:
        return f"({self.sql} IS NOT NULL)"

    @property
    def is_string(self) -> str:
        return f"(startswith({self.sql}, ' ') IS TRUE)"

    @property
    def is_filled(self) -> str:
        """Whether this is a non-empty string. Exactly those values sort between the marker alone and ``!``."""
        return f"({self.sql} > ' ' AND {self.sql} < '!')"

    @property
    def is_number(self) -> str:
        """Whether this is a number. Only numbers start with a minus or a digit, which sort from ``-`` up to ``:``."""
        return f"({self.sql} >= '-' AND {self.sql} < ':')"

    @property
    def is_object(self) -> str:
        return f"(startswith({self.sql}, '{{') IS TRUE)"

    @property
    def is_array(self) -> str:
        return f"(startswith({self.sql}, '[') IS TRUE)"

    @property
    def type(self) -> str:
        """The JSON type: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
        return f"""CASE WHEN {self.sql} IS NULL THEN 'null' WHEN {self.is_string} THEN 'string'
            WHEN {self.is_object} THEN 'object' WHEN {self.is_array} THEN 'array'
            WHEN {self.sql} IN ('true', 'false') THEN 'boolean' ELSE 'number' END"""

    @property
    def string(self) -> str:
        return (
            f"IF(startswith({self.sql}, ' '), {_decode_marked_string(self.sql)}, NULL)"
        )

    @property
    def filled(self) -> str:
        """The string value, or null if it is empty."""
        return f"IF({self.is_filled}, {_decode_marked_string(self.sql)}, NULL)"

    @property
    def boolean(self) -> str:
        return f"CASE {self.sql} WHEN 'true' THEN true WHEN 'false' THEN false END"

    @property
    def integer(self) -> str:
        """A number or integer string cast to BIGINT. The fractional part of a number is truncated."""
        return f"""CASE WHEN {full_match(self.sql, r" ?[+-]?\d+")} THEN try_cast({self.sql} AS BIGINT)
            WHEN NOT startswith({self.sql}, ' ') THEN try_cast(try_cast({self.sql} AS DECIMAL(38, 18)) AS BIGINT) END"""

    @property
    def number(self) -> str:
        return f"IF({self.is_number}, CAST({self.sql} AS DOUBLE), NULL)"

    @property
    def numeric(self) -> str:
        """A number or numeric string cast to DOUBLE, including ``NaN`` and ``Infinity``."""
        is_numeric_string = full_match(
            self.sql, rf" (?:{DECIMAL_PATTERN}|(?i:nan|[+-]?inf(?:inity)?))"
        )
        return coalesce(
            self.number,
            f"IF({is_numeric_string}, try_cast({self.sql} AS DOUBLE), NULL)",
        )

    @property
    def nanos(self) -> str:
        """An RFC 3339 timestamp string as epoch nanoseconds."""
        return parse_nanos(self.sql, prefix=" ")

    @property
    def text(self) -> str:
        """The unquoted value for a string, or compact JSON for any other type."""
        return coalesce(self.string, self._compact, "'null'")

    @property
    def json(self) -> str:
        """The value serialized as compact JSON."""
        return f"IF({self.is_string}, {to_json_string(self.string)}, coalesce({self._compact}, 'null'))"

    @property
    def object_json(self) -> str:
        """An object as compact JSON, without whitespace and preserving member order and number formatting."""
        return f"IF({self.is_object}, {self._compact}, NULL)"

    @property
    def _compact(self) -> str:
        # The parser escapes characters outside the Basic Multilingual Plane. Decode them by doubling all
        # other escapes and re-parsing the output as the content of a JSON string.
        escaped = replace(
            regex_replace(self.sql, r"\\(\\)|\\(?!uD)", r"\\\\$1$1"), '"', '\\"'
        )
        decoded = f"""from_json(concat('["', {escaped}, '"]'), 'ARRAY<STRING>')[0]"""
        normalized = f"IF(contains({self.sql}, {quote(r'\uD')}), {decoded}, {self.sql})"
        return _unpad_quotes(regex_replace(normalized, r'"(-?\d[^"]*)"', "$1"))

    def parsed(self, shape: Shape) -> "Json":
        """Parse a nested :data:`VALUE` with ``shape``."""
        type_matches = self.is_array if isinstance(shape, list) else self.is_object
        return Json(
            f"IF({type_matches}, from_json({self.sql}, {quote(_shape_to_ddl(shape))}), NULL)"
        )

    def first_string(self, *names: str) -> str:
        """Return the first of the named members that is a string, even if it is empty."""
        return coalesce(*(self[name].string for name in names))

    @property
    def text_members(self) -> str:
        """An :data:`OBJECT` as ``(key, value)`` pairs in source order, with each value converted by :attr:`text`."""
        pair = struct(
            {"key": _decode_marked_string("_m.key"), "value": Json("_m.value").text}
        )
        return f"coalesce(transform(map_entries({self.sql}), _m -> {pair}), array())"

    @property
    def string_members(self) -> str:
        """The string members of an :data:`OBJECT` as decoded ``(key, value)`` pairs in source order."""
        return self._strings_where(Json("_m.value").is_string)

    @property
    def filled_members(self) -> str:
        """The :attr:`string_members` with non-empty values."""
        return self._strings_where(Json("_m.value").is_filled)

    def _strings_where(self, condition: str) -> str:
        pair = struct(
            {
                "key": _decode_marked_string("_m.key"),
                "value": _decode_marked_string("_m.value"),
            }
        )
        return f"coalesce(transform(filter(map_entries({self.sql}), _m -> {condition}), _m -> {pair}), array())"

    def only(self, predicate: Callable[[str], str]) -> "Json":
        """Filter an :data:`OBJECT` to the members whose keys satisfy ``predicate``."""
        return Json(
            f"map_filter({self.sql}, (_name, _value) -> {predicate(_decode_marked_string('_name'))})"
        )

    @property
    def names(self) -> str:
        return f"transform(map_keys({self.sql}), _name -> {_decode_marked_string('_name')})"

    @property
    def has_non_strings(self) -> str:
        return (
            f"exists(map_values({self.sql}), _value -> NOT {Json('_value').is_string})"
        )

    @property
    def members_json(self) -> str:
        """An :data:`OBJECT` serialized as compact JSON.

        Flat objects, the common case, take a fast path: one ``to_json`` call writes every value as a string, and
        values without the string marker are then unquoted.
        """
        flat_json = _unpad_quotes(
            regex_replace("to_json(_object)", '":"([^ ][^"]*)"', '":$1')
        )
        member = f"concat({to_json_string(_decode_marked_string('_m.key'))}, ':', {Json('_m.value').json})"
        nested_json = f"concat('{{', array_join(transform(map_entries(_object), _m -> {member}), ','), '}}')"
        is_nested = f"exists(map_values(_object), _value -> {Json('_value').is_object} OR {Json('_value').is_array})"
        return bind(self.sql, "_object", f"IF({is_nested}, {nested_json}, {flat_json})")

    @property
    def label_text(self) -> str:
        """The string members of an :data:`OBJECT`, serialized with :func:`label_text`."""
        pairs = f"filter(map_entries({self.sql}), _m -> startswith(_m.value, ' '))"
        return f"coalesce({_unpad_quotes(label_text(pairs))}, '{{}}')"


def to_json_string(text: str) -> str:
    """Encode ``text`` as a JSON string literal."""
    return f"btrim(to_json(array({text})), '[]')"


def fields_to_json(fields: Mapping[str, str]) -> str:
    """Serialize typed SQL values as a JSON object, omitting nulls."""
    return f"to_json({struct(fields)}, map('ignoreNullFields', 'true'))"


def raw_fields_to_json(fields: Mapping[str, str]) -> str:
    """Build a JSON object from already serialized JSON values, omitting nulls."""
    members = ", ".join(
        f"concat({quote(f'"{name}":')}, {value})" for name, value in fields.items()
    )
    return f"concat('{{', concat_ws(',', {members}), '}}')"


def pairs_to_json(pairs: str) -> str:
    """Serialize plain ``(key, value)`` string pairs as a JSON object, preserving order. Keys must be unique."""
    return f"to_json(map_from_entries({pairs}))"


def label_text(pairs: str) -> str:
    """Serialize pairs as JSON sorted by key. Equal label sets produce identical strings, usable as keys."""
    return pairs_to_json(f"sort_array({deduplicate_keys(pairs)})")


def merge_json_objects(*objects: str) -> str:
    """Merge compact JSON objects with disjoint keys, skipping null objects."""
    bodies = (
        f"transform(array({', '.join(objects)}), _o -> substr(_o, 2, length(_o) - 2))"
    )
    return f"concat('{{', concat_ws(',', array_remove({bodies}, '')), '}}')"


def null_if_empty_object(text: str) -> str:
    """Return the JSON object, or null if it is empty."""
    return bind(text, "_json", "IF(_json = '{}', NULL, _json)")


def deduplicate_keys(pairs: str) -> str:
    """Deduplicate ``(key, value)`` pairs by key, keeping the first occurrence."""
    deduplicated = (
        "filter(_all, (_pair, _at) -> array_position(_all.key, _pair.key) = _at + 1)"
    )
    return bind(
        pairs,
        "_all",
        f"IF(size(_all) < 2 OR size(array_distinct(_all.key)) = size(_all), _all, {deduplicated})",
    )
