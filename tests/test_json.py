"""Compare the JSON accessors with Python's parser. Malformed inputs are synthetic."""

import json
import random
import re
from itertools import product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from signalyard.functions.json import OBJECT, VALUE, Json, parse_objects
from signalyard.functions.sql import quote, select
from tests.builders import make_df
from tests.compare import column, collect_dicts

DOC = Json("doc")

texts = st.text(
    st.characters(exclude_categories=["Cs"]) | st.sampled_from('"\\ {}[],:😀'),
    max_size=8,
)
scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | texts
)
values = st.recursive(
    scalars,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(texts, inner, max_size=3),
    max_leaves=6,
)


def read(spark, documents: list[str | None], expression: str, shape=OBJECT) -> list:
    df = make_df(spark, "id INT, text STRING", list(enumerate(documents)))
    return column(
        select(
            parse_objects(df, "text", shape, DOC.sql, exact_if="true"),
            "id",
            value=expression,
        ),
        "value",
    )


def is_strict_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def escape_random_chars(rng: random.Random, text: str) -> str:
    """Return equivalent JSON with random characters in keys and string values replaced by Unicode escapes."""

    def encode_char(char: str) -> str:
        digits = rng.choice([str.upper, str.lower])(
            char.encode("utf-16-be").hex(" ", 2)
        )
        return rng.choice(
            [
                json.dumps(char, ensure_ascii=False)[1:-1],
                "\\u" + digits.replace(" ", "\\u"),
            ]
        )

    return re.sub(
        r'"(?:[^"\\]|\\.)*"',
        lambda match: f'"{"".join(map(encode_char, json.loads(match[0])))}"',
        text,
    )


def with_small_hex_digits(text: str) -> str:
    return re.sub(r"\\(?:u....|.)", lambda escape: escape[0].lower(), text)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.dictionaries(texts, values, max_size=4), min_size=40, max_size=40),
    st.integers(),
)
def test_compact_json_preserves_key_order_and_values_regardless_of_escaping(
    spark, objects, seed
):
    rng = random.Random(seed)
    indented = [json.dumps(value, indent=1) for value in objects]
    compact = [
        json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        for value in objects
    ]
    actual = read(
        spark,
        indented + [escape_random_chars(rng, text) for text in indented * 3],
        DOC.members_json,
    )
    assert list(map(with_small_hex_digits, actual)) == compact * 4


def test_distinguishes_unicode_escaped_quote_from_escaped_backslash(spark):
    fragments = [r"\\", r"\u0022", "u0022", r"\"", " "]
    documents = [
        '{"v":"' + "".join(parts) + '"}' for parts in product(fragments, repeat=4)
    ]
    assert read(spark, documents, DOC["v"].string) == [
        json.loads(text)["v"] for text in documents
    ]


def test_preserves_number_formatting_and_json_like_string_content(spark):
    text = r'{"o":{"a":[2.50,1e3,-0,0.0001,12345678.5,1E400,2.0],"b":"\"7\", 1.50,","c":"\\uD83D"}}'
    assert read(spark, [text], DOC["o"].object_json) == [text[5:-1]]


@pytest.mark.parametrize(
    "shape", [OBJECT, {"a": VALUE, "b": {"c": VALUE}, "d": [{"e": VALUE}], "f": OBJECT}]
)
def test_object_validation_matches_strict_json_parser(spark, shape):
    rng = random.Random(1)
    valid = '{"a":-1.50e1,"b":{"c":"x\\"y"},"d":[{"e":null},true],"f":{"g":[0]},"h":""}'
    documents = [
        '{},"x":1',
        '{}],"items":[{}',
        '{},{"seal":1}]}',
        "{},{}",
        '{"a":NaN}',
        "{'a':1}",
        '{"a":"\t"}',
        "﻿{}",
    ]
    for _ in range(4000):
        pos = rng.randrange(len(valid) + 1)
        documents.append(
            valid[:pos]
            + rng.choice(["", *'{}[],:"\\ 0.-e/'])
            + valid[pos + rng.randrange(3) :]
        )
    assert read(spark, documents, DOC.present, shape) == [
        is_strict_json_object(text) for text in documents
    ]


@pytest.mark.parametrize(
    ("accessor", "readings"),
    [
        (
            "string",
            {
                '"5"': "5",
                '""': "",
                '" a\\" b"': ' a" b',
                "5": None,
                "true": None,
                "{}": None,
                "null": None,
            },
        ),
        ("filled", {'"x"': "x", '" "': " ", '"\\u0000"': "\0", '""': None, "[]": None}),
        ("boolean", {"true": True, "false": False, '"true"': None, "1": None}),
        (
            "integer",
            {
                "7": 7,
                '"-7"': -7,
                "7.9": 7,
                "-7.9": -7,
                "1e3": 1000,
                '"7.0"': None,
                '" 7"': None,
                "1e19": None,
            },
        ),
        (
            "numeric",
            {
                "2": 2.0,
                "2.5": 2.5,
                '"3.5"': 3.5,
                '"-Infinity"': float("-inf"),
                '"NaNsense"': None,
                '"1d"': None,
            },
        ),
        (
            "type",
            {
                '"1"': "string",
                "1": "number",
                "false": "boolean",
                "null": "null",
                "{}": "object",
                "[]": "array",
            },
        ),
    ],
)
def test_accessor_reads_only_compatible_types(spark, accessor, readings):
    documents = [f'{{"v":{value}}}' for value in readings]
    assert read(spark, documents, getattr(DOC["v"], accessor)) == list(
        readings.values()
    )


def test_schema_mismatch_in_one_field_does_not_affect_others(spark):
    shape = {"a": {"b": VALUE}, "list": [{"x": VALUE}], "z": VALUE}
    assert read(
        spark,
        ['{"a":[{"b":1}],"list":[1,{"z":"no"}],"z":"yes"}'],
        DOC["z"].string,
        shape,
    ) == ["yes"]


def test_quoted_literals_round_trip(spark):
    text = "it's \\ ${spark.app.name} \n %_ 😀"
    assert collect_dicts(spark.sql(f"SELECT {quote(text)} AS text")) == [{"text": text}]
