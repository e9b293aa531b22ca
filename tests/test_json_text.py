"""Tests that JSON parsing preserves value types and source formatting."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studyframe.functions import json_text
from studyframe.functions.quoting import literal
from tests.support import create_df


def evaluate(spark, build_expr, texts):
    df = create_df(spark, "at INT, source STRING", *enumerate(texts)).selectExpr(
        "at", build_expr("source")
    )
    return [value for _, value in sorted(df.collect(), key=lambda row: row.at)]


def test_members_are_extracted_verbatim(spark):
    tokens = {
        "a": "72.0",
        "b": "0.00050",
        "c": "-1E+3",
        "d": '"72"',
        "e": "null",
        "f": '[1.50, {"x": "]}"}]',
        "g": r'"q\"\\"',
        "h": "123456789012345678901234567890",
    }
    text = (
        " \n{ "
        + " ,\n".join(f'"{key}" : {token}' for key, token in tokens.items())
        + "\t} "
    )
    assert evaluate(spark, json_text.checked_members, [text]) == [tokens]


def test_keys_are_decoded_with_case_preserved(spark):
    keys = ["größe", "Age", "age", "", 'a"b']
    escaped = json.dumps(dict.fromkeys(keys, 1), ensure_ascii=True)
    assert evaluate(spark, json_text.checked_members, [escaped]) == [
        dict.fromkeys(keys, "1")
    ]


def test_validation_requires_single_well_formed_object(spark):
    # Synthetic corrupt payloads.
    invalid = [
        None,
        "",
        "null",
        "[]",
        '"{}"',
        '{"a":',
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1}]',
        '{"a":1},{"b":2}',
    ]
    invalid += [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"x\ny"}',
        "<html>",
        '{"a":S}',
        '{"a":1 2}',
    ]
    invalid += [
        '{"a":1},"end"',
        '{"a":1},735731842619307',
        '{"a":1},735731842619307] {}',
        '{"a":1},7.35731842619307e14',
    ]
    invalid += [
        '{"a":' + "[" * 1500 + "]" * 1499 + "}",
        '{"a":[1}]',
        "{1:2}",
        '{"a":"\\x"}',
        '{"a":tr ue}',
    ]
    assert evaluate(spark, json_text.is_valid_object, [*invalid, "{}"]) == [
        False
    ] * len(invalid) + [True]
    assert evaluate(spark, json_text.checked_members, invalid) == [{}] * len(invalid)


def test_duplicate_keys_keep_last_value(spark):
    assert evaluate(spark, json_text.checked_members, ['{"a":1,"b":2.0,"a":3}']) == [
        {"b": "2.0", "a": "3"}
    ]


@pytest.mark.parametrize("depth", [11, 12, 13, 200, 1500])
def test_deeply_nested_values_are_parsed_losslessly(spark, depth):
    nested = (
        '[ {"z": 1.0, "a":' * (depth // 2)
        + "[" * (depth % 2)
        + '"],:é"'
        + "]" * (depth % 2)
        + "}]" * (depth // 2)
    )
    tokens = {
        "w": "72.0",
        "x": nested,
        "lab": "0.00050",
        "é": '{"z":1e2, "a":null}',
        "b": "null",
    }
    text = (
        " {"
        + ", ".join(f"{json.dumps(key)} : {token}" for key, token in tokens.items())
        + "\n}"
    )
    (entries,) = evaluate(
        spark,
        lambda source: f"map_entries({json_text.checked_members(source)})",
        [text],
    )
    assert [tuple(entry) for entry in entries] == list(tokens.items())
    assert evaluate(spark, json_text.key_count, [text]) == [5]
    assert evaluate(
        spark, json_text.elements, [f"[{' ,'.join(tokens.values())} ]"]
    ) == [list(tokens.values())]


def test_values_exceeding_spark_parser_limits_are_not_truncated(spark):
    body_expr = r"""concat('{"w":72.0,"n":', repeat('9', 2000), ',"story":"\\n', repeat('x', 21000000 + int(id)), '"}')"""
    payloads = spark.range(1).selectExpr(f"{body_expr} AS body")
    members = payloads.selectExpr(
        f"explode({json_text.checked_members('body')}) AS (name, token)"
    )
    lengths = members.selectExpr("name", f"length({json_text.text('token')})")
    assert [tuple(row) for row in lengths.collect()] == [
        ("w", 4),
        ("n", 2000),
        ("story", 21_000_001),
    ]


def test_large_strings_and_arrays_are_not_truncated(spark):
    payload = {
        "story": 'line "one"\n\\' * 100_000,
        "readings": [{"n": n} for n in range(50_000)],
    }
    (members,) = evaluate(spark, json_text.checked_members, [json.dumps(payload)])
    assert {key: json.loads(token) for key, token in members.items()} == payload


def test_token_parsers_enforce_json_types(spark):
    tokens = [
        "72",
        "72.0",
        "72.5",
        '"72"',
        "true",
        "null",
        None,
        '"2024-02-29"',
        '"2023-02-29"',
        '"2024-2-9"',
    ]
    assert evaluate(spark, json_text.number, tokens) == [72.0, 72.0, 72.5] + [None] * 7
    assert evaluate(spark, json_text.whole_number, tokens) == [72, 72] + [None] * 8
    assert (
        evaluate(spark, json_text.boolean, tokens) == [None] * 4 + [True] + [None] * 5
    )
    assert [
        str(day) for day in evaluate(spark, json_text.calendar_date, tokens) if day
    ] == ["2024-02-29"]
    assert evaluate(spark, json_text.text, tokens[:7]) == [
        "72",
        "72.0",
        "72.5",
        "72",
        "true",
        None,
        None,
    ]


def test_canonical_form_ignores_formatting_but_preserves_types(spark):
    reordered = json.dumps({"b": {"y": 2, "x": "é"}, "a": 1}, ensure_ascii=True)
    texts = ['{"a":1,"b":{"x":"é","y":2}}', reordered, '{"a":"1","b":{"x":"é","y":2}}']
    original, reformatted, type_changed = evaluate(spark, json_text.canonical, texts)
    assert original == reformatted != type_changed


@pytest.mark.parametrize(
    "alike",
    [
        ["100", "100.0", "1e2", "1.00E+2", "1000e-1"],
        ["0.0005", "5e-4", "0.00050", "0.5E-3", "0.0005" + "0" * 40],
        ["-12.5", "-125e-1", "-0.125e2"],
        ["0", "-0.0", "0e7", "-0E-3"],
        ["1" + "0" * 30, "1e30"],
        ["1" + "0" * 50, "10e49"],
    ],
)
def test_equal_numbers_have_same_canonical_form(spark, alike):
    distinct_tokens = ["9007199254740993e0", "9007199254740992", '"1e2"', '"100"']
    canonical_forms = evaluate(
        spark,
        json_text.canonical,
        [f'{{"a": [true, {token}]}}' for token in alike + distinct_tokens],
    )
    assert len(set(canonical_forms[: len(alike)])) == 1
    assert len(set(canonical_forms)) == 1 + len(distinct_tokens)


def test_date_escape_sequences_are_decoded(spark):
    assert [
        str(day)
        for day in evaluate(spark, json_text.calendar_date, [r'"2024\u002d02-29"'])
    ] == ["2024-02-29"]


def test_sql_literals_preserve_quotes_escapes_and_variable_references(spark):
    texts = [
        "it's",
        "back\\slash\\n",
        "${spark.app.name}",
        "50%_\\%",
        "line\nbreak",
        "研究",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=8,
)
JSON_OBJECTS = st.dictionaries(st.text(), JSON_VALUES, max_size=5)


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_OBJECTS, min_size=10), st.booleans(), st.sampled_from([None, 1]))
def test_members_round_trip_any_object(spark, objects, ascii_only, indent):
    texts = [
        json.dumps(value, ensure_ascii=ascii_only, indent=indent) for value in objects
    ]
    member_maps = evaluate(spark, json_text.checked_members, texts)
    assert [
        {key: json.loads(token) for key, token in members.items()}
        for members in member_maps
    ] == objects
