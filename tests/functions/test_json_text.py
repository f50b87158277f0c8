"""Tests for the JSON helpers against Python's parser. The malformed documents are synthetic."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from railwait.functions import json_text
from tests.odd_tables import DOCUMENTS, INVALID_JSON
from tests.support import evaluate

TEXTS = st.text(max_size=6) | st.sampled_from(
    ["{}", '{"a": 1}', "null", "a", "value", "whole"]
)
SCALARS = st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | TEXTS
VALUES = st.recursive(
    SCALARS, lambda inner: st.lists(inner) | st.dictionaries(TEXTS, inner), max_leaves=6
)
hypothesis_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def batches_of(documents: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(documents, min_size=20, max_size=30)


def test_is_valid_json_accepts_only_one_complete_standard_value():
    invalid_docs = [
        *INVALID_JSON,
        "NaN",
        "[1,]",
        "tru",
        '{"a": 1}}',
        '"line\nbreak"',
        "﻿{}",
        None,
    ]
    invalid_docs += [
        '{"a":1},"b":2',
        '"Red", "stationName": "Quay"',
        '1,"":2',
        "1,2",
        '[1],"b":[2]',
    ]
    valid_docs = [document for document in DOCUMENTS if document not in INVALID_JSON]
    actual = evaluate(json_text.is_valid_json, "string", invalid_docs + valid_docs)
    assert actual == [False] * len(invalid_docs) + [True] * len(valid_docs)


def test_validation_matches_python_on_fuzzed_documents():
    def is_valid(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    rng = random.Random(1)
    texts = []
    for document in rng.choices(
        [text for text in DOCUMENTS if len(text) < 400], k=4_000
    ):
        position = rng.randrange(len(document) + 1)
        num_deleted = rng.randrange(2)
        replacement = rng.choice(["", *'{}[],:"\\ 1e.'])
        texts.append(
            document[:position] + replacement + document[position + num_deleted :]
        )
    checks = [
        json_text.is_valid_json,
        lambda text: json_text.is_valid_json(json_text.escape_decimals(text)),
        lambda text: json_text.parse_records(text, "struct<id string>").isNotNull(),
    ]
    for check in checks:
        results = zip(texts, evaluate(check, "string", texts))
        assert [text for text, actual in results if actual != is_valid(text)] == []


@hypothesis_settings
@given(batches_of(st.lists(VALUES, max_size=4)))
def test_object_texts_keeps_objects_and_returns_null_for_other_elements(arrays):
    actual = evaluate(json_text.object_texts, "string", map(json.dumps, arrays))
    assert [[text and json.loads(text) for text in texts] for texts in actual] == [
        [element if isinstance(element, dict) else None for element in array]
        for array in arrays
    ]


def test_object_texts_returns_null_for_string_encoded_objects():
    bodies = ['["{}", {}]', '["\\u007b}", {}]', '["\\u007B}", {}]', '["", {}]']
    assert evaluate(json_text.object_texts, "string", bodies) == [[None, "{}"]] * 4


@hypothesis_settings
@given(batches_of(st.dictionaries(TEXTS, VALUES, max_size=4)))
def test_replacing_member_preserves_other_members_and_types(objects):
    def replace_member(text):
        return json_text.append_members(
            json_text.drop_members(text, ["a"]), lit('"a":1')
        )

    actual = map(
        json.loads, evaluate(replace_member, "string", map(json.dumps, objects))
    )
    assert [json.dumps(value, sort_keys=True) for value in actual] == [
        json.dumps(value | {"a": 1}, sort_keys=True) for value in objects
    ]


def test_array_length_is_null_for_non_arrays():
    texts = ["[]", ' [1, {}, "x", null, []] ', "{}", "null", "[1", "[] []", "", None]
    assert evaluate(json_text.array_length, "string", texts) == [0, 5, *[None] * 6]


def test_integer_value_accepts_only_64_bit_integer_literals():
    def parse_integer(text):
        return json_text.integer_value(
            json_text.parse_object(text, "struct<n variant>")["n"]
        )

    valid_values = [0, -7, 2**63 - 1, -(2**63)]
    invalid_values = [2**63, '"90"', "90.0", "90.5", "9e1", "true", "null", "[1]"]
    actual = evaluate(
        parse_integer,
        "string",
        (f'{{"n": {value}}}' for value in valid_values + invalid_values),
    )
    assert actual == valid_values + [None] * len(invalid_values)


def test_get_or_default_uses_default_only_for_missing_key():
    def get_value(text):
        return json_text.get_or_default(
            json_text.parse_object(text, "map<string,string>"), "k", "N/A"
        )

    texts = ['{"k": "Red"}', '{"k": null}', '{"K": 1}', '[{"k": 1}]']
    assert evaluate(get_value, "string", texts) == ["Red", None, "N/A", "N/A"]
