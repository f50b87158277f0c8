"""All keys, tokens and passwords in this file are synthetic test data."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from railwait.llm.columns import format_spans
from railwait.llm.secret_scan import (
    SecretRule,
    find_candidate_blocks,
    find_secrets,
    build_trigram_index,
)
from railwait.llm.trigram_query import MATCH_ALL, trigram_query
from tests.llm.brute_force import scan_without_index
from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.support import assert_rows, physical_plan, collect_sorted_rows

ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def as_text(secrets_df):
    return secrets_df.select("doc_id", format_spans(col("spans")))


def passes_prefilter(pattern: str, text: str) -> bool:
    query = trigram_query(pattern)
    contains_trigram = text.lower().__contains__
    return query == MATCH_ALL or query.evaluate(
        contains_trigram, bool.__and__, bool.__or__
    )


def test_spans_match_hand_computed_offsets():
    rows = [
        (1, f"😀 ToKeN = '{'ab12' * 6}' {ACCESS_KEY}"),
        (2, "token: token: abcdef"),
        (3, f"{ACCESS_KEY[:-1]} {'f' * 23} passwd=short"),
        (4, "see ftp://nobody:madeup@host.invalid and toKen=abcdefg"),
    ]
    expected = ["assign:2:35,hex:11:35,access:37:57", "", "", "url_password:7:24"]
    assert_rows(as_text(find_secrets(documents(rows))), enumerate(expected, 1))


def test_indexed_scan_matches_full_scan():
    rng = random.Random(1)
    fragments = [
        *[
            "password",
            "API_KEY",
            "apikey",
            "Secret",
            "tok",
            "en",
            "=",
            ": ",
            '"',
            " ",
            "\n",
            "😀İ",
        ],
        *[
            "abc123",
            "0f" * 12,
            ACCESS_KEY,
            "AKIA",
            "Bearer ",
            "xoxb-",
            "ghp_" + "a" * 36,
        ],
        *[
            "-----BEGIN TEST PRIVATE KEY-----",
            "eyJmadeupxx.eyJmadeupxx.madeupxx",
            "://a:bcd@",
        ],
    ]
    rows = [
        (n - 200, "".join(rng.choices(fragments, k=rng.randrange(14))))
        for n in range(600)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (None, "secret=abcdef"),
        (9, "é token=abcdef token=abc " * 20_000),
    ]
    secrets_df = find_secrets(documents(rows))
    assert_rows(
        as_text(secrets_df),
        [(doc_id, scan_without_index(text)) for doc_id, text in rows],
    )
    assert not re.search("Python|Arrow", physical_plan(secrets_df))


def test_prebuilt_index_supports_new_rules_and_prunes_non_matching_documents():
    rows = [
        (1, "pin 1234"),
        (2, "PIN"),
        (65, "a pin 9876\npin 1111"),
        (130, "pi in"),
        (3, None),
    ]
    rules = [SecretRule("pin", "pin [0-9]{4}")]
    index_df = build_trigram_index(documents(rows))
    trigrams = ["in ", "pin", "zzz"]

    assert_rows(
        index_df.where(index_df.trigram.isin(trigrams)),
        collect_sorted_rows(build_trigram_index(documents(rows), trigrams)),
    )
    assert_rows(
        find_candidate_blocks(index_df, {"pin": trigram_query(rules[0].pattern)}),
        [(0, 2), (1, 2)],
    )
    secrets_df = find_secrets(documents(rows), rules, index_df)
    assert_rows(
        as_text(secrets_df),
        [(doc_id, scan_without_index(text, rules)) for doc_id, text in rows],
    )


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{24,}", "ab", "abc|d", "(abc)*", r"\p{Lu}abc", "é+abc?"]
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


def test_prefilter_rejects_texts_missing_required_trigrams():
    assert passes_prefilter("(cat|dog)s? +bite", "Dogs  bite") and passes_prefilter(
        "api_?key", "APIKEY"
    )
    assert not passes_prefilter(
        "(cat|dog)s? +bite", "cats and dogs"
    ) and not passes_prefilter("api_?key", "api key")


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "[ab]", "[^a]", ".", "cab"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{4,5}"])
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(PATTERNS, st.data())
def test_prefilter_has_no_false_negatives(pattern, data):
    assert passes_prefilter(
        pattern, data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcBx"))
    )


def test_empty_input_returns_no_rows():
    assert find_secrets(documents([])).isEmpty()
