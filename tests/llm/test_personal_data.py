"""All addresses and numbers in this file are synthetic test data or published examples."""

import random

import pytest

from railwait.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    mask_spans,
    find_spans,
)
from tests.llm.brute_force import REFERENCE_PII_RULES, find_pii_spans
from tests.llm.texts import EDGE_CASE_ROWS, assert_same_rows, documents

CARD = "4111111111111111"


def test_core_spans_match_reference_patterns_on_random_text():
    rng = random.Random(1)
    fragments = [
        "a",
        "@",
        ".",
        "b.c",
        "_",
        "-",
        " ",
        "+",
        "1",
        "25",
        "0300",
        "1.2.3",
        "(",
        "😀",
        CARD,
    ]
    fragments += [" order ", "+44 20 7946 0000", "x@y.invalid", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(12)))
        actual = [
            span[:3] for span in find_spans(text) if span.kind in REFERENCE_PII_RULES
        ]
        assert actual == find_pii_spans(text), text


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Write to ann.b@mail.invalid.", "Write to [EMAIL]."),
        ("from 192.0.2.1 but not 192.0.2.256", "from [IP] but not 192.0.2.256"),
        ("4111 1111 1111 1111 or 4111111111111112", "[CARD] or 4111111111111112"),
        (
            "GB82 WEST 1234 5698 7654 32, GB83WEST12345698765432",
            "[IBAN], GB83WEST12345698765432",
        ),
        (f"+1 (202) 555-0143 {CARD} 192.0.2.1", "[PHONE_NUMBER] [CARD_NUMBER] [IP]"),
        ("Call (202) 555-0143", "Call [LOCAL_PHONE]"),
        ("Scores were 202 555-0143", "Scores were 202 555-0143"),
        ("SSN 123-45-6789, not 000-45-6789", "SSN [SSN], not 000-45-6789"),
        ("Part 123-45-6789", "Part 123-45-6789"),
        (
            "host 2001:db8::1 at 12:30:45, version 4.0",
            "host [IPV6] at 12:30:45, version 4.0",
        ),
        ("root@192.0.2.1", "[EMAIL]"),
    ],
)
def test_masking_respects_validators_and_context(text, expected):
    assert mask_spans(text, find_spans(text)) == expected


def test_context_keywords_raise_or_lower_score():
    texts = [f"order {CARD}", CARD, f"Visa {CARD}", f"Visa{' ' * 60}{CARD}"]
    assert [find_spans(text)[0].score for text in texts] == [0.6, 0.8, 1.0, 0.8]
    assert find_spans(texts[0], min_score=0.7) == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "+1 ", "1 ", "a:", "a.", "AB12 "]
)
def test_scans_long_repetitive_text_in_linear_time(unit):
    text = unit * 100_000 + " x@y.invalid"
    assert mask_spans(text, find_spans(text)).endswith(" [EMAIL]")


def test_preserves_edge_case_rows_and_masks_only_personal_data():
    rows = [*EDGE_CASE_ROWS, (9, "😀 x@y.invalid"), (9, "😀 x@y.invalid")]
    scanned_rows = find_personal_data(documents(rows)).collect()
    expected = documents(
        [*EDGE_CASE_ROWS, (9, "😀 [EMAIL]"), (9, "😀 [EMAIL]")]
    ).collect()

    assert len(scanned_rows) == len(rows)
    assert [tuple(span) for row in scanned_rows for span in row.spans] == [
        ("email", 2, 13, 0.9)
    ] * 2
    assert_same_rows(mask_personal_data(documents(rows)), map(tuple, expected))


def test_empty_input_returns_no_rows():
    assert find_personal_data(documents([])).isEmpty()
    assert mask_personal_data(documents([])).isEmpty()
