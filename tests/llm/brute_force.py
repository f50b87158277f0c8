"""Brute-force reference implementations used to verify the operators."""

import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np

from railwait.llm.secret_scan import SECRET_RULES
from tests.llm.texts import split
from tests.support import reference_connected_components


def compute_text_counts(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def scan_without_index(text: str | None, rules=SECRET_RULES) -> str:
    """Run every rule on the whole text, without any index."""
    findings = [
        (match.start(), rule_index, f"{rule.kind}:{match.start()}:{match.end()}")
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return ",".join(span for *_, span in sorted(findings))


def luhn(match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
    return 13 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= sum(map(str.isdigit, match)) <= 15,
    ),
}


def find_pii_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = [word.encode().lower() for word in split(text)]
    starts = range(max(1, len(words) - shingle_size + 1)) if words else []
    return {tuple(words[start : start + shingle_size]) for start in starts}


def cluster_duplicate_texts(rows: list[tuple], shingle_size: int) -> list[tuple]:
    docs = [(key, shingles(text, shingle_size)) for key, text in rows]
    valid_docs = [
        (key, shingle_set)
        for key, shingle_set in docs
        if shingle_set and key is not None
    ]
    component_ids = label_components(
        (left_key, right_key)
        for (left_key, left_shingles), (right_key, right_shingles) in combinations(
            valid_docs, 2
        )
        if 9 * len(left_shingles & right_shingles)
        >= 4 * (len(left_shingles) + len(right_shingles))
    )
    assignments = [
        (key, len(shingle_set), component_ids.get(key, key))
        for key, shingle_set in docs
    ]
    return [
        (key, size, component, component == key) for key, size, component in assignments
    ]


def cluster_duplicate_vectors(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = label_components(ids[np.argwhere(np.triu(adjacency))].tolist())
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    return [
        (key, degree, component_ids.get(key, key), component_ids.get(key, key) == key)
        for key, degree in degrees
    ]


def label_components(edges: Iterable[tuple]) -> dict:
    return {
        node: min(component)
        for component in reference_connected_components(edges)
        for node in component
    }


def assert_gapless(packed_rows: list, capacity: int) -> int:
    """Assert that packed sequences are contiguous and within capacity, and return their count."""
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)
