"""Derive the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular expression matching with a trigram index", 2012. A query is a necessary
condition on the lowercased text. Unsupported constructs are treated as matching any text, so a
query may produce false positives but never false negatives.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

_MAX_EXACT_STRINGS = 16
_MAX_CHAR_CLASS_SIZE = 8


class Query(NamedTuple):
    """A boolean AND or OR of terms, where each term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple

    def trigrams(self) -> set[str]:
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)

    def evaluate(self, lookup: Callable, both: Callable, either: Callable):
        values = (
            (
                lookup(term)
                if isinstance(term, str)
                else term.evaluate(lookup, both, either)
            )
            for term in self.terms
        )
        return reduce(both if self.needs_all else either, values)


MATCH_ALL = Query(True, ())

# The result of analyzing a subpattern: either the exact set of strings it can match, or a query.
MatchInfo = frozenset | Query


def trigram_query(pattern: str) -> Query:
    """Build the query for a pattern in syntax common to Python and Java, or else ``MATCH_ALL``."""
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except syntax.error:
        return MATCH_ALL


def _all_of(terms: Iterable) -> Query:
    return Query(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(alternatives: Iterable[Query]) -> Query:
    alternatives = tuple(dict.fromkeys(alternatives))
    return MATCH_ALL if MATCH_ALL in alternatives else Query(False, alternatives)


def _as_query(known: MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(known)
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> MatchInfo:
    """Take the cross product of adjacent string sets up to the size limit, and AND the results."""
    required, exact_strings = [], frozenset([""])
    for info in (part for node in nodes for part in _analyze_node(*node)):
        if isinstance(info, Query):
            required += [_as_query(exact_strings), info]
            exact_strings = frozenset([""])
        elif len(exact_strings) * len(info) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = info
        else:
            exact_strings = frozenset(
                left + right for left in exact_strings for right in info
            )
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _merge_alternatives(alternatives: list[MatchInfo]) -> MatchInfo:
    if any(isinstance(alternative, Query) for alternative in alternatives):
        return _any_of(map(_as_query, alternatives))
    return frozenset().union(*alternatives)


def _analyze_node(opcode, value) -> list[MatchInfo]:
    """Analyze one parse tree node and return the match info of its consecutive parts."""
    match opcode.name:
        case "LITERAL":
            return [_analyze_char_class([(opcode, value)])]
        case "IN":
            return [_analyze_char_class(value)]
        case "SUBPATTERN":
            return [_analyze_sequence(value[-1])]
        case "BRANCH":
            return [_merge_alternatives(list(map(_analyze_sequence, value[1])))]
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return []
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_repeats, max_repeats, body = value
            if (min_repeats, max_repeats) == (0, 1):
                return [_merge_alternatives([frozenset([""]), _analyze_sequence(body)])]
            # Three copies cover every trigram, and a longer repetition starts and ends with them.
            copies = [_analyze_sequence(body)] * min(min_repeats, 3)
            return (
                copies if max_repeats == len(copies) else [*copies, MATCH_ALL, *copies]
            )
    return [MATCH_ALL]


def _analyze_char_class(members: list[tuple]) -> MatchInfo:
    """Expand a small ASCII class. Non-ASCII is skipped because lowercasing depends on context."""
    code_points = set()
    for opcode, value in members:
        if opcode.name == "LITERAL" and value < 128:
            code_points.add(value)
        elif opcode.name == "RANGE" and value[1] < 128:
            code_points.update(range(value[0], value[1] + 1))
        else:
            return MATCH_ALL
    characters = frozenset(chr(code_point).lower() for code_point in code_points)
    return characters if len(characters) <= _MAX_CHAR_CLASS_SIZE else MATCH_ALL
