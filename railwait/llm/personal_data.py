"""Detect and mask personal data (PII).

A regular expression finds candidate spans, a validator confirms them, and context words raise or
lower their scores. Distinctive formats are reported in any context. Ambiguous formats, such as a
phone number without a country code, require a supporting context word.
"""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from railwait.llm.corpus import select_id_and_text, valid_utf8_text

MIN_SCORE = 0.5
CONTEXT_CHARS = 48

_CONTEXT_BOOST = 0.3
_CONTEXT_PENALTY = 0.2
_LETTERS = regex.compile(r"\p{L}+")
_NON_DIGITS = regex.compile(r"[^0-9]+")

# Cheap prefilter: every pattern below requires one of these matches, and most texts have none.
_PREFILTER_PATTERN = r"[0-9@]|:[A-Fa-f]*:"

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


class Recognizer(NamedTuple):
    kind: str
    pattern: "regex.Pattern"
    confirms: Callable[[str], bool]
    score: float
    supporting_words: frozenset[str]


def passes_luhn(number: str) -> bool:
    """Check that the number has 13 to 19 digits and a valid Luhn check digit."""
    digits = _NON_DIGITS.sub("", number)
    weighted = (int(digit) << index % 2 for index, digit in enumerate(reversed(digits)))
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


def passes_mod_97(iban: str) -> bool:
    """Check that the IBAN has 15 to 34 characters and a valid ISO 7064 mod-97 checksum."""
    compact = iban.replace(" ", "")
    digits = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(digits) % 97 == 1


def _is_ipv4(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_ipv6(address: str) -> bool:
    try:
        return not ipaddress.IPv6Address(address).is_reserved
    except ValueError:
        return False


def _is_phone(number: str) -> bool:
    return 9 <= len(_NON_DIGITS.sub("", number)) <= 15


def _is_social_security_number(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# English, German, French and Spanish context words that often appear near each kind of PII.
_MAIL_WORDS = "email mail contact kontakt courriel correo contacto"
_ADDRESS_WORDS = "ip ipv host client login address adresse dirección"
_CARD_WORDS = "card visa mastercard amex credit debit karte kreditkarte carte tarjeta"
_PHONE_WORDS = (
    "phone tel call mobile fax telefon handy téléphone portable teléfono móvil"
)
_BANK_WORDS = "iban account bank transfer konto compte virement cuenta banco"
_SOCIAL_SECURITY_WORDS = "ssn social security taxpayer"

# Context words suggesting that a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "version build release isbn doi order invoice serial sku tracking "
    "bestellung rechnung commande facture versión pedido factura".split()
)


def _build_recognizer(
    kind: str, pattern: str, validator: Callable, score: float, context_words: str
):
    return Recognizer(
        kind, regex.compile(pattern), validator, score, frozenset(context_words.split())
    )


# (*SKIP) skips a run that failed to match. Retrying each of its suffixes would take quadratic time.
CORE_RECOGNIZERS = (
    _build_recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.9,
        _MAIL_WORDS,
    ),
    _build_recognizer(
        "ip", r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _is_ipv4, 0.7, _ADDRESS_WORDS
    ),
    _build_recognizer(
        "card", r"[0-9](?:[ -]?[0-9]++)++", passes_luhn, 0.8, _CARD_WORDS
    ),
    _build_recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.7, _PHONE_WORDS
    ),
)

# The first two match an exact layout, so they detect a number even when it is adjacent to another.
LAYOUT_RECOGNIZERS = (
    _build_recognizer(
        "card_number",
        r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
        passes_luhn,
        0.7,
        _CARD_WORDS,
    ),
    _build_recognizer(
        "phone_number",
        r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _is_phone,
        0.7,
        _PHONE_WORDS,
    ),
    _build_recognizer(
        "local_phone",
        r"(?<![0-9+])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}\b",
        _is_phone,
        0.3,
        _PHONE_WORDS,
    ),
    _build_recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        passes_mod_97,
        0.8,
        _BANK_WORDS,
    ),
    _build_recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_social_security_number,
        0.4,
        _SOCIAL_SECURITY_WORDS,
    ),
    _build_recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
        0.6,
        _ADDRESS_WORDS,
    ),
)


def _score_match(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
    context_words = set(_LETTERS.findall(context.lower()))
    boost = _CONTEXT_BOOST * bool(context_words & recognizer.supporting_words)
    penalty = _CONTEXT_PENALTY * bool(context_words & _NEGATIVE_CONTEXT_WORDS)
    return round(min(1.0, recognizer.score + boost - penalty), 2)


def _find_validated_spans(
    recognizer: Recognizer, text: str, min_score: float
) -> Iterator[Span]:
    for match in recognizer.pattern.finditer(text):
        if recognizer.confirms(match[0]):
            score = _score_match(recognizer, text, *match.span())
            if score >= min_score:
                yield Span(recognizer.kind, *match.span(), score)


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return all core spans and any layout spans not yet fully covered, by kind and then start."""
    spans, covered = [], bytearray(len(text))
    for index, recognizer in enumerate(CORE_RECOGNIZERS + LAYOUT_RECOGNIZERS):
        for span in _find_validated_spans(recognizer, text, min_score):
            if index < len(CORE_RECOGNIZERS) or not all(covered[span.start : span.end]):
                spans.append(span)
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return spans


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``, merging overlapping spans."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _map_candidate_texts(
    texts: pa.Array, func: Callable[[str], object], default: object
) -> list:
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        func(texts[i].as_py()) if is_candidate else default
        for i, is_candidate in enumerate(candidate_mask)
    ]


def find_personal_data(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``score``) without a shuffle.

    Matches of each kind are leftmost and non-overlapping; a match that fails validation is dropped
    and not retried. Offsets are in code points, end exclusive. At the default ``min_score``, the
    context penalty never removes a span found by the ``CORE_RECOGNIZERS``.

    Returns one row per input row, including rows with a NULL or duplicate ``doc_id``. Texts are
    searched in full, and NULL or empty texts have no spans. ``min_score`` is inclusive. Other
    columns are ignored, and empty input returns no rows.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans = _map_candidate_texts(
            texts, lambda text: find_spans(text, min_score), []
        )
        return pa.array(spans, _SPANS_TYPE)

    return select_id_and_text(documents).select(
        "doc_id", detect_spans("text").alias("spans")
    )


def mask_personal_data(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Apply :func:`mask_spans` to ``text``, keeping all rows and columns. NULL text stays NULL."""

    @arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        masked_texts = _map_candidate_texts(
            texts, lambda text: mask_spans(text, find_spans(text, min_score)), None
        )
        return pa.array(masked_texts, pa.string())

    return documents.withColumn("text", coalesce(mask_texts(valid_utf8_text()), "text"))
