"""Detect credentials with a trigram index, using only built-in Spark functions.

Each rule's pattern is compiled to a Boolean trigram query. The query is evaluated as intersections
and unions of bitmap posting lists, and the pattern runs only on the resulting candidate documents.
A rule with no required trigrams runs on all documents.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    flatten,
    getbit,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from railwait.llm.columns import let, cumulative_sum
from railwait.llm.corpus import select_id_and_text
from railwait.llm.trigram_query import MATCH_ALL, Query, trigram_query
from railwait.operators.lookup import broadcast_if_small
from railwait.operators.projection import with_columns_no_pushdown
from railwait.sources.scratch import create_scratch_folder, write_and_reload


class SecretRule(NamedTuple):
    """A regex rule whose matches count if ``group`` has at least ``min_length`` characters.

    The pattern must never produce an empty match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Published formats for PEM keys, JSON Web Tokens, HTTP credentials, and GitHub and Slack tokens.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)(?<!\w)bearer\x20[A-Za-z0-9+/_.=-]{24,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
    SecretRule("github", r"(?<!\w)gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
)

SECRET_RULES = GENERIC_RULES + FORMAT_RULES

_SPANS_TYPE = "array<struct<start bigint, rule int, kind string, end bigint>>"


def _block_and_bit_columns() -> tuple[Column, Column]:
    """Return a document's bitmap block and bit position. Collisions only add extra candidates."""
    doc_id = coalesce("doc_id", lit(0))
    return shiftright(doc_id, 6), doc_id.bitwiseAND(63).cast("int")


def build_trigram_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index with one ``bitmap`` per lowercase ``trigram`` and 64-id ``block``.

    Blocks prevent skew by spreading a very common trigram's postings across tasks. Store the full
    index to try new rules later, or restrict it to the ``trigrams`` that known rules need.
    """
    block, bit = _block_and_bit_columns()

    def extract_trigrams(text: Column) -> Column:
        if trigrams is None:
            return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))
        return F.filter(lit(sorted(trigrams)), lambda trigram: text.contains(trigram))

    postings = select_id_and_text(documents).select(
        explode(let(lower("text"), extract_trigrams)).alias("trigram"),
        block.alias("block"),
        call_function("shiftleft", lit(1).cast("bigint"), bit).alias("bitmap"),
    )
    return postings.groupBy("trigram", "block").agg(bit_or("bitmap").alias("bitmap"))


def _get_query_trigrams(queries: dict[str, Query]) -> list[str]:
    return sorted(set().union(*(query.trigrams() for query in queries.values())))


def find_candidate_blocks(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Return the blocks that contain candidates, with one candidate bitmap column per query."""
    postings = map_from_entries(collect_list(struct("trigram", "bitmap")))
    filtered_index = index.where(col("trigram").isin(_get_query_trigrams(queries)))

    def evaluate_query(query: Query) -> Column:
        return query.evaluate(
            lambda trigram: coalesce(col("postings")[trigram], lit(0)),
            both=lambda left, right: left.bitwiseAND(right),
            either=lambda left, right: left.bitwiseOR(right),
        )

    blocks = filtered_index.groupBy("block").agg(postings.alias("postings"))
    bitmaps = blocks.select(
        "block", *(evaluate_query(query).alias(name) for name, query in queries.items())
    )
    return bitmaps.where(exists(array(*queries), lambda bitmap: bitmap != 0))


def _match_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's spans, deriving offsets from cumulative match and gap lengths."""

    def get_group_lengths(group: int) -> Column:
        matches = regexp_extract_all(text, lit(rule.pattern), group)
        return transform(matches, lambda match: F.length(match))

    def to_span(match: Column) -> Column:
        start = match.end - match.length
        return struct(start, lit(rule_index), lit(rule.kind), match.end)

    def build_spans(match_lengths: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(match_lengths))
        ends = cumulative_sum(
            zip_with(gaps, match_lengths, lambda gap, length: F.length(gap) + length)
        )
        group_lengths = get_group_lengths(rule.group) if rule.group else match_lengths
        matches_type = "array<struct<end bigint, length int, value int>>"
        matches = arrays_zip(ends, match_lengths, group_lengths).cast(matches_type)
        valid_matches = F.filter(matches, lambda match: match.value >= rule.min_length)
        return when(
            size(match_lengths) > 0, transform(valid_matches, to_span).cast(_SPANS_TYPE)
        )

    return let(get_group_lengths(0), build_spans)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with the ``spans`` of its detected secrets.

    Each span has ``start``, ``rule`` (the rule's index), ``kind`` and ``end``. A rule's matches
    are leftmost and non-overlapping; a match that is too short is dropped without retrying.
    Offsets are in code points, end exclusive, and spans are sorted by start and then rule.
    ``index`` may be a stored result of :func:`build_trigram_index` for these documents.

    Returns one row per input row, including rows with a NULL or duplicate ``doc_id``. Texts are
    scanned in full, and NULL or empty texts have no spans. Other columns are ignored, and empty
    input returns no rows.
    """
    texts = select_id_and_text(documents)
    queries = {
        f"rule_{rule_index}": trigram_query(rule.pattern)
        for rule_index, rule in enumerate(rules)
    }
    indexed_queries = {
        name: query for name, query in queries.items() if query != MATCH_ALL
    }
    block, bit = _block_and_bit_columns()
    if indexed_queries:
        index = (
            build_trigram_index(documents, _get_query_trigrams(indexed_queries))
            if index is None
            else index
        )
        folder = create_scratch_folder(documents.sparkSession, "secrets")
        candidates, _ = write_and_reload(
            find_candidate_blocks(index, indexed_queries), f"{folder}/candidates"
        )
        texts = texts.join(
            broadcast_if_small(candidates), block == col("block"), "left"
        )

    rule_spans = []
    for rule_index, (name, rule) in enumerate(zip(queries, rules)):
        is_candidate = getbit(name, bit) == 1 if name in indexed_queries else lit(True)
        rule_spans.append(
            when(is_candidate, _match_spans(col("text"), rule, rule_index))
        )
    spans = sort_array(
        flatten(array_compact(array(lit(None).cast(_SPANS_TYPE), *rule_spans)))
    )
    return with_columns_no_pushdown(texts, spans=spans).select("doc_id", "spans")
