"""Rule-based quality filtering using only Spark's built-in functions.

Metrics are computed once per text and stored in a results table with one failure bit per rule.
A policy is a bitmask over those bits. Changing the policy or measuring a rule's impact therefore
reads only the results table and never rescans the texts.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    get,
    getbit,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from railwait.llm.columns import let, total
from railwait.llm.corpus import (
    select_id_and_text,
    filter_without_pushdown,
    text_or_empty,
)
from railwait.operators.projection import with_columns_no_pushdown

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 8

Rule = Callable[[Column], Column]


def _above_percent(percent: int, numerator: str, denominator: str) -> Rule:
    return lambda measured: 100 * measured[numerator] > percent * measured[denominator]


def _below_percent(percent: int, numerator: str, denominator: str) -> Rule:
    return lambda measured: 100 * measured[numerator] < percent * measured[denominator]


# Failure condition for each rule. A rule's position is its bit index, so add new rules at the end.
RULES: dict[str, Rule] = {
    "too_short": lambda measured: measured["n_words"] < 20,
    "repeated_passages": _above_percent(30, "n_repeat_words", "n_words"),
    "symbols": _above_percent(10, "n_symbols", "n_words"),
    "repeated_lines": _above_percent(50, "n_dup_lines", "n_lines"),
    "shouting": _above_percent(60, "n_capitals", "n_letters"),
    "stutter": _above_percent(30, "n_stutters", "n_words"),
    "short_words": _below_percent(200, "word_chars", "n_words"),
    "long_words": _above_percent(1500, "word_chars", "n_words"),
    "few_letters": _below_percent(40, "n_letters", "word_chars"),
    "some_repeated_lines": _above_percent(30, "n_dup_lines", "n_lines"),
    "unfinished_lines": _below_percent(12, "n_sentence_lines", "n_lines"),
    "too_long": lambda measured: measured["n_words"] > 100_000,
}


def build_rule_mask(rules: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(name) for name in set(rules))


_LENGTH_AND_REPETITION_RULES = ["too_short", "repeated_passages"]
_NOISE_RULES = [
    "symbols",
    "repeated_lines",
    "shouting",
    "stutter",
    "short_words",
    "long_words",
    "few_letters",
]

# The rules that each policy version enforces. Published versions must not be changed.
POLICIES = {
    "v1": build_rule_mask(_LENGTH_AND_REPETITION_RULES),
    "v2": build_rule_mask([*_LENGTH_AND_REPETITION_RULES, *_NOISE_RULES]),
    "v3": build_rule_mask(
        [
            *_LENGTH_AND_REPETITION_RULES,
            *_NOISE_RULES,
            "some_repeated_lines",
            "unfinished_lines",
            "too_long",
        ]
    ),
}
DEFAULT_POLICY = "v2"


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by sliding windows that occur more than once in the text."""

    def get_window(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window.words.isin(
                *(get(sorted_windows, index + offset).words for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def count_words_until_next(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(WINDOW_WORDS))

        return total(transform(starts, count_words_until_next))

    def count_repeated_words(windows: Column) -> Column:
        indexed_windows = transform(
            windows, lambda w, i: struct(w.alias("words"), i.alias("start"))
        )
        # Most texts have no duplicate windows, so check first to avoid the sort.
        has_duplicates = size(array_distinct(windows)) < size(windows)
        return when(
            has_duplicates,
            let(
                let(sort_array(indexed_windows), find_duplicate_starts),
                count_covered_words,
            ),
        )

    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    repeated_count = when(
        size(words) > WINDOW_WORDS,
        let(transform(starts, get_window), count_repeated_words),
    )
    return coalesce(repeated_count, lit(0))


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the counts used by the rules. Blank lines are not counted."""

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_window_words(words),
            "n_lines": size(lines),
            "n_sentence_lines": regexp_count(
                text, lit(r"""(?md)[.!?"'][\x20\t\r]*+$""")
            ),
            "n_letters": length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def failure_bits(measured: Column) -> Column:
    bits = (
        shiftleft(rule(measured).cast("bigint"), bit)
        for bit, rule in enumerate(RULES.values())
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def evaluate_rules(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, the :func:`compute_text_metrics` counts and the ``failures`` bitmask.

    Runs without a shuffle and returns one row per input row, including rows with a NULL or
    duplicate ``doc_id``. Metrics cover the full text. A NULL or empty text has all-zero counts and
    fails only ``too_short``. A ratio equal to its threshold passes. Other columns are ignored, and
    empty input returns no rows.
    """
    metrics_df = with_columns_no_pushdown(
        select_id_and_text(documents), measured=compute_text_metrics(col("text"))
    )
    failures = failure_bits(col("measured")).alias("failures")
    return metrics_df.select("doc_id", "measured.*", failures)


def passes_policy(failures: Column, policy: int) -> Column:
    return failures.bitwiseAND(policy) == 0


def rule_names(bitmask: Column) -> Column:
    """Return the names of the rules whose bits are set."""
    return F.filter(lit(list(RULES)), lambda _, bit: getbit(bitmask, bit) == 1)


def apply_policy(
    rule_results: DataFrame, policy: int = POLICIES[DEFAULT_POLICY]
) -> DataFrame:
    """Add a ``kept`` flag and ``sole_failure``, the rule name if exactly one enforced rule fails."""
    enforced_failures = col("failures").bitwiseAND(policy)
    sole_failure = when(
        bit_count(enforced_failures) == 1, rule_names(enforced_failures)[0]
    )
    return rule_results.withColumns(
        {"kept": enforced_failures == 0, "sole_failure": sole_failure}
    )


def compute_rule_ablations(
    rule_results: DataFrame, policies: Mapping[str, int] = POLICIES
) -> DataFrame:
    """Measure the impact of each ``rule`` within each ``policy``. Empty input returns no rows.

    ``failed`` counts the documents that fail the rule. ``regained`` and ``regained_words`` count
    the additional documents and words kept without it. ``always_with`` and ``ever_with`` are
    bitmasks of the policy's other rules failed by all and by any of the failing documents. The
    input is first aggregated to one row per failure bitmask, so all further work is independent
    of its size.
    """
    failure_counts_df = rule_results.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        struct(
            lit(version).alias("policy"),
            lit(rule).alias("rule"),
            lit(bit).alias("bit"),
            lit(policy & ~(1 << bit)).cast("bigint").alias("others"),
        )
        for version, policy in policies.items()
        for bit, rule in enumerate(RULES)
        if policy >> bit & 1
    ]
    fails_rule = getbit("failures", "bit") == 1
    other_failures = col("failures").bitwiseAND(col("others"))

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        failure_counts_df.select("*", inline(array(ablations)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("documents", fails_rule).alias("failed"),
            sum_if("documents", fails_rule & (other_failures == 0)).alias("regained"),
            sum_if("words", fails_rule & (other_failures == 0)).alias("regained_words"),
            bit_and(when(fails_rule, other_failures)).alias("always_with"),
            bit_or(when(fails_rule, other_failures)).alias("ever_with"),
        )
    )


def filter_by_policy(
    documents: DataFrame, policy: int = POLICIES[DEFAULT_POLICY]
) -> DataFrame:
    """Keep the rows that pass every rule in the policy, preserving all columns."""
    return filter_without_pushdown(
        documents,
        passes_policy(let(compute_text_metrics(text_or_empty()), failure_bits), policy),
    )
