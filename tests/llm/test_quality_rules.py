import random
import re
from functools import reduce
from operator import and_, or_

from pyspark.sql.functions import col

from railwait.llm import quality_rules as rules
from tests.llm.brute_force import compute_text_counts
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    generate_prose,
    words,
)
from tests.support import assert_rows, physical_plan, table

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_text_counts_match_reference():
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "a\n", "\n", "<é> ", "\r\n"]
    rows = [
        (100 + n, "".join(rng.choices(fragments, k=rng.randrange(90))))
        for n in range(150)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (10, "a " * 8),
        (11, "a " * 9),
        (12, "so it goes " * 20_000),
    ]
    ledger_df = rules.evaluate_rules(documents(rows))
    assert_rows(
        ledger_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *compute_text_counts(text)) for doc_id, text in rows],
    )


def test_each_quality_defect_sets_its_own_failure_bit():
    clean_text = generate_prose(300, 1)
    # Each text has one deliberate defect and is keyed by the rule it should fail.
    low_quality_texts = {
        "too_short": generate_prose(19, 1),
        "repeated_passages": f"{clean_text} {generate_prose(90, 2)} and {generate_prose(90, 2)}".replace(
            "\n", " "
        ),
        "symbols": clean_text.replace(" ", " | "),
        "repeated_lines": clean_text
        + "".join(f"\nAgain.\nNo {n}.\nAgain.\nAgain." for n in range(9)),
        "shouting": clean_text.upper(),
        "stutter": " ".join(f"{word} {word}" for word in words(50, 1)) + ".",
        "short_words": " ".join(word[0] for word in words(50, 1)) + ".",
        "long_words": " ".join(word * 5 for word in words(50, 1)) + ".",
        "few_letters": " ".join(map(str, range(100, 150))) + ".",
        "unfinished_lines": clean_text.replace(".", ""),
    }
    ledger_df = rules.evaluate_rules(
        documents(enumerate([clean_text, None, *low_quality_texts.values()]))
    )
    rule_names_df = ledger_df.orderBy("doc_id").select(
        rules.rule_names(col("failures"))
    )
    failed_rules = [
        set(names) - {"some_repeated_lines"} for (names,) in rule_names_df.collect()
    ]
    assert failed_rules == [
        set(),
        {"too_short"},
        *({name} for name in low_quality_texts),
    ]


def test_ratio_equal_to_threshold_passes():
    repeated_words = [*words(15, "twice"), "between", *words(15, "twice")]
    rows = [
        (n_words, " ".join(repeated_words + words(n_words - 31, 1)))
        for n_words in (99, 100)
    ]
    result_df = rules.apply_policy(
        rules.evaluate_rules(documents([*rows, (20, generate_prose(20, 1))]))
    )
    assert_rows(
        result_df.select("doc_id", "kept", "sole_failure"),
        [(20, True, None), (99, False, "repeated_passages"), (100, True, None)],
    )


def test_ablations_match_applying_each_policy_without_the_rule():
    rng = random.Random(2)
    ledger = [(rng.getrandbits(12) & rng.getrandbits(12) & ~8, n) for n in range(400)]
    expected = []
    for version, policy in rules.POLICIES.items():
        for bit, rule in enumerate(rules.RULES):
            ablated_policy = policy & ~(1 << bit)
            failed_rows = [
                (mask & ablated_policy, n_words)
                for mask, n_words in ledger
                if mask >> bit & 1
            ]
            recovered_word_counts = [
                n_words for mask, n_words in failed_rows if not mask
            ]
            co_failure_masks = [
                reduce(op, dict(failed_rows)) if failed_rows else None
                for op in (and_, or_)
            ]
            if policy >> bit & 1:
                counts = (
                    len(failed_rows),
                    len(recovered_word_counts),
                    sum(recovered_word_counts),
                )
                expected.append((version, rule, *counts, *co_failure_masks))
    assert_rows(
        rules.compute_rule_ablations(table(ledger, "failures bigint, n_words bigint")),
        expected,
    )


def test_filter_returns_full_rows_without_python_udfs_or_shuffle():
    docs_df = documents(EDGE_CASE_ROWS)
    filtered_df = rules.filter_by_policy(docs_df)
    assert_same_rows(
        filtered_df,
        [tuple(row) for row in docs_df.collect() if row.doc_id in (6, None, 2**62)],
    )
    assert not re.search("Exchange|Python|Arrow", physical_plan(filtered_df))


def test_empty_input_returns_empty_ledger():
    ledger_df = rules.evaluate_rules(documents([]))
    assert ledger_df.isEmpty() and rules.compute_rule_ablations(ledger_df).isEmpty()
