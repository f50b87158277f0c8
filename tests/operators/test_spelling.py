import random

from railwait.operators.spelling import MAX_EDITS, fuzzy_match
from tests.support import assert_rows, table

LETTERS = "ab é\U0001f687"


def edit_distance(source: str, target: str) -> int:
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def misspelt(text: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(5)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos] + rng.choice(["", "", *LETTERS]) + text[pos + rng.randrange(2) :]
        )
    return text


def test_finds_all_pairs_within_max_edit_distance():
    rng = random.Random(6)
    names = sorted(
        {"".join(rng.choices(LETTERS, k=length)) for length in [*range(30), 70] * 2}
    )
    spellings = sorted({misspelt(name, rng) for name in names * 6})
    distances = [
        (spelling, name, edit_distance(spelling, name))
        for spelling in spellings
        for name in names
    ]

    matches_df = fuzzy_match(
        table(zip(spellings), "spelling string"), table(zip(names), "name string")
    )
    assert_rows(matches_df, [pair for pair in distances if pair[2] <= MAX_EDITS])
