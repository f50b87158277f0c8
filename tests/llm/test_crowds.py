import random
from itertools import combinations

import pytest

from railwait.llm.crowds import CandidatePruner
from tests.llm.texts import DOCUMENTS_SCHEMA
from tests.support import table

MEMBERS_SCHEMA = "bucket bigint, doc_id bigint, component bigint, side bigint, n_shingles bigint, rows int"


def make_word_set(prefix: object, count: int) -> set[str]:
    return {f"{prefix}-{index}" for index in range(count)}


def get_sides_after_pruning(
    members: list[tuple[int, set[str]]], work_dir, *steps
) -> dict[int, int]:
    """Prune one bucket of (component, word set) pairs and map each remaining doc_id to its `side`."""
    docs_df = table(
        [(i, " ".join(words)) for i, (_, words) in enumerate(members)], DOCUMENTS_SCHEMA
    )
    rows = [
        (0, i, component, component, len(words), 1)
        for i, (component, words) in enumerate(members)
    ]
    pruner = CandidatePruner(docs_df, 1, 80, 10, str(work_dir))
    candidates_df = table(rows, MEMBERS_SCHEMA)
    for step in steps:
        candidates_df = step(pruner, candidates_df)
    return dict(candidates_df.select("doc_id", "side").collect())


@pytest.mark.parametrize("seed", range(3))
def test_pruning_preserves_all_similar_pairs_across_components(tmp_path, seed):
    rng = random.Random(seed)
    members = []
    for component, size in enumerate([40, 30, 20, 10, 9, 2, 2, 1, 1, 1]):
        for _ in range(size):
            overlap_words = make_word_set(rng.randrange(10), rng.choice([0, 0, 0, 3]))
            own_words = make_word_set(component, rng.randint(4, 14)) | make_word_set(
                rng.random(), rng.randint(0, 3)
            )
            members.append(
                (component, make_word_set("passage", 40) | own_words | overlap_words)
            )
    members += [
        (10 + i, make_word_set("passage", 40) | make_word_set(i, 14)) for i in range(2)
    ]
    similar_pairs = [
        (i, j)
        for (i, (component_a, words_a)), (j, (component_b, words_b)) in combinations(
            enumerate(members), 2
        )
        if component_a != component_b
        and 100 * len(words_a & words_b) >= 80 * len(words_a | words_b)
    ]
    sides = get_sides_after_pruning(
        members, tmp_path, CandidatePruner.by_text, CandidatePruner.by_component
    )
    assert similar_pairs and all(sides[i] != sides[j] for i, j in similar_pairs)
    assert len(sides) < len(members)
    assert any(side != members[i][0] for i, side in sides.items())


def test_large_components_share_side_despite_singleton_overlapping_both(tmp_path):
    word_sets = [
        make_word_set("passage", 40) | make_word_set(component, 6)
        for component in range(2)
    ]
    members = (
        [(0, word_sets[0])] * 12
        + [(1, word_sets[1])] * 15
        + [(2, word_sets[0] | word_sets[1])]
    )
    assert get_sides_after_pruning(
        members, tmp_path, CandidatePruner.by_component
    ) == dict(enumerate([1] * 27 + [2]))


def test_large_components_exactly_at_jaccard_threshold_keep_separate_sides(tmp_path):
    word_sets = [
        make_word_set("passage", 40) | make_word_set(component, 5)
        for component in range(2)
    ]
    members = [(0, word_sets[0])] * 12 + [(1, word_sets[1])] * 15
    sides = get_sides_after_pruning(members, tmp_path, CandidatePruner.by_component)
    assert sides == dict(enumerate([0] * 12 + [1] * 15))
