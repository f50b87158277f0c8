import random

import numpy as np
import pytest

from railwait.llm import text_dedup
from railwait.llm.arrays import Ragged, splitmix64, lengths_to_offsets
from railwait.llm.superminhash import compute_band_keys, compute_signatures
from railwait.llm.text_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_texts,
)
from tests.llm.brute_force import cluster_duplicate_texts
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    generate_prose,
    words,
)
from tests.support import assert_rows


def to_ragged(rows: list[np.ndarray]) -> Ragged:
    return Ragged(np.concatenate(rows), lengths_to_offsets([len(row) for row in rows]))


def make_overlapping_pairs(
    n_pairs: int, n_shared: int, n_unique: int
) -> tuple[Ragged, Ragged]:
    elements = splitmix64(
        np.arange(n_pairs * (n_shared + 2 * n_unique), dtype=np.uint64)
    ).reshape(n_pairs, -1)
    return to_ragged(list(elements[:, n_unique:])), to_ragged(
        list(elements[:, :-n_unique])
    )


def test_early_stopping_matches_full_permutation_signature():
    size, rng = 24, np.random.default_rng(1)
    rows = [
        rng.integers(2**63, size=count, dtype=np.uint64) for count in (1, 2, 0, 30, 400)
    ]
    for row, actual in zip(rows, compute_signatures(to_ragged(rows), size)):
        expected = [2**63 - 1] * size
        for state in row[:, None]:
            permutation = list(range(size))
            for rank in range(size):
                state = splitmix64(state)
                high, low = divmod(int(state[0]), 2**32)
                swap_index = rank + high * (size - rank) // 2**32
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                expected[permutation[rank]] = min(
                    expected[permutation[rank]], rank * 2**32 + low
                )
        assert actual.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    left, right = (
        compute_signatures(sets, 128) for sets in make_overlapping_pairs(2_000, 30, 15)
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


@pytest.mark.parametrize("own", [1, 40])
def test_pairs_at_similarity_threshold_share_an_lsh_bucket(own):
    config = SimilarityConfig()
    left, right = (
        compute_band_keys(
            compute_signatures(sets, config.bands * config.slots_per_band), config.bands
        )
        for sets in make_overlapping_pairs(1_500, 8 * own, own)
    )
    assert (left == right).any(axis=1).all()


def apply_random_edits(
    original: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    edited = list(original)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"edit{rng.randrange(10**6)}"
    return edited


@pytest.mark.parametrize(
    "rule", [SimilarityConfig(width=4), SimilarityConfig(tile_shingles=17_000)]
)
def test_components_match_brute_force(rule):
    rng = random.Random(1)
    texts = [words(100, "copied")] * 40 + [words(50, n) for n in range(30)]
    texts += [
        apply_random_edits(words(200, "crowd"), rng.randrange(1, 7), rng)
        for _ in range(90)
    ]
    texts += [words(80, "passage") + words(rng.randrange(5, 25), n) for n in range(40)]
    texts.append(words(150, "chain"))
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    assert_rows(
        find_near_duplicate_texts(documents(rows), rule),
        cluster_duplicate_texts(rows, rule.width),
    )


def test_finds_duplicate_pair_when_all_bucket_leaders_are_dissimilar():
    prefix = words(400, "core")
    dissimilar_rows = [(n, " ".join(prefix + words(110, n))) for n in range(150)]
    rows = [*dissimilar_rows, (500, " ".join(prefix)), (501, " ".join(prefix[:-3]))]
    result_df = find_near_duplicate_texts(
        documents(rows), SimilarityConfig(bands=4, tile_shingles=25_000)
    )
    assert_rows(
        result_df.where("NOT kept").select("doc_id", "component_id"), [(501, 500)]
    )


def test_finds_near_duplicate_of_repeated_row_in_large_bucket():
    prefix = words(400, "core")
    suffix = words(110, "ending")
    dissimilar_rows = [(n, " ".join(prefix + words(110, n))) for n in range(150)]
    repeated_rows = [(500, " ".join(prefix + suffix))] * 2
    rows = [*dissimilar_rows, *repeated_rows, (501, " ".join(prefix + suffix[:-3]))]
    config = SimilarityConfig(bands=1, slots_per_band=1, tile_shingles=25_000)
    result_df = find_near_duplicate_texts(documents(rows), config)
    assert_rows(
        result_df.where("NOT kept").select("doc_id", "component_id"), [(501, 500)]
    )


@pytest.fixture
def places(monkeypatch) -> list[int]:
    """Record the number of text-to-tile assignments in each call to `_confirmed_links`."""

    def spy_confirmed_links(tiles_df, *args):
        counts.append(tiles_df.count())
        return original_confirmed_links(tiles_df, *args)

    counts = []
    original_confirmed_links = text_dedup._confirmed_links
    monkeypatch.setattr(text_dedup, "_confirmed_links", spy_confirmed_links)
    return counts


def test_shared_passage_does_not_cause_quadratic_work(places):
    rows = [(n, " ".join(words(85, "passage") + words(15, n))) for n in range(2_000)]
    result_df = find_near_duplicate_texts(
        documents(rows), SimilarityConfig(tile_shingles=32_000)
    )
    assert result_df.where("kept").count() == len(rows)
    assert max(places) < 40 * len(rows)


def test_near_duplicates_with_shared_passage_do_not_cause_quadratic_work(places):
    texts = (
        [*words(85, "passage"), *words(15, n // 2), f"copy{n}"] for n in range(2_000)
    )
    rows = list(enumerate(map(" ".join, texts)))
    result_df = find_near_duplicate_texts(
        documents(rows), SimilarityConfig(tile_shingles=32_000)
    )
    assert_rows(
        result_df.select("doc_id", "component_id"), [(n, n - n % 2) for n, _ in rows]
    )
    assert max(places) < 40 * len(rows)


@pytest.mark.parametrize("endings", [(15, 15), (0, 28)])
def test_large_clusters_just_below_similarity_threshold_skip_pairwise_comparison(
    places, endings
):
    passage = words(85, "passage")
    suffixes = [words(size, n) for n, size in enumerate(endings)]
    rows = [
        (n, " ".join([*passage, *suffixes[n % 2], f"copy{n}"])) for n in range(2_000)
    ]
    result_df = find_near_duplicate_texts(
        documents(rows), SimilarityConfig(tile_shingles=32_000)
    )
    assert_rows(
        result_df.select("doc_id", "component_id"), [(n, n % 2) for n, _ in rows]
    )
    assert max(places) < 40 * len(rows)


def test_compares_large_cluster_with_outliers_once_across_bands(places):
    rng = random.Random(1)
    original = words(100, "original")
    outliers = [apply_random_edits(original, 4, rng) for _ in range(12)]
    # Each bridge text is halfway between the cluster and an outlier too dissimilar to match any leader.
    bridge_texts = [outlier[:50] + original[50:] for outlier in outliers]
    texts = [*([*original, f"copy{n}"] for n in range(600)), *outliers, *bridge_texts]
    rows = list(enumerate(map(" ".join, texts)))
    result_df = find_near_duplicate_texts(
        documents(rows), SimilarityConfig(tile_shingles=48_000)
    )
    assert_rows(result_df, cluster_duplicate_texts(rows, 5))
    assert places[-1] < 3 * len(rows)


def test_handles_edge_case_rows_and_similarity_at_threshold():
    base_words = words(13, "limit")
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (20, "oNE"),
            (21, "one two"),
            (22, "ONE\n\ttwo "),
            (23, "É"),
            (24, "é"),
            (25, None),
        ],
        *[
            (26, " ".join(base_words)),
            (27, " ".join(base_words[:11])),
            (28, " ".join(base_words[3:])),
        ],
        *[
            (29, generate_prose(60_000, "very long") + " More."),
            (30, generate_prose(40, "no id")),
        ],
    ]
    expected = cluster_duplicate_texts(rows, 4)
    assert {row[0]: row[2] for row in expected if not row[3]} == {
        20: 4,
        22: 21,
        27: 26,
        2**62: 29,
    }
    assert_rows(
        find_near_duplicate_texts(documents(rows), SimilarityConfig(width=4)), expected
    )


def test_deduplication_keeps_one_full_row_per_cluster():
    docs_df = documents(
        [*EDGE_CASE_ROWS, (50, generate_prose(60, "repeated row").upper())]
    )
    expected = {tuple(row) for row in docs_df.collect() if row.doc_id != 50}
    assert_same_rows(drop_near_duplicates(docs_df), list(expected))


def test_empty_input_returns_no_rows():
    assert drop_near_duplicates(documents([])).isEmpty()
