import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from railwait.llm.corpus import PIECE_MODEL, tokenizer_path
from railwait.llm.gumbel_search import log_inclusion, sample_top_k
from railwait.llm.lattice import Lattice, PieceModel
from railwait.llm.segmentation import decode_pieces, sample_segmentations
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import physical_plan, collect_sorted_rows, table

MODEL_FILE = tokenizer_path(PIECE_MODEL)
ALPHA = 0.1


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=MODEL_FILE)


@pytest.fixture(scope="module")
def model(library) -> PieceModel:
    return PieceModel(library.serialized_model_proto())


def enumerate_segmentations(library, model, text: str) -> dict[tuple, float]:
    """Recursively enumerate all segmentations of the text and map each to its probability."""

    def segment(suffix: str) -> list[tuple]:
        prefixes = [
            (length, library.piece_to_id(suffix[:length]))
            for length in range(1, len(suffix) + 1)
        ]
        paths = [
            (piece_id, *tail)
            for length, piece_id in prefixes
            if piece_id
            for tail in segment(suffix[length:])
        ]
        return paths if suffix else [()]

    paths = segment(library.normalize(text))
    weights = [
        math.exp(ALPHA * model.log_probabilities[list(path)].sum()) for path in paths
    ]
    return {path: weight / sum(weights) for path, weight in zip(paths, weights)}


def test_k_above_segmentation_count_returns_each_segmentation_once(library, model):
    expected = enumerate_segmentations(library, model, "the cat")
    samples, threshold = sample_top_k(
        Lattice(model, ["the cat"], ALPHA), [5], len(expected) + 2
    )
    actual = {
        tuple(s.ids.values): math.exp(s.log_probability[0])
        for s in samples
        if s.has_one[0]
    }
    scores = [sample.perturbed_score[0] for sample in samples]

    assert sum(sample.has_one[0] for sample in samples) == len(expected)
    assert actual == pytest.approx(expected)
    assert scores == sorted(scores, reverse=True) and threshold[0] == -math.inf


def test_sample_frequencies_match_sampling_without_replacement(library, model):
    expected = enumerate_segmentations(library, model, "to be")
    trials = 20_000
    samples, threshold = sample_top_k(
        Lattice(model, ["to be"] * trials, ALPHA), [*range(trials)], 2
    )
    first_draws, second_draws = (
        [tuple(row) for row in sample.ids.rows()] for sample in samples
    )
    first_counts = Counter(first_draws)
    second_counts = Counter(second_draws)
    estimated_probs = defaultdict(float)
    for paths, sample in zip((first_draws, second_draws), samples):
        weights = np.exp(
            sample.log_probability - log_inclusion(sample.log_probability, threshold)
        )
        for path, weight in zip(paths, weights):
            estimated_probs[path] += weight / trials

    for path, prob in expected.items():
        second_draw_prob = sum(
            p * prob / (1 - p)
            for other_path, p in expected.items()
            if other_path != path
        )
        assert first_counts[path] / trials == pytest.approx(prob, abs=0.012)
        assert second_counts[path] / trials == pytest.approx(
            second_draw_prob, abs=0.012
        )
        assert estimated_probs[path] == pytest.approx(prob, abs=0.015)


def test_edge_case_rows_produce_distinct_samples_that_round_trip(library):
    samples_df = sample_segmentations(documents(EDGE_CASE_ROWS), MODEL_FILE)
    texts = dict(EDGE_CASE_ROWS)
    samples_by_id = defaultdict(list)
    for row in decode_pieces(samples_df, MODEL_FILE).collect():
        assert row.text == library.decode(row.ids) == (texts[row.doc_id] or "")
        assert (
            row.round_trips and row.log_probability <= 1e-9 and row.log_inclusion <= 0
        )
        samples_by_id[row.doc_id].append(tuple(row.ids))

    assert samples_by_id.pop(1) == samples_by_id.pop(2) == [()]
    assert len(set(samples_by_id.pop(3))) == 2 and len(samples_by_id[6]) == 6
    assert {
        doc_id: len(set(samples)) for doc_id, samples in samples_by_id.items()
    } == dict.fromkeys(samples_by_id, 3)
    assert "Exchange" not in physical_plan(samples_df)


def test_samples_depend_on_doc_id_and_seed_but_not_partitioning():
    rows = [(doc_id, generate_prose(80, doc_id % 3)) for doc_id in range(12)]
    single_partition_df = sample_segmentations(documents(rows).coalesce(1), MODEL_FILE)
    repartitioned_df = sample_segmentations(
        documents(rows[::-1]).repartition(5), MODEL_FILE
    )
    reseeded_df = sample_segmentations(documents(rows), MODEL_FILE, seed=1)

    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        repartitioned_df
    )
    assert (
        single_partition_df.union(reseeded_df).select("ids").distinct().count()
        == 2 * 12 * 3
    )


def test_decoding_matches_sentencepiece_and_handles_nulls(library):
    ids = library.encode("  Two spaces, a\ttab and 😀")
    rows = [
        (1, ids),
        (2, [1, *ids, 2]),
        (3, None),
        (4, []),
        (5, [ids[1], None]),
        (6, [200]),
    ]
    decoded_df = decode_pieces(table(rows, "doc_id int, ids array<int>"), MODEL_FILE)
    expected = [library.decode(ids)] * 2 + [None, "", library.decode(ids[1:2]), "�"]
    assert [row.text for row in decoded_df.orderBy("doc_id").collect()] == expected


def test_literal_whitespace_marker_is_reported_as_round_trip_failure():
    samples_df = sample_segmentations(documents([(1, "a▁b")]), MODEL_FILE)
    assert {row.round_trips for row in samples_df.collect()} == {False}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(rows):
    assert sample_segmentations(documents(rows), MODEL_FILE).count() == len(rows)
