import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railwait.llm.corpus import TOKENIZER, tokenizer_path
from railwait.llm.packing import (
    pack_best_fit,
    pack_pieces,
    assemble_sequences,
    tokenize_into_pieces,
)
from tests.llm.brute_force import assert_gapless
from tests.llm.texts import EDGE_CASE_ROWS, documents, token_ids
from tests.support import assert_rows, table

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


@settings(deadline=None, derandomize=True)
@given(st.integers(1, 40), st.lists(st.integers(0, 1000), max_size=80))
def test_best_fit_selects_fullest_sequence_with_capacity(capacity, numbers):
    lengths = [1 + number % capacity for number in numbers]
    sequence_sizes = Counter()
    for length, (sequence_id, offset) in zip(
        lengths, pack_best_fit(lengths, capacity), strict=True
    ):
        best_fit_size = max(
            (size for size in sequence_sizes.values() if size + length <= capacity),
            default=0,
        )
        assert offset == sequence_sizes[sequence_id] == best_fit_size
        sequence_sizes[sequence_id] += length


def test_packing_matches_hand_computed_placements():
    pieces_df = table(
        [(n, 0, length) for n, length in enumerate([2, 5, 4, 7, 1, 3, 8, 5])],
        PIECES_SCHEMA,
    )
    placements = [(0, 8), (2, 0), (3, 0), (1, 0), (3, 4), (1, 7), (0, 0), (2, 5)]
    packed_df = pack_pieces(pack_pieces(pieces_df, 20), 10).select(
        "doc_id", "sequence_id", "offset"
    )
    assert_rows(packed_df, [(n, *placement) for n, placement in enumerate(placements)])


def test_grouped_packing_has_low_overhead_with_identical_doc_ids():
    rng = random.Random(1)
    lengths = [min(200, 1 + int(rng.expovariate(1 / 50))) for _ in range(5_000)]
    packed_rows = pack_pieces(
        table([(1, 0, n) for n in lengths], PIECES_SCHEMA), 200, 1_000
    ).collect()

    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert len({row.sequence_id >> 32 for row in packed_rows}) == 5
    assert assert_gapless(packed_rows, 200) <= math.ceil(sum(lengths) / 200) + 5


def test_edge_case_rows_round_trip_through_packed_sequences():
    rows = [*EDGE_CASE_ROWS, (20, "a " * 2047), (21, "a " * 2048)]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(rows), tokenizer_path(TOKENIZER))
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter()
    for row in packed_df.collect():
        sequence = sequences[row.sequence_id]
        ids = np.frombuffer(sequence.ids, "<u4")[row.offset : row.offset + row.length]
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)
        actual[row.doc_id, row.piece, row.start, *ids.tolist()] += 1

    tokenized_docs = [(doc_id, [*token_ids(text), 0]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start // 2048, start, *ids[start : start + 2048])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 2048)
    )
    assert_gapless(packed_df.collect(), 2048)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        list(pack_best_fit([length], 10))


def test_empty_input_returns_no_pieces():
    assert pack_pieces(
        tokenize_into_pieces(documents([]), tokenizer_path(TOKENIZER))
    ).isEmpty()
