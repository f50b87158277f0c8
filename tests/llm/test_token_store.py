import numpy as np
import pyarrow.parquet as pq
import pytest

from railwait.llm import token_store
from railwait.llm.corpus import TOKENIZER, tokenizer_path
from railwait.llm.wavelet import WaveletMatrix
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_prose, token_ids
from tests.support import assert_rows

ROWS = EDGE_CASE_ROWS + [(500 - n, generate_prose(5 * n, n)) for n in range(60)]


@pytest.mark.parametrize("length", [0, 1, 63, 512, 513, 3_000])
@pytest.mark.parametrize("symbols", [1, 2, 256, 70_000])
def test_access_rank_and_select_match_reference_array(length, symbols):
    ids = 3 * np.random.default_rng(length).integers(
        symbols, size=length, dtype=np.uint32
    )
    matrix = WaveletMatrix.from_fields(WaveletMatrix.build(ids).to_fields())

    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in [1, 10**6, *ids[:3].tolist(), *ids[-1:].tolist()]:
        positions = np.flatnonzero(ids == token)
        assert matrix.rank(token, np.arange(length + 1)).tolist() == [
            0,
            *np.cumsum(ids == token),
        ]
        assert (
            matrix.select(token, np.arange(matrix.count(token))).tolist()
            == positions.tolist()
        )


def test_supports_alphabet_wider_than_16_bits():
    ids = np.random.default_rng(1).permutation(70_000).astype(np.uint32)
    assert np.array_equal(WaveletMatrix.build(ids).tokens(), ids)


@pytest.fixture(scope="module")
def store(tmp_path_factory) -> str:
    path = f"{tmp_path_factory.mktemp('tokens')}/shards"
    token_store.write_token_shards(
        documents(ROWS), path, tokenizer_path(TOKENIZER), 1, 1_000
    )
    return path


@pytest.fixture(scope="module")
def stream() -> list[tuple]:
    """Return the expected token stream as ordered (doc_id, offset in document, token) tuples."""
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0]))
    return [
        (doc_id, *entry)
        for doc_id, text in sorted_rows
        for entry in enumerate([*token_ids(text), 1])
    ]


def test_documents_round_trip_in_doc_id_order(spark, store, stream):
    actual = []
    for row in token_store.read_token_shards(spark, store).orderBy("start").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, row.n_tokens) == (len(actual), len(ids))
        actual += [(row.doc_id, *entry) for entry in enumerate(ids)]
    assert actual == stream


def test_each_file_contains_one_shard_within_token_limit(spark, store):
    files = [
        uri.removeprefix("file:") for uri in spark.read.parquet(store).inputFiles()
    ]
    assert len(files) > 20
    for [shard] in (pq.read_table(file).to_pylist() for file in files):
        assert shard["n_tokens"] <= 1_000 or len(shard["doc_ids"]) == 1
        assert WaveletMatrix.from_fields(shard).count(1) == len(shard["doc_ids"])


def test_lookups_match_reference_stream(spark, store, stream):
    tokens = [token for *_, token in stream]
    frequent_token = max(tokens[:50], key=tokens.count)
    positions = [0, 999, 1_000, len(tokens) - 1]

    result_df = token_store.get_tokens_at(spark, store, [-1, *positions, len(tokens)])
    assert_rows(result_df, [(position, tokens[position]) for position in positions])
    result_df = token_store.count_tokens(spark, store, [1, frequent_token, 10**6])
    assert_rows(
        result_df,
        [(1, len(ROWS)), (frequent_token, tokens.count(frequent_token)), (10**6, 0)],
    )
    result_df = token_store.find_token(spark, store, frequent_token)
    assert_rows(
        result_df,
        [
            (*row[:2], position)
            for position, row in enumerate(stream)
            if row[2] == frequent_token
        ],
    )


def test_empty_input_writes_empty_store(spark, tmp_path):
    token_store.write_token_shards(
        documents([]), f"{tmp_path}/s", tokenizer_path(TOKENIZER)
    )
    assert token_store.read_token_shards(spark, f"{tmp_path}/s").isEmpty()
