"""Test the named queries on the sample corpus against Python references or held-out labels."""

import hashlib
import math
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from railwait.catalog import get_public_functions
from railwait.llm import __main__ as command_line
from railwait.llm import queries
from railwait.llm.secret_scan import GENERIC_RULES
from tests.llm.brute_force import (
    REFERENCE_PII_RULES,
    assert_gapless,
    compute_text_counts,
    find_pii_spans,
    scan_without_index,
    cluster_duplicate_texts,
    cluster_duplicate_vectors,
)
from tests.llm.texts import token_ids
from tests.support import assert_rows, collect_sorted_rows, write_rows


def read(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return sorted(zip(*arrow_table.to_pydict().values()))


@pytest.fixture(scope="module")
def corpus(sample_data) -> list[tuple]:
    return read(sample_data, "documents", "doc_id", "text")


def report(spans: str, kinds) -> tuple:
    return (
        *(spans.count(f"{kind}:") for kind in kinds),
        hashlib.sha256(spans.encode()).hexdigest(),
    )


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_sampled_segmentations(spark, sample_data, corpus):
    result_df = queries.sampled_segmentations(spark, sample_data)
    expected = [
        (doc_id, sample_index, True)
        for doc_id, _ in corpus
        for sample_index in range(3)
    ]
    assert_rows(result_df.select("doc_id", "sample", "round_trips"), expected)


def test_quality_ledger(spark, sample_data, corpus):
    result_df = queries.quality_ledger(spark, sample_data)
    counts = [(doc_id, *compute_text_counts(text)) for doc_id, text in corpus]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in counts]
    assert_rows(result_df.select(result_df.columns[:7]), expected)

    kept_by_id = dict(
        collect_sorted_rows(result_df.where("NOT base_failed").select("doc_id", "kept"))
    )
    labels = read(sample_data, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                kept_by_id[doc_id] == quality
                for doc_id, quality in labels
                if doc_id in kept_by_id
            ]
        )
        > 0.99
    )
    assert result_df.where("base_failed AND kept").isEmpty()


def test_secret_spans(spark, sample_data, corpus):
    kinds = [rule.kind for rule in GENERIC_RULES]
    expected = [
        (
            doc_id,
            *report(scan_without_index(text, GENERIC_RULES), kinds),
            scan_without_index(text),
        )
        for doc_id, text in corpus
    ]
    assert_rows(queries.secret_spans(spark, sample_data), expected)


def test_personal_data_spans(spark, sample_data, corpus):
    spans_by_id = {
        doc_id: ",".join("%s:%d:%d" % span for span in find_pii_spans(text))
        for doc_id, text in corpus
    }
    expected = [
        (doc_id, *report(spans, REFERENCE_PII_RULES))
        for doc_id, spans in spans_by_id.items()
    ]
    assert_rows(queries.personal_data_spans(spark, sample_data).drop("spans"), expected)


def test_embedding_duplicates(spark, sample_data):
    vectors = read(sample_data, "embeddings", "vec_id", "embedding", "label")
    expected = cluster_duplicate_vectors(vectors)
    assert_rows(queries.embedding_duplicates(spark, sample_data), expected)


def test_document_shards(spark, sample_data, corpus):
    expected = [(doc_id, 1, 0, "", 8 + len(text.encode())) for doc_id, text in corpus]
    assert_rows(queries.document_shards(spark, sample_data), expected)


def test_packed_pieces(spark, sample_data, corpus):
    result_df = queries.packed_pieces(spark, sample_data)
    expected = []
    for doc_id, text in corpus:
        ids = [*token_ids(text), 0]
        pieces = enumerate(
            ids[start : start + 2048] for start in range(0, len(ids), 2048)
        )
        expected += [
            (doc_id, n, 2048 * n, len(piece), checksum(piece)) for n, piece in pieces
        ]

    assert_rows(result_df.drop("sequence_id", "offset"), expected)
    min_sequences = math.ceil(sum(row[3] for row in expected) / 2048)
    assert assert_gapless(result_df.collect(), 2048) <= 1.01 * min_sequences


def test_stored_tokens(spark, sample_data, corpus):
    encoded = [[*token_ids(text), 1] for _, text in corpus]
    start_offsets = accumulate(map(len, encoded), initial=0)
    expected = zip(
        dict(corpus), start_offsets, map(len, encoded), map(checksum, encoded)
    )
    assert_rows(queries.stored_tokens(spark, sample_data), expected)


def test_text_duplicates(spark, sample_data, corpus):
    expected = cluster_duplicate_texts(corpus, 4)
    assert_rows(queries.text_duplicates(spark, sample_data), expected)


def test_quality_scores_predict_held_out_labels_without_leakage(
    spark, sample_data, tmp_path
):
    scores = collect_sorted_rows(queries.quality_scores(spark, sample_data))
    labels = read(sample_data, "labels", "doc_id", "quality")
    predictions = {
        doc_id: prediction for doc_id, held_out, _, prediction in scores if held_out
    }
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in scores
    )
    is_correct = [
        predictions[doc_id] == quality
        for doc_id, quality in labels
        if doc_id in predictions
    ]
    assert np.mean(is_correct) > 0.96

    flipped_labels = [
        (doc_id, quality ^ (doc_id in predictions)) for doc_id, quality in labels
    ]
    write_rows(
        tmp_path / "labels.parquet", flipped_labels, "doc_id bigint, quality int"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_data}/documents.parquet")
    assert_rows(queries.quality_scores(spark, str(tmp_path)), scores)


@pytest.mark.parametrize(
    "name", sorted(set(get_public_functions(queries)) - {"embedding_duplicates"})
)
def test_cli_runs_each_query_on_invalid_utf8(spark, tmp_path, monkeypatch, name):
    # These synthetic bytes are deliberately invalid UTF-8.
    malformed_df = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'31FF20C361' AS STRING) AS text, 1 AS quality"
    )
    for table_name in ("documents", "labels"):
        malformed_df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    command_line.main([name, str(tmp_path), f"{tmp_path}/result"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/result").select("doc_id").distinct(), [(1,)]
    )
