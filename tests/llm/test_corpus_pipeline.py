import numpy as np
import pytest

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    generate_prose,
    token_ids,
)
from tests.support import collect_sorted_rows, write_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS_SCHEMA = "doc_id bigint, quality int"


def write_corpus(data_dir, texts: dict, labels: list) -> str:
    rows = [(doc_id, text, "en", None, len(text)) for doc_id, text in texts.items()]
    write_rows(data_dir / "documents.parquet", rows, SCHEMA)
    write_rows(data_dir / "labels.parquet", labels, LABELS_SCHEMA)
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_docs = {doc_id: generate_prose(120, doc_id) for doc_id in range(60)}
    # The noisy text and email address are synthetic. Only the classifier can detect this noise.
    noisy_docs = {
        doc_id: generate_prose(120, doc_id).replace(" ", "~~ ")
        for doc_id in range(100, 130)
    }
    injected_docs = {
        200: generate_prose(10, 1),
        201: clean_docs[7] + " More.",
        202: f"{generate_prose(90, 'a')} x@y.invalid",
    }
    labels = [(doc_id, 1) for doc_id in range(50)] + [
        (doc_id, 0) for doc_id in range(100, 125)
    ]
    data_dir = write_corpus(tmp_path, clean_docs | noisy_docs | injected_docs, labels)

    packed_rows = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    retained_ids = [{row.doc_id for row in df.collect()} for df in stage_dfs]
    expected_injected_ids = [{200, 201, 202}, {201, 202}, {202}, {202}, {202}]
    assert retained_ids == [set(clean_docs) | ids for ids in expected_injected_ids]

    expected_docs = clean_docs | {202: f"{generate_prose(90, 'a')} [EMAIL]"}
    assert_same_rows(
        stage_dfs[3],
        [
            (doc_id, text, "en", None, len(text))
            for doc_id, text in expected_docs.items()
        ],
    )
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in packed_rows
    } == {doc_id: [*token_ids(text), 0] for doc_id, text in expected_docs.items()}


@pytest.mark.parametrize(
    ("name", "missing"),
    [
        ("quality_classifier", []),
        ("quality_rules", [1, 2, 3, 4, 5, -7, 8]),
        ("near_dedup", [6]),
        ("personal_data", []),
        ("packing", []),
    ],
)
def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, tmp_path, name, missing
):
    input_df = documents(EDGE_CASE_ROWS)
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, input_df, write_corpus(tmp_path, {}, [])
    )
    if name == "packing":
        result_df = result_df.where("piece = 0")
    else:
        assert result_df.dtypes == input_df.dtypes
    dropped_rows = [(doc_id,) for doc_id in missing]
    assert_same_rows(
        input_df.select("doc_id"),
        collect_sorted_rows(result_df.select("doc_id")) + dropped_rows,
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {}, [])).isEmpty()
