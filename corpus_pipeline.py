"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --py-files railwait.zip corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the previous stage's output. Outputs are written to Parquet and read back to
truncate lineage, so losing an executor only recomputes part of one stage. The first four stages
preserve their input columns, regardless of name. Every stage processes the full text of each
document and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from railwait.llm import (
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    text_dedup,
)
from railwait.llm.corpus import (
    TOKENIZER,
    repartition_if_needed,
    read_corpus_table,
    tokenizer_path,
)
from railwait.session import build_session
from railwait.sources.parquet import read_parquet
from railwait.sources.scratch import create_scratch_folder


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop documents scoring below 0.3.

    NULL text is scored as an empty string. If there are no usable labels, all documents are kept.
    """
    model = quality_classifier.fit_on_folder(spark, sf_dir)
    return quality_classifier.filter_by_quality_score(
        repartition_if_needed(docs), model
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that violate the default quality policy, including NULL and empty texts."""
    return quality_rules.filter_by_policy(repartition_if_needed(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and one row per id.

    Rows with no id or no words are excluded from clustering and kept.
    """
    return text_dedup.drop_near_duplicates(repartition_if_needed(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and recompute ``n_chars`` if present, preserving all rows and NULLs."""
    masked = personal_data.mask_personal_data(repartition_if_needed(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a packed sequence.

    Every row is packed. NULL or empty text produces only the end token.
    """
    return packing.pack_pieces(
        packing.tokenize_into_pieces(
            repartition_if_needed(docs), tokenizer_path(TOKENIZER)
        )
    )


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to a new subdirectory of ``output_dir``, which defaults to a scratch
    directory that lasts for the session.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = read_parquet(spark, f"{output_dir}/{name}", result.schema)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output_dir", help="gets one table per stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output_dir)
