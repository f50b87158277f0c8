"""Named queries that run the corpus operators on a directory of documents, labels and embeddings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, sha2, size, substr

from railwait.llm import (
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    secret_scan,
    segmentation,
    sharding,
    text_dedup,
    token_store,
    vector_dedup,
)
from railwait.llm.columns import format_spans
from railwait.llm.corpus import (
    PIECE_MODEL,
    TOKENIZER,
    read_corpus_table,
    read_documents,
    tokenizer_path,
)
from railwait.sources.scratch import create_scratch_folder, write_and_reload


def _build_span_report(detections: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return per-document span counts and a digest for ``kinds``, plus all spans as text."""

    def filter_spans(*span_kinds: str):
        return F.filter("spans", lambda span: span.kind.isin(*span_kinds))

    return detections.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document, with their inclusion scores."""
    documents = read_documents(spark, data_dir)
    return segmentation.sample_segmentations(documents, tokenizer_path(PIECE_MODEL))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask and keep/drop decision.

    For a document rejected by exactly one rule, ``regained_without_rule`` is the number of
    documents the corpus would gain if that rule were disabled.
    """
    ledger = quality_rules.evaluate_rules(read_documents(spark, data_dir))
    ledger, _ = write_and_reload(ledger, create_scratch_folder(spark, "ledger"))
    ablations = quality_rules.compute_rule_ablations(ledger).where(
        col("policy") == quality_rules.DEFAULT_POLICY
    )
    regained_by_rule = ablations.select("rule", "regained").toDF(
        "sole_failure", "regained_without_rule"
    )
    evaluated = quality_rules.apply_policy(ledger).join(
        broadcast(regained_by_rule), "sole_failure", "left"
    )
    passes_v1 = quality_rules.passes_policy(
        col("failures"), quality_rules.POLICIES["v1"]
    )
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes_v1).alias("base_failed"),
        "kept",
        "failures",
        "sole_failure",
        "regained_without_rule",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of passwords, keys and tokens in each document."""
    detections = secret_scan.find_secrets(read_documents(spark, data_dir))
    return _build_span_report(
        detections, [rule.kind for rule in secret_scan.GENERIC_RULES]
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of addresses and card, account and phone numbers in each document."""
    detections = personal_data.find_personal_data(read_documents(spark, data_dir))
    return _build_span_report(
        detections, [recognizer.kind for recognizer in personal_data.CORE_RECOGNIZERS]
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster within its label."""
    return vector_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of at most 64 MiB and read back their shard assignments."""
    documents = read_corpus_table(spark, data_dir, "documents")
    stored = sharding.write_shards(
        documents, f"{create_scratch_folder(spark, 'shards')}/documents"
    )
    return stored.select(
        "doc_id",
        "shard",
        sharding.shard_depth(col("shard")).alias("depth"),
        substr(F.bin("shard"), lit(2)).alias("prefix"),
        sharding.row_bytes().alias("n_bytes"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    pieces = packing.tokenize_into_pieces(
        read_documents(spark, data_dir), tokenizer_path(TOKENIZER)
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token shards, then read them back and summarize each document."""
    path = f"{create_scratch_folder(spark, 'tokens')}/shards"
    documents = read_corpus_table(spark, data_dir, "documents")
    token_store.write_token_shards(documents, path, tokenizer_path(TOKENIZER))
    stored = token_store.read_token_shards(spark, path)
    return stored.withColumn("ids_crc32", crc32("ids")).drop("ids")


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using four-word shingles."""
    config = text_dedup.SimilarityConfig(width=4)
    return text_dedup.find_near_duplicate_texts(read_documents(spark, data_dir), config)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained without the held-out labels."""
    model = quality_classifier.fit_on_folder(spark, data_dir)
    return quality_classifier.score_quality(
        read_documents(spark, data_dir), model
    ).select(
        "doc_id",
        quality_classifier.is_held_out().alias("held_out"),
        "score",
        (col("score") >= quality_classifier.MIN_SCORE).cast("int").alias("predicted"),
    )
