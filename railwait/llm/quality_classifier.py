"""Score document quality with a support vector machine on naive Bayes features (NBSVM).

Follows Wang and Manning, "Baselines and bigrams", 2012. Each binary n-gram feature is scaled by its
log-count ratio between good and bad documents. Spark computes the counts over all labelled
documents. A hinge-loss model is then fitted on a bounded sample of them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, lit, xxhash64

from railwait.llm.arrays import Ragged, slice_by_text_bytes, split_batches_by_text_bytes
from railwait.llm.corpus import (
    select_id_and_text,
    read_corpus_table,
    read_documents,
    filter_without_pushdown,
    text_or_empty,
)
from railwait.llm.ngrams import (
    FEATURE_FAMILY_OFFSETS,
    NUM_FEATURES,
    extract_binary_features,
    unit_lengths,
)
from railwait.llm.svm import Example, fit_linear_svm, fit_sigmoid, sigmoid
from railwait.operators.lookup import broadcast_if_small
from railwait.sources.scratch import temporary_folder, write_and_reload

MIN_SCORE = 0.3

_SLICE_BYTES = 1024 * 1024
_CALIBRATION_FOLDS = 3
_EXAMPLES_PER_BATCH = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits and hyperparameters for training the quality model.

    The SVM trains on at most ``max_examples`` full texts with at most ``max_indicators`` active
    features in total. ``smoothing`` is added to every count. ``interpolation`` blends the fitted
    weights (at 1) with their mean magnitude (at 0), which is plain naive Bayes.
    """

    max_examples: int = 10_000
    max_indicators: int = 8_000_000
    cost: float = 1.0
    smoothing: float = 1.0
    interpolation: float = 0.75


@dataclass(frozen=True)
class QualityModel:
    """A linear model whose log-odds are ``bias`` plus a weighted sum of normalized features."""

    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that a row's ``text`` is high quality, using no other column."""
        broadcast_weights = spark.sparkContext.broadcast(self.weights)
        bias = self.bias

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), bias)
            for row_slice in slice_by_text_bytes(texts, _SLICE_BYTES):
                features = extract_binary_features(texts[row_slice])
                terms = broadcast_weights.value.take(features.values) * unit_lengths(
                    features
                )
                logits[row_slice] += Ragged(terms, features.offsets).sums()
            return pa.array(sigmoid(logits))

        return score(text_or_empty())


def is_held_out() -> Column:
    """Flag a deterministic 20% of ids as the evaluation holdout. Returns NULL for a NULL id."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _extract_labelled_features(documents: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels_df = labels.where(col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
    labelled_df = select_id_and_text(documents).join(
        broadcast_if_small(valid_labels_df), "doc_id"
    )

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_bytes(batches, _SLICE_BYTES):
            features = extract_binary_features(batch["text"])
            output_batch = batch.drop_columns("text").append_column(
                "size", pa.array(features.lengths())
            )
            yield output_batch.append_column("features", features.to_binary())

    hashed_df = labelled_df.select(
        xxhash64("text", "quality").alias("draw"), "quality", "text"
    )
    return hashed_df.mapInArrow(
        extract_features, "draw bigint, quality int, size bigint, features binary"
    )


def _count_document_frequencies(examples: DataFrame) -> np.ndarray:
    """Return each feature's document frequency by class: bad in row 0, good in row 1."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, NUM_FEATURES), np.int64)
        for batch in batches:
            for label, class_counts in enumerate(counts):
                class_features = batch["features"].filter(
                    batch["quality"].to_numpy() == label
                )
                np.add.at(
                    class_counts, Ragged.from_binary(class_features, "<i4").values, 1
                )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "documents": counts.ravel()[nonzero_indices]}
        )

    partial_counts_df = examples.select("quality", "features").mapInArrow(
        count_partition, "cell long, documents long"
    )
    totals = (
        partial_counts_df.groupBy("cell")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    counts = np.zeros(2 * NUM_FEATURES)
    counts[totals["cell"].to_numpy()] = totals["documents"].to_numpy()
    return counts.reshape(2, NUM_FEATURES)


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return each feature's good-to-bad log-count ratio, normalizing counts within each family."""
    family_totals = np.add.reduceat(counts, FEATURE_FAMILY_OFFSETS[:-1], axis=1)
    log_bad, log_good = np.log(
        counts / np.repeat(family_totals, np.diff(FEATURE_FAMILY_OFFSETS), axis=1)
    )
    return log_good - log_bad


def _take_bounded_sample(examples: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample deduplicated examples in hash order, up to the example and feature limits."""
    sizes_df = examples.select("draw", "size").distinct().orderBy("draw")
    candidates = sizes_df.limit(config.max_examples).toArrow()
    hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= config.max_indicators
    ]
    is_sampled = col("draw") <= int(hashes[-1]) if len(hashes) else lit(False)
    return examples.where(is_sampled).dropDuplicates(["draw"]).toArrow()


def _scale_leave_one_out(
    sample: pa.Table, counts: np.ndarray, ratios: np.ndarray
) -> list[Example]:
    """Scale features by leave-one-out ratios to prevent label leakage through rare n-grams."""
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = np.log(counts / (counts - 1))
    loo_ratios = np.stack([ratios + correction[0], ratios - correction[1]]).astype(
        np.float32
    )
    examples_by_hash = {}
    for batch in sample.to_batches(_EXAMPLES_PER_BATCH):
        features = Ragged.from_binary(batch["features"], "<i4")
        labels = batch["quality"].to_numpy()
        values = loo_ratios[labels[features.owners()], features.values] * unit_lengths(
            features
        )
        fields = (
            features.rows(),
            Ragged(values, features.offsets).rows(),
            (2 * labels - 1).tolist(),
        )
        examples_by_hash.update(zip(batch["draw"].to_pylist(), map(Example, *fields)))
    return [examples_by_hash[key] for key in sorted(examples_by_hash)]


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on the documents whose ``quality`` in ``labels`` is 0 or 1.

    Other labels, and labels without a matching document, are ignored. An id with conflicting
    labels is treated as bad. Margins are calibrated to probabilities by cross-validation. With no
    labels, every text scores 0.5.
    """
    with temporary_folder(documents.sparkSession, "examples") as folder:
        labelled_df, _ = write_and_reload(
            _extract_labelled_features(documents, labels), folder
        )
        counts = _count_document_frequencies(labelled_df) + config.smoothing
        ratios = log_count_ratios(counts)
        examples = _scale_leave_one_out(
            _take_bounded_sample(labelled_df, config), counts, ratios
        )

    def fit_interpolated_svm(train_examples: list[Example]) -> tuple[np.ndarray, float]:
        weights, bias = fit_linear_svm(train_examples, NUM_FEATURES, config.cost)
        beta = config.interpolation
        return beta * weights + (1 - beta) * np.abs(weights).mean(), beta * bias

    margins = np.zeros(len(examples))
    for fold in range(_CALIBRATION_FOLDS):
        model = fit_interpolated_svm(
            [
                example
                for i, example in enumerate(examples)
                if i % _CALIBRATION_FOLDS != fold
            ]
        )
        validation_slice = slice(fold, None, _CALIBRATION_FOLDS)
        margins[validation_slice] = [
            example.margin(*model) for example in examples[validation_slice]
        ]
    slope, intercept = fit_sigmoid(
        margins, np.array([example.sign > 0 for example in examples], bool)
    )
    weights, bias = fit_interpolated_svm(examples)
    return QualityModel(
        (slope * weights * ratios).astype(np.float32), slope * bias + intercept
    )


def fit_on_folder(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train on the ``documents`` and ``labels`` in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_quality_model(read_documents(spark, data_dir), labels)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for the full text, without a shuffle.

    Returns one row per input row, including rows with a NULL or duplicate ``doc_id``. Identical
    texts get identical scores, and NULL text is scored as an empty string. Other columns are
    ignored, and empty input returns no rows.
    """
    return documents.select(
        "doc_id", model.score(documents.sparkSession).alias("score")
    )


def filter_by_quality_score(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, preserving all columns."""
    return filter_without_pushdown(
        documents, model.score(documents.sparkSession) >= min_score
    )
