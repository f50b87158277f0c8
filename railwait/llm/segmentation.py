"""Sample and decode SentencePiece encodings for subword regularisation."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf, lit, xxhash64

from railwait.llm.arrays import Ragged, split_batches_by_text_bytes
from railwait.llm.corpus import select_id_and_text, broadcast_vocabulary
from railwait.llm.gumbel_search import log_inclusion, sample_top_k
from railwait.llm.lattice import Lattice, PieceModel

SAMPLES_SCHEMA = (
    "doc_id bigint, sample int, ids array<int>, log_probability double, "
    "perturbed_score double, log_inclusion double, round_trips boolean"
)

_SLICE_BYTES = 1024 * 1024


def sample_segmentations(
    documents: DataFrame,
    model_file: str,
    num_samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample segmentations of each full text without replacement. Requires no shuffle.

    A lower ``alpha`` makes the distribution more uniform. Each output row has the piece ``ids``,
    their ``log_probability`` among the text's segmentations, and the ``perturbed_score`` that
    determines the zero-based ``sample`` rank. ``log_inclusion`` is the log inclusion probability,
    so weighting by ``exp(log_probability - log_inclusion)`` gives unbiased estimates.
    ``round_trips`` indicates whether the ids decode to the original text, which holds unless the
    model's normalisation changes it.

    Sampling depends only on ``seed``, ``doc_id`` and the text, so task retries and duplicate rows
    produce the same samples. A NULL ``doc_id`` is treated as a regular key. A text with too few
    segmentations returns all of them; a NULL or empty text returns a single row with no ids.
    Other columns are ignored, and empty input returns no rows.
    """
    get_model = broadcast_vocabulary(documents.sparkSession, PieceModel, model_file)

    def sample_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_bytes(batches, _SLICE_BYTES):
            texts = batch["text"].to_pylist()
            lattice = Lattice(get_model(), texts, alpha)
            samples, threshold = sample_top_k(
                lattice, batch["key"].to_pylist(), num_samples
            )
            for sample_index, sample in enumerate(samples):
                columns = {
                    "doc_id": batch["doc_id"],
                    "sample": np.full(len(batch), sample_index, np.int32),
                    "ids": sample.ids.to_lists(),
                    "log_probability": sample.log_probability,
                    "perturbed_score": sample.perturbed_score,
                    "log_inclusion": log_inclusion(sample.log_probability, threshold),
                    "round_trips": list(
                        map(str.__eq__, get_model().decode(sample.ids), texts)
                    ),
                }
                rows = pa.record_batch(columns)
                yield rows if sample.has_one.all() else rows.filter(sample.has_one)

    keyed = select_id_and_text(documents).withColumn(
        "key", xxhash64(lit(seed), "doc_id")
    )
    return keyed.mapInArrow(sample_batches, SAMPLES_SCHEMA)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode the piece ``ids`` into ``text``, preserving all other columns.

    NULL ``ids`` decode to NULL. NULL elements and control pieces are skipped, and an
    out-of-vocabulary id raises an error.
    """
    get_model = broadcast_vocabulary(encoded.sparkSession, PieceModel, model_file)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        texts = get_model().decode(Ragged.from_lists(ids))
        return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(False))

    return encoded.withColumn("text", decode(array_compact("ids")))
