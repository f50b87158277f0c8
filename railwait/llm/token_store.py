"""Store a tokenized corpus in shard files that can be read and searched without a separate index.

Each shard stores consecutive documents as one :class:`~railwait.llm.wavelet.WaveletMatrix`. It is
written as a Zstandard-compressed Parquet file with a single ``SHARD_SCHEMA`` row, so Spark commits
it safely on any file system, and readers that only need the sizes never load the bit planes.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railwait.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    slice_by_size,
    split_batches_by_text_bytes,
)
from railwait.llm.corpus import select_id_and_text, broadcast_vocabulary
from railwait.llm.tokens import Encoder
from railwait.llm.wavelet import WaveletMatrix
from railwait.operators.lookup import broadcast_if_small
from railwait.operators.ordering import with_running_totals
from railwait.sources.parquet import read_parquet

# ``bounds`` holds the start offset of each document in ``doc_ids``, followed by ``n_tokens``.
SHARD_SCHEMA = (
    "shard bigint, n_tokens bigint, doc_ids array<bigint>, bounds array<bigint>, "
    "alphabet binary, planes binary, ranks binary"
)
SHARD_TOKENS = 8 * 1024 * 1024

_SHARDS_PER_TASK = 1 << 24
_TOKENS_PER_BATCH = 1024 * 1024
_OCCURRENCES_PER_BATCH = 64 * 1024

ShardReader = Callable[[dict, WaveletMatrix], Iterator[dict]]


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 1,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``path`` must not already exist. A shard holds at most ``shard_tokens`` ids, unless it consists
    of a single longer document. A NULL or empty text is stored as just ``end_id``. NULL document
    ids sort first. Rows with a duplicate id are all stored, ordered by the hash of their text.
    Empty input produces an empty store. Other columns are ignored.
    """
    get_encoder = broadcast_vocabulary(documents.sparkSession, Encoder, tokenizer_file)
    arrow_schema = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))

    def encode_documents(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in split_batches_by_text_bytes(batches):
            ids = get_encoder().encode(batch["text"], end_id)
            yield from zip(batch["doc_id"].to_pylist(), ids.rows())

    def build_partition_shards(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() * _SHARDS_PER_TASK
        for shard_id, shard in enumerate(
            _build_shards(encode_documents(batches), shard_tokens), first_id
        ):
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_id, **shard}], arrow_schema
            )

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    writer = sorted_docs.mapInArrow(build_partition_shards, SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    )
    writer.option("parquet.enable.dictionary", False).parquet(path, compression="zstd")


def _build_shards(
    documents: Iterable[tuple[int, np.ndarray]], max_tokens: int
) -> Iterator[dict]:
    doc_ids, buffer, num_tokens = [], [], 0

    def flush_shard() -> dict:
        offsets = lengths_to_offsets(list(map(len, buffer)))
        ids = np.concatenate(buffer)
        buffer.clear()
        return {
            "doc_ids": doc_ids,
            "bounds": offsets,
            **WaveletMatrix.build(ids).to_fields(),
        }

    for doc_id, token_ids in documents:
        if buffer and num_tokens + len(token_ids) > max_tokens:
            yield flush_shard()
            doc_ids, num_tokens = [], 0
        doc_ids.append(doc_id)
        buffer.append(token_ids)
        num_tokens += len(token_ids)
    if buffer:
        yield flush_shard()


def _map_shards(
    spark: SparkSession, path: str, reader: ShardReader, output_schema: str
) -> DataFrame:
    """Apply ``reader`` to each shard, with ``start`` set to the token count of earlier shards."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))
    shards = read_parquet(spark, path, SHARD_SCHEMA)
    sizes = shards.select("shard", "n_tokens")
    task_id = floor(col("shard") / _SHARDS_PER_TASK)
    end_offsets = with_running_totals(
        sizes, [], ["shard"], task_id, {"end": (F.sum, "n_tokens")}
    )
    start_offsets = end_offsets.select(
        "shard", (col("end") - col("n_tokens")).alias("start")
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                [shard] = batch.slice(row_index, 1).to_pylist()
                shard["doc_ids"] = pa.array(shard["doc_ids"], pa.int64())
                shard["bounds"] = np.array(shard["bounds"])
                for columns in reader(shard, WaveletMatrix.from_fields(shard)):
                    yield pa.record_batch(columns, arrow_schema)

    return shards.join(broadcast_if_small(start_offsets), "shard").mapInArrow(
        read_partition, output_schema
    )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``."""

    def read_shard(shard: dict, matrix: WaveletMatrix) -> Iterator[dict]:
        ids, offsets = matrix.tokens(), shard["bounds"]
        lengths = np.diff(offsets)
        for chunk in slice_by_size(lengths, _TOKENS_PER_BATCH):
            chunk_ids = Ragged(
                ids[offsets[chunk.start] : offsets[chunk.stop]],
                lengths_to_offsets(lengths[chunk]),
            )
            yield {
                "doc_id": shard["doc_ids"][chunk],
                "start": shard["start"] + offsets[chunk],
                "n_tokens": lengths[chunk],
                "ids": chunk_ids.to_binary(),
            }

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _map_shards(spark, path, read_shard, schema)


def get_tokens_at(
    spark: SparkSession, path: str, positions: Sequence[int]
) -> DataFrame:
    """Return the ``token`` at each global ``position``, skipping out-of-range positions."""
    requested = np.array(positions, np.int64)

    def read_shard(shard: dict, matrix: WaveletMatrix) -> Iterator[dict]:
        in_shard = requested[
            (requested >= shard["start"]) & (requested < shard["start"] + matrix.length)
        ]
        yield {"position": in_shard, "token": matrix.access(in_shard - shard["start"])}

    return _map_shards(spark, path, read_shard, "position bigint, token bigint")


def count_tokens(spark: SparkSession, path: str, tokens: Sequence[int]) -> DataFrame:
    """Count the ``occurrences`` of each ``token``, using two rank queries per plane and shard."""
    distinct_tokens = sorted(set(tokens))

    def read_shard(shard: dict, matrix: WaveletMatrix) -> Iterator[dict]:
        yield {
            "token": distinct_tokens,
            "occurrences": list(map(matrix.count, distinct_tokens)),
        }

    counts = _map_shards(spark, path, read_shard, "token bigint, occurrences bigint")
    return counts.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Return the ``doc_id``, in-document ``offset`` and global ``position`` of each occurrence."""

    def read_shard(shard: dict, matrix: WaveletMatrix) -> Iterator[dict]:
        count = matrix.count(token)
        for batch_start in range(0, count, _OCCURRENCES_PER_BATCH):
            occurrences = np.arange(
                batch_start, min(count, batch_start + _OCCURRENCES_PER_BATCH)
            )
            positions = matrix.select(token, occurrences)
            doc_indices = np.searchsorted(shard["bounds"], positions, "right") - 1
            yield {
                "doc_id": shard["doc_ids"].take(doc_indices),
                "offset": positions - shard["bounds"][doc_indices],
                "position": shard["start"] + positions,
            }

    return _map_shards(
        spark, path, read_shard, "doc_id bigint, offset bigint, position bigint"
    )
