"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Uses best-fit decreasing, following Ding et al., "Fewer truncations improve language modeling", 2024.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from railwait.llm.arrays import Ragged, lengths_to_offsets, split_batches_by_text_bytes
from railwait.llm.corpus import select_id_and_text, broadcast_vocabulary
from railwait.llm.tokens import Encoder
from railwait.sources.scratch import create_scratch_folder, write_and_reload

SEQUENCE_TOKENS = 2048
PIECES_PER_GROUP = 50_000


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). A NULL or empty text produces one piece
    containing only the EOS id. Rows with a NULL or duplicate ``doc_id`` are processed normally.
    Other columns are ignored, and empty input returns no rows.
    """
    get_encoder = broadcast_vocabulary(documents.sparkSession, Encoder, tokenizer_file)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_bytes(batches):
            ids = get_encoder().encode(batch["text"], eos_id)
            piece_counts = -(-ids.lengths() // capacity)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = (
                np.arange(len(row_indices))
                - lengths_to_offsets(piece_counts)[row_indices]
            )
            offsets = np.append(
                ids.offsets[row_indices] + piece_indices * capacity, len(ids.values)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(offsets),
                    "ids": Ragged(ids.values, offsets).to_binary(),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return select_id_and_text(documents).mapInArrow(tokenize_batches, schema)


class OpenSequences:
    """Partially filled sequences, indexed by remaining capacity in a segment tree.

    Each leaf represents one capacity value, and each node stores the largest remaining capacity of
    any sequence in its subtree. Lookups take O(log capacity) time regardless of how many sequences
    are open.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room = [[] for _ in range(capacity + 1)]

    def add(self, sequence_id: int, remaining: int) -> None:
        if remaining:
            self._with_room[remaining].append(sequence_id)
            self._update(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` as (id, remaining capacity), or return None."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        sequence_id = self._with_room[remaining].pop()
        self._update(remaining)
        return sequence_id, remaining

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        subtree_max = remaining if self._with_room[remaining] else 0
        while node and self._largest[node] != subtree_max:
            self._largest[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._largest[node ^ 1])


def pack_best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Apply best-fit bin packing in input order, yielding each item's sequence id and offset."""
    open_sequences = OpenSequences(capacity)
    num_sequences = 0
    for length in lengths:
        if not length or not 0 < length <= capacity:
            raise ValueError(f"a piece must have 1 to {capacity} tokens, not {length}")
        sequence_id, remaining = open_sequences.take_tightest(length) or (
            num_sequences,
            capacity,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        open_sequences.add(sequence_id, remaining - length)
        yield sequence_id, capacity - remaining


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece from :func:`tokenize_into_pieces`.

    Pieces are hashed evenly into groups of about ``pieces_per_group``, regardless of their ids, and
    each group is packed longest piece first. Every group has the same length distribution as the
    full table, so the overhead is about one partially filled sequence per group. Packing tasks
    receive piece lengths, never the tokens themselves.

    Ties are broken by ascending ``doc_id`` and ``piece``. Every row, including duplicates, is
    assigned exactly once and keeps its other columns; existing assignments are overwritten.
    Empty input returns no rows.
    """
    row_struct = struct("*").alias("content")
    indexed_df = pieces.select(monotonically_increasing_id().alias("row"), row_struct)
    materialized_df, row_count = write_and_reload(
        indexed_df, create_scratch_folder(pieces.sparkSession, "pieces")
    )
    group_id = pmod(
        xxhash64("row"), lit(max(1, math.ceil(row_count / pieces_per_group)))
    )

    def pack_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        table = table.sort_by(sort_keys)
        local_ids, offsets = np.array(
            list(pack_best_fit(table["length"].to_pylist(), capacity))
        ).T
        sequence_ids = (key[0].as_py() << 32) + local_ids
        return pa.table(
            {"row": table["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    lengths_df = materialized_df.select(
        group_id.alias("group"),
        "row",
        "content.doc_id",
        "content.piece",
        "content.length",
    )
    schema = "row bigint, sequence_id bigint, offset bigint"
    assignments_df = lengths_df.groupBy("group").applyInArrow(pack_group, schema)
    packed_row = col("content")
    for name in ("sequence_id", "offset"):
        packed_row = packed_row.withField(name, col(name))
    return (
        materialized_df.join(assignments_df, "row")
        .select(packed_row.alias("placed"))
        .select("placed.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences of ``ids``, with ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = packed_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces")
    )
    return sequences_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
