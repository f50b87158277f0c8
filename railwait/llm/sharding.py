"""Size-limited sharding using extendible hashing (Fagin et al., 1979).

A bucket holds the rows whose hash starts with its ``prefix`` of ``depth`` bits. A bucket over the
byte limit is split on the next bit without affecting other buckets. As a corpus grows, a document
therefore either stays in its shard or moves to one split from it.
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    length,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from railwait.llm.corpus import text_or_empty
from railwait.operators.lookup import join_lookup
from railwait.sources.parquet import read_parquet
from railwait.sources.scratch import create_scratch_folder, write_and_reload

SHARD_BYTES = 64 * 1024 * 1024
HASH_BITS = 62

_ROW_BITS = 26
_ID_BYTES = 8
_BITS_PER_PASS = 8
_SPARE_BITS = 4


class DirectoryLevel(NamedTuple):
    """A mapping from each ``slot`` (the leading ``depth`` hash bits) to its ``shard``.

    A shallower bucket is referenced by several slots. A missing slot is either empty or split
    further in the next level, which prevents one skewed prefix from doubling the whole directory.
    """

    depth: int
    slots: DataFrame


def row_bytes() -> Column:
    """Return the bytes a document counts toward the shard limit: its id plus its UTF-8 text."""
    return octet_length(text_or_empty()).cast("bigint") + _ID_BYTES


def row_hash(key: str = "doc_id") -> Column:
    """Concatenate the key and row hashes, so a key is split only if it alone exceeds the limit."""
    key_hash = shiftrightunsigned(xxhash64(key), 64 - HASH_BITS + _ROW_BITS)
    content_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 64 - _ROW_BITS)
    return shiftleft(key_hash, _ROW_BITS) + content_hash


def shard_depth(shard: Column) -> Column:
    """Return a shard's prefix length. A shard id is a 1 bit followed by the prefix bits."""
    return length(F.bin(shard)) - 1


def _shift_bits(function_name: str, value: Column, bits: Column) -> Column:
    return call_function(function_name, value.cast("bigint"), bits)


def _build_prefix_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return each non-empty prefix in the depth range, with split flags for it and its parent."""
    aggregates = [
        F.sum("bytes").alias("bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]
    cells = sizes.select(
        shiftright("hash", HASH_BITS - max_depth).alias("cell"),
        "bytes",
        col("hash").alias("low"),
        col("hash").alias("high"),
    )
    depths = explode(sequence(lit(min_depth), lit(max_depth)))
    prefix = _shift_bits("shiftright", col("cell"), max_depth - col("depth")).alias(
        "prefix"
    )
    ancestors = cells.groupBy("cell").agg(*aggregates).withColumn("depth", depths)

    def needs_split(size: Column, min_hash: Column, max_hash: Column) -> Column:
        return (size > max_bytes) & (min_hash != max_hash)

    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_stats = (
        agg.over(sibling_window)
        for agg in (F.sum("bytes"), F.min("low"), F.max("high"))
    )
    return (
        ancestors.groupBy("depth", prefix)
        .agg(*aggregates)
        .select(
            "depth",
            "prefix",
            needs_split(col("bytes"), col("low"), col("high")).alias("splits"),
            ((col("depth") == min_depth) | needs_split(*parent_stats)).alias(
                "parent_splits"
            ),
        )
    )


def build_directory(
    documents: DataFrame, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> list[DirectoryLevel]:
    """Split buckets until each fits in ``max_bytes`` or holds only rows with the same hash.

    The texts are read once. Each pass aggregates sizes over several more prefix bits, and the
    next pass processes only the buckets that are still oversized.
    """
    folder = create_scratch_folder(documents.sparkSession, "directory")
    sizes = documents.select(row_hash(key).alias("hash"), row_bytes().alias("bytes"))
    sizes, row_count = write_and_reload(sizes, f"{folder}/sizes")
    min_shards = min(row_count, (sizes.agg(F.sum("bytes")).first()[0] or 0) / max_bytes)
    min_depth, max_depth = 0, math.ceil(math.log2(max(1, min_shards))) + _SPARE_BITS
    levels = []
    while True:
        buckets = _build_prefix_buckets(sizes, min_depth, max_depth, max_bytes).where(
            "parent_splits"
        )
        buckets, _ = write_and_reload(buckets, f"{folder}/buckets-{max_depth}")
        start_slot, end_slot = (
            _shift_bits("shiftleft", col("prefix") + offset, max_depth - col("depth"))
            for offset in (0, 1)
        )
        slots = buckets.where(~col("splits")).select(
            explode(sequence(start_slot, end_slot - 1)).alias("slot"),
            (_shift_bits("shiftleft", lit(1), col("depth")) + col("prefix")).alias(
                "shard"
            ),
        )
        levels.append(DirectoryLevel(max_depth, slots))
        oversized = buckets.where(col("splits") & (col("depth") == max_depth)).select(
            "prefix"
        )
        if oversized.isEmpty():
            return levels
        sizes = sizes.withColumn("prefix", shiftright("hash", HASH_BITS - max_depth))
        sizes, _ = write_and_reload(
            join_lookup(sizes, oversized, ["prefix"]), f"{folder}/sizes-{max_depth}"
        )
        min_depth, max_depth = max_depth + 1, min(HASH_BITS, max_depth + _BITS_PER_PASS)


def assign_shards(
    documents: DataFrame, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Add or replace the ``shard`` column, preserving all rows and other columns.

    A shard's total :func:`row_bytes` never exceeds ``max_bytes``, except that a single oversized
    document, or exact duplicates of one row, get a dedicated shard. NULL text counts as empty and
    a NULL key is hashed like any other. The result does not depend on row order. A bucket of
    exactly ``max_bytes`` is not split, and empty input produces no shards.
    """
    rows = documents.select(struct("*").alias("row"), row_hash(key).alias("hash"))

    def join_level(df: DataFrame, level: DirectoryLevel) -> DataFrame:
        with_slot = df.withColumn("slot", shiftright("hash", HASH_BITS - level.depth))
        joined = join_lookup(with_slot, level.slots, ["slot"], "left")
        return joined.select("row", "hash", coalesce("found", "shard").alias("found"))

    levels = build_directory(documents, max_bytes, key)
    assigned = reduce(
        join_level, levels, rows.withColumn("found", lit(None).cast("bigint"))
    )
    with_shard = col("row").withField("shard", col("found"))
    return assigned.select(with_shard.alias("row")).select("row.*")


def write_shards(
    documents: DataFrame, path: str, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Write one Parquet file per shard to the new folder ``path`` and read the rows back."""
    sharded = assign_shards(documents, max_bytes, key)
    sorted_rows = sharded.repartition("shard").sortWithinPartitions("shard", "doc_id")
    sorted_rows.write.partitionBy("shard").parquet(path)
    return read_parquet(documents.sparkSession, path, sharded.schema)
