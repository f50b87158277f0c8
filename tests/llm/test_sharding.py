import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from railwait.llm.sharding import (
    HASH_BITS,
    assign_shards,
    row_bytes,
    row_hash,
    write_shards,
)
from tests.llm.texts import EDGE_CASE_ROWS, assert_same_rows, documents
from tests.support import assert_rows, collect_sorted_rows


def reference_split(rows: list[tuple], max_bytes: int, shard: int = 1) -> list[tuple]:
    """Assign (id, hash, size) rows to shards, splitting oversized shards on successive hash bits."""
    if (
        sum(size for *_, size in rows) <= max_bytes
        or len({row[1] for row in rows}) == 1
    ):
        return [(row[0], shard) for row in rows]
    children = defaultdict(list)
    for row in rows:
        children[2 * shard + (row[1] >> HASH_BITS - shard.bit_length() & 1)].append(row)
    return [
        assignment
        for child, bucket in children.items()
        for assignment in reference_split(bucket, max_bytes, child)
    ]


def make_skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(1)
    return [
        (100 + n, "é" * min(450, int(rng.paretovariate(1) * 10))) for n in range(count)
    ]


@pytest.mark.parametrize("limit", [1_000, 20_000, 10**9])
def test_splits_only_oversized_buckets(limit):
    docs_df = documents(make_skewed_rows(700) + EDGE_CASE_ROWS)
    expected = reference_split(
        collect_sorted_rows(docs_df.select("doc_id", row_hash(), row_bytes())), limit
    )
    assert_rows(assign_shards(docs_df, limit).select("doc_id", "shard"), expected)


def test_colocates_rows_by_key_unless_key_exceeds_shard_limit():
    source_col = when(col("doc_id") % 3 == 0, -1).otherwise(col("doc_id") % 50)
    docs_df = documents((n, "same text") for n in range(900)).withColumn(
        "source", source_col
    )
    assignments = collect_sorted_rows(
        assign_shards(docs_df, 1_000, "source").select("source", "shard", row_bytes())
    )
    shard_sizes = Counter()
    shards_by_key = defaultdict(set)
    for key, shard, size in assignments:
        shard_sizes[shard] += size
        shards_by_key[key].add(shard)

    assert len(assignments) == 900 and max(shard_sizes.values()) <= 1_000
    assert len(shards_by_key.pop(-1)) > 5 and {
        len(shards) for shards in shards_by_key.values()
    } == {1}


def test_adding_documents_only_splits_existing_shards():
    before, after = (
        dict(
            collect_sorted_rows(
                assign_shards(documents(make_skewed_rows(count)), 9_000).select(
                    "doc_id", "shard"
                )
            )
        )
        for count in (300, 500)
    )
    assert all(
        bin(after[doc_id]).startswith(bin(shard)) for doc_id, shard in before.items()
    )
    assert len(set(after.values())) > len(set(before.values())) > 1


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_writes_all_rows_with_one_file_per_shard(tmp_path, rows):
    written_df = write_shards(
        documents(rows).withColumn("shard", lit("old")), f"{tmp_path}/s", 900
    )
    assert_same_rows(written_df.drop("shard"), map(tuple, documents(rows).collect()))
    partition_dirs = [file.parent.name for file in tmp_path.glob("s/*/*.parquet")]
    assert sorted(partition_dirs) == sorted(
        {f"shard={row.shard}" for row in written_df.collect()}
    )
