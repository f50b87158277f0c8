"""Near-duplicate text detection with SuperMinHash, LSH banding, exact verification and union-find.

1. Documents with identical shingle sets are linked immediately and reduced to one representative.
2. Documents that match in a signature band share a bucket. Each is compared with one of the
   bucket's leaders, which resolves a cluster of near duplicates in linear time.
3. In buckets that still span several components, all cross-component pairs are compared tile by
   tile. No candidate is missed, and the list of pairs is never materialized.

Boilerplate shared by many documents fills buckets with dissimilar texts. Before the last step,
the exact bounds in :mod:`~railwait.llm.crowds` prune those that cannot meet the threshold.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    first,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from railwait.llm.arrays import split_batches_by_text_bytes
from railwait.llm.corpus import select_id_and_text
from railwait.llm.crowds import CandidatePruner
from railwait.llm.superminhash import (
    compute_band_keys,
    link_similar,
    build_shingle_sets,
    compute_signatures,
)
from railwait.llm.tiles import block_plan, deal_into_tiles, tile_count
from railwait.operators.graph import connected_components
from railwait.operators.lookup import broadcast_if_small, join_salted
from railwait.operators.partitioning import shuffle_partition_count
from railwait.operators.projection import union_all
from railwait.sources.scratch import (
    create_scratch_folder,
    temporary_folder,
    write_and_reload,
)

_SLICE_BYTES = 1024 * 1024

# Per-row overhead added to a text's tile weight, since the pair count grows with the row count.
_SHINGLES_PER_ROW = 1_500

# Joining on all of a text's shingles shuffles about as many bytes as copying it to this many tiles.
_POSTINGS_COST = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts by Jaccard similarity of their ``width``-word shingles.

    ``percent`` is the inclusive similarity threshold. With the default bands, LSH misses a pair at
    exactly 80% with probability 5e-6, and a pair at 85% with probability 6e-9. ``tile_shingles``
    limits how much one task compares at a time.
    """

    width: int = 5
    percent: int = 80
    bands: int = 40
    slots_per_band: int = 6
    tile_shingles: int = 250_000


class _Buckets(NamedTuple):
    """Bucket members and block plans. A bucket without a plan needs no further comparison."""

    members: DataFrame
    plans: DataFrame


def _compute_sketches(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_bytes(batches, _SLICE_BYTES):
            sets = build_shingle_sets(batch["text"], rule.width)
            band_keys = compute_band_keys(
                compute_signatures(sets, rule.bands * rule.slots_per_band), rule.bands
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.lengths(),
                    "fingerprint": [xxhash.xxh3_128_digest(row) for row in sets.rows()],
                    "buckets": pa.array(list(band_keys), pa.list_(pa.int64())),
                }
            )

    schema = (
        "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>"
    )
    return texts.mapInArrow(sketch_batches, schema)


def _with_leaders(rows: DataFrame, key: str) -> DataFrame:
    """Assign each row a ``leader`` with the same key and a smaller id, or NULL for the smallest.

    Leaders are first chosen per salted key, then linked to the smallest leader for the key. This
    keeps any one task from processing a whole key, and any one leader from being assigned all of
    its rows.
    """

    def assign_leader(df: DataFrame, *salt: Column) -> DataFrame:
        window = Window.partitionBy(key, *salt).orderBy("doc_id")
        leader = when(row_number().over(window) > 1, first("doc_id").over(window))
        return df.withColumn("leader", leader)

    salted = assign_leader(
        rows, pmod(xxhash64("doc_id"), lit(shuffle_partition_count(rows.sparkSession)))
    )
    is_leader = col("leader").isNull()
    return salted.where(~is_leader).unionByName(assign_leader(salted.where(is_leader)))


def _group_weight(rule: SimilarityConfig) -> Column:
    """Sum the weights of a group's texts, capping each text at one block."""
    row_weight = least(col("n_shingles") + _SHINGLES_PER_ROW, lit(rule.tile_shingles))
    return F.sum(row_weight).alias("weight")


def _build_leader_tiles(leader_groups: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Build tiles pairing each leader (the ``bucket`` id) with bounded blocks of its followers."""
    members = leader_groups.withColumn("leads", col("doc_id") == col("bucket"))
    side_weights = members.groupBy("bucket", "leads").agg(_group_weight(rule))
    plans = side_weights.groupBy("bucket").agg(*block_plan("leads", rule.tile_shingles))
    tiles = deal_into_tiles(
        members, plans.where("other_blocks > 0"), ["bucket"], "doc_id", "leads"
    )
    return tiles.drop("n_shingles", "rows").withColumn("component", col("doc_id"))


def _find_unresolved_buckets(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return buckets with more than one ``side``, with their ``main`` side and block counts.

    Buckets with identical members are deduplicated.
    """
    digests = {f"digest_{n}": xxhash64(lit(n), "doc_id") for n in range(2)}
    side_stats = members.groupBy("bucket", "side").agg(
        count("*").alias("size"),
        _group_weight(rule),
        *(bit_xor(digest).alias(name) for name, digest in digests.items()),
    )
    buckets = side_stats.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        *block_plan("side", rule.tile_shingles),
        *(bit_xor(name).alias(name) for name in digests),
    )
    plan = F.min(struct("bucket", "size", "main", "main_blocks", "other_blocks")).alias(
        "plan"
    )
    return (
        buckets.where("other_blocks > 0").groupBy(*digests).agg(plan).select("plan.*")
    )


def _confirmed_links(
    tiles: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        return link_similar(tile, rule.width, rule.percent)

    with_text = tiles.join(texts.select("doc_id", "text"), "doc_id")
    return with_text.groupBy("bucket", "tile").applyInArrow(
        verify_tile, "source bigint, target bigint"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _prune_oversized_buckets(
    buckets: _Buckets,
    prune: Callable,
    max_blocks: int,
    rule: SimilarityConfig,
    folder: str,
) -> _Buckets:
    """Prune and replan buckets with more than ``max_blocks`` blocks outside their main side."""
    is_oversized = col("other_blocks") > max_blocks
    oversized = buckets.plans.where(is_oversized).select("bucket")
    if oversized.isEmpty():
        return buckets
    candidates = join_salted(buckets.members, oversized, ["bucket"], "doc_id")
    candidates, _ = write_and_reload(
        candidates.withColumn("bucket", xxhash64("bucket")), f"{folder}/crowds"
    )
    members = prune(candidates)
    plans, _ = write_and_reload(
        _find_unresolved_buckets(members, rule), f"{folder}/plans"
    )
    plans = buckets.plans.where(~is_oversized).unionByName(plans)
    return _Buckets(buckets.members.unionByName(members), plans)


def _merge_overlapping_buckets(
    buckets: _Buckets, rule: SimilarityConfig, folder: str
) -> _Buckets:
    """Merge buckets dominated by the same large group when that reduces the tile count.

    Such a group has a bucket in every band, so its texts would otherwise be shuffled to each one.
    """
    plans = buckets.plans.withColumn(
        "pool", when(col("main_blocks") > 1, xxhash64("main"))
    )
    large_plans = plans.where("pool IS NOT NULL")
    if large_plans.isEmpty():
        return buckets
    members = join_salted(
        buckets.members, large_plans.select("bucket", "pool"), ["bucket"], "doc_id"
    )
    members = members.withColumn("bucket", col("pool")).drop("pool").distinct()
    members, _ = write_and_reload(members, f"{folder}/pooled")
    unmerged_costs = large_plans.groupBy(col("pool").alias("bucket")).agg(
        F.sum(tile_count()).alias("apart")
    )
    merged = _find_unresolved_buckets(members, rule).join(unmerged_costs, "bucket")
    merged, _ = write_and_reload(
        merged.where(tile_count() < col("apart")).drop("apart"), f"{folder}/pools"
    )
    unmerged = large_plans.join(
        merged.select(col("bucket").alias("pool")), "pool", "left_anti"
    )
    plans = union_all([plans.where("pool IS NULL"), unmerged, merged]).drop("pool")
    return _Buckets(buckets.members.unionByName(members), plans)


def _build_final_tiles(
    members: DataFrame, texts: DataFrame, rule: SimilarityConfig, folder: str
) -> DataFrame:
    """Build tiles covering every pair of bucket members that could still merge two components."""
    members = members.withColumn("side", col("component"))
    # Skip two-member buckets, whose only pair was compared in the leader pass.
    plans, _ = write_and_reload(
        _find_unresolved_buckets(members, rule).where("size > 2"), f"{folder}/plans"
    )
    rows_per_block = rule.tile_shingles // _SHINGLES_PER_ROW
    pruner = CandidatePruner(
        texts, rule.width, rule.percent, rows_per_block, f"{folder}/thinning"
    )
    buckets = _prune_oversized_buckets(
        _Buckets(members, plans), pruner.by_text, 1, rule, f"{folder}/by-text"
    )
    buckets = _prune_oversized_buckets(
        buckets, pruner.by_component, _POSTINGS_COST, rule, f"{folder}/by-group"
    )
    members, plans = _merge_overlapping_buckets(buckets, rule, folder)
    tile_members = members.select("bucket", "doc_id", "component", "side")
    return deal_into_tiles(tile_members, plans, ["bucket"], "doc_id", "side").drop(
        "side"
    )


def _assign_components(
    texts: DataFrame, rule: SimilarityConfig, folder: str
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and the connected component of each row."""

    def materialize(rows: DataFrame, name: str) -> DataFrame:
        return write_and_reload(rows, f"{folder}/{name}")[0]

    sketches = materialize(_compute_sketches(texts, rule), "sketches")
    by_fingerprint = _with_leaders(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL"), "fingerprint"
    )
    exact_links = (
        by_fingerprint.where("leader IS NOT NULL")
        .select("doc_id", "leader")
        .toDF("source", "target")
    )
    banded = by_fingerprint.where("leader IS NULL").select(
        explode("buckets").alias("bucket"), "doc_id"
    )
    followers = materialize(
        _with_leaders(banded, "bucket").where("leader IS NOT NULL"), "followers"
    )

    endpoint_id = explode(array("doc_id", "leader")).alias("doc_id")
    sizes = sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), count("*").alias("rows")
    )
    leader_groups = followers.select(
        col("leader").alias("bucket"), endpoint_id
    ).distinct()
    leader_groups = materialize(leader_groups.join(sizes, "doc_id"), "stars")
    sizes = materialize(leader_groups.drop("bucket").distinct(), "sizes")
    candidates = materialize(
        texts.join(broadcast_if_small(sizes.select("doc_id")), "doc_id"), "texts"
    )
    links = _confirmed_links(_build_leader_tiles(leader_groups, rule), candidates, rule)
    components = materialize(
        connected_components(exact_links.unionByName(links)), "components"
    )
    assignments = _with_component(sketches.select("doc_id", "n_shingles"), components)

    members = followers.select("bucket", endpoint_id).distinct()
    members = members.join(_with_component(sizes, components), "doc_id")
    tiles = _build_final_tiles(
        materialize(members, "members"), candidates, rule, folder
    )
    links = _confirmed_links(tiles, candidates, rule)
    merges = connected_components(links).toDF("component", "merged")
    merged = join_salted(assignments, merges, ["component"], "doc_id", "left")
    return merged.select("doc_id", "n_shingles", coalesce("merged", "component"))


def find_near_duplicate_texts(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    A component's id is its smallest ``doc_id``, and that document is kept. Every link is verified
    on the full texts, and the similarity threshold is inclusive. A text that is NULL or has no
    words matches nothing. Rows with the same id share a component. A row with a NULL id cannot
    be linked, so it has a NULL component and is kept. Other columns are ignored, and empty input
    returns no rows.
    """
    spark = documents.sparkSession
    with temporary_folder(spark, "shingles") as folder:
        assignments = _assign_components(select_id_and_text(documents), rule, folder)
        assignments = assignments.toDF("doc_id", "n_shingles", "component_id")
        assignments, _ = write_and_reload(
            assignments, create_scratch_folder(spark, "duplicates")
        )
    return assignments.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows kept by :func:`find_near_duplicate_texts`, one per ``doc_id``."""
    assignments = find_near_duplicate_texts(documents, rule).where("doc_id IS NOT NULL")
    id_counts = assignments.groupBy("doc_id", "kept").count()
    duplicate_ids = id_counts.where("NOT kept OR count > 1").drop("count")
    duplicate_ids, _ = write_and_reload(
        duplicate_ids, create_scratch_folder(documents.sparkSession, "dropped")
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    rows = rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left")
    deduplicated = rows.where("kept IS NULL").select("row")
    if not duplicate_ids.where("kept").isEmpty():
        canonical_row = min_by("row", to_json("row")).alias("row")
        deduplicated = deduplicated.union(
            rows.where("kept").groupBy("doc_id").agg(canonical_row).select("row")
        )
    return deduplicated.select("row.*")
