"""Find near-duplicate embeddings within each label using randomized binary codes.

Identical vectors are counted and deduplicated first. Distinct vectors are compared in tiles of
bounded size, where the codes and their error bounds select candidate pairs for an exact cosine
check. Each tile returns a count and one link per vector rather than the matching pairs.

A large group of near duplicates would still span many tiles. All vectors within half the threshold
angle of a pivot are linked to each other, so such a *clique* is counted without comparing pairs.

Comparing all pairs in a label takes quadratic time, so labels are partitioned into cells with
random-hyperplane locality-sensitive hashing (LSH), using enough independent hash tables for a
similar pair to collide in at least one. The number of hyperplanes grows from zero with the size of
the label, while the bound on the false negative probability stays fixed.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    forall,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from railwait.functions.numbers import truncating_div
from railwait.llm.arrays import slice_by_size
from railwait.llm.binary_codes import (
    Quantizer,
    Vectors,
    as_matrix,
    link_similar_vectors,
)
from railwait.llm.tiles import block_plan, deal_into_tiles
from railwait.operators.graph import connected_components
from railwait.operators.lookup import join_salted
from railwait.operators.ordering import top_rows_per_key
from railwait.sources.scratch import create_scratch_folder, write_and_reload

_MAX_PLANES = 30
_MAX_PIVOTS = 16
_ROUNDING_MARGIN = 1e-9
_VALUES_PER_SLICE = 128 * 1024
_GROUP_KEYS = ["label", "dimensions"]
_CELL_KEYS = [*_GROUP_KEYS, "table", "cell"]


@dataclass(frozen=True)
class CosineSimilarityConfig:
    """Settings for linking vectors whose cosine similarity is at least ``min_cosine`` (0 to 1).

    LSH and the error bound each miss a pair at that threshold with probability at most
    ``miss_chance``. ``tile_rows`` limits the rows on each side of a tile. ``shuffle_cost`` is the
    cost of shuffling a vector to one more hash table, measured in comparisons.
    """

    min_cosine: float = 0.93
    miss_chance: float = 1e-6
    tile_rows: int = 2048
    shuffle_cost: int = 2000
    seed: int = 0

    def tables(self, num_planes: int) -> int:
        split_probability = 1 - (1 - math.acos(self.min_cosine) / math.pi) ** num_planes
        return (
            math.ceil(math.log(self.miss_chance, split_probability))
            if split_probability
            else 1
        )

    def planes(self, num_vectors: Column) -> Column:
        """Return the number of hyperplanes that minimizes the cost for a label of this size."""
        costs = [
            struct(
                (
                    self.tables(num_planes)
                    * (self.shuffle_cost + num_vectors / 2**num_planes)
                ).alias("cost"),
                lit(num_planes).alias("planes"),
            )
            for num_planes in range(_MAX_PLANES + 1)
        ]
        return least(*costs).planes

    def first_near(self, vectors: Vectors, pivots: pa.Array) -> pa.Array:
        """For each vector, return the fingerprint of the first pivot whose clique contains it."""
        row_indices = pivots.value_parent_indices().to_numpy()
        flat_pivots = pivots.flatten()
        first_matches = np.full(len(pivots), len(flat_pivots))
        if len(flat_pivots):
            unit_pivots = Vectors.of(as_matrix(flat_pivots.field("embedding"))).units()
            cosines = np.einsum("ij,ij->i", unit_pivots, vectors.units()[row_indices])
            matches = np.flatnonzero(
                cosines > math.sqrt((1 + self.min_cosine) / 2) + _ROUNDING_MARGIN
            )
            np.minimum.at(first_matches, row_indices[matches], matches)
        return flat_pivots.field("fingerprint").take(
            pa.array(first_matches, mask=first_matches == len(flat_pivots))
        )

    def cells(self, vectors: Vectors, num_planes: int) -> np.ndarray:
        """Return each vector's cell (LSH bucket) in every hash table."""
        shape = (vectors.rows.shape[1], self.tables(num_planes))
        rng = np.random.default_rng([self.seed, 1])
        cells = np.zeros((len(vectors.rows), shape[1]), np.int32)
        for _ in range(num_planes):
            cells = 2 * cells + (vectors.rows @ rng.standard_normal(shape) > 0)
        return cells


def _fingerprint() -> Column:
    """Return a 128-bit hash of the label and vector, or NULL if the row cannot be linked."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid_vector = is_finite & exists("embedding", lambda value: value != 0)
    hashes = (F.hex(xxhash64(lit(seed), "label", "embedding")) for seed in range(2))
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    return when(has_id_and_label & is_valid_vector, concat_ws("-", *hashes))


def _plan_partitions(
    distinct_vectors: DataFrame, config: CosineSimilarityConfig
) -> DataFrame:
    """Choose each label's number of ``planes`` and sample ``pivots``, one per ``tile_rows`` rows."""
    group_sizes = distinct_vectors.groupBy(*_GROUP_KEYS).count()
    sampled = top_rows_per_key(
        distinct_vectors, _GROUP_KEYS, ["fingerprint"], _MAX_PIVOTS
    )
    pivots = sort_array(collect_list(struct("fingerprint", "embedding")))
    num_pivots = least(truncating_div(col("count"), config.tile_rows), lit(_MAX_PIVOTS))
    return (
        sampled.join(group_sizes, _GROUP_KEYS)
        .groupBy(*_GROUP_KEYS, "count")
        .agg(
            config.planes(col("count")).alias("planes"),
            F.slice(pivots, 1, num_pivots).alias("pivots"),
        )
    )


def _quantize_vectors(
    distinct_vectors: DataFrame, config: CosineSimilarityConfig
) -> DataFrame:
    """Add each vector's ``code``, correction ``factor``, ``cells`` and ``clique``."""
    quantizer = Quantizer(config.seed)
    input_columns = distinct_vectors.columns

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = Vectors.of(as_matrix(batch["embedding"]))
        codes, factors = quantizer.encode(vectors)
        new_columns = {
            "code": list(codes.view(np.int64)),
            "factor": factors,
            "cells": list(config.cells(vectors, batch["planes"][0].as_py())),
            "clique": pc.coalesce(
                config.first_near(vectors, batch["pivots"]), batch["fingerprint"]
            ),
        }
        return pa.record_batch(
            {name: batch[name] for name in input_columns} | new_columns
        )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack([batch["dimensions"], batch["planes"]])
            for chunk in slice_by_size(shapes[:, 0], _VALUES_PER_SLICE):
                for shape in np.unique(shapes[chunk], axis=0):
                    yield encode_batch(
                        batch[chunk].filter((shapes[chunk] == shape).all(axis=1))
                    )

    new_fields = StructType.fromDDL(
        "code array<bigint>, factor double, cells array<int>, clique string"
    )
    with_plan = join_salted(
        distinct_vectors,
        _plan_partitions(distinct_vectors, config),
        _GROUP_KEYS,
        "fingerprint",
    )
    return with_plan.mapInArrow(
        encode_partition, StructType([*distinct_vectors.schema, *new_fields])
    )


def _find_tile_links(quantized: DataFrame, config: CosineSimilarityConfig) -> DataFrame:
    exploded_cells = posexplode("cells").alias("table", "cell")
    members = quantized.select(*_GROUP_KEYS, "fingerprint", "clique", exploded_cells)
    clique_sizes = members.groupBy(*_CELL_KEYS, "clique").agg(
        count("*").alias("weight")
    )
    cell_plans = clique_sizes.groupBy(*_CELL_KEYS).agg(
        *block_plan("clique", config.tile_rows)
    )
    multi_clique_cells = cell_plans.where("other_blocks > 0")
    tiles = deal_into_tiles(
        members, multi_clique_cells, _CELL_KEYS, "fingerprint", "clique"
    )
    tile_vectors = tiles.join(quantized.drop(*_GROUP_KEYS, "clique"), "fingerprint")
    tile_vectors = tile_vectors.withColumn(
        "earlier", F.slice("cells", 1, col("table"))
    ).drop("cells")
    quantizer = Quantizer(config.seed)

    def link_tile(tile: pa.Table) -> pa.Table:
        return link_similar_vectors(
            tile, quantizer, config.min_cosine, config.miss_chance
        )

    schema = "fingerprint string, vec_id bigint, target bigint, n_links bigint"
    return tile_vectors.groupBy(*_CELL_KEYS, "tile").applyInArrow(link_tile, schema)


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: CosineSimilarityConfig = CosineSimilarityConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row.

    Rows are linked if they have the same ``label`` and the double-precision cosine similarity of
    their ``embedding`` meets the threshold. ``n_links`` counts the other directly linked rows.
    Each connected component is identified by its smallest id, and that row is marked as kept.

    A row has no links if its label or id is NULL, or if its vector is NULL, empty, zero or has a
    NULL or non-finite element. Vectors of different dimensions are never linked. Duplicate rows
    are linked to each other, and rows with the same id belong to the same component. Other columns
    are ignored, and empty input returns no rows.
    """
    scratch_dir = create_scratch_folder(embeddings.sparkSession, "vectors")
    vectors = embeddings.select(col("vec_id").cast("bigint"), "label", "embedding")
    vectors = vectors.withColumn("fingerprint", _fingerprint())
    fingerprints, _ = write_and_reload(
        vectors.select("vec_id", "fingerprint"), f"{scratch_dir}/names"
    )
    distinct_vectors = (
        vectors.groupBy("fingerprint", "label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), count("fingerprint").alias("copies"))
        .where("copies > 0")
        .withColumn("dimensions", size("embedding"))
    )
    distinct_vectors, _ = write_and_reload(distinct_vectors, f"{scratch_dir}/distinct")
    quantized, _ = write_and_reload(
        _quantize_vectors(distinct_vectors, config), f"{scratch_dir}/codes"
    )
    tile_links, _ = write_and_reload(
        _find_tile_links(quantized, config), f"{scratch_dir}/links"
    )

    link_counts = tile_links.groupBy("fingerprint").agg(
        F.sum("n_links").alias("n_links")
    )
    cliques = quantized.groupBy("clique").agg(
        F.min("vec_id").alias("target"), (F.sum("copies") - 1).alias("others")
    )
    link_stats = join_salted(
        quantized.select("fingerprint", "clique"), cliques, ["clique"], "fingerprint"
    )
    n_links = (zeroifnull("n_links") + col("others")).alias("n_links")
    link_stats = link_stats.join(link_counts, "fingerprint", "left").select(
        "fingerprint", "target", n_links
    )
    members = join_salted(
        fingerprints, link_stats, ["fingerprint"], "vec_id", "left"
    ).drop("fingerprint")
    members, _ = write_and_reload(members, f"{scratch_dir}/members")
    edges = tile_links.select("vec_id", "target").union(
        members.select("vec_id", "target")
    )
    edges = edges.where("vec_id != target").distinct().toDF("source", "target")
    components = connected_components(edges).toDF("vec_id", "component")
    component_id = coalesce("component", "vec_id")
    return members.join(components, "vec_id", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
