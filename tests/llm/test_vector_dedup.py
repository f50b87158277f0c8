import numpy as np
import pytest
from pyspark.sql.functions import col

from railwait.llm import vector_dedup
from railwait.llm.binary_codes import Quantizer, Vectors, error_bounds, estimates
from railwait.llm.tiles import deal_into_tiles
from railwait.llm.vector_dedup import (
    CosineSimilarityConfig,
    find_near_duplicate_vectors,
)
from tests.llm.brute_force import cluster_duplicate_vectors
from tests.llm.texts import with_conflicting_columns
from tests.support import assert_rows, evaluate, table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


@pytest.fixture(scope="module")
def clustered() -> list[tuple]:
    """Isolated vectors, near-threshold clusters, a chain, and duplicates (a third of the rows)."""
    rng = np.random.default_rng(1)
    clusters = np.repeat(rng.normal(size=(20, 48)), 8, axis=0) + 0.27 * rng.normal(
        size=(160, 48)
    )
    chain = np.cumsum(0.3 * rng.normal(size=(40, 48)), axis=0) + rng.normal(size=48)
    noise = rng.choice([0, 0.01], size=(150, 1))
    duplicates = rng.normal(size=48) + noise * rng.normal(size=(150, 48))
    vectors = np.vstack(
        [rng.normal(size=(100, 48)), clusters, chain, duplicates]
    ).astype(np.float32)
    ids = rng.permutation(len(vectors))
    labels = rng.random(len(vectors)) < 0.2
    return list(zip(ids.tolist(), vectors.tolist(), map(int, labels)))


@pytest.mark.parametrize(
    "rule",
    [CosineSimilarityConfig(), CosineSimilarityConfig(tile_rows=50, shuffle_cost=5)],
    ids=["one tile", "many cells"],
)
def test_links_and_components_match_brute_force(clustered, rule):
    result_df = find_near_duplicate_vectors(table(clustered, EMBEDDINGS_SCHEMA), rule)
    assert_rows(result_df, cluster_duplicate_vectors(clustered))


def test_dense_cluster_is_counted_without_pairwise_comparison(monkeypatch):
    def tiling_spy(*args):
        tiled_dfs.append(deal_into_tiles(*args))
        return tiled_dfs[-1]

    tiled_dfs, rng = [], np.random.default_rng(2)
    monkeypatch.setattr(vector_dedup, "deal_into_tiles", tiling_spy)
    dense_cluster = rng.normal(size=32) + 0.03 * rng.normal(size=(3_000, 32))
    rows = [
        (n, vector, 1)
        for n, vector in enumerate([*dense_cluster, *rng.normal(size=(20, 32))])
    ]
    result_df = find_near_duplicate_vectors(
        table(rows, EMBEDDINGS_SCHEMA), CosineSimilarityConfig(tile_rows=50)
    )

    singletons = [(n, 0, n, True) for n in range(3_000, 3_020)]
    assert_rows(result_df, [(n, 2_999, 0, n == 0) for n in range(3_000)] + singletons)
    assert tiled_dfs[0].count() < 2 * len(rows)


def test_hyperplane_count_grows_with_label_size():
    planes = evaluate(
        CosineSimilarityConfig().planes, "bigint", [1, 5_000, 10**6, 10**9]
    )
    assert planes[0] == planes[1] == 0 < planes[2] < planes[3]
    assert (
        evaluate(CosineSimilarityConfig(shuffle_cost=5).planes, "bigint", [280])[0] > 0
    )


def test_estimates_are_unbiased_and_rarely_fall_below_their_bound():
    pair = Vectors.of(np.array([[1, 0, 0], [0.93, np.sqrt(1 - 0.93**2), 0]]))
    errors, bounds = [], []
    for seed in range(3000):
        quantizer = Quantizer(seed)
        codes, factors = quantizer.encode(pair)
        errors.append(0.93 - estimates(codes, factors, quantizer.rotated(pair))[0, 1])
        bounds.append(error_bounds(factors, 64, 0.93, miss_chance=0.05)[0])
    assert np.mean(errors) == pytest.approx(0, abs=0.002)
    assert 0 < np.mean(np.greater(errors, bounds)) <= 0.05


def test_handles_edge_case_rows():
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, infinity]]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(1, [1.0, 0.0], None), (2, [1.0, 0.0], None), (3, [1.0, 0.0], 2)]
    rows += [(4, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    duplicates = [
        (5, [3e38, 0.0], 1),
        (5, [3e38, 0.0], 1),
        (6, [1e-40, 0.0], 1),
        (7, [1.0, 0.3], 1),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(table(rows + duplicates, EMBEDDINGS_SCHEMA))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    assert_rows(
        result_df,
        singletons + [(vec_id, 3, 5, vec_id == 5) for vec_id, *_ in duplicates],
    )


def test_empty_input_returns_no_rows():
    empty_df = table([], EMBEDDINGS_SCHEMA).withColumn(
        "label", col("label").cast("string")
    )
    assert find_near_duplicate_vectors(empty_df).isEmpty()
