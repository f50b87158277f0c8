from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from railwait.operators.sampling import sample_per_key
from railwait.session import session_settings
from tests.support import collect_sorted_rows, table

SCHEMA = "key int, value int"
ROWS = (
    [(0, n % 40) for n in range(100)]
    + [(1, 5)] * 30
    + [(None, None), (None, None), (None, 1)]
)


def test_samples_each_key_without_replacement():
    sampled_rows = collect_sorted_rows(
        sample_per_key(table(ROWS, SCHEMA), ["key"], 10, seed=0)
    )
    weights = Counter((key, weight) for key, _, weight in sampled_rows)
    assert weights == {(0, 10.0): 10, (1, 3.0): 10, (None, 1.0): 3}
    assert Counter(row[:2] for row in sampled_rows) <= Counter(ROWS)


def test_sample_depends_on_seed_but_not_row_order_or_partitioning():
    def sample(df, seed):
        return collect_sorted_rows(sample_per_key(df, ["key"], 10, seed))

    baseline = sample(table(ROWS, SCHEMA), 0)
    assert sample(table(reversed(ROWS), SCHEMA).repartition(5), 0) == baseline
    assert sample(table(ROWS, SCHEMA), 1) != baseline


def test_duplicate_rows_have_equal_sampling_probability():
    num_keys = 2000
    rows = [
        (key, value) for key in range(num_keys) for value in [0] * 6 + [1] * 3 + [2]
    ]
    counts = Counter(
        row[1]
        for row in collect_sorted_rows(
            sample_per_key(table(rows, SCHEMA), ["key"], 4, 0)
        )
    )
    assert [counts[value] / num_keys for value in range(3)] == pytest.approx(
        [2.4, 1.2, 0.4], abs=0.06
    )


def test_hot_key_sample_is_unbiased_and_independent_of_file_layout(spark, tmp_path):
    sample_size, num_rows = 200, 600_000
    # The first two thirds are duplicates of a single row.
    values = np.where(np.arange(num_rows) < num_rows * 2 // 3, -1, np.arange(num_rows))

    def write_and_sample(name, stored_values, split_bytes):
        path = f"{tmp_path}/{name}"
        pq.write_table(
            pa.table({"key": ["a"] * num_rows, "value": stored_values}), path, 10_000
        )
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        ):
            return collect_sorted_rows(
                sample_per_key(spark.read.parquet(path), ["key"], sample_size, 1)
            )

    sampled_rows = write_and_sample("one", values, "128m")
    assert sampled_rows == write_and_sample("other", values[::-1], "100k")
    assert len(sampled_rows) == sample_size and {
        weight for _, _, weight in sampled_rows
    } == {num_rows / sample_size}
    assert 0.55 < np.mean([value == -1 for _, value, _ in sampled_rows]) < 0.78
