import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from railwait.functions.numbers import floor_div
from railwait.operators.runs import collapse_runs
from tests.support import assert_rows, table


@pytest.mark.parametrize("block_sizes", [[1], [10], [4, 32]])
def test_merges_runs_across_block_boundaries(block_sizes):
    rng = random.Random(5)
    histories = {
        "steady": "x" * 100,
        "restless": "xy" * 50,
        None: "".join(rng.choice("xy") * rng.choice([1, 1, 2, 25]) for _ in range(40)),
    }
    rows, expected = [], []
    for key, history in histories.items():
        rows += [(key, pos, state, 1) for pos, state in enumerate(history)]
        for state, run in groupby(range(len(history)), history.__getitem__):
            positions = list(run)
            expected.append((key, positions[0], state, len(positions)))

    runs_df = collapse_runs(
        table(
            rng.sample(rows, len(rows)),
            "key string, start int, state string, length long",
        ),
        keys=["key"],
        order=["start"],
        blocks=[floor_div(col("start"), size) for size in block_sizes],
        continues=lambda previous: previous("state") == col("state"),
        totals=lambda _: {"length": F.sum("length")},
    )
    assert_rows(runs_df, expected)
