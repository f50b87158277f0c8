import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from railwait.functions.numbers import floor_div
from railwait.operators.ordering import (
    top_rows,
    top_rows_per_key,
    with_ranks,
    with_running_totals,
)
from railwait.session import session_settings
from tests.support import assert_rows, physical_plan, table

SCHEMA = "key string, place int, amount int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    positions = rng.sample(range(-200, 200), 150)
    return [
        (rng.choice(["a", "a", "b", None]), pos, rng.randrange(-9, 9))
        for pos in positions
    ]


@pytest.mark.parametrize("include_current", [True, False])
def test_running_totals_carry_across_blocks(rows, include_current):
    def sum_before(key, end):
        amounts = [
            amount for row_key, pos, amount in rows if row_key == key and pos < end
        ]
        return sum(amounts) if amounts else None

    totals_df = with_running_totals(
        table(rows, SCHEMA),
        keys=["key"],
        order=["place"],
        block=floor_div(col("place"), 16),
        totals={"so_far": (F.sum, "amount")},
        include_current=include_current,
        overall={"whole": "so_far"},
    )
    assert_rows(
        totals_df,
        [
            (
                *row,
                sum_before(row[0], row[1] + include_current),
                sum_before(row[0], 999),
            )
            for row in rows
        ],
    )


@pytest.mark.parametrize("ranges", ["8", "200"])
def test_ranks_are_independent_of_shuffle_partition_count(spark, rows, ranges):
    with session_settings(spark, {"spark.sql.shuffle.partitions": ranges}):
        ranked_df = with_ranks(
            table(rows, SCHEMA), {"rank": [-col("amount"), col("place")]}
        )
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))
    assert_rows(ranked_df, [(*row, rank) for rank, row in enumerate(sorted_rows, 1)])


def test_top_rows_applies_partial_limit_before_shuffle(rows):
    partitioned_df = table(rows, SCHEMA).repartition(4)
    assert "TakeOrderedAndProject" in physical_plan(
        top_rows(partitioned_df, ["place"], 3)
    )
    assert "3, Partial" in physical_plan(
        top_rows_per_key(partitioned_df, ["key"], ["place"], 3)
    )
