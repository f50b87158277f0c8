"""Split a large bucket's pairwise comparisons into bounded tasks without materializing the pairs.

Members of the same group do not need to be compared. A bucket's ``main`` group and its remaining
members are partitioned into blocks, and each pair of blocks forms a tile unless both belong to the
main group. A skewed group, such as one with a third of all rows, therefore needs only linear work.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from railwait.operators.lookup import join_salted


def block_plan(group_col: str, block_weight: int) -> list[Column]:
    """Return aggregates for a bucket's main group and block counts, given one ``weight`` per group."""
    return [
        F.max(struct("weight", group_col))[group_col].alias("main"),
        ceil(F.max("weight") / block_weight).alias("main_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("other_blocks"),
    ]


def tile_count() -> Column:
    """Return the number of tiles in a bucket's block plan."""
    other_blocks = col("other_blocks")
    return other_blocks * (col("main_blocks") + (other_blocks - 1) / 2)


def deal_into_tiles(
    members: DataFrame,
    plans: DataFrame,
    bucket_cols: Sequence[str],
    member_col: str,
    group_col: str,
) -> DataFrame:
    """Replicate each member of a planned bucket to every ``tile`` that includes its block.

    ``is_left`` and ``is_right`` mark the member's side of the comparison. A block paired with the
    first main block has both flags set, so its members are also compared with each other.
    """
    in_main = col(group_col) == col("main")
    other_blocks = col("other_blocks")
    member_hash = xxhash64(*bucket_cols, member_col)
    block = when(in_main, other_blocks + pmod(member_hash, "main_blocks")).otherwise(
        pmod(member_hash, other_blocks)
    )
    num_partners = when(in_main, other_blocks).otherwise(
        other_blocks + col("main_blocks")
    )
    with_block = join_salted(members, plans, bucket_cols, member_col).withColumn(
        "block", block
    )
    paired = with_block.withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    low = least("block", "partner")
    high = greatest("block", "partner")
    return paired.where(low < high).select(
        *members.columns,
        (shiftleft(low, 32) + high).alias("tile"),
        (col("block") == low).alias("is_left"),
        ((col("block") == high) | (high == other_blocks)).alias("is_right"),
    )


def union_groups(
    groups: np.ndarray, member_index: int, other_indices: np.ndarray
) -> None:
    """Merge the members' groups in place under the smallest group id (flat-tree union-find)."""
    group_ids = groups[np.append(other_indices, member_index)]
    if group_ids.min() != group_ids.max():
        groups[np.isin(groups, group_ids)] = group_ids.min()
