import random

from pyspark.sql.functions import bit_or, col, inline

from railwait.functions.bitmaps import bit_mask, word_index, set_bit_ranges
from tests.support import collect_sorted_rows, table


def test_set_bit_ranges_cover_each_distinct_number_once():
    rng = random.Random(3)
    numbers = [
        *range(-70, 200),
        *rng.choices(range(1000, 1300), k=300),
        -(2**63),
        2**63 - 1,
    ]
    number = col("number")
    ranges = collect_sorted_rows(
        table(zip(numbers), "number bigint")
        .groupBy(word_index(number).alias("word"))
        .agg(bit_or(bit_mask(number)).alias("bits"))
        .select(inline(set_bit_ranges(col("word"), col("bits"))))
    )
    unpacked = [value for first, last in ranges for value in range(first, last + 1)]
    assert sorted(unpacked) == sorted(set(numbers))
    assert {(-70, -65), (-64, -1), (0, 63), (192, 199)} < set(ranges)
