"""An exact similarity join for strings within a Levenshtein distance of two.

Each string is split into equal segments. Two edits affect at most two segments, so the remaining
segments appear unchanged in any matching string. Joining on signatures of those segments finds
every match. A signature covers five sixths of the string, so a common suffix such as "Station"
does not skew the join. The number of signatures per string is independent of its length.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    substring,
    xxhash64,
)

from railwait.functions.constants import nested_literal
from railwait.functions.numbers import truncating_div
from railwait.operators.partitioning import spread

MAX_EDITS = 2

_SEGMENTS = 12
_SEGMENT_PAIRS = list(combinations(range(_SEGMENTS), 2))

# Possible length changes, in characters, of the two edited segments.
_LENGTH_DELTAS = [
    (first, second)
    for first in range(-MAX_EDITS, MAX_EDITS + 1)
    for second in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(first) + abs(second) <= MAX_EDITS
]


def fuzzy_match(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two single-column DataFrames on an edit distance of at most ``MAX_EDITS``.

    The column names must differ. The result contains both columns and their edit ``distance`` in
    code points.
    """
    # Enumerating all length deltas multiplies the signature count, so do it on the smaller side.
    smaller, larger = sorted((left, right), key=DataFrame.count)
    columns = [*left.columns, *right.columns]
    candidates = (
        _compute_signatures(larger, [(0, 0)])
        .hint("shuffle_hash")
        .join(
            _compute_signatures(smaller, _LENGTH_DELTAS).hint("shuffle_hash"),
            "signature",
        )
    )
    distance = levenshtein(*columns, MAX_EDITS).alias("distance")
    return candidates.select(*columns, distance).where(col("distance") >= 0).distinct()


def _explode_pairs(pairs: list[tuple[int, int]]) -> Column:
    return explode(nested_literal(pairs, "array<array<int>>"))


def _compute_signatures(
    df: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Hash each string with two segments omitted, segmenting by the target string's length."""
    text = col(df.columns[0])
    first_segment = col("segments")[0]
    second_segment = col("segments")[1]
    first_delta = col("growth")[0]
    second_delta = col("growth")[1]
    target_length = col("length") - first_delta - second_delta

    def slice_segments(
        from_segment: Column, to_segment: Column, offset: Column
    ) -> Column:
        start, end = (
            truncating_div(target_length * segment, _SEGMENTS).cast("int")
            for segment in (from_segment, to_segment)
        )
        return substring(text, start + offset + 1, end - start)

    signature = xxhash64(
        target_length,
        "segments",
        slice_segments(lit(0), first_segment, lit(0)),
        slice_segments(first_segment + 1, second_segment, first_delta),
        slice_segments(second_segment + 1, lit(_SEGMENTS), first_delta + second_delta),
    )
    return (
        spread(df, df.columns[0])
        .distinct()
        .withColumn("length", length(text).cast("bigint"))
        .withColumn("growth", _explode_pairs(length_deltas))
        .withColumn("segments", _explode_pairs(_SEGMENT_PAIRS))
        .where(target_length >= 0)
        .select(text, signature.alias("signature"))
    )
