"""Bitmap encoding of integer sets as 64-bit words.

Grouping by :func:`word_index` with ``bit_or`` of :func:`bit_mask` deduplicates values and
compresses dense sequences, such as offsets, by a factor of 64 before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    getbit,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    zip_with,
)

_WORD_BITS = 64
_WORD_SHIFT = 6


def word_index(number: Column) -> Column:
    return shiftright(number, _WORD_SHIFT)


def bit_mask(number: Column) -> Column:
    position = pmod(number, lit(_WORD_BITS)).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def set_bit_ranges(word_idx: Column, bits: Column) -> Column:
    """Return the ``first`` and ``last`` integer of each contiguous range encoded in a word."""

    def get_set_bits(mask: Column) -> Column:
        positions = sequence(lit(0), lit(_WORD_BITS - 1))
        return F.filter(positions, lambda position: getbit(mask, position) == 1)

    base = word_idx * _WORD_BITS
    return zip_with(
        get_set_bits(bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))),
        get_set_bits(bits.bitwiseAND(bitwise_not(shiftrightunsigned(bits, 1)))),
        lambda first, last: struct(
            (base + first).alias("first"), (base + last).alias("last")
        ),
    )
