"""Array expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat_ws,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
)

_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` references it.

    A plain column does not guarantee this: the optimizer may inline its expression into a lambda,
    where it would be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def cumulative_sum(numbers: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty array.

    Appending to an array copies it, so the sums are computed in small blocks.
    """

    def prefix_sums(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values), lit(_BLOCK))
        return transform(starts, lambda start: F.slice(values, start, _BLOCK))

    def accumulate_blocks(blocks: Column) -> Column:
        def accumulate_from(offsets: Column) -> Column:
            return transform(
                blocks, lambda b, i: F.slice(prefix_sums(b, offsets[i]), 2, _BLOCK)
            )

        return let(
            prefix_sums(transform(blocks, total), lit(0).cast("bigint")),
            accumulate_from,
        )

    return flatten(let(let(numbers, split_into_blocks), accumulate_blocks))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")
