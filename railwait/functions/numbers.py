"""Exact integer division and weighted aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, try_divide, when


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide an integer by a positive divisor, rounding toward negative infinity."""
    return truncating_div(dividend, divisor) - (dividend % divisor < 0).cast("bigint")


def sum_if(condition: Column, weight: Column) -> Column:
    """Sum the weights of rows matching the condition, as a weighted ``count_if``."""
    return F.sum(when(condition, weight).otherwise(0))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the weighted mean of non-null values."""
    return try_divide(
        F.sum(value.cast("double") * weight), sum_if(value.isNotNull(), weight)
    )
