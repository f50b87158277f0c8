"""Projection, union and null-filtering helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row even if a later filter references them.

    Predicate pushdown inlines projected expressions into the filter, which would re-parse a
    document for every predicate. Spark does not push filters into a generator.
    """
    columns_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(columns_struct)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with NULL."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a NULL in any given column. Unlike ``dropna``, this is pushed to the scan."""
    return reduce(lambda df, name: df.where(col(name).isNotNull()), columns, rows)
