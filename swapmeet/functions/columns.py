"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    struct,
    when,
    xxhash64,
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def matching_values(cases: Iterable[tuple[Column, Column]]) -> Column:
    """Return an array of the values whose condition is true, to check many rules in one pass."""
    empty_array = array()
    matches = [
        when(condition, array(value)).otherwise(empty_array)
        for condition, value in cases
    ]
    return concat(empty_array, *matches)


def fill_nulls_with_zero(*column_names: str) -> list[Column]:
    """Replace nulls with 0 in the named columns, e.g. counts and sums after an outer join."""
    return [coalesce(name, lit(0)).alias(name) for name in column_names]


def sum_columns(column_names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in column_names]


def fingerprint(value: Column | str) -> Column:
    """Aggregate a group's values into an order-independent 128-bit hash without collecting them."""
    hashes = [xxhash64(lit(seed), value).cast("decimal(28,0)") for seed in range(2)]
    return struct(*map(F.sum, hashes))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
