"""Converts per-period deltas into a running balance for every period, without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, sequence, when


def balances_per_period(
    deltas: DataFrame,
    keys: Sequence[str],
    balance_cols: Sequence[str],
    last_period: Column,
) -> DataFrame:
    """Return one row per group and period, from the group's first delta through `last_period`.

    `deltas` must have at most one row per group and integer `period`, so group size is bounded
    by the number of periods. Each column in `balance_cols` is replaced by its cumulative sum.
    Other columns keep their value in the original period and are null in gap-filled periods.
    """
    window = Window.partitionBy(*keys).orderBy("period")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    other_cols = [
        name for name in deltas.columns if name not in (*keys, *balance_cols, "period")
    ]
    intervals = deltas.filter(col("period") <= last_period).select(
        *keys,
        *other_cols,
        *[F.sum(name).over(cumulative_window).alias(name) for name in balance_cols],
        col("period").alias("_first"),
        coalesce(lead("period").over(window) - 1, last_period).alias("_last"),
    )
    filled = intervals.withColumn("period", explode(sequence("_first", "_last")))
    is_original = col("period") == col("_first")
    return filled.select(
        *keys,
        "period",
        *balance_cols,
        *[when(is_original, col(name)).alias(name) for name in other_cols],
    )
