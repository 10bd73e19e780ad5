"""Per-group order statistics: exact quantiles and top-N rows."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, when

from swapmeet.operators.scans import group_sum, running_sum, scan
from swapmeet.sources.scratch import materialize


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, **quantiles: Fraction
) -> DataFrame:
    """Return each group's `row_count` (n) and, for each quantile q, the value at rank ceil(q * n).

    Spark's `percentile` collects all of a group's values in one task. To avoid that, this counts
    rows per distinct value, then accumulates the counts with a scan that slices large groups.
    """
    counts = materialize(rows.groupBy(*keys, value_col).agg(count("*").alias("_rows")))
    cumulative = scan(
        counts,
        keys,
        [value_col],
        _through=running_sum("_rows"),
        _size=group_sum("_rows"),
    )

    def quantile_value(quantile: Fraction) -> Column:
        reaches_rank = (
            col("_through") * quantile.denominator >= col("_size") * quantile.numerator
        )
        return F.min(when(reaches_rank, col(value_col)))

    return cumulative.groupBy(*keys).agg(
        F.sum("_rows").alias("row_count"),
        *[quantile_value(quantile).alias(name) for name, quantile in quantiles.items()],
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based `position` column.

    Spark applies the limit before the shuffle (for n up to its `windowGroupLimitThreshold`),
    so each input partition shuffles at most `n` rows per group, regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(col("position") <= n)
