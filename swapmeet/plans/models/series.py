"""Per-category time series models: a repeat-sales price index and a sales forecast."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    greatest,
    lag,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    struct,
    try_divide,
    when,
)

from swapmeet.functions.dates import date_literal, as_date, format_month, month_index
from swapmeet.functions.statuses import is_sale
from swapmeet.operators.levels import balances_per_period
from swapmeet.plans.deals import get_sales_with_listings, with_listing_columns
from swapmeet.sources.scratch import materialize
from swapmeet.sources.tables import read_tables

FORECAST_START = date(2024, 12, 1)

# Half-life of the exponential decay that weights past days in the forecast.
HALF_LIFE_DAYS = 90

# Smoothing: at this many sales, category and global weekly seasonality have equal weight.
PRIOR_SALES = 2_000

# Regularizes the slope so that only a few weeks of history do not produce a steep trend.
PRIOR_SPREAD_DAYS = 28


def compute_repeat_sales_index(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Compute a monthly price index per category from listings sold in more than one month.

    Uses the repeat-sales regression of Bailey, Muth and Nourse (1963), which compares each item
    only with itself to control for changes in product mix. The earliest month is the base (100),
    and months not connected to it by a chain of repeat sales are dropped.

    Sales are aggregated by month pair, so the number of months bounds each category's system size.
    """

    # Nested so that it is pickled by value and executors do not need the package installed.
    def solve_index(month_pairs: pa.Table) -> pa.Table:
        endpoints = np.stack(
            [month_pairs["earlier"].to_numpy(), month_pairs["later"].to_numpy()]
        )
        months = np.unique(endpoints)
        from_idx, to_idx = np.searchsorted(months, endpoints)
        counts, growth = np.zeros((2, len(months), len(months)))
        counts[from_idx, to_idx] = counts[to_idx, from_idx] = month_pairs[
            "pairs"
        ].to_numpy()
        growth[from_idx, to_idx] = month_pairs["growth"].to_numpy()

        is_connected = months == months[0]
        while (frontier := counts[is_connected].any(axis=0) & ~is_connected).any():
            is_connected |= frontier
        free_idx = np.flatnonzero(is_connected)[1:]
        normal_matrix = np.diag(counts.sum(axis=0)) - counts
        net_growth = growth.sum(axis=0) - growth.sum(axis=1)
        log_index = np.linalg.solve(
            normal_matrix[np.ix_(free_idx, free_idx)], net_growth[free_idx]
        )
        return pa.table(
            {
                "category": pa.repeat(month_pairs["category"][0], len(free_idx) + 1),
                "month": months[is_connected],
                "price_index": 100 * np.exp(np.append(0.0, log_index)),
                "pair_count": counts.sum(axis=0)[is_connected].astype("int64"),
            }
        )

    schema = "category string, month int, price_index double, pair_count long"
    index_df = (
        _aggregate_repeat_sale_pairs(purchases, products)
        .groupBy("category")
        .applyInArrow(solve_index, schema)
    )
    return index_df.withColumn("month", format_month("month"))


def _aggregate_repeat_sale_pairs(
    purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Count repeat-sale `pairs` and sum log `growth` per category, `earlier` and `later` month.

    Only a listing's first and last sale of a month can be in a pair, so the window runs over one
    row per listing and month.
    """
    sort_key = struct("created_at", "purchase_id")
    listing_window = Window.partitionBy("product_id").orderBy("later")
    pairs = (
        purchases.filter(is_sale() & (col("amount") > 0))
        .groupBy("product_id", month_index("created_at").alias("later"))
        .agg(
            min_by("amount", sort_key).alias("first"),
            max_by("amount", sort_key).alias("last"),
        )
        .withColumn("earlier", lag("later").over(listing_window))
        .withColumn("growth", log("first") - log(lag("last").over(listing_window)))
        .filter(col("earlier").isNotNull())
    )
    return (
        with_listing_columns(pairs, products, "category")
        .groupBy("category", "earlier", "later")
        .agg(count("*").alias("pairs"), F.sum("growth").alias("growth"))
    )


def forecast_category_sales(
    purchases: DataFrame,
    products: DataFrame,
    start: date = FORECAST_START,
    days: int = 28,
) -> DataFrame:
    """Forecast daily sales per category for `days` days from `start`, using earlier sales.

    The forecast is an exponentially weighted linear trend of the daily counts, multiplied by a
    day-of-week factor. `period` is the offset in days from `start`, negative for historical days.
    """
    period, sales = col("period"), col("sales")
    daily_counts = (
        get_sales_with_listings(purchases, products)
        .groupBy(
            "category",
            datediff(as_date("created_at"), date_literal(start)).alias("period"),
        )
        .agg(count("*").alias("sales"))
    )
    dense_counts = materialize(
        balances_per_period(daily_counts, ["category"], [], lit(days - 1))
        .fillna({"sales": 0})
        .withColumn("weekday", pmod(period, 7))
    )
    weight = when(period < 0, F.pow(2.0, period / HALF_LIFE_DAYS))

    def weighted_sum(value: Column, *keys: str) -> Column:
        return coalesce(F.sum(weight * value).over(Window.partitionBy(*keys)), lit(0.0))

    def weighted_mean(value: Column) -> Column:
        return try_divide(
            weighted_sum(value, "category"), weighted_sum(lit(1), "category")
        )

    def weekday_factor(prior: Column, prior_sales: float, *keys: str) -> Column:
        observed = weighted_sum(sales, *keys)
        expected = weighted_sum(col("line"), *keys)
        return (observed + prior * prior_sales / 7) / (expected + prior_sales / 7)

    offset = col("offset")
    slope = weighted_mean(offset * sales) / (
        weighted_mean(offset * offset) + PRIOR_SPREAD_DAYS**2
    )
    return (
        dense_counts.withColumn(
            "first", F.min(period).over(Window.partitionBy("category"))
        )
        .filter(col("first") < 0)
        .withColumn("offset", period - weighted_mean(period))
        .withColumn("line", greatest(weighted_mean(sales) + slope * offset, lit(0.0)))
        .withColumn("market", weekday_factor(lit(1.0), PRIOR_SALES / 20, "weekday"))
        .withColumn(
            "factor", weekday_factor(col("market"), PRIOR_SALES, "weekday", "category")
        )
        .filter(period >= 0)
        .select(
            "category",
            date_add(date_literal(start), period).alias("day"),
            sales.alias("actual_sales"),
            (col("line") * col("factor")).alias("forecast_sales"),
        )
    )


def run_repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index per category from listings that sold more than once."""
    return compute_repeat_sales_index(
        *read_tables(spark, data_dir, "purchases", "products")
    )


def run_forecast_category_sales(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START, days: int = 28
) -> DataFrame:
    """Forecast each category's daily sales for the coming weeks."""
    tables = read_tables(spark, data_dir, "purchases", "products")
    return forecast_category_sales(*tables, start, days)
