"""Approximate distinct counts, quantiles, heavy hitters and overlaps, each in one pass over sales.

Each task pre-aggregates its rows, so only sketches are shuffled, regardless of group size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    substring_index,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from swapmeet.functions.dates import as_date, format_month, month_index
from swapmeet.functions.statuses import is_sale
from swapmeet.plans.deals import get_sales_with_listings
from swapmeet.sources.outputs import publish
from swapmeet.sources.scratch import materialize, new_folder
from swapmeet.sources.tables import read_table, read_tables

# Standard error is about 1.1% for 2**13 HyperLogLog buckets and 0.8% for 2**14 theta entries.
HLL_LOG_BUCKETS = 13
THETA_LOG_ENTRIES = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_reach_summaries(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the sales count and HLL sketches of buyers and sellers per day and category."""
    return (
        get_sales_with_listings(purchases, products)
        .groupBy("category", as_date("created_at").alias("day"))
        .agg(
            count("*").alias("sales"),
            hll_sketch_agg("buyer_id", HLL_LOG_BUCKETS).alias("buyers"),
            hll_sketch_agg("seller_id", HLL_LOG_BUCKETS).alias("sellers"),
        )
    )


def approx_sales_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct buyers and sellers per category by month, by year and overall (`ALL`)."""
    month = format_month(month_index("day"))
    periods = array(month, substring_index(month, "-", 1), lit("ALL"))
    return (
        summaries.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("sales").alias("total_sales"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
            hll_sketch_estimate(hll_union_agg("sellers")).alias("approx_sellers"),
        )
    )


def approx_price_quantiles(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate sale amount quantiles per category and condition, without interpolation."""
    quantiles = percentile_approx(
        "amount", list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        get_sales_with_listings(purchases, products, "condition")
        .groupBy("category", "condition")
        .agg(
            count("*").alias("total_sales"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ],
        )
    )


def approx_busiest_sellers(purchases: DataFrame, share: float = 0.01) -> DataFrame:
    """Return all sellers with at least `share` of a month's sales, and none below `share / 2`.

    A frequent-items sketch tracking k sellers has a count error below 3 / k of total sales. It
    is sized for an error of `share / 10`, and the threshold is midway between the two bounds.
    """
    threshold = 0.75 * share
    top_k = lit(math.ceil(2 / share))
    max_tracked = lit(math.ceil(30 / share))
    top_sellers = call_function("approx_top_k", col("seller_id"), top_k, max_tracked)
    return (
        purchases.filter(is_sale())
        .groupBy(month_index("created_at").alias("month"))
        .agg(count("*").alias("month_sales"), top_sellers.alias("leaders"))
        .select("*", inline("leaders").alias("seller_id", "approx_sales"))
        .filter(col("approx_sales") >= threshold * col("month_sales"))
        .select(
            format_month("month").alias("month"),
            "seller_id",
            "month_sales",
            "approx_sales",
        )
    )


def approx_category_overlap(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the size of the buyer intersection and union for each pair of categories.

    Buyers are first aggregated into one sketch per category, so the unpartitioned window and the
    self-join process only a few rows.
    """
    sketches = materialize(
        get_sales_with_listings(purchases, products)
        .groupBy("category")
        .agg(theta_sketch_agg("buyer_id", THETA_LOG_ENTRIES).alias("buyers"))
    )
    ranked = sketches.withColumn("place", row_number().over(Window.orderBy("category")))
    preceding_ranks = explode(sequence(lit(0), col("place") - 1))
    exploded = ranked.withColumn("place", preceding_ranks).toDF(
        "category_b", "buyers_b", "place"
    )
    union_size = theta_sketch_estimate(
        theta_union("buyers_a", "buyers_b", THETA_LOG_ENTRIES)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("buyers_a", "buyers_b")
    )
    return exploded.join(
        ranked.toDF("category_a", "buyers_a", "place"), "place"
    ).select(
        "category_a",
        "category_b",
        least(intersection_size, union_size).alias("shared_buyers"),
        union_size.alias("either_buyers"),
    )


def run_approx_sales_reach(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct buyers and sellers per period."""
    summaries = daily_reach_summaries(
        *read_tables(spark, data_dir, "purchases", "products")
    )
    output_dir = work_dir or new_folder(spark, "reach")
    return approx_sales_reach(publish(summaries, f"{output_dir}/daily_reach"))


def run_approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale amount quantiles per category and condition."""
    return approx_price_quantiles(
        *read_tables(spark, data_dir, "purchases", "products")
    )


def run_approx_busiest_sellers(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find sellers that account for a large share of a month's sales."""
    return approx_busiest_sellers(read_table(spark, data_dir, "purchases"), share)


def run_approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared buyers for each pair of categories."""
    return approx_category_overlap(
        *read_tables(spark, data_dir, "purchases", "products")
    )
