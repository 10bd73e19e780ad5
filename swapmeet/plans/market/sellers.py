"""Seller metrics. Data may be skewed, as one seller can account for a large share of orders."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, desc

from swapmeet.functions.columns import union_by_name, sum_columns
from swapmeet.functions.dates import (
    format_month,
    month_index,
    as_of_date,
    seconds_between,
)
from swapmeet.functions.numbers import TOTAL_TYPE, exact_mean, percent, total
from swapmeet.functions.statuses import (
    NEGATIVE_RATING,
    is_awaiting_delivery,
    has_status,
    is_sale,
)
from swapmeet.model import TIMESTAMP_TYPE
from swapmeet.operators.joins import prepare_for_skew_join
from swapmeet.operators.ranking import exact_quantiles, top_n_per_group
from swapmeet.operators.scans import group_sum, running_count, running_sum, scan
from swapmeet.plans.deals import get_sales_with_listings, with_user_names
from swapmeet.plans.reports.sales import DEFAULT_REPORT_DATE
from swapmeet.sources.scratch import materialize
from swapmeet.sources.tables import read_table, read_tables


def seller_concentration(purchases: DataFrame) -> DataFrame:
    """Rank all sellers by revenue and compute the cumulative market share at each rank."""
    seller_totals = (
        purchases.filter(is_sale())
        .groupBy("seller_id")
        .agg(count("*").alias("total_sales"), total("amount").alias("revenue"))
    )
    ranked = scan(
        materialize(seller_totals).withColumn("descending", -col("revenue")),
        [],
        ["descending", "seller_id"],
        position=running_count(),
        cumulative_revenue=running_sum("revenue"),
        market_revenue=group_sum("revenue"),
    )
    return ranked.select(
        *seller_totals.columns,
        "position",
        col("cumulative_revenue").cast(TOTAL_TYPE),
        percent("cumulative_revenue", "market_revenue").alias("cumulative_percent"),
    )


def seller_scorecard(
    users: DataFrame, products: DataFrame, purchases: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Summarize inventory, sales, backlog, cancellations and reviews per seller.

    Includes every user who has listed or sold a product.
    """
    inventory = products.select(
        "seller_id", has_status("active").cast("long").alias("active_products")
    )
    order_stats = purchases.groupBy("seller_id", "buyer_id").agg(
        count_if(is_sale()).alias("total_sales"),
        total("amount", is_sale()).alias("revenue"),
        bool_or(is_sale()).cast("long").alias("unique_buyers"),
        count_if(has_status("cancelled")).alias("cancelled_orders"),
        count_if(is_awaiting_delivery()).alias("backlog_orders"),
    )
    activity = union_by_name([inventory, order_stats.drop("buyer_id")])
    metric_columns = [name for name in activity.columns if name != "seller_id"]
    seller_totals = activity.groupBy(col("seller_id").alias("user_id")).agg(
        *sum_columns(metric_columns)
    )
    review_stats = reviews.groupBy(col("reviewed_id").alias("user_id")).agg(
        count("*").alias("reviews_received"),
        count_if(col("rating") <= NEGATIVE_RATING).alias("negative_reviews"),
        exact_mean("rating").alias("avg_rating_received"),
    )
    return (
        users.select("user_id", "name")
        .join(seller_totals, "user_id")
        .join(review_stats, "user_id", "left")
        .fillna(0, [*metric_columns, "reviews_received", "negative_reviews"])
        .withColumn("revenue", col("revenue").cast(TOTAL_TYPE))
    )


def delivery_times(purchases: DataFrame) -> DataFrame:
    """Compute each seller's exact median, p90 and maximum time from payment to delivery."""
    durations = purchases.filter(
        has_status("delivered") & (col("delivered_at") >= col("paid_at"))
    ).select("seller_id", seconds_between("paid_at", "delivered_at").alias("seconds"))
    return exact_quantiles(
        durations,
        ["seller_id"],
        "seconds",
        median_seconds=Fraction(1, 2),
        p90_seconds=Fraction(9, 10),
        max_seconds=Fraction(1),
    ).withColumnRenamed("row_count", "deliveries")


def overdue_deliveries(purchases: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return undelivered orders whose wait at the start of `as_of` exceeds their seller's p90.

    The threshold is per seller because normal delivery times vary between sellers.
    `deliveries` is the sample size behind the p90.
    """
    baseline_columns = ("p90_seconds", "deliveries")
    seller_baselines = delivery_times(purchases).select("seller_id", *baseline_columns)
    return (
        purchases.filter(is_awaiting_delivery())
        .withColumn(
            "waited_seconds",
            seconds_between("paid_at", as_of_date(as_of).cast(TIMESTAMP_TYPE)),
        )
        .join(prepare_for_skew_join(seller_baselines), "seller_id")
        .filter(col("waited_seconds") > col("p90_seconds"))
        .select(
            "purchase_id",
            "seller_id",
            "amount",
            "paid_at",
            "waited_seconds",
            *baseline_columns,
        )
    )


def top_sellers_per_category(
    purchases: DataFrame, products: DataFrame, users: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top `n` sellers by revenue per month and category, with their revenue share."""
    group_keys = ["month", "category"]
    seller_totals = materialize(
        get_sales_with_listings(purchases, products)
        .groupBy(month_index("created_at").alias("month"), "category", "seller_id")
        .agg(count("*").alias("total_sales"), total("amount").alias("revenue"))
    )
    market_totals = seller_totals.groupBy(*group_keys).agg(
        total("revenue").alias("market_revenue")
    )
    top_sellers = top_n_per_group(
        seller_totals, group_keys, [desc("revenue"), "seller_id"], n
    )
    return with_user_names(
        top_sellers.join(market_totals, group_keys), users, "left", seller="seller_id"
    ).select(
        format_month("month").alias("month"),
        "category",
        "position",
        "seller_id",
        "seller",
        "total_sales",
        "revenue",
        percent("revenue", "market_revenue").alias("share_percent"),
    )


def run_seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all sellers ranked by revenue, with cumulative market share."""
    return seller_concentration(read_table(spark, data_dir, "purchases"))


def run_seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inventory, sales, backlog, cancellations and reviews in one row per seller."""
    tables = read_tables(spark, data_dir, "users", "products", "purchases", "reviews")
    return seller_scorecard(*tables)


def run_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's median, p90 and maximum time from payment to delivery."""
    return delivery_times(read_table(spark, data_dir, "purchases"))


def run_overdue_deliveries(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Report undelivered orders that have waited longer than their seller's p90 delivery time."""
    return overdue_deliveries(read_table(spark, data_dir, "purchases"), as_of)


def run_top_sellers_per_category(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Report the top sellers by revenue in each category and month."""
    tables = read_tables(spark, data_dir, "purchases", "products", "users")
    return top_sellers_per_category(*tables, n)
