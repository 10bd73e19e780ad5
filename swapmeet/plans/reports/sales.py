"""Sales reports: purchase-level detail, and aggregates by category and month."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
)

from swapmeet.functions.dates import days_since, format_month, month_index
from swapmeet.functions.numbers import discount_percent, exact_mean, safe_divide, total
from swapmeet.functions.statuses import is_awaiting_delivery, has_status, is_sale
from swapmeet.model import SALE_STATUSES
from swapmeet.operators.joins import BROADCAST_ROWS
from swapmeet.plans.deals import with_listing_columns, with_user_names, with_party_names
from swapmeet.sources.scratch import materialize
from swapmeet.sources.tables import read_table, read_tables

# Default reporting date for the `run_` functions, fixed so that their output is reproducible.
DEFAULT_REPORT_DATE = date(2025, 1, 1)

TOP_SALES = 5

# Extra purchases that `top_sales` fetches in case some have no matching listing or user.
EXTRA_CANDIDATES = 100

MONTHLY_SALES_SCHEMA = (
    "month string, total_orders long, revenue decimal(20,2), avg_order_value decimal(10,2), "
    "unique_buyers long, active_sellers long"
)


def top_sales(
    purchases: DataFrame, products: DataFrame, users: DataFrame, n: int = TOP_SALES
) -> DataFrame:
    """Return the top `n` delivered purchases by amount, breaking ties by lowest `purchase_id`.

    Purchases without a matching listing, seller and buyer are excluded. Only the top candidates
    are joined, and they are broadcast to avoid a shuffle unless they exceed `BROADCAST_ROWS`.
    Falls back to joining all delivered purchases if fewer than `n` candidates match.
    """

    def top_by_amount(df: DataFrame, limit: int) -> DataFrame:
        return df.orderBy(desc("amount"), "purchase_id").limit(limit)

    def join_details(
        df: DataFrame, join_hint: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        df = with_listing_columns(join_hint(df), products, "title", "category")
        df = with_user_names(join_hint(df), users, seller="seller_id")
        return with_user_names(join_hint(df), users, buyer="buyer_id")

    delivered = purchases.filter(has_status("delivered")).drop(
        "status", "paid_at", "delivered_at"
    )
    join_hint = broadcast if n + EXTRA_CANDIDATES <= BROADCAST_ROWS else lambda df: df
    candidates = materialize(
        join_details(top_by_amount(delivered, n + EXTRA_CANDIDATES), join_hint)
    )
    if len(candidates.take(n)) < n:
        candidates = join_details(delivered, lambda df: df)
    return top_by_amount(candidates, n).select(
        "title",
        "category",
        col("amount").alias("sold_price"),
        "seller",
        "buyer",
        col("created_at").alias("sold_date"),
    )


def delivery_backlog(
    purchases: DataFrame,
    products: DataFrame,
    users: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Return purchases awaiting delivery, ordered by days since payment descending, nulls first.

    `as_of` is the reporting date, not a filter, so later payments have a negative `days_waiting`.
    """
    backlog = with_listing_columns(
        purchases.filter(is_awaiting_delivery()), products, "title"
    )
    return (
        with_party_names(backlog, users)
        .select(
            "purchase_id",
            col("title").alias("product_name"),
            "seller",
            "buyer",
            "amount",
            "paid_at",
            days_since("paid_at", as_of).alias("days_waiting"),
        )
        .orderBy(desc_nulls_first("days_waiting"), "purchase_id")
    )


def discounted_sales(
    purchases: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Return delivered purchases made below the stored list price, largest discount first."""
    delivered = with_listing_columns(
        purchases.filter(has_status("delivered")), products, "title", "price"
    )
    return (
        with_party_names(delivered.filter(col("amount") < col("price")), users)
        .withColumn("discount_percent", discount_percent("price", "amount"))
        .orderBy(desc_nulls_first("discount_percent"), "purchase_id")
        .select(
            "title",
            col("price").alias("listed_price"),
            col("amount").alias("sold_price"),
            "discount_percent",
            "seller",
            "buyer",
        )
    )


def category_sales(
    purchases: DataFrame, products: DataFrame, statuses: Sequence[str] = SALE_STATUSES
) -> DataFrame:
    """Return sales count, revenue and distinct listings sold per category, most sales first.

    Pre-aggregating by listing reduces the join input and avoids a distinct count.
    """
    sales_by_listing = (
        purchases.filter(is_sale(statuses))
        .groupBy("product_id")
        .agg(count("*").alias("sales"), F.sum("amount").alias("revenue"))
    )
    return (
        with_listing_columns(sales_by_listing, products, "category")
        .groupBy("category")
        .agg(
            F.sum("sales").alias("total_sales"),
            total("revenue").alias("total_revenue"),
            safe_divide(F.sum("revenue"), F.sum("sales")).alias("avg_sale_price"),
            count("*").alias("unique_products_sold"),
        )
        .orderBy(desc("total_sales"), "category")
    )


def monthly_sales(
    purchases: DataFrame, statuses: Sequence[str] = SALE_STATUSES
) -> DataFrame:
    """Return orders, revenue and exact buyer and seller counts by order month, latest first."""
    return (
        purchases.filter(is_sale(statuses))
        .groupBy(month_index("created_at").alias("month"))
        .agg(
            count("*").alias("total_orders"),
            total("amount").alias("revenue"),
            exact_mean("amount").alias("avg_order_value"),
            count_distinct("buyer_id").alias("unique_buyers"),
            count_distinct("seller_id").alias("active_sellers"),
        )
        .withColumn("month", format_month("month"))
        .orderBy(desc("month"))
    )


def run_top_sales(spark: SparkSession, data_dir: str, n: int = TOP_SALES) -> DataFrame:
    """Report the top delivered purchases by amount."""
    return top_sales(*read_tables(spark, data_dir, "purchases", "products", "users"), n)


def run_delivery_backlog(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Report paid purchases awaiting delivery, with the days since payment."""
    return delivery_backlog(
        *read_tables(spark, data_dir, "purchases", "products", "users"), as_of
    )


def run_discounted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered purchases made below the list price."""
    return discounted_sales(
        *read_tables(spark, data_dir, "purchases", "products", "users")
    )


def run_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, revenue and distinct listings sold per category."""
    return category_sales(*read_tables(spark, data_dir, "purchases", "products"))


def run_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, revenue, buyers and sellers per month."""
    return monthly_sales(read_table(spark, data_dir, "purchases"))
