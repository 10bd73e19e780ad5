"""Single-table queries that filter, sort or derive columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, desc_nulls_first, isnull, when

from swapmeet.functions.dates import as_date, days_since, as_of_date
from swapmeet.functions.statuses import (
    BEST_RATING,
    NEGATIVE_RATING,
    is_awaiting_delivery,
    has_status,
    is_sale,
)
from swapmeet.plans.reports.sales import DEFAULT_REPORT_DATE
from swapmeet.sources.tables import read_table


def run_all_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all purchases using the declared schema."""
    return read_table(spark, data_dir, "purchases")


def run_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's title and price; column pruning skips the long descriptions."""
    return read_table(spark, data_dir, "products").select(
        "product_id",
        col("title").alias("product_name"),
        col("price").alias("listed_price"),
    )


def run_active_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active listings."""
    products = read_table(spark, data_dir, "products")
    return products.filter(has_status("active")).select(
        "product_id", "category", "title", "price"
    )


def run_extreme_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative reviews and reviews at or above the top rating."""
    rating = col("rating")
    return (
        read_table(spark, data_dir, "reviews")
        .filter((rating <= NEGATIVE_RATING) | (rating >= BEST_RATING))
        .select("review_id", "reviewed_id", "rating")
    )


def run_all_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases that are paid, shipped or delivered."""
    purchases = read_table(spark, data_dir, "purchases")
    return purchases.filter(is_sale()).select("purchase_id", "status", "amount")


def run_purchases_without_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases with no delivery timestamp."""
    purchases = read_table(spark, data_dir, "purchases")
    return purchases.filter(isnull("delivered_at")).select(
        "purchase_id", "status", "paid_at"
    )


def run_purchases_awaiting_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases that are paid, or shipped but not delivered."""
    purchases = read_table(spark, data_dir, "purchases")
    return purchases.filter(is_awaiting_delivery()).select(
        "purchase_id", "status", "delivered_at"
    )


def run_purchases_by_payment_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchases sorted by payment time descending, nulls first."""
    return (
        read_table(spark, data_dir, "purchases")
        .select("purchase_id", "status", "paid_at")
        .orderBy(desc_nulls_first("paid_at"), "purchase_id")
    )


def run_most_expensive_listings(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return the top `n` active listings by price, breaking ties by smallest id."""
    return (
        run_active_listings(spark, data_dir)
        .orderBy(desc("price"), "product_id")
        .limit(n)
    )


def run_rounded_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each price to whole units, with halves rounded away from zero."""
    products = read_table(spark, data_dir, "products")
    return products.select("product_id", "price", F.round("price").alias("whole_price"))


def run_earned_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seller revenue per purchase: the amount if it is a sale, otherwise null."""
    earned = when(is_sale(), col("amount")).alias("earned")
    return read_table(spark, data_dir, "purchases").select(
        "purchase_id", "status", earned
    )


def run_account_ages(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Compute each account's age in days on the `as_of` date."""
    return read_table(spark, data_dir, "users").select(
        "user_id",
        as_of_date(as_of).alias("as_of"),
        days_since("created_at", as_of).alias("age_days"),
    )


def run_days_to_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar days from each order to its delivery, or null if undelivered."""
    days = datediff(as_date("delivered_at"), as_date("created_at"))
    return read_table(spark, data_dir, "purchases").select(
        "purchase_id", days.alias("days")
    )
