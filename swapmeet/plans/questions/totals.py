"""Queries that aggregate by group or time period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, floor, trunc, when

from swapmeet.functions.dates import as_date, format_month, month_index
from swapmeet.functions.numbers import exact_mean, total
from swapmeet.functions.statuses import has_status
from swapmeet.plans.reports.people import count_per_user
from swapmeet.sources.tables import read_table, read_tables


def run_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by category, condition and status."""
    products = read_table(spark, data_dir, "products")
    return products.groupBy("category", "condition", "status").agg(
        count("*").alias("listings")
    )


def run_users_per_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by rating, rounded down to whole stars."""
    stars = floor("rating").cast("int").alias("stars")
    return (
        read_table(spark, data_dir, "users")
        .groupBy(stars)
        .agg(count("*").alias("users"))
    )


def run_comments_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews each user wrote and how many have a comment; 0 if none."""
    users, reviews = read_tables(spark, data_dir, "users", "reviews")
    review_counts = reviews.groupBy(col("reviewer_id").alias("user_id")).agg(
        count("review_id").alias("reviews"), count("comment").alias("comments")
    )
    return users.select("user_id").join(review_counts, "user_id", "left").fillna(0)


def run_participants_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of buyers, sellers and listings per purchase status."""
    return (
        read_table(spark, data_dir, "purchases")
        .groupBy("status")
        .agg(
            count_distinct("buyer_id").alias("buyers"),
            count_distinct("seller_id").alias("sellers"),
            count_distinct("product_id").alias("listings"),
        )
    )


def run_active_sellers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sellers with an active listing in each category; 0 if none."""
    seller_count = count_distinct(when(has_status("active"), col("seller_id")))
    products = read_table(spark, data_dir, "products")
    return products.groupBy("category").agg(seller_count.alias("active_sellers"))


def run_payment_amounts_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact total payment amount per status."""
    payments = read_table(spark, data_dir, "payments")
    return payments.groupBy("status").agg(total("amount").alias("total_amount"))


def run_mean_score_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean rating received by each reviewed user."""
    reviews = read_table(spark, data_dir, "reviews")
    return reviews.groupBy("reviewed_id").agg(exact_mean("rating").alias("avg_rating"))


def run_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who have made more than one purchase."""
    purchase_counts = count_per_user(
        read_table(spark, data_dir, "purchases"), "buyer_id", "purchases_made"
    )
    return purchase_counts.filter(col("purchases_made") > 1)


def run_purchase_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers by number of purchases made."""
    purchase_counts = count_per_user(
        read_table(spark, data_dir, "purchases"), "buyer_id", "purchases_made"
    )
    return purchase_counts.groupBy("purchases_made").agg(count("*").alias("buyers"))


def run_orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders placed per calendar day."""
    purchases = read_table(spark, data_dir, "purchases")
    return purchases.groupBy(as_date("created_at").alias("day")).agg(
        count("*").alias("orders")
    )


def run_signups_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new accounts per month, keyed by the first day of the month."""
    month_start = trunc(as_date("created_at"), "month").alias("month_start")
    users = read_table(spark, data_dir, "users")
    return users.groupBy(month_start).agg(count("*").alias("signups"))


def run_reviews_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per month, keyed by a string such as 2024-02."""
    return (
        read_table(spark, data_dir, "reviews")
        .groupBy(month_index("created_at").alias("month"))
        .agg(count("*").alias("reviews"))
        .withColumn("month", format_month("month"))
    )
