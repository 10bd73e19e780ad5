"""Reports on user activity and reviews.

Listings, purchases and reviews are each aggregated per user before joining. Joining the raw rows
first would cause a fan-out for highly active users.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, isnotnull, lit

from swapmeet.functions.columns import fill_nulls_with_zero
from swapmeet.functions.numbers import exact_mean
from swapmeet.functions.statuses import NEGATIVE_RATING
from swapmeet.plans.deals import with_listing_columns, with_user_names
from swapmeet.plans.reports.listings import with_inventory_metrics
from swapmeet.sources.tables import read_tables

TOP_RATING = Decimal("4.8")


def count_per_user(df: DataFrame, user_col: str, output_col: str) -> DataFrame:
    """Count rows by `user_col`, returning the columns `user_id` and `output_col`."""
    return df.groupBy(col(user_col).alias("user_id")).agg(count("*").alias(output_col))


def with_activity_metrics(
    users: DataFrame, products: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Apply `with_inventory_metrics` and add each user's `purchases_made`; null if none.

    If `users` already has these columns, it is returned unchanged so reports can reuse them.
    """
    users = with_inventory_metrics(users, products)
    if "purchases_made" in users.columns:
        return users
    return users.join(
        count_per_user(purchases, "buyer_id", "purchases_made"), "user_id", "left"
    )


def two_sided_users(
    users: DataFrame, products: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return users with an active listing and a purchase of any status, most active first."""
    listing_count = col("active_products").alias("products_for_sale")
    return (
        with_activity_metrics(users, products, purchases)
        .filter(isnotnull("active_products") & isnotnull("purchases_made"))
        .select("user_id", "name", "email", "rating", listing_count, "purchases_made")
        .withColumn("total_activity", col("products_for_sale") + col("purchases_made"))
        .orderBy(desc("total_activity"), "user_id")
    )


def top_rated_user_activity(
    users: DataFrame,
    products: DataFrame,
    purchases: DataFrame,
    reviews: DataFrame,
    min_rating: Decimal = TOP_RATING,
) -> DataFrame:
    """Summarize listing, purchase and review activity for users rated at least `min_rating`.

    Users with no activity are included with zero counts.
    """
    review_stats = reviews.groupBy(col("reviewer_id").alias("user_id")).agg(
        count("*").alias("reviews_written"),
        exact_mean("rating").alias("avg_rating_given"),
    )
    return (
        with_activity_metrics(
            users.filter(col("rating") >= lit(min_rating)), products, purchases
        )
        .withColumnRenamed("active_products", "products_on_sale")
        .withColumnRenamed("purchases_made", "total_purchases")
        .join(review_stats, "user_id", "left")
        .select(
            "user_id",
            "name",
            "rating",
            *fill_nulls_with_zero(
                "products_on_sale", "total_purchases", "reviews_written"
            ),
            "avg_rating_given",
        )
        .orderBy(desc("rating"), "user_id")
    )


def get_negative_review_details(
    reviews: DataFrame,
    users: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    max_rating: int = NEGATIVE_RATING,
) -> DataFrame:
    """Return reviews rated at most `max_rating`, with both user names and the listing title.

    Ratings of 0 and below are included. The result is unsorted and retains `review_id`, so
    `reviews` may be a streaming DataFrame.
    """
    low_rated = reviews.filter(col("rating") <= max_rating).join(
        purchases.select("purchase_id", "product_id"), "purchase_id"
    )
    with_titles = with_listing_columns(
        low_rated, products, col("title").alias("product_name")
    )
    with_names = with_user_names(
        with_titles, users, reviewer="reviewer_id", reviewed_user="reviewed_id"
    )
    return with_names.select(
        "review_id",
        "rating",
        "comment",
        "reviewer",
        "reviewed_user",
        "product_name",
        "created_at",
    )


def negative_reviews(
    reviews: DataFrame,
    users: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    max_rating: int = NEGATIVE_RATING,
) -> DataFrame:
    """Return low-rated reviews with user names and listing title, lowest first, then newest."""
    review_details = get_negative_review_details(
        reviews, users, purchases, products, max_rating
    )
    return review_details.orderBy("rating", desc("created_at"), "review_id").drop(
        "review_id"
    )


def run_two_sided_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with both an active listing and a purchase."""
    return two_sided_users(
        *read_tables(spark, data_dir, "users", "products", "purchases")
    )


def run_top_rated_user_activity(
    spark: SparkSession, data_dir: str, min_rating: Decimal = TOP_RATING
) -> DataFrame:
    """Summarize listing, purchase and review activity for highly rated users."""
    tables = read_tables(spark, data_dir, "users", "products", "purchases", "reviews")
    return top_rated_user_activity(*tables, min_rating)


def run_negative_reviews(
    spark: SparkSession, data_dir: str, max_rating: int = NEGATIVE_RATING
) -> DataFrame:
    """Return low-rated reviews with both user names and the listing title."""
    tables = read_tables(spark, data_dir, "reviews", "users", "purchases", "products")
    return negative_reviews(*tables, max_rating)
