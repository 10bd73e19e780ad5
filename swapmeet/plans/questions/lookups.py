"""Queries that join tables or compare rows with their group's aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from swapmeet.functions.numbers import discount_percent, exact_mean, total
from swapmeet.functions.statuses import has_status
from swapmeet.operators.joins import (
    broadcast_if_small,
    left_join_one_to_many,
    prepare_for_skew_join,
)
from swapmeet.plans.deals import with_listing_columns, with_user_names, with_party_names
from swapmeet.sources.tables import read_table, read_tables


def run_listings_with_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing with its seller's name."""
    products, users = read_tables(spark, data_dir, "products", "users")
    return with_user_names(products, users, seller="seller_id").select(
        "product_id", "title", "seller"
    )


def run_purchase_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with its seller and buyer names."""
    purchases, users = read_tables(spark, data_dir, "purchases", "users")
    return with_party_names(purchases, users).select("purchase_id", "seller", "buyer")


def run_payment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its listing title and its seller and buyer names."""
    payments, purchases, products, users = read_tables(
        spark, data_dir, "payments", "purchases", "products", "users"
    )
    purchase_refs = purchases.select(
        "purchase_id", "product_id", "seller_id", "buyer_id"
    )
    with_titles = with_listing_columns(
        payments.join(purchase_refs, "purchase_id"), products, "title"
    )
    return with_party_names(with_titles, users).select(
        "payment_id", "amount", "title", "seller", "buyer"
    )


def run_purchases_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join purchases to their reviews, with nulls for purchases that have none."""
    purchases, reviews = read_tables(spark, data_dir, "purchases", "reviews")
    ratings = reviews.select("purchase_id", "review_id", "rating")
    return left_join_one_to_many(
        purchases.select("purchase_id", "status"), ratings, "purchase_id"
    )


def run_users_with_active_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join users to their active listings, with nulls for users who have none."""
    users, products = read_tables(spark, data_dir, "users", "products")
    active_listings = products.filter(has_status("active")).select(
        col("seller_id").alias("user_id"), "product_id", "price"
    )
    return left_join_one_to_many(
        users.select("user_id", "name"), active_listings, "user_id"
    )


def run_purchases_above_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose amount exceeds the list price."""
    with_prices = with_listing_columns(
        *read_tables(spark, data_dir, "purchases", "products"), "price"
    )
    return with_prices.filter(col("amount") > col("price")).select(
        "purchase_id", "amount", "price"
    )


def run_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each purchase's discount from the list price, as an amount and a percentage."""
    with_prices = with_listing_columns(
        *read_tables(spark, data_dir, "purchases", "products"), "price"
    )
    return with_prices.select(
        "purchase_id",
        (col("price") - col("amount")).alias("gap"),
        discount_percent("price", "amount").alias("gap_percent"),
    )


def run_listings_with_category_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price with the mean price of its category."""
    products = read_table(spark, data_dir, "products")
    category_means = products.groupBy("category").agg(
        exact_mean("price").alias("avg_category_price")
    )
    return products.join(broadcast_if_small(category_means), "category").select(
        "product_id", "category", "price", "avg_category_price"
    )


def run_purchases_above_seller_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose amount exceeds their seller's unrounded mean purchase amount."""
    purchases = read_table(spark, data_dir, "purchases")
    seller_totals = purchases.groupBy("seller_id").agg(
        count("*").alias("deals"), total("amount").alias("turnover")
    )
    return (
        purchases.join(prepare_for_skew_join(seller_totals), "seller_id")
        .filter(col("amount") * col("deals") > col("turnover"))
        .select("purchase_id", "seller_id", "amount")
    )
