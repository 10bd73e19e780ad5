"""Reports on active listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, isnotnull

from swapmeet.functions.numbers import exact_mean, total
from swapmeet.functions.statuses import has_status
from swapmeet.operators.joins import broadcast_if_small
from swapmeet.plans.deals import with_user_names
from swapmeet.sources.tables import read_tables


def above_category_average(products: DataFrame, users: DataFrame) -> DataFrame:
    """Return active listings priced above their category's mean across listings of any status.

    The filter uses price * count > sum to compare against the unrounded mean.
    """
    category_stats = products.groupBy("category").agg(
        count("*").alias("listings"),
        total("price").alias("price_total"),
        exact_mean("price").alias("avg_category_price"),
    )
    above_average = (
        products.filter(has_status("active"))
        .join(broadcast_if_small(category_stats), "category")
        .filter(col("price") * col("listings") > col("price_total"))
    )
    return (
        with_user_names(above_average, users, seller_name="seller_id")
        .orderBy("category", desc("price"), "product_id")
        .select("title", "category", "price", "seller_name", "avg_category_price")
    )


def with_inventory_metrics(users: DataFrame, products: DataFrame) -> DataFrame:
    """Add the count, mean price and total value of each user's active listings; null if none.

    If `users` already has these columns, it is returned unchanged so reports can reuse them.
    """
    if "active_products" in users.columns:
        return users
    inventory = (
        products.filter(has_status("active"))
        .groupBy(col("seller_id").alias("user_id"))
        .agg(
            count("*").alias("active_products"),
            exact_mean("price").alias("avg_product_price"),
            total("price").alias("total_inventory_value"),
        )
    )
    return users.join(inventory, "user_id", "left")


def seller_inventory(users: DataFrame, products: DataFrame) -> DataFrame:
    """Return each seller's active listing count, mean price and value, by descending count."""
    inventory_cols = ("active_products", "avg_product_price", "total_inventory_value")
    return (
        with_inventory_metrics(users, products)
        .filter(isnotnull("active_products"))
        .select("user_id", "name", "rating", *inventory_cols)
        .orderBy(desc("active_products"), "user_id")
    )


def run_above_category_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active listings priced above their category's mean."""
    return above_category_average(*read_tables(spark, data_dir, "products", "users"))


def run_seller_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean price and total value of each seller's active listings."""
    return seller_inventory(*read_tables(spark, data_dir, "users", "products"))
