"""Shared lookups that enrich purchases with listing and user attributes.

These are plain primary-key joins. The user and listing tables grow with the marketplace, so there
are no broadcast hints: Spark broadcasts them automatically while they are small, and otherwise
uses adaptive query execution to split partitions skewed by a hot seller or listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from swapmeet.functions.statuses import is_sale


def with_listing_columns(
    df: DataFrame, products: DataFrame, *columns: Column | str, how: str = "inner"
) -> DataFrame:
    """Add the given listing columns by joining on `product_id`."""
    return df.join(products.select("product_id", *columns), "product_id", how)


def with_user_names(
    df: DataFrame, users: DataFrame, how: str = "inner", **roles: str
) -> DataFrame:
    """Add a user name column per role: `seller="seller_id"` joins on `seller_id` to add `seller`."""
    for role, join_key in roles.items():
        user_names = users.select(
            col("user_id").alias(join_key), col("name").alias(role)
        )
        df = df.join(user_names, join_key, how)
    return df


def with_party_names(
    purchases: DataFrame, users: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `seller` and `buyer` names. The purchase's seller may differ from the listing's owner."""
    return with_user_names(purchases, users, how, seller="seller_id", buyer="buyer_id")


def get_sales_with_listings(
    purchases: DataFrame, products: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return sales that have a matching listing, with its category and any extra `columns`."""
    return with_listing_columns(
        purchases.filter(is_sale()), products, "category", *columns
    )


def get_first_sales(purchases: DataFrame) -> DataFrame:
    """Return `first_sale_at` for each `product_id` with at least one sale."""
    sales = purchases.filter(is_sale())
    return sales.groupBy("product_id").agg(F.min("created_at").alias("first_sale_at"))
