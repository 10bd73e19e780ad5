"""Denormalized purchase fact table, so downstream reports need no joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from swapmeet.functions.dates import format_month, month_index
from swapmeet.functions.numbers import exact_mean
from swapmeet.plans.deals import with_listing_columns, with_party_names
from swapmeet.plans.finance.payments import aggregate_payments_by_purchase
from swapmeet.sources.outputs import publish
from swapmeet.sources.scratch import new_folder
from swapmeet.sources.tables import read_tables


def deal_facts(
    purchases: DataFrame,
    products: DataFrame,
    users: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Return exactly one row per purchase, enriched with listing, user, payment and review data.

    Payments and reviews are pre-aggregated to avoid join fan-out. They share one shuffle on
    `purchase_id`, and the long title and name columns are joined after it.
    """
    review_stats = reviews.groupBy("purchase_id").agg(
        count("*").alias("review_count"),
        exact_mean("rating").alias("avg_review_rating"),
    )
    with_totals = (
        purchases.join(aggregate_payments_by_purchase(payments), "purchase_id", "left")
        .join(review_stats, "purchase_id", "left")
        .fillna(0, ["attempts", "completed_total", "review_count"])
    )
    with_names = with_party_names(with_totals, users, "left")
    return with_listing_columns(
        with_names, products, "title", "category", "price", how="left"
    ).select(
        "purchase_id",
        format_month(month_index("created_at")).alias("month"),
        "status",
        "amount",
        "title",
        "category",
        col("price").alias("listed_price"),
        "seller",
        "buyer",
        col("attempts").alias("payment_attempts"),
        "completed_total",
        "review_count",
        "avg_review_rating",
    )


def run_deal_facts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build and write the purchase fact table."""
    tables = read_tables(
        spark, data_dir, "purchases", "products", "users", "payments", "reviews"
    )
    return publish(
        deal_facts(*tables), f"{work_dir or new_folder(spark, 'facts')}/deal_facts"
    )
