"""Data quality checks for stored rows that satisfy all declared constraints but look incorrect."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, struct, when

from swapmeet.functions.columns import matching_values, union_by_name
from swapmeet.functions.statuses import has_status, is_sale
from swapmeet.model import PAYMENTS, PRODUCTS, PURCHASES, REVIEWS, Table
from swapmeet.operators.joins import broadcast_if_small
from swapmeet.operators.ranking import exact_quantiles
from swapmeet.operators.repeats import find_duplicates_within
from swapmeet.plans.deals import with_listing_columns
from swapmeet.session import run_in_parallel
from swapmeet.sources.scratch import materialize
from swapmeet.sources.tables import read_table, read_tables

OUTLIER_FACTOR = Decimal(20)
DUPLICATE_ORDER_WINDOW = timedelta(minutes=10)


def consistency_audit(
    products: DataFrame, purchases: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row per record and violated consistency rule, within or across tables.

    A rule is skipped if it depends on a missing parent row or a null timestamp. Violations are
    reported, not repaired.
    """
    is_delivered = has_status("delivered")
    created_at = col("created_at")
    delivery_counts = purchases.filter(is_delivered).groupBy("product_id").count()
    listing = struct("seller_id", "created_at").alias("listing")
    purchase_lookup = purchases.select(
        "purchase_id",
        "buyer_id",
        "seller_id",
        col("amount").alias("agreed_amount"),
        col("created_at").alias("ordered_at"),
    )

    def is_buyer_or_seller(user_col: str) -> Column:
        return col(user_col).isin(col("buyer_id"), col("seller_id"))

    return _materialize_and_union(
        [
            _find_rule_violations(
                PRODUCTS,
                products.join(delivery_counts, "product_id"),
                delivered_twice=col("count") > 1,
                active_but_delivered=has_status("active"),
            ),
            _find_rule_violations(
                PURCHASES,
                with_listing_columns(purchases, products, listing, how="left"),
                seller_mismatch=col("seller_id") != col("listing.seller_id"),
                before_listing=created_at < col("listing.created_at"),
                missing_paid_at=is_sale() & col("paid_at").isNull(),
                delivery_mismatch=is_delivered == col("delivered_at").isNull(),
                delivered_before_paid=col("delivered_at") < col("paid_at"),
            ),
            _find_rule_violations(
                PAYMENTS,
                payments.join(purchase_lookup, "purchase_id"),
                amount_mismatch=has_status("completed")
                & (col("amount") != col("agreed_amount")),
                before_purchase=created_at < col("ordered_at"),
            ),
            _find_rule_violations(
                REVIEWS,
                reviews.join(purchase_lookup, "purchase_id", "left"),
                self_review=col("reviewer_id") == col("reviewed_id"),
                outsider=~(
                    is_buyer_or_seller("reviewer_id")
                    & is_buyer_or_seller("reviewed_id")
                ),
                before_purchase=created_at < col("ordered_at"),
            ),
        ]
    )


def price_outliers(products: DataFrame, factor: Decimal = OUTLIER_FACTOR) -> DataFrame:
    """Return active listings priced above `median * factor` or below `median / factor`.

    The median is computed per category and condition over all listings with a positive price.
    """
    group_keys = ["category", "condition"]
    price = col("price")
    median = col("median_price")
    priced_products = products.filter(price > 0)
    medians = exact_quantiles(
        priced_products, group_keys, "price", median_price=Fraction(1, 2)
    )
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        products.filter(has_status("active"))
        .join(broadcast_if_small(medians), group_keys)
        .select(
            "product_id",
            *group_keys,
            "price",
            "median_price",
            direction.alias("direction"),
        )
        .filter(col("direction").isNotNull())
    )


def duplicate_orders(
    purchases: DataFrame, within: timedelta = DUPLICATE_ORDER_WINDOW
) -> DataFrame:
    """Return duplicate purchases (same listing, buyer, seller and amount) within a time window.

    These were probably submitted twice, and are double-counted in reports.
    """
    match_keys = ["product_id", "buyer_id", "seller_id", "amount"]
    return find_duplicates_within(
        purchases, match_keys, "created_at", "purchase_id", within
    ).select(
        "purchase_id", *match_keys, "status", "previous_purchase_id", "gap_seconds"
    )


def _find_rule_violations(table: Table, df: DataFrame, **rules: Column) -> DataFrame:
    violated_rules = matching_values(
        (condition, lit(name)) for name, condition in rules.items()
    )
    return df.select(
        lit(table.name).alias("table_name"),
        col(table.key).alias("row_key"),
        explode(violated_rules).alias("rule"),
    )


def _materialize_and_union(dfs: list[DataFrame]) -> DataFrame:
    """Materialize each DataFrame in a separate query, then union the results.

    Spark divides its tasks among the branches of a union, so a join inside one branch would
    sort several times as many rows per task as it does in a standalone query.
    """
    jobs = [partial(materialize, df) for df in dfs]
    return union_by_name(run_in_parallel(dfs[0].sparkSession, jobs))


def run_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that violate row-level or cross-table consistency rules."""
    tables = read_tables(
        spark, data_dir, "products", "purchases", "payments", "reviews"
    )
    return consistency_audit(*tables)


def run_duplicate_orders(
    spark: SparkSession, data_dir: str, within: timedelta = DUPLICATE_ORDER_WINDOW
) -> DataFrame:
    """Find likely double submissions: matching orders placed within a short time window."""
    return duplicate_orders(read_table(spark, data_dir, "purchases"), within)


def run_price_outliers(
    spark: SparkSession, data_dir: str, factor: Decimal = OUTLIER_FACTOR
) -> DataFrame:
    """Find active listings priced far from comparable ones, e.g. by a misplaced decimal point."""
    return price_outliers(read_table(spark, data_dir, "products"), factor)
