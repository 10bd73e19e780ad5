"""Analysis of how price changes affect sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, last, least, lit, when

from swapmeet.functions.columns import union_by_name, sum_columns
from swapmeet.functions.dates import epoch_day
from swapmeet.functions.numbers import percent, safe_divide
from swapmeet.functions.statuses import is_sale
from swapmeet.plans.deals import with_listing_columns
from swapmeet.plans.upkeep.changes import LISTING_EDITS, latest_non_null
from swapmeet.sources.tables import read_tables

PRICE_EFFECT_WINDOW_DAYS = 14


def price_change_effect(
    products: DataFrame,
    purchases: DataFrame,
    changes: DataFrame,
    days: int = PRICE_EFFECT_WINDOW_DAYS,
) -> DataFrame:
    """Compare sales in the `days` before and after price changes, by category and direction.

    A repricing is a day on which a listing's closing price differs from its opening price. Sales
    on that day are excluded from both periods. Sales and edits are pre-aggregated per listing and
    day, which bounds window partitions by the number of days and avoids joining each edit to all
    sales of its listing.

    A window may start before the listing was created or end after the marketplace's last order.
    `days_before` and `days_after` count only the observed days and are the rate denominators.
    """
    daily_sales = (
        purchases.filter(is_sale())
        .groupBy("product_id", epoch_day("created_at").alias("day"))
        .agg(count("*").alias("sales"))
    )
    closing_prices = (
        LISTING_EDITS.counting(changes.filter(col("price").isNotNull()), products)
        .groupBy("product_id", epoch_day("changed_at").alias("day"))
        .agg(latest_non_null("price").alias("new_price"))
    )
    listing_window = Window.partitionBy("product_id").orderBy("day")
    preceding_window = listing_window.rowsBetween(Window.unboundedPreceding, -1)
    price_edits = (
        union_by_name([daily_sales, closing_prices])
        .select(
            "product_id",
            "day",
            "new_price",
            last("new_price", ignorenulls=True)
            .over(preceding_window)
            .alias("last_price"),
            F.sum("sales").over(listing_window.rangeBetween(-days, -1)).alias("before"),
            F.sum("sales").over(listing_window.rangeBetween(1, days)).alias("after"),
        )
        .filter(col("new_price").isNotNull())
    )
    price_delta = col("new_price") - coalesce("last_price", "price")
    sales_before, sales_after = (
        coalesce(F.sum(period), lit(0)) for period in ("before", "after")
    )
    last_order_day = purchases.select(F.max(epoch_day("created_at"))).scalar()
    available_days = {
        "days_before": col("day") - epoch_day("created_at"),
        "days_after": coalesce(last_order_day - col("day"), lit(0)),
    }
    observed_days = {
        name: greatest(least(day_count, lit(days)), lit(0))
        for name, day_count in available_days.items()
    }
    return (
        with_listing_columns(price_edits, products, "category", "price", "created_at")
        .filter(price_delta != 0)
        .withColumns(observed_days)
        .groupBy(
            "category",
            when(price_delta < 0, "cut").otherwise("raise").alias("direction"),
        )
        .agg(
            count("*").alias("repricings"),
            sales_before.alias("sales_before"),
            sales_after.alias("sales_after"),
            percent(sales_after - sales_before, sales_before).alias("change_percent"),
            *sum_columns(observed_days),
            safe_divide(100 * sales_before, F.sum("days_before")).alias(
                "per_100_days_before"
            ),
            safe_divide(100 * sales_after, F.sum("days_after")).alias(
                "per_100_days_after"
            ),
        )
    )


def run_price_change_effect(
    spark: SparkSession, data_dir: str, days: int = PRICE_EFFECT_WINDOW_DAYS
) -> DataFrame:
    """Report sales before and after price decreases and increases, per category."""
    tables = read_tables(spark, data_dir, "products", "purchases", "product_changes")
    return price_change_effect(*tables, days)
