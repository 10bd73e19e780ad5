"""Market trends: daily and monthly metrics and the sales cube."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from swapmeet.functions.columns import sum_columns
from swapmeet.functions.dates import (
    epoch_day,
    as_date,
    format_month,
    month_index,
    as_of_date,
)
from swapmeet.functions.numbers import (
    SHARE_TYPE,
    TOTAL_TYPE,
    exact_mean,
    percent,
    safe_divide,
    total,
)
from swapmeet.functions.statuses import has_status, is_sale
from swapmeet.operators.levels import balances_per_period
from swapmeet.plans.deals import (
    get_first_sales,
    get_sales_with_listings,
    with_listing_columns,
)
from swapmeet.plans.reports.sales import DEFAULT_REPORT_DATE
from swapmeet.session import shuffle_partitions
from swapmeet.sources.scratch import materialize
from swapmeet.sources.tables import read_table, read_tables

TRAILING_DAYS = 28

# The bit that each cube dimension sets in `level` (the grouping ID) when it is rolled up.
CUBE_DIMENSIONS = {"month": 4, "category": 2, "condition": 1}
CUBE_PURCHASES_PER_TASK = 200_000


def purchase_funnel(
    purchases: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count paid, shipped, delivered and buyer-reviewed orders, based on their current status."""
    join_keys = ["purchase_id", "buyer_id"]
    review_flags = reviews.select(
        "purchase_id",
        col("reviewer_id").alias("buyer_id"),
        lit(True).alias("has_review"),
    ).distinct()
    is_delivered = has_status("delivered")
    return (
        with_listing_columns(
            purchases.join(review_flags, join_keys, "left"), products, "category"
        )
        .groupBy(month_index("created_at").alias("month"), "category")
        .agg(
            count("*").alias("total_orders"),
            count_if(is_sale()).alias("reached_paid"),
            count_if(has_status("shipped", "delivered")).alias("reached_shipped"),
            count_if(is_delivered).alias("delivered"),
            count_if(is_delivered & col("has_review")).alias("reviewed"),
            count_if(has_status("cancelled")).alias("cancelled"),
        )
        .withColumn(
            "delivered_percent", percent("delivered", "total_orders", SHARE_TYPE)
        )
        .withColumn("month", format_month("month"))
    )


def listing_sell_through(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute sell-through rate and mean days to first sale per listing month and category."""
    days_to_sale = datediff(as_date("first_sale_at"), as_date("created_at"))
    return (
        products.join(get_first_sales(purchases), "product_id", "left")
        .withColumn("wait", when(days_to_sale < 0, 0).otherwise(days_to_sale))
        .groupBy(month_index("created_at").alias("month"), "category")
        .agg(
            count("*").alias("listings"),
            count("wait").alias("sold_listings"),
            count_if(col("wait") <= 30).alias("sold_in_30_days"),
            exact_mean("wait").alias("avg_days_to_sale"),
        )
        .withColumn(
            "sell_through_percent", percent("sold_listings", "listings", SHARE_TYPE)
        )
        .withColumn("month", format_month("month"))
    )


def daily_backlog(purchases: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute the end-of-day count and amount of paid, undelivered orders through `as_of`.

    An order enters the backlog on its payment date and leaves on its delivery date. These deltas
    are aggregated by day first, so the running sum only processes one row per day.
    """
    missing_delivery_date = has_status("delivered") & col("delivered_at").isNull()
    paid_day = epoch_day("paid_at")
    delivered_day = epoch_day("delivered_at")
    order_deltas = array(
        _build_period_delta(paid_day, open_orders=lit(1), open_amount=col("amount")),
        _build_period_delta(
            when(delivered_day < paid_day, paid_day).otherwise(delivered_day),
            open_orders=lit(-1),
            open_amount=-col("amount"),
        ),
    )
    balance_cols = ["open_orders", "open_amount"]
    daily_deltas = (
        purchases.filter(
            is_sale() & col("paid_at").isNotNull() & ~missing_delivery_date
        )
        .select(inline(order_deltas))
        .groupBy("period")
        .agg(*sum_columns(balance_cols))
    )
    return balances_per_period(
        daily_deltas, [], balance_cols, epoch_day(as_of_date(as_of))
    ).select(
        date_from_unix_date("period").alias("day"),
        "open_orders",
        col("open_amount").cast(TOTAL_TYPE),
    )


def daily_sales_trend(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Compute daily sales per category, with trailing 28-day orders, revenue and distinct buyers.

    Each day's sales are added to the trailing totals once and subtracted 28 days later. For an
    exact distinct count, a buyer is added on a sale with no earlier one in the window, and
    subtracted once 28 days pass without another. A running sum of these deltas avoids exploding
    every sale into 28 windows.
    """
    day = col("day")
    orders = col("orders")
    amount = col("amount")
    buyer_window = Window.partitionBy("category", "buyer_id").orderBy("day")

    def flag_inactivity(gap_days: Column) -> Column:
        return when(gap_days < TRAILING_DAYS, 0).otherwise(1)

    entry_delta = _build_period_delta(
        day,
        total_orders=orders,
        revenue=amount,
        orders_28d=orders,
        revenue_28d=amount,
        buyers_28d=col("pause_before"),
    )
    exit_delta = _build_period_delta(
        day + TRAILING_DAYS,
        total_orders=lit(0),
        revenue=lit(0),
        orders_28d=-orders,
        revenue_28d=-amount,
        buyers_28d=-col("pause_after"),
    )
    daily_cols = ["total_orders", "revenue"]
    trailing_cols = ["orders_28d", "revenue_28d", "buyers_28d"]
    daily_deltas = materialize(
        get_sales_with_listings(purchases, products)
        .groupBy("category", "buyer_id", epoch_day("created_at").alias("day"))
        .agg(count("*").alias("orders"), F.sum("amount").alias("amount"))
        .withColumn("pause_before", flag_inactivity(day - lag(day).over(buyer_window)))
        .withColumn("pause_after", flag_inactivity(lead(day).over(buyer_window) - day))
        .select("category", inline(array(entry_delta, exit_delta)))
        .groupBy("category", "period")
        .agg(*sum_columns(daily_cols + trailing_cols))
    )
    last_sale_day = (
        daily_deltas.filter(col("total_orders") > 0).agg(F.max("period")).first()[0]
    )
    return (
        balances_per_period(
            daily_deltas, ["category"], trailing_cols, lit(last_sale_day)
        )
        .fillna(0, daily_cols)
        .withColumns(
            {name: col(name).cast(TOTAL_TYPE) for name in ("revenue", "revenue_28d")}
        )
        .select(
            "category",
            date_from_unix_date("period").alias("day"),
            *daily_cols,
            *trailing_cols,
        )
    )


def sales_cube(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Build a cube of sales, revenue and exact distinct buyers by month, category and condition.

    `cube` with a distinct count would shuffle eight copies of every sale. Instead, sales are
    pre-aggregated per buyer and cell, which bounds the rows per buyer, and repartitioned by buyer.
    The eight grouping sets are then expanded and aggregated per buyer without another shuffle. The
    partition count is explicit because Spark would size partitions before the 8x expansion.
    """
    required_partitions = math.ceil(purchases.count() / CUBE_PURCHASES_PER_TASK)
    num_partitions = max(
        required_partitions, shuffle_partitions(purchases.sparkSession)
    )
    dimensions = list(CUBE_DIMENSIONS)
    grouping_id = col("level")
    masked_dimensions = {
        name: when(grouping_id.bitwiseAND(bit) == 0, col(name))
        for name, bit in CUBE_DIMENSIONS.items()
    }
    sum_exprs = sum_columns(["sales", "amount"])
    return (
        get_sales_with_listings(purchases, products, "condition")
        .withColumns({"month": month_index("created_at"), "sales": lit(1)})
        .groupBy("buyer_id", *dimensions)
        .agg(*sum_exprs)
        .repartition(num_partitions, "buyer_id")
        .withColumn(
            "level", explode(sequence(lit(0), lit(sum(CUBE_DIMENSIONS.values()))))
        )
        .withColumns(masked_dimensions)
        .groupBy("buyer_id", "level", *dimensions)
        .agg(*sum_exprs)
        .groupBy("level", *dimensions)
        .agg(
            F.sum("sales").alias("total_sales"),
            total("amount").alias("revenue"),
            safe_divide(total("amount"), F.sum("sales")).alias("avg_sale_price"),
            count("*").alias("unique_buyers"),
        )
        .withColumn("month", format_month("month"))
        .fillna("ALL", dimensions)
    )


def _build_period_delta(period: Column, **deltas: Column) -> Column:
    return struct(
        period.alias("period"), *[value.alias(name) for name, value in deltas.items()]
    )


def run_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid, shipped, delivered and reviewed orders by month and category."""
    return purchase_funnel(
        *read_tables(spark, data_dir, "purchases", "products", "reviews")
    )


def run_listing_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sell-through rate and time to sale by listing month and category."""
    return listing_sell_through(*read_tables(spark, data_dir, "products", "purchases"))


def run_daily_backlog(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Compute the count and amount of orders awaiting delivery at the end of each day."""
    return daily_backlog(read_table(spark, data_dir, "purchases"), as_of)


def run_daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales per category, with trailing 28-day orders, revenue and buyers."""
    return daily_sales_trend(*read_tables(spark, data_dir, "purchases", "products"))


def run_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, revenue and buyers by month, category and condition, with all subtotals."""
    return sales_cube(*read_tables(spark, data_dir, "purchases", "products"))
