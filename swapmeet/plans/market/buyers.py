"""Buyer analytics: cohort retention and products frequently bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first

from swapmeet.functions.dates import format_month, month_index
from swapmeet.functions.numbers import SHARE_TYPE, percent, total
from swapmeet.functions.statuses import is_sale
from swapmeet.operators.companions import top_cooccurring_items
from swapmeet.sources.tables import read_table


def buyer_cohorts(purchases: DataFrame) -> DataFrame:
    """Compute monthly active buyers, revenue and retention for each first-purchase month cohort.

    Both windows run over monthly aggregates, so partition size is bounded by the number of months.
    """
    cohort = F.min("month").over(Window.partitionBy("buyer_id"))
    cohort_window = Window.partitionBy("cohort").orderBy("months_since")
    return (
        purchases.filter(is_sale())
        .groupBy("buyer_id", month_index("created_at").alias("month"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn("cohort", cohort)
        .groupBy("cohort", (col("month") - col("cohort")).alias("months_since"))
        .agg(count("*").alias("active_buyers"), total("amount").alias("revenue"))
        .select(
            format_month("cohort").alias("cohort_month"),
            "months_since",
            first("active_buyers").over(cohort_window).alias("cohort_size"),
            "active_buyers",
            "revenue",
        )
        .withColumn(
            "retention_percent", percent("active_buyers", "cohort_size", SHARE_TYPE)
        )
    )


def bought_together(purchases: DataFrame, n: int = 5) -> DataFrame:
    """Return each listing's top `n` co-purchased listings by shared buyers (at least two)."""
    baskets = purchases.filter(is_sale()).select(
        col("buyer_id").alias("basket"), col("product_id").alias("item")
    )
    return top_cooccurring_items(baskets, n).select(
        col("item").alias("product_id"),
        "position",
        col("other").alias("other_product_id"),
        col("shared").alias("shared_buyers"),
    )


def run_buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buyer retention and spending by month of first purchase."""
    return buyer_cohorts(read_table(spark, data_dir, "purchases"))


def run_bought_together(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Report the listings that share the most buyers with each listing."""
    return bought_together(read_table(spark, data_dir, "purchases"), n)
