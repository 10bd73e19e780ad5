"""Reconstruct listing history from each listing's initial state and its edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, last, lit, max_by, struct, when

from swapmeet.functions.columns import union_by_name, sum_columns
from swapmeet.functions.dates import format_month, month_index
from swapmeet.functions.numbers import TOTAL_TYPE, discount_percent
from swapmeet.model import TIMESTAMP_TYPE
from swapmeet.operators.asof import asof_join
from swapmeet.operators.levels import balances_per_period
from swapmeet.operators.scans import (
    OrderedGroups,
    previous_non_null,
    next_value,
    running_count,
)
from swapmeet.plans.upkeep.changes import (
    LISTING_EDITS,
    apply_change_log,
    latest_non_null,
)
from swapmeet.plans.upkeep.merges import EDITABLE_COLUMNS
from swapmeet.sources.scratch import materialize, new_folder
from swapmeet.sources.tables import read_tables

INVENTORY_COLUMNS = ("active_listings", "inventory_value")


def build_initial_versions(products: DataFrame) -> DataFrame:
    """Build the history of unedited listings, ignoring stored `valid_to` and `is_current`."""
    return products.select(
        "product_id",
        lit(1).alias("version"),
        *EDITABLE_COLUMNS,
        "valid_from",
        lit(None).cast(TIMESTAMP_TYPE).alias("valid_to"),
        lit(True).alias("is_current"),
    )


def listing_history(products: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each listing from its stored state and its valid edits.

    Only the last state per timestamp is kept, and an unchanged state does not create a new
    version. A listing's validity intervals have no gaps or overlaps.
    """
    # The initial state has no change_id, so it sorts before any edit with the same timestamp.
    initial_states = products.select(
        "product_id", *EDITABLE_COLUMNS, col("valid_from").alias("changed_at")
    )
    events = union_by_name([initial_states, edits])
    latest_per_timestamp = events.groupBy("product_id", "changed_at").agg(
        *[latest_non_null(name).alias(name) for name in EDITABLE_COLUMNS]
    )
    by_listing = OrderedGroups(events, ["product_id"], ["changed_at"])
    previous_values = {
        f"old_{name}": previous_non_null(name) for name in EDITABLE_COLUMNS
    }
    states = by_listing.scan(latest_per_timestamp, **previous_values).withColumns(
        {name: coalesce(name, f"old_{name}") for name in EDITABLE_COLUMNS}
    )
    changed = states.filter(
        ~struct(*EDITABLE_COLUMNS).eqNullSafe(struct(*previous_values))
    )
    versions = by_listing.scan(
        changed, version=running_count(), valid_to=next_value("changed_at")
    )
    return versions.select(
        "product_id",
        col("version").cast("int"),
        *EDITABLE_COLUMNS,
        col("changed_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def price_at_purchase(
    purchases: DataFrame, products: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the list price as of each purchase, the edit that set it, and the discount.

    `changes` is the raw log. If a purchase's latest edit predates the listing then so do all
    earlier ones, so that check runs after the as-of join, avoiding a separate join on the log.
    """
    initial_prices = products.select(
        "product_id",
        lit(None).cast(TIMESTAMP_TYPE).alias("created_at"),
        struct("price", "valid_from").alias("value"),
    )
    price_changes = (
        changes.filter(LISTING_EDITS.is_well_formed())
        .dropna(subset=["product_id", "price"])
        .groupBy("product_id", col("changed_at").alias("created_at"))
        .agg(
            max_by("price", "change_id").alias("price"),
            F.max("change_id").alias("change_id"),
        )
        .withColumn("value", struct("price", "change_id", "created_at"))
        .drop("price", "change_id")
    )
    purchase_events = purchases.select(
        "purchase_id", "product_id", "amount", "created_at"
    )
    lookups = {"listing": initial_prices, "edit": materialize(price_changes)}
    matched = asof_join(
        purchase_events, "product_id", "created_at", "purchase_id", **lookups
    )
    is_valid_edit = col("edit.created_at") >= col("listing.valid_from")
    return (
        matched.filter(col("listing").isNotNull())
        .select(
            "purchase_id",
            "product_id",
            "amount",
            coalesce(when(is_valid_edit, col("edit.price")), "listing.price").alias(
                "list_price"
            ),
            when(is_valid_edit, col("edit.change_id")).alias("change_id"),
        )
        .withColumn("discount_percent", discount_percent("list_price", "amount"))
    )


def month_end_inventory(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return month-end active listing count, seller count and inventory value per category.

    To avoid exploding listings across all months, a delta is emitted only for months in which a
    listing changes. Deltas are summed per seller, to detect when a seller becomes active or
    inactive, and then per category. Each window partition holds at most one row per month.
    """
    by_seller = Window.partitionBy("category", "seller_id").orderBy("period")
    current_count = F.sum("active_listings").over(by_seller)
    previous_count = current_count - col("active_listings")
    metric_columns = [*INVENTORY_COLUMNS, "active_sellers"]
    deltas = materialize(
        _compute_inventory_deltas(products, changes)
        .groupBy("category", "seller_id", "period")
        .agg(*sum_columns(INVENTORY_COLUMNS))
        .withColumn(
            "active_sellers",
            (current_count > 0).cast("int") - (previous_count > 0).cast("int"),
        )
        .groupBy("category", "period")
        .agg(*sum_columns(metric_columns))
    )
    last_month = deltas.agg(F.max("period")).first()[0]
    return (
        balances_per_period(deltas, ["category"], metric_columns, lit(last_month))
        .filter(col("active_listings") > 0)
        .select(
            format_month("period").alias("month"),
            "category",
            "active_listings",
            "active_sellers",
            col("inventory_value").cast(TOTAL_TYPE),
        )
    )


def _compute_inventory_deltas(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each listing's active inventory delta for every `period` it starts or changes in."""
    listing_columns = ["product_id", "category", "seller_id"]
    edits = LISTING_EDITS.counting(changes, products, "category", "seller_id")
    by_listing = Window.partitionBy("product_id").orderBy("period")
    price = last("price", ignorenulls=True).over(by_listing)
    status = last("status", ignorenulls=True).over(by_listing)
    return (
        union_by_name([products.withColumnRenamed("valid_from", "changed_at"), edits])
        .groupBy(*listing_columns, month_index("changed_at").alias("period"))
        .agg(
            latest_non_null("price").alias("price"),
            latest_non_null("status").alias("status"),
        )
        .withColumn("active_listings", (status == "active").cast("int"))
        .withColumn(
            "inventory_value", when(col("active_listings") == 1, price).otherwise(0)
        )
        .withColumns(
            {
                name: col(name) - lag(name, default=0).over(by_listing)
                for name in INVENTORY_COLUMNS
            }
        )
    )


def run_listing_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the version history of every listing and quarantine invalid edits."""
    products, changes = read_tables(spark, data_dir, "products", "product_changes")
    history, _ = apply_change_log(
        LISTING_EDITS.judge(changes, products),
        lambda edits: listing_history(products, edits),
        work_dir or new_folder(spark, "upkeep"),
        "listing_history",
    )
    return history


def run_price_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the list price as of each purchase, and the discount against it."""
    tables = read_tables(spark, data_dir, "purchases", "products", "product_changes")
    return price_at_purchase(*tables)


def run_month_end_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the month-end count and value of active listings per category."""
    return month_end_inventory(
        *read_tables(spark, data_dir, "products", "product_changes")
    )
