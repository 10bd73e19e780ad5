"""Jobs that compute the updated state of a stored table.

Each function returns the full table, in some cases with audit columns describing the update. All
are idempotent: rerunning one on its own output leaves the table's columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    max_by,
    nvl2,
    struct,
    when,
)

from swapmeet.functions.columns import fill_nulls_with_zero
from swapmeet.functions.numbers import exact_mean
from swapmeet.functions.statuses import has_status
from swapmeet.model import PRODUCTS, PURCHASES, USERS, Table
from swapmeet.plans.deals import get_first_sales
from swapmeet.plans.upkeep.changes import (
    LISTING_EDITS,
    STATUS_EVENTS,
    apply_change_log,
    latest_non_null,
)
from swapmeet.sources.outputs import publish
from swapmeet.sources.scratch import materialize, new_folder
from swapmeet.sources.tables import read_tables

# The columns of a listing that an edit can change.
EDITABLE_COLUMNS = ("price", "condition", "status")


def merge_listing_changes(products: DataFrame, edits: DataFrame) -> DataFrame:
    """Merge valid edits into the listings, taking the latest non-null value for each column."""
    latest_edits = edits.groupBy("product_id").agg(
        *[latest_non_null(name).alias(f"new_{name}") for name in EDITABLE_COLUMNS],
        F.max("changed_at").alias("edited_at"),
    )
    new_updated_at = greatest("edited_at", "created_at", "updated_at")
    updates = {name: coalesce(f"new_{name}", name) for name in EDITABLE_COLUMNS}
    updates["updated_at"] = nvl2("edited_at", new_updated_at, "updated_at")
    merged = products.join(latest_edits, "product_id", "left")
    return merged.withColumns(updates).select(*products.columns)


def merge_purchase_status(purchases: DataFrame, events: DataFrame) -> DataFrame:
    """Merge valid status events into the purchases.

    The latest event sets the status, even if it reverts to an earlier one. A missing payment or
    delivery timestamp is filled from the earliest event with the corresponding status.
    """
    status_updates = aggregate_status_events(events, "purchase_id")
    return apply_status_updates(
        purchases.join(status_updates, "purchase_id", "left")
    ).select(*purchases.columns)


def aggregate_status_events(events: DataFrame, *keys: str) -> DataFrame:
    """Return the latest status and the earliest payment and delivery timestamps per key.

    The result is unaffected by row order or duplicate events.
    """
    changed_at = col("changed_at")
    return events.groupBy(*keys).agg(
        latest_non_null("status").alias("new_status"),
        F.min(when(has_status("paid"), changed_at)).alias("first_paid"),
        F.min(when(has_status("delivered"), changed_at)).alias("first_delivered"),
    )


def apply_status_updates(purchases: DataFrame) -> DataFrame:
    """Update purchases that are already joined to the output of `aggregate_status_events`."""
    return purchases.withColumns(
        {
            "status": coalesce("new_status", "status"),
            "paid_at": coalesce("paid_at", "first_paid"),
            "delivered_at": coalesce("delivered_at", "first_delivered"),
        }
    )


def refresh_user_ratings(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Set `rating` to each user's mean review score, and add `old_rating` and `reviews_counted`.

    Self-reviews and out-of-range scores are excluded. The rest are deduplicated to the latest per
    purchase, reviewer and reviewed user. Users with no valid reviews keep their rating.
    """
    scores = (
        reviews.filter(col("rating").between(1, 5))
        .filter(col("reviewer_id") != col("reviewed_id"))
        .groupBy("purchase_id", "reviewer_id", "reviewed_id")
        .agg(max_by("rating", struct("created_at", "review_id")).alias("score"))
        .groupBy(col("reviewed_id").alias("user_id"))
        .agg(
            exact_mean("score", USERS.schema["rating"].dataType).alias("mean_score"),
            count("*").alias("reviews_counted"),
        )
    )
    return (
        users.join(scores, "user_id", "left")
        .withColumns(
            {"old_rating": col("rating"), "rating": coalesce("mean_score", "rating")}
        )
        .select(*users.columns, "old_rating", *fill_nulls_with_zero("reviews_counted"))
    )


def close_sold_listings(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Mark active listings that have a sale as sold, and add `first_sale_at` and `closed`."""
    is_closed = col("closed")
    new_updated_at = greatest("first_sale_at", "created_at", "updated_at")
    return (
        products.join(get_first_sales(purchases), "product_id", "left")
        .withColumn("closed", has_status("active") & col("first_sale_at").isNotNull())
        .withColumn("status", when(is_closed, "sold").otherwise(col("status")))
        .withColumn(
            "updated_at", when(is_closed, new_updated_at).otherwise(col("updated_at"))
        )
    )


def _with_change_count(
    df: DataFrame, changes: DataFrame, key: str, count_column: str
) -> DataFrame:
    counts = changes.groupBy(key).agg(count("*").alias(count_column))
    return df.join(counts, key, "left").fillna({count_column: 0})


def _publish_table(df: DataFrame, table: Table, work_dir: str | None) -> DataFrame:
    """Materialize `df`, publish the table's columns, and return it with its audit columns."""
    df = materialize(df)
    output_dir = work_dir or new_folder(df.sparkSession, "upkeep")
    publish(df.select(*table.columns), f"{output_dir}/{table.name}")
    return df


def run_merge_listing_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the listings, and quarantine invalid edits."""
    products, changes = read_tables(spark, data_dir, "products", "product_changes")
    merged, edits = apply_change_log(
        LISTING_EDITS.judge(changes, products),
        lambda edits: merge_listing_changes(products, edits),
        work_dir or new_folder(spark, "upkeep"),
        PRODUCTS.name,
    )
    state = merged.select("product_id", *EDITABLE_COLUMNS, "updated_at")
    return _with_change_count(state, edits, "product_id", "edits_applied")


def run_merge_purchase_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge status events into the purchases, and quarantine invalid events."""
    purchases, changes = read_tables(spark, data_dir, "purchases", "purchase_changes")
    merged, events = apply_change_log(
        STATUS_EVENTS.judge(changes, purchases),
        lambda events: merge_purchase_status(purchases, events),
        work_dir or new_folder(spark, "upkeep"),
        PURCHASES.name,
    )
    state = merged.select("purchase_id", "status", "paid_at", "delivered_at")
    return _with_change_count(state, events, "purchase_id", "events_applied")


def run_refresh_user_ratings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recompute every user's rating from the reviews they received."""
    refreshed = refresh_user_ratings(*read_tables(spark, data_dir, "users", "reviews"))
    return _publish_table(refreshed, USERS, work_dir).select(
        "user_id", "old_rating", col("rating").alias("new_rating"), "reviews_counted"
    )


def run_close_sold_listings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mark active listings that have a sale as sold."""
    updated_products = close_sold_listings(
        *read_tables(spark, data_dir, "products", "purchases")
    )
    return _publish_table(updated_products, PRODUCTS, work_dir).select(
        "product_id", "status", "updated_at", "first_sale_at", "closed"
    )
