"""Streaming jobs that update tables incrementally using the same logic as the batch jobs.

Changes can arrive out of order and alter the effect of earlier ones, so each job logs the valid
changes and recomputes only the purchases or listings affected by a micro-batch. The state store
is not used because Spark would not split a skewed join with the parent table in a stateful query.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from swapmeet.functions.dates import days_since
from swapmeet.functions.statuses import is_awaiting_delivery
from swapmeet.model import CHANGE_LOGS, PURCHASES
from swapmeet.operators.joins import broadcast_by_count
from swapmeet.plans.loading.jobs import open_loader
from swapmeet.plans.loading.loader import Loader
from swapmeet.plans.upkeep.changes import LISTING_EDITS, STATUS_EVENTS
from swapmeet.plans.upkeep.history import build_initial_versions, listing_history
from swapmeet.plans.upkeep.merges import apply_status_updates, aggregate_status_events
from swapmeet.sources.outputs import KeyedOutput, RollingLog
from swapmeet.sources.scratch import materialize, new_folder
from swapmeet.sources.tables import read_table
from swapmeet.streaming.runner import (
    BatchKeyFilter,
    run_available_now,
    for_each_batch,
    replay,
)

BACKLOG_DAY = date(2025, 2, 1)


class ContinuousLoad:
    """Appends a feed's valid records to its table and quarantines the rest, each exactly once."""

    def __init__(self, loader: Loader):
        self.loader = loader
        self.work_dir = f"{loader.warehouse.location}/streams/{loader.table.name}"

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        return for_each_batch(feed, self.work_dir, self.apply)

    def apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        self.loader.load_lines(batch_df)

    def result(self) -> DataFrame:
        return self.loader.loaded()


class DeliveryBacklog:
    """Tracks purchases awaiting delivery by applying status events to an initial snapshot."""

    COLUMNS = ("purchase_id", "seller_id", "amount", "status", "paid_at")

    def __init__(self, purchases: DataFrame, work_dir: str):
        spark = purchases.sparkSession
        # Log each event with its purchase snapshot, so the purchase is looked up only once.
        snapshot = struct("seller_id", "amount", "status", "paid_at", "delivered_at")
        self.purchases = purchases.withColumn("stored", snapshot)
        self.work_dir = work_dir
        log_schema = StructType(
            [*CHANGE_LOGS["purchase_changes"], self.purchases.schema["stored"]]
        )
        self.events = RollingLog(
            spark, f"{work_dir}/events", log_schema, ["purchase_id", "change_id"]
        )
        schema = purchases.select(*self.COLUMNS).schema
        self.backlog = KeyedOutput(
            spark, f"{work_dir}/backlog", schema, ["purchase_id"]
        )

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        self.backlog.merge(0, self.purchases.filter(is_awaiting_delivery()))
        return for_each_batch(changes, self.work_dir, self.apply)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        key_filter = BatchKeyFilter(changes, "purchase_id")
        purchases = key_filter.around(self.purchases)
        self.events.append(
            batch_id, STATUS_EVENTS.counting(changes, purchases, "stored")
        )
        events = key_filter.only(self.events.read(batch_id), "change_id")
        status_updates = aggregate_status_events(events, "purchase_id", "stored")
        updated_df = apply_status_updates(status_updates.select("*", "stored.*"))
        self.backlog.merge(
            batch_id + 1, updated_df.withColumn("deleted", ~is_awaiting_delivery())
        )

    def result(self, as_of: date | None = None) -> DataFrame:
        return self.backlog.read().withColumn(
            "days_waiting", days_since("paid_at", as_of)
        )


class ListingHistory:
    """Maintains listing history. A late edit corrects, renumbers or removes subsequent versions."""

    def __init__(self, products: DataFrame, work_dir: str):
        spark = products.sparkSession
        self.products = products
        self.work_dir = work_dir
        self.edits = RollingLog(
            spark,
            f"{work_dir}/edits",
            CHANGE_LOGS["product_changes"],
            ["product_id", "change_id"],
        )
        schema = build_initial_versions(products).schema
        self.history = KeyedOutput(
            spark, f"{work_dir}/history", schema, ["product_id", "version"]
        )

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        self.history.merge(0, build_initial_versions(self.products))
        return for_each_batch(changes, self.work_dir, self.apply)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        key_filter = BatchKeyFilter(changes, "product_id")
        products = materialize(key_filter.only(build_initial_versions(self.products)))
        self.edits.append(
            batch_id, LISTING_EDITS.counting(changes, broadcast_by_count(products))
        )
        edits = materialize(key_filter.only(self.edits.read(batch_id), "change_id"))
        existing_versions = self.history.read(batch_id, key_filter.only)
        self.history.replace(
            batch_id + 1, existing_versions, listing_history(products, edits)
        )

    def result(self) -> DataFrame:
        return self.history.read()


def run_stream_load_purchases(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Continuously validate and append incoming purchases, quarantining invalid records."""
    job = ContinuousLoad(open_loader(spark, data_dir, PURCHASES, work_dir))
    run_available_now(job.writer(replay(spark, data_dir, PURCHASES.feed, job.work_dir)))
    return job.result()


def run_stream_delivery_backlog(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: date = BACKLOG_DAY,
) -> DataFrame:
    """Update the backlog of paid but undelivered purchases as status events arrive."""
    purchases = read_table(spark, data_dir, "purchases")
    job = DeliveryBacklog(purchases, work_dir or new_folder(spark, "stream"))
    run_available_now(
        job.writer(replay(spark, data_dir, "purchase_changes", job.work_dir))
    )
    return job.result(as_of)


def run_stream_listing_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update each listing's version history as edits arrive, correcting it for late edits."""
    products = read_table(spark, data_dir, "products")
    job = ListingHistory(products, work_dir or new_folder(spark, "stream"))
    run_available_now(
        job.writer(replay(spark, data_dir, "product_changes", job.work_dir))
    )
    return job.result()
