"""Streaming jobs that match payments to orders and detect bursts of failed payments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lag, lit, min_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from swapmeet.functions.columns import union_by_name
from swapmeet.functions.dates import EPOCH, start_of_day
from swapmeet.functions.numbers import total
from swapmeet.functions.statuses import has_status
from swapmeet.sources.outputs import KeyedOutput, RollingLog
from swapmeet.sources.scratch import materialize, new_folder
from swapmeet.sources.tables import read_table
from swapmeet.streaming.runner import (
    BatchKeyFilter,
    run_available_now,
    for_each_batch,
    replay,
)

PAYMENT_WINDOW = timedelta(hours=72)
BURST_GAP = timedelta(minutes=30)
MIN_BURST_FAILURES = 3


def match_payments(
    orders: DataFrame, completed_payments: DataFrame, payment_window: timedelta
) -> DataFrame:
    """Aggregate each order's completed payments made within `payment_window` after its creation."""
    order_times = orders.select("purchase_id", col("created_at").alias("ordered_at"))
    ordered_at = col("ordered_at")
    matches = completed_payments.join(order_times, "purchase_id").filter(
        col("created_at").between(ordered_at, ordered_at + lit(payment_window))
    )
    sort_key = when(col("payment_id").isNotNull(), struct("created_at", "payment_id"))
    return (
        union_by_name(
            [matches, orders.select("purchase_id", col("amount").alias("due"))]
        )
        .groupBy("purchase_id")
        .agg(
            F.max("due").alias("amount"),
            count("payment_id").alias("matched_payments"),
            total("amount").alias("matched_total"),
            min_by("payment_id", sort_key).alias("first_payment_id"),
        )
        .withColumn("covered", col("matched_total") >= col("amount"))
    )


class PaymentMatching:
    """Matches each order to its on-time payments, regardless of which arrives first.

    A stream-stream join would need a watermark to emit unpaid orders, which would drop late rows.
    Instead, both streams are logged and an order is rematched whenever a micro-batch affects it.
    """

    ARRIVALS = "purchase_id long, payment_id long, amount decimal(10,2), created_at timestamp_ntz"
    COLUMNS = (
        "purchase_id long, amount decimal(10,2), matched_payments long, "
        "matched_total decimal(20,2), first_payment_id long, covered boolean"
    )

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        payment_window: timedelta = PAYMENT_WINDOW,
    ):
        self.work_dir = work_dir
        self.term = payment_window
        self.arrivals = RollingLog(
            spark, f"{work_dir}/arrivals", self.ARRIVALS, ["purchase_id", "payment_id"]
        )
        self.matches = KeyedOutput(
            spark, f"{work_dir}/matches", self.COLUMNS, ["purchase_id"]
        )

    def writer(self, purchases: DataFrame, payments: DataFrame) -> DataStreamWriter:
        combined_df = union_by_name(
            [purchases, payments.filter(has_status("completed"))]
        )
        events = combined_df.select("purchase_id", "payment_id", "amount", "created_at")
        return for_each_batch(events, self.work_dir, self.apply)

    def apply(self, events: DataFrame, batch_id: int) -> None:
        self.arrivals.append(batch_id, events)
        key_filter = BatchKeyFilter(self.arrivals.added(batch_id), "purchase_id")
        logged_events = self.arrivals.read(batch_id)
        is_order = col("payment_id").isNull()
        orders = materialize(key_filter.only(logged_events.filter(is_order)))
        completed_payments = key_filter.around(logged_events.filter(~is_order))
        self.matches.merge(
            batch_id, match_payments(orders, completed_payments, self.term)
        )

    def result(self) -> DataFrame:
        return self.matches.read()


class FailedPaymentBursts:
    """Sessionizes each buyer's failed payments into bursts with at most `gap` between failures.

    Failures are pre-aggregated by buyer and time slot of length `gap`. A slot never spans two
    bursts, and a buyer has at most one row per slot however many payments fail. A late failure
    can extend a burst or merge two, so alerts are recomputed for every buyer in the micro-batch.
    """

    COLUMNS = (
        "buyer_id long, burst_start timestamp_ntz, burst_end timestamp_ntz, failures long, "
        "attempted_amount decimal(20,2)"
    )

    def __init__(
        self,
        purchases: DataFrame,
        work_dir: str,
        gap: timedelta = BURST_GAP,
        min_failures: int = MIN_BURST_FAILURES,
    ):
        spark = purchases.sparkSession
        self.buyers = purchases.select("purchase_id", "buyer_id")
        self.work_dir = work_dir
        self.gap = gap
        self.min_failures = min_failures
        self.slots = RollingLog(
            spark,
            f"{work_dir}/slots",
            f"slot long, {self.COLUMNS}",
            ["buyer_id", "slot"],
        )
        self.alerts = KeyedOutput(
            spark, f"{work_dir}/alerts", self.COLUMNS, ["buyer_id", "burst_start"]
        )

    def writer(self, payments: DataFrame) -> DataStreamWriter:
        failed_payments = payments.filter(has_status("failed")).select(
            "purchase_id", "amount", "created_at"
        )
        return for_each_batch(failed_payments, self.work_dir, self.apply)

    def apply(self, failed_payments: DataFrame, batch_id: int) -> None:
        event_time = col("created_at")
        buyers = BatchKeyFilter(failed_payments, "purchase_id").around(self.buyers)
        failures_with_slot = failed_payments.join(buyers, "purchase_id").select(
            "buyer_id",
            floor(
                (event_time - start_of_day(EPOCH)).cast("long")
                / self.gap.total_seconds()
            ).alias("slot"),
            event_time.alias("burst_start"),
            event_time.alias("burst_end"),
            lit(1).alias("failures"),
            col("amount").alias("attempted_amount"),
        )
        self.slots.append(
            batch_id,
            failures_with_slot.groupBy("slot", "buyer_id").agg(*_burst_aggregations()),
        )
        key_filter = BatchKeyFilter(self.slots.added(batch_id), "buyer_id")
        bursts = self._bursts(key_filter.only(self.slots.read(batch_id)))
        self.alerts.replace(
            batch_id, self.alerts.read(batch_id - 1, key_filter.only), bursts
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _bursts(self, slots: DataFrame) -> DataFrame:
        buyer_window = Window.partitionBy("buyer_id").orderBy("slot")
        time_since_previous = col("burst_start") - lag("burst_end").over(buyer_window)
        return (
            slots.groupBy("buyer_id", "slot")
            .agg(*_burst_aggregations())
            .withColumn(
                "starts", when(time_since_previous <= lit(self.gap), 0).otherwise(1)
            )
            .withColumn("burst", F.sum("starts").over(buyer_window))
            .groupBy("buyer_id", "burst")
            .agg(*_burst_aggregations())
            .filter(col("failures") >= self.min_failures)
        )


def _burst_aggregations() -> list[Column]:
    return [
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("failures").alias("failures"),
        total("attempted_amount").alias("attempted_amount"),
    ]


def run_stream_payment_matching(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match the order and payment streams to identify orders that were not paid on time."""
    job = PaymentMatching(spark, work_dir or new_folder(spark, "stream"))
    streams = [
        replay(spark, data_dir, name, job.work_dir)
        for name in ("purchases", "payments")
    ]
    run_available_now(job.writer(*streams))
    return job.result()


def run_stream_failed_payment_bursts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect buyers with several failed payments in quick succession, as payments arrive."""
    purchases = read_table(spark, data_dir, "purchases")
    job = FailedPaymentBursts(purchases, work_dir or new_folder(spark, "stream"))
    run_available_now(job.writer(replay(spark, data_dir, "payments", job.work_dir)))
    return job.result()
