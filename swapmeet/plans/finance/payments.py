"""Reconciliation and reporting jobs for payment attempts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lower, trim, when

from swapmeet.functions.columns import union_by_name
from swapmeet.functions.dates import format_month, month_index
from swapmeet.functions.numbers import SHARE_TYPE, TOTAL_TYPE, percent, total
from swapmeet.functions.statuses import has_status, is_sale
from swapmeet.model import MONEY_TYPE
from swapmeet.operators.joins import prepare_for_skew_join
from swapmeet.operators.repeats import find_duplicates_within
from swapmeet.operators.scans import running_count, running_sum, scan
from swapmeet.sources.scratch import materialize
from swapmeet.sources.tables import read_table, read_tables

DUPLICATE_PAYMENT_WINDOW = timedelta(minutes=10)


def aggregate_payments_by_purchase(payments: DataFrame) -> DataFrame:
    """Compute `attempts`, `any_completed`, `completed_total` and `refunded_total` per purchase."""
    return payments.groupBy("purchase_id").agg(
        count("*").alias("attempts"),
        bool_or(has_status("completed")).alias("any_completed"),
        total("amount", has_status("completed")).alias("completed_total"),
        total("amount", has_status("refunded")).alias("refunded_total"),
    )


def payment_reconciliation(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Classify each purchase as settled, overpaid, underpaid or unpaid.

    The amount due is zero unless the purchase is a sale. A refunded payment nets to zero, so it
    does not affect the amount paid.
    """
    difference = col("difference")
    settlement_status = (
        when(difference == 0, "settled")
        .when(difference > 0, "overpaid")
        .when(col("any_completed"), "underpaid")
        .otherwise("unpaid")
    )
    total_cols = ("completed_total", "refunded_total")
    return (
        purchases.join(aggregate_payments_by_purchase(payments), "purchase_id", "left")
        .fillna(0, ["attempts", *total_cols])
        .withColumn("due", when(is_sale(), col("amount")).otherwise(0).cast(MONEY_TYPE))
        .withColumn(
            "difference", (col("completed_total") - col("due")).cast(TOTAL_TYPE)
        )
        .select(
            "purchase_id",
            "due",
            "attempts",
            *total_cols,
            "difference",
            settlement_status.alias("verdict"),
        )
    )


def duplicate_payments(
    payments: DataFrame, within: timedelta = DUPLICATE_PAYMENT_WINDOW
) -> DataFrame:
    """Return duplicate completed payments (same purchase, amount and method) within a time window."""
    completed = payments.filter(has_status("completed"))
    match_keys = ["purchase_id", "amount", "method"]
    return find_duplicates_within(
        completed, match_keys, "created_at", "payment_id", within
    ).select(
        "payment_id", "purchase_id", "amount", "previous_payment_id", "gap_seconds"
    )


def payment_method_performance(payments: DataFrame) -> DataFrame:
    """Aggregate volume, failures, refunds and recoveries per month and payment method.

    Method names are trimmed and lowercased. A failure counts as recovered if its purchase has a
    completed payment at the same time or later. Only failed payments are joined for this check.
    """
    last_completed = (
        payments.filter(has_status("completed"))
        .groupBy("purchase_id")
        .agg(F.max("created_at").alias("last_completed_at"))
    )
    is_failed = has_status("failed")
    failures = payments.filter(is_failed).join(
        prepare_for_skew_join(last_completed), "purchase_id", "left"
    )
    statuses = ("completed", "failed", "refunded")
    return (
        union_by_name([failures, payments.filter(~is_failed)])
        .groupBy(
            month_index("created_at").alias("month"),
            lower(trim("method")).alias("method"),
        )
        .agg(
            count("*").alias("attempts"),
            *[count_if(has_status(status)).alias(status) for status in statuses],
            total("amount", has_status("completed")).alias("completed_amount"),
            percent(count_if(is_failed), count("*"), SHARE_TYPE).alias(
                "failure_percent"
            ),
            count_if(col("last_completed_at") >= col("created_at")).alias("recovered"),
        )
        .withColumn("month", format_month("month"))
    )


def seller_ledger(payments: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each seller's completed payments, numbered chronologically, with a running total."""
    entries = (
        payments.filter(has_status("completed"))
        .join(purchases.select("purchase_id", "seller_id"), "purchase_id")
        .select("payment_id", "seller_id", "created_at", "amount")
    )
    return scan(
        materialize(entries),
        ["seller_id"],
        ["created_at", "payment_id"],
        entry_no=running_count(),
        running_total=running_sum("amount"),
    ).withColumn("running_total", col("running_total").cast(TOTAL_TYPE))


def run_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each purchase's completed payments against the amount due."""
    return payment_reconciliation(
        *read_tables(spark, data_dir, "purchases", "payments")
    )


def run_duplicate_payments(
    spark: SparkSession, data_dir: str, within: timedelta = DUPLICATE_PAYMENT_WINDOW
) -> DataFrame:
    """Find likely double charges: matching completed payments within a short time window."""
    return duplicate_payments(read_table(spark, data_dir, "payments"), within)


def run_payment_method_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, failures, refunds and recoveries per payment method and month."""
    return payment_method_performance(read_table(spark, data_dir, "payments"))


def run_seller_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each seller's statement of completed payments, with a running total."""
    return seller_ledger(*read_tables(spark, data_dir, "payments", "purchases"))
