"""Incrementally refreshes the monthly sales report for late payments and cancellations."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_date, when, xxhash64

from swapmeet.functions.columns import union_by_name, sum_columns
from swapmeet.functions.dates import format_month, month_index
from swapmeet.functions.numbers import TOTAL_TYPE, total
from swapmeet.functions.statuses import is_sale
from swapmeet.model import SALE_STATUSES, TIMESTAMP_TYPE
from swapmeet.plans.reports.sales import MONTHLY_SALES_SCHEMA, monthly_sales
from swapmeet.plans.upkeep.changes import STATUS_EVENTS, latest_non_null
from swapmeet.session import run_in_parallel
from swapmeet.sources.outputs import KeyedOutput
from swapmeet.sources.scratch import materialize, new_folder
from swapmeet.sources.tables import read_tables

CHECKSUM_TYPE = "decimal(38,0)"


def refresh_monthly_sales(
    purchases: DataFrame, changes: DataFrame, report_dir: str
) -> DataFrame:
    """Refresh the report in `report_dir` from the purchases and the full status event log.

    The first call writes a baseline from the stored statuses. Each month is stored with a checksum
    of its sales, a sum of row hashes that needs one scan and no shuffle of the purchases. Only
    months whose checksum differs after applying the status events are recomputed or deleted.
    Returns the report with each month's `revenue_change` relative to the stored statuses.
    """
    spark = purchases.sparkSession
    report = KeyedOutput(
        spark, report_dir, f"{MONTHLY_SALES_SCHEMA}, digest {CHECKSUM_TYPE}", ["month"]
    )
    sales_by_month = purchases.filter(is_sale()).groupBy(
        month_index("created_at").alias("month")
    )
    baseline = sales_by_month.agg(
        F.sum(_row_hash()).alias("digest"), total("amount").alias("original")
    )
    baseline, status_changes = run_in_parallel(
        spark,
        [
            lambda: materialize(baseline.withColumn("month", format_month("month"))),
            lambda: materialize(_find_sale_status_changes(purchases, changes)),
        ],
    )
    report.merge(0, monthly_sales(purchases).join(baseline, "month"))

    checksums = (
        union_by_name([baseline, status_changes])
        .groupBy("month")
        .agg(*sum_columns(["digest"]))
    )
    checksum_diffs = (
        checksums.union(report.read().select("month", -col("digest")))
        .groupBy("month")
        .sum()
    )
    if changed_months := [month for month, diff in checksum_diffs.collect() if diff]:
        recomputed = monthly_sales(
            purchases.filter(created_in_months(changed_months))
            .join(
                status_changes.select("purchase_id", "new_status"),
                "purchase_id",
                "left",
            )
            .withColumn("status", coalesce("new_status", "status"))
        )
        stale = report.read().filter(col("month").isin(changed_months))
        report.replace(report.next_number(), stale, recomputed.join(checksums, "month"))

    revenue_change = col("revenue") - coalesce("original", lit(0))
    return (
        report.read()
        .join(baseline.drop("digest"), "month", "left")
        .withColumn("revenue_change", revenue_change.cast(TOTAL_TYPE))
        .drop("digest", "original")
    )


def created_in_months(months: Iterable[str]) -> Column:
    """Build a `created_at` filter for the given months, using ranges to allow data skipping."""

    def month_start(index: int) -> Column:
        return make_date(lit(index // 12), lit(index % 12 + 1), lit(1)).cast(
            TIMESTAMP_TYPE
        )

    month_indices = {int(month[:-3]) * 12 + int(month[-2:]) - 1 for month in months}
    # The inclusive start and exclusive end of each range of consecutive months.
    boundaries = sorted(month_indices ^ {index + 1 for index in month_indices})
    created_at = col("created_at")
    return reduce(
        or_,
        [
            (created_at >= month_start(start)) & (created_at < month_start(end))
            for start, end in batched(boundaries, 2)
        ],
    )


def _row_hash() -> Column:
    return xxhash64("purchase_id", "buyer_id", "seller_id", "amount").cast(
        CHECKSUM_TYPE
    )


def _find_sale_status_changes(purchases: DataFrame, changes: DataFrame) -> DataFrame:
    """Return purchases that move into or out of a sale status, with their checksum deltas.

    Only the latest event is joined: if it predates the purchase, so do all the others.
    """
    return (
        changes.filter(STATUS_EVENTS.is_well_formed())
        .groupBy("purchase_id")
        .agg(
            latest_non_null("status").alias("new_status"),
            F.max("changed_at").alias("changed_at"),
        )
        .join(purchases, "purchase_id")
        .filter(col("changed_at") >= col(STATUS_EVENTS.start))
        .filter(is_sale() != col("new_status").isin(*SALE_STATUSES))
        .select(
            "purchase_id",
            format_month(month_index("created_at")).alias("month"),
            "new_status",
            when(is_sale(), -_row_hash()).otherwise(_row_hash()).alias("digest"),
        )
    )


def run_refresh_monthly_sales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the stored monthly sales report for the months affected by status events."""
    purchases, changes = read_tables(spark, data_dir, "purchases", "purchase_changes")
    output_dir = work_dir or new_folder(spark, "upkeep")
    return refresh_monthly_sales(purchases, changes, f"{output_dir}/monthly_sales")
