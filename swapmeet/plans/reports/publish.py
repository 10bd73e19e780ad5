"""Publish all ten reports from a single snapshot of the tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from swapmeet.functions.columns import union_by_name
from swapmeet.functions.statuses import NEGATIVE_RATING
from swapmeet.model import SALE_STATUSES
from swapmeet.plans.reports import listings, people, sales
from swapmeet.session import run_in_parallel
from swapmeet.sources.outputs import publish
from swapmeet.sources.scratch import materialize, new_folder, release
from swapmeet.sources.tables import read_tables

# The column summed for each report's control total, which consumers use to verify completeness.
CONTROL_COLUMNS = {
    "above_category_average": "price",
    "two_sided_users": "total_activity",
    "top_sales": "sold_price",
    "seller_inventory": "total_inventory_value",
    "delivery_backlog": "days_waiting",
    "category_sales": "total_revenue",
    "top_rated_user_activity": "reviews_written",
    "discounted_sales": "discount_percent",
    "negative_reviews": "rating",
    "monthly_sales": "revenue",
}


@dataclass(frozen=True)
class ReportOptions:
    """Report parameters. `as_of` is the reporting date and defaults to the current date."""

    as_of: date | None = None
    top_sales: int = sales.TOP_SALES
    sale_statuses: Sequence[str] = SALE_STATUSES
    min_rating: Decimal = people.TOP_RATING
    max_rating: int = NEGATIVE_RATING


def publish_reports(
    users: DataFrame,
    products: DataFrame,
    purchases: DataFrame,
    reviews: DataFrame,
    output_dir: str,
    options: ReportOptions = ReportOptions(),
) -> dict[str, DataFrame]:
    """Publish each report to its own directory under `output_dir` and return the reports by name.

    The input DataFrames list their files on creation, so every report reads the same snapshot
    even if another session appends concurrently.
    """
    sales_inputs = (purchases, products, users)
    report_users = materialize(
        _build_report_users(users, products, purchases, options.min_rating)
    )
    activity_inputs = (report_users, products, purchases)
    builders = {
        "above_category_average": partial(
            listings.above_category_average, products, users
        ),
        "two_sided_users": partial(people.two_sided_users, *activity_inputs),
        "top_sales": partial(sales.top_sales, *sales_inputs, options.top_sales),
        "seller_inventory": partial(listings.seller_inventory, report_users, products),
        "delivery_backlog": partial(
            sales.delivery_backlog, *sales_inputs, options.as_of
        ),
        "category_sales": partial(
            sales.category_sales, purchases, products, options.sale_statuses
        ),
        "top_rated_user_activity": partial(
            people.top_rated_user_activity,
            *activity_inputs,
            reviews,
            options.min_rating,
        ),
        "discounted_sales": partial(sales.discounted_sales, *sales_inputs),
        "negative_reviews": partial(
            people.negative_reviews,
            reviews,
            users,
            purchases,
            products,
            options.max_rating,
        ),
        "monthly_sales": partial(sales.monthly_sales, purchases, options.sale_statuses),
    }

    def write_report(name: str, build_report: Callable[[], DataFrame]) -> DataFrame:
        return publish(build_report(), f"{output_dir}/{name}")

    jobs = [partial(write_report, name, builder) for name, builder in builders.items()]
    published = dict(zip(builders, run_in_parallel(users.sparkSession, jobs)))
    release(report_users)
    return published


def _build_report_users(
    users: DataFrame, products: DataFrame, purchases: DataFrame, min_rating: Decimal
) -> DataFrame:
    """Return sellers and highly rated users, with the activity metrics shared by three reports."""
    profiles = users.select("user_id", "name", "email", "rating")
    is_included = isnotnull("active_products") | (col("rating") >= lit(min_rating))
    return people.with_activity_metrics(profiles, products, purchases).filter(
        is_included
    )


def compute_control_totals(published: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per published report, with its row count and control column sum."""
    return union_by_name(
        df.select(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            coalesce(F.sum(CONTROL_COLUMNS[name]), lit(0))
            .cast("decimal(28,2)")
            .alias("control_total"),
        )
        for name, df in published.items()
    )


def run_publish_reports(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: date = sales.DEFAULT_REPORT_DATE,
    top_sales: int = sales.TOP_SALES,
    min_rating: Decimal = people.TOP_RATING,
    max_rating: int = NEGATIVE_RATING,
) -> DataFrame:
    """Write the ten reports, and return a row count and a control total for each."""
    tables = read_tables(spark, data_dir, "users", "products", "purchases", "reviews")
    output_dir = work_dir or new_folder(spark, "reports")
    options = ReportOptions(
        as_of, top_sales, min_rating=min_rating, max_rating=max_rating
    )
    return compute_control_totals(publish_reports(*tables, output_dir, options))
