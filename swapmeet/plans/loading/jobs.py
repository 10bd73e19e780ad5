"""Jobs that load the feeds into the warehouse.

The `run_` functions load into a working copy of the tables in `work_dir`. To load in place
without copying, pass the data directory as `work_dir`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from swapmeet.functions.columns import union_by_name
from swapmeet.model import PAYMENTS, PRODUCTS, PURCHASES, REVIEWS, TABLES, USERS, Table
from swapmeet.plans.deals import get_sales_with_listings
from swapmeet.plans.loading.loader import Loader
from swapmeet.plans.reports.publish import ReportOptions, publish_reports
from swapmeet.plans.reports.sales import DEFAULT_REPORT_DATE
from swapmeet.session import run_in_parallel
from swapmeet.sources.tables import read_feeds, read_stored_tables, read_table
from swapmeet.sources.warehouse import Warehouse, create_working_copy

Loaders = Mapping[str, Loader]


def load_feeds(
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame],
    load_fn: Callable[
        [Loader, DataFrame, DataFrame | None], None
    ] = Loader.load_batches,
    parents: Mapping[str, DataFrame] | None = None,
) -> dict[str, Loader]:
    """Load feeds, keyed by table name, in foreign key dependency order.

    Tables in `parents` are used as supplied, so their child tables do not wait for them to load.
    """
    loaders = {name: Loader(warehouse, TABLES[name], parents) for name in feeds}
    blocking_tables = set(feeds) - set(parents or ())
    sorter = TopologicalSorter(
        {name: TABLES[name].parents & blocking_tables for name in feeds}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        orphans = Loader.shared_orphans([loaders[name] for name in ready], feeds)
        tasks = [
            partial(load_fn, loaders[name], feeds[name], orphans.get(name))
            for name in ready
        ]
        run_in_parallel(warehouse.spark, tasks)
        sorter.done(*ready)
    return loaders


def union_loader_views(
    loaders: Loaders, get_view: Callable[[Loader], DataFrame]
) -> DataFrame:
    """Union a view, such as `Loader.ledger`, across all loaders and add `table_name`."""
    return union_by_name(
        get_view(loader).select(lit(name).alias("table_name"), "*")
        for name, loader in loaders.items()
    )


def load_and_report(
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame],
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Create missing tables, load all five feeds, then publish reports from the updated tables.

    Returns the published category report with `new_sales`, the count of sales loaded from the feed.
    """
    warehouse.create()
    loaders = load_feeds(warehouse, feeds)
    users, products, purchases, reviews = map(
        warehouse.read, (USERS, PRODUCTS, PURCHASES, REVIEWS)
    )
    output_dir = f"{warehouse.location}/reports"
    reports = publish_reports(users, products, purchases, reviews, output_dir, options)
    new_sales = (
        get_sales_with_listings(loaders[PURCHASES.name].loaded(), products)
        .groupBy("category")
        .agg(count("*").alias("new_sales"))
    )
    return (
        reports["category_sales"]
        .join(new_sales, "category", "left")
        .fillna({"new_sales": 0})
    )


def open_loader(
    spark: SparkSession, data_dir: str, table: Table, work_dir: str | None
) -> Loader:
    """Create a loader for a working copy of one table.

    Parent tables are read from `work_dir` if an earlier job wrote them there, else from `data_dir`.
    """
    warehouse = create_working_copy(spark, data_dir, [table], work_dir)
    copied_parents = {
        name for name in table.parents if warehouse.has_files(TABLES[name])
    }
    warehouse.create(TABLES[name] for name in copied_parents)
    external_parents = {
        name: read_table(spark, data_dir, name)
        for name in table.parents - copied_parents
    }
    return Loader(warehouse, table, external_parents)


def _load_table(
    spark: SparkSession, data_dir: str, table: Table, work_dir: str | None
) -> DataFrame:
    loader = open_loader(spark, data_dir, table, work_dir)
    loader.load_batches(read_table(spark, data_dir, table.feed))
    return loader.loaded()


def run_load_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load batches of new users, enforcing unique emails and phone numbers."""
    return _load_table(spark, data_dir, USERS, work_dir)


def run_load_products(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load batches of new listings, requiring allowed values and an existing seller."""
    return _load_table(spark, data_dir, PRODUCTS, work_dir)


def run_load_purchases(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load batches of new purchases, validating timestamps, status, buyer, seller and listing."""
    return _load_table(spark, data_dir, PURCHASES, work_dir)


def run_load_payments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load batches of payment attempts, requiring an existing purchase for each."""
    return _load_table(spark, data_dir, PAYMENTS, work_dir)


def run_load_reviews(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load batches of reviews, requiring the referenced purchase and users to exist."""
    return _load_table(spark, data_dir, REVIEWS, work_dir)


def run_load_marketplace(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load all five feeds by batch in dependency order and return the batch ledger."""
    warehouse = create_working_copy(spark, data_dir, work_dir=work_dir)
    return union_loader_views(
        load_feeds(warehouse, read_feeds(spark, data_dir)), Loader.ledger
    )


def run_validated_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load all five feeds by batch and return every violation in the rejected batches."""
    warehouse = create_working_copy(spark, data_dir, work_dir=work_dir)
    return union_loader_views(
        load_feeds(warehouse, read_feeds(spark, data_dir)), Loader.violations
    )


def run_load_with_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load valid lines and quarantine the rest; only previously stored rows count as parents."""
    warehouse = create_working_copy(spark, data_dir, work_dir=work_dir)
    feeds = read_feeds(spark, data_dir)
    stored = read_stored_tables(spark, data_dir)
    return union_loader_views(
        load_feeds(warehouse, feeds, Loader.load_lines, parents=stored),
        lambda loader: loader.decisions().select(
            "line_id", "problems", col(loader.table.key).alias("new_key")
        ),
    )


def run_load_and_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Load the feeds, publish the reports and return the category report."""
    warehouse = create_working_copy(spark, data_dir, work_dir=work_dir)
    return load_and_report(
        warehouse, read_feeds(spark, data_dir), ReportOptions(as_of=as_of)
    )
