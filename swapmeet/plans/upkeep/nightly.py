"""Runs all nightly table maintenance as a single restartable job."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    inline,
    isnotnull,
    lit,
    rpad,
    split_part,
    struct,
)

from swapmeet.functions.columns import matching_values, union_by_name
from swapmeet.model import (
    PRODUCTS,
    PURCHASES,
    TEXT,
    TIMESTAMP_TYPE,
    USERS,
    Field,
    Table,
)
from swapmeet.plans.reports.publish import (
    ReportOptions,
    compute_control_totals,
    publish_reports,
)
from swapmeet.plans.upkeep import merges
from swapmeet.plans.upkeep.changes import LISTING_EDITS, STATUS_EVENTS, ChangeLog
from swapmeet.session import run_in_parallel
from swapmeet.sources.outputs import publish_once
from swapmeet.sources.scratch import materialize, new_folder, release
from swapmeet.sources.tables import read_tables

DEFAULT_UPKEEP_DATE = date(2025, 2, 1)
INPUT_TABLES = (
    "users",
    "products",
    "purchases",
    "reviews",
    "product_changes",
    "purchase_changes",
)

# The columns that the updates write. Only these are shuffled to find the net changes.
UPDATED_COLUMNS = {
    USERS: ("rating",),
    PRODUCTS: (*merges.EDITABLE_COLUMNS, "updated_at"),
    PURCHASES: ("status", "paid_at", "delivered_at"),
}

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def nightly_upkeep(
    tables: Mapping[str, DataFrame], output_dir: str, as_of: date
) -> DataFrame:
    """Merge both change logs, close sold listings, refresh ratings and publish reports.

    `tables` maps each name in `INPUT_TABLES` to its DataFrame. Each stage publishes its output
    under `output_dir/<as_of>` and is skipped if that output exists. Returns the net changes.
    """
    users, products, purchases, reviews, edits, events = (
        tables[name] for name in INPUT_TABLES
    )
    spark = users.sparkSession
    run_dir = f"{output_dir}/{as_of}"

    def run_stage(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        return publish_once(spark, f"{run_dir}/{name}", compute)

    def run_parallel_stages(**stages: Callable[[], DataFrame]) -> list[DataFrame]:
        return run_in_parallel(
            spark, [partial(run_stage, *stage) for stage in stages.items()]
        )

    def merge_change_log(
        name: str, table: Table, rules: ChangeLog, changes: DataFrame, merge: Merge
    ) -> DataFrame:
        """Run the quarantine and merge stages, computing their shared lookup only if needed."""
        target_df = tables[table.name]
        is_invalid = isnotnull("problem")

        @cache
        def get_changes_with_start() -> DataFrame:
            df = materialize(rules.with_start(changes, target_df))
            cleanup.callback(release, df)
            return df

        with ExitStack() as cleanup:
            run_stage(
                f"{table.name}_quarantine",
                lambda: rules.judge(get_changes_with_start(), target_df).filter(
                    is_invalid
                ),
            )
            return run_stage(
                name,
                lambda: merge(
                    target_df, rules.counting(get_changes_with_start(), target_df)
                ),
            )

    change_logs = [
        (
            "edited_products",
            PRODUCTS,
            LISTING_EDITS,
            edits,
            merges.merge_listing_changes,
        ),
        ("purchases", PURCHASES, STATUS_EVENTS, events, merges.merge_purchase_status),
    ]
    edited_products, updated_purchases = run_in_parallel(
        spark, [partial(merge_change_log, *log) for log in change_logs]
    )
    updated_products, updated_users = run_parallel_stages(
        products=lambda: merges.close_sold_listings(
            edited_products, updated_purchases
        ).select(*PRODUCTS.columns),
        users=lambda: merges.refresh_user_ratings(users, reviews).select(
            *USERS.columns
        ),
    )
    updated_tables = {
        USERS: updated_users,
        PRODUCTS: updated_products,
        PURCHASES: updated_purchases,
    }
    changes, _ = run_parallel_stages(
        net_changes=lambda: union_by_name(
            diff_snapshots(table, tables[table.name], df)
            for table, df in updated_tables.items()
        ),
        report_totals=lambda: compute_control_totals(
            publish_reports(
                *updated_tables.values(),
                reviews,
                f"{run_dir}/reports",
                ReportOptions(as_of),
            )
        ),
    )
    return changes


def diff_snapshots(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return a row per changed value in `UPDATED_COLUMNS`, with old and new values as strings."""

    def diff_field(field: Field) -> tuple[Column, Column]:
        old = col("old")[field.name]
        new = col("new")[field.name]
        return ~old.eqNullSafe(new), struct(
            lit(field.name).alias("column_name"),
            _format_as_string(old, field).alias("old_value"),
            _format_as_string(new, field).alias("new_value"),
        )

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            col(table.key).alias("row_key"),
            struct(*UPDATED_COLUMNS[table]).alias(alias),
        )

    changes = matching_values(
        diff_field(field)
        for field in table.fields
        if field.name in UPDATED_COLUMNS[table]
    )
    joined = pack_values(before, "old").join(pack_values(after, "new"), "row_key")
    return joined.select(
        lit(table.name).alias("table_name"), "row_key", inline(changes)
    )


def _format_as_string(value: Column, field: Field) -> Column:
    text = value.cast(TEXT)
    if field.data_type != TIMESTAMP_TYPE:
        return text
    seconds, fraction = (split_part(text, lit("."), lit(part)) for part in (1, 2))
    return concat(seconds, lit("."), rpad(fraction, 6, "0"))


def run_nightly_upkeep(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: date = DEFAULT_UPKEEP_DATE,
) -> DataFrame:
    """Run all maintenance and reports as one restartable job, and return every changed value."""
    tables = dict(zip(INPUT_TABLES, read_tables(spark, data_dir, *INPUT_TABLES)))
    return nightly_upkeep(tables, work_dir or new_folder(spark, "nightly"), as_of)
