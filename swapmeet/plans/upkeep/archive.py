"""Move old, closed purchases and the rows related only to them from live tables to the archive."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, exists, isnotnull, lit

from swapmeet.functions.columns import union_by_name
from swapmeet.functions.dates import start_of_day, format_month, month_index
from swapmeet.functions.statuses import has_status
from swapmeet.model import TABLES
from swapmeet.operators.joins import broadcast_by_count, prepare_for_skew_join
from swapmeet.session import run_in_parallel
from swapmeet.sources.outputs import AppendOnlyLog
from swapmeet.sources.scratch import materialize, new_folder, release
from swapmeet.sources.tables import read_table

CLOSED_BEFORE = date(2024, 1, 1)

# The tables to archive, each with the join key that determines which of its rows are archived.
ARCHIVE_KEY_COLUMNS = {
    "products": "product_id",
    "purchases": "purchase_id",
    "payments": "purchase_id",
    "reviews": "purchase_id",
}


def find_archivable_keys(
    live_tables: Mapping[str, DataFrame], cutoff: date
) -> DataFrame:
    """Return the keys eligible for archiving, as rows with a `purchase_id` or a `product_id`.

    A purchase must be delivered or cancelled, with no pending payment and no activity on or after
    `cutoff`. A listing must have ended by then and not be referenced by any retained purchase.
    """

    def is_recent(*timestamp_cols: str) -> Column:
        return exists(
            array(*timestamp_cols), lambda ts: ts >= start_of_day(cutoff)
        ).eqNullSafe(True)

    blocking_rows = union_by_name(
        [
            live_tables["payments"].filter(
                has_status("pending") | is_recent("created_at")
            ),
            live_tables["reviews"].filter(is_recent("created_at")),
        ]
    )
    purchase_keys = materialize(
        live_tables["purchases"]
        .filter(col("status").isin("delivered", "cancelled"))
        .filter(~is_recent("created_at", "paid_at", "delivered_at"))
        .select("purchase_id")
        .join(
            blocking_rows.select("purchase_id").distinct(), "purchase_id", "left_anti"
        )
    )
    retained_purchases = live_tables["purchases"].join(
        broadcast_by_count(purchase_keys), "purchase_id", "left_anti"
    )
    listing_keys = (
        live_tables["products"]
        .filter(
            col("status").isin("sold", "archived")
            & ~is_recent("created_at", "updated_at")
        )
        .select("product_id")
        .join(
            retained_purchases.select("product_id").distinct(),
            "product_id",
            "left_anti",
        )
    )
    return union_by_name([purchase_keys, listing_keys])


class Archive:
    """An archive in `base_dir`, with copies of the live tables initialized from `source_tables`.

    Each batch writes its keys, then every table's live and archived rows, and finally a commit
    record. Readers see only committed batches, so each row is always either live or archived.
    """

    def __init__(self, source_tables: Mapping[str, DataFrame], base_dir: str):
        def create_logs(subdir: str) -> dict[str, AppendOnlyLog]:
            return {
                n: AppendOnlyLog(spark, f"{base_dir}/{subdir}/{n}", TABLES[n].schema)
                for n in ARCHIVE_KEY_COLUMNS
            }

        spark = source_tables["purchases"].sparkSession
        self._stored = source_tables
        self._keys = AppendOnlyLog(
            spark, f"{base_dir}/keys", "purchase_id long, product_id long"
        )
        self._live = create_logs("live")
        self._archived = create_logs("archive")
        self._receipts = AppendOnlyLog(spark, f"{base_dir}/receipts")

    def live(self, table_name: str) -> DataFrame:
        num_commits = self._receipts.next_number()
        return (
            self._live[table_name].read([num_commits - 1])
            if num_commits
            else self._stored[table_name]
        )

    def archived(self, table_name: str) -> DataFrame:
        return self._archived[table_name].read(range(self._receipts.next_number()))

    def move_closed_deals(self, cutoff: date) -> None:
        """Resume any interrupted batch, then archive the data closed before `cutoff`."""
        if self._keys.next_number() > self._receipts.next_number():
            self._carry_out(self._receipts.next_number())
        batch_id = self._receipts.next_number()
        keys = find_archivable_keys(
            {name: self.live(name) for name in ARCHIVE_KEY_COLUMNS}, cutoff
        )
        if not (batch_id and keys.isEmpty()):
            self._keys.write(batch_id, keys)
            self._carry_out(batch_id)

    def _carry_out(self, batch_id: int) -> None:
        keys = self._keys.read([batch_id])
        jobs = [
            partial(self._split, name, batch_id, keys) for name in ARCHIVE_KEY_COLUMNS
        ]
        run_in_parallel(keys.sparkSession, jobs)
        counts = count("purchase_id").alias("purchases"), count("product_id").alias(
            "products"
        )
        self._receipts.write(batch_id, keys.agg(*counts))

    def _split(self, table_name: str, batch_id: int, keys: DataFrame) -> None:
        """Write a table's live and archived rows from a single join to avoid shuffling twice."""
        df = self.live(table_name)
        join_key = ARCHIVE_KEY_COLUMNS[table_name]
        archive_keys = keys.select(join_key).dropna()
        flags = prepare_for_skew_join(archive_keys.distinct()).withColumn(
            "moves", lit(True)
        )
        flagged = materialize(
            df.join(broadcast_by_count(flags, archive_keys.count()), join_key, "left")
        )
        should_archive = isnotnull("moves")
        try:
            for logs, predicate in (
                (self._archived, should_archive),
                (self._live, ~should_archive),
            ):
                logs[table_name].write(
                    batch_id, flagged.filter(predicate).select(*df.columns)
                )
        finally:
            release(flagged)


def run_archive_closed_deals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: date = CLOSED_BEFORE,
) -> DataFrame:
    """Archive old, closed purchases along with their payments, reviews and ended listings."""
    source_tables = {
        name: read_table(spark, data_dir, name) for name in ARCHIVE_KEY_COLUMNS
    }
    archive = Archive(source_tables, work_dir or new_folder(spark, "archive"))
    archive.move_closed_deals(cutoff)
    return union_by_name(
        archive.archived(name).select(
            lit(name).alias("table_name"),
            col(TABLES[name].key).alias("row_key"),
            format_month(month_index("created_at")).alias("month"),
        )
        for name in ARCHIVE_KEY_COLUMNS
    )
