"""Running totals with exact distinct counts, backed by Spark's state store.

The state holds one row per distinct key. It is maintained by a streaming aggregation rather than
`dropDuplicates`, because partial aggregation combines duplicates before the shuffle, so a
high-volume seller or a spike in redeliveries does not overload a single task. State is stored
off-heap in RocksDB unless the session configures another provider.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    stack,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from swapmeet.functions.columns import union_by_name, sum_columns
from swapmeet.functions.dates import truncate_to_hour, format_month, month_index
from swapmeet.functions.numbers import TOTAL_TYPE, safe_divide, total
from swapmeet.functions.statuses import is_sale
from swapmeet.model import CHANGE_LOGS
from swapmeet.plans.reports.sales import MONTHLY_SALES_SCHEMA
from swapmeet.plans.upkeep.changes import STATUS_EVENTS
from swapmeet.session import run_in_parallel
from swapmeet.sources.outputs import AppendOnlyLog, KeyedOutput
from swapmeet.sources.scratch import materialize, new_folder
from swapmeet.streaming.runner import run_available_now, for_each_batch, replay

LATENESS_THRESHOLD = timedelta(hours=24)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def with_running_count(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add one row per group in each micro-batch, with the group's running count in `sightings`.

    Also sets the session's state store provider to RocksDB if none is configured.
    """
    conf = stream.sparkSession.conf
    conf.set(STATE_STORE, conf.get(STATE_STORE, ROCKSDB))
    return union_by_name(
        [stream, stream.groupBy(*keys).agg(count("*").alias("sightings"))]
    )


def is_new() -> Column:
    """Return an aggregate that flags `with_running_count` groups first seen in this micro-batch."""
    return (count_if(isnull("sightings")) == F.max("sightings")).alias("is_new")


class MonthlySales:
    """Maintains the monthly sales report, upserting each month that receives new sales."""

    SEEN = ("month", "buys", "user_id")

    def __init__(self, spark: SparkSession, work_dir: str):
        self.work_dir = work_dir
        self.report = KeyedOutput(
            spark, f"{work_dir}/report", MONTHLY_SALES_SCHEMA, ["month"]
        )

    def writer(self, purchases: DataFrame) -> DataStreamWriter:
        roles = stack(lit(2), lit(True), "buyer_id", lit(False), "seller_id")
        participants = purchases.filter(is_sale()).select(
            month_index("created_at").alias("month"),
            roles.alias("buys", "user_id"),
            "amount",
        )
        return for_each_batch(
            with_running_count(participants, self.SEEN), self.work_dir, self.apply
        )

    def apply(self, participants: DataFrame, batch_id: int) -> None:
        is_buyer = col("buys")
        is_first_seen = col("is_new")
        increments = materialize(
            participants.groupBy(*self.SEEN)
            .agg(
                is_new(),
                count("amount").alias("orders"),
                F.sum("amount").alias("amount"),
            )
            .groupBy(format_month("month").alias("month"))
            .agg(
                F.sum(when(is_buyer, col("orders"))).alias("total_orders"),
                total("amount", is_buyer).alias("revenue"),
                count_if(is_first_seen & is_buyer).alias("unique_buyers"),
                count_if(is_first_seen & ~is_buyer).alias("active_sellers"),
            )
        )
        totals = _add_previous_totals(self.report, batch_id, increments)
        avg_order_value = safe_divide(col("revenue").cast(TOTAL_TYPE), "total_orders")
        self.report.merge(
            batch_id, totals.withColumn("avg_order_value", avg_order_value)
        )

    def result(self) -> DataFrame:
        return self.report.read().orderBy(desc("month"))


class StatusCounts:
    """Counts deduplicated status events per event-time hour, tracking late events separately."""

    COLUMNS = "window_start timestamp_ntz, status string, on_time_events long, late_events long"

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        late_after: timedelta = LATENESS_THRESHOLD,
    ):
        self.work_dir = work_dir
        self.late_after = late_after
        self.counts = KeyedOutput(
            spark, f"{work_dir}/counts", self.COLUMNS, ["window_start", "status"]
        )
        self.late_events = AppendOnlyLog(
            spark, f"{work_dir}/late", CHANGE_LOGS["purchase_changes"]
        )

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        events = with_running_count(
            changes.filter(STATUS_EVENTS.is_well_formed()), ["change_id"]
        )
        return for_each_batch(events, self.work_dir, self.apply)

    def apply(self, events: DataFrame, batch_id: int) -> None:
        key, *value_cols = CHANGE_LOGS["purchase_changes"].names
        deduplicated_df = events.groupBy(key).agg(
            is_new(), *[F.max(name).alias(name) for name in value_cols]
        )
        events = materialize(deduplicated_df.filter("is_new").drop("is_new"))
        is_late = col("received_at") - col("changed_at") > lit(self.late_after)
        increments = events.select(
            truncate_to_hour("changed_at").alias("window_start"),
            "status",
            (~is_late).cast("long").alias("on_time_events"),
            is_late.cast("long").alias("late_events"),
        )
        run_in_parallel(
            events.sparkSession,
            [
                lambda: self.late_events.write(batch_id, events.filter(is_late)),
                lambda: self.counts.merge(
                    batch_id, _add_previous_totals(self.counts, batch_id, increments)
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self.counts.read()


def _add_previous_totals(
    output: KeyedOutput, batch_id: int, increments: DataFrame
) -> DataFrame:
    """Add `increments` to the totals stored before `batch_id`, returning only the affected keys."""
    metric_cols = [name for name in increments.columns if name not in output.key]
    return (
        union_by_name(
            [increments.withColumn("touched", lit(True)), output.read(batch_id - 1)]
        )
        .groupBy(*output.key)
        .agg(*sum_columns(metric_cols), bool_or("touched").alias("touched"))
        .filter("touched")
    )


def run_stream_monthly_sales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the monthly sales report, with exact distinct counts, as purchases arrive."""
    job = MonthlySales(spark, work_dir or new_folder(spark, "stream"))
    run_available_now(job.writer(replay(spark, data_dir, "purchases", job.work_dir)))
    return job.result()


def run_stream_status_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming status events and count on-time and late events per hour."""
    job = StatusCounts(spark, work_dir or new_folder(spark, "stream"))
    run_available_now(
        job.writer(replay(spark, data_dir, "purchase_changes", job.work_dir))
    )
    return job.result()
