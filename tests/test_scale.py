"""Test how the jobs handle data skew when one hot key holds a third of the rows.

The jobs run in a separate session, with Spark's size thresholds lowered so that it plans these
small tables as it would very large ones. Per-task metrics come from the session's event log.
"""

import json
import re
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from multiprocessing import get_context

import pytest
from pyspark.sql.functions import expr

from swapmeet.cli import find_jobs
from swapmeet.model import SCHEMAS
from swapmeet.session import build_session
from swapmeet.sources.scratch import materialize
from swapmeet.sources.tables import read_table
from swapmeet.streaming.tables import DeliveryBacklog
from tests.support import run_duckdb_query

JOBS = [
    "above_category_average",
    "two_sided_users",
    "seller_inventory",
    "delivery_backlog",
    "category_sales",
    "top_rated_user_activity",
    "discounted_sales",
    "negative_reviews",
    "monthly_sales",
    "assign_keys",
    "load_purchases",
    "merge_purchase_status",
    "listing_history",
    "price_at_purchase",
    "month_end_inventory",
    "deal_facts",
    "duplicate_payments",
    "seller_ledger",
    "consistency_audit",
    "delivery_times",
    "sales_cube",
    "daily_sales_trend",
    "price_change_effect",
    "purchases_with_reviews",
    "deals_above_seller_mean",
    "bought_together",
    "stream_payment_matching",
    "stream_listing_history",
    "stream_delivery_backlog",
    "stream_negative_reviews",
    "stream_monthly_sales",
    "stream_status_counts",
    "stream_failed_payment_bursts",
    "stream_load_purchases",
    "refresh_monthly_sales",
    "nightly_upkeep",
    "archive_closed_deals",
    "merge_duplicate_accounts",
    "erase_dormant_accounts",
    "import_keyed_dumps",
    "suggest_listing_price",
    "suggest_listing_category",
    "score_review_comments",
    "predict_cancellation",
    "predict_delivery_days",
    "detect_fake_reviews",
    "circular_trades",
    "trade_components",
    "trust_rank",
    "review_rings",
    "collector_communities",
]

HOT_COLUMNS = (
    "batch_id",
    "seller_id",
    "buyer_id",
    "product_id",
    "purchase_id",
    "reviewed_id",
)

SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "2k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "30k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "5k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "30k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.files.openCostInBytes": "10k",
    # Use Spark's default to check that the jobs also handle skew without the library's settings.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}

# Lower than the hot key's row count in any stored table or log.
MIN_SKEW_ROWS = 12_000

HISTORY_ROWS = 400_000
TIMESTAMP_PREFIXES = ("created", "paid", "delivered", "changed", "received")


def write_skewed_data(source_dir, folder):
    """Copy the tables in `source_dir`, setting each hot column to its mode in a third of rows."""
    for name, schema in SCHEMAS.items():
        key, *non_key_columns = schema.names
        select_exprs = [
            (
                f"if(hash({key}, '{column}') % 3 = 0, mode({column}) OVER (), {column}) AS {column}"
                if column in HOT_COLUMNS
                else column
            )
            for column in non_key_columns
        ]
        query = f"SELECT {key}, {', '.join(select_exprs)} FROM {name}"
        run_duckdb_query(
            source_dir,
            f"COPY ({query}) TO '{folder}/{name}.parquet' (ROW_GROUP_SIZE 2048)",
        )


def plain_window(spark, data_dir):
    row_number = expr("row_number() OVER (PARTITION BY product_id ORDER BY changed_at)")
    return read_table(spark, data_dir, "product_changes").withColumn(
        "place", row_number
    )


def small_batch(spark, data_dir):
    """Load a long event history, then a micro-batch for the newest purchases and the oldest one."""
    df = spark.range(HISTORY_ROWS, numPartitions=40).selectExpr(
        *[f"id AS {name}_id" for name in ("change", "purchase", "seller")],
        *[f"TIMESTAMP_NTZ '2024-01-01' AS {name}_at" for name in TIMESTAMP_PREFIXES],
        "9.99 AS amount",
        "'paid' AS status",
    )
    events_df = df.select(*SCHEMAS["purchase_changes"].names)
    spark.sparkContext.setLocalProperty("job", "history")
    job = DeliveryBacklog(materialize(df), f"{data_dir}/backlog")
    job.apply(events_df, 0)
    batch_df = materialize(
        events_df.filter(f"purchase_id = 0 OR purchase_id > {HISTORY_ROWS - 100}")
    )
    spark.sparkContext.setLocalProperty("job", "small_batch")
    job.apply(batch_df, 1)
    return batch_df


def run_jobs(folder):
    spark = build_session(
        "local[8]",
        {
            **SCALED_DOWN_CONF,
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": f"{folder}/shared",
            "spark.sql.warehouse.dir": f"{folder}/warehouse",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": f"{folder}/events",
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
        },
    )
    jobs = {**find_jobs(), "plain_window": plain_window, "small_batch": small_batch}

    def run_job(name):
        spark.sparkContext.setLocalProperty("job", name)
        jobs[name](spark, str(folder)).write.format("noop").mode("overwrite").save()

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(run_job, [*reversed(JOBS), "plain_window", "small_batch"]))
    spark.stop()


@pytest.fixture(scope="module")
def observed(large_dir, tmp_path_factory):
    """Each job's physical plans and per-task shuffle and input record counts, grouped by stage."""
    folder = tmp_path_factory.mktemp("hot")
    (folder / "events").mkdir()
    write_skewed_data(large_dir, folder)
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(run_jobs, folder).result()

    plans = {}
    shuffle_reads = defaultdict(list)
    input_reads = defaultdict(list)
    metrics_by_job = defaultdict(lambda: {"stages": [], "scans": [], "plans": set()})
    (event_log,) = (folder / "events").glob("local-*")
    with event_log.open() as lines:
        for event in map(json.loads, lines):
            if event["Event"].endswith("SQLExecutionStart"):
                plans[str(event["executionId"])] = event["physicalPlanDescription"]
            elif event["Event"] == "SparkListenerJobStart":
                properties = event["Properties"]
                job_metrics = metrics_by_job[properties.get("job")]
                job_metrics["stages"] += [
                    shuffle_reads[stage] for stage in event["Stage IDs"]
                ]
                job_metrics["scans"] += [
                    input_reads[stage] for stage in event["Stage IDs"]
                ]
                job_metrics["plans"].add(
                    plans.get(properties.get("spark.sql.execution.id"), "")
                )
            elif "Task Metrics" in event:
                shuffle_count = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                shuffle_reads[event["Stage ID"]].append(shuffle_count)
                input_count = event["Task Metrics"]["Input Metrics"]["Records Read"]
                input_reads[event["Stage ID"]].append(input_count)
    return metrics_by_job


def find_skewed_stages(job_metrics):
    stages = [counts for counts in job_metrics["stages"] if sum(counts)]
    assert stages
    return [
        counts
        for counts in stages
        if max(counts) > max(MIN_SKEW_ROWS, 0.2 * sum(counts))
    ]


def test_skew_check_flags_plain_window(observed):
    assert find_skewed_stages(observed["plain_window"])


def test_micro_batch_with_old_key_avoids_full_history_scan(observed):
    purchase_and_event_count = 2 * HISTORY_ROWS
    assert (
        0
        < sum(map(sum, observed["small_batch"]["scans"]))
        < 0.2 * purchase_and_event_count
    )


@pytest.mark.parametrize("job", JOBS)
def test_hot_key_does_not_cause_task_skew(observed, job):
    assert not find_skewed_stages(observed[job])


@pytest.mark.parametrize("job", JOBS)
def test_plans_use_equi_joins_without_python_udfs_or_nondeterminism(observed, job):
    plans = "\n".join(observed[job]["plans"])
    assert "Exchange" in plans
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plans)
    assert not re.search(
        r"rand\(|monotonically_increasing_id|spark_partition_id", plans, re.I
    )
