"""Check the jobs' broadcast sizes, shuffle volume and task skew on synthetic tables.

Each job runs in its own Spark session, with the broadcast threshold lowered to
`BROADCAST_ROW_LIMIT` rows by default. Row counts are read from the session's event log.
"""

import json
import re
from collections import Counter, defaultdict
from concurrent.futures import ProcessPoolExecutor
from contextlib import ExitStack
from multiprocessing import get_context
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from swapmeet.cli import find_jobs
from swapmeet.session import build_session
from tests import support

BROADCAST_ROW_LIMIT = 100
ROWS = 3000
KEYS = range(1, ROWS + 1)

LIMITS = {
    "swapmeet.operators.joins.BROADCAST_ROWS": BROADCAST_ROW_LIMIT,
    "swapmeet.streaming.runner.BROADCAST_ROWS": BROADCAST_ROW_LIMIT,
}


def run_job(job, folder, broadcasts, limits):
    spark = build_session(
        "local[2]",
        {
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": (
                "1m" if broadcasts else "1"
            ),
            "spark.sql.autoBroadcastJoinThreshold": "10m" if broadcasts else "-1",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": f"{folder}/shared",
            "spark.sql.warehouse.dir": f"{folder}/warehouse",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": folder,
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
        },
    )
    with spark, ExitStack() as patches:
        for name, value in limits.items():
            patches.enter_context(patch(name, value, create=True))
        return support.collect_multiset(find_jobs()[job](spark, folder))


def broadcast_counters(plan):
    if plan["nodeName"] == "BroadcastExchange":
        metrics = {
            metric["name"]: metric["accumulatorId"] for metric in plan["metrics"]
        }
        yield metrics["number of output rows"]
    for child in plan["children"]:
        yield from broadcast_counters(child)


def scan_counters(plan):
    if table_match := re.search(
        r"/(\w+)\.parquet\]", plan["metadata"].get("Location", "")
    ):
        metrics = {
            metric["name"]: metric["accumulatorId"] for metric in plan["metrics"]
        }
        yield metrics["number of output rows"], table_match[1]
    for child in plan["children"]:
        yield from scan_counters(child)


@pytest.fixture(scope="module")
def observe(tmp_path_factory):
    """Yield a function that runs a job and returns its output `rows` and execution metrics.

    `largest_broadcast` is a row count, `stages` lists the shuffle records read per task in each
    stage, and `scans` counts the scans of each table or its working copy.
    """

    def profile_job(job, broadcasts=True, limits=LIMITS, **tables):
        folder = tmp_path_factory.mktemp(job)
        data_dir = support.write_data(folder, **tables)
        rows = pool.submit(run_job, job, data_dir, broadcasts, limits).result()
        broadcast_acc_ids = set()
        acc_values = {}
        stages = defaultdict(list)
        table_by_acc_id, updated_acc_ids = {}, set()
        (event_log,) = folder.glob("local-*")
        for event in map(json.loads, event_log.read_text().splitlines()):
            acc_values.update(event.get("accumUpdates", []))
            if "sparkPlanInfo" in event:
                broadcast_acc_ids.update(broadcast_counters(event["sparkPlanInfo"]))
                table_by_acc_id.update(scan_counters(event["sparkPlanInfo"]))
            elif "Task Metrics" in event:
                updated_acc_ids.update(
                    acc["ID"] for acc in event["Task Info"]["Accumulables"]
                )
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                stages[event["Stage ID"]].append(records_read)
        largest_broadcast = max(
            (acc_values.get(acc_id, 0) for acc_id in broadcast_acc_ids), default=0
        )
        scans = Counter(
            table
            for acc_id, table in table_by_acc_id.items()
            if acc_id in updated_acc_ids
        )
        return SimpleNamespace(
            rows=rows,
            largest_broadcast=largest_broadcast,
            stages=list(stages.values()),
            scans=scans,
        )

    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        yield profile_job


def test_large_event_batch_is_not_broadcast_once_per_salt(observe):
    result = observe(
        "stream_delivery_backlog",
        purchases=[support.purchase(key, status="pending") for key in KEYS],
        purchase_changes=[
            support.change(key, "2025-01-01", purchase_id=key, status="paid")
            for key in KEYS
        ],
    )
    assert sorted(row[0] for row in result.rows.elements()) == list(KEYS)
    assert result.largest_broadcast <= ROWS


def test_large_change_batch_does_not_broadcast_keys_or_listings(observe):
    result = observe(
        "stream_listing_history",
        products=[support.product(key) for key in KEYS],
        product_changes=[
            support.change(key, "2025-01-01", product_id=key, price="7") for key in KEYS
        ],
    )
    versions = [(key, version) for key in KEYS for version in (1, 2)]
    assert sorted(row[:2] for row in result.rows.elements()) == versions
    assert result.largest_broadcast <= BROADCAST_ROW_LIMIT


def test_recommendations_are_unchanged_when_buyers_exceed_broadcast_limit(observe):
    pairs = [(key % 400, key * key % 701) for key in KEYS] + [
        (7, key) for key in range(600)
    ]
    purchases = [support.purchase(key, 1, *pair) for key, pair in enumerate(pairs)]
    limits = {**LIMITS, "swapmeet.plans.models.recommend._PLACES_PER_TASK": 8}
    result = observe("recommend_sellers", limits=limits, purchases=purchases)
    assert result.largest_broadcast <= BROADCAST_ROW_LIMIT
    assert result.rows.total() == 10 * 400
    assert (
        result.rows == observe("recommend_sellers", limits={}, purchases=purchases).rows
    )


def test_audit_joins_are_not_skewed(observe):
    result = observe(
        "consistency_audit",
        broadcasts=False,
        products=[support.product(key, status="sold") for key in KEYS],
        purchases=[
            support.purchase(key, key, delivered_at="2025-01-01") for key in KEYS
        ],
        payments=[support.payment(key, key) for key in KEYS],
        reviews=[support.review(key, key) for key in KEYS],
    )
    assert result.rows == Counter(("purchases", key, "missing_paid_at") for key in KEYS)
    join_input_rows = 2 * ROWS
    assert max(map(max, result.stages)) < join_input_rows / 3


def test_cube_parallelism_scales_with_purchase_count(observe):
    result = observe(
        "sales_cube",
        limits={
            "swapmeet.plans.market.trends.CUBE_PURCHASES_PER_TASK": BROADCAST_ROW_LIMIT
        },
        products=[support.product(1)],
        purchases=[support.purchase(key, buyer_id=key) for key in KEYS],
    )
    assert sorted((row[0], row[-1]) for row in result.rows) == [
        (level, ROWS) for level in range(8)
    ]
    *_, cube_stage = (
        task_reads for task_reads in result.stages if sum(task_reads) == ROWS
    )
    assert max(cube_stage) < 2 * BROADCAST_ROW_LIMIT


def test_archiving_shuffles_rows_once_and_preserves_duplicate_and_null_keys(observe):
    closed_purchase = support.purchase(1, created_at="2020-01-01")
    result = observe(
        "archive_closed_deals",
        broadcasts=False,
        limits={"swapmeet.operators.joins.BROADCAST_ROWS": 0},
        purchases=[
            closed_purchase,
            closed_purchase,
            support.purchase(2, status="paid"),
        ],
        payments=[
            support.payment(key, key % 3 or None, created_at="2020-01-01")
            for key in KEYS
        ],
    )
    archived_payments = [("payments", key, "2020-01") for key in KEYS if key % 3 == 1]
    assert result.rows == Counter(archived_payments + 2 * [("purchases", 1, "2020-01")])
    assert sum(map(sum, result.stages)) < 1.1 * ROWS


def test_large_review_ring_is_detected_within_broadcast_limit(observe):
    edges = [edge for key in KEYS for edge in ((0, key), (key, 0))]
    reviews = [support.review(key, 1, *edge) for key, edge in enumerate(edges)]
    result = observe("review_rings", reviews=reviews)
    spokes = [(key, 0, ROWS + 1, 1, 0) for key in KEYS]
    assert result.rows == Counter([(0, 0, ROWS + 1, ROWS, 0), *spokes])
    assert result.largest_broadcast <= BROADCAST_ROW_LIMIT


def test_foreign_key_check_shuffles_parent_keys_once_for_all_feeds(observe):
    result = observe(
        "check_foreign_keys",
        broadcasts=False,
        purchases=[support.purchase(key) for key in KEYS],
        product_feed=[support.line(1, 1, seller_id=5)],
        purchase_feed=[support.line(2, 1, product_id=6)],
        payment_feed=[support.line(3, 1, purchase_id=7)],
        review_feed=[support.line(4, 1, purchase_id=-8)],
    )
    assert sorted(result.rows.elements()) == [
        ("products", 1, "seller_id", 5),
        ("purchases", 2, "product_id", 6),
        ("reviews", 4, "purchase_id", -8),
    ]
    assert sum(map(sum, result.stages)) < 1.1 * ROWS


def test_loads_reuse_parent_keys_and_reports_reuse_per_user_counts(observe):
    payment_fields = {"amount": "5", "method": "card", "status": "DEFAULT"}
    result = observe(
        "load_and_report",
        users=[support.user(1, rating="5.0"), support.user(2)],
        products=[support.product(1)],
        purchases=[support.purchase(1)],
        payment_feed=[support.line(1, 1, purchase_id=1, **payment_fields)],
        review_feed=[
            support.line(1, 1, purchase_id=1, reviewer_id=2, reviewed_id=1, rating="1")
        ],
    )
    assert [row[:2] for row in result.rows] == [("coins", 1)]
    assert 0 < result.scans["purchases"] <= 10
    assert 0 < result.scans["products"] <= 12


def test_nightly_job_scans_each_change_log_once(observe):
    result = observe(
        "nightly_upkeep",
        products=[support.product(1)],
        purchases=[support.purchase(1)],
        product_changes=[support.change(1, "2025-01-01", product_id=1, price="7")],
        purchase_changes=[
            support.change(1, "2025-01-01", purchase_id=1, status="cancelled")
        ],
    )
    assert sorted(row[2] for row in result.rows) == ["price", "status", "updated_at"]
    assert result.scans == Counter(
        product_changes=1, purchase_changes=1, products=3, purchases=3
    )


def test_import_looks_up_existing_rows_in_one_scan(observe):
    result = observe(
        "import_keyed_dumps",
        users=[support.user(1)],
        products=[support.product(1)],
        product_dump=[support.product(key, line_id=key) for key in (1, 2)],
    )
    assert sorted(row[2:4] for row in result.rows) == [(1, "present"), (2, "appended")]
    copy_and_lookup_scans = 2
    assert result.scans["products"] == copy_and_lookup_scans
