"""Streams that are stopped at the worst moment, and rows that come very late."""

import os
from collections import Counter
from functools import partial
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from swapmeet.model import PURCHASES
from swapmeet.plans.loading import sql as loading_sql
from swapmeet.plans.loading.loader import Loader
from swapmeet.plans.reports import sql as reports_sql
from swapmeet.plans.upkeep import sql as upkeep_sql
from swapmeet.session import run_in_parallel
from swapmeet.sources.outputs import RollingLog
from swapmeet.sources.tables import read_table
from swapmeet.sources.warehouse import open_warehouse
from swapmeet.streaming import alerts, counts, payments, runner, sql, tables
from swapmeet.streaming.runner import BatchKeyFilter, run_available_now, read_stream
from tests.support import (
    arrow_table,
    collect_as_text,
    collect_multiset,
    change,
    run_duckdb_query,
    frame,
    make_long_df,
    payment,
    product,
    purchase,
    collect_rows,
)

STREAMS = [
    (counts.MonthlySales, counts.run_stream_monthly_sales, reports_sql.MONTHLY_SALES),
    (counts.StatusCounts, counts.run_stream_status_counts, sql.HOURLY_STATUS_COUNTS),
    (
        tables.DeliveryBacklog,
        tables.run_stream_delivery_backlog,
        sql.BACKLOG_AFTER_EVENTS,
    ),
    (
        tables.ListingHistory,
        tables.run_stream_listing_history,
        upkeep_sql.LISTING_HISTORY,
    ),
    (
        payments.PaymentMatching,
        payments.run_stream_payment_matching,
        sql.MATCHED_PAYMENTS,
    ),
    (
        payments.FailedPaymentBursts,
        payments.run_stream_failed_payment_bursts,
        sql.FAILED_PAYMENT_BURSTS,
    ),
    (
        alerts.NegativeReviewAlerts,
        alerts.run_stream_negative_reviews,
        reports_sql.NEGATIVE_REVIEW_ALERTS,
    ),
]


def run_with_crash_and_restart(monkeypatch, job_class, run):
    """Crash when the second micro-batch is written but not yet committed, then run again."""
    apply, seen = job_class.apply, []

    def apply_and_crash_once(job, batch, number):
        apply(job, batch, number)
        seen.append(number)
        if seen == [0, 1]:
            raise RuntimeError("lost the machine")

    monkeypatch.setattr(job_class, "apply", apply_and_crash_once)
    with pytest.raises(StreamingQueryException, match="lost the machine"):
        run()
    result = run()
    assert seen == [0, 1, 1, 2]
    return result


def write_and_process_file(spark, folder, job, name, rows):
    """Let a new file with the rows land, and process it."""
    folder.mkdir(exist_ok=True)
    pq.write_table(arrow_table(name, rows), folder / f"{uuid4().hex}.parquet")
    run_available_now(job.writer(read_stream(spark, str(folder), name, 1)))


def test_every_stream_resumes_without_losing_or_doubling_rows(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def check(job_class, run, statement):
        job = partial(run, spark, awkward_dir, str(tmp_path / job_class.__name__))
        result = run_with_crash_and_restart(monkeypatch, job_class, job)
        assert collect_multiset(result) == Counter(
            run_duckdb_query(awkward_dir, statement).fetchall()
        ), job_class

    monkeypatch.setattr(RollingLog, "FAN_IN", 2)
    run_in_parallel(spark, [partial(check, *stream) for stream in STREAMS])


def test_the_continuous_load_appends_each_good_line_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job = partial(tables.run_stream_load_purchases, spark, awkward_dir, str(tmp_path))
    loaded = run_with_crash_and_restart(monkeypatch, tables.ContinuousLoad, job)

    good = run_duckdb_query(awkward_dir, loading_sql.VALID_PURCHASE_LINES).fetchall()
    assert collect_multiset(loaded.drop("purchase_id")) == Counter(good)
    stored = read_table(spark, awkward_dir, "purchases")
    largest = max(collect_rows(stored.select("purchase_id")))[0]
    keys = sorted(key for (key,) in collect_rows(loaded.select("purchase_id")))
    assert keys == list(range(largest + 1, largest + 1 + len(good)))
    warehouse = open_warehouse(spark, str(tmp_path))
    assert collect_multiset(warehouse.read(PURCHASES)) == collect_multiset(
        stored.union(loaded.drop("line_id"))
    )
    lines = read_table(spark, awkward_dir, "purchase_feed").distinct().count()
    assert Loader(warehouse, PURCHASES).refused().count() == lines - len(good)


def test_a_rerun_takes_in_only_the_files_added_since_however_old(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(RollingLog, "FAN_IN", 2)
    table = tmp_path / "purchases.parquet"
    table.mkdir()

    def add_sale(key, buyer_id, days_ago):
        file = table / f"{key}.parquet"
        pq.write_table(
            arrow_table("purchases", [purchase(key, buyer_id=buyer_id)]), file
        )
        written_at = file.stat().st_mtime - days_ago * 86_400
        os.utime(file, (written_at, written_at))
        return collect_as_text(
            counts.run_stream_monthly_sales(spark, str(tmp_path), f"{tmp_path}/job")
        )

    assert add_sale(1, buyer_id=2, days_ago=0) == ["2024-01,1,10.00,10.00,1,1"]
    assert add_sale(2, buyer_id=2, days_ago=30) == ["2024-01,2,20.00,10.00,1,1"]
    assert add_sale(3, buyer_id=3, days_ago=0) == ["2024-01,3,30.00,10.00,2,1"]


def test_a_late_failure_joins_two_bursts(spark, tmp_path):
    job = payments.FailedPaymentBursts(
        frame(spark, "purchases", [purchase(1)]), f"{tmp_path}/job"
    )

    def fail_at(*times):
        rows = [
            payment(1, status="failed", created_at=f"2024-01-01 {time}")
            for time in times
        ]
        write_and_process_file(spark, tmp_path / "landing", job, "payments", rows)
        return sorted(collect_as_text(job.result()))

    assert len(fail_at("10:00", "10:00", "10:10", "11:10", "11:20", "11:30")) == 2
    assert fail_at("10:40") == ["2,2024-01-01 10:00:00,2024-01-01 11:30:00,7,70.00"]


def test_a_late_edit_can_remove_versions(spark, tmp_path):
    job = tables.ListingHistory(
        frame(spark, "products", [product(1)]), f"{tmp_path}/job"
    )

    def edit(*edits):
        rows = [
            change(key, time, product_id=1, price=price) for key, time, price in edits
        ]
        write_and_process_file(
            spark, tmp_path / "landing", job, "product_changes", rows
        )
        return sorted(
            collect_as_text(job.result().select("version", "price", "valid_to"))
        )

    assert edit((1, "2024-02-01", "20"), (2, "2024-03-01", "10")) == [
        "1,10.00,2024-02-01",
        "2,20.00,2024-03-01",
        "3,10.00,",
    ]
    assert edit((3, "2024-02-01", "10")) == ["1,10.00,"]


def test_a_late_event_goes_to_the_side_output_once(spark, tmp_path):
    job = counts.StatusCounts(spark, f"{tmp_path}/job")
    events = [
        change(1, "2024-01-01 10:59", status="paid", received_at="2024-01-02 10:59:00"),
        change(
            2,
            "2024-01-01 10:00",
            status="paid",
            received_at="2024-01-02 10:00:00.000001",
        ),
    ]
    write_and_process_file(spark, tmp_path / "landing", job, "purchase_changes", events)
    write_and_process_file(spark, tmp_path / "landing", job, "purchase_changes", events)

    assert collect_as_text(job.result()) == ["2024-01-01 10:00:00,paid,1,1"]
    assert collect_as_text(job.late_events.read().select("change_id")) == ["2"]
    assert list(
        (tmp_path / "job/checkpoint/state").rglob("*.zip")
    ), "no RocksDB snapshot"


@pytest.mark.parametrize("broadcast_rows", [20, 1000])
def test_touched_keys_select_the_same_rows_from_small_and_large_batches(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(runner, "BROADCAST_ROWS", broadcast_rows)
    keys = [-(2**63), -5, 2**63 - 1, *range(10_000, 10_900, 9)]
    rows = [
        (key, n) for n, key in enumerate([*range(-20, 12_000), *keys, *[10_009] * 500])
    ]
    touched = BatchKeyFilter(
        make_long_df(spark, ["key"], [(key,) for key in [None, *keys]]), "key"
    )
    table = make_long_df(spark, ["key", "n"], rows)
    assert collect_multiset(touched.only(table, "n")) == Counter(
        row for row in rows if row[0] in keys
    )
    assert touched.around(table).count() < 2000
