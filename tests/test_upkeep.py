"""Tests for the outputs and idempotency of the upkeep jobs."""

from collections import Counter
from datetime import date

import pytest

from swapmeet.model import TABLES
from swapmeet.plans.upkeep import accounts, archive, changes, merges, nightly, sql
from swapmeet.plans.upkeep.refresh import created_in_months, refresh_monthly_sales
from swapmeet.sources.outputs import AppendOnlyLog, read_published
from swapmeet.sources.tables import read_stored_tables, read_table, read_tables
from tests.support import (
    collect_as_text,
    collect_multiset,
    change,
    run_duckdb_query,
    executed_plan,
    frame,
    product,
    purchase,
    collect_rows,
    user,
    write_data,
)


@pytest.mark.parametrize(
    "run, merge, rules, table, log, updated",
    [
        (
            merges.run_merge_listing_changes,
            merges.merge_listing_changes,
            changes.LISTING_EDITS,
            "products",
            "product_changes",
            ("price", "condition", "status", "updated_at"),
        ),
        (
            merges.run_merge_purchase_status,
            merges.merge_purchase_status,
            changes.STATUS_EVENTS,
            "purchases",
            "purchase_changes",
            ("status", "paid_at", "delivered_at"),
        ),
    ],
)
def test_change_log_merge_quarantines_invalid_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path, run, merge, rules, table, log, updated
):
    original_df, changes_df = read_tables(spark, awkward_dir, table, log)
    applied_count = sum(
        row[-1] for row in collect_rows(run(spark, awkward_dir, str(tmp_path)))
    )
    published_df = read_published(spark, f"{tmp_path}/{table}")
    quarantine_df = read_published(spark, f"{tmp_path}/{table}_quarantine")

    assert published_df.dtypes == original_df.dtypes
    assert collect_multiset(published_df) != collect_multiset(original_df)
    assert collect_multiset(published_df.drop(*updated)) == collect_multiset(
        original_df.drop(*updated)
    )
    assert applied_count + quarantine_df.count() == changes_df.distinct().count()
    assert set(collect_as_text(quarantine_df.select("problem"))) == {
        "unknown_parent",
        "no_time",
        "before_parent",
        "value_not_allowed",
    }
    assert collect_multiset(
        merge(published_df, rules.counting(changes_df, published_df))
    ) == collect_multiset(published_df)


@pytest.mark.parametrize(
    "run, job, table, source, updated",
    [
        (
            merges.run_refresh_user_ratings,
            merges.refresh_user_ratings,
            "users",
            "reviews",
            ["rating"],
        ),
        (
            merges.run_close_sold_listings,
            merges.close_sold_listings,
            "products",
            "purchases",
            ["status", "updated_at"],
        ),
    ],
)
def test_derived_column_update_is_published_and_idempotent(
    spark, awkward_dir, tmp_path, run, job, table, source, updated
):
    original_df, source_df = read_tables(spark, awkward_dir, table, source)
    run(spark, awkward_dir, str(tmp_path))
    published_df = read_published(spark, f"{tmp_path}/{table}")

    assert published_df.dtypes == original_df.dtypes
    assert collect_multiset(published_df) != collect_multiset(original_df)
    assert collect_multiset(published_df.drop(*updated)) == collect_multiset(
        original_df.drop(*updated)
    )
    assert collect_multiset(
        job(published_df, source_df).select(*original_df.columns)
    ) == collect_multiset(published_df)


def test_refresh_rewrites_only_changed_months_and_deletes_empty_months(spark, tmp_path):
    statuses = {1: "paid", 2: "paid", 3: "pending"}
    purchases_df = frame(
        spark,
        "purchases",
        [
            purchase(n, status=status, created_at=f"2024-0{n}-05")
            for n, status in statuses.items()
        ],
    )
    change_log = [
        change(1, "2024-04-01", purchase_id=2, status="cancelled"),
        change(2, "2024-04-01", purchase_id=3, status="paid"),
    ]

    def refresh(events):
        changes_df = frame(spark, "purchase_changes", events)
        report_df = refresh_monthly_sales(purchases_df, changes_df, str(tmp_path))
        published_df = read_published(spark, str(tmp_path)).select("month", "deleted")
        return sorted(
            collect_as_text(report_df.select("month", "revenue_change"))
        ), sorted(collect_as_text(published_df))

    expected_report = ["2024-01,0.00", "2024-03,10.00"]
    assert refresh(change_log) == (expected_report, ["2024-02,True", "2024-03,False"])
    output_paths = sorted(tmp_path.iterdir())
    assert (
        refresh(change_log)[0] == expected_report
        and sorted(tmp_path.iterdir()) == output_paths
    )
    assert refresh(
        [*change_log, change(3, "2024-04-02", purchase_id=2, status="shipped")]
    ) == (
        sorted([*expected_report, "2024-02,0.00"]),
        ["2024-02,False"],
    )


def test_refresh_picks_up_new_and_updated_purchases(spark, tmp_path):
    def refresh(*amounts):
        rows = [
            purchase(
                purchase_id, amount=amount, created_at=f"2024-0{1 + purchase_id % 3}-05"
            )
            for purchase_id, amount in enumerate(amounts)
        ]
        tables = frame(spark, "purchases", rows), frame(spark, "purchase_changes", [])
        report_df = refresh_monthly_sales(*tables, str(tmp_path)).orderBy("month")
        published_df = read_published(spark, str(tmp_path)).select("month")
        return collect_as_text(report_df.select("revenue", "revenue_change")), sorted(
            collect_as_text(published_df)
        )

    refresh("1", "2")
    assert refresh("1", "2", "3", "4") == (
        ["5.00,0.00", "2.00,0.00", "3.00,0.00"],
        ["2024-01", "2024-03"],
    )
    assert refresh("1", "9", "3", "4") == (
        ["5.00,0.00", "9.00,0.00", "3.00,0.00"],
        ["2024-02"],
    )


def test_month_filter_is_pushed_down_to_scan(spark, sample_dir):
    months = ["2023-12", "2024-01", "2024-05"]
    filtered_df = read_table(spark, sample_dir, "purchases").filter(
        created_in_months(months)
    )
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(created_at" in executed_plan(
        filtered_df
    )
    assert (
        sorted(
            {
                timestamp[:7]
                for timestamp in collect_as_text(filtered_df.select("created_at"))
            }
        )
        == months
    )


def crash_before_write(monkeypatch, path_suffix, run_job):
    """Run a job and simulate a crash just before it writes to a path ending in `path_suffix`."""
    original_write = AppendOnlyLog.write

    def write_or_raise(log, entry_number, df):
        if log.path.endswith(path_suffix):
            raise InterruptedError
        original_write(log, entry_number, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendOnlyLog, "write", write_or_raise)
        run_job()


def test_nightly_job_resumes_without_rerunning_completed_stages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run():
        return nightly.run_nightly_upkeep(spark, awkward_dir, str(tmp_path))

    crash_before_write(monkeypatch, "/users", run)
    expected = Counter(run_duckdb_query(awkward_dir, sql.NIGHTLY_CHANGES).fetchall())
    assert collect_multiset(run()) == collect_multiset(run()) == expected
    writes_per_output = Counter(
        marker.parents[1] for marker in tmp_path.rglob("_SUCCESS")
    )
    assert list(writes_per_output.values()) == [1] * 18
    for table, updated_columns in nightly.UPDATED_COLUMNS.items():
        published_df = read_published(
            spark, f"{tmp_path}/2025-02-01/{table.name}"
        ).drop(*updated_columns)
        assert collect_multiset(published_df) == collect_multiset(
            read_table(spark, awkward_dir, table.name).drop(*updated_columns)
        )


def test_nightly_job_handles_null_and_duplicate_ids(spark, tmp_path, monkeypatch):
    paid_change = change(1, "2025-01-01", purchase_id=1, status="paid")
    change_before_purchase = change(2, "2020-01-01", purchase_id=1, status="cancelled")
    changes_with_nulls = [
        change(3, "2025-01-01", purchase_id=None, status="paid"),
        change(4, None, purchase_id=2, status="paid"),
        change(5, "2025-01-01", purchase_id=2, status=None),
    ]
    data_dir = write_data(
        tmp_path / "data",
        purchases=[
            purchase(purchase_id, paid_at="2024-01-02")
            for purchase_id in (1, 1, 2, None)
        ],
        purchase_changes=[
            paid_change,
            paid_change,
            change_before_purchase,
            change_before_purchase,
            *changes_with_nulls,
        ],
    )

    def run():
        return collect_as_text(
            nightly.run_nightly_upkeep(spark, data_dir, str(tmp_path))
        )

    assert run() == 4 * ["purchases,1,status,delivered,paid"]
    quarantine_df = read_published(spark, f"{tmp_path}/2025-02-01/purchases_quarantine")
    assert sorted(collect_as_text(quarantine_df)) == [
        *2 * ["2,1,cancelled,2020-01-01,2020-01-01,before_parent"],
        "3,,paid,2025-01-01,2025-01-01,unknown_parent",
        "4,2,paid,,,no_time",
        "5,2,,2025-01-01,2025-01-01,value_not_allowed",
    ]
    monkeypatch.setattr(
        "pyspark.sql.DataFrameWriter.parquet", lambda *_, **__: pytest.fail()
    )
    assert len(run()) == 4


def test_archive_preserves_all_rows_across_crashes_and_later_cutoffs(
    spark, sample_dir, tmp_path, monkeypatch
):
    source_tables = read_stored_tables(spark, sample_dir)
    archive_store = archive.Archive(source_tables, str(tmp_path))

    def verify_and_count_archived_rows():
        for name in archive.ARCHIVE_KEY_COLUMNS:
            assert collect_multiset(
                archive_store.live(name).union(archive_store.archived(name))
            ) == collect_multiset(source_tables[name])
            for foreign_key in TABLES[name].foreign_keys:
                if foreign_key.parent in archive.ARCHIVE_KEY_COLUMNS:
                    assert (
                        archive_store.live(name)
                        .join(
                            archive_store.archived(foreign_key.parent), foreign_key.name
                        )
                        .isEmpty()
                    )
        return sum(
            archive_store.archived(name).count() for name in archive.ARCHIVE_KEY_COLUMNS
        )

    archive_store.move_closed_deals(date(2023, 1, 1))
    initial_count = verify_and_count_archived_rows()
    crash_before_write(
        monkeypatch,
        "live/payments",
        lambda: archive_store.move_closed_deals(date(2023, 7, 1)),
    )
    assert verify_and_count_archived_rows() == initial_count > 0
    expected = Counter(run_duckdb_query(sample_dir, sql.ARCHIVED_ROWS).fetchall())
    for _ in range(2):
        archived_df = archive.run_archive_closed_deals(spark, sample_dir, str(tmp_path))
        assert collect_multiset(archived_df) == expected
    assert verify_and_count_archived_rows() == len(expected) > initial_count


def test_account_merge_preserves_child_rows_and_is_idempotent(
    spark, sample_dir, tmp_path
):
    def merge_and_read(tables, subdir):
        accounts.merge_duplicate_accounts(tables, f"{tmp_path}/{subdir}")
        table_names = ["users", "merged_accounts", *accounts.USER_FOREIGN_KEYS]
        return {
            name: read_published(spark, f"{tmp_path}/{subdir}/{name}")
            for name in table_names
        }

    source_tables = read_stored_tables(spark, sample_dir)
    first_run = merge_and_read(source_tables, "once")
    second_run = merge_and_read(first_run, "twice")
    assert (
        source_tables["users"].count() - first_run["users"].count()
        == first_run["merged_accounts"].count()
        > 0
    )
    assert first_run["purchases"].filter("buyer_id = seller_id").isEmpty()
    assert second_run.pop("merged_accounts").isEmpty()
    assert all(
        collect_multiset(df) == collect_multiset(first_run[name])
        for name, df in second_run.items()
    )
    for name, columns in accounts.USER_FOREIGN_KEYS.items():
        assert collect_multiset(first_run[name].drop(*columns)) == collect_multiset(
            source_tables[name].drop(*columns)
        )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_erases_contact_details_only_for_dormant_accounts(request, spark, data):
    data_dir = request.getfixturevalue(data)
    result_rows = collect_rows(accounts.run_erase_dormant_accounts(spark, data_dir))
    original_rows = run_duckdb_query(
        data_dir, "SELECT user_id, name, email, phone FROM users"
    ).fetchall()
    used_values = {value for row in original_rows for value in row}

    assert {row[:3] for row in result_rows} == set(
        run_duckdb_query(data_dir, sql.ACCOUNT_RETENTION_ACTIONS).fetchall()
    )
    for user_id, _, action, name, email, phone in result_rows:
        if action == "anonymized":
            assert (
                name == "ERASED"
                and len(phone) <= 10
                and used_values.isdisjoint({email, phone})
            )
            used_values |= {email, phone}
        else:
            assert (
                (user_id, name, email, phone) in original_rows
                if action == "kept"
                else name is None
            )


def test_anonymization_skips_pseudonyms_already_in_use(spark, tmp_path):
    users = [user(1, phone="x000000000"), user(2, email="x000000002@erased.invalid")]
    rows_by_table = {
        "users": users,
        "products": [product(n, n, status="sold") for n in (1, 2)],
    }
    source_tables = {
        name: frame(spark, name, rows_by_table.get(name, [])) for name in TABLES
    }
    erased_df = accounts.erase_dormant_accounts(
        source_tables, str(tmp_path), date(2030, 1, 1)
    )
    assert sorted(collect_as_text(erased_df.select("user_id", "phone"))) == [
        "1,x000000001",
        "2,x000000003",
    ]
