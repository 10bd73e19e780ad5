"""Test load output, idempotency and crash recovery.

All personal data and corrupted values in these feeds are synthetic.
"""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, expr, lit

from swapmeet.model import PAYMENTS, PURCHASES, TABLES, USERS
from swapmeet.plans.loading import checks, dumps, jobs, monitoring, sql
from swapmeet.plans.loading.loader import Loader
from swapmeet.sources.outputs import AppendOnlyLog
from swapmeet.sources.tables import read_table
from swapmeet.sources.warehouse import Warehouse, open_warehouse
from swapmeet.streaming.tables import run_stream_load_purchases
from tests.support import (
    arrow_table,
    collect_as_text,
    collect_multiset,
    run_duckdb_query,
    frame,
    line,
    payment,
    product,
    purchase,
    collect_rows,
    user,
    write_data,
)


class SimulatedCrash(Exception):
    pass


def user_feed_line(line_id, batch_id, email, phone, rating="4"):
    return line(line_id, batch_id, email=email, phone=phone, name="Ada", rating=rating)


def attempt(line_id, batch_id, purchase_id=1, amount="5", status="DEFAULT"):
    return line(
        line_id,
        batch_id,
        purchase_id=purchase_id,
        amount=amount,
        method="",
        status=status,
    )


@pytest.fixture
def payments(spark, tmp_path):
    """Return a loader for a payments table seeded with one row (payment_id 10)."""
    warehouse = open_warehouse(spark, str(tmp_path))
    warehouse.create([PAYMENTS])
    warehouse.append(PAYMENTS, frame(spark, "payments", [payment(10)]))
    return Loader(
        warehouse, PAYMENTS, {"purchases": frame(spark, "purchases", [purchase(1)])}
    )


def stored_keys(loader):
    return sorted(key for key, *_ in collect_rows(loader.warehouse.read(loader.table)))


def test_rejected_batch_does_not_reserve_unique_values_or_keys(spark, tmp_path):
    warehouse = open_warehouse(spark, str(tmp_path))
    warehouse.create([USERS])
    loader = Loader(warehouse, USERS)
    feed = [
        user_feed_line(1, 1, "a", "1", rating="9.95"),
        user_feed_line(2, 2, "a", "1"),
        user_feed_line(3, 3, "a", "2"),
        user_feed_line(4, 4, "b", "2"),
        user_feed_line(5, 5, "b", "3"),
        user_feed_line(6, 6, "A", "3"),
        user_feed_line(7, 7, "c", "4"),
        user_feed_line(8, 7, "c", "3", rating="x"),
    ]
    loader.load_batches(frame(spark, "user_feed", feed))

    assert sorted(collect_rows(loader.loaded().select("line_id", "user_id"))) == [
        (2, 1),
        (4, 2),
        (6, 3),
    ]
    assert stored_keys(loader) == [1, 2, 3]
    assert sorted(collect_as_text(loader.violations())) == [
        "1,1,type,rating",
        "3,3,unique,email",
        "5,5,unique,email",
        "7,7,unique,email",
        "7,8,type,rating",
        "7,8,unique,email",
        "7,8,unique,phone",
    ]


def test_incremental_load_skips_processed_lines_and_never_reopens_batches(
    spark, payments
):
    feed = [attempt(1, 1), attempt(2, 2), attempt(3, 2, purchase_id=9)]
    payments.load_batches(frame(spark, "payment_feed", feed))
    payments.load_batches(
        frame(spark, "payment_feed", [*feed, attempt(4, 2), attempt(5, 3)])
    )

    assert stored_keys(payments) == [10, 11, 12]
    assert sorted(collect_rows(payments.refused().select("line_id", "problems"))) == [
        (2, None),
        (3, "foreign_key"),
        (4, "closed"),
    ]


def test_load_reads_parent_rows_and_keys_added_by_another_writer(spark, tmp_path):
    def write_external_row(name, row):
        pq.write_table(
            arrow_table(name, [row]), tmp_path / f"{name}.parquet/elsewhere.parquet"
        )

    warehouse = open_warehouse(spark, str(tmp_path))
    warehouse.create([PURCHASES, PAYMENTS])
    warehouse.append(PURCHASES, frame(spark, "purchases", [purchase(1)]))
    loader = Loader(warehouse, PAYMENTS)
    loader.load_lines(frame(spark, "payment_feed", [attempt(1, 1)]))
    write_external_row("purchases", purchase(2))
    write_external_row("payments", payment(50))
    loader.load_lines(frame(spark, "payment_feed", [attempt(2, 2, purchase_id=2)]))

    assert stored_keys(loader) == [1, 50, 51]


@pytest.mark.parametrize("rows_appended", [0, 1, 3])
def test_interrupted_append_resumes_without_duplicates(
    spark, payments, monkeypatch, rows_appended
):
    feed_df = frame(
        spark, "payment_feed", [attempt(n, 1) for n in (1, 2, 3)] + [attempt(4, 2, 9)]
    )
    original_append = Warehouse.append

    def append_partial_then_crash(warehouse, table, df):
        original_append(
            warehouse, table, df.orderBy(desc("payment_id")).limit(rows_appended)
        )
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "append", append_partial_then_crash)
        payments.load_batches(feed_df)
    payments.load_batches(feed_df)

    assert stored_keys(payments) == [10, 11, 12, 13]
    assert sorted(collect_as_text(payments.ledger())) == [
        "1,3,True,11,13",
        "2,1,False,,",
    ]
    assert payments.refused().count() == 1


def test_quarantine_preserves_raw_values(spark, payments):
    invalid_line = attempt(
        2, 1, purchase_id=None, amount=" 1,5 ", status="done" * 3 + "  "
    )
    payments.load_lines(
        frame(spark, "payment_feed", [attempt(1, 1), invalid_line, invalid_line])
    )

    rejected_df = payments.refused()
    assert stored_keys(payments) == [10, 11]
    expected_df = frame(spark, "payment_feed", [invalid_line]).withColumn(
        "payment_id", lit(None)
    )
    assert collect_multiset(
        rejected_df.drop("problems", "violations")
    ) == collect_multiset(expected_df)
    assert collect_as_text(rejected_df.select("problems")) == [
        "check,length,not_null,type"
    ]


def test_marketplace_load_resumes_between_tables(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_write = AppendOnlyLog.write

    def crash_on_purchases(log, entry_id, df):
        if "/purchases/" in log.path:
            raise SimulatedCrash
        original_write(log, entry_id, df)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(AppendOnlyLog, "write", crash_on_purchases)
        jobs.run_load_marketplace(spark, awkward_dir, str(tmp_path))
    violations_df = jobs.run_validated_load(spark, awkward_dir, str(tmp_path))

    warehouse = open_warehouse(spark, str(tmp_path))
    loaders = {name: Loader(warehouse, table) for name, table in TABLES.items()}
    ledger_df = jobs.union_loader_views(loaders, Loader.ledger)
    batch_key = ("table_name", "batch_id")
    assert set(collect_rows(ledger_df)) == set(
        run_duckdb_query(awkward_dir, sql.BATCH_LEDGER).fetchall()
    )
    assert collect_multiset(
        violations_df.select(*batch_key).distinct()
    ) == collect_multiset(ledger_df.filter(~col("accepted")).select(*batch_key))
    for name, loader in loaders.items():
        expected_df = read_table(spark, awkward_dir, name).union(
            loader.loaded().drop("line_id")
        )
        assert collect_multiset(warehouse.read(loader.table)) == collect_multiset(
            expected_df
        )


def test_in_place_load_appends_to_data_dir(spark, tmp_path):
    rows_by_table = {
        "purchases": [purchase(1)],
        "payments": [payment(10)],
        "payment_feed": [attempt(1, 1), attempt(2, 2, purchase_id=9)],
    }
    for name, rows in rows_by_table.items():
        frame(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")

    jobs.run_load_payments(spark, str(tmp_path), work_dir=f"{tmp_path}/")

    stored_df = read_table(spark, str(tmp_path), "payments")
    assert sorted(collect_as_text(stored_df.select("payment_id", "status"))) == [
        "10,completed",
        "11,pending",
    ]


def test_load_resolves_parent_rows_loaded_by_earlier_job(spark, tmp_path):
    listing = {"category": "art", "title": "Print", "condition": "good"}
    defaults = dict.fromkeys(["price", "status", "valid_from", "is_current"], "DEFAULT")
    data_dir = write_data(
        tmp_path / "data",
        user_feed=[user_feed_line(1, 1, "a", "1")],
        product_feed=[line(1, 1, seller_id=1, **listing, **defaults)],
    )
    jobs.run_load_users(spark, data_dir, f"{tmp_path}/work")
    loaded_df = jobs.run_load_products(spark, data_dir, f"{tmp_path}/work")
    assert collect_as_text(loaded_df.select("product_id", "seller_id")) == ["1,1"]


def test_audit_detects_duplicate_and_null_primary_keys(spark):
    tables = {name: frame(spark, name, []) for name in TABLES}
    tables["users"] = frame(spark, "users", [user(1), user(2) | {"user_id": 1}])
    tables["payments"] = frame(spark, "payments", [payment(None, None)])
    assert sorted(
        collect_as_text(monitoring.audit_tables(tables).filter("violations > 0"))
    ) == [
        "payments,not_null,payment_id,1,",
        "payments,not_null,purchase_id,1,",
        "users,unique,user_id,2,1",
    ]


def test_missing_column_uses_default_or_null(spark):
    feed_df = frame(spark, "payment_feed", [attempt(1, 1, amount=None)]).drop(
        "status", "method"
    )
    assert collect_as_text(checks.apply_defaults({"payments": feed_df})) == [
        "payments,1,,pending,2025-01-10,,,2"
    ]
    assert sorted(collect_as_text(checks.check_not_null({"payments": feed_df}))) == [
        "payments,1,amount",
        "payments,1,method",
    ]


def test_supplied_primary_keys_are_checked_for_uniqueness(spark):
    lines = [user_feed_line(n, n // 3, f"e{n}", f"p{n}") for n in (1, 2, 3, 4)]
    feed_df = frame(spark, "user_feed", lines).withColumn(
        "user_id", expr("line_id div 2")
    )
    assert sorted(
        collect_as_text(checks.check_unique(feed_df, frame(spark, "users", [user(2)])))
    ) == [
        "2,user_id,False,False,True",
        "3,user_id,False,False,True",
        "4,user_id,True,False,False",
    ]


def write_mixed_schema_data(data_dir, tables, **feeds):
    """Write a data directory with one file per feed line, omitting columns the line does not set."""
    data_dir.mkdir()
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), data_dir / f"{name}.parquet")
    for name, lines in feeds.items():
        (data_dir / f"{name}.parquet").mkdir()
        for line_id, values in enumerate(lines, start=1):
            row = {
                "line_id": line_id,
                "batch_id": line_id,
                "received_at": "2025-01-10",
                **values,
            }
            table = arrow_table(name, [row])
            for column in set(row) - set(table.column_names):
                table = table.append_column(column, [[row[column]]])
            pq.write_table(
                table.select(list(row)), data_dir / f"{name}.parquet/{line_id}.parquet"
            )
    return str(data_dir)


def test_defaults_are_applied_per_file_schema(spark, tmp_path):
    def make_user(n, **values):
        return {"email": f"e{n}", "name": "Ada", "phone": f"p{n}", **values}

    listing = {"seller_id": 1, "category": "art", "title": "Print", "condition": "good"}
    data_dir = write_mixed_schema_data(
        tmp_path / "data",
        dict.fromkeys(
            ["users", "products", "purchase_feed", "payment_feed", "review_feed"], []
        ),
        user_feed=[
            make_user(1),
            make_user(2, rating="4.5"),
            make_user(3, rating=None),
            {"email": "e4"},
        ],
        product_feed=[listing, listing | {"is_current": None}],
    )
    assert sorted(collect_as_text(checks.run_apply_defaults(spark, data_dir))) == [
        "products,1,0.00,active,2025-01-10,2025-01-10,True,5",
        "products,2,0.00,active,2025-01-10,2025-01-10,,4",
        "users,1,0.00,,2025-01-10,,,2",
        "users,2,4.50,,2025-01-10,,,1",
        "users,3,,,2025-01-10,,,1",
        "users,4,0.00,,2025-01-10,,,2",
    ]
    assert sorted(
        collect_as_text(jobs.run_load_users(spark, data_dir, f"{tmp_path}/work"))
    ) == [
        "1,1,e1,Ada,p1,0.0,2025-01-10,",
        "2,2,e2,Ada,p2,4.5,2025-01-10,",
    ]
    assert collect_as_text(
        jobs.run_load_products(spark, data_dir, f"{tmp_path}/work")
    ) == ["1,1,1,art,Print,,0.00,good,active,2025-01-10,,2025-01-10,,True"]


def test_streaming_load_accepts_mixed_schema_files(spark, tmp_path):
    base_row = {"product_id": 1, "buyer_id": 2, "seller_id": 1}
    data_dir = write_mixed_schema_data(
        tmp_path / "data",
        {"users": [user(1), user(2)], "products": [product(1)], "purchases": []},
        purchase_feed=[
            base_row,
            base_row | {"status": "paid"},
            base_row | {"status": None},
        ],
    )
    loaded_df = run_stream_load_purchases(spark, data_dir).select(
        "line_id", "amount", "status"
    )
    assert sorted(collect_as_text(loaded_df)) == ["1,0.00,pending", "2,0.00,paid"]


def test_keys_supplied_in_files_are_validated_and_never_silently_replaced(
    spark, tmp_path
):
    lines = [{"email": f"e{n}", "name": "Ada", "phone": f"p{n}"} for n in range(4)]
    keyed_lines = [values | {"user_id": key} for values, key in zip(lines, (7, 8, 8))]
    data_dir = write_mixed_schema_data(
        tmp_path / "data", {"users": [user(7)]}, user_feed=[*keyed_lines, lines[3]]
    )
    assert sorted(collect_as_text(checks.run_check_unique(spark, data_dir))) == [
        "1,user_id,True,False,False",
        "2,user_id,False,False,True",
        "3,user_id,False,False,True",
    ]
    loaded_df = jobs.run_load_users(spark, data_dir, f"{tmp_path}/work")
    violations_df = Loader(
        open_warehouse(spark, f"{tmp_path}/work"), USERS
    ).violations()
    assert collect_as_text(loaded_df.select("line_id", "user_id")) == ["4,8"]
    assert (
        collect_as_text(violations_df.select("kind", "subject"))
        == ["supplied_key,user_id"] * 3
    )


def test_dump_import_is_idempotent_across_crashes_and_reruns(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_append = Warehouse.append

    def crash_during_products_append(warehouse, table, df):
        should_crash = table.name == "products" and warehouse.has_files(table)
        original_append(warehouse, table, df.limit(3) if should_crash else df)
        if should_crash:
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "append", crash_during_products_append)
        dumps.run_import_keyed_dumps(spark, awkward_dir, str(tmp_path))
    expected = run_duckdb_query(awkward_dir, sql.DUMP_OUTCOMES).fetchall()
    assert len({outcome for *_, outcome, _ in expected}) == 6
    for _ in range(2):
        outcomes_df = dumps.run_import_keyed_dumps(spark, awkward_dir, str(tmp_path))
        assert collect_multiset(outcomes_df) == Counter(expected)

    for name, table in TABLES.items():
        new_keys = [
            (key,)
            for target, _, key, outcome, _ in expected
            if (target, outcome) == (name, "appended")
        ]
        before_df, after_df = (
            read_table(spark, str(path), name) for path in (awkward_dir, tmp_path)
        )
        assert collect_multiset(after_df.select(table.key)) == collect_multiset(
            before_df.select(table.key)
        ) + Counter(new_keys)


def test_feeds_loaded_together_report_foreign_key_violations_separately(
    spark, tmp_path
):
    def make_review_line(line_id, purchase_id, reviewer_id=1):
        foreign_keys = {
            "purchase_id": purchase_id,
            "reviewer_id": reviewer_id,
            "reviewed_id": 1,
        }
        return line(line_id, line_id, rating="5", **foreign_keys)

    data_dir = write_data(
        tmp_path / "data",
        users=[user(1)],
        purchases=[purchase(1), purchase(1), purchase(None)],
        payment_feed=[
            attempt(1, 1),
            attempt(2, 2, 9),
            attempt(2, 2, 9),
            attempt(3, 3, None),
        ],
        review_feed=[
            make_review_line(1, 9),
            make_review_line(2, 1),
            make_review_line(3, 1, reviewer_id=9),
        ],
    )
    assert sorted(collect_as_text(jobs.run_validated_load(spark, data_dir))) == [
        "payments,2,2,foreign_key,purchase_id",
        "payments,3,3,not_null,purchase_id",
        "reviews,1,1,foreign_key,purchase_id",
        "reviews,3,3,foreign_key,reviewer_id",
    ]


def test_dump_classification_handles_null_and_duplicate_ids(spark):
    existing_payments = [
        payment(1),
        payment(1, amount="7"),
        payment(2, method=None),
        payment(None),
    ]
    tables = {
        "payments": frame(spark, "payments", existing_payments),
        "purchases": frame(spark, "purchases", [purchase(1)]),
    }
    id_pairs = [
        (1, 1),
        (2, 2),
        (3, None),
        (5, 3),
        (5, 3),
        (6, 3),
        (None, 4),
        (7, 2),
        (7, 5),
        (8, 5),
    ]
    lines = [payment(key, line_id=line_id) for line_id, key in id_pairs] + [
        payment(3, 9, line_id=4)
    ]
    outcomes_df = dumps.classify_dump_lines(
        frame(spark, "payment_review_dump", lines), PAYMENTS, tables
    )
    assert sorted(
        collect_as_text(
            outcomes_df.select("line_id", "payment_id", "outcome", "held_line_id")
        )
    ) == [
        ",4,appended,",
        "1,1,key_conflict,",
        "1,1,present,",
        "2,2,key_conflict,",
        "3,,invalid,",
        *2 * ["4,3,orphan,"],
        *4 * ["5,3,appended,"],
        *2 * ["6,3,present,5"],
        "7,2,key_conflict,",
        "7,5,appended,",
        "8,5,appended,",
    ]


def test_import_does_not_duplicate_row_added_after_classification(
    spark, tmp_path, monkeypatch
):
    warehouse = open_warehouse(spark, str(tmp_path))
    warehouse.create([PURCHASES, PAYMENTS])
    warehouse.append(PURCHASES, frame(spark, "purchases", [purchase(1)]))
    warehouse.append(PAYMENTS, frame(spark, "payments", [payment(1)]))
    original_write = AppendOnlyLog.write

    def write_then_append_payment(log, entry_id, df):
        original_write(log, entry_id, df)
        if log.path.endswith("/outcomes"):
            warehouse.append(PAYMENTS, frame(spark, "payments", [payment(2)]))

    monkeypatch.setattr(AppendOnlyLog, "write", write_then_append_payment)
    dump_df = frame(
        spark, "payment_review_dump", [payment(key, line_id=key) for key in (2, 3)]
    )
    dumps.import_dumps(warehouse, {"payments": dump_df})
    assert sorted(collect_as_text(warehouse.read(PAYMENTS).select("payment_id"))) == [
        "1",
        "2",
        "3",
    ]
