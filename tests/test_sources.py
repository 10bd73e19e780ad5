import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from swapmeet.model import PAYMENTS, PRODUCTS, PURCHASES, USERS
from swapmeet.plans.finance.payments import (
    payment_reconciliation,
    run_payment_reconciliation,
)
from swapmeet.sources.csv_files import import_files, read_csv, write_csv
from swapmeet.sources.outputs import (
    AppendOnlyLog,
    KeyedOutput,
    RollingLog,
    publish,
    read_published,
)
from swapmeet.sources.scratch import (
    materialize,
    release,
    get_checkpoint_dir,
    materialize_and_release,
)
from swapmeet.sources.warehouse import KeyConflictError, Warehouse, open_warehouse
from tests.support import (
    arrow_table,
    collect_multiset,
    executed_plan,
    frame,
    make_long_df,
    product,
    collect_rows,
    settings,
    user,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    new_warehouse = open_warehouse(spark, str(tmp_path / "it's a warehouse"))
    new_warehouse.create()
    return new_warehouse


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_append_only_log_ignores_uncommitted_and_duplicate_writes(spark, tmp_path):
    uncommitted_dir = tmp_path / "00000000-interrupted"
    uncommitted_dir.mkdir()
    pq.write_table(spark.range(50, 60).toArrow(), uncommitted_dir / "part-0.parquet")
    log = AppendOnlyLog(spark, str(tmp_path), "id long")
    assert log.read().isEmpty()

    log.write(0, spark.range(2))
    log.write(0, spark.range(9))
    log.write(1, spark.range(2, 3))
    assert sorted(collect_rows(log.read())) == [(0,), (1,), (2,)]


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    published_df = publish(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="disk full"):
        publish(published_df.filter(raise_error("disk full").isNull()), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 3

    publish(published_df.filter("id = 1"), str(tmp_path))
    assert collect_rows(read_published(spark, str(tmp_path))) == [(1,)]


def test_rolling_log_compacts_without_losing_or_duplicating_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(RollingLog, "FAN_IN", 3)
    log = RollingLog(spark, str(tmp_path), "id long")
    for batch_id in range(13):
        log.append(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))

    for last_id in (-1, 0, 7, 8, 12):
        assert sorted(collect_rows(log.read(last_id))) == [
            (n, n) for n in range(last_id + 1)
        ]
    assert collect_rows(log.added(8)) == [(8, 8)]
    assert log.holding(12) == [12, 11, 8]
    assert len(log.holding(10**6)) < 26


def test_keyed_output_applies_upserts_and_deletes_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(RollingLog, "FAN_IN", 2)
    output = KeyedOutput(spark, str(tmp_path), "key long, value long", ["key"])
    rng, expected = random.Random(0), {}
    for batch_id in range(9):
        changes = [
            (key, rng.choice([None, batch_id]), int(key % 3 == 0 and batch_id % 2))
            for key in rng.sample(range(9), 5)
        ]
        changes_df = make_long_df(spark, ["key", "value", "deleted"], changes)
        output.merge(batch_id, changes_df.withColumn("deleted", col("deleted") == 1))
        for key, value, deleted in changes:
            expected[key] = value
            if deleted:
                del expected[key]
        assert sorted(collect_rows(output.read())) == sorted(expected.items())


def test_create_is_idempotent_and_registers_existing_tables_in_new_namespace(
    spark, warehouse
):
    users_df = frame(spark, "users", [user(1), user(2)])
    warehouse.append(USERS, users_df.select(*reversed(users_df.columns)))
    warehouse.create()
    other_warehouse = Warehouse(
        spark, f"{warehouse.namespace}_again", warehouse.location
    )
    other_warehouse.create()

    assert (
        collect_multiset(warehouse.read(USERS))
        == collect_multiset(other_warehouse.read(USERS))
        == collect_multiset(users_df)
    )
    stored_rules = other_warehouse.rules(PRODUCTS)
    assert stored_rules["columns"]["status"]["default"] == "'active'"
    assert stored_rules["checks"]["check_products_valid_to"] == "valid_to >= valid_from"


def test_namespace_location_cannot_change(spark, warehouse, tmp_path):
    for work_dir in (None, warehouse.location.removeprefix("file:")):
        assert (
            open_warehouse(spark, work_dir, warehouse.namespace).location
            == warehouse.location
        )
    with pytest.raises(ValueError, match="lies in"):
        open_warehouse(spark, str(tmp_path / "elsewhere"), warehouse.namespace)


def test_bucketed_purchases_join_payments_without_shuffle(spark, awkward_dir, tmp_path):
    tables = [PURCHASES, PAYMENTS]
    warehouse = open_warehouse(spark, str(tmp_path))
    warehouse.create(tables, buckets=4)
    warehouse.fill_from(awkward_dir, tables)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        reconciled_df = payment_reconciliation(*map(warehouse.read, tables))
        assert "Exchange" not in executed_plan(reconciled_df)
    assert collect_multiset(reconciled_df) == collect_multiset(
        run_payment_reconciliation(spark, awkward_dir)
    )


def test_append_ignores_temporary_files_from_interrupted_write(spark, warehouse):
    table_dir = Path(warehouse.location.removeprefix("file:"), "users.parquet")
    stale_task_dir = table_dir / "_temporary/0/task_202501010000_0001_m_000000"
    stale_task_dir.mkdir(parents=True)
    pq.write_table(
        arrow_table("users", [user(9)]), stale_task_dir / "part-00000.parquet"
    )
    warehouse.append_missing(USERS, frame(spark, "users", [user(1)]))
    warehouse.append_missing(USERS, frame(spark, "users", [user(1), user(2)]))
    assert sorted(collect_rows(warehouse.read(USERS).select("user_id"))) == [(1,), (2,)]


@pytest.mark.parametrize("first_column", ["description", "is_current"])
def test_csv_round_trip_preserves_values(spark, tmp_path, first_column):
    # Strings that exercise CSV parser edge cases.
    tokens = ['"', ",", "\\", "\n", "\r", "\r\n", " ", "\t", "#"]
    tokens += ["NULL", "\\N", "🙂", "'", "\0", "a"]
    rng = random.Random(0)
    texts = [None, "", '""', "x" * 30_000, *tokens]
    texts += ["".join(rng.choices(tokens, k=rng.randrange(1, 5))) for _ in range(1500)]
    times = ["2024-03-10 00:30:00.000001", "0001-01-01", None]
    df = frame(
        spark,
        "products",
        [
            product(
                key,
                description=text,
                title=text,
                price="-0.01",
                valid_to=rng.choice(times),
            )
            for key, text in enumerate(texts)
        ],
    )
    other_columns = [name for name in df.columns if name not in (first_column, "title")]
    write_csv(
        df.select(first_column, *other_columns, "title"),
        f"{tmp_path}/csv",
        rows_per_file=100,
    )
    assert collect_multiset(
        read_csv(spark, f"{tmp_path}/csv", PRODUCTS)
    ) == collect_multiset(df)


HEADER = "payment_id,purchase_id,amount,method,status,created_at"


# Intentionally malformed files.
@pytest.mark.parametrize(
    "text",
    [
        f"{HEADER}\n2,1,5.00,card,failed",
        f"{HEADER}\n2,1,5.00,card,failed,2024-01-01 00:00:00,extra",
        f'{HEADER}\n2,1,"12,50",card,failed,2024-01-01 00:00:00',
        f"{HEADER}\n2,1,5.00,card,failed,2024-02-30 00:00:00",
        "purchase_id,payment_id,amount,method,status,created_at\n1,2,5,a,b,2024-01-01 00:00:00",
        f"{HEADER},note\n2,1,5.00,card,failed,2024-01-01 00:00:00,a long remark",
    ],
)
def test_malformed_csv_import_appends_nothing(warehouse, tmp_path, text):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "good.csv").write_text(
        f"{HEADER}\n1,1,5.00,card,failed,2024-01-01 00:00:00\n"
    )
    import_files(warehouse, {"payments": str(input_dir)})
    (input_dir / "bad.csv").write_text(text)
    with pytest.raises(Exception, match="(?i)malformed|header|has the columns"):
        import_files(warehouse, {"payments": str(input_dir)})
    assert warehouse.read(PAYMENTS).count() == 1


@pytest.mark.parametrize(
    "rows, message",
    [
        ([user(3), user(3)], "3 is repeated"),
        ([user(1, name="Other")], "1 is stored with other values"),
        ([user(3) | {"user_id": None}], "None is not a key"),
    ],
)
def test_bulk_append_raises_on_key_violation_and_appends_nothing(
    spark, warehouse, rows, message
):
    for _ in range(2):
        warehouse.append_missing(USERS, frame(spark, "users", [user(1)]))
    with pytest.raises(KeyConflictError, match=f"user_id {message}"):
        warehouse.append_missing(USERS, frame(spark, "users", [user(2), *rows]))
    assert collect_rows(warehouse.read(USERS).select("user_id")) == [(1,)]


def test_append_only_log_keeps_directory_listings_short(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(AppendOnlyLog, "WRITES_PER_SHELF", 3)
    log = AppendOnlyLog(spark, str(tmp_path), "id long")
    for batch_id in range(9):
        assert log.next_number() == batch_id
        log.write(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    Path(log.new_folder(9)).mkdir(parents=True)

    assert log.next_number() == 9
    assert sorted(collect_rows(log.read())) == [(batch_id,) for batch_id in range(9)]
    assert len(list(tmp_path.iterdir())) == 6


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    published_df = publish(spark.range(3), str(tmp_path))
    first_df = materialize_and_release(published_df.filter("id > 0"), published_df)
    second_df = materialize_and_release(first_df.filter("id > 1"), first_df)
    release(second_df.select("id"), first_df)
    assert [exists_on_disk(df) for df in (published_df, first_df, second_df)] == [
        True,
        False,
        True,
    ]
    assert collect_rows(second_df) == [(2,)]
