"""The five marketplace tables, stored as plain Parquet tables in a Spark catalog namespace."""

from __future__ import annotations

import hashlib
import json
import random
import re
from collections.abc import Collection, Iterable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from swapmeet.functions.columns import union_by_name
from swapmeet.jvm import glob, qualify_path
from swapmeet.model import TABLES, Table
from swapmeet.session import run_in_parallel
from swapmeet.sources.outputs import MARK_SUCCESS
from swapmeet.sources.scratch import new_folder
from swapmeet.sources.tables import read_table, table_path

RULES_PROPERTY = "swapmeet.rules"
MAX_REPORTED_CONFLICTS = 10

# Bucket column per table, if bucketing is on. Purchases, payments and reviews are co-partitioned.
BUCKET_KEYS = {
    "users": "user_id",
    "products": "product_id",
    "purchases": "purchase_id",
    "payments": "purchase_id",
    "reviews": "purchase_id",
}


class KeyConflictError(ValueError):
    """Raised when rows would violate a primary key. The message lists the first few keys."""


class Warehouse:
    """A catalog namespace stored under `location`, which any job can use as its data directory.

    Concurrent writes to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        if not re.fullmatch(r"\w+", namespace, re.ASCII):
            raise ValueError(
                f"A namespace takes letters, digits and _ only, not {namespace!r}"
            )
        self.spark = spark
        self.namespace = namespace
        self.location = qualify_path(spark, location)

    def create(
        self, tables: Iterable[Table] = TABLES.values(), buckets: int | None = None
    ) -> None:
        """Create the namespace and tables if they do not exist, reusing any existing data files.

        With `buckets`, tables returned by `read` join on their `BUCKET_KEYS` without a shuffle.
        Spark cannot split a bucket, so omit `buckets` if a single purchase may be a hot key.
        """
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.namespace}` LOCATION {_quote_sql_string(self.location)}"
        )
        for table in tables:
            bucket_clause = (
                f"CLUSTERED BY ({BUCKET_KEYS[table.name]}) INTO {buckets} BUCKETS"
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name_of(table)} ({table.schema.toDDL()}) "
                f"USING parquet {bucket_clause if buckets else ''} "
                f"LOCATION {_quote_sql_string(table_path(self.location, table.name))} "
                f"TBLPROPERTIES ('{RULES_PROPERTY}' = {_quote_sql_string(_rules_json(table))})"
            )

    def name_of(self, table: Table) -> str:
        return f"`{self.namespace}`.`{table.name}`"

    def has_files(self, table: Table) -> bool:
        """Return whether any append to the table has completed, regardless of catalog state."""
        return bool(
            glob(self.spark, f"{table_path(self.location, table.name)}/_SUCCESS")
        )

    def read(self, table: Table) -> DataFrame:
        """Refresh and read the table, including rows appended by other sessions."""
        self.spark.catalog.refreshTable(self.name_of(table))
        return self.spark.table(self.name_of(table))

    def read_all(self) -> dict[str, DataFrame]:
        return {name: self.read(table) for name, table in TABLES.items()}

    def rules(self, table: Table) -> dict:
        """Return the keys, defaults, length limits and checks stored in the table properties."""
        properties_df = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.name_of(table)} ('{RULES_PROPERTY}')"
        )
        return json.loads(properties_df.first()["value"])

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` by column name without validating rows. Columns must match the table's."""
        if sorted(df.columns) != sorted(table.columns):
            raise ValueError(
                f"{table.name} takes the columns {table.columns}, not {df.columns}"
            )
        # Use a unique attempt ID so the commit cannot pick up task files that a killed job
        # left in the table directory.
        attempt_id = random.randrange(1, 2**31)
        options = f"'mapreduce.job.application.attempt.id' = '{attempt_id}', '{MARK_SUCCESS}' = 'true'"
        self.spark.sql(
            f"INSERT INTO {self.name_of(table)} WITH ({options}) BY NAME SELECT * FROM {{rows}}",
            rows=df,
        )

    def append_missing(
        self,
        table: Table,
        df: DataFrame,
        distinct_keys: bool = False,
        absent_from: Collection[str] = (),
    ) -> None:
        """Idempotently append the rows that are not already in the table.

        Raises `KeyConflictError` and appends nothing if a key is null, duplicated or already stored
        with different values. Set `distinct_keys` to skip the null and duplicate check and its
        shuffle. `absent_from` lists files known to contain none of the keys; the table is scanned
        again only if it has other files.
        """
        existing_df = self.read(table)
        conflict_dfs = [] if distinct_keys else [_find_duplicate_keys(table, df)]
        if set(existing_df.inputFiles()).difference(absent_from):
            conflict_dfs.append(_find_conflicting_keys(table, df, existing_df))
            df = df.join(existing_df, table.key, "left_anti")
        if conflict_dfs and (
            conflicts := union_by_name(conflict_dfs)
            .orderBy(table.key)
            .take(MAX_REPORTED_CONFLICTS)
        ):
            details = ", ".join(f"{key} {reason}" for key, reason in conflicts)
            raise KeyConflictError(
                f"Nothing was appended to {table.name}; {table.key} {details}"
            )
        self.append(table, df)

    def fill_from(
        self, data_dir: str, tables: Iterable[Table] = TABLES.values()
    ) -> None:
        """Copy missing rows from `data_dir`, unless it is this warehouse's own location."""
        if qualify_path(self.spark, data_dir) == self.location:
            return

        def copy_table(table: Table) -> None:
            source_df = read_table(self.spark, data_dir, table.name)
            self.append_missing(table, source_df, distinct_keys=True)

        run_in_parallel(self.spark, [partial(copy_table, table) for table in tables])


def open_warehouse(
    spark: SparkSession, work_dir: str | None = None, namespace: str | None = None
) -> Warehouse:
    """Open the warehouse in `work_dir`, or in a new directory by default.

    The default namespace is derived from the path. An existing namespace keeps its location,
    because its load history is stored there too.
    """
    if namespace and spark.catalog.databaseExists(namespace):
        location = qualify_path(
            spark, unquote(spark.catalog.getDatabase(namespace).locationUri)
        )
        if work_dir and qualify_path(spark, work_dir) != location:
            raise ValueError(
                f"The namespace {namespace} lies in {location}, not in {work_dir}"
            )
    else:
        location = qualify_path(spark, work_dir or new_folder(spark, "warehouse"))
    namespace = (
        namespace or f"market_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
    )
    return Warehouse(spark, namespace, location)


def create_working_copy(
    spark: SparkSession,
    data_dir: str,
    tables: Collection[Table] = TABLES.values(),
    work_dir: str | None = None,
) -> Warehouse:
    """Create a warehouse in `work_dir` with a copy of the given tables from `data_dir`.

    `data_dir` is not modified unless it is also `work_dir`. In that case nothing is copied, and
    appends go directly to the source tables.
    """
    warehouse = open_warehouse(spark, work_dir)
    warehouse.create(tables)
    warehouse.fill_from(data_dir, tables)
    return warehouse


def _find_duplicate_keys(table: Table, df: DataFrame) -> DataFrame:
    reason = when(isnull(table.key), "is not a key").when(count("*") > 1, "is repeated")
    return df.groupBy(table.key).agg(reason.alias("fault")).filter(isnotnull("fault"))


def _find_conflicting_keys(
    table: Table, df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    row_struct = struct(
        *[col(field.name).cast(field.dataType) for field in table.schema]
    )
    return (
        df.select(table.key, row_struct.alias("sent"))
        .join(existing_df.select(table.key, row_struct.alias("held")), table.key)
        .filter(~col("sent").eqNullSafe(col("held")))
        .select(table.key, lit("is stored with other values").alias("fault"))
    )


def _rules_json(table: Table) -> str:
    columns = {
        field.name: {
            "required": field.required,
            "unique": field.unique or field.name == table.key,
            "max_length": field.max_length,
            "default": field.default,
            "parent_table": field.parent,
        }
        for field in table.fields
    }
    checks = {check.name: check.condition for check in table.checks}
    return json.dumps({"primary_key": table.key, "columns": columns, "checks": checks})


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
