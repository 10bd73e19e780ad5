"""Jobs that create, bulk-load and export the five tables, validating only their keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct

from swapmeet.functions.columns import union_by_name
from swapmeet.model import TABLES, Table
from swapmeet.session import run_in_parallel
from swapmeet.sources.csv_files import csv_paths, export_files, import_files, read_csv
from swapmeet.sources.scratch import new_folder
from swapmeet.sources.tables import read_stored_tables
from swapmeet.sources.warehouse import Warehouse, open_warehouse


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return each column's catalog metadata (data type and constraints) and non-null count."""

    def describe_table(table: Table) -> DataFrame:
        df = warehouse.read(table)
        constraints = warehouse.rules(table)["columns"]
        columns = [
            struct(
                lit(field.name).alias("column_name"),
                lit(position).alias("position"),
                lit(field.dataType.simpleString()).alias("data_type"),
                lit(constraints[field.name]["required"]).alias("required"),
                lit(constraints[field.name]["max_length"])
                .cast("int")
                .alias("max_length"),
                lit(constraints[field.name]["parent_table"])
                .cast("string")
                .alias("parent_table"),
                count(field.name).alias("filled_values"),
            )
            for position, field in enumerate(df.schema, start=1)
        ]
        return df.agg(array(*columns).alias("columns")).select(
            lit(table.name).alias("table_name"), inline("columns")
        )

    return union_by_name(map(describe_table, TABLES.values()))


def get_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and key range, for source-to-target reconciliation."""
    return union_by_name(
        df.select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(TABLES[name].key).alias("first_key"),
            F.max(TABLES[name].key).alias("last_key"),
        )
        for name, df in tables.items()
    )


def run_create_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    namespace: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Create and populate the five tables, rerun table creation, and describe the result."""
    warehouse = open_warehouse(spark, work_dir, namespace)
    warehouse.create(buckets=buckets)
    warehouse.fill_from(data_dir)
    warehouse.create(buckets=buckets)
    return describe_tables(warehouse)


def run_append_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Bulk-append the source rows to the five tables and return their row counts and key ranges."""
    warehouse = open_warehouse(spark, work_dir)
    sources = read_stored_tables(spark, data_dir)
    warehouse.create()
    append_jobs = [
        partial(warehouse.append_missing, TABLES[name], sources[name])
        for name in TABLES
    ]
    run_in_parallel(spark, append_jobs)
    return get_table_sizes(warehouse.read_all())


def run_export_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the five tables in the format `import_csv` expects and count the exported rows."""
    output_dir = work_dir or new_folder(spark, "csv")
    export_files(spark, read_stored_tables(spark, data_dir), output_dir)
    paths = csv_paths(spark, output_dir)
    return get_table_sizes(
        {name: read_csv(spark, paths[name], TABLES[name]) for name in TABLES}
    )


def run_import_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the `<name>.csv` files or directories to the five tables, skipping existing rows."""
    warehouse = open_warehouse(spark, work_dir)
    warehouse.create()
    import_files(warehouse, csv_paths(spark, data_dir))
    return get_table_sizes(warehouse.read_all())
