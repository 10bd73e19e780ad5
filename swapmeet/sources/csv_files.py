"""Lossless CSV import and export for tables.

Null is an empty field and an empty string is `""`, so no null sentinel has to be reserved. Quotes
are escaped by doubling, whitespace is preserved and quoted values may span lines. Multiline CSV
is not splittable, so a large table should be spread across many files.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import DecimalType, StructField, StructType

from swapmeet.functions.parsing import parse_value
from swapmeet.model import TABLES, TEXT, TIMESTAMP_TYPE, Table
from swapmeet.session import run_in_parallel
from swapmeet.sources.outputs import MARK_SUCCESS, AppendOnlyLog
from swapmeet.sources.warehouse import Warehouse

ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # With the default value, the parser drops NUL characters from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write `df` to a new directory, in the format that `read_csv` expects."""
    writer = df.write.option(MARK_SUCCESS, True)
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV file or directory with the table's schema, in any consistent column order.

    Missing or unknown columns raise immediately. A mismatched header, a wrong field count or an
    unparseable value fails the job that reads it; rows are never skipped.
    """
    header = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path).columns
    if sorted(header) != sorted(table.columns):
        raise ValueError(
            f"{path} has the columns {header}, but {table.name} has {table.columns}"
        )
    schema = table.schema
    # Parse these as strictly as feed values. Spark's CSV reader would read 12,50 as 1250.
    parsed_columns = {
        field.name: _parse_or_raise(field)
        for field in schema
        if isinstance(field.dataType, DecimalType) or field.dataType == TIMESTAMP_TYPE
    }
    csv_fields = [
        StructField(name, TEXT) if name in parsed_columns else schema[name]
        for name in header
    ]
    df = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        # A non-empty nullValue makes Spark distinguish `""` from an empty field.
        nullValue=uuid4().hex,
    ).csv(path, schema=StructType(csv_fields))
    return df.withColumns(parsed_columns).select(*table.columns)


def csv_paths(spark: SparkSession, csv_dir: str) -> dict[str, str]:
    """Return each table's path: the latest export under `<name>.csv`, or that path itself."""

    def resolve_latest_path(path: str) -> str:
        versions = AppendOnlyLog(spark, path)
        return versions.folder(versions.next_number() - 1) or path

    return {name: resolve_latest_path(f"{csv_dir}/{name}.csv") for name in TABLES}


def export_files(
    spark: SparkSession, tables: Mapping[str, DataFrame], csv_dir: str
) -> None:
    """Export each table as the next version of `<name>.csv` in `csv_dir`."""

    def export_table(name: str, df: DataFrame) -> None:
        versions = AppendOnlyLog(spark, f"{csv_dir}/{name}.csv")
        write_csv(df, versions.new_folder(versions.next_number()))

    run_in_parallel(
        spark, [partial(export_table, name, df) for name, df in tables.items()]
    )


def import_files(warehouse: Warehouse, paths: Mapping[str, str]) -> None:
    """Append each CSV file or directory to its table. A malformed input appends nothing.

    Existing rows are skipped, so an interrupted import can be rerun. A duplicate key, or a key
    already stored with different values, raises `KeyConflictError`.
    """

    def import_table(table: Table, path: str) -> None:
        warehouse.append_missing(table, read_csv(warehouse.spark, path, table))

    jobs = [partial(import_table, TABLES[name], path) for name, path in paths.items()]
    run_in_parallel(warehouse.spark, jobs)


def _parse_or_raise(field: StructField) -> Column:
    raw_value = col(field.name)
    parse_error = raise_error(
        concat(lit(f"Malformed value in {field.name}: "), raw_value)
    )
    return when(
        raw_value.isNotNull(),
        coalesce(parse_value(raw_value, field.dataType), parse_error),
    )
