"""Import dumps of typed rows from another marketplace instance, preserving their primary keys.

Each line is a separate insert, validated in `line_id` order against the rows that exist at that
point. Its outcome is the first that applies: `invalid`, `present` (an identical row exists),
`key_conflict`, `taken` (a unique value is in use), `orphan` or `appended`. Outcomes go to a
write-ahead log before a table changes, so interrupted or repeated imports are idempotent.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from swapmeet.functions.columns import union_by_name
from swapmeet.functions.parsing import char_count, trim_excess_padding
from swapmeet.model import DUMPS, TABLES, Field, Table
from swapmeet.operators.claims import grant_claims_in_order
from swapmeet.operators.joins import prepare_for_skew_join
from swapmeet.sources.outputs import AppendOnlyLog
from swapmeet.sources.scratch import materialize
from swapmeet.sources.tables import read_tables
from swapmeet.sources.warehouse import Warehouse, create_working_copy

OUTCOME_SCHEMA = "line_id long, outcome string, held_line_id long"


def import_dumps(warehouse: Warehouse, dumps: Mapping[str, DataFrame]) -> DataFrame:
    """Import dumps, keyed by table name, in dependency order and return every line's outcome.

    For `present` and `key_conflict`, `held_line_id` is the line of the same import that appended
    the existing row, or null if that row predates the import.
    """
    return union_by_name(
        _import_dump(warehouse, table, dumps[name]).select(
            lit(name).alias("table_name"),
            "line_id",
            col(table.key).alias("row_key"),
            "outcome",
            "held_line_id",
        )
        for name, table in TABLES.items()
        if name in dumps
    )


def classify_dump_lines(
    dump: DataFrame, table: Table, stored: Mapping[str, DataFrame]
) -> DataFrame:
    """Add `outcome` and `held_line_id` to each line. `stored` holds the table and its parents."""
    lines = materialize(
        _compare_with_stored(
            _validate_lines(dump, table, stored), table, stored[table.name]
        )
    )
    appended = _select_insertable_lines(lines, table, stored[table.name])
    appended = appended.withColumnRenamed("line_id", "held_line_id")

    precedes_line = isnull("held_line_id") | (col("held_line_id") < col("line_id"))
    row = struct(*table.columns)
    is_identical = coalesce("equals_stored", col("held") == row)
    key_exists = is_identical.isNotNull() & precedes_line & ~col("invalid")
    outcome = (
        when(col("invalid"), "invalid")
        .when(key_exists & is_identical, "present")
        .when(key_exists, "key_conflict")
    )
    appended_by_key = appended.select(table.key, "held_line_id", row.alias("held"))
    lines = lines.join(appended_by_key, table.key, "left")
    if table.unique_fields:
        values = _explode_unique_values(table.unique_fields)
        existing_values = union_by_name([stored[table.name], appended]).select(
            "held_line_id", values
        )
        conflicts = (
            lines.select("line_id", values)
            .join(existing_values, "resource")
            .filter(precedes_line)
        )
        conflicts = conflicts.select("line_id", lit(True).alias("taken")).distinct()
        lines = lines.join(prepare_for_skew_join(conflicts), "line_id", "left")
        outcome = outcome.when(col("taken"), "taken")
    return lines.select(
        "line_id",
        outcome.when(col("orphan"), "orphan").otherwise("appended").alias("outcome"),
        when(key_exists, col("held_line_id")).alias("held_line_id"),
        *table.columns,
    )


def _import_dump(warehouse: Warehouse, table: Table, dump: DataFrame) -> DataFrame:
    """Import unprocessed lines and return the outcomes of all lines so far."""
    spark = warehouse.spark
    import_dir = f"{warehouse.location}/imports/{table.name}"
    schema = StructType([*StructType.fromDDL(OUTCOME_SCHEMA), *table.schema])
    outcome_log = AppendOnlyLog(spark, f"{import_dir}/outcomes", schema)
    rejected_log = AppendOnlyLog(spark, f"{import_dir}/refused", schema)

    def apply_outcomes(import_number: int, checked_files: Collection[str] = ()) -> None:
        if rejected_log.folder(import_number) is None:
            lines = outcome_log.read([import_number])
            is_appended = col("outcome") == "appended"
            rows = lines.filter(is_appended).select(*table.columns)
            warehouse.append_missing(
                table, rows, distinct_keys=True, absent_from=checked_files
            )
            rejected_log.write(import_number, lines.filter(~is_appended))

    if import_number := outcome_log.next_number():
        apply_outcomes(import_number - 1)
        dump = dump.join(outcome_log.read(), "line_id", "left_anti")
    if not dump.isEmpty():
        stored = {
            name: warehouse.read(TABLES[name]) for name in {table.name, *table.parents}
        }
        stored_files = stored[table.name].inputFiles()
        outcome_log.write(import_number, classify_dump_lines(dump, table, stored))
        apply_outcomes(import_number, stored_files)
    return outcome_log.read()


def _validate_lines(
    dump: DataFrame, table: Table, stored: Mapping[str, DataFrame]
) -> DataFrame:
    """Trim excess padding from strings and add the `invalid` and `orphan` flags."""
    max_lengths = {
        field.name: field.max_length for field in table.fields if field.max_length
    }
    violations = [isnull(field.name) for field in table.fields if field.required]
    violations += [char_count(col(name)) > limit for name, limit in max_lengths.items()]
    violations += [~expr(check.condition) for check in table.checks]
    trimmed = {
        name: trim_excess_padding(col(name), limit)
        for name, limit in max_lengths.items()
    }
    lines = dump.select("line_id", *table.columns).withColumns(trimmed)
    is_invalid = reduce(or_, violations).eqNullSafe(True)
    lines = lines.withColumns({"invalid": is_invalid, "orphan": lit(False)})
    for field in table.foreign_keys:
        parent_keys = stored[field.parent].select(
            col(TABLES[field.parent].key).alias("parent")
        )
        lines = lines.join(parent_keys, col(field.name) == col("parent"), "left")
        lines = lines.withColumn("orphan", col("orphan") | isnull("parent")).drop(
            "parent"
        )
    return lines


def _compare_with_stored(
    lines: DataFrame, table: Table, stored: DataFrame
) -> DataFrame:
    """Add `equals_stored`: whether the stored row with the same key is identical; null if none."""
    row = struct(*table.columns)
    joined = lines.join(stored.select(table.key, row.alias("held")), table.key, "left")
    return joined.select(*lines.columns, (col("held") == row).alias("equals_stored"))


def _select_insertable_lines(
    lines: DataFrame, table: Table, stored: DataFrame
) -> DataFrame:
    """Return valid lines with no key or unique conflict when inserted in `line_id` order."""
    valid_lines = lines.filter(~col("invalid") & ~col("orphan"))
    stored_key_count = count("equals_stored").over(Window.partitionBy("line_id"))
    new_lines = valid_lines.withColumn("stored_keys", stored_key_count).filter(
        col("stored_keys") == 0
    )
    unique_fields = [table.fields[0], *table.unique_fields]
    claims = new_lines.select(
        col("line_id").alias("claimant"), _explode_unique_values(unique_fields)
    )
    if table.unique_fields:
        stored_values = stored.select(_explode_unique_values(table.unique_fields))
        claims = claims.join(
            claims.join(stored_values, "resource", "left_semi"), "claimant", "left_anti"
        )
        accepted_ids = grant_claims_in_order(claims).select("claimant").distinct()
    else:
        accepted_ids = (
            claims.groupBy("resource").agg(F.min("claimant")).drop("resource")
        )
    insertable = valid_lines.join(accepted_ids.toDF("line_id"), "line_id", "left_semi")
    # With unique fields, the result is joined twice: by key and by unique value.
    return materialize(insertable) if table.unique_fields else insertable


def _explode_unique_values(fields: Iterable[Field]) -> Column:
    """Explode the fields into one row each, with `name=value` as `resource`."""
    values = [concat(lit(f"{field.name}="), field.name) for field in fields]
    return explode(array(*values)).alias("resource")


def run_import_keyed_dumps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Import rows with their original keys, reporting duplicates and conflicts."""
    users, products, purchases, payments_and_reviews = read_tables(
        spark, data_dir, *DUMPS
    )
    dumps = [
        users,
        products,
        purchases,
        payments_and_reviews.filter("NOT is_review"),
        payments_and_reviews.filter("is_review"),
    ]
    return import_dumps(
        create_working_copy(spark, data_dir, work_dir=work_dir),
        dict(zip(TABLES, dumps)),
    )
