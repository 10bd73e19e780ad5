"""Data quality monitoring for stored tables and incoming feeds.

`feeds` and `stored` map table names to DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    length,
    lit,
    md5,
    size,
    struct,
    to_json,
    unhex,
)

from swapmeet.functions.columns import fingerprint, matching_values, union_by_name
from swapmeet.functions.dates import as_date
from swapmeet.functions.numbers import SHARE_TYPE, percent
from swapmeet.model import TABLES, TEXT, Table
from swapmeet.operators.joins import prepare_for_skew_join
from swapmeet.plans.loading import rules
from swapmeet.sources.scratch import materialize
from swapmeet.sources.tables import read_feeds, read_stored_tables

# Violation kinds that can be detected from a single row.
ROW_VIOLATION_KINDS = ("check", "length", "not_null", "type")


def find_stored_violations(stored: Mapping[str, DataFrame]) -> DataFrame:
    """Return all violations in stored rows as `table_name`, `row_key`, `kind` and `subject`.

    Loads reject such rows, but bulk appends and imports bypass validation.
    """
    child_tables = {
        name: rows.withColumns(dict.fromkeys(rules.LINE_ORDER, col(TABLES[name].key)))
        for name, rows in stored.items()
        if TABLES[name].foreign_keys
    }
    orphans = rules.find_foreign_key_violations(child_tables, stored).select(
        "table_name",
        col("line_id").alias("row_key"),
        lit("foreign_key").alias("kind"),
        col("column_name").alias("subject"),
    )
    violation_dfs = [
        find_violations(TABLES[name], rows).withColumn("table_name", lit(name))
        for name, rows in stored.items()
        for find_violations in (_find_row_violations, _find_unique_violations)
    ]
    return union_by_name([orphans, *violation_dfs])


def audit_tables(stored: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per declared rule with its violation count and smallest violating row key."""
    rule_structs = [
        struct(*map(lit, (name, kind, subject)))
        for name, table in TABLES.items()
        for kind, subject in _get_rule_names(table)
    ]
    rule_columns = ["table_name", "kind", "subject"]
    violations = find_stored_violations(stored).withColumn("broken", lit(True))
    all_rules = violations.sparkSession.tvf.inline(array(*rule_structs)).toDF(
        *rule_columns
    )
    return (
        union_by_name([violations, all_rules])
        .groupBy(*rule_columns)
        .agg(
            count("broken").alias("violations"), F.min("row_key").alias("first_row_key")
        )
    )


def feed_quality(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count lines, duplicates and invalid lines by violation kind, per feed and arrival date.

    This exposes drift in a sender's format before many batches have been rejected.
    """

    def profile_lines(table: Table, feed: DataFrame) -> DataFrame:
        lines = feed.groupBy(*feed.columns).agg((count("*") - 1).alias("repeats"))
        return rules.cast_feed_lines(lines, table).select(
            as_date("received_at").alias("day"),
            "repeats",
            rules.row_violations(table)["kind"].alias("kinds"),
        )

    return (
        rules.map_and_union_feeds(feeds, profile_lines)
        .groupBy("table_name", "day")
        .agg(
            count("*").alias("lines"),
            F.sum("repeats").alias("repeats"),
            count_if(size("kinds") > 0).alias("bad_lines"),
            *[
                count_if(array_contains("kinds", kind)).alias(f"bad_{kind}")
                for kind in ROW_VIOLATION_KINDS
            ],
        )
        .withColumn("bad_percent", percent("bad_lines", "lines", SHARE_TYPE))
    )


def resent_batches(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find batches with the same contents as a batch with a lower ID, ignoring line order.

    No constraint forbids identical purchases or payments, so loading both would duplicate rows.
    """

    def hash_lines(table: Table, feed: DataFrame) -> DataFrame:
        line_json = to_json(struct(*[field.name for field in table.inputs]))
        return feed.select("batch_id", "line_id", unhex(md5(line_json)).alias("digest"))

    join_keys = ["table_name", "line_count", "contents"]
    batches = materialize(
        rules.map_and_union_feeds(feeds, hash_lines)
        .distinct()
        .groupBy("table_name", "batch_id")
        .agg(count("*").alias("line_count"), fingerprint("digest").alias("contents"))
    )
    first_batches = batches.groupBy(*join_keys).agg(
        F.min("batch_id").alias("first_batch_id")
    )
    return (
        batches.join(prepare_for_skew_join(first_batches), join_keys)
        .filter(col("batch_id") > col("first_batch_id"))
        .select("table_name", "batch_id", "first_batch_id", "line_count")
    )


def _build_row_rules(table: Table) -> dict[tuple[str, str], Column]:
    """Build the row-level violation conditions for stored rows, keyed by (kind, subject)."""
    conditions = {
        ("check", check.name): ~expr(check.condition) for check in table.checks
    }
    for field in table.fields:
        if field.required:
            conditions["not_null", field.name] = isnull(field.name)
        if field.max_length:
            conditions["length", field.name] = length(field.name) > field.max_length
    return conditions


def _get_rule_names(table: Table) -> list[tuple[str, str]]:
    return [
        *_build_row_rules(table),
        *[("unique", name) for name in _get_unique_columns(table)],
        *[("foreign_key", field.name) for field in table.foreign_keys],
    ]


def _get_unique_columns(table: Table) -> list[str]:
    return [table.key, *[field.name for field in table.unique_fields]]


def _find_row_violations(table: Table, rows: DataFrame) -> DataFrame:
    cases = [
        (condition, rules.violation(*rule))
        for rule, condition in _build_row_rules(table).items()
    ]
    return rows.select(col(table.key).alias("row_key"), inline(matching_values(cases)))


def _find_unique_violations(table: Table, rows: DataFrame) -> DataFrame:
    string_columns = [col(name).cast(TEXT) for name in _get_unique_columns(table)]
    values = rows.select(col(table.key).alias("row_key"), *string_columns).unpivot(
        "row_key", None, "subject", "value"
    )
    duplicates = values.groupBy("subject", "value").count().filter(col("count") > 1)
    return values.join(
        prepare_for_skew_join(duplicates), ["subject", "value"], "left_semi"
    ).select("row_key", lit("unique").alias("kind"), "subject")


def run_audit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each declared rule."""
    return audit_tables(read_stored_tables(spark, data_dir))


def run_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, duplicates and invalid lines per feed and arrival date."""
    return feed_quality(read_feeds(spark, data_dir))


def run_duplicate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches resent under a new ID that would duplicate an earlier batch's rows."""
    return resent_batches(read_feeds(spark, data_dir))
