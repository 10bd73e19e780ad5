"""Standalone jobs for each load step, used to inspect the feeds without modifying any table.

`feeds` and `stored` map table names to DataFrames. Duplicate lines count once. Jobs that report
only violations deduplicate after filtering, when few rows are left.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, expr, inline, lit, struct, when
from pyspark.sql.types import BooleanType, NumericType

from swapmeet.functions.columns import matching_values, union_by_name
from swapmeet.functions.parsing import char_count, is_number, parse_value
from swapmeet.model import (
    MONEY_TYPE,
    TABLES,
    TEXT,
    TIMESTAMP_TYPE,
    USERS,
    CheckKind,
    Field,
    Table,
)
from swapmeet.operators.scans import running_count, scan
from swapmeet.plans.loading import rules
from swapmeet.sources.scratch import materialize
from swapmeet.sources.tables import read_feeds, read_stored_tables, read_tables

Frames = Mapping[str, DataFrame]

_TYPED_COLUMNS = {
    "number_value": MONEY_TYPE,
    "time_value": TIMESTAMP_TYPE,
    "flag_value": BooleanType(),
}
_DEFAULTED_COLUMNS = {
    "number_value": MONEY_TYPE,
    "status": TEXT,
    "created_at": TIMESTAMP_TYPE,
    "valid_from": TIMESTAMP_TYPE,
    "is_current": BooleanType(),
}


def conform_types(feeds: Frames) -> DataFrame:
    """Classify each supplied number, timestamp and boolean as `ok`, `too_large` or `unreadable`."""

    def build_parse_result(field: Field) -> Column:
        raw = col(field.name)
        parsed = col(f"read_{field.name}")
        outcome = when(parsed.isNotNull(), "ok")
        if _is_numeric(field):
            target_column = "number_value"
            outcome = outcome.when(is_number(raw), "too_large")
        else:
            target_column = (
                "time_value" if field.data_type == TIMESTAMP_TYPE else "flag_value"
            )
        return struct(
            (raw.isNotNull() & ~rules.uses_default(field)).alias("was_sent"),
            lit(field.name).alias("column_name"),
            outcome.otherwise("unreadable").alias("outcome"),
            *_fill_missing_columns(_TYPED_COLUMNS, {target_column: parsed}),
        )

    def parse_feed(table: Table, feed: DataFrame) -> DataFrame:
        fields = [field for field in table.inputs if rules.is_parsed(field)]
        parsed_columns = {
            f"read_{field.name}": parse_value(col(field.name), field.data_type)
            for field in fields
        }
        return (
            feed.select("line_id", *[field.name for field in fields])
            .distinct()
            .withColumns(parsed_columns)
            .select("line_id", inline(array(*map(build_parse_result, fields))))
            .filter("was_sent")
            .drop("was_sent")
        )

    return rules.map_and_union_feeds(feeds, parse_feed)


def apply_defaults(feeds: Frames) -> DataFrame:
    """Fill and cast the columns that have defaults, and count the defaults used per line."""

    def fill_defaults(table: Table, feed: DataFrame) -> DataFrame:
        fields = [field for field in table.inputs if field.default]
        values = {
            (
                "number_value" if _is_numeric(field) else field.name
            ): rules.value_or_default(field)
            for field in fields
        }
        defaults_used = sum(rules.uses_default(field).cast("int") for field in fields)
        return (
            feed.select("line_id", "received_at", *[field.name for field in fields])
            .distinct()
            .select(
                "line_id",
                *_fill_missing_columns(_DEFAULTED_COLUMNS, values),
                defaults_used.alias("defaults_used"),
            )
        )

    return rules.map_and_union_feeds(feeds, fill_defaults)


def assign_keys(feeds: Frames, stored: Frames) -> DataFrame:
    """Assign gapless keys after each table's max, in batch and line order, without validation."""
    lines = rules.map_and_union_feeds(
        feeds, lambda _table, feed: feed.select(*rules.LINE_ORDER)
    )
    lines = materialize(lines.distinct())
    numbered_lines = scan(
        lines, ["table_name"], rules.LINE_ORDER, place=running_count()
    )
    # One row per table, so it is safe to broadcast.
    max_keys = union_by_name(
        stored[name].select(
            lit(name).alias("table_name"), rules.largest_key(TABLES[name])
        )
        for name in feeds
    )
    return numbered_lines.join(broadcast(max_keys), "table_name").select(
        "table_name", "line_id", (col("largest_key") + col("place")).alias("new_key")
    )


def check_lengths(feeds: Frames) -> DataFrame:
    """Find strings that exceed their maximum length, ignoring trailing spaces."""

    def build_length_check(field: Field) -> tuple[Column, Column]:
        length = char_count(col(field.name))
        violation = struct(lit(field.name), length, lit(field.max_length))
        return length > field.max_length, violation

    return _explode_matching_cases(
        feeds,
        "column_name string, char_count int, max_length int",
        lambda table: [
            build_length_check(field) for field in table.inputs if field.max_length
        ],
    )


def check_not_null(feeds: Frames) -> DataFrame:
    """Find explicit nulls in required columns. Defaults do not replace them."""
    return _explode_matching_cases(
        feeds,
        "column_name string",
        lambda table: [
            (col(field.name).isNull(), struct(lit(field.name)))
            for field in table.inputs
            if field.required
        ],
    )


def check_constraints(
    feeds: Frames, kinds: Collection[CheckKind] = tuple(CheckKind)
) -> DataFrame:
    """Find check constraint violations of the given kinds, after casting and applying defaults."""
    return _explode_matching_cases(
        feeds,
        "rule string",
        lambda table: [
            (~expr(check.condition), struct(lit(check.name)))
            for check in table.checks
            if check.kind in kinds
        ],
        typed=True,
    )


def check_unique(feed: DataFrame, stored: DataFrame, table: Table = USERS) -> DataFrame:
    """Find unique-column values and supplied keys duplicated in the feed or already stored."""
    return rules.find_unique_conflicts(feed, table, stored).select(
        "line_id", "column_name", "in_stored", "in_batch", "in_other_batch"
    )


def check_foreign_keys(feeds: Frames, stored: Frames) -> DataFrame:
    """Find foreign keys that match no stored row. Pending feed lines do not count as parents."""
    child_feeds = {
        name: feed for name, feed in feeds.items() if TABLES[name].foreign_keys
    }
    return (
        rules.find_foreign_key_violations(child_feeds, stored)
        .drop("batch_id")
        .distinct()
    )


def _explode_matching_cases(
    feeds: Frames,
    result_schema: str,
    build_cases: Callable[[Table], list[tuple[Column, Column]]],
    typed: bool = False,
) -> DataFrame:
    """Return one row per line and matching case, a (condition, `result_schema` struct) pair."""

    def find_matches(table: Table, feed: DataFrame) -> DataFrame:
        lines = rules.cast_feed_lines(feed, table) if typed else feed
        cases = build_cases(table)
        matches = inline(matching_values(cases).cast(f"array<struct<{result_schema}>>"))
        return (lines if cases else lines.limit(0)).select("line_id", matches)

    return rules.map_and_union_feeds(feeds, find_matches).distinct()


def _is_numeric(field: Field) -> bool:
    return isinstance(field.data_type, NumericType)


def _fill_missing_columns(
    column_types: Mapping, values: Mapping[str, Column]
) -> list[Column]:
    """Build typed columns from `values`, using null for any that are missing."""
    return [
        values.get(name, lit(None)).cast(data_type).alias(name)
        for name, data_type in column_types.items()
    ]


def run_conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse feed strings into their declared types, flagging malformed and oversized values."""
    return conform_types(read_feeds(spark, data_dir))


def run_apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to omitted columns, preserving explicit nulls."""
    return apply_defaults(read_feeds(spark, data_dir))


def run_assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive keys to incoming lines, starting after the largest stored key."""
    return assign_keys(read_feeds(spark, data_dir), read_stored_tables(spark, data_dir))


def run_check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming strings that exceed their maximum length."""
    return check_lengths(read_feeds(spark, data_dir))


def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming lines with a null in a required column."""
    return check_not_null(read_feeds(spark, data_dir))


def run_check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming lines that violate any check constraint."""
    return check_constraints(read_feeds(spark, data_dir))


def run_check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming categories, conditions and statuses outside the allowed values."""
    return check_constraints(read_feeds(spark, data_dir), [CheckKind.DOMAIN])


def run_check_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming lines with a timestamp earlier than the row's start time."""
    return check_constraints(read_feeds(spark, data_dir), [CheckKind.TIME_ORDER])


def run_check_self_dealing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming purchases where the buyer and seller are the same user."""
    return check_constraints(read_feeds(spark, data_dir), [CheckKind.SELF_DEALING])


def run_check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming emails and phone numbers that are duplicated or already stored."""
    return check_unique(*read_tables(spark, data_dir, USERS.feed, USERS.name))


def run_check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming lines that reference a user, listing or purchase that is not stored."""
    return check_foreign_keys(
        read_feeds(spark, data_dir), read_stored_tables(spark, data_dir)
    )
