"""Build Spark expressions and joins that apply a table's declared constraints to its feed.

A violation has a `kind` (check, closed, foreign_key, length, not_null, supplied_key, type or
unique) and a `subject`, which is the affected column or check constraint. Loads generate their own
primary keys, so lines that supply one are rejected; such rows must be imported from a dump.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from swapmeet.functions.columns import matching_values, union_by_name
from swapmeet.functions.parsing import char_count, trim_excess_padding, parse_value
from swapmeet.model import DEFAULT_SENTINEL, TABLES, TEXT, Field, Table
from swapmeet.operators.joins import prepare_lookup_table, prepare_for_skew_join

# Sort order used to assign primary keys to feed lines.
LINE_ORDER = ("batch_id", "line_id")


def conform_feed(feed: DataFrame, table: Table) -> DataFrame:
    """Cast the feed to its declared schema.

    Missing columns are filled with the default sentinel if they have a default, otherwise null.
    """
    if feed.schema == table.sent_schema:
        return feed
    missing_columns = {
        field.name: lit(DEFAULT_SENTINEL if field.default else None)
        for field in table.fields
        if field.name not in feed.columns
    }
    schema_columns = [
        col(field.name).cast(field.dataType) for field in table.sent_schema
    ]
    return feed.withColumns(missing_columns).select(*schema_columns)


def map_and_union_feeds(
    feeds: Mapping[str, DataFrame], transform: Callable[[Table, DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to each conformed feed and union the results, tagged by `table_name`."""
    return union_by_name(
        transform(TABLES[name], conform_feed(feed, TABLES[name])).select(
            lit(name).alias("table_name"), "*"
        )
        for name, feed in feeds.items()
    )


def is_parsed(field: Field) -> bool:
    """Return whether the field arrives as text and must be parsed into its stored type."""
    return field.data_type != TEXT and not field.parent


def uses_default(field: Field) -> Column:
    return col(field.name).eqNullSafe(DEFAULT_SENTINEL) if field.default else lit(False)


def value_or_default(field: Field) -> Column:
    """Convert a feed column to its stored type, replacing the sentinel with the field's default.

    Nulls are preserved, and unparseable text becomes null.
    """
    raw_value = col(field.name)
    value = parse_value(raw_value, field.data_type) if is_parsed(field) else raw_value
    if not field.default:
        return value
    default = expr(field.default).cast(field.data_type)
    return when(uses_default(field), default).otherwise(value)


def stored_value(field: Field) -> Column:
    """Return `value_or_default` with trailing spaces beyond the field's max length trimmed."""
    value = value_or_default(field)
    return trim_excess_padding(value, field.max_length) if field.max_length else value


def cast_feed_lines(feed: DataFrame, table: Table) -> DataFrame:
    """Convert each line to its stored values, keeping the raw line in the `sent` struct."""
    values = {field.name: stored_value(field) for field in table.inputs}
    return feed.withColumns({**values, "sent": struct(*table.sent_schema.names)})


def largest_key(table: Table, if_empty: int = 0) -> Column:
    """Return an aggregate for the maximum primary key, after which new keys are assigned."""
    return coalesce(F.max(table.key), lit(if_empty)).alias("largest_key")


def violation(kind: str, subject: Column | str) -> Column:
    return struct(lit(kind).alias("kind"), lit(subject).alias("subject"))


def row_violations(table: Table) -> Column:
    """Return the array of row-level violations for a row produced by `cast_feed_lines`."""

    def iter_violation_cases() -> Iterator[tuple[Column, Column]]:
        for field in table.inputs:
            raw_value = col("sent")[field.name]
            value = col(field.name)
            if field.required:
                yield raw_value.isNull(), violation("not_null", field.name)
            if is_parsed(field):
                yield raw_value.isNotNull() & value.isNull(), violation(
                    "type", field.name
                )
            if field.max_length:
                yield char_count(value) > field.max_length, violation(
                    "length", field.name
                )
        for check in table.checks:
            yield ~expr(check.condition), violation("check", check.name)
        yield col("sent")[table.key].isNotNull(), violation("supplied_key", table.key)

    return matching_values(iter_violation_cases())


def find_foreign_key_violations(
    feeds: Mapping[str, DataFrame], stored_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find non-null foreign keys in `feeds` (keyed by table name) with no stored parent row.

    All foreign key columns are unpivoted so that a single join validates them. They are exploded
    only after the union; otherwise Spark would join each feed to all parent keys separately.
    """
    reference_dfs, parents = [], set()
    for name, feed in feeds.items():
        parents |= TABLES[name].parents
        entries = [
            struct(
                lit(field.name).alias("column_name"),
                lit(field.parent).alias("parent"),
                col(field.name).alias("key"),
            )
            for field in TABLES[name].foreign_keys
        ]
        entries_array = array(*entries).alias("entries")
        reference_dfs.append(
            feed.select(lit(name).alias("table_name"), *LINE_ORDER, entries_array)
        )
    foreign_keys = (
        union_by_name(reference_dfs)
        .select("table_name", *LINE_ORDER, inline("entries"))
        .filter(col("key").isNotNull())
    )
    parent_keys = union_by_name(
        stored_tables[parent].select(
            lit(parent).alias("parent"), col(TABLES[parent].key).alias("key")
        )
        for parent in sorted(parents)
    )
    join_keys = ["parent", "key"]
    return foreign_keys.join(
        prepare_lookup_table(parent_keys, foreign_keys, join_keys),
        join_keys,
        "left_anti",
    ).select("table_name", *LINE_ORDER, "column_name", col("key").alias("missing_key"))


def find_unique_conflicts(
    feed: DataFrame, table: Table, stored_df: DataFrame
) -> DataFrame:
    """Return one row per line and unique column whose value is already stored or on another line.

    `in_stored`, `in_batch` and `in_other_batch` locate the duplicate, and `first_line_id` is the
    first line with the value. The primary key is checked too if the feed supplies it. Duplicates
    are detected by aggregating per value, which avoids comparing lines pairwise.
    """
    unique_columns = {field.name: stored_value(field) for field in table.unique_fields}
    if table.key in feed.columns:
        unique_columns[table.key] = col(table.key)

    def unpivot(columns: Mapping[str, Column]) -> Column:
        entries = [
            struct(lit(name).alias("column_name"), value.cast(TEXT).alias("value"))
            for name, value in columns.items()
        ]
        return inline(
            array(*entries).cast("array<struct<column_name:string,value:string>>")
        )

    join_keys = ["column_name", "value"]
    feed_values = feed.select("line_id", "batch_id", unpivot(unique_columns)).filter(
        col("value").isNotNull()
    )
    stored_values = prepare_lookup_table(
        stored_df.select(unpivot({name: col(name) for name in unique_columns})),
        feed_values,
        join_keys,
    )
    min_line_id = F.min("line_id")
    max_line_id = F.max("line_id")
    in_stored = bool_or(col("line_id").isNull())
    value_stats = (
        union_by_name([feed_values, stored_values])
        .groupBy(*join_keys)
        .agg(
            in_stored.alias("in_stored"),
            (F.min("batch_id") < F.max("batch_id")).alias("in_other_batch"),
            min_line_id.alias("first_line_id"),
            ((min_line_id < max_line_id) | (in_stored & min_line_id.isNotNull())).alias(
                "clashes"
            ),
        )
    )
    batch_stats = feed_values.groupBy(*join_keys, "batch_id").agg(
        (min_line_id < max_line_id).alias("in_batch")
    )
    return (
        feed_values.distinct()
        .join(
            prepare_for_skew_join(batch_stats.filter("in_batch")),
            [*join_keys, "batch_id"],
            "left",
        )
        .join(
            prepare_for_skew_join(value_stats.filter("clashes").drop("clashes")),
            join_keys,
        )
        .fillna({"in_batch": False})
    )
