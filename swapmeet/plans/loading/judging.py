"""Validate a feed to determine which lines can be loaded, without modifying any table.

Both validators return the deduplicated raw lines with their `violations` and an `accepted` flag.
Only the narrow violation data is materialized, never the full lines. `stored` holds the table
and its parents, keyed by name. `orphans` is the feed's precomputed result of
`rules.find_foreign_key_violations`, if available.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    any_value,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    size,
)

from swapmeet.functions.columns import union_by_name
from swapmeet.model import Table
from swapmeet.operators.claims import grant_claims_in_order
from swapmeet.operators.joins import prepare_for_skew_join
from swapmeet.plans.loading import rules
from swapmeet.sources.scratch import materialize


def judge_lines(
    feed: DataFrame,
    table: Table,
    stored: Mapping[str, DataFrame],
    orphans: DataFrame | None = None,
) -> DataFrame:
    """Accept lines with no violations. Only the first occurrence of a unique value is eligible."""
    violation_dfs = _find_violations(feed, table, stored, orphans)
    if table.unique_fields:
        conflicts = rules.find_unique_conflicts(
            feed.drop(table.key), table, stored[table.name]
        )
        is_duplicate = col("in_stored") | (col("line_id") > col("first_line_id"))
        violation_dfs.append(_as_violations("unique", conflicts.filter(is_duplicate)))
    lines = _select_lines_with_violations(
        materialize(union_by_name(violation_dfs)), feed
    )
    return lines.withColumn("accepted", size("violations") == 0)


def judge_batches(
    feed: DataFrame,
    table: Table,
    stored: Mapping[str, DataFrame],
    closed: DataFrame | None = None,
    orphans: DataFrame | None = None,
) -> DataFrame:
    """Accept or reject each batch as a whole, as if processed sequentially by `batch_id`.

    `closed` lists the `batch_id`s already processed. Late-arriving lines for those batches are
    rejected, since they can no longer be accepted or rejected with the rest of their batch.
    """
    violation_dfs = _find_violations(feed, table, stored, orphans)
    if closed is not None:
        late_lines = feed.join(closed, "batch_id", "left_semi")
        violation_dfs.append(
            _as_violations(
                "closed", late_lines.withColumn("column_name", lit("batch_id"))
            )
        )
    if table.unique_fields:
        conflicts = materialize(
            rules.find_unique_conflicts(feed.drop(table.key), table, stored[table.name])
        )
        definite_conflicts = conflicts.filter(col("in_stored") | col("in_batch"))
        violations = materialize(
            union_by_name(
                [*violation_dfs, _as_violations("unique", definite_conflicts)]
            )
        )
        cross_batch_conflicts = _find_cross_batch_conflicts(
            conflicts.filter("in_other_batch"), violations
        )
        violations = violations.union(_as_violations("unique", cross_batch_conflicts))
    else:
        violations = materialize(union_by_name(violation_dfs))
    rejected_batches = _get_invalid_batches(violations).withColumn(
        "accepted", lit(False)
    )
    lines = _select_lines_with_violations(violations, feed)
    return lines.join(rejected_batches, "batch_id", "left").fillna({"accepted": True})


def _find_violations(
    feed: DataFrame,
    table: Table,
    stored: Mapping[str, DataFrame],
    orphans: DataFrame | None,
) -> list[DataFrame]:
    """Find row-level and foreign key violations, without deduplicating repeated lines."""
    row_violation = explode(rules.row_violations(table)).alias("violation")
    violation_dfs = [
        rules.cast_feed_lines(feed, table).select(*rules.LINE_ORDER, row_violation)
    ]
    if table.parents:
        if orphans is None:
            orphans = rules.find_foreign_key_violations({table.name: feed}, stored)
        violation_dfs.append(_as_violations("foreign_key", orphans))
    return violation_dfs


def _as_violations(kind: str, invalid_lines: DataFrame) -> DataFrame:
    violation = rules.violation(kind, col("column_name")).alias("violation")
    return invalid_lines.select(*rules.LINE_ORDER, violation)


def _select_lines_with_violations(violations: DataFrame, feed: DataFrame) -> DataFrame:
    """Deduplicate lines and collect each line's distinct violations in a single shuffle."""
    value_columns = [name for name in feed.columns if name not in rules.LINE_ORDER]
    return (
        union_by_name([feed, violations])
        .groupBy(*rules.LINE_ORDER)
        .agg(
            *[any_value(name, lit(True)).alias(name) for name in value_columns],
            collect_set("violation").alias("violations"),
        )
    )


def _get_invalid_batches(violations: DataFrame) -> DataFrame:
    return prepare_for_skew_join(violations.select("batch_id").distinct())


def _find_cross_batch_conflicts(
    shared_values: DataFrame, violations: DataFrame
) -> DataFrame:
    """Find values shared between batches that an earlier accepted batch already uses.

    A rejected batch reserves no values, so each batch's outcome depends on the earlier outcomes.
    """
    shared_values = shared_values.withColumn(
        "resource", concat_ws("=", "column_name", "value")
    )
    candidates = shared_values.join(
        _get_invalid_batches(violations), "batch_id", "left_anti"
    )
    granted_claims = grant_claims_in_order(
        candidates.withColumnRenamed("batch_id", "claimant")
    )
    claimed_values = shared_values.filter(~col("in_batch")).join(
        granted_claims, "resource"
    )
    return claimed_values.filter(col("batch_id") > col("claimant"))
