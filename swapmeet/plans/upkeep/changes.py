"""Validate the listing and purchase change logs.

The raw logs contain duplicates, late-arriving rows, orphaned rows and invalid values. A change
is valid if its parent listing or purchase exists, it does not predate that parent, and its
values are allowed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, max_by, struct, when

from swapmeet.model import CONDITIONS, LISTING_STATUSES, PURCHASE_STATUSES, is_one_of
from swapmeet.session import run_in_parallel
from swapmeet.sources.outputs import publish
from swapmeet.sources.scratch import materialize


@dataclass(frozen=True)
class ChangeLog:
    """Validation rules: the parent's `key` and `start` columns, and a SQL predicate on values."""

    key: str
    start: str
    allowed: str

    def is_well_formed(self) -> Column:
        """Return a predicate for the checks that do not require a join to the parent."""
        return col("changed_at").isNotNull() & expr(self.allowed)

    def with_start(self, changes: DataFrame, parents: DataFrame) -> DataFrame:
        """Deduplicate changes and add `parent_start`, which is null if the parent is unknown.

        `counting` and `judge` reuse this column when present, so they can share a single join.
        """
        if "parent_start" in changes.columns:
            return changes
        joined = changes.distinct().join(self._starts(parents), self.key, "left")
        return joined.select(*changes.columns, "parent_start")

    def counting(
        self, changes: DataFrame, parents: DataFrame, *columns: Column | str
    ) -> DataFrame:
        """Return the valid changes with the given parent columns, without deduplicating."""
        changes = changes.filter(self.is_well_formed())
        if columns or "parent_start" not in changes.columns:
            changes = changes.drop("parent_start").join(
                self._starts(parents, *columns), self.key
            )
        return changes.filter(col("changed_at") >= col("parent_start")).drop(
            "parent_start"
        )

    def judge(self, changes: DataFrame, parents: DataFrame) -> DataFrame:
        """Return each distinct change with its rejection reason in `problem` (null if valid)."""
        rejection_reason = (
            when(col("parent_start").isNull(), "unknown_parent")
            .when(col("changed_at").isNull(), "no_time")
            .when(col("changed_at") < col("parent_start"), "before_parent")
            .when(~expr(self.allowed).eqNullSafe(True), "value_not_allowed")
        )
        joined = self.with_start(changes, parents)
        return joined.select("*", rejection_reason.alias("problem")).drop(
            "parent_start"
        )

    def _starts(self, parents: DataFrame, *columns: Column | str) -> DataFrame:
        return parents.select(self.key, col(self.start).alias("parent_start"), *columns)


# In a listing edit, null means the value is unchanged.
LISTING_EDITS = ChangeLog(
    key="product_id",
    start="valid_from",
    allowed=(
        f"(condition IS NULL OR {is_one_of('condition', CONDITIONS)}) "
        f"AND (status IS NULL OR {is_one_of('status', LISTING_STATUSES)})"
    ),
)
STATUS_EVENTS = ChangeLog(
    key="purchase_id",
    start="created_at",
    allowed=is_one_of("status", PURCHASE_STATUSES),
)


def latest_non_null(column: str) -> Column:
    """Aggregate to the latest non-null value, ordered by `changed_at`, then `change_id`."""
    sort_key = struct("changed_at", "change_id")
    return max_by(column, when(col(column).isNotNull(), sort_key))


def apply_change_log(
    validated: DataFrame,
    apply_changes: Callable[[DataFrame], DataFrame],
    output_dir: str,
    table_name: str,
) -> tuple[DataFrame, DataFrame]:
    """Apply the valid changes, publish the result as `table_name` and quarantine invalid changes.

    Returns the published table and the valid changes.
    """
    validated = materialize(validated)
    is_valid = col("problem").isNull()
    valid_changes = validated.filter(is_valid).drop("problem")
    published, _ = run_in_parallel(
        validated.sparkSession,
        [
            lambda: publish(apply_changes(valid_changes), f"{output_dir}/{table_name}"),
            lambda: publish(
                validated.filter(~is_valid), f"{output_dir}/{table_name}_quarantine"
            ),
        ],
    )
    return published, valid_changes
