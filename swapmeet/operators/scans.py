"""Skew-tolerant window functions: running sums, row numbers and lag/lead values.

A standard window sorts each group in a single task, or the whole table if there is no partition
key. This module detects large groups by sampling and range-partitions them into slices. The
window is evaluated per slice, then combined with aggregates of the group's other slices. Sampling
affects only how the work is distributed; results are exact.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from swapmeet.functions.columns import as_column
from swapmeet.session import shuffle_partitions

SLICES_PER_PARTITION = 4
MAX_SLICES = 8192
SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be evaluated per slice and merged across slices."""

    value: Column
    # Evaluates the function over a window. Applied to both ordered rows and slice summaries.
    over: Callable[[Column, WindowSpec], Column]
    # Aggregates a slice into one summary value, given the value column and the sort key.
    summarize: Callable[[Column, Column], Column]
    # Whether results are summed across slices. Otherwise, the nearest non-null result is used.
    additive: bool

    def combine(self, local_result: Column, carry_over: Column) -> Column:
        if self.additive:
            return local_result + coalesce(carry_over, lit(0))
        return coalesce(local_result, carry_over)


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the cumulative sum of a non-null column, including the current row."""
    return _window_sum(value, Window.currentRow)


def running_count() -> SlicedWindowFunction:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def group_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the sum of a non-null column over the entire group."""
    return _window_sum(value, Window.unboundedFollowing)


def previous_non_null(value: Column | str) -> SlicedWindowFunction:
    """Return the last non-null value among the preceding rows in the group."""
    return SlicedWindowFunction(
        as_column(value),
        lambda column, window: last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda column, sort_key: max_by(column, when(column.isNotNull(), sort_key)),
        additive=False,
    )


def next_value(value: Column | str) -> SlicedWindowFunction:
    """Return the next row's value of a non-null column, or null for the group's last row."""
    return SlicedWindowFunction(
        as_column(value),
        lambda column, window: lead(column).over(window),
        min_by,
        additive=False,
    )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **outputs: SlicedWindowFunction,
) -> DataFrame:
    """Add one window column per output, partitioned by `keys` and sorted ascending by `order_by`.

    `order_by` must be unique within each group. With no keys, all rows form one group. `rows` is
    evaluated up to four times, so materialize it first if it is more than a filtered table scan.
    """
    return OrderedGroups(rows, keys, order_by).scan(rows, **outputs).drop("_slice")


class OrderedGroups:
    """Slice boundaries for the large groups of `keys`, estimated from a bounded sample.

    The scanned rows only need a distribution similar to `reference_df`, so a stored table can be
    sampled instead of an expensive DataFrame derived from it.
    """

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ):
        self.keys = list(keys)
        self.order = list(order_by)
        self._group = xxhash64(*keys) if keys else lit(0)
        sort_keys = reference_df.select(self._group.alias("_group"), *order_by)
        self._point_type = sort_keys.schema
        self._cuts = _compute_slice_boundaries(sort_keys)

    def scan(self, rows: DataFrame, **outputs: SlicedWindowFunction) -> DataFrame:
        """Add the output columns and `_slice`, which lets a later scan avoid another shuffle."""
        if not self._cuts:
            group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return rows.withColumns(
                {
                    name: output.over(output.value, group_window)
                    for name, output in outputs.items()
                }
            )

        is_large = self._group.isin(sorted({boundary[0] for boundary in self._cuts}))
        if "_slice" not in rows.columns:
            rows = self._sliced(rows, is_large)
        slice_keys = [*self.keys, "_slice"]
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        local_results = {
            f"_local_{name}": output.over(output.value, slice_window)
            for name, output in outputs.items()
        }
        # Safe to broadcast: at most two rows per boundary, and at most MAX_SLICES boundaries.
        carry_over = broadcast(self._from_other_slices(rows.filter(is_large), outputs))
        join_condition = [
            col(name).eqNullSafe(col(f"_of_{name}")) for name in slice_keys
        ]
        results = [
            output.combine(col(f"_local_{name}"), col(f"_carried_{name}")).alias(name)
            for name, output in outputs.items()
        ]
        passthrough_cols = [name for name in rows.columns if name not in outputs]
        return (
            rows.withColumns(local_results)
            .join(carry_over, join_condition, "left")
            .select(*passthrough_cols, *results)
        )

    def _sliced(self, rows: DataFrame, is_large: Column) -> DataFrame:
        """Add `_slice`, the number of boundaries at or before each row of a large group.

        The value is found by binary search and depends only on the row, so slice assignment is
        deterministic when a partition is recomputed.
        """
        boundaries_json = json.dumps(
            [boundary.asDict() for boundary in self._cuts], default=str
        )
        search_cols = {
            "_cuts": from_json(lit(boundaries_json), ArrayType(self._point_type)),
            "_point": struct(self._group.alias("_group"), *self.order),
        }
        rows = rows.withColumns({**search_cols, "_slice": when(is_large, 0)})
        for bit in reversed(range(len(self._cuts).bit_length())):
            reaches_boundary = f"get(_cuts, _slice + {2**bit - 1}) <= _point"
            rows = rows.withColumn(
                "_slice", expr(f"_slice + if({reaches_boundary}, {2**bit}, 0)")
            )
        return rows.drop(*search_cols)

    def _from_other_slices(
        self, sliced_df: DataFrame, outputs: Mapping[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Compute each slice's carry-over from the other slices in its group, for each output."""
        sort_key = struct(*self.order)
        summaries = sliced_df.groupBy(*self.keys, "_slice").agg(
            *[
                output.summarize(output.value, sort_key).alias(name)
                for name, output in outputs.items()
            ]
        )
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        columns = [col(name).alias(f"_of_{name}") for name in (*self.keys, "_slice")]
        for name, output in outputs.items():
            cross_slice_result = output.over(col(name), window)
            carry_over = (
                cross_slice_result - col(name)
                if output.additive
                else cross_slice_result
            )
            columns.append(carry_over.alias(f"_carried_{name}"))
        return summaries.select(*columns)


def _window_sum(value: Column | str, end: int) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        as_column(value),
        lambda column, window: F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        ),
        lambda column, _sort_key: F.sum(column),
        additive=True,
    )


def _compute_slice_boundaries(sort_keys: DataFrame) -> list[Row]:
    """Return evenly spaced (group, *order_by) boundaries for the large groups."""
    row_count = max(sort_keys.count(), 1)
    target_slices = SLICES_PER_PARTITION * shuffle_partitions(sort_keys.sparkSession)
    # Each boundary grows the query plan, so use only a few for a micro-batch on a large cluster.
    num_slices = min(target_slices, MAX_SLICES, math.isqrt(row_count))
    sample = sort_keys.sample(
        min(1.0, num_slices * SAMPLES_PER_SLICE / row_count), seed=0
    ).collect()
    sample.sort(key=lambda row: [(value is not None, value) for value in row])
    candidates = sample[:: len(sample) // num_slices + 1]
    # A group with only one candidate boundary is smaller than two slices, so it is not split.
    candidates_per_group = Counter(row[0] for row in candidates)
    return [row for row in candidates if candidates_per_group[row[0]] > 1]
