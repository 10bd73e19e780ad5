"""Detects duplicate rows within a time window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from swapmeet.functions.dates import seconds_between
from swapmeet.operators.scans import previous_non_null, scan


def find_duplicates_within(
    df: DataFrame, keys: Sequence[str], time_col: str, id_col: str, within: timedelta
) -> DataFrame:
    """Return rows that occur at most `within` after the previous row with the same `keys`.

    Adds `gap_seconds` and the previous row's ID as `previous_<id_col>`. Timestamp ties are broken
    by ID. Each row is compared only with its predecessor, not with every row in its group.
    """
    with_previous = scan(
        df,
        keys,
        [time_col, id_col],
        _previous=previous_non_null(struct(time_col, id_col)),
    )
    previous = col("_previous")
    return with_previous.filter(
        col(time_col) - previous[time_col] <= lit(within)
    ).select(
        *df.columns,
        previous[id_col].alias(f"previous_{id_col}"),
        seconds_between(previous[time_col], time_col).alias("gap_seconds"),
    )
