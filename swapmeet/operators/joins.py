"""Join helpers that mitigate data skew and limit shuffle and broadcast costs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from swapmeet.functions.columns import union_by_name
from swapmeet.jvm import fits_broadcast_threshold

BROADCAST_ROWS = 50_000

_PARTITION_COUNT_UPPER_BOUND = 2**24


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping key to a DataFrame with hot keys.

    Adaptive query execution splits a skewed partition only if both sides were shuffled for the
    join. An aggregate is already partitioned by its key and skips that shuffle, leaving all rows
    of a hot key in one task. A no-op `coalesce` discards the known partitioning to prevent this.
    """
    return agg_df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force a sort-merge join for the next join on `df`, regardless of Spark's size estimates.

    Spark's estimate is based on compressed file size and does not grow when rows are exploded.
    A side estimated at a few megabytes can take gigabytes as a broadcast hash table.
    """
    return df.hint("merge")


def broadcast_by_count(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Broadcast a narrow DataFrame if it has few rows; otherwise apply `force_shuffle_join`.

    The other side is never broadcast. Pass `row_count`, exact or an upper bound, unless `df` is a
    plain scan that is cheap to count.
    """
    row_count = df.count() if row_count is None else row_count
    return broadcast(df) if row_count <= BROADCAST_ROWS else force_shuffle_join(df)


def broadcast_if_small(agg_df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a narrow aggregate of at most `max_rows`; otherwise apply `prepare_for_skew_join`.

    Spark cannot tell at planning time that an aggregate of a large table is small, and would start
    shuffling the other side of the join before runtime statistics are available.
    """
    if fits_broadcast_threshold(agg_df):
        return agg_df
    head = agg_df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return prepare_for_skew_join(agg_df)
    return broadcast(agg_df.sparkSession.createDataFrame(head, agg_df.schema))


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose keys appear in `keys_df`. Either side may have hot keys."""
    key_values = keys_df.select(*keys)
    key_values = (
        key_values
        if fits_broadcast_threshold(key_values)
        else prepare_for_skew_join(key_values.distinct())
    )
    return prepare_for_skew_join(df.join(key_values, list(keys), "left_semi"))


def prepare_lookup_table(
    lookup_df: DataFrame, left_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prepare `lookup_df` as the right side of an outer or anti join with `left_df`.

    These joins cannot broadcast `left_df`, so even a few lookups would shuffle an entire large
    table. A semi join can broadcast it, so in that case the lookup table is prefiltered by key.
    """
    should_prefilter = fits_broadcast_threshold(
        left_df.select(*keys)
    ) and not fits_broadcast_threshold(lookup_df)
    return filter_by_keys(lookup_df, left_df, keys) if should_prefilter else lookup_df


def left_join_one_to_many(
    parents: DataFrame, children: DataFrame, key: str
) -> DataFrame:
    """Left join `parents` to `children`, tolerating skew in the number of children per parent.

    Spark can split skewed partitions only on the left side of a left join, but on either side of
    an inner join. This uses an inner join and adds the unmatched parents separately.
    """
    unmatched_parents = parents.join(children.select(key).distinct(), key, "left_anti")
    return union_by_name([parents.join(children, key), unmatched_parents])
