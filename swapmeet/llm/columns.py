"""Column expressions and DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_BYTES = 32 * 2**20
ROW_OVERHEAD_BYTES = 64


def sanitize_text(column_name: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(column_name), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark does not eliminate common subexpressions inside lambdas, so an array indexed in a lambda
    would otherwise be recomputed for every element.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[Column]:
    """Return the columns of `df` whose names are not in `excluded`, ignoring case."""
    excluded = {name.lower() for name in excluded}
    names = [name for name in df.columns if name.lower() not in excluded]
    return [col("`" + name.replace("`", "``") + "`") for name in names]


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on identically named keys, using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def broadcast_if_fits(df: DataFrame, variable_bytes: Column | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it fits `MAX_BROADCAST_BYTES`.

    This avoids shuffling the texts on the other side of the join. `variable_bytes` is the size of
    a row's strings and arrays. Larger DataFrames are returned unchanged for a regular shuffle join.
    """
    extra_bytes = lit(0) if variable_bytes is None else coalesce(variable_bytes, lit(0))
    total_bytes = df.agg(F.sum(extra_bytes + ROW_OVERHEAD_BYTES)).first()[0] or 0
    return broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df
