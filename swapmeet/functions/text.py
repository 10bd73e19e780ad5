"""Unicode-aware tokenization of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    size,
    zip_with,
)


def words(*texts: Column | str) -> Column:
    """Extract lowercase alphanumeric tokens from the texts, treating null as an empty string."""
    return regexp_extract_all(
        lower(concat_ws(" ", *texts)), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def with_bigrams(tokens: Column | str) -> Column:
    """Return an array of the tokens followed by their bigrams."""
    next_tokens = F.slice(tokens, 2, size(tokens))
    bigrams = zip_with(
        tokens, next_tokens, lambda left, right: concat(left, lit(" "), right)
    )
    return concat(tokens, array_compact(bigrams))
