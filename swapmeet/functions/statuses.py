"""Status predicates and review rating thresholds shared by all jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

from swapmeet.model import SALE_STATUSES

# Review ratings: the highest negative rating, the lowest good rating, and the maximum rating.
NEGATIVE_RATING = 2
GOOD_RATING = 4
BEST_RATING = 5


def has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)


def is_sale(statuses: Sequence[str] = SALE_STATUSES) -> Column:
    """Match purchases that have been paid for."""
    return has_status(*statuses)


def is_awaiting_delivery() -> Column:
    """Match backlog purchases: status `paid`, or `shipped` with no delivery timestamp."""
    return has_status("paid") | (has_status("shipped") & col("delivered_at").isNull())
