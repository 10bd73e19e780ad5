"""Exact sums, means and percentages.

Spark's `avg` and decimal division round to a limited scale, so rounding their result causes
double rounding: 100.00 over 20,001 rows would yield 0.01. These functions round only once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, count, lit, nullif, when
from pyspark.sql.types import DecimalType

from swapmeet.functions.columns import as_column
from swapmeet.model import MONEY_TYPE

TOTAL_TYPE = DecimalType(20, 2)
PERCENT_TYPE = DecimalType(18, 2)
SHARE_TYPE = DecimalType(5, 2)


def safe_divide(
    numerator: Column | str,
    denominator: Column | str,
    result_type: DecimalType = MONEY_TYPE,
) -> Column:
    """Divide and round half away from zero to `result_type`; return null on division by zero.

    Integer division truncates the quotient one digit past the target scale, and that digit
    alone determines the rounding.
    """
    working_scale = result_type.scale + 1
    divisor = nullif(as_column(denominator), lit(0))
    truncated = call_function("div", as_column(numerator) * 10**working_scale, divisor)
    return F.round(
        truncated * lit(Decimal(1).scaleb(-working_scale)), result_type.scale
    ).cast(result_type)


def percent(
    part: Column | str, whole: Column | str, result_type: DecimalType = PERCENT_TYPE
) -> Column:
    return safe_divide(as_column(part) * 100, whole, result_type)


def discount_percent(list_price: Column | str, amount: Column | str) -> Column:
    """Return the percentage discount from `list_price` to `amount`; null if the list price is 0."""
    return percent(as_column(list_price) - as_column(amount), list_price)


def exact_mean(value: Column | str, result_type: DecimalType = MONEY_TYPE) -> Column:
    """Return the mean of a group's non-null values, or null if there are none."""
    return safe_divide(F.sum(value), count(value), result_type)


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum a group's monetary amounts, optionally filtered by `condition`; 0 if there are none."""
    amount = (
        as_column(value) if condition is None else when(condition, as_column(value))
    )
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)
