"""SQL fragments shared by the DuckDB reference queries that the jobs are tested against.

The queries are deliberately unoptimized, using full-partition windows and joining before
aggregating, so that they independently verify the jobs' optimizations.
"""

from __future__ import annotations

IS_SALE = "status IN ('paid', 'shipped', 'delivered')"
AWAITS_DELIVERY = "(status = 'paid' OR (status = 'shipped' AND delivered_at IS NULL))"

SALES = f"(SELECT * FROM purchases WHERE {IS_SALE})"
SALES_WITH_LISTINGS = f"""(
    SELECT s.*, l.category, l.condition FROM {SALES} s JOIN products l USING (product_id)
)"""


def month(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m')"


def total(expr: str, predicate: str = "true") -> str:
    return f"coalesce(sum({expr}) FILTER ({predicate}), 0)::DECIMAL(20,2)"


def ratio(numerator: str, denominator: str, precision: int = 10, scale: int = 2) -> str:
    """Build a quotient rounded half away from zero, in integer cents as DuckDB divides in doubles."""
    num_cents, den_cents = (
        f"(({expr})::DECIMAL(30,2) * 100)::HUGEINT" for expr in (numerator, denominator)
    )
    unscaled = f"(2 * {10**scale} * abs({num_cents}) + abs({den_cents})) // nullif(2 * abs({den_cents}), 0)"
    signed = f"(sign({num_cents}) * sign({den_cents}) * ({unscaled}))::DECIMAL(30,0)"
    return f"({signed} * {10**-scale})::DECIMAL({precision},{scale})"


def mean(expr: str, precision: int = 10, scale: int = 2) -> str:
    return ratio(f"sum({expr})", f"count({expr})", precision, scale)


def percent(numerator: str, denominator: str, precision: int = 18) -> str:
    return ratio(f"100 * ({numerator})", denominator, precision)
