"""Test market analyses on small inputs with hand-computed results."""

from datetime import date

from swapmeet.plans.market.prices import price_change_effect
from swapmeet.plans.market.sellers import overdue_deliveries
from tests.support import collect_as_text, change, frame, product, purchase


def test_single_delivery_sets_overdue_threshold(spark):
    purchases = [
        purchase(1, paid_at="2024-01-01", delivered_at="2024-01-02"),
        purchase(2, status="paid", paid_at="2024-02-01"),
        purchase(3, status="paid", paid_at="2024-02-02"),
    ]
    overdue_df = overdue_deliveries(
        frame(spark, "purchases", purchases), date(2024, 2, 3)
    )
    assert collect_as_text(overdue_df) == ["2,1,10.00,2024-02-01,172800,86400,1"]


def test_price_change_effect_normalizes_new_listing_by_days_on_sale(spark):
    sales = [purchase(day, created_at=f"2024-01-{day:02d}") for day in range(1, 31)]
    price_cut = change(1, "2024-01-03", product_id=1, price="5")
    effect_df = price_change_effect(
        frame(spark, "products", [product(1)]),
        frame(spark, "purchases", sales),
        frame(spark, "product_changes", [price_cut]),
    )
    assert collect_as_text(effect_df) == ["coins,cut,1,2,14,600.00,2,14,100.00,100.00"]
