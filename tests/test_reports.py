"""Test the standard reports' values, types and ordering on a small, hand-verifiable dataset."""

import re
from datetime import date

import pytest

from swapmeet.plans.reports import listings, people, publish, sales
from swapmeet.sources.outputs import read_published
from swapmeet.sources.tables import read_tables
from tests.support import (
    collect_as_text,
    collect_multiset,
    executed_plan,
    frame,
    product,
    purchase,
    review,
    settings,
    user,
    write_data,
)

USERS = [("Ada", "4.8"), ("Ben", "4.7"), ("Cy", "5.0"), ("Dee", "4.9"), ("Ben", "3.0")]

PRODUCTS = [
    (1, "coins", "100", "active"),
    (1, "coins", "100", "active"),
    (2, "coins", "10", "sold"),
    (2, "art", "800", "active"),
    (3, "toys", "50", "archived"),
    (5, "toys", "0", "active"),
    (5, "toys", "0.01", "active"),
]

PURCHASES = [
    (4, 1, 2, "799", "delivered", "2024-01-31 23:59:59", "2024-02-01", "2024-02-03"),
    (1, 3, 1, "100", "delivered", "2024-02-01", "2024-02-01", "2024-02-04"),
    (1, 3, 5, "60", "delivered", "2024-02-03", "2024-02-03", "2024-02-10"),
    (2, 2, 1, "60", "delivered", "2024-02-04", "2024-02-04", "2024-02-10"),
    (3, 1, 2, "60", "delivered", "2024-02-05", "2024-02-05", "2024-02-10"),
    (5, 1, 3, "60", "delivered", "2024-02-06", "2024-02-06", "2024-02-10"),
    (6, 3, 5, "0", "delivered", "2024-02-07", "2024-02-07", "2024-02-10"),
    (2, 3, 1, "90", "paid", "2024-02-08", None, None),
    (4, 3, 2, "700", "paid", "2024-02-09", "2024-02-28 23:59:59", "2024-02-29"),
    (4, 1, 2, "750", "shipped", "2024-02-10", "2024-02-29", None),
    (1, 2, 1, "100", "shipped", "2024-02-11", "2024-02-11", "2024-02-15"),
    (7, 2, 5, "5", "pending", "2024-03-01", None, None),
    (1, 5, 1, "100", "cancelled", "2024-03-01", None, None),
]

REVIEWS = [
    (1, 1, 2, 2, "late", "2024-02-05"),
    (5, 1, 2, 5, "fine", "2024-02-11"),
    (6, 1, 3, 5, "fine", "2024-02-11"),
    (2, 3, 1, 0, None, "2024-02-06"),
    (4, 2, 1, 2, "scratched", "2024-02-12"),
    (3, 3, 3, 3, "self", "2024-02-12"),
]


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    def build_records(factory, columns, rows):
        return [
            factory(key, **dict(zip(columns.split(), row)))
            for key, row in enumerate(rows, 1)
        ]

    purchase_columns = (
        "product_id buyer_id seller_id amount status created_at paid_at delivered_at"
    )
    review_columns = "purchase_id reviewer_id reviewed_id rating comment created_at"
    return write_data(
        tmp_path_factory.mktemp("market"),
        users=build_records(user, "name rating", USERS),
        products=build_records(product, "seller_id category price status", PRODUCTS),
        purchases=build_records(purchase, purchase_columns, PURCHASES),
        reviews=build_records(review, review_columns, REVIEWS),
    )


def test_category_average_includes_sold_listings(spark, market):
    assert collect_as_text(listings.run_above_category_average(spark, market)) == [
        "P1,coins,100.00,Ada,70.00",
        "P2,coins,100.00,Ada,70.00",
    ]


def test_prices_are_compared_with_unrounded_average(spark):
    rows = [
        product(0, price="0.99"),
        *[product(key, price="1") for key in range(1, 30_000)],
    ]
    products_df = frame(spark, "products", rows)
    users_df = frame(spark, "users", [user(1)])
    assert listings.above_category_average(products_df, users_df).count() == 29_999


def test_two_sided_users_require_active_listing_and_any_purchase(spark, market):
    assert collect_as_text(people.run_two_sided_users(spark, market)) == [
        "1,Ada,u1@example.com,4.8,2,4,6",
        "2,Ben,u2@example.com,4.7,1,3,4",
        "5,Ben,u5@example.com,3.0,2,1,3",
    ]


def test_top_sales_break_ties_by_id_and_use_seller_from_purchase(spark, market):
    assert collect_as_text(sales.run_top_sales(spark, market)) == [
        "P4,art,799.00,Ben,Ada,2024-01-31 23:59:59",
        "P1,coins,100.00,Ada,Cy,2024-02-01",
        "P1,coins,60.00,Ben,Cy,2024-02-03",
        "P2,coins,60.00,Ada,Ben,2024-02-04",
        "P3,coins,60.00,Ben,Ada,2024-02-05",
    ]


def test_top_sales_exclude_orphaned_purchases_before_limit(spark):
    orphans = [purchase(key, product_id=99, amount="500") for key in range(10, 500)]
    purchases_df = frame(
        spark, "purchases", [*orphans, purchase(1, amount="7"), purchase(2)]
    )
    products_df = frame(spark, "products", [product(1)])
    users_df = frame(spark, "users", [user(1), user(2)])
    result_df = sales.top_sales(purchases_df, products_df, users_df, n=3)
    assert collect_as_text(result_df.select("sold_price")) == ["10.00", "7.00"]


def test_seller_inventory_separates_sellers_with_same_name(spark, market):
    report_df = listings.run_seller_inventory(spark, market)
    assert [dtype for _, dtype in report_df.dtypes[3:]] == [
        "bigint",
        "decimal(10,2)",
        "decimal(20,2)",
    ]
    assert collect_as_text(report_df) == [
        "1,Ada,4.8,2,100.00,200.00",
        "5,Ben,3.0,2,0.01,0.01",
        "2,Ben,4.7,1,800.00,800.00",
    ]


def test_delivery_backlog_sorts_null_wait_times_first(spark, market):
    assert collect_as_text(
        sales.run_delivery_backlog(spark, market, date(2024, 3, 1))
    ) == [
        "8,P2,Ada,Cy,90.00,,",
        "9,P4,Ben,Cy,700.00,2024-02-28 23:59:59,2",
        "10,P4,Ben,Ada,750.00,2024-02-29,1",
    ]


def test_categories_are_ranked_by_number_of_sales(spark, market):
    assert collect_as_text(sales.run_category_sales(spark, market)) == [
        "coins,6,470.00,78.33,3",
        "art,3,2249.00,749.67,1",
        "toys,2,60.00,30.00,2",
    ]


def test_top_rated_users_include_threshold_rating_and_inactive_users(spark, market):
    assert collect_as_text(people.run_top_rated_user_activity(spark, market)) == [
        "3,Cy,5.0,0,5,2,1.50",
        "4,Dee,4.9,0,0,0,",
        "1,Ada,4.8,2,4,3,4.00",
    ]


def test_discounts_are_ordered_by_percent(spark, market):
    assert collect_as_text(sales.run_discounted_sales(spark, market)) == [
        "P1,100.00,60.00,40.00,Ben,Cy",
        "P2,100.00,60.00,40.00,Ada,Ben",
        "P4,800.00,799.00,0.13,Ben,Ada",
    ]


def test_negative_reviews_include_zero_rating(spark, market):
    assert collect_as_text(people.run_negative_reviews(spark, market)) == [
        "0,,Cy,Ada,P1,2024-02-06",
        "2,scratched,Ben,Ada,P2,2024-02-12",
        "2,late,Ada,Ben,P4,2024-02-05",
    ]


def test_monthly_sales_group_by_order_month(spark, market):
    assert collect_as_text(sales.run_monthly_sales(spark, market)) == [
        "2024-02,10,1980.00,198.00,3,4",
        "2024-01,1,799.00,799.00,1,1",
    ]


@pytest.mark.parametrize(
    "report, pushed",
    [
        (listings.run_above_category_average, "EqualTo(status,active)"),
        (listings.run_seller_inventory, "EqualTo(status,active)"),
        (people.run_two_sided_users, "EqualTo(status,active)"),
        (people.run_top_rated_user_activity, "GreaterThanOrEqual(rating,4.8)"),
        (people.run_negative_reviews, "LessThanOrEqual(rating,2)"),
        (sales.run_delivery_backlog, "IsNull(delivered_at)"),
        (sales.run_discounted_sales, "EqualTo(status,delivered)"),
        (sales.run_category_sales, "In(status, [delivered,paid,shipped])"),
        (sales.run_monthly_sales, "In(status, [delivered,paid,shipped])"),
    ],
)
def test_reports_use_predicate_pushdown_and_column_pruning(
    spark, market, report, pushed
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(report(spark, market))
    assert pushed in plan
    assert not re.search("ReadSchema: .*(description|phone|updated_at)", plan)


def test_republishing_replaces_reports_and_applies_options(spark, market, tmp_path):
    first_totals = collect_multiset(
        publish.run_publish_reports(spark, market, str(tmp_path))
    )
    tables = read_tables(spark, market, "users", "products", "purchases", "reviews")
    options = publish.ReportOptions(
        as_of=sales.DEFAULT_REPORT_DATE, top_sales=1, max_rating=0
    )
    republished = publish.publish_reports(*tables, str(tmp_path), options)
    second_totals = collect_multiset(publish.compute_control_totals(republished))

    assert {report for report, *_ in second_totals - first_totals} == {
        "top_sales",
        "negative_reviews",
    }
    assert read_published(spark, f"{tmp_path}/top_sales").count() == 1
    assert read_published(spark, f"{tmp_path}/monthly_sales").count() == 2


def test_published_user_reports_preserve_null_and_duplicate_keys(spark, tmp_path):
    null_key_user = user(9, rating="5.0") | {"user_id": None}
    user_rows = [user(1, rating="4.9")] * 2 + [
        user(2, name=None, rating=None),
        user(3),
        null_key_user,
    ]
    users_df = frame(spark, "users", user_rows)
    product_rows = [product(1), product(1), product(2, 2, price=None), product(3, None)]
    products_df = frame(spark, "products", product_rows)
    purchase_rows = [
        purchase(key, buyer_id=buyer) for key, buyer in enumerate((1, 3, None))
    ]
    purchases_df = frame(spark, "purchases", purchase_rows)
    reviews_df = frame(spark, "reviews", [])
    published = publish.publish_reports(
        users_df, products_df, purchases_df, reviews_df, str(tmp_path)
    )

    assert collect_as_text(published["two_sided_users"]) == 2 * [
        "1,User 1,u1@example.com,4.9,2,1,3"
    ]
    assert sorted(collect_as_text(published["seller_inventory"])) == [
        *2 * ["1,User 1,4.9,2,10.00,20.00"],
        "2,,,1,,0.00",
    ]
    assert sorted(collect_as_text(published["top_rated_user_activity"])) == [
        ",User 9,5.0,0,0,0,",
        *2 * ["1,User 1,4.9,2,1,0,"],
    ]
