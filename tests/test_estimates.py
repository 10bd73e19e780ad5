"""Compare sketch-based estimates with exact results."""

import pytest
from pyspark.sql.functions import col, floor, lit, when

from swapmeet.plans.estimates import sketches
from swapmeet.plans.sql import SALES_WITH_LISTINGS, SALES
from tests.support import run_duckdb_query, frame, product, collect_rows


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_sales_reach_is_within_tolerance_for_every_period(spark, data_dir):
    mismatch_query = f"""
        WITH exact AS (
            SELECT category, period, count(*) AS sales,
                count(DISTINCT buyer_id) AS buyers, count(DISTINCT seller_id) AS sellers
            FROM (
                SELECT *, unnest([strftime(created_at, '%Y-%m'), year(created_at)::VARCHAR, 'ALL'])
                    AS period
                FROM {SALES_WITH_LISTINGS}
            )
            GROUP BY 1, 2
        )
        FROM exact FULL JOIN found USING (category, period)
        WHERE sales IS DISTINCT FROM total_sales
            OR abs(approx_buyers - buyers) > greatest(0.05 * buyers, 2)
            OR abs(approx_sellers - sellers) > greatest(0.05 * sellers, 2)
    """
    estimates_df = sketches.run_approx_sales_reach(spark, data_dir)
    assert (
        run_duckdb_query(data_dir, mismatch_query, found=estimates_df).fetchall() == []
    )


def test_price_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    query = f"SELECT category, condition, list_sort(list(amount)) FROM {SALES_WITH_LISTINGS} GROUP BY ALL"
    amounts_by_group = {
        row[:2]: row[2] for row in run_duckdb_query(data_dir, query).fetchall()
    }
    actual = collect_rows(sketches.run_approx_price_quantiles(spark, data_dir))

    assert {row[:2]: row[2] for row in actual} == {
        key: len(amounts_by_group[key]) for key in amounts_by_group
    }
    for category, condition, n, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(sketches.PRICE_QUANTILES.values(), estimates):
            ranks = [
                i
                for i, x in enumerate(amounts_by_group[category, condition], 1)
                if x == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.005 * n + 1


def test_busiest_sellers_are_all_found_with_counts_within_tolerance(spark, data_dir):
    mismatch_query = f"""
        WITH exact AS (
            SELECT *, sum(sales) OVER (PARTITION BY month) AS market FROM (
                SELECT strftime(created_at, '%Y-%m') AS month, seller_id, count(*) AS sales
                FROM {SALES} GROUP BY 1, 2
            )
        )
        FROM exact FULL JOIN found USING (month, seller_id)
        WHERE if(approx_sales IS NULL, sales >= 0.01 * market,
            market IS DISTINCT FROM month_sales OR sales < 0.005 * market
                OR abs(approx_sales - sales) > 0.005 * market)
    """
    estimates_df = sketches.run_approx_busiest_sellers(spark, data_dir)
    assert (
        run_duckdb_query(data_dir, mismatch_query, found=estimates_df).fetchall() == []
    )


def test_category_overlap_is_within_tolerance_for_every_pair(spark, data_dir):
    query = f"SELECT category, list(buyer_id) FROM {SALES_WITH_LISTINGS} GROUP BY ALL"
    buyers = {
        category: set(ids)
        for category, ids in run_duckdb_query(data_dir, query).fetchall()
    }
    actual = collect_rows(sketches.run_approx_category_overlap(spark, data_dir))

    pairs = [(a, b) for a in buyers for b in buyers if a < b]
    assert sorted(row[:2] for row in actual) == sorted(pairs)
    for a, b, intersection_size, union_size in actual:
        tolerance = max(0.05 * len(buyers[a] | buyers[b]), 2)
        assert intersection_size == pytest.approx(
            len(buyers[a] & buyers[b]), abs=tolerance
        )
        assert union_size == pytest.approx(len(buyers[a] | buyers[b]), abs=tolerance)


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    purchases = spark.range(600_000).select(
        (row_id % 2).alias("product_id"),
        (floor(row_id / 2) + row_id % 2 * 200_000).alias("buyer_id"),
        when(row_id % 100 == 0, -1)
        .when(row_id % 210 == 1, -2)
        .otherwise(row_id)
        .alias("seller_id"),
        lit("paid").alias("status"),
        lit("2024-01-01").cast("timestamp_ntz").alias("created_at"),
    )
    products = frame(spark, "products", [product(0, category="art"), product(1)])

    assert collect_rows(sketches.approx_busiest_sellers(purchases)) == [
        ("2024-01", -1, 600_000, pytest.approx(6_000, abs=600))
    ]
    assert collect_rows(sketches.approx_category_overlap(purchases, products)) == [
        (
            "art",
            "coins",
            pytest.approx(100_000, rel=0.05),
            pytest.approx(500_000, rel=0.05),
        )
    ]
