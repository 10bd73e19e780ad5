"""Compare every SQL-expressible job with its reference query on three different datasets."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from swapmeet.cli import find_jobs
from swapmeet.plans.finance import sql as finance
from swapmeet.plans.loading import sql as loading
from swapmeet.plans.market import sql as market
from swapmeet.plans.network import sql as network
from swapmeet.plans.questions import sql as questions
from swapmeet.plans.reports import sql as reports
from swapmeet.plans.upkeep import sql as upkeep
from swapmeet.streaming import sql as streaming
from tests.support import run_duckdb_query, collect_rows

STATEMENTS = {
    "above_category_average": reports.ABOVE_CATEGORY_AVERAGE,
    "two_sided_users": reports.TWO_SIDED_USERS,
    "top_sales": reports.TOP_SALES,
    "seller_inventory": reports.SELLER_INVENTORY,
    "delivery_backlog": reports.DELIVERY_BACKLOG,
    "category_sales": reports.CATEGORY_SALES,
    "top_rated_user_activity": reports.TOP_RATED_USER_ACTIVITY,
    "discounted_sales": reports.DISCOUNTED_SALES,
    "negative_reviews": reports.NEGATIVE_REVIEWS,
    "monthly_sales": reports.MONTHLY_SALES,
    "publish_reports": reports.PUBLISHED_CONTROL_TOTALS,
    "conform_types": loading.TYPED_VALUES,
    "apply_defaults": loading.DEFAULTED_VALUES,
    "assign_keys": loading.ASSIGNED_KEYS,
    "check_lengths": loading.LENGTH_VIOLATIONS,
    "check_not_null": loading.NOT_NULL_VIOLATIONS,
    "check_unique": loading.UNIQUE_VIOLATIONS,
    "check_constraints": loading.CHECK_VIOLATIONS,
    "check_domains": loading.DOMAIN_VIOLATIONS,
    "check_time_order": loading.TIME_ORDER_VIOLATIONS,
    "check_self_dealing": loading.SELF_DEALING_VIOLATIONS,
    "check_foreign_keys": loading.FOREIGN_KEY_VIOLATIONS,
    "feed_quality": loading.DAILY_FEED_QUALITY,
    "resent_batches": loading.DUPLICATE_BATCHES,
    "audit_tables": loading.STORED_VIOLATION_COUNTS,
    "create_tables": loading.TABLE_COLUMNS,
    "append_rows": loading.TABLE_SIZES,
    "export_csv": loading.TABLE_SIZES,
    "load_users": loading.LOADED_USERS,
    "load_products": loading.LOADED_PRODUCTS,
    "load_purchases": loading.LOADED_PURCHASES,
    "load_payments": loading.LOADED_PAYMENTS,
    "load_reviews": loading.LOADED_REVIEWS,
    "load_marketplace": loading.BATCH_LEDGER,
    "load_with_quarantine": loading.LINE_VALIDATION_RESULTS,
    "load_and_report": loading.CATEGORY_SALES_AFTER_LOAD,
    "import_keyed_dumps": loading.DUMP_OUTCOMES,
    "nightly_upkeep": upkeep.NIGHTLY_CHANGES,
    "merge_duplicate_accounts": upkeep.MERGED_ACCOUNTS,
    "archive_closed_deals": upkeep.ARCHIVED_ROWS,
    "merge_listing_changes": upkeep.MERGED_LISTINGS,
    "merge_purchase_status": upkeep.MERGED_PURCHASES,
    "refresh_user_ratings": upkeep.REFRESHED_USER_RATINGS,
    "close_sold_listings": upkeep.CLOSED_LISTINGS,
    "refresh_monthly_sales": upkeep.REFRESHED_MONTHLY_SALES,
    "listing_history": upkeep.LISTING_HISTORY,
    "price_at_purchase": upkeep.PRICE_AT_PURCHASE,
    "month_end_inventory": upkeep.MONTH_END_INVENTORY,
    "deal_facts": finance.PURCHASE_FACTS,
    "payment_reconciliation": finance.PAYMENT_RECONCILIATION,
    "duplicate_payments": finance.DUPLICATE_PAYMENTS,
    "payment_method_performance": finance.PAYMENT_METHOD_PERFORMANCE,
    "seller_ledger": finance.SELLER_LEDGER,
    "consistency_audit": finance.CONSISTENCY_AUDIT,
    "duplicate_orders": finance.DUPLICATE_ORDERS,
    "price_outliers": finance.PRICE_OUTLIERS,
    "seller_concentration": market.SELLER_CONCENTRATION,
    "seller_scorecard": market.SELLER_SCORECARD,
    "delivery_times": market.DELIVERY_TIMES,
    "overdue_deliveries": market.OVERDUE_DELIVERIES,
    "top_sellers_per_category": market.TOP_SELLERS_PER_CATEGORY,
    "purchase_funnel": market.PURCHASE_FUNNEL,
    "listing_sell_through": market.LISTING_SELL_THROUGH,
    "daily_backlog": market.DAILY_BACKLOG,
    "daily_sales_trend": market.DAILY_SALES_TREND,
    "sales_cube": market.SALES_CUBE,
    "buyer_cohorts": market.BUYER_COHORTS,
    "bought_together": market.BOUGHT_TOGETHER,
    "price_change_effect": market.PRICE_CHANGE_EFFECT,
    "circular_trades": network.CIRCULAR_TRADES,
    "trade_components": network.TRADE_COMPONENTS,
    "review_rings": network.REVIEW_RINGS,
    "duplicate_accounts": network.DUPLICATE_ACCOUNTS,
    "stream_delivery_backlog": streaming.BACKLOG_AFTER_EVENTS,
    "stream_listing_history": upkeep.LISTING_HISTORY,
    "stream_monthly_sales": reports.MONTHLY_SALES,
    "stream_status_counts": streaming.HOURLY_STATUS_COUNTS,
    "stream_negative_reviews": reports.NEGATIVE_REVIEW_ALERTS,
    "stream_payment_matching": streaming.MATCHED_PAYMENTS,
    "stream_failed_payment_bursts": streaming.FAILED_PAYMENT_BURSTS,
    "all_purchases": questions.ALL_PURCHASES,
    "price_list": questions.PRICE_LIST,
    "purchase_frequencies": questions.PURCHASE_FREQUENCIES,
    "active_listings": questions.ACTIVE_LISTINGS,
    "extreme_reviews": questions.EXTREME_REVIEWS,
    "all_sales": questions.ALL_SALES,
    "purchases_without_delivery": questions.PURCHASES_WITHOUT_DELIVERY,
    "waiting_purchases": questions.PURCHASES_AWAITING_DELIVERY,
    "listings_with_seller": questions.LISTINGS_WITH_SELLER,
    "payments_in_context": questions.PAYMENT_DETAILS,
    "deal_parties": questions.PURCHASE_PARTIES,
    "purchases_with_reviews": questions.PURCHASES_WITH_REVIEWS,
    "users_with_active_listings": questions.USERS_WITH_ACTIVE_LISTINGS,
    "deals_above_list_price": questions.PURCHASES_ABOVE_LIST_PRICE,
    "listings_with_category_mean": questions.LISTINGS_WITH_CATEGORY_MEAN,
    "deals_above_seller_mean": questions.PURCHASES_ABOVE_SELLER_MEAN,
    "listing_counts": questions.LISTING_COUNTS,
    "users_per_star": questions.USERS_PER_STAR,
    "comments_per_user": questions.COMMENTS_PER_USER,
    "participants_per_status": questions.PARTICIPANTS_PER_STATUS,
    "active_sellers_per_category": questions.ACTIVE_SELLERS_PER_CATEGORY,
    "payment_amounts_per_status": questions.PAYMENT_AMOUNTS_PER_STATUS,
    "mean_score_received": questions.MEAN_SCORE_RECEIVED,
    "repeat_buyers": questions.REPEAT_BUYERS,
    "purchases_by_payment_time": questions.PURCHASES_BY_PAYMENT_TIME,
    "dearest_listings": questions.MOST_EXPENSIVE_LISTINGS,
    "price_gaps": questions.PRICE_GAPS,
    "rounded_prices": questions.ROUNDED_PRICES,
    "earned_amounts": questions.EARNED_AMOUNTS,
    "account_ages": questions.ACCOUNT_AGES,
    "orders_per_day": questions.ORDERS_PER_DAY,
    "days_to_delivery": questions.DAYS_TO_DELIVERY,
    "signups_per_month": questions.SIGNUPS_PER_MONTH,
    "reviews_per_month": questions.REVIEWS_PER_MONTH,
}

ORDERED_JOBS = {
    "above_category_average",
    "two_sided_users",
    "top_sales",
    "seller_inventory",
    "delivery_backlog",
    "category_sales",
    "top_rated_user_activity",
    "discounted_sales",
    "negative_reviews",
    "monthly_sales",
    "purchases_by_payment_time",
    "dearest_listings",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since one job on small inputs leaves most cores idle."""
    jobs = find_jobs()

    def run_job(job, data_dir):
        result_df = jobs[job](spark, data_dir)
        return result_df.columns, collect_rows(result_df)

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["job"], case["data"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS)
@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(request, results, job, data):
    expected = run_duckdb_query(request.getfixturevalue(data), STATEMENTS[job])
    columns, rows = results[job, data].result()

    assert columns == [name for name, *_ in expected.description]
    normalize = list if job in ORDERED_JOBS else Counter
    assert normalize(rows) == normalize(expected.fetchall())
    assert rows or data == "empty_dir"
