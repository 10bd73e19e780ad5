"""Test models for holdout accuracy, edge-case handling and target leakage."""

import math
import random
from collections import defaultdict
from datetime import date
from functools import partial
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from swapmeet.plans.models import orders, recommend, segments, series, texts
from swapmeet.plans.sql import IS_SALE, SALES_WITH_LISTINGS, SALES
from swapmeet.session import run_in_parallel
from swapmeet.sources.outputs import read_published
from swapmeet.sources.scratch import materialize
from swapmeet.sources.tables import read_stored_tables
from tests.support import (
    run_duckdb_query,
    frame,
    product,
    purchase,
    review,
    collect_rows,
    user,
)

CUTOFF = "'2024-07-01'"

# Each entry is (model job, query for the keys it must score, bounds of its last column).
SCORED_ROWS = [
    (
        texts.run_suggest_listing_price,
        f"SELECT product_id FROM products WHERE created_at >= {CUTOFF}",
        (0.009, 1e8),
    ),
    (
        texts.run_suggest_listing_category,
        f"SELECT product_id FROM products WHERE created_at >= {CUTOFF}",
        (0, 1),
    ),
    (
        texts.run_score_review_comments,
        f"SELECT review_id FROM reviews WHERE created_at >= {CUTOFF} AND trim(comment, ' ') != ''",
        (0, 1),
    ),
    (
        orders.run_predict_cancellation,
        f"SELECT purchase_id FROM purchases WHERE created_at >= {CUTOFF}",
        (0, 1),
    ),
    (
        orders.run_predict_delivery_days,
        f"SELECT purchase_id FROM purchases WHERE paid_at >= {CUTOFF} AND {IS_SALE}",
        (0, 1000),
    ),
    (segments.run_segment_users, "SELECT user_id FROM users", (0, 4)),
    (
        series.run_forecast_category_sales,
        f"""SELECT category FROM range(28),
            (SELECT DISTINCT category FROM {SALES_WITH_LISTINGS} WHERE created_at < '2024-12-01')""",
        (0, 1000),
    ),
]


def compute_auc(rows):
    """Compute ROC AUC: the probability that a positive outscores a negative, with ties as 0.5."""
    positives, negatives = (
        np.sort([score for _, label, score in rows if label == target])
        for target in (1, 0)
    )
    ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return ranks.sum() / (2 * len(positives) * len(negatives))


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_every_row_gets_one_prediction_within_bounds(request, spark, data):
    data_dir = request.getfixturevalue(data)

    def check_predictions(job, keys_sql, bounds):
        rows = collect_rows(job(spark, data_dir))
        assert sorted(row[:1] for row in rows) == sorted(
            run_duckdb_query(data_dir, keys_sql).fetchall()
        ), job
        assert all(bounds[0] <= row[-1] <= bounds[1] for row in rows), job

    run_in_parallel(spark, [partial(check_predictions, *case) for case in SCORED_ROWS])


def test_predictions_have_no_target_leakage(spark, awkward_dir):
    def collect_predictions(users, products, purchases, reviews, **_):
        listings = tables["products"]
        start = date(2024, 7, 1)
        jobs = [
            lambda: texts.suggest_listing_price(products).drop("price"),
            lambda: texts.suggest_listing_category(products).drop("category"),
            lambda: texts.score_review_comments(reviews).drop("is_negative"),
            lambda: orders.predict_cancellation(purchases, listings, users).drop(
                "cancelled"
            ),
            lambda: recommend.recommend_sellers(purchases),
            lambda: series.forecast_category_sales(purchases, listings, start).drop(
                "actual_sales"
            ),
        ]
        results = run_in_parallel(
            spark, [partial(lambda job: collect_rows(job()), job) for job in jobs]
        )
        return {
            (n, *row[:-1]): row[-1] for n, rows in enumerate(results) for row in rows
        }

    def overwrite_holdout(table_name, **values):
        is_holdout = expr(f"created_at >= {CUTOFF}")
        return tables[table_name].withColumns(
            {
                name: when(is_holdout, value).otherwise(col(name))
                for name, value in values.items()
            }
        )

    tables = read_stored_tables(spark, awkward_dir)
    perturbed_predictions = collect_predictions(
        tables["users"],
        overwrite_holdout("products", price=1),
        overwrite_holdout(
            "purchases", status="cancelled", paid_at=None, delivered_at=None
        ),
        overwrite_holdout("reviews", rating=1),
    )
    assert perturbed_predictions == pytest.approx(
        collect_predictions(**tables), rel=1e-6
    )


@pytest.mark.parametrize("earlier_rows", [0, 1])
def test_models_handle_zero_or_one_training_row(spark, earlier_rows):
    days = ["2024-08-01", "2024-01-01"][: 1 + earlier_rows]
    timestamps = [
        {"created_at": day, "paid_at": day, "delivered_at": f"{day} 12:00"}
        for day in days
    ]
    products = frame(
        spark, "products", [product(n, **ts) for n, ts in enumerate(timestamps)]
    )
    purchases = frame(
        spark,
        "purchases",
        [purchase(n, 9 * n, **ts) for n, ts in enumerate(timestamps)],
    )
    reviews = frame(
        spark,
        "reviews",
        [review(n, comment="!", **ts) for n, ts in enumerate(timestamps)],
    )
    users = frame(spark, "users", [user(1)])

    def get_prediction(df):
        (row,) = collect_rows(df)
        return row[-1]

    price, confidence, days = (10, 1, 0.5) if earlier_rows else (None, None, None)
    assert get_prediction(texts.suggest_listing_price(products)) == pytest.approx(price)
    assert get_prediction(texts.suggest_listing_category(products)) == pytest.approx(
        confidence
    )
    assert get_prediction(
        orders.predict_delivery_days(purchases, products)
    ) == pytest.approx(days)
    assert get_prediction(texts.score_review_comments(reviews)) == 0
    assert get_prediction(orders.predict_cancellation(purchases, products, users)) == 0


def test_suggested_prices_beat_category_median_baseline(spark, sample_dir):
    mae_sql = f"""
        SELECT avg(abs(ln(suggested_price / price))), avg(abs(ln(typical / price)))
        FROM found JOIN (SELECT product_id, category FROM products) USING (product_id)
        JOIN (
            SELECT category, median(price) AS typical FROM products
            WHERE price > 0 AND created_at < {CUTOFF} GROUP BY category
        ) USING (category)
        WHERE price > 0
    """
    predictions_df = texts.run_suggest_listing_price(spark, sample_dir)
    model_mae, baseline_mae = run_duckdb_query(
        sample_dir, mae_sql, found=predictions_df
    ).fetchall()[0]
    assert model_mae <= 0.8 * baseline_mae


def test_suggested_prices_are_independent_of_partitioning(spark, sample_dir):
    products = read_stored_tables(spark, sample_dir)["products"]
    original_prices, repartitioned_prices = (
        dict(collect_rows(texts.suggest_listing_price(df).drop("price")))
        for df in (products, materialize(products.repartition(3)))
    )
    assert original_prices == pytest.approx(repartitioned_prices, rel=1e-6)


def test_suggested_categories_meet_accuracy_threshold(spark, sample_dir):
    rows = collect_rows(texts.run_suggest_listing_category(spark, sample_dir))
    assert np.mean([actual == suggested for _, actual, suggested, _ in rows]) >= 0.7


def test_review_comment_scores_meet_auc_threshold(spark, sample_dir):
    assert (
        compute_auc(collect_rows(texts.run_score_review_comments(spark, sample_dir)))
        >= 0.8
    )


def test_cancellation_scores_meet_auc_threshold(spark, sample_dir):
    assert (
        compute_auc(collect_rows(orders.run_predict_cancellation(spark, sample_dir)))
        >= 0.6
    )


def test_delivery_predictions_beat_global_median_baseline(spark, sample_dir):
    mae_sql = f"""
        SELECT avg(abs(predicted_days - actual_days)), avg(abs(typical - actual_days))
        FROM found, (
            SELECT median(epoch(delivered_at - paid_at)) / 86400 AS typical FROM purchases
            WHERE status = 'delivered' AND delivered_at >= paid_at AND delivered_at < {CUTOFF}
        )
    """
    predictions_df = orders.run_predict_delivery_days(spark, sample_dir)
    model_mae, baseline_mae = run_duckdb_query(
        sample_dir, mae_sql, found=predictions_df
    ).fetchall()[0]
    assert model_mae <= 0.85 * baseline_mae


def test_forecast_beats_weekly_seasonal_naive_baseline(spark, sample_dir):
    mae_sql = f"""
        SELECT avg(abs(forecast_sales - actual_sales)), avg(abs(actual_sales - (
            SELECT count(*) FROM {SALES_WITH_LISTINGS} s
            WHERE s.category = found.category AND dayofweek(created_at) = dayofweek(day)
                AND created_at::DATE BETWEEN '2024-11-24' AND '2024-11-30'
        )))
        FROM found
    """
    forecast_df = series.run_forecast_category_sales(spark, sample_dir)
    model_mae, baseline_mae = run_duckdb_query(
        sample_dir, mae_sql, found=forecast_df
    ).fetchall()[0]
    assert model_mae < baseline_mae


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_recommendations_are_complete_novel_and_meet_popularity_baseline(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    pairs_sql = (
        f"SELECT DISTINCT buyer_id, seller_id, created_at < {CUTOFF} FROM {SALES}"
    )
    seen_sellers = defaultdict(set)
    buyer_counts = defaultdict(int)
    holdout_pairs = set()
    for buyer, seller, is_training in run_duckdb_query(data_dir, pairs_sql).fetchall():
        if is_training:
            seen_sellers[buyer].add(seller)
            buyer_counts[seller] += 1
        else:
            holdout_pairs.add((buyer, seller))
    popular_sellers = sorted(
        buyer_counts, key=lambda seller: (-buyer_counts[seller], seller)
    )
    recommendations = defaultdict(list)
    for buyer, *recommendation in sorted(
        collect_rows(recommend.run_recommend_sellers(spark, data_dir))
    ):
        recommendations[buyer].append(recommendation)

    assert set(recommendations) <= set(seen_sellers)
    hits = baseline_hits = 0
    for buyer, sellers in seen_sellers.items():
        candidates = [
            seller
            for seller in popular_sellers
            if seller not in sellers and seller != buyer
        ]
        ranks, recommended_sellers, scores = (
            zip(*recommendations[buyer]) if recommendations[buyer] else ((), (), ())
        )
        assert list(ranks) == list(range(1, min(10, len(candidates)) + 1))
        assert len(set(recommended_sellers) & set(candidates)) == len(
            recommended_sellers
        )
        assert list(scores) == sorted(scores, reverse=True)
        hits += sum((buyer, seller) in holdout_pairs for seller in recommended_sellers)
        baseline_hits += sum(
            (buyer, seller) in holdout_pairs for seller in candidates[:10]
        )
    if data == "sample_dir":
        assert hits >= baseline_hits


def test_segments_are_compact_and_centroids_are_published(spark, sample_dir, tmp_path):
    rows = np.array(
        collect_rows(segments.run_segment_users(spark, sample_dir, str(tmp_path)))
    )
    features = np.log1p(rows[:, 1:5])
    labels = rows[:, 5]
    published = np.array(
        sorted(collect_rows(read_published(spark, f"{tmp_path}/segment_centres")))
    )
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert list(published[:, 1]) == list(np.bincount(labels))
    assert published[:, 2:] == pytest.approx(centroids)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert distances[range(len(rows)), labels].sum() <= 0.35 * features.var(
        axis=0
    ).sum() * len(rows)


def test_price_index_matches_least_squares_fit_over_connected_months(spark):
    rng = random.Random(0)
    sales = [
        (rng.randrange(12), rng.randrange(1, 8), rng.randrange(-1, 90))
        for _ in range(150)
    ]
    sales += [(12, 10, 5), (12, 11, 9), (99, 1, 5), (99, 2, 500)]
    design_matrix, log_returns = [], []
    for listing_id in range(12):
        listing_sales = [
            (month, amount)
            for key, month, amount in sales
            if key == listing_id and amount > 0
        ]
        for (prev_month, prev_price), (next_month, next_price) in pairwise(
            sorted(listing_sales, key=lambda sale: sale[0])
        ):
            if prev_month != next_month:
                design_matrix.append(
                    np.eye(7)[next_month - 1] - np.eye(7)[prev_month - 1]
                )
                log_returns.append(math.log(next_price / prev_price))
    log_levels = [0, *np.linalg.lstsq(np.array(design_matrix)[:, 1:], log_returns)[0]]

    rows = [
        purchase(key, listing_id, amount=amount, created_at=f"2024-{month:02d}-01")
        for key, (listing_id, month, amount) in enumerate(sales)
    ]
    products = frame(spark, "products", [product(key) for key in range(13)])
    index_df = series.compute_repeat_sales_index(
        frame(spark, "purchases", rows), products
    )
    assert sorted(collect_rows(index_df)) == [
        ("coins", f"2024-0{month}", pytest.approx(100 * math.exp(log_level)), num_pairs)
        for month, log_level, num_pairs in zip(
            range(1, 8), log_levels, np.abs(design_matrix).sum(axis=0)
        )
    ]


def test_rare_token_in_large_vocabulary_affects_suggestions(spark):
    listings = [product(n, title=f"word{n % 2000}") for n in range(8000)]
    listings += [
        product(-n, title="zlato", price="900", category="art") for n in (1, 2, 3)
    ]
    listings += [product(9000, title="zlato", created_at="2024-08-01")]
    listings += [product(9001, title="unseen", created_at="2024-08-01")]
    products = frame(spark, "products", listings)
    single_category_df = products.withColumn("category", lit("coins"))
    prices = dict(
        collect_rows(texts.suggest_listing_price(single_category_df).drop("price"))
    )
    coins_confidence = {
        key: score
        for key, *_, score in collect_rows(texts.suggest_listing_category(products))
    }
    assert prices[9000] > 1.5 * prices[9001]
    assert 1 - coins_confidence[9000] > 10 * (1 - coins_confidence[9001])
