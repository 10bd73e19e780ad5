"""Test network jobs that have no exact SQL equivalent. All users and reviews are synthetic."""

from collections import defaultdict

import pytest

from swapmeet.plans.network.fake_reviews import (
    detect_fake_reviews,
    run_detect_fake_reviews,
)
from swapmeet.plans.network.reputation import run_trust_rank
from swapmeet.plans.network.trade import run_collector_communities
from swapmeet.plans.sql import SALES
from tests.support import run_duckdb_query, frame, purchase, review, collect_rows, user


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_trust_rank_matches_twenty_power_iterations(request, spark, data):
    data_dir = request.getfixturevalue(data)
    adjacency = {
        key: set()
        for (key,) in run_duckdb_query(data_dir, "SELECT user_id FROM users").fetchall()
    }
    positive_reviews_sql = (
        "SELECT reviewer_id, reviewed_id FROM reviews WHERE rating >= 4"
    )
    for reviewer, reviewee in run_duckdb_query(
        data_dir, positive_reviews_sql
    ).fetchall():
        if reviewer != reviewee and reviewer in adjacency and reviewee in adjacency:
            adjacency[reviewer].add(reviewee)
    trust = {key: 1 / len(adjacency) for key in adjacency}
    for _ in range(20):
        contributions = defaultdict(float)
        for reviewer, reviewees in adjacency.items():
            for reviewee in reviewees or adjacency:
                contributions[reviewee] += trust[reviewer] / len(reviewees or adjacency)
        trust = {
            key: 0.15 / len(adjacency) + 0.85 * contributions[key] for key in adjacency
        }

    assert sorted(collect_rows(run_trust_rank(spark, data_dir))) == [
        (
            key,
            pytest.approx(trust[key], rel=1e-11),
            sum(key in neighbors for neighbors in adjacency.values()),
        )
        for key in sorted(adjacency)
    ]


def test_communities_have_high_modularity(spark, sample_dir):
    metrics_sql = f"""
        WITH arcs AS (
            SELECT unnest([buyer_id, seller_id]) AS user_id,
                unnest([seller_id, buyer_id]) AS partner
            FROM {SALES}
        ), members AS (
            SELECT own.*, count(partner) AS deals,
                count(*) FILTER (other.community_id = own.community_id) AS inside
            FROM found own LEFT JOIN arcs USING (user_id)
            LEFT JOIN found other ON other.user_id = partner GROUP BY ALL
        ), communities AS (
            SELECT count(*) AS size, sum(inside) / (SELECT count(*) FROM arcs) AS kept,
                sum(deals) / (SELECT count(*) FROM arcs) AS volume,
                bool_and(sales = deals)
                    AND bool_and(deals = 0 OR abs(inside_percent - 100 * inside / deals) < 0.006)
                    AND community_id = min(user_id) AND min(community_size) = count(*) AS consistent
            FROM members GROUP BY community_id
        )
        SELECT sum(kept - volume ** 2), bool_and(consistent),
            sum(size) = (SELECT count(*) FROM users)
        FROM communities
    """
    communities_df = run_collector_communities(spark, sample_dir)
    modularity, is_consistent, is_complete = run_duckdb_query(
        sample_dir, metrics_sql, found=communities_df
    ).fetchall()[0]
    assert modularity > 0.38
    assert is_consistent and is_complete


def test_market_without_sales_has_no_communities(spark, empty_dir):
    assert run_collector_communities(spark, empty_dir).isEmpty()


def test_fake_reviews_rank_above_all_genuine_reviews(spark):
    genuine_pairs = [(buyer, seller) for buyer in range(10, 30) for seller in (1, 2, 3)]
    ring_pairs = [(50, 51), (51, 52), (52, 50)] * 3
    purchases = [
        purchase(key, 1, *pair, created_at="2024-03-01", delivered_at="2024-03-04")
        for key, pair in enumerate(genuine_pairs + ring_pairs)
    ]
    reviews = [
        review(key, key, *pair, comment="Fine", created_at="2024-03-05")
        for key, pair in enumerate(genuine_pairs + ring_pairs)
    ]
    copied_text = "The very best seller that I have ever met"
    reviews += [
        review(100, 0, 1, 1, created_at="2024-03-05"),
        review(101, 0, 77, 1, comment=copied_text, created_at="2024-03-05"),
        review(
            102, 1, 77, 2, comment=copied_text.upper() + "!", created_at="2024-03-05"
        ),
        review(103, 2, 3, 10, created_at="2024-02-01"),
        *[
            review(key, 0, key, 1, comment=f"{copied_text} here", rating=4)
            for key in (104, 105)
        ],
    ]
    ranked_df = detect_fake_reviews(
        frame(spark, "reviews", reviews),
        frame(spark, "purchases", purchases),
        frame(spark, "users", [user(key) for key in range(60)]),
    )
    signals = dict(
        collect_rows(ranked_df.orderBy("position").select("review_id", "signals"))
    )

    assert list(signals)[-len(genuine_pairs) :] == list(range(len(genuine_pairs)))
    assert signals[len(genuine_pairs)] == "closed_circle,main_partner,extreme_score"
    assert signals[102] == "outsider,copied_text,extreme_score"
    assert signals[104] == signals[105] == "outsider,before_purchase,chorus"


def test_every_review_is_ranked_once(spark, awkward_dir):
    ranked_rows = sorted(collect_rows(run_detect_fake_reviews(spark, awkward_dir)))
    review_ids = run_duckdb_query(
        awkward_dir, "SELECT review_id FROM reviews ORDER BY 1"
    ).fetchall()
    scores = [row[5] for row in ranked_rows]

    assert [row[0] for row in ranked_rows] == list(range(1, len(review_ids) + 1))
    assert sorted(row[1:2] for row in ranked_rows) == review_ids
    assert scores == sorted(scores, reverse=True) and 0 < scores[-1] < scores[0] < 1
