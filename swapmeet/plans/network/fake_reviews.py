"""Rank reviews by how likely they are to be fake.

There is no labelled data to train a model on, so each fraud signal has a manually set log-odds
weight. Every review lists the signals it triggered so that a moderator can assess it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from swapmeet.functions.columns import matching_values, union_by_name
from swapmeet.functions.dates import fractional_days_between
from swapmeet.functions.statuses import BEST_RATING, is_sale
from swapmeet.functions.text import words
from swapmeet.operators.joins import prepare_for_skew_join
from swapmeet.operators.scans import running_count, scan
from swapmeet.session import run_in_parallel
from swapmeet.sources.scratch import materialize
from swapmeet.sources.tables import read_tables

# Baseline log-odds for a review with no signals, and the log-odds each signal adds.
BASE_LOG_ODDS = -5.0
SIGNAL_WEIGHTS = {
    "self_review": 6.0,
    "closed_circle": 4.5,
    "outsider": 4.0,
    "before_purchase": 4.0,
    "chorus": 2.5,
    "sent_twice": 2.0,
    "praise_without_delivery": 2.0,
    "main_partner": 1.5,
    "copied_text": 1.5,
    "mutual_trade": 1.0,
    "new_account": 1.0,
    "extreme_score": 0.5,
}

# A user is in a closed trading group if they have few partners and trade with them repeatedly.
CIRCLE_PARTNERS = 8
CIRCLE_SALES_PER_PARTNER = 2

# Minimum word count for duplicate text detection; shorter comments often match by chance.
COPIED_WORDS = 6


def detect_fake_reviews(
    reviews: DataFrame,
    purchases: DataFrame,
    users: DataFrame,
    weights: Mapping[str, float] = SIGNAL_WEIGHTS,
) -> DataFrame:
    """Return each review with its `suspicion` score (0 to 1), rank (`position`) and `signals`."""
    enabled_signals = {
        name: signal
        for name, signal in _build_fraud_signals().items()
        if name in weights
    }
    log_odds = sum(
        (
            when(signal, weights[name]).otherwise(0.0)
            for name, signal in enabled_signals.items()
        ),
        lit(BASE_LOG_ODDS),
    )
    triggered_names = matching_values(
        (signal, lit(name)) for name, signal in enabled_signals.items()
    )
    scored = _build_review_features(reviews, purchases, users).select(
        "review_id",
        "reviewer_id",
        "reviewed_id",
        "rating",
        (1 / (1 + exp(-log_odds))).alias("suspicion"),
        array_join(triggered_names, ",").alias("signals"),
    )
    with_sort_key = materialize(scored).withColumn("descending", -col("suspicion"))
    ranked = scan(
        with_sort_key, [], ["descending", "review_id"], position=running_count()
    )
    return ranked.select("position", *scored.columns)


def _build_fraud_signals() -> dict[str, Column]:
    reviewer = col("reviewer_id")
    reviewed = col("reviewed_id")
    parties = (col("deal.buyer_id"), col("deal.seller_id"))
    written_at = col("created_at")
    rating = col("rating")
    was_delivered = col("deal.is_sale") & (col("deal.delivered_at") <= written_at)
    pair_sales = col("pair_sales")
    return {
        "self_review": reviewer == reviewed,
        "closed_circle": col("reviewer.in_circle")
        & col("reviewed.in_circle")
        & (pair_sales > 0),
        "outsider": ~(reviewer.isin(*parties) & reviewed.isin(*parties)).eqNullSafe(
            True
        ),
        "before_purchase": written_at < col("deal.created_at"),
        "sent_twice": col("review_id") > col("first_on_deal"),
        "praise_without_delivery": (rating >= BEST_RATING)
        & ~was_delivered.eqNullSafe(True),
        "main_partner": (pair_sales >= 3)
        & (pair_sales * 4 >= greatest("reviewer.sales", "reviewed.sales")),
        "copied_text": col("review_id") > col("first_with_text"),
        "chorus": col("chorus"),
        "mutual_trade": col("mutual"),
        "new_account": fractional_days_between(
            "reviewer.joined_at", written_at
        ).between(0, 3),
        "extreme_score": ~rating.between(2, BEST_RATING - 1),
    }


def _build_review_features(
    reviews: DataFrame, purchases: DataFrame, users: DataFrame
) -> DataFrame:
    """Enrich each review with its purchase, duplicate markers and both users' trading activity."""
    tokens = words("comment")
    text_hash = when(size(tokens) >= COPIED_WORDS, xxhash64(tokens))
    hashed_reviews, pairs = run_in_parallel(
        reviews.sparkSession,
        [
            lambda: materialize(reviews.withColumn("text", text_hash).drop("comment")),
            lambda: materialize(_aggregate_trading_pairs(purchases)),
        ],
    )
    profiles = materialize(_build_user_profiles(pairs, users))
    purchase_struct = struct(
        "buyer_id",
        "seller_id",
        "created_at",
        "delivered_at",
        is_sale().alias("is_sale"),
    )
    purchase_keys = ["purchase_id", "reviewer_id", "reviewed_id"]
    text_keys = ["reviewer_id", "text"]
    return (
        hashed_reviews.join(
            _get_first_duplicates(hashed_reviews, purchase_keys, "first_on_deal"),
            purchase_keys,
            "left",
        )
        .join(
            _get_first_duplicates(hashed_reviews, text_keys, "first_with_text"),
            text_keys,
            "left",
        )
        .join(
            _find_coordinated_reviews(hashed_reviews), ["reviewed_id", "text"], "left"
        )
        .withColumns(_canonical_user_pair("reviewer_id", "reviewed_id"))
        .join(pairs, ["one", "other"], "left")
        .join(
            purchases.select("purchase_id", purchase_struct.alias("deal")),
            "purchase_id",
            "left",
        )
        .join(profiles.toDF("reviewer_id", "reviewer"), "reviewer_id", "left")
        .join(profiles.toDF("reviewed_id", "reviewed"), "reviewed_id", "left")
    )


def _canonical_user_pair(user_col: str, partner_col: str) -> dict[str, Column]:
    return {
        "one": least(user_col, partner_col),
        "other": greatest(user_col, partner_col),
    }


def _aggregate_trading_pairs(purchases: DataFrame) -> DataFrame:
    """Count sales per unordered user pair and flag pairs that traded in both directions."""
    return (
        purchases.filter(is_sale() & (col("buyer_id") != col("seller_id")))
        .withColumns(_canonical_user_pair("buyer_id", "seller_id"))
        .groupBy("one", "other")
        .agg(
            count("*").alias("pair_sales"),
            (F.min("buyer_id") < F.max("buyer_id")).alias("mutual"),
        )
    )


def _build_user_profiles(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Build a per-user struct of `sales`, `in_circle` (closed trading group) and `joined_at`."""
    user_pair_sales = pairs.select(
        explode(array("one", "other")).alias("user_id"), "pair_sales"
    )
    partner_count = count("pair_sales")
    sale_count = F.sum("pair_sales")
    in_closed_group = (partner_count <= CIRCLE_PARTNERS) & (
        sale_count >= partner_count * CIRCLE_SALES_PER_PARTNER
    )
    profile = struct(
        sale_count.alias("sales"),
        in_closed_group.alias("in_circle"),
        F.min("created_at").alias("joined_at"),
    )
    return (
        union_by_name([user_pair_sales, users])
        .groupBy("user_id")
        .agg(profile.alias("person"))
    )


def _find_coordinated_reviews(reviews: DataFrame) -> DataFrame:
    """Find identical review texts posted by multiple accounts about the same user.

    Generic phrases are spread across many users, so to exclude them, more than half of a text's
    occurrences must target that user.
    """
    has_multiple_reviewers = F.min("reviewer_id") < F.max("reviewer_id")
    per_target = reviews.dropna(subset="text").groupBy("text", "reviewed_id")
    per_target = per_target.agg(
        count("*").alias("uses"), has_multiple_reviewers.alias("chorus")
    )
    top_target = F.max(struct("uses", "reviewed_id", "chorus")).alias("main")
    text_stats = per_target.groupBy("text").agg(
        top_target, F.sum("uses").alias("all_uses")
    )
    coordinated = text_stats.filter("main.chorus AND 2 * main.uses > all_uses")
    return prepare_for_skew_join(
        coordinated.select("text", "main.reviewed_id", "main.chorus")
    )


def _get_first_duplicates(
    reviews: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    groups = reviews.groupBy(*keys).agg(
        F.min("review_id").alias(output_col), count("*").alias("size")
    )
    return prepare_for_skew_join(groups.filter(col("size") > 1).drop("size"))


def run_detect_fake_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reviews by how likely they are to be fake, using text, timing and trade signals."""
    return detect_fake_reviews(
        *read_tables(spark, data_dir, "reviews", "purchases", "users")
    )
