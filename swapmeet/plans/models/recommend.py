"""Seller recommendations using collaborative filtering over buyer peer groups.

Each buyer is assigned a signature seller: the one with the highest discounted TF-IDF, meaning the
buyer purchases from it often while most buyers do not. Buyers with the same signature form a peer
group. A seller's score for a buyer is the number of peers who bought from it, plus the expected
number among PRIOR_BUYERS average buyers. This popularity prior dominates in small groups.

Every buyer belongs to one group, so the model is a single aggregation of buyer-seller
interactions. It needs no self-join to pair buyers, or to pair the sellers of one buyer.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    log,
    max_by,
    sequence,
    struct,
)

from swapmeet.functions.columns import union_by_name
from swapmeet.functions.dates import start_of_day
from swapmeet.functions.statuses import is_sale
from swapmeet.operators.joins import broadcast_by_count, force_shuffle_join
from swapmeet.operators.ranking import top_n_per_group
from swapmeet.operators.scans import running_count, scan
from swapmeet.plans.models import DEFAULT_CUTOFF
from swapmeet.session import shuffle_partitions
from swapmeet.sources.scratch import materialize
from swapmeet.sources.tables import read_table

# Smoothing: signals supported by fewer buyers than this are mostly noise and are down-weighted.
PRIOR_BUYERS = 50

_PLACES_PER_TASK = 4_096


def recommend_sellers(
    purchases: DataFrame, cutoff: date = DEFAULT_CUTOFF, n: int = 10
) -> DataFrame:
    """For each buyer active before `cutoff`, return the top `n` sellers they have not bought from.

    The ranking is exact over all sellers. A seller with no peer purchases is scored on popularity
    alone, so the best candidates are near the top of either the peer group or the global ranking.
    """
    interactions = materialize(
        purchases.filter(is_sale() & (col("created_at") < start_of_day(cutoff)))
        .groupBy("buyer_id", "seller_id")
        .agg(count("*").alias("sales"))
    )
    total_buyers = interactions.agg(count_distinct("buyer_id")).scalar()
    seller_stats = materialize(
        interactions.groupBy("seller_id")
        .agg(count("*").alias("buyers"))
        .withColumn("share", col("buyers") / total_buyers)
    )
    popularity = broadcast_by_count(seller_stats)
    buyer_profiles = materialize(_build_buyer_profiles(interactions, popularity))
    peer_votes = materialize(
        interactions.join(broadcast_by_count(buyer_profiles), "buyer_id")
        .groupBy("signature", "seller_id")
        .agg(count("*").alias("votes"))
        .join(popularity, "seller_id")
    )

    prior_votes = PRIOR_BUYERS * col("share")
    ranks = _generate_candidate_ranks(buyer_profiles, n)
    candidate_pool = union_by_name(
        [
            _get_candidate_sellers(ranks, seller_stats, [], prior_votes),
            _get_candidate_sellers(
                ranks, peer_votes, ["signature"], col("votes") + prior_votes
            ),
            interactions.select("buyer_id", "seller_id", "sales"),
        ]
    )
    candidates = (
        candidate_pool.filter(col("buyer_id") != col("seller_id"))
        .groupBy("buyer_id", "seller_id")
        .agg(F.max("score").alias("score"), count("sales").alias("known"))
        .filter(col("known") == 0)
    )
    recommendations = top_n_per_group(
        candidates, ["buyer_id"], [desc("score"), "seller_id"], n
    )
    return recommendations.select("buyer_id", "position", "seller_id", "score")


def _build_buyer_profiles(
    interactions: DataFrame, seller_stats: DataFrame
) -> DataFrame:
    """Return each buyer's `signature` seller by discounted TF-IDF and `known_sellers` count."""
    discount = col("buyers") / (col("buyers") + PRIOR_BUYERS)
    tf_idf = col("sales") * -log("share") * discount
    return (
        interactions.join(seller_stats, "seller_id")
        .groupBy("buyer_id")
        .agg(
            max_by("seller_id", struct(tf_idf, "seller_id")).alias("signature"),
            count("*").alias("known_sellers"),
        )
    )


def _generate_candidate_ranks(buyer_profiles: DataFrame, n: int) -> DataFrame:
    """Generate enough ranks per buyer to leave `n` after excluding known sellers and the buyer.

    A very active buyer needs many ranks, so they are generated in blocks spread across partitions.
    """
    max_rank = col("known_sellers") + 1 + n
    blocks = buyer_profiles.withColumn(
        "first", explode(sequence(lit(1), max_rank, lit(_PLACES_PER_TASK)))
    ).repartition(shuffle_partitions(buyer_profiles.sparkSession), "buyer_id", "first")
    ranks = sequence("first", least(max_rank, col("first") + _PLACES_PER_TASK - 1))
    return blocks.select("buyer_id", "signature", explode(ranks).alias("place"))


def _get_candidate_sellers(
    ranks: DataFrame, sellers: DataFrame, group_cols: list[str], score: Column
) -> DataFrame:
    """Rank sellers by score within each group and join them to each buyer's candidate ranks.

    `ranks` has many rows per buyer, so it is never broadcast. Every buyer joins to the top of the
    global ranking, so those rows are broadcast to avoid skew from hot keys.
    """
    scored = sellers.withColumns({"score": score, "descending": -score})
    ranked = scan(
        scored, group_cols, ["descending", "seller_id"], place=running_count()
    )
    ranked = materialize(ranked.select(*group_cols, "place", "seller_id", "score"))
    if group_cols:
        candidates = ranks.join(broadcast_by_count(ranked), [*group_cols, "place"])
    else:
        is_top_rank = col("place") <= _PLACES_PER_TASK
        head = ranks.join(broadcast(ranked.filter(is_top_rank)), "place")
        tail = ranks.filter(~is_top_rank).join(force_shuffle_join(ranked), "place")
        candidates = union_by_name([head, tail])
    return candidates.select("buyer_id", "seller_id", "score")


def run_recommend_sellers(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, n: int = 10
) -> DataFrame:
    """Recommend sellers that each buyer has not yet bought from."""
    return recommend_sellers(read_table(spark, data_dir, "purchases"), cutoff, n)
