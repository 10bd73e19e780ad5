"""Graph analysis of positive reviews between users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from swapmeet.functions.statuses import BEST_RATING, GOOD_RATING
from swapmeet.operators.graph.components import strongly_connected_components
from swapmeet.operators.graph.edges import induced_subgraph, assign_group_ids
from swapmeet.operators.graph.pagerank import pagerank
from swapmeet.operators.joins import broadcast_by_count
from swapmeet.sources.scratch import materialize
from swapmeet.sources.tables import read_table, read_tables


def build_review_edges(reviews: DataFrame, condition: Column) -> DataFrame:
    """Build distinct reviewer-to-reviewee edges where `condition` holds, excluding self-loops."""
    return (
        reviews.filter(condition & (col("reviewer_id") != col("reviewed_id")))
        .select(col("reviewer_id").alias("src"), col("reviewed_id").alias("dst"))
        .distinct()
    )


def trust_rank(
    users: DataFrame, reviews: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute trust as PageRank over positive reviews, so trusted reviewers carry more weight.

    Scores sum to 1 across all users. `endorsers` counts a user's distinct positive reviewers.
    """
    nodes = users.select(col("user_id").alias("node"))
    edges = induced_subgraph(
        build_review_edges(reviews, col("rating") >= GOOD_RATING), nodes
    )
    return pagerank(nodes, edges, iterations, damping).toDF(
        "user_id", "trust", "endorsers"
    )


def review_rings(reviews: DataFrame) -> DataFrame:
    """Find review rings: strongly connected components in the graph of top ratings.

    A small ring with no top ratings from outside owes its reputation to its own members.
    """
    edges = materialize(build_review_edges(reviews, col("rating") == BEST_RATING))
    rings = assign_group_ids(strongly_connected_components(edges), min_size=2)
    rings = materialize(rings.toDF("user_id", "ring_id", "ring_size"))
    member_count = rings.count()
    src_rings = rings.select(
        col("user_id").alias("src"), col("ring_id").alias("origin")
    )
    internal_count = when(col("origin") == col("ring_id"), col("count")).otherwise(0)
    return (
        edges.join(broadcast_by_count(src_rings, member_count), "src", "left")
        .groupBy(col("dst").alias("user_id"), "origin")
        .count()
        .join(broadcast_by_count(rings, member_count), "user_id")
        .groupBy(*rings.columns)
        .agg(
            F.sum(internal_count).alias("inside_links"),
            F.sum(col("count") - internal_count).alias("outside_links"),
        )
    )


def run_trust_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score user trust with PageRank over positive reviews."""
    return trust_rank(*read_tables(spark, data_dir, "users", "reviews"))


def run_review_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of users whose top ratings for each other form cycles."""
    return review_rings(read_table(spark, data_dir, "reviews"))
