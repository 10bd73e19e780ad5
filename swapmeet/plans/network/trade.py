"""Graph analysis of sales between users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from swapmeet.functions.numbers import SHARE_TYPE, TOTAL_TYPE, percent, total
from swapmeet.functions.statuses import is_sale
from swapmeet.operators.graph.communities import modularity_communities
from swapmeet.operators.graph.components import connected_components
from swapmeet.operators.graph.cycles import find_three_cycles
from swapmeet.operators.graph.edges import (
    induced_subgraph,
    symmetrize_edges,
    assign_group_ids,
)
from swapmeet.sources.scratch import materialize
from swapmeet.sources.tables import read_table, read_tables


def build_trade_edges(purchases: DataFrame) -> DataFrame:
    """Build buyer-to-seller edges with their sale count and total amount, excluding self-loops."""
    return (
        purchases.filter(is_sale() & (col("buyer_id") != col("seller_id")))
        .groupBy(col("buyer_id").alias("src"), col("seller_id").alias("dst"))
        .agg(count("*").alias("sale_count"), total("amount").alias("total_amount"))
    )


def trade_components(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each user's connected component in the trade graph, labelled by its smallest user id.

    Nearly all users are in one giant component, so small, isolated ones are worth investigating.
    """
    edges = induced_subgraph(
        build_trade_edges(purchases).select("src", "dst"), users.select("user_id")
    )
    components = assign_group_ids(connected_components(materialize(edges)))
    return _add_singleton_groups(users, components, "component_id", "component_size")


def collector_communities(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each user's modularity-based trading community, labelled by its smallest user id.

    `sales` counts the user's sales as buyer or seller, and `inside_percent` is the share of them
    within the community. A user without sales forms a singleton community.
    """
    edges = build_trade_edges(purchases).select(
        "src", "dst", col("sale_count").alias("weight")
    )
    edges = materialize(induced_subgraph(edges, users.select("user_id")))
    labels = modularity_communities(edges)
    internal_weight = when(
        col("label") == col("partner_label"), col("weight")
    ).otherwise(0)
    member_stats = (
        symmetrize_edges(edges)
        .join(labels.toDF("dst", "partner_label"), "dst")
        .groupBy(col("src").alias("node"), "partner_label")
        .agg(F.sum("weight").alias("weight"))
        .join(labels, "node")
        .groupBy("node")
        .agg(
            F.sum("weight").alias("sales"),
            percent(F.sum(internal_weight), F.sum("weight"), SHARE_TYPE).alias(
                "inside_percent"
            ),
        )
    )
    communities = assign_group_ids(labels).join(member_stats, "node")
    return _add_singleton_groups(
        users, communities, "community_id", "community_size"
    ).fillna({"sales": 0})


def circular_trades(purchases: DataFrame) -> DataFrame:
    """Find three-user purchase cycles, which circumvent the ban on self-dealing."""
    return (
        find_three_cycles(build_trade_edges(purchases))
        .withColumnsRenamed({"a": "user_a", "b": "user_b", "c": "user_c"})
        .withColumn("total_amount", col("total_amount").cast(TOTAL_TYPE))
    )


def _add_singleton_groups(
    users: DataFrame, groups: DataFrame, group_col: str, size_col: str
) -> DataFrame:
    """Rename the group id and size columns, and add a singleton group for each ungrouped user."""
    renamed = groups.withColumnsRenamed(
        {"node": "user_id", "group": group_col, "size": size_col}
    )
    return (
        users.select("user_id")
        .join(renamed, "user_id", "left")
        .withColumn(group_col, coalesce(group_col, "user_id"))
        .fillna({size_col: 1})
    )


def run_trade_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the trade graph to expose closed trading groups."""
    return trade_components(*read_tables(spark, data_dir, "users", "purchases"))


def run_collector_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users who trade mostly with each other."""
    return collector_communities(*read_tables(spark, data_dir, "users", "purchases"))


def run_circular_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-user purchase cycles."""
    return circular_trades(read_table(spark, data_dir, "purchases"))
