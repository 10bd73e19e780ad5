"""Modularity-based community detection, adapted from the Louvain method (Blondel et al., 2008).

A node's strength is its weighted degree, and a community's volume is the total strength of its
nodes. Modularity gain is positive only when a node's edge weight to a community exceeds the weight
expected from that strength and volume, which prevents a hub from absorbing the whole graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from swapmeet.functions.columns import union_by_name
from swapmeet.operators.graph.edges import (
    symmetrize_edges,
    compose_labels,
    relabel_edges,
)
from swapmeet.operators.joins import prepare_for_skew_join
from swapmeet.sources.scratch import materialize, release, materialize_and_release

# Updating all nodes at once would make labels oscillate between neighbours.
INACTIVE_NODE_PERCENT = 30


def modularity_communities(
    edges: DataFrame, resolution: float = 1.0, final_sweeps: int = 4
) -> DataFrame:
    """Return (`node`, `label`) community assignments for undirected edges with an integer `weight`.

    At each level, nodes merge with their best neighbour and then move to their best community.
    Communities are contracted into the nodes of the next level until no merge improves modularity.
    Final sweeps over the original graph reassign nodes that were merged too early. A higher
    `resolution` gives smaller communities. The result does not depend on edge order.
    """
    arcs = materialize(_sum_arc_weights(symmetrize_edges(edges)))
    penalty = resolution / (arcs.agg(F.sum("weight")).first()[0] or 1)

    graph, levels = arcs, []
    while True:
        iteration = 2 * len(levels)
        best_neighbours = materialize(_find_best_neighbours(graph, penalty))
        if best_neighbours.filter(col("choice").isNotNull()).isEmpty():
            break
        initial_labels = materialize(
            _label_by_best_neighbour(best_neighbours, iteration)
        )
        levels.append(
            materialize_and_release(
                _run_local_moves(graph, initial_labels, penalty, iteration + 1),
                best_neighbours,
                initial_labels,
            )
        )
        contracted = _sum_arc_weights(relabel_edges(graph, levels[-1]))
        graph = (
            materialize(contracted)
            if graph is arcs
            else materialize_and_release(contracted, graph)
        )
    release(graph)
    if not levels:
        return best_neighbours.select("node", col("node").alias("label"))

    state = materialize_and_release(
        levels[0].drop("label").join(compose_labels(levels), "node"),
        best_neighbours,
        *levels,
    )
    for iteration in range(final_sweeps):
        state = materialize_and_release(
            _run_local_moves(arcs, state, penalty, iteration), state
        )
    release(arcs)
    return state.select("node", "label")


def _sum_arc_weights(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _can_move(node_col: str, iteration: int) -> Column:
    """Return whether a node is active in this iteration. No node is inactive twice in a row."""
    shifted_hash = pmod(xxhash64(node_col), 100) + iteration * INACTIVE_NODE_PERCENT
    return shifted_hash % 100 >= INACTIVE_NODE_PERCENT


def _find_best_neighbours(arcs: DataFrame, penalty: float) -> DataFrame:
    """Return each `node`, its `strength` and the neighbour of highest positive gain, if any."""
    strengths = prepare_for_skew_join(
        arcs.groupBy("src").agg(F.sum("weight").cast("double"))
    )
    gain = col("weight") - penalty * (col("strength") * col("volume"))
    improves_modularity = (gain > 0) & (col("src") != col("dst"))
    sort_key = when(improves_modularity, struct(gain, F.hash("dst"), "dst"))
    return (
        arcs.join(strengths.toDF("src", "strength"), "src")
        .join(strengths.toDF("dst", "volume"), "dst")
        .groupBy(col("src").alias("node"), "strength")
        .agg(max_by("dst", sort_key).alias("choice"))
    )


def _label_by_best_neighbour(best_neighbours: DataFrame, iteration: int) -> DataFrame:
    """Label nodes by their best neighbour. Mutual pairs always merge, so every level shrinks."""
    neighbour_choices = best_neighbours.select(
        col("node").alias("choice"), col("choice").alias("answer")
    )
    label = (
        when(col("answer") == col("node"), least("node", "choice"))
        .when(_can_move("node", iteration), coalesce("choice", "node"))
        .otherwise(col("node"))
    )
    return best_neighbours.join(neighbour_choices, "choice", "left").select(
        "node", "strength", label.alias("label")
    )


def _run_local_moves(
    arcs: DataFrame, state: DataFrame, penalty: float, iteration: int
) -> DataFrame:
    """Move active nodes to their best community and return all (`node`, `strength`, `label`)."""
    community_edges = (
        arcs.filter(_can_move("src", iteration) & (col("src") != col("dst")))
        .join(state.select(col("node").alias("dst"), "label"), "dst")
        .select(col("src").alias("node"), "label", "weight")
    )
    current_labels = state.select("node", "label", lit(0).alias("weight"))
    volumes = state.groupBy("label").agg(F.sum("strength").alias("volume"))
    is_current = col("label") == col("current")
    volume_without_node = col("volume") - when(is_current, col("strength")).otherwise(0)
    gain = col("weight") - penalty * col("strength") * volume_without_node
    return (
        union_by_name([community_edges, current_labels])
        .groupBy("node", "label")
        .agg(F.sum("weight").alias("weight"))
        .join(state.withColumnRenamed("label", "current"), "node")
        .join(prepare_for_skew_join(volumes), "label")
        .groupBy("node", "strength")
        .agg(
            max_by("label", struct(gain, is_current, F.hash("label"), "label")).alias(
                "label"
            )
        )
    )
