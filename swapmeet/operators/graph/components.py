"""Connected and strongly connected components.

Both algorithms are exact and run to convergence. They read `edges` more than once, so pass a
materialized DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    stack,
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
from swapmeet.operators.joins import broadcast_by_count
from swapmeet.sources.scratch import materialize, release, materialize_and_release

_MIN_LONG = -(2**63)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `label`) for every node in `edges`; the label is a member of its component.

    Each iteration merges every node into the lowest-ranked of itself and its neighbours, then
    continues on the contracted graph. Nodes are ranked by a periodically reseeded hash, so even a
    long path shrinks by a constant factor per iteration.
    """
    levels = []
    while not (levels and edges.isEmpty()):
        sort_key = xxhash64("candidate", lit(len(levels) // 3))
        labels = materialize(
            symmetrize_edges(edges)
            .select(
                col("src").alias("node"),
                explode(array("src", "dst")).alias("candidate"),
            )
            .groupBy("node")
            .agg(min_by("candidate", sort_key).alias("label"))
        )
        levels.append(labels)
        contracted = (
            relabel_edges(edges, labels)
            .filter(col("src") != col("dst"))
            .select(
                least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
            )
            .distinct()
        )
        edges = (
            materialize_and_release(contracted, edges)
            if len(levels) > 1
            else materialize(contracted)
        )
    release(edges)
    return (
        materialize_and_release(compose_labels(levels), *levels)
        if len(levels) > 1
        else levels[0]
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `label`) component assignments for at least every node on a cycle.

    Mutually reachable nodes share a label. Label propagation finds each node's minimum ancestor
    and descendant by hashed rank. If they are the same node, it identifies the component. No other
    component can span nodes with different minima, so those edges are dropped and the process
    repeats on the rest. The node with the highest product of in-degree and out-degree ranks first,
    to resolve a giant component in one iteration.
    """
    components = [
        edges.limit(0).select(col("src").alias("node"), _make_label(0, "dst"))
    ]
    edges_to_release: list[DataFrame] = []
    while True:
        candidates = materialize(_find_cycle_candidates(edges))
        pivot = candidates.orderBy(desc("paths")).first()
        if pivot is None:
            release(candidates, *edges_to_release)
            return union_by_name(components)
        node_count = candidates.count()
        ranks = candidates.select("node", _hashed_rank(pivot["node"]).alias("label"))
        rank_lookup = broadcast_by_count(ranks, node_count)
        propagated = _propagate_min_labels(
            relabel_edges(edges, rank_lookup), ranks.select("label"), node_count
        )
        min_labels = materialize_and_release(
            rank_lookup.join(_pivot_direction_labels(propagated), "label").drop(
                "label"
            ),
            candidates,
            propagated,
        )
        is_resolved = col("upstream") == col("downstream")
        components.append(
            min_labels.filter(is_resolved).select(
                "node", _make_label(len(components), "upstream")
            )
        )
        edges = materialize_and_release(
            _filter_intra_class_edges(edges, min_labels.filter(~is_resolved)),
            *edges_to_release,
        )
        edges_to_release = [edges]


def _find_cycle_candidates(edges: DataFrame) -> DataFrame:
    """Return nodes with both incoming and outgoing edges; only these can be on a cycle."""
    endpoints = edges.select(posexplode(array("src", "dst")).alias("incoming", "node"))
    degree_product = F.sum("incoming").cast("double") * F.sum(1 - col("incoming"))
    return (
        endpoints.groupBy("node")
        .agg(degree_product.alias("paths"))
        .filter(col("paths") > 0)
    )


def _hashed_rank(pivot_node: int) -> Column:
    """Return a unique pseudorandom long for each `node`, with `pivot_node` ranked lowest."""
    xor_mask = xxhash64(lit(pivot_node).cast("long")).bitwiseXOR(_MIN_LONG)
    return xxhash64("node").bitwiseXOR(xor_mask)


def _propagate_min_labels(
    edges: DataFrame, nodes: DataFrame, node_count: int
) -> DataFrame:
    """Label each `node` with its minimum ancestor (`forward`) or descendant, including itself.

    Both directions propagate in the same iterations. Only changed labels are sent along edges,
    and each node also adopts its label's label (pointer jumping), so long paths converge quickly.
    An iteration broadcasts the changed labels or the full state only when they are small enough.
    """
    edges = materialize(edges)
    arcs = edges.select(
        stack(lit(2), lit(True), "src", "dst", lit(False), "dst", "src").alias(
            "forward", "node", "neighbour"
        )
    )
    state = nodes.select(
        explode(array(lit(True), lit(False))).alias("forward"),
        col("label").alias("node"),
        "label",
        lit(True).alias("changed"),
    )
    while changed_count := state.filter("changed").count():
        messages = arcs.join(
            broadcast_by_count(state.filter("changed"), changed_count),
            ["forward", "node"],
        )
        next_labels = state.select(
            "forward", col("node").alias("label"), col("label").alias("next")
        )
        shortcut_labels = state.join(
            broadcast_by_count(next_labels, 2 * node_count), ["forward", "label"]
        ).select(
            "forward", "node", col("next").alias("label"), col("label").alias("before")
        )
        min_label = F.min("label")
        state = materialize_and_release(
            union_by_name(
                [
                    shortcut_labels,
                    messages.select("forward", col("neighbour").alias("node"), "label"),
                ]
            )
            .groupBy("forward", "node")
            .agg(
                min_label.alias("label"), (min_label < F.min("before")).alias("changed")
            ),
            state,
        )
    release(edges)
    return state


def _pivot_direction_labels(state: DataFrame) -> DataFrame:
    is_forward = col("forward")
    label = col("label")
    return (
        state.groupBy("node")
        .agg(F.min(when(is_forward, label)), F.min(when(~is_forward, label)))
        .toDF("label", "upstream", "downstream")
    )


def _make_label(iteration: int, rank_col: str) -> Column:
    return struct(lit(iteration).alias("attempt"), col(rank_col).alias("rank")).alias(
        "label"
    )


def _filter_intra_class_edges(edges: DataFrame, min_labels: DataFrame) -> DataFrame:
    min_labels = broadcast_by_count(min_labels)
    labelled_edges = edges.join(min_labels.withColumnRenamed("node", "src"), "src")
    intra_class_edges = labelled_edges.join(
        min_labels.withColumnRenamed("node", "dst"), ["dst", "upstream", "downstream"]
    )
    return intra_class_edges.select("src", "dst")
