"""Test graph algorithms against brute-force results on worst-case topologies."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from swapmeet.operators.graph.communities import modularity_communities
from swapmeet.operators.graph.components import (
    connected_components,
    strongly_connected_components,
)
from swapmeet.operators.graph.cycles import find_three_cycles
from swapmeet.operators.graph.pagerank import pagerank
from tests.support import collect_multiset, make_long_df, collect_rows


def cycle(nodes):
    return [*pairwise(nodes), (nodes[-1], nodes[0])]


def labels_to_components(labels_df):
    groups = defaultdict(set)
    for node, label in collect_rows(labels_df.select("node", "label")):
        groups[str(label)].add(node)
    return {frozenset(group) for group in groups.values() if len(group) > 1}


def test_connected_components_on_long_sorted_chain_and_star(spark):
    chain, star = range(1500), range(2000, 2500)
    edges = [*pairwise(chain), *[(leaf, 2250) for leaf in star], (-1, 2**62)]
    labels_df = connected_components(make_long_df(spark, ["src", "dst"], edges))
    assert labels_to_components(labels_df) == {
        frozenset(chain),
        frozenset(star),
        frozenset([-1, 2**62]),
    }


def test_strongly_connected_components_on_long_ring_and_chained_rings(spark):
    rings = [range(200), *[range(start, start + 3) for start in range(300, 330, 5)]]
    edges = [edge for ring in rings for edge in cycle(ring)]
    edges += [(src_ring[0], dst_ring[1]) for src_ring, dst_ring in pairwise(rings)]
    edges += [*pairwise(range(400, 420)), (419, 7)]
    labels_df = strongly_connected_components(
        make_long_df(spark, ["src", "dst"], edges)
    )
    assert labels_to_components(labels_df) == set(map(frozenset, rings))


def test_pagerank_matches_power_iteration_with_hub_and_dangling_nodes(spark):
    rng, num_nodes = random.Random(0), 40
    edges = {(0, node) for node in range(1, 35)}
    edges |= {(rng.randrange(20), rng.randrange(35)) for _ in range(60)}
    adjacency = np.zeros((num_nodes, num_nodes))
    adjacency[tuple(zip(*edges))] = 1
    weights = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1.0)
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        expected = 0.15 / num_nodes + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    nodes_df = spark.range(num_nodes).toDF("node")
    ranks_df = pagerank(nodes_df, make_long_df(spark, ["src", "dst"], edges), 7, 0.85)
    _, scores, in_degrees = zip(*collect_rows(ranks_df.orderBy("node")))
    assert scores == pytest.approx(expected, rel=1e-12)
    assert list(in_degrees) == list(adjacency.sum(axis=0))


def test_three_cycles_match_brute_force_with_hubs(spark):
    rng = random.Random(0)

    def sample_node(*hubs):
        return rng.choice([*hubs, rng.randrange(30)])

    weights = {
        (sample_node(5), sample_node(9, 5)): rng.randrange(9) for _ in range(400)
    }
    expected = Counter(
        (a, b, c, weights[a, b] + weights[b, c] + weights[c, a])
        for a, b in weights
        for c in range(30)
        if a < b and a < c and b != c and (b, c) in weights and (c, a) in weights
    )
    edges_df = make_long_df(
        spark, ["src", "dst", "weight"], [(*edge, w) for edge, w in weights.items()]
    )
    assert expected and collect_multiset(find_three_cycles(edges_df)) == expected


def test_recovers_planted_communities_with_hub_connected_to_all_nodes(spark):
    rng = random.Random(0)
    communities = [range(start, start + 25) for start in range(100, 500, 100)]
    edges = [
        (node, rng.choice(group))
        for group in communities
        for node in group
        for _ in range(8)
    ]
    edges += [
        (node, rng.choice(rng.choice(communities)))
        for group in communities
        for node in group
    ]
    edges += [(0, node) for group in communities for node in group]
    edges_df = make_long_df(spark, ["src", "dst"], edges).withColumn("weight", lit(1))
    labels_df = modularity_communities(edges_df).filter(col("node") != 0)
    assert labels_to_components(labels_df) == set(map(frozenset, communities))


@pytest.mark.parametrize("algorithm", [connected_components, modularity_communities])
def test_iterative_algorithm_keeps_only_final_checkpoint(spark, algorithm):
    def list_checkpoints():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/step-*"))

    existing_checkpoints = list_checkpoints()
    edges_df = make_long_df(spark, ["src", "dst"], cycle(range(40))).withColumn(
        "weight", lit(1)
    )
    assert algorithm(edges_df).count() == 40
    assert len(list_checkpoints() - existing_checkpoints) == 1
