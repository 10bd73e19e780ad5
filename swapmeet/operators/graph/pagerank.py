"""PageRank with a fixed number of iterations.

In each iteration, mass not propagated along edges (teleport and dangling-node mass) is distributed
uniformly over all nodes. Computing that share directly would take an extra Spark job per iteration.
Scores are linear in it, so this module propagates unit mass from every node for 1, 2, ... steps and
weights each step by its teleport share afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit

from swapmeet.functions.columns import union_by_name
from swapmeet.operators.joins import prepare_for_skew_join
from swapmeet.sources.scratch import materialize, release

# Steps within one checkpoint reuse a single shuffle of the edges.
STEPS_PER_CHECKPOINT = 4


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return (`node`, `score`, `in_degree`), given distinct nodes and distinct edges among them.

    Scores are initialized uniformly and always sum to 1: a dangling node (no outgoing edges)
    redistributes its score over all nodes.
    """
    edges = materialize(edges)
    transition_weights = edges.groupBy("src").agg(
        (damping / count("*")).alias("passed")
    )
    links = materialize(edges.join(prepare_for_skew_join(transition_weights), "src"))
    node_mass = union_by_name(_propagate_mass(nodes, links, iterations))
    release(links)
    mass_by_step = dict(node_mass.groupBy("step").agg(F.sum("mass")).collect())
    teleport_share = get(
        lit(_compute_teleport_shares(mass_by_step, iterations)), "step"
    )
    scores = node_mass.select("node", (col("mass") * teleport_share).alias("score"))
    return (
        union_by_name([scores, edges.withColumnRenamed("dst", "node")])
        .groupBy("node")
        .agg(F.sum("score").alias("score"), count("src").alias("in_degree"))
    )


def _propagate_mass(
    nodes: DataFrame, links: DataFrame, num_steps: int
) -> Iterator[DataFrame]:
    """Yield DataFrames with the `mass` at each `node` after each `step`, starting from step 0."""
    # Filter nulls up front so every step has the same edge subplan and Spark can reuse it.
    links = links.filter(col("dst").isNotNull()).withColumnRenamed("src", "node")
    current_mass = nodes.select("node", lit(1.0).alias("mass"), lit(0).alias("step"))
    yield current_mass
    for step_batch in batched(range(1, num_steps + 1), STEPS_PER_CHECKPOINT):
        step_results = []
        for step in step_batch:
            current_mass = (
                links.join(prepare_for_skew_join(current_mass), "node")
                .groupBy(col("dst").alias("node"))
                .agg(F.sum(col("mass") * col("passed")).alias("mass"))
            )
            step_results.append(current_mass.withColumn("step", lit(step)))
        checkpoint = materialize(union_by_name(step_results))
        yield checkpoint
        current_mass = checkpoint.filter(col("step") == step_batch[-1])


def _compute_teleport_shares(
    mass_by_step: Mapping[int, float], iterations: int
) -> list[float]:
    """Compute each iteration's per-node teleport share from the mass per step, latest first.

    The share at index i has been propagated for i steps.
    """
    shares: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            share * mass_by_step.get(step, 0)
            for step, share in enumerate(shares, start=1)
        )
        shares.insert(0, (1 - propagated_mass) / mass_by_step.get(0, 1))
    return shares
