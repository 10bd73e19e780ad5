"""Edge and label utilities shared by the graph algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack

from swapmeet.operators.joins import broadcast_by_count
from swapmeet.sources.scratch import materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in a single pass, preserving the other columns."""
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(
        stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst"), *attribute_cols
    )


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge using the (`node`, `label`) mapping."""
    for endpoint in ("src", "dst"):
        labelled = edges.join(
            labels.select(col("node").alias(endpoint), "label"), endpoint
        )
        edges = labelled.withColumn(endpoint, col("label")).drop("label")
    return edges


def compose_labels(levels: list[DataFrame]) -> DataFrame:
    """Map the first level's nodes to their final labels; each level relabels the previous one.

    Later levels are smaller, so they are joined in reverse order.
    """
    final_labels = levels[-1].select("node", "label")
    for level in reversed(levels[:-1]):
        final_labels = level.join(
            final_labels.toDF("label", "final"), "label", "left"
        ).select("node", coalesce("final", "label").alias("label"))
    return final_labels


def induced_subgraph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in `nodes`, a single-column DataFrame."""
    for endpoint in ("src", "dst"):
        edges = edges.join(nodes.toDF(endpoint), endpoint, "left_semi")
    return edges


def assign_group_ids(labels: DataFrame, min_size: int = 1) -> DataFrame:
    """Return each `node` with its `group` (the smallest node sharing its label) and group `size`.

    Groups with fewer than `min_size` members are dropped.
    """
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group"), count("*").alias("size")
    )
    groups = materialize(groups.filter(col("size") >= min_size))
    return labels.join(broadcast_by_count(groups), "label").drop("label")
