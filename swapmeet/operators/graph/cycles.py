"""Directed 3-cycle (triangle) enumeration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, least, struct

from swapmeet.operators.joins import prepare_for_skew_join
from swapmeet.session import shuffle_partitions
from swapmeet.sources.scratch import materialize


def find_three_cycles(edges: DataFrame) -> DataFrame:
    """Return each cycle a -> b -> c -> a once, with `a` as its smallest node.

    `edges` must be distinct; any extra columns are summed over a cycle's three edges. Each cycle is
    enumerated only from its lowest-degree node, along edges to higher-degree neighbours. A node has
    at most O(sqrt(|E|)) such neighbours, which avoids generating all pairs of a hub's neighbours.
    """
    weight_cols = [name for name in edges.columns if name not in ("src", "dst")]
    edges = materialize(edges.filter(col("src") != col("dst")))
    endpoints = edges.select(explode(array("src", "dst")).alias("node"))
    degrees = prepare_for_skew_join(endpoints.groupBy("node").count())
    is_ascending = struct("src_degree", "src") < struct("dst_degree", "dst")
    ranked_edges = materialize(
        edges.join(degrees.toDF("src", "src_degree"), "src")
        .join(degrees.toDF("dst", "dst_degree"), "dst")
        .select(*edges.columns, is_ascending.alias("rising"))
    )

    def alias_edges(df: DataFrame, src: str, dst: str) -> DataFrame:
        return df.select(
            col("src").alias(src),
            col("dst").alias(dst),
            struct(*weight_cols).alias(src + dst),
        )

    # The join fans out, so repartition for full parallelism even when the input is small.
    ascending_edges = alias_edges(ranked_edges.filter("rising"), "a", "b")
    cycles = (
        ascending_edges.repartition(shuffle_partitions(edges.sparkSession), "a")
        .join(alias_edges(ranked_edges.filter(~col("rising")), "c", "a"), "a")
        .join(alias_edges(edges, "b", "c"), ["b", "c"])
    )
    canonical_rotation = least(
        array("a", "b", "c"), array("b", "c", "a"), array("c", "a", "b")
    )
    return cycles.select(
        *[canonical_rotation[index].alias(name) for index, name in enumerate("abc")],
        *[
            (col("ab")[col_name] + col("bc")[col_name] + col("ca")[col_name]).alias(
                col_name
            )
            for col_name in weight_cols
        ],
    )
