"""Exact top-k vector search, pruned using segment statistics at multiple resolutions.

Split two vectors into segments of length n. The sum over segments of n * (mean_diff^2 +
std_diff^2) is a lower bound on their squared distance, and it tightens as segments get shorter. The
means and standard deviations, scaled by sqrt(n), form a summary with the same norm as the vector,
so the inner product of two summaries is an upper bound on the inner product of the vectors.

Queries and candidates are cogrouped into tiles of bounded size. Within a tile, each pair is checked
against coarse-to-fine summaries and pruned as soon as it cannot beat the query's k-th best score.
Only the remaining pairs are scored exactly.
"""

from __future__ import annotations

from functools import partial
from math import ceil
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from swapmeet.operators.ranking import top_n_per_group

Metric = Literal["inner_product", "euclidean"]

QUERY_BLOCK_SIZE = 1024
CANDIDATE_BLOCK_SIZE = 16_384
CANDIDATES_PER_STEP = 256
# Above this fraction of a step's pairs, one matrix product is cheaper than gathering the pairs.
DENSE_SCORING_THRESHOLD = 1 / 32
MAX_GATHERED_VALUES = 2**20
# Margin for floating-point rounding error in the bounds, relative to the squared norms.
PRUNING_TOLERANCE = 1e-9


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return floor(scale * x) per component; null for a null vector or null/NaN/inf components."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    query_block_size: int = QUERY_BLOCK_SIZE,
    candidate_block_size: int = CANDIDATE_BLOCK_SIZE,
) -> DataFrame:
    """Return the top `k` candidates per query as (`query_id`, 1-based `rank`, `vec_id`, `score`).

    Both inputs need a `vec_id` and an integer `vector`. The score is the inner product or the
    negative squared distance, and must fit in 64 bits. Ties go to the smaller id, and a query is
    never matched with its own id.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are
    zero-padded. Ids are deduplicated, keeping the lexicographically smallest vector. If there are
    fewer than `k` candidates, all are returned. Empty input returns no rows, and other columns are
    ignored.
    """
    if metric not in ("inner_product", "euclidean") or k < 1:
        raise ValueError(f"Cannot search for the {k} best by {metric!r}")
    queries, n_query_blocks = _assign_blocks(queries, "query_block", query_block_size)
    candidates, n_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", candidate_block_size
    )
    tile_keys = ["query_block", "candidate_block"]
    tile_matches = (
        queries.withColumn("candidate_block", _explode_block_ids(n_candidate_blocks))
        .groupBy(*tile_keys)
        .cogroup(
            candidates.withColumn(
                "query_block", _explode_block_ids(n_query_blocks)
            ).groupBy(*tile_keys)
        )
        .applyInArrow(
            partial(_search_tile, k=k, metric=metric),
            "query_id long, vec_id long, score long",
        )
    )
    top_k = top_n_per_group(tile_matches, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")


def segment_lengths(dim: int) -> list[int]:
    """Return the segment length for each resolution, from coarse to fine: ..., 32, 8, 2."""
    return [2**power for power in reversed(range(1, dim.bit_length(), 2))]


def summarize(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return each row's segment means and standard deviations, scaled by sqrt(`length`)."""
    padded = np.pad(
        vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % length))
    )
    segments = padded.reshape(len(vectors), -1, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(length)


def _assign_blocks(
    rows: DataFrame, block_col: str, block_size: int
) -> tuple[DataFrame, int]:
    valid_rows = rows.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("vector").cast("array<long>").alias("vector"),
    ).filter(isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull()))
    n_blocks = max(1, ceil(rows.count() / block_size))
    return (
        valid_rows.withColumn(
            block_col, pmod(xxhash64("vec_id"), n_blocks).cast("int")
        ),
        n_blocks,
    )


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


class _VectorBlock:
    """A tile's queries or candidates, sorted by id, with summaries at every resolution."""

    def __init__(self, rows: pa.Table, dim: int):
        lists = rows["vector"].combine_chunks()
        vectors = np.zeros((len(lists), dim), np.int64)
        vectors[np.arange(dim) < _vector_dimensions(rows)[:, None]] = (
            lists.flatten().to_numpy()
        )
        ids = rows["vec_id"].to_numpy()
        order = np.lexsort([*vectors.T[::-1], ids])
        self.ids, first_indices = np.unique(ids[order], return_index=True)
        self.vectors = vectors[order[first_indices]]
        self.norms = np.square(self.vectors.astype(np.float64)).sum(axis=1)
        self.summaries = [
            summarize(self.vectors, length) for length in segment_lengths(dim)
        ]


def _vector_dimensions(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().value_lengths().to_numpy()


def _search_tile(
    query_rows: pa.Table, candidate_rows: pa.Table, *, k: int, metric: Metric
):
    names = ["query_id", "vec_id", "score"]
    top_k = np.empty((3, 0), np.int64)
    if not (query_rows.num_rows and candidate_rows.num_rows):
        return pa.table(list(top_k), names=names)
    dim = int(
        max(
            2,
            _vector_dimensions(query_rows).max(),
            _vector_dimensions(candidate_rows).max(),
        )
    )
    queries = _VectorBlock(query_rows, dim)
    candidates = _VectorBlock(candidate_rows, dim)

    # Candidates are sorted by id, so later ones lose ties and need the k-th best score plus one.
    min_scores = np.full(len(queries.ids), -np.inf)
    for start in range(0, len(candidates.ids), CANDIDATES_PER_STEP):
        step = slice(start, start + CANDIDATES_PER_STEP)
        rows, columns = _prune_candidate_pairs(
            queries, candidates, step, min_scores, metric
        )
        scores = _score_pairs(
            queries.vectors, candidates.vectors[step], rows, columns, metric
        )
        matches = np.stack([rows, candidates.ids[step][columns], scores])
        top_k = np.hstack([top_k, matches[:, scores >= min_scores[rows]]])
        top_k = top_k[:, np.lexsort([top_k[1], -top_k[2], top_k[0]])]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        min_scores[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1] + 1
        top_k = top_k[:, rank < k]
    return pa.table([queries.ids[top_k[0]], top_k[1], top_k[2]], names=names)


def _prune_candidate_pairs(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    step: slice,
    min_scores: np.ndarray,
    metric: Metric,
) -> tuple[np.ndarray, ...]:
    """Return the (query, candidate) indices of the pairs not pruned at any resolution."""
    norms = queries.norms[:, None] + candidates.norms[step]
    # Squared distance is the sum of the squared norms minus twice the inner product.
    min_product = (
        (min_scores[:, None] + norms) / 2
        if metric == "euclidean"
        else min_scores[:, None]
    )
    cutoff = min_product - PRUNING_TOLERANCE * norms
    mask = queries.ids[:, None] != candidates.ids[step]
    for left, right in zip(queries.summaries, candidates.summaries):
        if mask.mean() > DENSE_SCORING_THRESHOLD:
            mask &= left @ right[step].T >= cutoff
        else:
            pairs = np.nonzero(mask)
            mask[pairs] = (
                _score_pairs(left, right[step], *pairs, "inner_product")
                >= cutoff[pairs]
            )
    return np.nonzero(mask)


def _score_pairs(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    """Score only the pairs indexed by `rows` and `columns`."""
    scores = np.empty(len(rows), left.dtype)
    chunk_size = max(1, MAX_GATHERED_VALUES // left.shape[1])
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        a, b = left[rows[chunk]], right[columns[chunk]]
        factors = (a - b, b - a) if metric == "euclidean" else (a, b)
        scores[chunk] = np.einsum("ij,ij->i", *factors)
    return scores
