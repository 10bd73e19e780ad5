"""Resolve conflicting all-or-nothing claims as if claimants were processed sequentially."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull
from pyspark.sql.pandas.types import to_arrow_schema

from swapmeet.operators.graph.components import connected_components
from swapmeet.operators.joins import prepare_for_skew_join
from swapmeet.sources.scratch import materialize, release, materialize_and_release

ROWS_PER_BATCH = 4096


def grant_claims_in_order(claims: DataFrame) -> DataFrame:
    """Return the granted subset of `claims`, which must be distinct (`claimant`, `resource`) rows.

    Claimants are processed in ascending order. Each is granted all its resources if they are all
    available; otherwise it gets none and blocks no other claimant. Each iteration uses joins to
    grant all claimants that rank first for every resource they request, and to reject all that
    conflict with them. Iteration continues while it at least halves the pending claims. The rest
    form dependency chains, each of which is resolved sequentially within one task.
    """
    pending = materialize(claims.select("claimant", "resource"))
    granted = pending.limit(0)
    pending_count = pending.count()
    while pending_count:
        unblocked = materialize(_find_unblocked_claims(pending))
        granted = granted.unionByName(unblocked)
        pending = materialize_and_release(
            _get_pending_claims(pending, unblocked), pending
        )
        previous_count = pending_count
        pending_count = pending.count()
        if 2 * pending_count > previous_count:
            return granted.unionByName(_resolve_dependency_chains(pending))
    release(pending)
    return granted


def _find_unblocked_claims(claims: DataFrame) -> DataFrame:
    # Spark infers this filter for only one use of `first_claims`; both need it to share a shuffle.
    non_null_claims = claims.where(isnotnull("resource"))
    first_claims = non_null_claims.groupBy("resource").agg(
        F.min("claimant").alias("claimant")
    )
    blocked = claims.join(first_claims, ["resource", "claimant"], "left_anti")
    return first_claims.join(
        prepare_for_skew_join(blocked.select("claimant").distinct()),
        "claimant",
        "left_anti",
    )


def _get_pending_claims(claims: DataFrame, granted: DataFrame) -> DataFrame:
    resolved_claimants = (
        claims.join(granted, "resource", "left_semi").select("claimant").distinct()
    )
    return claims.join(
        prepare_for_skew_join(resolved_claimants), "claimant", "left_anti"
    )


def _resolve_dependency_chains(claims: DataFrame) -> DataFrame:
    """Resolve each group of interdependent claimants by streaming its claims in sorted order.

    Each task keeps an allocated resource in memory only until its last claimant is processed.
    """
    schema = to_arrow_schema(claims.schema)

    def iter_granted_claims(rows: Iterable[dict]) -> Iterator[dict]:
        allocated = set()
        for claimant, claimant_rows in groupby(rows, itemgetter("claimant")):
            claimant_rows = list(claimant_rows)
            requested = {row["resource"] for row in claimant_rows}
            if allocated.isdisjoint(requested):
                allocated |= requested
                yield from claimant_rows
            allocated -= {
                row["resource"] for row in claimant_rows if row["last"] == claimant
            }

    def resolve_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for granted_rows in batched(iter_granted_claims(rows), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(granted_rows, schema)

    last_claimants = claims.groupBy("resource").agg(F.max("claimant").alias("last"))
    pending = materialize_and_release(
        claims.join(prepare_for_skew_join(last_claimants), "resource"), claims
    )
    chains = connected_components(pending.select("claimant", "last").toDF("src", "dst"))
    partitioned = pending.join(
        chains.toDF("claimant", "chain"), "claimant"
    ).repartition("chain")
    granted = partitioned.sortWithinPartitions("chain", "claimant").mapInArrow(
        resolve_partition, claims.schema
    )
    return materialize_and_release(granted, pending, chains)
