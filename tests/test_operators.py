"""Test the generic operators against single-task or brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    last,
    lead,
    lit,
    spark_partition_id,
)

from swapmeet.operators import scans
from swapmeet.operators.claims import grant_claims_in_order
from swapmeet.operators.companions import (
    find_top_overlap_candidates,
    top_cooccurring_items,
)
from swapmeet.operators.joins import broadcast_if_small, prepare_lookup_table
from swapmeet.operators.ranking import exact_quantiles
from tests.support import (
    collect_multiset,
    executed_plan,
    make_long_df,
    collect_rows,
    settings,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data with large groups (one with a null key), many small ones and long null runs."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice([None, 5, 5, 6, rng.randrange(400)]),
            rng.choice([None, 7, rng.randrange(50)]),
            row_id,
            rng.randrange(-9, 9),
            rng.randrange(9) if rng.random() < 0.01 else None,
        )
        for row_id in range(6000)
    ]
    return make_long_df(spark, ["key", "time", "id", "amount", "rare"], rows)


@pytest.mark.parametrize("keys", [[], ["key"], ["key", "amount"], ["id"]])
def test_scan_matches_window_functions(skewed, keys):
    window = Window.partitionBy(*keys).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        F.row_number().over(window),
        F.sum("amount").over(window),
        F.sum("amount").over(Window.partitionBy(*keys)),
        last("rare", ignorenulls=True).over(preceding_window),
        lead("id").over(window),
    )
    result_df = scans.scan(
        skewed,
        keys,
        ["time", "id"],
        place=scans.running_count(),
        so_far=scans.running_sum("amount"),
        in_all=scans.group_sum("amount"),
        last_rare=scans.previous_non_null("rare"),
        next_id=scans.next_value("id"),
    )
    assert collect_multiset(result_df) == collect_multiset(expected_df)


def test_scan_distributes_single_key_and_timestamp_across_partitions(spark):
    df = spark.range(40_000).withColumns({"key": col("id") * 0, "time": col("id") * 0})
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = scans.scan(df, ["key"], ["time", "id"], place=scans.running_count())
        rows = collect_rows(result_df.select("id", "place", spark_partition_id()))
    assert all(row_number == row_id + 1 for row_id, row_number, _ in rows)
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 0.3 * len(
        rows
    )


def test_scan_supports_max_slice_count(spark, monkeypatch):
    monkeypatch.setattr(scans, "SLICES_PER_PARTITION", scans.MAX_SLICES)
    df = spark.range(300_000).withColumn("key", col("id") % 3)
    sample_df = spark.range(scans.MAX_SLICES**2).selectExpr(
        "id % 300000 AS id", "id % 3 AS key"
    )
    result_df = scans.OrderedGroups(sample_df, ["key"], ["id"]).scan(
        df, place=scans.running_count()
    )
    assert collect_rows(result_df.agg(count_if(expr("place = id div 3 + 1")))) == [
        (300_000,)
    ]


def test_chained_scans_are_correct_with_unrepresentative_sample(skewed):
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = (
        skewed.withColumn("so_far", F.sum("amount").over(window))
        .filter("so_far % 2 = 0")
        .withColumn("place", F.row_number().over(window))
    )
    groups = scans.OrderedGroups(
        skewed.filter("id < 500 AND time > 3"), ["key"], ["time", "id"]
    )
    even_df = groups.scan(skewed, so_far=scans.running_sum("amount")).filter(
        "so_far % 2 = 0"
    )
    assert collect_multiset(
        groups.scan(even_df, place=scans.running_count()).drop("_slice")
    ) == collect_multiset(expected_df)


def test_scan_is_deterministic_after_shuffle_output_loss(spark, skewed):
    result_df = scans.scan(
        skewed, ["key"], ["time", "id"], so_far=scans.running_sum("amount")
    )
    before = Counter(result_df.collect())
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(result_df.collect()) == before


def test_exact_quantiles_use_nearest_rank(skewed):
    groups = defaultdict(list)
    for key, amount in collect_rows(skewed.select("key", "amount")):
        groups[key].append(amount)
    quantiles = {
        "low": Fraction(1, 100),
        "middle": Fraction(1, 2),
        "high": Fraction(9, 10),
    }
    expected = {
        (
            key,
            len(group),
            *[sorted(group)[math.ceil(q * len(group)) - 1] for q in quantiles.values()],
        )
        for key, group in groups.items()
    }
    assert (
        set(collect_rows(exact_quantiles(skewed, ["key"], "amount", **quantiles)))
        == expected
    )


@pytest.mark.parametrize(
    "max_rows, join", [(100, "BroadcastHashJoin"), (99, "SortMergeJoin")]
)
def test_aggregate_is_broadcast_only_within_row_limit(spark, max_rows, join):
    df = spark.range(1000).select((col("id") % 100).alias("key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = df.join(
            broadcast_if_small(df.groupBy("key").count(), max_rows), "key"
        )
        assert join in executed_plan(joined_df)
        assert joined_df.count() == 1000


@pytest.mark.parametrize(
    "wanted, stored, narrowed", [(10, 5000, True), (10, 10, False), (5000, 5000, False)]
)
def test_lookup_table_is_prefiltered_only_to_avoid_shuffle(
    spark, wanted, stored, narrowed
):
    keys_df = spark.range(-2, wanted)
    table_df = spark.range(stored)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        lookup_df = prepare_lookup_table(table_df, keys_df, ["id"])
        assert lookup_df.count() == (wanted if narrowed else stored)
        assert (lookup_df is not table_df) == narrowed
        assert sorted(collect_rows(keys_df.join(lookup_df, "id", "left_anti"))) == [
            (-2,),
            (-1,),
        ]


@pytest.mark.parametrize("chains, length", [(0, 0), (500, 23), (1, 12_000)])
def test_granted_claims_match_sequential_greedy_allocation(spark, chains, length):
    rng = random.Random(0)
    requests = {claimant: set(rng.sample(range(150), 2)) for claimant in range(100)}
    requests |= {claimant: {999, rng.randrange(150)} for claimant in range(100, 150)}
    requests |= {claimant: {claimant, claimant + 1} for claimant in range(200, 207)}
    requests |= {n: {n, n + chains} for n in range(1000, 1000 + chains * length)}
    allocated, expected = set(), set()
    for claimant, resources in sorted(requests.items()):
        if not allocated & resources:
            allocated |= resources
            expected |= {(claimant, resource) for resource in resources}

    rows = [
        (claimant, resource) for claimant in requests for resource in requests[claimant]
    ]
    claims_df = make_long_df(spark, ["claimant", "resource"], rows)
    granted_df = grant_claims_in_order(claims_df).select("claimant", "resource")
    assert collect_multiset(granted_df) == Counter(expected)


@pytest.mark.parametrize("small_group", [0, 3, 12, 1000])
def test_cooccurrence_is_independent_of_basket_size_threshold(spark, small_group):
    rng = random.Random(small_group)
    sizes = [90, 80, 40, 15, 14, 13] + [rng.randrange(1, 6) for _ in range(60)]
    baskets = [
        {*rng.sample(range(100), size), rng.choice([0, 1, 50])} for size in sizes
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = Counter()
    for item in range(100):
        ranked = sorted((-pair_counts[item, other], other) for other in range(100))
        for rank, (negated_count, other) in enumerate(ranked[:3], start=1):
            expected[item, other, -negated_count, rank] += -negated_count >= 2

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = top_cooccurring_items(
        make_long_df(spark, ["basket", "item"], rows * 2), 3, small_group
    )
    assert collect_multiset(result_df) == expected


def test_cooccurrence_avoids_pair_explosion_for_two_large_baskets(spark):
    num_items = 100_000
    baskets_df = spark.range(num_items).select(
        explode(lit([1, 2])).alias("basket"), col("id").alias("item")
    )
    totals_df = top_cooccurring_items(baskets_df, 2).agg(
        count("*"), F.max("other"), F.min("shared")
    )
    assert collect_rows(totals_df) == [(2 * num_items, 2, 2)]


def classes_with_hot_baskets(num_items, busy):
    """Map each item to all `busy` hot baskets, plus two baskets shared with adjacent items."""
    return {item: {*range(-busy, 0), item, item + 1} for item in range(num_items)}


def make_basket_items_df(spark, baskets_by_item):
    rows = [
        (basket, item)
        for item, baskets in baskets_by_item.items()
        for basket in baskets
    ]
    return make_long_df(spark, ["basket", "item"], rows)


def test_cooccurrence_is_exact_when_many_classes_share_hot_baskets(spark):
    baskets = classes_with_hot_baskets(2000, busy=2)
    expected = Counter()
    for item, item_baskets in baskets.items():
        ranked = sorted(
            (-len(item_baskets & baskets[other]), other)
            for other in baskets
            if other != item
        )
        expected.update(
            (item, other, -n, rank) for rank, (n, other) in enumerate(ranked[:5], 1)
        )
    assert (
        collect_multiset(
            top_cooccurring_items(
                make_basket_items_df(spark, baskets), 5, small_group=0
            )
        )
        == expected
    )


@pytest.mark.parametrize("busy", [2, 4])
def test_overlap_candidates_scale_linearly_with_classes_in_hot_baskets(spark, busy):
    base_count, scaled_count = (
        find_top_overlap_candidates(
            make_basket_items_df(spark, classes_with_hot_baskets(num_items, busy)), 6
        ).count()
        for num_items in (2000, 4000)
    )
    assert base_count <= 10 * 2000 and scaled_count <= 2.05 * base_count
