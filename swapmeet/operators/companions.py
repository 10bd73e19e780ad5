"""Exact top-N item co-occurrence, ranked by the number of shared baskets.

Generating all item pairs would be quadratic in the size of the largest basket, so only small
baskets are expanded into pairs. Large baskets are handled through equivalence classes: items in
the same set of large baskets have identical counts over those baskets. Since ties go to the
smaller ID, only the first few items of a class can reach a top N through large baskets alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_or,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    xxhash64,
)

from swapmeet.functions.columns import fingerprint, union_by_name
from swapmeet.operators.joins import prepare_for_skew_join
from swapmeet.operators.ranking import top_n_per_group
from swapmeet.session import shuffle_partitions
from swapmeet.sources.scratch import materialize

MAX_SMALL_GROUP_SIZE = 256
ITEMS_PER_TILE = 256


def top_cooccurring_items(
    baskets: DataFrame, n: int, small_group: int = MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Return the top `n` `other` items per `item` by `shared` basket count, with a minimum of two.

    `baskets` has the columns `basket` and `item`, and may contain duplicates. `position` is 1-based
    and ties go to the smaller ID. `small_group` affects performance only, never the result.
    """
    basket_items = materialize(_prepare_basket_items(baskets, small_group))
    small_baskets = basket_items.filter(~col("large")).drop("large")
    large_baskets = basket_items.filter(col("large")).drop("large")
    if large_baskets.isEmpty():
        pair_counts = (
            _pairs_within_groups(small_baskets, "basket", col("item"))
            .groupBy("first", "second")
            .count()
        )
        pairs = _symmetrize_pairs(
            pair_counts.toDF("item", "other", "shared").filter(col("shared") >= 2)
        )
    else:
        pairs = _count_candidate_pairs(small_baskets, large_baskets, n, small_group)
    return top_n_per_group(pairs, ["item"], [desc("shared"), "other"], n)


def _prepare_basket_items(baskets: DataFrame, small_group: int) -> DataFrame:
    """Deduplicate rows, keep items that appear in at least two baskets, and flag large baskets."""
    item_flags = baskets.groupBy("item").agg(
        (F.min("basket") < F.max("basket")).alias("repeated")
    )
    basket_items = materialize(
        baskets.distinct().join(
            prepare_for_skew_join(item_flags.filter("repeated")), "item", "left_semi"
        )
    )
    basket_flags = basket_items.groupBy("basket").agg(
        (count("item") > small_group).alias("large")
    )
    return basket_items.join(
        prepare_for_skew_join(basket_flags.filter("large")), "basket", "left"
    ).fillna({"large": False})


def _count_candidate_pairs(
    small_baskets: DataFrame, large_baskets: DataFrame, n: int, small_group: int
) -> DataFrame:
    classes = materialize(_compute_item_classes(large_baskets))
    small_basket_pairs = _count_small_basket_pairs(
        small_baskets, large_baskets, classes
    )

    # A class is identified by its smallest item, whose baskets represent the whole class.
    representatives = classes.filter(
        (col("item") == col("class")) & (col("baskets") >= 2)
    )
    class_overlaps = _count_overlaps(
        large_baskets.join(representatives.select("item", "baskets"), "item"),
        n + 1,
        small_group,
    )
    top_members = top_n_per_group(classes, ["class"], ["item"], n + 1)
    candidates = class_overlaps.toDF("class", "other_class", "shared").join(
        top_members.select(
            col("class").alias("other_class"), col("item").alias("other")
        ),
        "other_class",
    )
    top_candidates = top_n_per_group(
        candidates, ["class"], [desc("shared"), "other"], n + 1
    )
    large_basket_pairs = classes.join(
        prepare_for_skew_join(top_candidates), "class"
    ).filter(col("item") != col("other"))
    return (
        union_by_name(
            [small_basket_pairs, large_basket_pairs.select("item", "other", "shared")]
        )
        .groupBy("item", "other")
        .agg(F.max("shared").alias("shared"))
    )


def _compute_item_classes(large_baskets: DataFrame) -> DataFrame:
    """Return each item's class, large-basket count and a 64-bit Bloom filter of those baskets."""
    basket_bit = expr("shiftleft(1L, int(pmod(xxhash64(basket), 64)))")
    items = large_baskets.groupBy("item").agg(
        count("*").alias("baskets"),
        bit_or(basket_bit).alias("filter"),
        fingerprint("basket").alias("fingerprint"),
    )
    class_ids = items.groupBy("fingerprint").agg(F.min("item").alias("class"))
    return items.join(prepare_for_skew_join(class_ids), "fingerprint").drop(
        "fingerprint"
    )


def _count_small_basket_pairs(
    small_baskets: DataFrame, large_baskets: DataFrame, classes: DataFrame
) -> DataFrame:
    """Count all shared baskets for pairs that share at least two, including a small one."""
    enriched = small_baskets.join(classes, "item", "left").fillna(
        0, ["baskets", "filter"]
    )
    # Sorting by `baskets` makes `first` the item with fewer large baskets to look up.
    may_share_large_basket = col("first.filter").bitwiseAND(col("second.filter")) != 0
    pairs = (
        _pairs_within_groups(enriched, "basket", struct("baskets", "item", "filter"))
        .groupBy(col("first.item").alias("item"), col("second.item").alias("other"))
        .agg(
            count("*").alias("shared"),
            bool_or(may_share_large_basket).alias("maybe_more"),
        )
    )
    pairs = materialize(pairs.filter((col("shared") >= 2) | col("maybe_more")))
    large_basket_matches = (
        pairs.filter("maybe_more")
        .join(large_baskets, "item")
        .join(
            large_baskets.withColumnRenamed("item", "other"),
            ["basket", "other"],
            "left_semi",
        )
        .withColumn("shared", lit(1))
    )
    totals = (
        union_by_name([pairs, large_basket_matches])
        .groupBy("item", "other")
        .agg(F.sum("shared").alias("shared"))
    )
    return _symmetrize_pairs(totals.filter(col("shared") >= 2))


def _count_overlaps(basket_items: DataFrame, n: int, small_group: int) -> DataFrame:
    """Return (`item`, `other`, `shared`) for at least each item's top `n`, including self-pairs.

    Infrequent items are joined on basket pairs, so sharing a single huge basket never produces a
    candidate. The few frequent items would generate too many basket pairs, so they are joined on
    individual baskets.
    """
    is_frequent = col("baskets") > small_group
    infrequent_overlaps = find_top_overlap_candidates(
        basket_items.filter(~is_frequent), n
    )
    frequent_overlaps = (
        basket_items.filter(is_frequent)
        .join(basket_items.select("basket", col("item").alias("other")), "basket")
        .groupBy("item", "other")
        .agg(count("*").alias("shared"))
        .filter(col("shared") >= 2)
    )
    return infrequent_overlaps.unionByName(
        _symmetrize_pairs(frequent_overlaps).distinct()
    )


def find_top_overlap_candidates(basket_items: DataFrame, n: int) -> DataFrame:
    """Return (`item`, `other`, `shared`) for every pair evaluated to find each item's top `n`.

    The number of baskets per item must be bounded. Each item is first compared with the `n`
    smallest items in each of its basket pairs, and its n-th best match becomes a pruning threshold.
    With baskets sorted by ascending size, the overlap of two items is bounded by their first shared
    basket pair plus the baskets after it. The remaining items of a basket pair are probed only if
    that bound could beat the threshold, so baskets containing every item cause no all-pairs join.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    baskets_by_size = sort_array(collect_list(struct("size", "basket")))["basket"]
    basket_lists = materialize(
        basket_items.join(prepare_for_skew_join(basket_sizes), "basket")
        .groupBy("item")
        .agg(baskets_by_size.alias("own"))
    )

    def count_shared_baskets(pairs: DataFrame) -> DataFrame:
        enriched = prepare_for_skew_join(pairs.select("item", "other").distinct()).join(
            basket_lists, "item"
        )
        shared_count = (
            size(array_intersect("own", "others")).cast("long").alias("shared")
        )
        return enriched.join(basket_lists.toDF("other", "others"), "other").select(
            "item", "other", shared_count
        )

    pair_keys = ["first", "second"]
    basket_count = size("own")
    basket_pairs = (
        basket_lists.select("*", posexplode("own").alias("i", "first"))
        .select(
            "*",
            posexplode(F.slice("own", col("i") + 2, basket_count)).alias("j", "second"),
        )
        .select(
            *pair_keys, "item", (basket_count - col("i") - col("j")).alias("at_most")
        )
    )
    members = basket_pairs.select(*pair_keys, col("item").alias("other"))
    top_members = materialize(top_n_per_group(members, pair_keys, ["other"], n))
    initial_candidates = materialize(
        count_shared_baskets(basket_pairs.join(top_members, pair_keys))
    )

    is_nth = col("position") == n
    thresholds = top_n_per_group(
        initial_candidates, ["item"], [desc("shared"), "other"], n
    ).filter(is_nth)
    member_cutoffs = top_members.filter(is_nth).select(
        *pair_keys, col("other").alias("last_leader")
    )
    could_win_tie = (col("at_most") == col("shared")) & (
        col("last_leader") < col("other")
    )
    probes = materialize(
        basket_pairs.join(member_cutoffs, pair_keys)
        .join(prepare_for_skew_join(thresholds), "item")
        .filter((col("at_most") > col("shared")) | could_win_tie)
        .select(*pair_keys, "item")
    )
    return initial_candidates.union(
        count_shared_baskets(_salted_join(probes, members, pair_keys))
    ).distinct()


def _salted_join(probes: DataFrame, members: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on `keys`, salting each key in proportion to its probe count to reduce skew."""
    salt_counts = materialize(
        probes.groupBy(*keys).agg(ceil(count("*") / ITEMS_PER_TILE).alias("tiles"))
    )
    salted_probes = probes.join(salt_counts, keys).withColumn(
        "tile", pmod(xxhash64("item"), col("tiles"))
    )
    all_salts = explode(sequence(lit(0), col("tiles") - 1))
    return salted_probes.join(
        members.join(salt_counts, keys).withColumn("tile", all_salts), [*keys, "tile"]
    )


def _pairs_within_groups(df: DataFrame, group_col: str, member: Column) -> DataFrame:
    """Generate all member pairs per group with `first` < `second`. Groups must be small."""
    partitioned = df.repartition(shuffle_partitions(df.sparkSession), group_col)
    member_lists = partitioned.groupBy(group_col).agg(
        sort_array(collect_list(member)).alias("members")
    )
    following_members = F.slice("members", col("place") + 2, size("members"))
    return member_lists.select(
        "*", posexplode("members").alias("place", "first")
    ).select(group_col, "first", explode(following_members).alias("second"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    directions = stack(lit(2), "item", "other", "other", "item").alias("item", "other")
    return pairs.select(directions, "shared")
