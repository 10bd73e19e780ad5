import random
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from swapmeet.llm.duplicates import near
from swapmeet.llm.duplicates.minhash import MinHashLSH
from swapmeet.llm.duplicates.near import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_rows


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(texts):
    shingle_sets = list(map(shingles, texts))
    component_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 75 * len(a | b):
            min_label, max_label = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_label if label == max_label else label for label in component_ids
            ]
    return [
        (i, len(shingle_sets[i]), label, i == label)
        for i, label in enumerate(component_ids)
    ]


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


@pytest.mark.parametrize("block_members", [8, 256])
def test_clusters_and_chains_near_threshold_match_brute_force(spark, block_members):
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(i % 3, 120), rng, rng.choice([2, 2, 3]))
        for i in range(330)
    ]
    words = generate_text(7, 900).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 800, 13)]
    texts += [
        generate_text(8, 60) + " " + generate_text(seed, rng.randrange(5, 40))
        for seed in range(10, 110)
    ]
    texts += [*EDGE_CASE_TEXTS * 2, "One  TWO", "one\ntwo", "É", "é"]
    rng.shuffle(texts)
    groups = find_near_duplicate_groups(
        documents(spark, texts), block_members=block_members
    )
    assert sorted(collect_rows(groups)) == brute_force(texts)


def test_cost_is_linear_for_large_groups_and_shared_passage(spark, monkeypatch):
    def map_groups_spy(tiles, *args, map_groups=near.map_groups):
        tile_row_counts.append(tiles.count())
        return map_groups(tiles, *args)

    rng = random.Random(0)
    n_per_case = 3000
    tile_row_counts = []
    texts = [generate_text(-1, 100)] * n_per_case + [
        apply_random_edits(generate_text(0, 200), rng, 1) for _ in range(n_per_case)
    ]
    texts += [
        generate_text("passage", 80) + " " + generate_text(seed + 2, 22)
        for seed in range(n_per_case)
    ]
    texts.append(texts[-1] + " again")
    monkeypatch.setattr(near, "map_groups", map_groups_spy)
    groups = find_near_duplicate_groups(
        documents(spark, texts), block_members=16
    ).orderBy("doc_id")

    expected = (
        [0] * n_per_case
        + [n_per_case] * n_per_case
        + [*range(2 * n_per_case, 3 * n_per_case), 3 * n_per_case - 1]
    )
    assert [row.component_id for row in groups.collect()] == expected
    assert sum(tile_row_counts) < 10 * len(texts)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_text = generate_text(5, 60_000)
    texts = [
        generate_text(1, 304),
        generate_text(1, 404),
        generate_text(2, 303),
        generate_text(2, 404),
    ]
    texts += [long_text, long_text + " end", long_text + " " + generate_text(6, 30_000)]
    groups = find_near_duplicate_groups(documents(spark, texts)).orderBy("doc_id")
    assert [row.component_id for row in groups.collect()] == [0, 0, 2, 3, 4, 4, 6]


def test_banding_and_pruning_combined_stay_within_miss_probability():
    lsh = MinHashLSH(miss_probability=1e-4)
    prune_probability = sum(
        comb(n_compared, n_matches) * 0.75**n_matches * 0.25 ** (n_compared - n_matches)
        for n_compared, min_matches in lsh.least_matches.items()
        for n_matches in range(min_matches)
    )
    assert (
        0 < prune_probability
        and prune_probability + (1 - 0.75**lsh.band_rows) ** lsh.bands <= 1e-4
    )


def test_signature_matches_are_binomial_and_dissimilar_pairs_are_pruned():
    lsh, match_rates = MinHashLSH(), []
    for seed in range(300):
        *_, signatures = lsh.sketch(
            pa.array([generate_text(seed, 34), generate_text(seed, 44)])
        )
        match_rates.append(np.mean(np.equal(*map(list, signatures))))
    assert np.mean(match_rates) == pytest.approx(0.75, abs=0.006)
    assert np.std(match_rates) == pytest.approx(
        np.sqrt(0.75 * 0.25 / len(signatures[0])), rel=0.15
    )

    texts = [
        generate_text(1, 200),
        generate_text(1, 190),
        generate_text(1, 120) + " " + generate_text(2, 80),
    ]
    tile_fields = {"band": 0, "left": 0, "right": 0, "probe": True}
    tile = [
        {
            **tile_fields,
            "doc_id": i,
            "component": i,
            "n_shingles": n_shingles,
            "signature": signature,
        }
        for i, (n_shingles, _, signature) in enumerate(
            zip(*lsh.sketch(pa.array(texts)))
        )
    ]
    assert {row["doc_id"]: row["partners"] for row in lsh.screen(tile)} == {
        0: [1],
        1: [],
    }


def test_handles_edge_case_inputs(spark):
    text = generate_text(1, 50)
    docs = documents(
        spark, [text, text, text, text + " more", None], ids=[None, 1, 1, 2, 3]
    )
    docs = with_conflicting_columns(docs, "kept", "component_id", "signature")
    assert collect_multiset(find_near_duplicate_groups(docs)) == {
        (None, 46, None, True): 1,
        (1, 46, 1, True): 2,
        (2, 47, 1, False): 1,
        (3, 0, 3, True): 1,
    }
    assert collect_multiset(drop_near_duplicates(docs)) == collect_multiset(
        docs.filter("doc_id IS DISTINCT FROM 2")
    )
    assert find_near_duplicate_groups(docs.limit(0)).count() == 0
