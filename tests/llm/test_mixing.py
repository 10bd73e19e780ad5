import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit

from swapmeet.llm.mixing import mix_sources, explode_copies, cyclic_weights
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, executed_plan

WEIGHTS = (5, 2, 1)


def compute_redistributed_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: WEIGHTS[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        size_per_weight = (
            sum(source_sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        sources_over_cap = [
            source
            for source in weights
            if size_per_weight * weights[source] > 3 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * source_sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    frequencies = {
        "B": 1,
        "a": 300,
        "b": 40,
        "c": 45,
        "d": 100,
        "é": 8,
        "￿": 30,
        "😀": 9,
        None: 20,
    }
    texts = [
        generate_text(seed, rng.randrange(40)) for seed in range(1500)
    ] + EDGE_CASE_TEXTS
    sources = rng.choices(list(frequencies), list(frequencies.values()), k=len(texts))
    return documents(spark, [*texts, ""], sources=[*sources, "wordless"])


def test_each_source_is_within_half_a_document_of_redistributed_target(corpus):
    rows = mix_sources(corpus, cyclic_weights(WEIGHTS)).collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        assert row.size == len((row.text or "").encode().split())
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_redistributed_targets(source_sizes)
    assert len(rows) == corpus.count()
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_sizes[row.source] - row.target) <= 20
        assert (
            row.copies - row.target // (row.source_size or 1) in (0, 1)
            and row.copies <= 3
        )


def test_mix_depends_on_seed_but_not_partitioning(corpus):
    def collect_mix(docs, seed):
        return collect_multiset(mix_sources(docs, cyclic_weights(WEIGHTS), seed=seed))

    assert (
        collect_mix(corpus.repartition(5), 0)
        == collect_mix(corpus, 0)
        != collect_mix(corpus, 1)
    )


def test_sampling_probabilities_follow_quality_weights(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "'web' AS source"
    )
    quality = expr("CASE doc_id % 4 WHEN 0 THEN 1 WHEN 1 THEN 4 WHEN 2 THEN 0 END")
    mixed = explode_copies(mix_sources(docs, lit(1), quality, share=0.1))
    assert not re.search("Python|Arrow", executed_plan(mixed))
    drop_rates = {
        group: 1 - n / 5000
        for group, n in mixed.groupBy(col("doc_id") % 4).count().collect()
    }
    assert set(drop_rates) == {0, 1} and drop_rates[1] == pytest.approx(
        drop_rates[0] ** 4, abs=0.04
    )


def test_handles_edge_case_inputs(spark):
    docs = documents(
        spark, ["a b", "a b", None, generate_text(1, 100_000)], ids=[1, 1, None, 2]
    )
    docs_with_conflicts = with_conflicting_columns(
        docs, "size", "Target", "key", "row", "weight"
    )
    mixed = mix_sources(docs_with_conflicts, cyclic_weights(WEIGHTS), share=2.0)
    assert mixed.select("copies", "key", "row").collect() == [(2, "mine", "mine")] * 4
    assert explode_copies(mixed).count() == 8
    assert mix_sources(docs.limit(0), cyclic_weights(WEIGHTS)).count() == 0
