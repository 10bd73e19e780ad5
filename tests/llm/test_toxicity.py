"""Toxicity model tests. All insults and threats are synthetic and target no real person."""

import random

import pytest

from swapmeet.llm.jobs import held_out, read_corpus, run_toxicity, train_toxicity
from swapmeet.llm.toxicity.scoring import ToxicityModel, score_toxicity
from swapmeet.llm.toxicity.training import fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"

CLAUSES = [
    ("You are such an idiot.", {"aimed insult": 1}, True),
    ("Stupid idiots like you!", {"aimed insult": 1}, True),
    ("I will kill you", {"threat": 1}, True),
    ("You deserve to die.", {"threat": 1}, True),
    ("It isn’t late, but you’re a moron.", {"aimed insult": 1}, True),
    ('He wrote "fine." You are an idiot.', {"aimed insult": 1}, True),
    ("Please take out the trash.", {"insult": 1}, False),
    ("Thank you. The trash is gone.", {"insult": 1}, False),
    ("This will kill the process.", {}, False),
    ("You are not an idiot.", {"negated aimed insult": 1}, False),
    ("I will never hurt you.", {"negated threat": 1}, False),
    ("The witness said, you are an idiot.", {"reported aimed insult": 1}, False),
    ('The note read "I will kill you".', {"reported threat": 1}, False),
    ("Kim said you are not stupid.", {"reported negated aimed insult": 1}, False),
]


def test_score_depends_on_clause_context(spark):
    rows = score_toxicity(documents(spark, [text for text, *_ in CLAUSES])).collect()
    assert [(row.text, row.clauses, row.score >= 0.5) for row in rows] == CLAUSES


def test_negation_and_reported_speech_weights_multiply():
    weights = ToxicityModel().grammar.weights
    negated = weights["negated aimed insult"]
    reported = weights["reported aimed insult"]
    expected = weights["threat"] * negated * reported
    assert weights["reported negated threat"] == pytest.approx(expected)


def test_learns_new_insult_stem_without_overfitting_to_duplicate_documents(spark):
    rng = random.Random(0)

    def make_toxic_text(seed):
        return f"{generate_text(seed, 20)} zorg{generate_text(rng.random(), 1)}. zorg{generate_text(rng.random(), 1)}"

    texts = [*map(make_toxic_text, range(30)), *[make_toxic_text(99)] * 40]
    texts += [generate_text(seed, 20) + " zorg" for seed in range(100, 400)]
    labels = spark.createDataFrame(
        [(i, int(i < 70)) for i in range(len(texts))], LABEL_SCHEMA
    )
    model = fit_toxicity(documents(spark, texts), labels)
    eval_docs = documents(
        spark, ["zorgix, zorgux", "zorg, zorg", generate_text(99, 20)]
    )
    assert [row.score >= 0.5 for row in score_toxicity(eval_docs, model).collect()] == [
        1,
        0,
        0,
    ]


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    scored_df = run_toxicity(spark, large_dir).filter("held_out")
    rows = scored_df.join(read_corpus(spark, large_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)
    # Some low-quality documents are labelled toxic although their text no longer contains an insult.
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert all(row.predicted for row in rows if row.toxic and row.quality)


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = read_corpus(spark, sample_dir, "labels")
    flipped_labels = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(held_out().cast("int"))
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus(spark, sample_dir).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    model = train_toxicity(spark, sample_dir)
    flipped_model = train_toxicity(spark, str(tmp_path))
    assert (model.lexicon, model.coefficients) == (
        flipped_model.lexicon,
        flipped_model.coefficients,
    )


def test_handles_edge_case_inputs(spark):
    long_text = (
        generate_text(1, 100_000) + ". I will kill you. You idiot. You should die."
    )
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, long_text, long_text],
        ids=[*range(len(EDGE_CASE_TEXTS)), -1, None],
    )
    docs = with_conflicting_columns(docs.union(docs), "Score", "toxic", "clauses")
    labels = [(-1, 1), (-1, 0), (0, 0), (1, 0), (2, None), (None, 1), (999, 1)]
    labels = with_conflicting_columns(
        spark.createDataFrame(labels, LABEL_SCHEMA), "text"
    )
    for model in (
        fit_toxicity(docs, labels),
        fit_toxicity(docs.limit(0), labels.limit(0)),
    ):
        scored_df = score_toxicity(docs, model)
        assert scored_df.count() == docs.count()
        assert {
            doc_id
            for doc_id, row in collect_by_id(scored_df).items()
            if row.score >= 0.5
        } == {-1, None}
    assert score_toxicity(docs.limit(0)).count() == 0
