from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from swapmeet import cli, llm
from swapmeet.llm import jobs, sql
from swapmeet.llm.duplicates.near import find_near_duplicate_groups
from swapmeet.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    query_duckdb,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_rows


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.run_nearest_vectors, sql.NEAREST_VECTORS_SQL),
        (jobs.run_near_duplicates, sql.NEAR_DUPLICATE_GROUPS_SQL),
        (jobs.run_quality_rules, sql.QUALITY_VERDICTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    assert collect_multiset(job(spark, sample_dir)) == Counter(
        query_duckdb(sample_dir, statement)
    )


def test_round_trip_digests_match_reference_tokenizer(spark, sample_dir, library_ids):
    expected = []
    for doc_id, text in (
        jobs.read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    ):
        ids = library_ids(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert collect_multiset(jobs.run_bpe_round_trip(spark, sample_dir)) == Counter(
        expected
    )


def test_token_counts_job_runs_from_cli(spark, sample_dir, library_ids, tmp_path):
    options = ["--work-dir", f"{tmp_path}/ledger", "--output", f"{tmp_path}/totals"]
    cli.main(["token_counts", sample_dir, *options], packages=[llm])
    texts = [row.text for row in jobs.read_corpus(spark, sample_dir).collect()]
    totals = (
        spark.read.parquet(f"{tmp_path}/totals")
        .groupBy()
        .sum("n_documents", "n_tokens")
    )
    assert collect_rows(totals) == [
        (len(texts), sum(len(library_ids(text)) for text in texts))
    ]


def test_each_pipeline_stage_applies_its_transformation(spark, sample_dir, library_ids):
    results = [jobs.read_corpus(spark, sample_dir)]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == results[0].dtypes
        results.append(materialize(stage(spark, results[-1], sample_dir)))
    _, non_toxic, line_deduped, near_deduped, mixed, encoded = results

    labels = jobs.read_corpus(spark, sample_dir, "labels")
    counts_before = collect_multiset(labels.select("toxic"))
    counts_after = collect_multiset(labels.join(non_toxic, "doc_id").select("toxic"))
    assert (
        counts_after[(1,)] <= 0.1 * counts_before[(1,)]
        and counts_after[(0,)] >= 0.98 * counts_before[(0,)]
    )
    assert line_deduped.join(non_toxic, ["doc_id", "text"], "left_anti").count() > 0
    assert line_deduped.filter("n_chars != length(text)").count() == 0
    representatives = find_near_duplicate_groups(line_deduped).filter("kept")
    assert collect_multiset(near_deduped) == collect_multiset(
        line_deduped.join(representatives, "doc_id", "left_semi")
    )
    assert set(collect_multiset(mixed)) < set(collect_multiset(near_deduped)) and max(
        collect_multiset(mixed).values()
    ) in (2, 3)
    expected = sorted((row.doc_id, library_ids(row.text)) for row in mixed.collect())
    assert sorted(collect_rows(encoded.select("doc_id", "ids"))) == expected


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, generate_text(1, 50_000)]], ids=["empty", "odd"]
)
def test_pipeline_handles_edge_case_inputs(spark, tmp_path, texts):
    docs = documents(spark, texts, [None, *range(len(texts))], [None] * len(texts))
    docs = with_conflicting_columns(
        docs.union(docs), "score", "kept", "copies", "ids", "n_removed_lines"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_multiset(result.select("doc_id")) == collect_multiset(
        docs.select("doc_id")
    )


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, data_dir):
        return docs.selectExpr("string(raise_error('made-up failure')) AS text")

    def run_pipeline(first_stage, second_stage):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [("lines", first_stage), ("ids", second_stage)]
        )
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")

    documents(spark, ["a\nb", "a\nb", "c"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with pytest.raises(Exception, match="made-up failure"):
        run_pipeline(corpus_pipeline.drop_repeated_lines, failing_stage)
    resumed = run_pipeline(failing_stage, corpus_pipeline.encode)
    assert sorted(collect_rows(resumed.select("doc_id", "n_tokens"))) == [
        (0, 3),
        (2, 1),
    ]
