import random
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, concat, inline, size

from swapmeet.llm.duplicates import lines as line_dedup
from swapmeet.llm.duplicates.lines import (
    split_into_chunks,
    remove_duplicate_chunks,
    sliding_line_windows,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def generate_lines(start_seed, count):
    return [generate_text(seed, 4) for seed in range(start_seed, start_seed + count)]


def deduplicate_sequentially(docs, min_lines=2):
    """Return expected texts by doc_id, dropping previously seen chunks and passages of any length."""
    seen_chunks = set()
    seen_passages = set()
    texts = {}
    for doc_id, chunks in (
        docs.select("doc_id", split_into_chunks(col("text")))
        .orderBy("doc_id")
        .collect()
    ):
        lines = tuple(line for chunk in chunks or [] for line in chunk.lines)
        is_nonblank = [bool(line.encode().strip()) for line in lines]
        spans = [
            (start, start + len(chunk_lines), seen_chunks)
            for start, chunk_lines in chunks or []
        ]
        for start, end in combinations(range(len(lines) + 1), 2):
            if is_nonblank[start] and is_nonblank[end - 1]:
                spans.append((start, end, seen_passages))
        removed_indices = set()
        for start, end, seen in spans:
            if sum(is_nonblank[start:end]) >= min_lines and lines[start:end] in seen:
                removed_indices.update(range(start, end))
            seen.add(lines[start:end])
        retained_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        texts[doc_id] = chunks and "\n".join(retained_lines)
    return texts


def random_corpus(spark):
    rng = random.Random(0)
    line_pool = ["a", "A", "a ", "", "é", "é", "b\r"]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(30))) for _ in range(300)]
    return documents(spark, EDGE_CASE_TEXTS + texts)


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_matches_sequential_deduplication(spark, min_lines):
    docs = random_corpus(spark)
    deduped = remove_duplicate_chunks(docs, min_lines)
    assert dict(deduped.select("doc_id", "text").collect()) == deduplicate_sequentially(
        docs, min_lines
    )


def test_exact_comparison_rejects_false_positive_candidates(spark, monkeypatch):
    def select_all_candidates(texts, min_lines):
        chunks_and_windows = concat(
            split_into_chunks(col("text")), sliding_line_windows(col("text"), min_lines)
        )
        candidates = texts.select("doc_id", "text_hash", inline(chunks_and_windows))
        candidates = candidates.withColumn("n_lines", size("lines"))
        return candidates.filter(
            r"size(filter(lines, line -> line RLIKE '\\S')) >= 2"
        ).drop("lines")

    monkeypatch.setattr(line_dedup, "_suspects", select_all_candidates)
    docs = random_corpus(spark)
    deduped = remove_duplicate_chunks(docs)
    assert dict(deduped.select("doc_id", "text").collect()) == deduplicate_sequentially(
        docs
    )


def test_removes_only_duplicate_passage_at_any_offset(spark):
    passage = generate_lines(0, 60)
    originals = [
        generate_lines(100 * i, i) + passage + generate_lines(1000 * i, 3)
        for i in range(1, 9)
    ]
    deduped = collect_by_id(
        remove_duplicate_chunks(documents(spark, list(map("\n".join, originals))))
    )
    assert deduped[0].text == "\n".join(originals[0])
    for doc_id, lines in list(enumerate(originals))[1:]:
        row = deduped[doc_id]
        removed_indices = {
            start + i for start, count in row.removed_spans for i in range(count)
        }
        assert row.text.split("\n") == [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        assert {lines[i] for i in removed_indices} <= set(passage)
        assert row.n_removed_lines == len(removed_indices) == 60


def test_fully_removes_short_duplicate_passages_at_start_middle_and_end(spark):
    texts, expected = [], []
    cases = product(range(2, 9), [(0, 3), (1, 1), (3, 2), (3, 0)], ["\n", "\n\n"])
    for case_index, (length, (n_before, n_after), separator) in enumerate(cases):
        lines = generate_lines(100 * case_index, 20)
        passage = separator.join(lines[:length])
        before = lines[10:][:n_before]
        after = lines[15:][:n_after]
        original_text = "\n".join([lines[8], passage, lines[9]])
        texts += [original_text, "\n".join([*before, passage, *after])]
        n_lines = passage.count("\n") + 1
        expected += [
            (original_text, 0, []),
            ("\n".join(before + after), n_lines, [(n_before, n_lines)]),
        ]
    deduped = remove_duplicate_chunks(documents(spark, texts)).orderBy("doc_id")
    assert (
        deduped.select("text", "n_removed_lines", "removed_spans").collect() == expected
    )


def test_removes_duplicates_within_long_document(spark):
    unique_lines = [f"line {i}" for i in range(60_000)]
    row = remove_duplicate_chunks(
        documents(spark, ["\n".join(unique_lines * 2)])
    ).first()
    assert row.text == "\n".join(unique_lines) and row.n_removed_lines == 60_000


def test_handles_edge_case_inputs(spark):
    two_lines = "first line\nsecond line"
    one_line = "one line"
    docs = documents(
        spark,
        [two_lines, two_lines, two_lines, one_line, one_line, None],
        ids=[None, None, 1, 1, 2, 3],
    )
    docs_with_conflicts = with_conflicting_columns(
        docs, "n_removed_lines", "starts", "row", "text_hash", "edit"
    )
    deduped = remove_duplicate_chunks(docs_with_conflicts).orderBy("doc_id", "text")
    assert [row.text for row in deduped.collect()] == [
        two_lines,
        two_lines,
        "",
        one_line,
        one_line,
        None,
    ]
    assert deduped.select("starts", "row", "n_removed_lines").first() == (
        "mine",
        "mine",
        0,
    )
    assert remove_duplicate_chunks(docs.limit(0)).count() == 0
