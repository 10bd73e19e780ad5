import re
from collections import Counter

from swapmeet.llm.jobs import read_corpus, run_quality_rules
from swapmeet.llm.quality import Threshold, evaluate_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import executed_plan

CLEAN_TEXT = "The coin was struck in the north and it is one of the few that are known."


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    repetitive_texts = [
        "a " * 5,
        "a " * 6,
        "a b c d e x a b c d e",
        "p\n \np\n \np \nq # <b>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        generate_text(1, 100_000) + " " + generate_text(1, 300),
    ]
    rows_by_id = collect_by_id(evaluate_quality(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == brute_force(text or "")


def test_failed_rules_lists_violated_thresholds(spark):
    cases = {
        CLEAN_TEXT: [],
        CLEAN_TEXT.upper(): ["capital_share"],
        CLEAN_TEXT.replace(" ", "|* "): ["symbols_per_word"],
        CLEAN_TEXT.replace(" ", "\n"): ["line_length"],
        " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()): ["stutter_share"],
        generate_text(2, 60): ["stop_word_share"],
        "a b c d e f g h i j k": ["word_length"],
    }
    rows_by_id = collect_by_id(evaluate_quality(documents(spark, list(cases))))
    assert [rows_by_id[i].failed_rules for i in range(len(cases))] == list(
        cases.values()
    )
    assert [row.doc_id for row in rows_by_id.values() if row.kept] == [0]


def test_thresholds_are_inclusive_and_base_rules_always_apply(spark):
    docs = documents(spark, ["aa bb cc dd ee ff gg hh ii jj", None, "", "too short"])
    for thresholds in ([Threshold("word_length", 2, 2)], []):
        actual = (
            evaluate_quality(docs, thresholds).select("base_failed", "kept").collect()
        )
        assert actual == [(False, True)] + [(True, False)] * 3


def test_handles_edge_case_inputs(spark):
    docs = documents(spark, [CLEAN_TEXT] * 3, ids=[1, 1, None], sources=[None] * 3)
    quality_df = evaluate_quality(
        with_conflicting_columns(docs, "KEPT", "n_words", "row", "verdict")
    )
    actual = quality_df.select(
        "kept", "n_words", "row", "verdict", "`odd.name`"
    ).collect()
    assert actual == [(True, 17, "mine", "mine", "mine")] * 3
    assert evaluate_quality(docs.limit(0)).count() == 0


def test_quality_filter_runs_in_linear_time_without_shuffle_or_python_udfs(spark):
    filtered_df = (
        evaluate_quality(documents(spark, [generate_text(3, 100_000)]))
        .filter("kept")
        .select("doc_id")
    )
    assert not re.search("Exchange|Python|Arrow|Generate", executed_plan(filtered_df))


def test_quality_predictions_match_labels(spark, sample_dir):
    quality_df = run_quality_rules(spark, sample_dir).filter("NOT base_failed")
    rows = quality_df.join(read_corpus(spark, sample_dir, "labels"), "doc_id").collect()
    assert sum(row.kept == row.quality for row in rows) >= 0.98 * len(rows)
