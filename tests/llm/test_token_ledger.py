import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from swapmeet.llm.tokens.encoding import resolve_tokenizer_path
from swapmeet.llm.tokens.ledger import TokenLedger
from swapmeet.sources.outputs import AppendOnlyLog
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

CHANGE_SCHEMA = """doc_id long, tokenizer string, source string, lang string, n_tokens long,
             sequence long, deleted boolean"""


def test_totals_match_full_recount_after_each_batch_including_replays(spark, tmp_path):
    rng, state = random.Random(0), {}
    ledger = TokenLedger(spark, str(tmp_path))
    for batch_id in range(4):
        choices = [
            [*range(15), None],
            ["v1", "v2"],
            ["a", "b", None],
            ["en", None],
            [None, 3, 70],
        ]
        rows = [(*map(rng.choice, choices), i, rng.random() < 0.3) for i in range(40)]
        changes = with_conflicting_columns(
            spark.createDataFrame(rows * 2, CHANGE_SCHEMA), "sign", "old", "new"
        )
        for commit_id in (batch_id, batch_id, 0):
            ledger.commit(changes, commit_id)

        for doc_id, version, source, lang, n_tokens, _, deleted in rows:
            state[doc_id, version] = (
                None if deleted else ((source, lang, version), n_tokens or 0)
            )
        counts_by_group = defaultdict(list)
        for group, n_tokens in filter(None, state.values()):
            counts_by_group[group].append(n_tokens)
        expected = {
            (*group, len(counts), sum(counts))
            for group, counts in counts_by_group.items()
        }
        assert set(collect_rows(ledger.totals())) == expected


@pytest.mark.parametrize("failing", ["deltas", "documents", "totals"])
def test_commit_is_atomic_and_retry_applies_batch_exactly_once(
    spark, tmp_path, monkeypatch, failing
):
    def make_changes(n_tokens):
        return spark.createDataFrame(
            [(1, "v", "a", "en", n_tokens, 0, False)], CHANGE_SCHEMA
        )

    def failing_write(log, batch_id, df, original_write=AppendOnlyLog.write):
        if log.path.endswith(failing):
            raise OSError("made-up failure")
        original_write(log, batch_id, df)

    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit(make_changes(10), 0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendOnlyLog, "write", failing_write)
        ledger.commit(make_changes(7), 1)
    assert collect_rows(ledger.totals()) == [("a", "en", "v", 1, 10)]
    TokenLedger(spark, str(tmp_path)).commit(make_changes(7), 1)
    assert collect_rows(ledger.totals()) == [("a", "en", "v", 1, 7)]


def test_commit_breaks_ties_accepts_empty_batches_and_rejects_gaps(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    tied_rows = [(1, 5, False), (1, 6, None), (2, 9, False), (2, 1, True)]
    changes = spark.createDataFrame(
        tied_rows, "doc_id long, n_tokens int, deleted boolean"
    )
    assert ledger.totals().count() == 0
    ledger.commit(changes, 0)
    ledger.commit(changes.limit(0), 1)
    assert collect_rows(ledger.totals()) == [(None, None, None, 1, 6)]
    with pytest.raises(ValueError, match="cannot follow"):
        ledger.commit(changes, 3)


def test_synchronize_commits_only_changed_documents_per_tokenizer(
    spark, library_ids, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        "to be revised",
        "to be deleted",
    ]
    *unchanged_ids, updated_id, deleted_id = range(len(texts))
    new_texts = [*texts[:-2], "revised at some length", "inserted"]
    docs = documents(spark, new_texts, ids=[*unchanged_ids, updated_id, None])
    alt_tokenizer_path = resolve_tokenizer_path(None).with_name("word_bpe_49k.json")

    ledger = TokenLedger(spark, str(tmp_path))
    ledger.synchronize(documents(spark, texts), 0)
    ledger.synchronize(
        with_conflicting_columns(docs.union(docs), "tokenizer", "n_tokens", "deleted"),
        1,
    )
    ledger.synchronize(docs, 2, str(alt_tokenizer_path))
    signs = set(collect_rows(ledger.deltas(1).select("doc_id", "sign")))
    assert signs == {(updated_id, -1), (updated_id, 1), (deleted_id, -1), (None, 1)}

    encode = Tokenizer.from_file(str(alt_tokenizer_path)).encode
    assert collect_rows(
        ledger.totals().orderBy("tokenizer").select("n_documents", "n_tokens")
    ) == [
        (len(new_texts), sum(len(library_ids(text)) for text in new_texts)),
        (
            len(new_texts),
            sum(
                len(encode(text or "", add_special_tokens=False)) for text in new_texts
            ),
        ),
    ]
    ledger.synchronize(docs.limit(0), 3)
    assert [row.tokenizer.split("@")[0] for row in ledger.totals().collect()] == [
        alt_tokenizer_path.stem
    ]
