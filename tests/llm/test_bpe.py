import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from swapmeet.llm.tokens import encoding
from swapmeet.llm.tokens.bpe import BytePairCodec
from swapmeet.llm.tokens.encoding import IDS, Encoder, resolve_tokenizer_path
from swapmeet.llm.tokens.lexicon import Lexicon, compile_lexicon
from swapmeet.llm.tokens.merges import MergeTable
from swapmeet.llm.tokens.words import concat_nested_lists
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [*"' stremvld1.\n\t é", "  ", "'ll", "<|endoftext|>", "ab" * 40]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)
thorough_settings = settings(max_examples=300, deadline=None, database=None)


@pytest.fixture(scope="module")
def merges():
    return MergeTable(resolve_tokenizer_path(None))


@pytest.fixture(scope="module")
def encoder():
    return Encoder()


def make_lexicon(directory, entries):
    (directory / "words.arrow").write_bytes(compile_lexicon(entries))
    return Lexicon(str(directory / "words.arrow"))


@thorough_settings
@given(texts=TEXTS)
def test_per_word_encoding_matches_reference_tokenizer(
    merges, encoder, library_ids, texts
):
    sliced = pa.array(["skipped", *texts])[1:]
    words = merges.splitter.split(sliced)
    expected = list(map(library_ids, texts))
    assert (
        concat_nested_lists(words, merges.encode(words.values)).to_pylist() == expected
    )
    assert encoder.encode(sliced).to_pylist() == expected


def test_encoder_returns_same_ids_when_cache_is_full(library_ids, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 50)
    encoder = Encoder()
    for text in [generate_text(seed, 40) for seed in (1, 2, 1, 3, 2)]:
        assert encoder.encode(pa.array([text])).to_pylist() == [library_ids(text)]


def test_encoder_falls_back_to_full_text_for_non_byte_level_tokenizer():
    path = str(resolve_tokenizer_path(None).with_name("word_bpe_49k.json"))
    texts = EDGE_CASE_TEXTS[1:]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert Encoder(path).encode(pa.array(texts)).to_pylist() == [
        encoded.ids for encoded in expected
    ]


@thorough_settings
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 50_300)))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(merges, tokenizer, ids):
    expected = tokenizer.decode(ids, skip_special_tokens=False)
    assert merges.decode(pa.array([[1], ids], IDS)[1:]) == [expected]


def test_lexicon_lookup_matches_only_exact_entries(tmp_path):
    entries = {
        b"tap": [1, 2],
        b"taps": [1, 2, 9],
        b"top": [1, 3],
        b"t": [4],
        "é".encode(): [5],
    }
    query_words = ["top", "ta", "taps", "tapss", "t", "x", "é", "tops", "tap"]
    found_mask, ids = make_lexicon(tmp_path, entries).look_up(pa.array(query_words))
    assert found_mask.tolist() == [word.encode() in entries for word in query_words]
    assert ids.to_pylist() == [[1, 3], [1, 2, 9], [4], [5], [1, 2]]


def test_lexicon_shares_suffix_states(tmp_path):
    prefixes = {b"w": 1, b"t": 2, b"b": 3}
    suffixes = {b"alked": 8, b"alking": 9}
    entries = {
        p + s: [prefix_id, suffix_id]
        for p, prefix_id in prefixes.items()
        for s, suffix_id in suffixes.items()
    }
    # States: start; after the first letter, a, l and k; after e; after i and n; complete word; end.
    assert make_lexicon(tmp_path, entries).n_states == 10


@pytest.mark.parametrize("lexicon_words", [0, 1000])
def test_corpus_encoding_matches_reference_tokenizer_and_round_trips(
    spark, library_ids, lexicon_words
):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        generate_text(1, 100_000),
        generate_text(2, 5000).replace(" ", ""),
    ]
    docs = documents(spark, texts)
    codec = BytePairCodec(docs, lexicon_words=lexicon_words)
    encoded = collect_by_id(codec.encode(docs))
    decoded = collect_by_id(codec.decode(codec.encode(docs)))
    for doc_id, text in enumerate(texts):
        assert encoded[doc_id].ids == library_ids(text)
        assert decoded[doc_id].text == (text or "")


def test_handles_edge_case_inputs(spark, library_ids):
    docs = with_conflicting_columns(
        documents(spark, ["Hi"] * 3, ids=[1, 1, None]), "IDS", "word", "_0"
    )
    codec = BytePairCodec(docs.limit(0))
    actual = codec.encode(docs).select("ids", "word", "_0", "`odd.name`").collect()
    assert actual == [(library_ids("Hi"), "mine", "mine", "mine")] * 3
    assert codec.encode(docs.limit(0)).count() == 0
    invalid_ids = spark.createDataFrame(
        [(None,), ([None, -1, 0, 10**6],)], "ids array<long>"
    )
    assert [row.text for row in codec.decode(invalid_ids).collect()] == ["", "!"]


def test_merge_table_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeTable(resolve_tokenizer_path(None).with_name("word_bpe_49k.json"))
