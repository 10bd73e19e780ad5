"""Byte-level BPE encoding and decoding using a lexicon of the corpus's most frequent words.

Spark counts every word in the corpus. The most frequent are encoded once and compiled into a
transducer, which each executor fetches once and memory-maps. All other words go through the exact
BPE merges on the fly, so the lexicon only affects performance, never the token ids.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, octet_length

from swapmeet.jvm import write_new_file
from swapmeet.llm.columns import columns_except, sanitize_text
from swapmeet.llm.tasks import map_column, share, slice_batches
from swapmeet.llm.tokens.encoding import resolve_tokenizer_path
from swapmeet.llm.tokens.lexicon import Lexicon, compile_lexicon
from swapmeet.llm.tokens.merges import (
    MAX_SHORT_WORD_BYTES,
    MergeTable,
    interleave_by_mask,
)
from swapmeet.llm.tokens.words import concat_nested_lists
from swapmeet.sources.scratch import new_folder

MAX_LEXICON_WORDS = 100_000


class BytePairCodec:
    """BPE codec that matches the `tokenizers` library, using a lexicon fitted to `corpus`.

    Only the `lexicon_words` most frequent words of at most `MAX_SHORT_WORD_BYTES` bytes are
    collected to the driver.
    """

    def __init__(
        self,
        corpus: DataFrame,
        tokenizer_file: str | None = None,
        lexicon_words: int = MAX_LEXICON_WORDS,
    ):
        spark = corpus.sparkSession
        merges = MergeTable(resolve_tokenizer_path(tokenizer_file))
        self._merges = share(spark, merges)
        words = self._frequent_words(corpus, lexicon_words)
        entries = zip(
            words.cast(pa.binary()).to_pylist(), merges.encode(words).to_pylist()
        )
        self.lexicon_file = new_folder(spark, "lexicon") + ".arrow"
        write_new_file(spark, self.lexicon_file, compile_lexicon(dict(entries)))
        spark.sparkContext.addFile(self.lexicon_file)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each row, replacing the `text` column with `ids`.

        Added tokens that appear in the text map to their own ids, but none are inserted. Null or
        empty text produces no ids, and texts and words are never truncated. Duplicate rows are
        preserved, and empty input returns no rows. Other columns pass through, except for an
        existing `ids` column.
        """
        merges = self._merges
        lexicon_name = posixpath.basename(self.lexicon_file)

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            words = merges.value.splitter.split(texts)
            dict_array = words.values.dictionary_encode()
            is_hit, hit_ids = Lexicon(SparkFiles.get(lexicon_name)).look_up(
                dict_array.dictionary
            )
            miss_ids = merges.value.encode(dict_array.dictionary.filter(~is_hit))
            return [
                concat_nested_lists(
                    words,
                    interleave_by_mask(is_hit, hit_ids, miss_ids).take(
                        dict_array.indices
                    ),
                )
            ]

        passthrough_cols = columns_except(docs, ["text", "ids"])
        return map_column(
            docs, passthrough_cols, sanitize_text(), encode_batch, "ids array<int>"
        )

    def decode(self, encoded_docs: DataFrame) -> DataFrame:
        """Decode each row, replacing the `ids` column with `text`.

        A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
        bytes become U+FFFD. Other columns pass through, except for an existing `text` column.
        """
        merges = self._merges
        return map_column(
            encoded_docs,
            columns_except(encoded_docs, ["text", "ids"]),
            coalesce(col("ids").cast("array<int>"), array()),
            lambda ids: [merges.value.decode(ids)],
            "text string",
        )

    def _frequent_words(self, corpus: DataFrame, limit: int) -> pa.StringArray:
        merges = self._merges

        def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                counts = merges.value.splitter.split(batch[0]).values.value_counts()
                yield pa.record_batch(counts.flatten(), names=["word", "uses"])

        top_words = (
            corpus.select(sanitize_text().alias("text"))
            .mapInArrow(count_words, "word string, uses long")
            .filter(octet_length("word") <= MAX_SHORT_WORD_BYTES)
            .groupBy("word")
            .agg(F.sum("uses").alias("uses"))
            .filter("uses > 1")
            .orderBy(desc("uses"), "word")
            .limit(limit)
        )
        return top_words.toArrow()["word"].cast(pa.string()).combine_chunks()
