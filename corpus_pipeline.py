"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return the `documents` schema. Each result is checkpointed as Parquet in shared storage,
so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from swapmeet.llm.duplicates.lines import remove_duplicate_chunks
from swapmeet.llm.duplicates.near import drop_near_duplicates
from swapmeet.llm.jobs import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read_corpus,
    train_toxicity,
)
from swapmeet.llm.mixing import mix_sources, explode_copies, cyclic_weights
from swapmeet.llm.tokens.bpe import BytePairCodec
from swapmeet.llm.toxicity.scoring import score_toxicity
from swapmeet.sources.outputs import publish_once
from swapmeet.sources.scratch import new_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.5. Null and empty texts are kept."""
    scored_df = score_toxicity(
        docs.select(*DOCUMENT_COLUMNS), train_toxicity(spark, sf_dir)
    )
    return scored_df.filter(col("score") < TOXICITY_THRESHOLD).select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines and drop documents that become empty as a result."""
    has_removed_lines = col("n_removed_lines") > 0
    return (
        remove_duplicate_chunks(docs.select(*DOCUMENT_COLUMNS))
        .withColumn(
            "n_chars", when(has_removed_lines, length("text")).otherwise(col("n_chars"))
        )
        .filter(~has_removed_lines | (col("n_chars") > 0))
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster, and all texts with no words."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document 0 to 3 times with its original id."""
    mixed_df = mix_sources(
        docs.select(*DOCUMENT_COLUMNS), cyclic_weights(SOURCE_WEIGHTS)
    )
    return explode_copies(mixed_df).select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its BPE token `ids` and `n_tokens`. A null text has no tokens."""
    encoded_df = BytePairCodec(docs).encode(docs.select(*DOCUMENT_COLUMNS))
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to `work_dir/<stage>`.

    An interrupted run resumes after its last completed stage when given the same `work_dir`.
    Every stage ignores extra columns, treats duplicate rows identically, and returns no rows for
    empty input. See each stage's operator for null handling and tie-breaking.
    """
    docs = read_corpus(spark, sf_dir)
    output_dir = work_dir or new_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = publish_once(
            spark, f"{output_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
