"""Jobs that run each text operator over a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from swapmeet.llm.duplicates.lines import remove_duplicate_chunks
from swapmeet.llm.duplicates.minhash import MinHashLSH
from swapmeet.llm.duplicates.near import find_near_duplicate_groups
from swapmeet.llm.mixing import mix_sources, cyclic_weights
from swapmeet.llm.pages.style_tree import extract_main_text
from swapmeet.llm.quality import evaluate_quality
from swapmeet.llm.search import quantize, search_top_k
from swapmeet.llm.tokens.bpe import MAX_LEXICON_WORDS, BytePairCodec
from swapmeet.llm.tokens.ledger import TokenLedger
from swapmeet.llm.tokens.shards import digest_token_shards, write_token_shards
from swapmeet.llm.toxicity.scoring import ToxicityModel, score_toxicity
from swapmeet.llm.toxicity.training import MAX_EXAMPLES, fit_toxicity
from swapmeet.sources.scratch import new_folder
from swapmeet.sources.tables import table_path

TOXICITY_THRESHOLD = 0.5
NUM_FOLDS = 5
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def held_out() -> Column:
    """Return whether a document is in the fold held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def train_toxicity(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, excluding the held-out fold."""
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity(read_corpus(spark, data_dir), labels, max_examples)


def run_toxicity(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Score each document for toxicity by matching its clauses against a weighted grammar."""
    model = train_toxicity(spark, data_dir, max_examples)
    scored = score_toxicity(
        read_corpus(spark, data_dir).select("doc_id", "text"), model
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def run_token_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Sync token counts with the corpus and return totals by source, language and tokenizer."""
    ledger = TokenLedger(spark, work_dir or new_folder(spark, "token-counts"))
    ledger.synchronize(
        read_corpus(spark, data_dir), ledger.next_batch(), tokenizer_file
    )
    return ledger.totals()


def run_line_dedup(spark: SparkSession, data_dir: str, min_lines: int = 2) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence."""
    deduped = remove_duplicate_chunks(read_corpus(spark, data_dir), min_lines)
    return deduped.select("doc_id", "text", "n_removed_lines")


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def run_token_shards(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all token ids to seekable Zstandard shards, then read them back and return digests."""
    shard_dir = work_dir or new_folder(spark, "token-shards")
    write_token_shards(read_corpus(spark, data_dir), shard_dir, tokenizer_file)
    return digest_token_shards(spark, shard_dir)


def run_nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Run an exact top-k inner product search, using every `query_step`-th vector as a query."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return search_top_k(vectors.filter(col("vec_id") % query_step == 0), vectors, k)


def run_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    percent: int = 75,
    miss_probability: float = 1e-5,
) -> DataFrame:
    """Group exact and near-duplicate documents, and mark one per group as kept."""
    lsh = MinHashLSH(percent=percent, miss_probability=miss_probability)
    return find_near_duplicate_groups(read_corpus(spark, data_dir), lsh)


def run_source_mix(
    spark: SparkSession,
    data_dir: str,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document, cycling source weights through 5, 2, 1."""
    docs = read_corpus(spark, data_dir)
    weight = cyclic_weights(SOURCE_WEIGHTS)
    mixed = mix_sources(docs, weight, share=share, max_epochs=max_epochs, seed=seed)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against quality thresholds for length, symbols, stop words and lines."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    evaluated = evaluate_quality(read_corpus(spark, data_dir))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def run_bpe_round_trip(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    lexicon_words: int = MAX_LEXICON_WORDS,
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    codec = BytePairCodec(docs, tokenizer_file, lexicon_words)
    ids_csv = array_join(col("ids").cast("array<string>"), ",")
    digests = {"n_tokens": size("ids").cast("long"), "ids_sha256": sha2(ids_csv, 256)}
    decoded = codec.decode(codec.encode(docs).withColumns(digests))
    return decoded.select("doc_id", *digests, sha2("text", 256).alias("decoded_sha256"))
