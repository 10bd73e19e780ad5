"""Trains the toxicity model on a bounded sample of labelled documents.

Training learns three things: additional insult terms in any language, the weight of each grammar
pattern, and the coefficients that map evidence to a toxicity probability.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from swapmeet.functions.columns import sum_columns
from swapmeet.llm.columns import sanitize_text
from swapmeet.llm.tasks import map_column, slice_batches
from swapmeet.llm.toxicity.scoring import (
    ToxicityModel,
    features,
    length_normalization_factor,
    predict_probabilities,
)
from swapmeet.llm.toxicity.words import (
    SEED_LEXICON,
    TOKEN_PATTERN,
    entries_for,
    normalized,
)
from swapmeet.sources.scratch import materialize

MAX_EXAMPLES = 20_000
MIN_PRECISION = 0.5
# An entry gains up to 2 for each uncovered toxic document, and loses 1 for each clean one.
MIN_GAIN = 3
# Decay factor applied to a toxic document's weight for each known insult that matches it.
UNEXPLAINED_THRESHOLD = 0.25
COEFFICIENT_PRIOR_PRECISION = 0.25
WEIGHT_PRIOR_PRECISION = 1.0
FIT_ITERATIONS = 100


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on at most `max_examples` labelled documents, sampled by a hash of `doc_id`.

    `labels` has `doc_id` and `toxic` (0 or 1). Rows with a null in either are dropped. Labels are
    deduplicated by `doc_id`, and a document is toxic if any of its labels is. Returns the untrained
    model unless both classes are present. Other columns of both DataFrames are ignored.
    """
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = materialize(
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel()

    model = ToxicityModel(
        dict.fromkeys(_learn_insults(examples), "insult") | SEED_LEXICON
    )
    matches_df = map_column(
        examples,
        ["doc_id", "toxic"],
        col("text"),
        lambda texts: zip(*model.matches(texts)),
        "clauses map<string, long>, tokens long",
    )
    return _calibrate_model(
        model, sorted(matches_df.collect(), key=lambda row: row.doc_id)
    )


def _learn_insults(examples: DataFrame) -> list[str]:
    """Greedily select words and stems by their marginal gain in coverage of toxic documents.

    Selecting every entry correlated with toxicity would include all the rare words of a heavily
    duplicated document. For the same reason, examples are deduplicated by label and exact text.
    """
    deduped_ids = examples.groupBy("toxic", xxhash64("text")).agg(
        F.min("doc_id").alias("doc_id")
    )
    examples = examples.join(
        broadcast(deduped_ids.select("doc_id")), "doc_id", "left_semi"
    )
    clean_doc_counts = _find_candidate_entries(examples)
    known_insults = {word for word, role in SEED_LEXICON.items() if role == "insult"}
    doc_weights, postings = {}, defaultdict(list)
    for doc_id, counts in _count_matching_words(
        examples.filter("toxic"), known_insults | set(clean_doc_counts)
    ):
        doc_weights[doc_id] = UNEXPLAINED_THRESHOLD ** len(known_insults & set(counts))
        for word, count in counts.items():
            for entry in entries_for(word):
                postings[entry].append((doc_id, word, count))

    def count_new_matches(entry: str) -> Counter[int]:
        match_counts = Counter()
        for doc_id, word, count in postings[entry]:
            if word not in known_insults:
                match_counts[doc_id] += count
        return match_counts

    def get_priority(entry: str) -> tuple[float, int, str]:
        gain = sum(
            doc_weights[doc_id] * min(n, 2)
            for doc_id, n in count_new_matches(entry).items()
        )
        return clean_doc_counts[entry] - gain, -len(entry), entry

    # Lazy greedy selection: gains never increase, so an entry still on top once recomputed is best.
    selected = []
    heap = sorted(map(get_priority, clean_doc_counts))
    while heap and -heap[0][0] >= MIN_GAIN:
        *_, entry = cached_priority = heapq.heappop(heap)
        if (current_priority := get_priority(entry)) > cached_priority:
            heapq.heappush(heap, current_priority)
            continue
        selected.append(entry)
        for doc_id in count_new_matches(entry):
            doc_weights[doc_id] *= UNEXPLAINED_THRESHOLD
        known_insults.update(word for _, word, _ in postings[entry])
    return selected


def _count_matching_words(examples: DataFrame, entries: set[str]) -> list[Row]:
    """Return per-example counts of the words matching any of `entries`, sorted by `doc_id`."""

    def count_words(texts: pa.Array) -> list[list[dict[str, int]]]:
        counts = (
            Counter(TOKEN_PATTERN.findall(normalized(text)))
            for text in texts.to_pylist()
        )
        return [
            [
                {word: n for word, n in words.items() if matches_entry(word)}
                for words in counts
            ]
        ]

    def matches_entry(word: str) -> bool:
        return not entries.isdisjoint(entries_for(word))

    counts_df = map_column(
        examples, ["doc_id"], col("text"), count_words, "words map<string, long>"
    )
    return sorted(counts_df.collect(), key=lambda row: row.doc_id)


def _entries(tokens: Iterable[str]) -> Iterator[str]:
    return chain.from_iterable(map(entries_for, filter(str.isalpha, tokens)))


def _find_candidate_entries(examples: DataFrame) -> dict[str, int]:
    """Map each entry found mostly in toxic documents to its document frequency in clean ones."""

    def count_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            doc_freq, toxic_doc_freq = Counter(), Counter()
            for toxic, text in zip(*batch.to_pydict().values()):
                entries = set(_entries(set(TOKEN_PATTERN.findall(normalized(text)))))
                doc_freq.update(entries)
                toxic_doc_freq.update(entries if toxic else ())
            columns = [
                list(doc_freq),
                list(doc_freq.values()),
                [toxic_doc_freq.get(e, 0) for e in doc_freq],
            ]
            yield pa.record_batch(columns, schema)

    schema = pa.schema(
        {"entry": pa.string(), "documents": pa.int64(), "toxic": pa.int64()}
    )
    candidates_df = (
        examples.select("toxic", "text")
        .mapInArrow(count_entries, "entry string, documents long, toxic long")
        .groupBy("entry")
        .agg(*sum_columns(["documents", "toxic"]))
        .withColumn("precision", col("toxic") / (col("documents") + 1))
        .filter((col("toxic") > 1) & (col("precision") >= MIN_PRECISION))
    )
    return {row.entry: row.documents - row.toxic for row in candidates_df.collect()}


def _calibrate_model(model: ToxicityModel, matches: Sequence[Row]) -> ToxicityModel:
    """Fit the coefficients and log pattern weights with damped Gauss-Newton.

    A Gaussian prior regularizes towards the untrained model, so unseen patterns keep their weights.
    """
    patterns, weights = zip(*model.grammar.weights.items())
    counts = np.array(
        [[row.clauses.get(pattern, 0) for pattern in patterns] for row in matches]
    )
    n_tokens, labels = np.array([(row.tokens, row.toxic) for row in matches]).T
    prior_mean = np.concatenate([model.coefficients, np.log(weights)])
    prior_precision = np.repeat(
        [COEFFICIENT_PRIOR_PRECISION, WEIGHT_PRIOR_PRECISION], [3, len(patterns)]
    )
    params = prior_mean.copy()
    for _ in range(FIT_ITERATIONS):
        weighted_counts = counts * np.exp(params[3:])
        evidence = weighted_counts.sum(axis=1)
        feature_matrix = features(evidence, n_tokens)
        probs = predict_probabilities(feature_matrix, params[:3])
        evidence_grad = params[1] / (1 + evidence) + params[2] / (
            1 / length_normalization_factor(n_tokens) + evidence
        )
        jacobian = np.column_stack(
            [feature_matrix, weighted_counts * evidence_grad[:, None]]
        )
        gradient = jacobian.T @ (probs - labels) + prior_precision * (
            params - prior_mean
        )
        hessian = (jacobian.T * probs * (1 - probs)) @ jacobian + np.diag(
            prior_precision
        )
        step = np.linalg.solve(hessian, gradient)
        params -= step / max(2.0, np.abs(step).max())
    fitted_weights = dict(zip(patterns, np.exp(params[3:]).tolist()))
    return replace(
        model, weights=fitted_weights, coefficients=tuple(params[:3].tolist())
    )
