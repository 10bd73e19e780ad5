"""Converts a document's grammar matches into a toxicity probability."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from swapmeet.llm.columns import columns_except, sanitize_text
from swapmeet.llm.tasks import map_column, share
from swapmeet.llm.toxicity.grammar import Grammar
from swapmeet.llm.toxicity.words import (
    ROLES,
    SEED_LEXICON,
    TOKEN_PATTERN,
    RoleTagger,
    normalized,
)

# Added to each text's token count when computing density (evidence per 100 tokens).
SMOOTHING_TOKENS = 25

_TRIGGER_ROLES = frozenset(map(ROLES.index, ("insult", "harm")))


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model of a document's evidence, the total weight of its matched clauses.

    Defaults to the English seed lexicon and the grammar's weights. Use `fit_toxicity` to train one.
    """

    lexicon: Mapping[str, str] = field(default_factory=SEED_LEXICON.copy)
    grammar: Grammar = field(default_factory=Grammar)
    # Per-pattern overrides of the grammar's default weights.
    weights: Mapping[str, float] = field(default_factory=dict)
    # Log-odds coefficients, one per column of `features`.
    coefficients: tuple[float, ...] = (-4.0, 3.0, 2.0)

    def matches(self, texts: pa.Array) -> Iterator[tuple[dict[str, int], int]]:
        """Yield each text's clause counts by pattern and its token count."""
        tagger = RoleTagger(self.lexicon)
        for text in texts.to_pylist():
            roles = tagger.roles(TOKEN_PATTERN.findall(normalized(text)))
            clauses = (
                () if _TRIGGER_ROLES.isdisjoint(roles) else self.grammar.clauses(roles)
            )
            yield dict(Counter(clauses)), len(roles)

    def scores(
        self, clauses: Sequence[Mapping[str, int]], n_tokens: Sequence[int]
    ) -> np.ndarray:
        weights = {**self.grammar.weights, **self.weights}
        evidence = [
            sum(n * weights[pattern] for pattern, n in counts.items())
            for counts in clauses
        ]
        return predict_probabilities(
            features(np.array(evidence), np.array(n_tokens)), self.coefficients
        )


def length_normalization_factor(n_tokens: np.ndarray) -> np.ndarray:
    return 100 / (n_tokens + SMOOTHING_TOKENS)


def features(evidence: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Return one feature row per document: intercept, log1p(evidence) and log1p(density)."""
    density = evidence * length_normalization_factor(n_tokens)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(density)]
    )


def predict_probabilities(
    feature_matrix: np.ndarray, coefficients: Sequence[float]
) -> np.ndarray:
    return (1 + np.tanh((feature_matrix * coefficients).sum(axis=1) / 2)) / 2


def score_toxicity(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Add a `score` column in [0, 1] and a `clauses` column of match counts by pattern.

    The score depends only on `text`, which is never truncated. A null or empty text gets the same
    low score as any text without a match. Duplicate rows are kept and get the same score, and empty
    input produces empty output. Other columns pass through, but existing `score` and `clauses`
    columns are replaced.
    """
    shared_model = share(docs.sparkSession, model or ToxicityModel())

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, Sequence[dict[str, int]]]:
        clauses, n_tokens = zip(*shared_model.value.matches(texts))
        return shared_model.value.scores(clauses, n_tokens), clauses

    passthrough_columns = columns_except(docs, ["score", "clauses"])
    return map_column(
        docs,
        passthrough_columns,
        sanitize_text(),
        score_batch,
        "score double, clauses map<string, long>",
    )
