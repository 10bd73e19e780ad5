"""Text quality rules: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from swapmeet.functions.columns import matching_values
from swapmeet.llm.columns import WORD_PATTERN, let, columns_except, sanitize_text

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# The most frequent function words in English, German, French and Spanish, one language per line.
STOP_WORDS = tuple("""
    the of and to a in is that it was for on are as with be by this from at have not or but
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les des en un du une que est pour qui dans par sur au pas avec il
    de la que el en y a los del se las por un para con no una su al lo es como
    """.split())

# Each metric is a ratio of two counts: (numerator, denominator).
QUALITY_METRICS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "line_length": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Allowed range [low, high] for a metric, applied to texts with at least `from_words` words."""

    measure: str
    low: float = 0.0
    high: float = inf
    from_words: int = 0


THRESHOLDS = (
    Threshold("word_length", low=2.5, high=12),
    Threshold("symbols_per_word", high=0.2),
    Threshold("capital_share", high=0.5),
    # Skip short texts: a sentence or two of valid prose may contain no stop words.
    Threshold("stop_word_share", low=0.05, from_words=40),
    Threshold("stutter_share", high=0.3),
    Threshold("duplicate_line_share", high=0.4),
    Threshold("line_length", low=2),
)


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add statistics for `text`, plus `base_failed`, `failed_rules` and `kept`, to every row.

    A text fails the base rules if it has fewer than ten words, or if more than 20% of its words
    are in repeated 5-grams. `kept` is true if it passes the base rules and every threshold.

    Null text is treated as empty: all counts are 0 and it fails the base rules. A ratio passes its
    threshold if its denominator is zero or it equals a bound. Texts are never truncated. Rows are
    evaluated independently, including duplicates, and empty input returns no rows. Other columns
    pass through unless an output column has the same name.
    """
    result = let(
        _compute_text_stats(sanitize_text(), stop_words),
        lambda stats: _judged(stats, thresholds),
    )
    result_columns = docs.select(result.alias("verdict")).select("verdict.*").columns
    row = struct(*columns_except(docs, result_columns))
    return docs.select(row.alias("row"), result.alias("verdict")).select(
        "row.*", "verdict.*"
    )


def _judged(stats: Column, thresholds: Sequence[Threshold]) -> Column:
    def is_violated(rule: Threshold) -> Column:
        numerator, denominator = QUALITY_METRICS[rule.measure]
        in_range = try_divide(stats[numerator], stats[denominator]).between(
            rule.low, rule.high
        )
        return (n_words >= rule.from_words) & ~in_range

    n_words = stats["n_words"]
    is_repetitive = 100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    failed_rules = matching_values(
        (is_violated(rule), lit(rule.measure)) for rule in thresholds
    )
    return (
        stats.withField("base_failed", base_failed)
        .withField("failed_rules", failed_rules.cast("array<string>"))
        .withField("kept", ~base_failed & (size(failed_rules) == 0))
    )


def _compute_text_stats(text: Column, stop_words: Sequence[str]) -> Column:
    def build_stats(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    def split_and_count(text: Column) -> Column:
        words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return let(
            words,
            lambda words: let(lines, lambda lines: build_stats(text, words, lines)),
        )

    stop_word_variants = sorted({*stop_words, *map(str.capitalize, stop_words)})
    return let(text, split_and_count)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Only texts with a repeat require a sort."""
    ngrams = transform(
        sequence(lit(1), size(words) - WINDOW_WORDS + 1),
        lambda start: concat_ws(" ", F.slice(words, start, WINDOW_WORDS)),
    )

    def count_repeated_words(ngrams: Column) -> Column:
        has_repeats = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_repeats, let(_find_repeated_ngram_starts(ngrams), _count_covered_words)
        ).otherwise(0)

    return when(
        size(words) > WINDOW_WORDS, let(ngrams, count_repeated_words)
    ).otherwise(0)


def _find_repeated_ngram_starts(ngrams: Column) -> Column:
    """Return ascending start indices of repeated n-grams, found by comparing sorted neighbours."""

    def get_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            neighbours = [
                get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            ]
            return entry["window"].isin(*neighbours)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    indexed_ngrams = transform(
        ngrams, lambda x, i: struct(x.alias("window"), i.alias("start"))
    )
    return let(sort_array(indexed_ngrams), get_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted `starts`, counting overlaps once."""
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
