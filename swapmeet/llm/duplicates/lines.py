"""Removes repeated runs of lines by content-defined chunking, in built-in functions only.

A hash rolls over the hashes of a text's lines, and a chunk begins wherever it has a local minimum.
That depends on a few nearby lines alone, so a passage is cut in the same places wherever it stands.
Chunks have three lines on average. The cuts near a passage's ends depend on the text around it, so
the window that begins at every line is compared too, which finds all that the chunks leave. Hashes
find the chunks and windows that may be repeated, and only those have their bytes shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from swapmeet.llm.columns import broadcast_if_fits, null_safe_join, let, columns_except
from swapmeet.sources.scratch import materialize

OUTPUT_COLUMNS = ("n_removed_lines", "removed_spans")
ROLLING_HASH_LINES = 2

# The hash of the text tells apart rows that share an id.
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_SPAN_COLUMNS = ["start", "n_lines"]
_OCCURRENCE_KEY = [*_DOCUMENT_KEY, *_SPAN_COLUMNS]


def remove_duplicate_chunks(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """Every row, its `text` without the passages that stand earlier in the corpus.

    Earlier means in a smaller `doc_id` or beginning further up in the same text, so of three equal
    lines in a row one is left. A passage is any run of lines of which `min_lines` are not blank.
    Blank lines within it go with it, and those around it only as part of a repeated chunk.
    `n_removed_lines` and `removed_spans`, an array of (`start` from 0, `n_lines`) for each unbroken
    run, say what went. Lines end at \\n and are compared byte for byte.

    Null and empty texts stay as they are, and a text that loses every line becomes empty. Texts
    of any length are read whole. A null id comes first, and different texts under one id are
    ordered by their hash. Rows equal in id and text are one document, and each gets its result.
    No rows give no rows. Other columns pass through, unless a result has their name.
    """
    keyed = docs.select(
        struct(*columns_except(docs, OUTPUT_COLUMNS)).alias("row"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
        "text",
    )
    texts = keyed.drop("row")
    repeats = _find_duplicate_occurrences(texts, _suspects(texts, min_lines))
    marked = null_safe_join(
        keyed, _collect_spans_per_document(repeats), _DOCUMENT_KEY, "left"
    )

    edit = when(isnotnull("starts"), let(split("text", "\n"), _remove_spans))
    edited = marked.select("row", "text", edit.alias("edit"))
    spans = coalesce("edit.spans", array())
    lines = aggregate(
        spans, lit(0).cast("long"), lambda total, span: total + span["n_lines"]
    )
    return edited.select(
        col("row").withField("text", coalesce("edit.text", "text")).alias("row"),
        lines.alias("n_removed_lines"),
        spans.alias("removed_spans"),
    ).select("row.*", *OUTPUT_COLUMNS)


def split_into_chunks(text: Column) -> Column:
    """The text's chunks in order, as (`start`, `lines`). Together they hold every line."""

    def cut(lines: Column, starts: Column) -> Column:
        def chunk(start: Column, i: Column) -> Column:
            length = coalesce(get(starts, i + 1), size(lines)) - start
            return struct(
                start.alias("start"), F.slice(lines, start + 1, length).alias("lines")
            )

        return transform(starts, chunk)

    def of_lines(lines: Column) -> Column:
        rolled = let(transform(lines, lambda line: xxhash64(line)), _rolling_hashes)
        return let(let(rolled, _chunk_starts), lambda starts: cut(lines, starts))

    return let(split(text, "\n"), of_lines)


def sliding_line_windows(text: Column, width: int) -> Column:
    """Every run of `width` lines that are not blank, with those between, as (`start`, `lines`)."""

    def cut(lines: Column, filled: Column) -> Column:
        def window(last: Column, i: Column) -> Column:
            held = F.slice(lines, filled[i] + 1, last - filled[i] + 1)
            return struct(filled[i].alias("start"), held.alias("lines"))

        return transform(F.slice(filled, width, size(filled)), window)

    def of_lines(lines: Column) -> Column:
        places = transform(lines, lambda line, i: when(_is_non_blank(line), i))
        return let(array_compact(places), lambda filled: cut(lines, filled))

    return let(split(text, "\n"), of_lines)


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _rolling_hashes(hashes: Column) -> Column:
    """At each line, a cyclic-polynomial hash of the window that ends there."""

    def rotated(value: Column, bits: int) -> Column:
        return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))

    def window(current: Column, i: Column) -> Column:
        ages = range(1, ROLLING_HASH_LINES)
        earlier = [rotated(coalesce(get(hashes, i - age), lit(0)), age) for age in ages]
        return reduce(lambda left, right: left.bitwiseXOR(right), earlier, current)

    return transform(hashes, window)


def _chunk_starts(rolled: Column) -> Column:
    """Line 0 and the local minima. None is so near an end as to leave a chunk of one line."""

    def start(value: Column, i: Column) -> Column:
        lowest = (i > 1) & (value < get(rolled, i - 1)) & (value <= get(rolled, i + 1))
        return when((i == 0) | lowest, i)

    return array_compact(transform(rolled, start))


def _suspects(texts: DataFrame, min_lines: int) -> DataFrame:
    """The places of the removable chunks and windows whose hash occurs twice.

    The unique ones are taken away by place, so that no join has a common passage as its key.
    """

    def exceeds_window(chunk: Column) -> Column:
        """A chunk that is just one window would be counted twice, as a copy of itself."""

        def exceeds(filled: Column) -> Column:
            tight = filled[0] & element_at(filled, -1)
            return size(array_remove(filled, False)) >= min_lines + tight.cast("int")

        return let(transform(chunk["lines"], _is_non_blank), exceeds)

    text = col("text")
    # Windows of one line would not cover the blank lines within a passage.
    widths = [min_lines] if min_lines > 1 else [1, 2]
    parts = concat(
        F.filter(split_into_chunks(text), exceeds_window),
        *[sliding_line_windows(text, n) for n in widths],
    )
    hashed = materialize(
        texts.select(*_DOCUMENT_KEY, inline(parts))
        .withColumn("n_lines", size("lines"))
        .select(*_OCCURRENCE_KEY, xxhash64("lines").alias("hash"))
    )
    unique = (
        hashed.groupBy("hash")
        .agg(
            count("*").alias("copies"),
            *[F.min(name).alias(name) for name in _OCCURRENCE_KEY],
        )
        .filter("copies = 1")
    )
    return null_safe_join(
        hashed.select(*_OCCURRENCE_KEY),
        unique.select(*_OCCURRENCE_KEY),
        _OCCURRENCE_KEY,
        "left_anti",
    )


def _find_duplicate_occurrences(texts: DataFrame, suspects: DataFrame) -> DataFrame:
    """The suspects that are not the first with the same bytes."""

    def with_bytes(lines: Column) -> Column:
        def part(start: Column, length: Column) -> Column:
            held = array_join(F.slice(lines, start + 1, length), "\n").cast("binary")
            return struct(
                start.alias("start"), length.alias("n_lines"), held.alias("bytes")
            )

        return zip_with("starts", "lengths", part)

    wanted = _collect_spans_per_document(suspects)
    firsts = (
        null_safe_join(texts, wanted, _DOCUMENT_KEY)
        .select(*_DOCUMENT_KEY, inline(let(split("text", "\n"), with_bytes)))
        .groupBy("bytes")
        .agg(F.min(struct(*_OCCURRENCE_KEY)).alias("first"))
        .select("first.*")
    )
    places = wanted.select(
        *_DOCUMENT_KEY, inline(arrays_zip("starts", "lengths")).alias(*_SPAN_COLUMNS)
    )
    return null_safe_join(places, firsts, _OCCURRENCE_KEY, "left_anti")


def _collect_spans_per_document(places: DataFrame) -> DataFrame:
    """A row for each document, with the `starts` and `lengths` of its places in order."""
    spans = sort_array(collect_set(struct(*_SPAN_COLUMNS)))
    listed = places.groupBy(*_DOCUMENT_KEY).agg(
        spans["start"].alias("starts"), spans["n_lines"].alias("lengths")
    )
    return broadcast_if_fits(materialize(listed), 8 * size("starts"))


def _remove_spans(lines: Column) -> Column:
    """The `text` that the row's `starts` and `lengths` leave, and the `spans` that they cover."""

    def span(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), (end - start).alias("n_lines"))

    def edit(removed: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), removed)
        text = array_join(transform(kept, lambda i: lines[i]), "\n")
        after = transform(removed, lambda i: i + 1)
        spans = zip_with(
            array_except(removed, after), array_except(after, removed), span
        )
        return struct(text.alias("text"), spans.alias("spans"))

    covered = zip_with(
        "starts", "lengths", lambda start, n: sequence(start, start + n - 1)
    )
    return let(array_distinct(flatten(covered)), edit)
