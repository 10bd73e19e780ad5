"""Mixes sources to target weights by Efraimidis-Spirakis sampling, in built-in functions only.

A source's target is met by complete epochs first. For the rest, every document draws an
exponential key, divided by its quality weight, and documents are taken in order of key until their
sizes add up to what is missing. That is weighted sampling without replacement. A key depends on its
row alone, so the whole selection comes down to one cut-off key per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from swapmeet.llm.columns import (
    WORD_PATTERN,
    broadcast_if_fits,
    null_safe_join,
    columns_except,
    sanitize_text,
)
from swapmeet.operators.scans import group_sum, running_count, running_sum, scan
from swapmeet.sources.scratch import materialize

OUTPUT_COLUMNS = ("size", "source_size", "target", "copies", "taken")
MIN_QUALITY = 1e-30

_UNIFORM_BITS = 52


def word_count() -> Column:
    return regexp_count(sanitize_text(), lit(WORD_PATTERN))


def prose_quality() -> Column:
    """A quality weight in [0, 1] that falls quickly with the share of digits and symbols."""
    other = length(regexp_replace("text", r"[\p{L}\s]+", ""))
    return F.pow(1 - try_divide(other, length("text")), 4)


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Source weights that go round the given ones, in order of the sources' names."""
    return lit(list(map(float, weights)))[(col("place") - 1) % len(weights)]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    quality: Column | None = None,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Every row with its `size`, `source_size`, its source's `target`, `copies` and `taken`.

    `weight` is an expression of `source` and `place`, the source's rank by code point from 1, with
    null last. The sources divide `share` of all sizes by weight. No target exceeds `max_epochs`
    times its source's size; the excess goes to the others. A source misses its target by at most
    half of one document. `quality` and `size` are expressions of a row, by default `prose_quality`
    and `word_count`.

    A null source is a source. A null or empty text has size 0, and a text of any length is taken
    whole or not at all. A source without a positive weight gets nothing, and rows without a
    positive quality are drawn last. Rows with equal keys, such as repeated ones or those with null
    ids and equal quality, are taken together. No rows give no rows. Other columns pass through,
    unless a result has their name.
    """
    size = coalesce(word_count() if size is None else size, lit(0)).cast("long")
    drawn = docs.select(
        struct(*columns_except(docs, OUTPUT_COLUMNS)).alias("row"),
        "source",
        size.alias("size"),
        _key(prose_quality() if quality is None else quality, seed).alias("key"),
    )
    draws = materialize(drawn.drop("row"))
    plan = materialize(_with_cutoffs(_targets(draws, weight, share, max_epochs), draws))
    planned = null_safe_join(
        drawn, broadcast_if_fits(plan, octet_length("source")), ["source"]
    )
    copies = col("epochs") + when(col("key") <= col("cutoff"), 1).otherwise(0)
    mixed = planned.withColumns({"copies": copies, "taken": copies * col("size")})
    return mixed.select("row.*", *OUTPUT_COLUMNS)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of `mix_sources` as often as it is taken, with `epoch` from 1."""
    epochs = explode(sequence(lit(1), "copies"))
    return mixed.filter(col("copies") > 0).withColumn("epoch", epochs)


def _key(quality: Column, seed: int) -> Column:
    bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _UNIFORM_BITS)
    uniform = (bits + 0.5) / 2**_UNIFORM_BITS
    return -log(uniform) / _clamp_min(quality, MIN_QUALITY)


def _clamp_min(value: Column, floor: float) -> Column:
    """`value`, with the floor in the place of anything smaller, null or not a number."""
    return greatest(nanvl(value.cast("double"), lit(floor)), lit(floor))


def _targets(
    draws: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Per source: its size, its target, and the target as whole `epochs` and a `remainder`."""
    sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = {"unnamed": isnull("source"), "name": coalesce("source", lit(""))}
    placed = scan(
        materialize(sizes.withColumns(order)), [], list(order), place=running_count()
    )
    cap = col("source_size") * float(max_epochs)
    sources = materialize(
        placed.withColumns({"weight": _clamp_min(weight, 0.0), "cap": cap})
    )

    target = least("cap", col("weight") * _compute_target_per_weight(sources, share))
    epochs = coalesce(F.floor(try_divide(target, "source_size")), lit(0)).cast("int")
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
        (target - epochs * col("source_size")).alias("remainder"),
    )


def _compute_target_per_weight(sources: DataFrame, share: float) -> float:
    """What a unit of weight gets once every excess has been shared out again.

    Sources reach their caps in order of cap per weight. Supposing that those before a source are
    capped and the others are not gives a lower bound, and the right supposition attains it.
    """
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    fills = sources.filter("weight > 0").withColumn(
        "full_at", try_divide("cap", "weight")
    )
    summed = scan(
        fills,
        [],
        ["full_at", "place"],
        caps=running_sum("cap"),
        weights=running_sum("weight"),
        all_weights=group_sum("weight"),
    )
    left = budget - (col("caps") - col("cap"))
    uncapped = col("all_weights") - col("weights") + col("weight")
    return summed.agg(F.max(left / uncapped)).first()[0] or 0.0


def _with_cutoffs(targets: DataFrame, draws: DataFrame) -> DataFrame:
    """Add the largest key of the prefix whose sizes come nearest to the source's remainder."""
    summed = scan(draws, ["source"], ["key", "size"], through=running_sum("size"))
    remainders = broadcast_if_fits(
        targets.select("source", "remainder"), octet_length("source")
    )
    cutoffs = (
        null_safe_join(summed, remainders, ["source"])
        .filter(col("through") - col("size") / 2 < col("remainder"))
        .groupBy("source")
        .agg(F.max("key").alias("cutoff"))
    )
    return null_safe_join(targets, cutoffs, ["source"], "left")
