"""Near-duplicate detection with MinHash LSH, sequential Bayesian pruning and exact verification.

Exact duplicates are first reduced to one representative. Two representatives are a candidate pair
if they share a bucket, i.e. one signature band. A bucket's pairs are never fully materialized:

1. Every member is compared with its bucket's first member. This connects most of a near-duplicate
   group, however large, in time linear in its size.
2. If a bucket still has several components, the members outside the largest one are compared with
   all other members, in tiles of bounded size. Every candidate pair is therefore either compared
   or already connected, with no cap on bucket size.

Widely shared boilerplate can fill a bucket with dissimilar documents, so documents with too many
unique shingles to reach the similarity threshold are pruned from the buckets first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from swapmeet.llm.columns import broadcast_if_fits, sanitize_text
from swapmeet.llm.duplicates.minhash import MinHashLSH
from swapmeet.llm.tasks import map_column, map_groups
from swapmeet.operators.graph.components import connected_components
from swapmeet.operators.graph.edges import assign_group_ids
from swapmeet.operators.joins import prepare_for_skew_join
from swapmeet.sources.scratch import materialize

MEMBERS_PER_BLOCK = 256
# Blocks of long documents have fewer members so that a tile's shingle sets fit in memory.
SHINGLES_PER_BLOCK = 250_000
# Splitting a star replicates only its hubs, so star tiles can be smaller than a block.
STARS_PER_BLOCK = 4
# Counting unique shingles is worth the cost for members of buckets with more blocks than this.
LARGE_BUCKET_BLOCKS = 2

_BUCKET_KEY = ["band", "bucket"]
# A tile compares the probe documents in block `left` with the members of block `right`.
_TILE_KEY = [*_BUCKET_KEY, "left", "right"]
_SCREENED_SCHEMA = (
    "band int, bucket long, left long, right long, doc_id long, component long,"
    " partners array<long>"
)


def find_near_duplicate_groups(
    docs: DataFrame,
    lsh: MinHashLSH | None = None,
    block_members: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Words are lowercased (ASCII only), and a text shorter than a shingle counts as one shingle.
    `component_id` is the smallest id in the connected component, and that document is kept.

    Null or wordless texts have no shingles and match nothing. Texts are never truncated, and the
    similarity threshold is inclusive. A row with a null id has a null component and is kept.
    Duplicate rows get the same result. If different texts share an id, the smallest is used to
    verify its matches. Empty input gives empty output, and other columns are ignored.
    """
    lsh = lsh or MinHashLSH()
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    schema = "n_shingles long, digest binary, signature binary"
    sketches = materialize(
        map_column(texts, ["doc_id"], col("text"), lsh.sketch, schema)
    )
    is_valid = isnotnull("doc_id") & (col("n_shingles") > 0)
    valid = sketches.filter(is_valid)
    min_ids = materialize(valid.groupBy("digest").agg(F.min("doc_id").alias("doc_id")))
    deduped = materialize(
        valid.join(min_ids, ["doc_id", "digest"], "left_semi").drop("digest")
    )

    labels = _ComponentFinder(texts, deduped, lsh, block_members).components()
    groups = assign_group_ids(labels).select(col("node").alias("doc_id"), "group")
    digest_components = min_ids.join(groups, "doc_id", "left").select(
        "digest", coalesce("group", "doc_id").alias("component_id")
    )
    grouped = valid.join(digest_components, "digest").select(
        "doc_id", "n_shingles", "component_id"
    )
    singletons = sketches.filter(~is_valid).select("doc_id", "n_shingles", "doc_id")
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return grouped.union(singletons).withColumn("kept", is_representative)


def drop_near_duplicates(docs: DataFrame, lsh: MinHashLSH | None = None) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` keeps, with all their columns."""
    groups = find_near_duplicate_groups(docs, lsh)
    duplicate_ids = broadcast_if_fits(
        materialize(groups.filter(~col("kept")).select("doc_id"))
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


class _ComponentFinder:
    """Finds connected components of near duplicates from the sketches of distinct texts."""

    def __init__(
        self, texts: DataFrame, sketches: DataFrame, lsh: MinHashLSH, block_members: int
    ):
        self._sketches = sketches
        self._similarity = lsh
        self._members = _drop_singleton_buckets(self._memberships(block_members))
        candidate_ids = materialize(self._members.select("doc_id").distinct())
        texts = texts.join(broadcast_if_fits(candidate_ids), "doc_id", "left_semi")
        self._texts = materialize(texts.withColumn("text", col("text").cast("binary")))
        hot_doc_ids = self._members.filter(col("blocks") > LARGE_BUCKET_BLOCKS).select(
            "doc_id"
        )
        if not hot_doc_ids.isEmpty():
            self._members = self._without_hopeless(materialize(hot_doc_ids.distinct()))

    def components(self) -> DataFrame:
        """Return (`node`, `label`) for every document with at least one match."""
        stars = connected_components(self._links(self._star_tiles()))
        cross_edges = self._links(self._remaining_tiles(stars))
        if cross_edges.isEmpty():
            return stars
        merged = connected_components(cross_edges).toDF("label", "merged")
        relabelled = stars.join(merged, "label", "left").select(
            "node", coalesce("merged", "label").alias("label")
        )
        return relabelled.union(
            merged.toDF("node", "label").join(stars, "node", "left_anti")
        )

    def _memberships(self, block_members: int) -> DataFrame:
        """Return each document's bucket in every band and the `load` it adds to a block."""
        width = self._similarity.band_rows
        bands = explode(sequence(lit(0), lit(self._similarity.bands - 1)))
        return self._sketches.withColumn("band", bands).select(
            "band",
            xxhash64(substring("signature", col("band") * width + 1, width)).alias(
                "bucket"
            ),
            "doc_id",
            "n_shingles",
            greatest("n_shingles", lit(SHINGLES_PER_BLOCK // block_members)).alias(
                "load"
            ),
        )

    def _without_hopeless(self, doc_ids: DataFrame) -> DataFrame:
        """Remove the documents in `doc_ids` from buckets where they provably have no match.

        Sets of sizes a and b with Jaccard similarity t share t / (1 + t) * (a + b) shingles. A
        document can share only shingles that occur in another member of its buckets, and b is at
        least the smallest set size in the bucket.
        """
        members = self._members
        percent = self._similarity.percent
        buckets = (
            members.join(doc_ids, "doc_id", "left_semi").select(*_BUCKET_KEY).distinct()
        )
        neighbor_ids = (
            members.join(prepare_for_skew_join(buckets), _BUCKET_KEY, "left_semi")
            .select("doc_id")
            .distinct()
        )
        texts = self._texts.join(neighbor_ids, "doc_id", "left_semi")
        hash_shingles = self._similarity.shingle_hashes
        unique_counts = (
            map_column(
                texts, ["doc_id"], col("text"), hash_shingles, "hashes array<long>"
            )
            .select("doc_id", explode("hashes").alias("hash"))
            .groupBy("hash")
            .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
            .filter("doc_id = last")
            .groupBy("doc_id")
            .agg(count("*").alias("own"))
            .join(doc_ids, "doc_id", "left_semi")
        )
        max_overlap = col("n_shingles") - coalesce("own", lit(0))
        can_match = (100 + percent) * max_overlap >= percent * (
            col("n_shingles") + col("smallest")
        )
        candidates = members.join(unique_counts, "doc_id", "left").filter(can_match)
        return _drop_singleton_buckets(
            materialize(candidates.drop("own", "first", "smallest", "blocks"))
        )

    def _star_tiles(self) -> DataFrame:
        """Build tiles that compare each document with its hubs, the first members of its buckets.

        A document is assigned only to the tile of its smallest hub, and its other hubs are
        replicated to that tile. Its load therefore counts once for itself and once per hub.
        """
        spokes = materialize(
            self._members.filter(col("doc_id") != col("first"))
            .groupBy("doc_id")
            .agg(collect_set("first").alias("hubs"), F.max("load").alias("load"))
            .withColumn("bucket", array_min("hubs"))
        )
        load = F.sum(col("load") * (1 + size("hubs"))) * STARS_PER_BLOCK
        large_stars = materialize(
            spokes.groupBy("bucket").agg(_block_count(load)).filter("blocks > 1")
        )
        stars = spokes.join(broadcast_if_fits(large_stars), "bucket", "left").fillna(
            {"blocks": 1}
        )
        exploded = prepare_for_skew_join(stars).select(
            lit(0).alias("band"),
            "bucket",
            lit(0).cast("long").alias("left"),
            (1 + _assign_block("blocks")).alias("right"),
            "hubs",
            posexplode(array_prepend("hubs", col("doc_id"))).alias("place", "doc_id"),
        )
        spoke_hubs = when(col("place") == 0, col("hubs")).otherwise(array())
        tiles = exploded.withColumns({"component": col("doc_id"), "hubs": spoke_hubs})
        return tiles.drop("place").distinct()

    def _remaining_tiles(self, labels: DataFrame) -> DataFrame:
        """Build tiles for the pairs in each bucket that are not yet compared or connected.

        Members outside the bucket's main component fill its first blocks and are the only probes.
        """
        members = materialize(
            self._members.filter(col("doc_id") != col("first"))
            .join(labels.toDF("doc_id", "label"), "doc_id", "left")
            .withColumn("component", coalesce("label", "doc_id"))
            .select("band", "bucket", "doc_id", "load", "component")
        )
        in_main = col("component") == col("main")
        probe_blocks = col("probe_blocks")
        block = when(in_main, probe_blocks + _assign_block("main_blocks"))
        n_paired_blocks = probe_blocks + when(in_main, 0).otherwise(col("main_blocks"))
        return (
            members.join(
                prepare_for_skew_join(_find_multi_component_buckets(members)),
                _BUCKET_KEY,
            )
            .withColumn("block", block.otherwise(_assign_block("probe_blocks")))
            .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
            .select(
                "band",
                "bucket",
                least("block", "other").alias("left"),
                greatest("block", "other").alias("right"),
                "doc_id",
                "component",
                (col("block") <= col("other")).alias("probe"),
            )
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Return edges (`src`, `dst`) between components with a verified match in `tiles`."""
        with_sketches = tiles.join(self._sketches, "doc_id")
        screened = map_groups(
            with_sketches, _TILE_KEY, self._similarity.screen, _SCREENED_SCHEMA
        )
        with_texts = screened.join(self._texts, "doc_id")
        return materialize(
            map_groups(
                with_texts, _TILE_KEY, self._similarity.confirm, "src long, dst long"
            )
        )


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop single-member buckets and add each bucket's `first` id and size statistics."""
    min_aggs = F.min("doc_id").alias("first"), F.min("n_shingles").alias("smallest")
    buckets = (
        members.groupBy(*_BUCKET_KEY)
        .agg(*min_aggs, _block_count(F.sum("load")), count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    return materialize(
        members.join(broadcast_if_fits(materialize(buckets)), _BUCKET_KEY)
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return multi-component buckets, their `main` component and block counts in and outside it."""
    return (
        members.groupBy(*_BUCKET_KEY, "component")
        .agg(F.sum("load").alias("load"))
        .groupBy(*_BUCKET_KEY)
        .agg(
            F.max(struct("load", "component"))["component"].alias("main"),
            _block_count(F.max("load"), "main_blocks"),
            _block_count(F.sum("load") - F.max("load"), "probe_blocks"),
        )
        .filter("probe_blocks > 0")
    )


def _block_count(load: Column, name: str = "blocks") -> Column:
    return ceil(load / SHINGLES_PER_BLOCK).alias(name)


def _assign_block(blocks: str) -> Column:
    return pmod(xxhash64("doc_id"), col(blocks))
