"""Main-text extraction using site style trees, based on Yi, Liu and Li (KDD 2003).

The DOMs of a host's pages are merged into one tree. Entropy separates template, whose layout or
text repeats on every page, from content, which varies across pages. The tree is built by
aggregation as a table with one row per node, so no task ever holds a whole site. Pages with the
same nodes share a layout, and each layout is pruned once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    inline,
    length,
    lit,
    log,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from swapmeet.functions.columns import sum_columns
from swapmeet.llm.columns import broadcast_if_fits, sanitize_text
from swapmeet.llm.pages.outline import PageOutline, fingerprint, normalize_numbers
from swapmeet.llm.pages.pruning import LayoutNode, kept_nodes
from swapmeet.llm.tasks import map_column
from swapmeet.operators.joins import prepare_for_skew_join
from swapmeet.sources.scratch import materialize

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#\s]*)"

_OUTLINE_SCHEMA = """
    layout binary,
    nodes array<struct<key: long, parent: int, tag: string, label: string, furniture: boolean>>,
    features array<struct<key: long, feature: long, chars: long, plain: long, records: boolean>>,
    blocks array<struct<node: int, text: string>>
"""
_LAYOUT_NODE_COLUMNS = (
    "parent tag label furniture styles pages records presentation content chars".split()
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, the article `text` and its length `n_chars` for each input row.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with \\n in page order.

    Null or empty `html` gives empty text. There is no limit on page length or depth, and unclosed
    tags end with their parent. A page whose `url` is null or has no host is treated as its own
    site, so only markup and links are used. Duplicate rows get the same result, null ids pass
    through, empty input gives empty output, and other columns are ignored.
    """
    outlines = parse_page_outlines(pages)
    layouts = materialize(_prune_layouts(outlines, build_style_tree(outlines)))
    article_blocks = F.filter("blocks", lambda block: col("kept")[block["node"]])
    return (
        outlines.join(broadcast_if_fits(layouts, size("kept")), "layout")
        .select(
            "page_id", "url", array_join(article_blocks["text"], "\n").alias("text")
        )
        .withColumn("n_chars", length("text").cast("long"))
    )


def parse_page_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page once and materialize its nodes, node features and text blocks."""
    host = nullif(regexp_extract(lower("url"), HOST_PATTERN, 1), lit(""))
    site_key = coalesce(host, xxhash64("html").cast("string"))
    keyed_html = concat_ws(" ", site_key, sanitize_text("html"))
    outlines = map_column(
        pages, ["page_id", "url"], keyed_html, _parse_outline_batch, _OUTLINE_SCHEMA
    )
    return materialize(outlines, compression="zstd")


def build_style_tree(outlines: DataFrame) -> DataFrame:
    """Return one row per node of each site, with its `presentation` and `content` importance.

    A feature (a style or a text block) has entropy log n / log m if it appears on n of the m pages
    that contain the node. Importance is one minus the mean entropy of the node's features. Text is
    weighted by length, and link text counts as template. For smoothing, 2 is added to m so that
    sites with few pages give only weak evidence.
    """

    def compute_importance(weight: Column, total: Column) -> Column:
        entropy = F.sum(weight * log("pages")) / log(node_pages + 2)
        return coalesce(try_divide(F.sum(weight) - entropy, total), lit(0.0))

    is_style = col("chars") == 0
    style_pages = when(is_style, col("pages"))
    node_pages = F.sum(style_pages)
    record_pages = count_if("records").alias("records")
    return (
        outlines.select(inline("features"))
        .groupBy("key", "feature")
        .agg(count("*").alias("pages"), *sum_columns(["chars", "plain"]), record_pages)
        .groupBy("key")
        .agg(
            count_if(is_style).alias("styles"),
            F.sum("records").alias("records"),
            node_pages.alias("node_pages"),
            # Round so that results do not depend on floating-point summation order.
            F.round(compute_importance(style_pages, node_pages), 9).alias(
                "presentation"
            ),
            F.round(compute_importance(col("plain"), F.sum("chars")), 9).alias(
                "content"
            ),
            (F.sum("chars") / node_pages).alias("chars"),
        )
        .withColumnRenamed("node_pages", "pages")
    )


def _parse_outline_batch(sited: pa.Array) -> Iterator[tuple]:
    return zip(*[_parse_outline(*page.split(" ", 1)) for page in sited.to_pylist()])


def _parse_outline(
    host: str, html: str
) -> tuple[bytes, list[tuple], list[tuple], list[tuple]]:
    page = PageOutline(host, html)
    chars, non_link_chars = Counter(), Counter()
    for block in page.blocks:
        feature = page.nodes[block.node].key, fingerprint(normalize_numbers(block.text))
        chars[feature] += len(block.text)
        non_link_chars[feature] += block.plain
    texts = [
        (*feature, chars[feature], non_link_chars[feature], False) for feature in chars
    ]
    styles = [
        (node.key, fingerprint(f"\n{node.style}"), 0, 0, node.records)
        for node in page.nodes
    ]
    nodes = [
        (node.key, node.parent, node.tag, node.label, node.furniture)
        for node in page.nodes
    ]
    blocks = [(block.node, block.text) for block in page.blocks]
    return xxh3_128_digest(repr(nodes).encode()), nodes, styles + texts, blocks


def _prune_layouts(outlines: DataFrame, style_tree: DataFrame) -> DataFrame:
    """Compute the `kept` node mask for each layout. Each group holds at most one page's nodes."""

    def prune_batch(layouts: pa.Array) -> list[list[list[bool]]]:
        node_lists = (
            [LayoutNode(**node) for node in layout.as_py()] for layout in layouts
        )
        return [list(map(kept_nodes, node_lists))]

    indexed_node = struct("place", struct(*_LAYOUT_NODE_COLUMNS).alias("branch"))
    layouts = (
        outlines.select("layout", posexplode("nodes").alias("place", "node"))
        .select("layout", "place", "node.*")
        .distinct()
        .join(prepare_for_skew_join(style_tree), "key")
        .groupBy("layout")
        .agg(sort_array(collect_list(indexed_node))["branch"].alias("nodes"))
    )
    return map_column(
        layouts, ["layout"], col("nodes"), prune_batch, "kept array<boolean>"
    )
