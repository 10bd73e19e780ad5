"""Prunes boilerplate subtrees from a page layout using statistics from the site style tree."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import dropwhile

from swapmeet.llm.pages.outline import CONTAINER_TAGS

# The children's contribution to a node's importance decays by this factor per additional style.
ATTENUATION = 0.9
# A subtree is pruned if all its nodes have less than this fraction of the core's importance.
NOISE_THRESHOLD = 0.5
# The search for the article's core descends into a child with at least DOMINANT_SHARE of a node's
# information, unless the node's own text accounts for more than OWN_TEXT_SHARE.
DOMINANT_SHARE = 2 / 3
OWN_TEXT_SHARE = 0.1
# Multiplier for information inside an `article` or `main` element, or next to a title.
LANDMARK_FACTOR = 4
# A record list has repeated containers on at least this fraction of the pages with the core.
RECORDS_SHARE = 0.5


@dataclass(eq=False)
class LayoutNode:
    """A layout node, with statistics aggregated over all of the site's pages that contain it."""

    parent: int
    tag: str
    label: str
    furniture: bool
    styles: int
    # Number of pages that contain the node, and number on which it has repeated containers.
    pages: int
    records: int
    # Entropy-based importance scores in [0, 1] for the node's layout and text.
    presentation: float
    content: float
    # Mean length of the node's own text.
    chars: float

    children: list[LayoutNode] = field(default_factory=list)
    # Aggregated over the node and its descendants:
    importance: float = 0.0
    peak: float = 0.0
    size: float = 0.0
    information: float = 0.0
    titled: bool = False
    holds_title: bool = False

    def sum_up(self) -> None:
        """Compute the node's subtree statistics. Its children must already be aggregated."""
        children = self.children
        own_info = self.chars * self.content
        self.size = self.chars + sum(child.size for child in children)
        self.information = own_info + sum(child.weight for child in children)
        self.titled = self.tag in ("h1", "main") or any(
            child.titled for child in children
        )
        self.holds_title = self.is_title or any(child.holds_title for child in children)
        content_score = (
            own_info + sum(child.size * child.importance for child in children)
        ) / (self.size or 1)
        content_weight = ATTENUATION**self.styles if children else 1.0
        self.importance = (
            1 - content_weight
        ) * self.presentation + content_weight * content_score
        self.peak = max([self.importance, *(child.peak for child in children)])

    @property
    def weight(self) -> float:
        title_info = [child.information for child in self.children if child.is_title]
        if title_info or self.tag in ("article", "main"):
            return sum(title_info) + LANDMARK_FACTOR * (
                self.information - sum(title_info)
            )
        return self.information

    @property
    def is_title(self) -> bool:
        """Whether the node is an `h1` heading other than the site name."""
        return self.tag == "h1" and self.content >= NOISE_THRESHOLD

    @property
    def is_plain(self) -> bool:
        """Whether most of the node's information comes from its own paragraphs."""
        return self.chars * self.content > self.information / 2


def kept_nodes(nodes: Sequence[LayoutNode]) -> list[bool]:
    """Return a mask over `nodes` (parents first) marking those whose text is part of the article.

    The core is the smallest subtree with most of the information, i.e. non-link text that varies
    across pages. The article is the enclosing region identified by markup or by the title.
    Everything outside it is pruned except the title and lead. Inside it, subtrees are never pruned
    by size: only boilerplate, comment or teaser lists, and low-importance subtrees are removed,
    such as template notices between paragraphs.
    """
    _link_children(nodes, [True] * len(nodes))
    # Comments and ads vary as much as articles, so they must be detected from markup. Wrappers
    # such as "page with-sidebar" are exempt because they contain the title and most of the content.
    candidate_mask: list[bool] = []
    for node in nodes:
        is_wrapper = node.titled and node.weight > nodes[0].information / 2
        parent_is_candidate = node.parent < 0 or candidate_mask[node.parent]
        candidate_mask.append(
            parent_is_candidate and (is_wrapper or not node.furniture)
        )
    _link_children(nodes, candidate_mask)

    path = _trim_path_to_article(_path_to_core(nodes[0]))
    article = path[0]
    core = path[-1]
    wrappers = set(path[:-1])
    intro_nodes = _find_intro_nodes(nodes, article)
    record_lists = _find_record_lists(nodes, core)
    min_importance = NOISE_THRESHOLD * core.importance
    keep_mask: list[bool] = []
    for node, is_candidate in zip(nodes, candidate_mask):
        in_article = node in intro_nodes or (
            node.parent >= 0 and keep_mask[node.parent]
        )
        is_noise = node.peak < min_importance or node in record_lists
        keep_mask.append(
            node is core
            or node in wrappers
            or (is_candidate and in_article and not is_noise)
        )
    # A wrapper's importance comes from the core, so evaluate its own text separately.
    template_nodes = {node for node in wrappers if node.content < min_importance}
    return [keep and node not in template_nodes for node, keep in zip(nodes, keep_mask)]


def _find_record_lists(
    nodes: Sequence[LayoutNode], core: LayoutNode
) -> set[LayoutNode]:
    """Find comment or teaser lists: repeated containers other than those that make up the core."""

    def is_record_list(node: LayoutNode) -> bool:
        return node.records >= RECORDS_SHARE * core.pages and not node.is_plain

    core_parts = core.children if is_record_list(core) else []
    core_is_named = core.label.strip() != core.tag
    if core_is_named and core.parent >= 0 and is_record_list(nodes[core.parent]):
        core_parts = [*core_parts, core]
    core_labels = {part.label for part in core_parts if part.tag in CONTAINER_TAGS}

    # If the core has little text of its own, the article text is in its descendants.
    core_nodes = set() if core.is_plain else {core}
    for node in nodes[1:]:
        if nodes[node.parent] in core_nodes:
            core_nodes.add(node)
    return {
        node
        for node in nodes
        if is_record_list(node)
        and node not in core_nodes
        and core_labels.isdisjoint(child.label for child in node.children)
    }


def _find_intro_nodes(
    nodes: Sequence[LayoutNode], article: LayoutNode
) -> set[LayoutNode]:
    """If the article has no title, return all `h1` nodes and its earlier siblings after a title."""
    if any(child.titled for child in article.children):
        return set()
    prev_siblings = [
        node for node in nodes[: nodes.index(article)] if node.parent == article.parent
    ]
    lead = dropwhile(lambda node: not node.is_title, prev_siblings)
    return {*lead, *(node for node in nodes if node.tag == "h1")}


def _link_children(nodes: Sequence[LayoutNode], include_mask: Sequence[bool]) -> None:
    for node in nodes:
        node.children = []
    for node, is_included in zip(reversed(nodes), reversed(include_mask)):
        node.sum_up()
        if is_included and node.parent >= 0:
            nodes[node.parent].children.append(node)


def _path_to_core(node: LayoutNode) -> list[LayoutNode]:
    path = [node]
    while node.children and node.tag != "article":
        best = max(node.children, key=lambda child: child.weight)
        is_dominant = (
            best.tag in CONTAINER_TAGS
            and best.weight >= DOMINANT_SHARE * node.information
        )
        if (
            not is_dominant
            or node.chars * node.content > OWN_TEXT_SHARE * node.information
        ):
            break
        node = best
        path.append(node)
    return path


def _trim_path_to_article(path: list[LayoutNode]) -> list[LayoutNode]:
    """Trim the path to start at `article`, else `main`, else the deepest node with a title, if any.

    A `section` or `header` is only part of an article, so it is skipped even if it has the title.
    """
    tags = [node.tag for node in path]
    for landmark in ("article", "main"):
        if landmark in tags:
            return path[tags.index(landmark) :]
    candidate_indices = [
        i for i, tag in enumerate(tags) if tag not in ("section", "header")
    ]
    return path[max((i for i in candidate_indices if path[i].holds_title), default=0) :]
