"""Extract the main text of web pages by composite text density, in one pass without a shuffle.

Each node is scored by its characters per tag, penalized for links, and by the sum of that density
over its children. The subtree with the highest sum is the core of the article, and the minimum
density on its path to the body is the threshold for including other content (Sun, Song and Liao,
"DOM Based Content Extraction via Text Density", 2011).

Density cannot distinguish a long comment or ad from a short article, so elements whose tag, role or
name marks them as boilerplate are removed first, and an `<article>` is kept or dropped as a unit.
If density selects the `<article>` containing the headline, content selected elsewhere is discarded.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardline.llm.batches import add_computed_columns
from wardline.llm.html_tree import HEADING_TAGS, Node, parse

# Tags, ARIA roles and class/id keywords that identify boilerplate around an article.
PERIPHERAL_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_TAGS = PERIPHERAL_TAGS | {"form"}
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)
# Tags and class/id keywords that identify an article. A header inside one is not the page header.
ARTICLE_TAGS = frozenset("article main".split())
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# Blocks that appear between an article's paragraphs and often have low text density.
CONTENT_BLOCK_TAGS = frozenset("blockquote dl figure ol pre table ul".split())
# A wrapper contains the headline and most of the page's non-link text, at least this many characters.
WRAPPER_CHARS = 200
# Minimum link count and link text ratio for an unlabeled element to be treated as a menu.
MENU_LINKS, MENU_LINK_SHARE = 3, 0.7

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as `has-sidebar` or `tag-social` do not describe the element itself.
_QUALIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S+"
)


def extract_main_text(
    pages: DataFrame, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add an `output` column with the article text of each page, replacing it if it exists.

    Character references are decoded, whitespace and `<br>` within a block collapse to one space,
    and blocks are joined with newlines in document order. A null or empty page, or one without an
    article, yields an empty string. Ties go to the outermost subtree, then the first. Pages may be
    malformed and of any length or depth. All rows, including duplicates, and all columns are kept.
    """
    return add_computed_columns(
        pages,
        [html],
        f"{output} string",
        lambda batch: [list(map(main_text, batch.to_pylist()))],
    )


def main_text(html: str | None) -> str:
    """Extract the article text from a single page."""
    page = parse(html or "")
    headline, article = _find_headline(page)
    nodes = _remove_boilerplate(
        page, _find_content_wrappers(page, headline, article), article
    )
    stats = measure(nodes)
    content_nodes = _collect_subtree_nodes(
        _find_content_roots(nodes, stats), nodes, stats
    )
    article_nodes = _collect_subtree_nodes({article}, nodes, stats)
    if not content_nodes.isdisjoint(article_nodes) and any(
        n.text and n.parent.tag not in HEADING_TAGS for n in article_nodes
    ):
        content_nodes = article_nodes
    return "\n".join(node.text for node in nodes if node.text and node in content_nodes)


@dataclass
class SubtreeStats:
    """Aggregate statistics for a subtree. `best` is its node with the highest density sum."""

    best: Node
    chars: int
    link_chars: int
    links: int
    tags: int
    density: float = 0.0
    density_sum: float = 0.0


def measure(nodes: list[Node]) -> dict[Node, SubtreeStats]:
    """Compute subtree statistics bottom-up. `nodes` must be in document order."""
    stats = {
        n: SubtreeStats(n, len(n.text), n.link_chars, n.links, tags=n.links)
        for n in nodes
    }
    for node in reversed(nodes[1:]):
        node_stats = stats[node]
        parent_stats = stats[node.parent]
        parent_stats.chars += node_stats.chars
        parent_stats.link_chars += node_stats.link_chars
        parent_stats.links += node_stats.links
        parent_stats.tags += node_stats.tags + (node.tag is not None)
    body_stats = stats[nodes[0]]
    for node in reversed(nodes):
        node_stats = stats[node]
        node_stats.density = compute_composite_density(
            node_stats, body_stats.link_chars / max(body_stats.chars, 1)
        )
        if node_stats.density_sum >= stats[node_stats.best].density_sum:
            node_stats.best = node
        if node.parent:
            parent_stats = stats[node.parent]
            parent_stats.density_sum += node_stats.density
            is_first = parent_stats.best is node.parent
            if (
                is_first
                or stats[node_stats.best].density_sum
                >= stats[parent_stats.best].density_sum
            ):
                parent_stats.best = node_stats.best
    return stats


def compute_composite_density(
    node_stats: SubtreeStats, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that decreases with link density."""
    if not node_stats.chars:
        return 0.0
    tags = max(node_stats.tags, 1)
    inverse_link_ratio = (
        node_stats.chars
        / max(node_stats.link_chars, 1)
        * tags
        / max(node_stats.links, 1)
    )
    link_penalty = (
        node_stats.chars
        / max(node_stats.chars - node_stats.link_chars, 1)
        * node_stats.link_chars
    )
    # Adding 1 keeps the base of the logarithm above one on pages with no links.
    base = math.log(link_penalty + page_link_ratio * node_stats.chars + math.e + 1)
    return node_stats.chars / tags * math.log(inverse_link_ratio, base)


def _find_content_roots(
    nodes: list[Node], stats: dict[Node, SubtreeStats]
) -> set[Node]:
    """Return the roots of the subtrees that make up the article."""
    body = nodes[0]
    path = list(_iter_self_and_ancestors(stats[body].best))
    articles = [node for node in path if node.tag == "article"]
    threshold = min(stats[node].density for node in path)
    dense_nodes = {articles[-1] if articles else body}
    for node in nodes:
        if (
            node.parent in dense_nodes
            and stats[node].density >= threshold
            and not _is_menu(node, stats[node])
        ):
            dense_nodes.add(node)
    roots = {stats[node].best for node in dense_nodes} | set(articles)
    containers = dense_nodes.intersection(path[:-1] if path[0].tag != "p" else path)
    containers |= {
        node for node in nodes if node.parent in containers and _is_header(node)
    }
    return roots | {
        node
        for node in nodes
        if node.parent in containers and _is_article_content(node, stats[node])
    }


def _collect_subtree_nodes(
    roots: set[Node | None], nodes: list[Node], stats: dict[Node, SubtreeStats]
) -> set[Node]:
    """Return the roots and their descendants, excluding nested menus."""
    collected: set[Node] = set()
    for node in nodes:
        if node in roots or (
            node.parent in collected and not _is_menu(node, stats[node])
        ):
            collected.add(node)
    return collected


def _find_headline(nodes: list[Node]) -> tuple[Node | None, Node | None]:
    """Return the first `<h1>` in an `<article>` and that article, or else the first `<h1>` and None.

    Headings in the page header or peripheral elements are site names or teasers and are ignored.
    """
    article_by_node: dict[Node | None, Node | None] = {None: None}
    for node in nodes:
        if node.parent not in article_by_node or node.tag in PERIPHERAL_TAGS:
            continue
        if node.tag != "header" or article_by_node[node.parent]:
            article_by_node[node] = (
                node if node.tag == "article" else article_by_node[node.parent]
            )
    headlines = (node for node in nodes if node.tag == "h1" and node in article_by_node)
    headline = min(
        headlines, key=lambda node: article_by_node[node] is None, default=None
    )
    return headline, article_by_node[headline]


def _find_content_wrappers(
    nodes: list[Node], headline: Node | None, article: Node | None
) -> set[Node]:
    """Return the elements wrapping the main content, which are exempt from boilerplate removal."""
    main_elements = (n for n in nodes if "main" in (n.tag, n.attributes.get("role")))
    if main_node := headline if article else next(main_elements, None):
        return set(_iter_self_and_ancestors(main_node))
    stats = measure(nodes)
    non_link_chars = {
        node: stats[node].chars - stats[node].link_chars
        for node in _iter_self_and_ancestors(headline)
    }
    min_chars = max(WRAPPER_CHARS, non_link_chars.get(nodes[0], 0) / 2)
    return {node for node, chars in non_link_chars.items() if chars >= min_chars}


def _remove_boilerplate(
    nodes: list[Node], wrappers: set[Node], article: Node | None
) -> list[Node]:
    """Drop boilerplate subtrees. An `<article>` nested in the main one is dropped as a comment."""
    container_by_node: dict[Node | None, Node | None] = {None: None}
    for node in nodes:
        if node.parent not in container_by_node:
            continue
        container = container_by_node[node.parent]
        name_tokens = _extract_name_tokens(node)
        in_main_article = article is not None and container is article
        is_comment = in_main_article and node.tag == "article"
        is_container = node.tag in ARTICLE_TAGS or not name_tokens.isdisjoint(
            ARTICLE_KEYWORDS
        )
        container = node if is_container and not in_main_article else container
        if node in wrappers or not (
            is_comment or _is_boilerplate(node, name_tokens, container is not None)
        ):
            container_by_node[node] = container
    return [node for node in nodes if node in container_by_node]


def _extract_name_tokens(node: Node) -> set[str]:
    if not node.attributes:
        return set()
    names = f"{node.attributes.get('class') or ''} {node.attributes.get('id') or ''}"
    return {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(_QUALIFIER_PATTERN.sub("", names))
    }


def _is_boilerplate(node: Node, name_tokens: set[str], in_article: bool) -> bool:
    if node.tag in BOILERPLATE_TAGS or node.attributes.get("role") in BOILERPLATE_ROLES:
        return True
    return not name_tokens.isdisjoint(BOILERPLATE_KEYWORDS) or (
        not in_article and _is_header(node)
    )


def _is_header(node: Node) -> bool:
    return node.tag == "header" or "header" in _extract_name_tokens(node)


def _is_article_content(node: Node, node_stats: SubtreeStats) -> bool:
    """Return whether an element adjacent to the article is part of it, regardless of length."""
    is_content_block = (
        node.tag in CONTENT_BLOCK_TAGS
        and node_stats.link_chars < MENU_LINK_SHARE * node_stats.chars
    )
    return is_content_block or node.tag in HEADING_TAGS or node.tag == "p"


def _is_menu(node: Node, node_stats: SubtreeStats) -> bool:
    mostly_links = (
        node_stats.links >= MENU_LINKS
        and node_stats.link_chars >= MENU_LINK_SHARE * node_stats.chars
    )
    return mostly_links and node.tag not in (None, "p")


def _iter_self_and_ancestors(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent
