"""Extract a page's main text using tag-path ratios.

The paragraphs of an article share a tag path with high text and punctuation density, while
boilerplate such as menus and notices has low density (Wu et al., "Web News Extraction via Path Ratios",
2013). Each path's ratios are combined into one score, smoothed so that headings and lists benefit
from nearby paragraphs, and compared with the page's highest score.
"""

import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from barsignals.llm.batches import with_text_udf_columns
from barsignals.llm.html_blocks import HEADING_TAGS, Block, Page, parse_page

# A path is content if its smoothed score reaches this fraction of the highest path score.
CONTENT_THRESHOLD = 0.2

# Decay factor per tree level when a score propagates outside its own container.
LEVEL_DECAY = 0.15

# Standard deviation, in blocks, of the Gaussian smoothing in document order.
SMOOTHING_DISTANCE = 3.0

# Score multiplier for paths outside the article, on pages with article markup.
OUTSIDE_ARTICLE_WEIGHT = 0.0004

# Link density above which the content under a heading is treated as a link list.
LINK_DENSITY_THRESHOLD = 0.8

_PUNCTUATION_PATTERN = re.compile("[.,;:!?…。，、；：！？،؟।]")


def extract_main_text(
    pages: DataFrame, threshold: float = CONTENT_THRESHOLD
) -> DataFrame:
    """Add or replace the ``text`` column with the main text extracted from the full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a blank line. Null, empty and contentless pages yield an empty string, and tied paths are
    treated equally. Rows are processed independently, including duplicates; empty input gives empty output.
    """

    def extract_batch(html_batch: pa.Array) -> list[tuple[str]]:
        return [
            (extract_page_text(html, threshold),) for html in html_batch.to_pylist()
        ]

    return with_text_udf_columns(pages, "html", extract_batch, "text string")


def extract_page_text(html: str, threshold: float = CONTENT_THRESHOLD) -> str:
    page = parse_page(html)
    blocks = [block for block in page.blocks if not block.element.is_furniture]
    if not blocks:
        return ""
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.element.path].append(block)

    title_paths = _find_title_paths(page, blocks)
    has_article_markup = _has_main_article_markup(blocks, title_paths)
    title_index = next(
        (index for index, block in enumerate(blocks) if block.element.tag == "h1"), None
    )
    proximity = _compute_title_proximity(page, blocks, title_index)
    path_scores = {
        path: _compute_path_score(nodes, has_article_markup) * proximity[path]
        for path, nodes in blocks_by_path.items()
    }
    best_path = max(path_scores, key=path_scores.get)
    title_paths = title_paths or _find_article_paths(page, blocks_by_path[best_path][0])
    if best_path in title_paths:
        # Treat the container of both the heading and the best path as the implicit article.
        path_scores = {
            path: score if path in title_paths else score * LEVEL_DECAY
            for path, score in path_scores.items()
        }

    min_score = threshold * path_scores[best_path]
    smoothed = _smooth_scores(page, blocks, path_scores, title_paths)
    content_paths = {
        path
        for path, nodes in blocks_by_path.items()
        if smoothed[path] * _link_penalty_factor(nodes) >= min_score > 0
    }
    return "\n\n".join(
        block.text for block in blocks if block.element.path in content_paths
    )


def _has_main_article_markup(blocks: list[Block], title_paths: set[int]) -> bool:
    """Check whether article elements hold the main content, not just teasers beside a longer story under the ``h1``."""
    article_blocks = [block for block in blocks if block.element.in_article]
    if not any(_non_link_ratio([block]) > 0.5 for block in article_blocks):
        return False
    if any(
        block.element.tag == "h1" or block.element.path in title_paths
        for block in article_blocks
    ):
        return True
    return _count_non_link_chars(article_blocks) >= _count_non_link_chars(
        [block for block in blocks if block.element.path in title_paths]
    )


def _compute_path_score(nodes: list[Block], has_article_markup: bool) -> float:
    """Score a path as non-link characters per node times punctuation count, penalized by link density."""
    text_ratio = _count_non_link_chars(nodes) / len(nodes)
    punctuation_count = 1 + sum(
        len(_PUNCTUATION_PATTERN.findall(node.text)) for node in nodes
    )
    is_outside_article = has_article_markup and not nodes[0].element.in_article
    return (
        text_ratio
        * punctuation_count
        * _non_link_ratio(nodes) ** 2
        * (OUTSIDE_ARTICLE_WEIGHT if is_outside_article else 1)
    )


def _compute_title_proximity(
    page: Page, blocks: list[Block], title_index: int | None
) -> list[float]:
    """Return a weight per path that decays with distance from the title, in the tree and in document order.

    This distinguishes an article from the reader comments below it, whose ratios may be just as high.
    """
    parents = page.path_parents
    if title_index is None:
        return [1.0] * len(parents)
    ancestor_weights, path = {}, blocks[title_index].element.path
    while path:
        path = parents[path]
        ancestor_weights[path] = LEVEL_DECAY ** min(len(ancestor_weights), 2)
    proximity = []
    for path, parent in enumerate(parents):
        proximity.append(ancestor_weights.get(path) or proximity[parent])

    first_seen = {}
    for distance, block in enumerate(
        block for block in blocks[title_index:] if not block.link_chars
    ):
        first_seen.setdefault(block.element.path, distance)
    return [
        factor / (1 + first_seen.get(path, 0) / SMOOTHING_DISTANCE)
        for path, factor in enumerate(proximity)
    ]


def _smooth_scores(
    page: Page,
    blocks: list[Block],
    path_scores: dict[int, float],
    title_paths: set[int],
) -> list[float]:
    """Raise each path's score to the maximum propagated to it through the path tree and in document order.

    A score applies in full within its container and up to the nearest container with an ``h1``, then decays
    per level. In document order, a Gaussian kernel propagates it back to the preceding ``h1``.
    To avoid boosting a site name, propagation stops at the next ``h1``, or at any heading if the ``h1`` is a link.
    """
    parents = page.path_parents
    scores = [path_scores.get(path, 0.0) for path in range(len(parents))]
    propagated = [0.0] * len(parents)
    for path in reversed(range(1, len(parents))):
        decay = 1 if parents[path] in title_paths else LEVEL_DECAY
        propagated[parents[path]] = max(
            propagated[parents[path]], scores[path], decay * propagated[path]
        )
    for path in range(1, len(parents)):
        propagated[path] = max(propagated[path], propagated[parents[path]])
    smoothed = list(map(max, scores, propagated))

    for index, block in enumerate(blocks):
        if block.element.tag == "h1":
            stop_tags = HEADING_TAGS if block.link_chars else {"h1"}
            for distance, next_block in enumerate(
                blocks[index + 1 : index + 1 + math.ceil(2 * SMOOTHING_DISTANCE)]
            ):
                if next_block.element.tag in stop_tags:
                    break
                weighted_score = scores[next_block.element.path] * math.exp(
                    -((distance / SMOOTHING_DISTANCE) ** 2) / 2
                )
                smoothed[block.element.path] = max(
                    smoothed[block.element.path], weighted_score
                )
    return smoothed


def _find_title_paths(page: Page, blocks: list[Block]) -> set[int]:
    """Return the paths in the subtree of each ``h1`` container, unless that container is the whole page."""
    containers = (block.element.parent for block in blocks if block.element.tag == "h1")
    outer_containers = (
        container.parent if container.tag in ("header", "hgroup") else container
        for container in containers
    )
    return _find_subtree_paths(
        page,
        {
            container.path
            for container in outer_containers
            if container.tag not in ("", "html", "body")
        },
    )


def _find_article_paths(page: Page, block: Block) -> set[int]:
    """Return the paths in the subtree of the ``article`` element enclosing ``block``, if any."""
    ancestor = block.element
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    return _find_subtree_paths(page, {ancestor.path}) if ancestor else set()


def _find_subtree_paths(page: Page, root_paths: set[int]) -> set[int]:
    paths = set(root_paths)
    for path, parent in enumerate(page.path_parents):
        if parent in paths:
            paths.add(path)
    return paths


def _link_penalty_factor(nodes: list[Block]) -> float:
    """Return the multiplier for a path's smoothed score: 0 if it is all links or the heading of a link list."""
    tag = nodes[0].element.tag
    return (
        float(tag == "h1" or not all(map(_is_link_list_heading, nodes)))
        if tag in HEADING_TAGS
        else _non_link_ratio(nodes)
    )


def _is_link_list_heading(heading: Block) -> bool:
    container = heading.element.parent
    is_link_dense = (
        container.link_chars - heading.link_chars
        > LINK_DENSITY_THRESHOLD * (container.chars - len(heading.text))
    )
    return is_link_dense and container.blocks > 2


def _count_non_link_chars(nodes: list[Block]) -> int:
    return sum(len(node.text) - node.link_chars for node in nodes)


def _non_link_ratio(nodes: list[Block]) -> float:
    return _count_non_link_chars(nodes) / sum(len(node.text) for node in nodes)
