"""Extract the main text of web pages using tag path ratios.

An article's paragraphs share a tag path from the document root. That path has high text and punctuation counts,
both in total and per node (Wu et al., "Web News Extraction via Path Ratios", CIKM 2013). These four features are
combined into one score per path. Smoothing then propagates each score to neighbouring paths, so that headings,
lists and quotations between the paragraphs also pass the threshold.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import decode_texts, chunk_texts
from orderloom.llm.frames import with_fields
from orderloom.llm.html_blocks import HEADINGS, Block, Element, Page, parse_page

_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؟।]")
# Paths above this link density are treated as link lists.
_MAX_LINK_DENSITY = 0.8
# Score multiplier for paths outside the article, on pages with article markup.
_OUTSIDE_ARTICLE_WEIGHT = 0.01
# Score multiplier for paths in the same container as the headline.
_NEAR_HEADLINE_WEIGHT = 3
# Decay factor applied for each level a score propagates beyond its path's container.
_PROPAGATION_DECAY = 0.2
_CONTAINER_TAGS = frozenset("article div main section td".split())
# These tags only structure the text, so scores propagate through them without decay.
_STRUCTURAL_TAGS = frozenset(
    "blockquote dd dl figure li ol section table tbody thead tr ul".split()
)
# Tags that wrap a comment or teaser, and the pattern for its byline: a short phrase that is not a sentence.
_THREAD_ENTRY_TAGS = frozenset("article div li section".split())
_BYLINE = re.compile(r"(?=.{0,59}[^\W\d]).{0,59}[^.!?。！？]")


def _fused_ratio(blocks: list[Block]) -> float:
    """Return the geometric mean of a path's total and per-node text length and punctuation count."""
    text_length = sum(len(block.text) - block.link_chars for block in blocks)
    punctuation = 1 + sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    return (
        text_length
        * punctuation
        * (text_length / len(blocks))
        * (punctuation / len(blocks))
    ) ** 0.25


def _is_link_list(blocks: list[Block]) -> bool:
    return sum(block.link_chars for block in blocks) > _MAX_LINK_DENSITY * sum(
        len(block.text) for block in blocks
    )


def _is_thread_entry(page: Page, element: Element) -> bool:
    """Return whether an element looks like a comment or teaser: text following a byline or linked heading."""
    if (
        element.tag not in _THREAD_ENTRY_TAGS
        or element.n_blocks < 2
        or "h1" in element.landmarks
    ):
        return False
    first_block = page.blocks[element.first_block]
    if first_block.element.tag in HEADINGS:
        return _is_link_list([first_block])
    return (
        2 * len(first_block.text) < element.n_chars
        and _BYLINE.fullmatch(first_block.text) is not None
    )


def _thread_lengths(page: Page) -> list[int]:
    """Return the number of thread entries that each path's text spans, or 1 for paths outside a thread."""
    non_empty = [element for element in page.elements if element.n_blocks]
    non_thread_paths = {
        element.path for element in non_empty if not _is_thread_entry(page, element)
    }
    entry_counts = Counter(
        element.path for element in non_empty if element.path not in non_thread_paths
    )
    lengths = [1]
    for path, parent in enumerate(page.path_parents[1:], 1):
        lengths.append(max(lengths[parent], entry_counts[path]))
    return lengths


def _with_descendants(page: Page, paths: Iterable[int]) -> set[int]:
    subtree_paths = set(paths)
    for path, parent in enumerate(page.path_parents):
        if parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths


def _find_article_paths(page: Page, blocks: list[Block]) -> set[int]:
    """Return the paths in the first marked-up article with a headline and body, falling back to all articles."""
    article_elements = [block.element for block in blocks if block.element.article]
    headlines = [
        element
        for element in article_elements
        if element.tag == "h1" and element.article.n_blocks > 1
    ]
    return _with_descendants(
        page, (element.article.path for element in headlines[:1] or article_elements)
    )


def _score_paths(page: Page, blocks: list[Block]) -> dict[int, float]:
    """Score each path by its fused ratio, weighted by its position on the page. Link lists are excluded.

    Thread entries are independent texts, so their path's score is divided by the number of entries.
    """
    blocks_by_path: dict[int, list[Block]] = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.element.path].append(block)
    blocks_by_path = {
        path: group
        for path, group in blocks_by_path.items()
        if not _is_link_list(group)
    }

    headlines = (block.element for block in blocks if block.element.tag == "h1")
    near_headline = _with_descendants(
        page, (headline.parent.path for headline in headlines)
    )
    in_article = (
        _find_article_paths(page, blocks) & blocks_by_path.keys()
        or blocks_by_path.keys()
    )
    thread_lengths = _thread_lengths(page)

    def get_weight(path: int) -> float:
        return (1 if path in in_article else _OUTSIDE_ARTICLE_WEIGHT) * (
            _NEAR_HEADLINE_WEIGHT if path in near_headline else 1
        )

    return {
        path: _fused_ratio(group) * get_weight(path) / thread_lengths[path]
        for path, group in blocks_by_path.items()
    }


def _find_container_paths(page: Page) -> set[int]:
    """Return the paths where exactly one container element holds text directly rather than in paragraphs."""
    element_ids_by_path: dict[int, set[int]] = defaultdict(set)
    for block in page.blocks:
        if block.element.tag in _CONTAINER_TAGS:
            element_ids_by_path[block.element.path].add(id(block.element))
    return {
        path
        for path, element_ids in element_ids_by_path.items()
        if len(element_ids) == 1
    }


def _smooth_scores(page: Page, scores: dict[int, float]) -> list[float]:
    """Propagate scores up and then down the path tree, keeping the maximum for each path.

    A paragraph's score propagates to its container without decay, and from there to all the container's descendants.
    """
    parents = page.path_parents
    tags = page.path_tags
    container_paths = _find_container_paths(page)
    paths = range(1, len(parents))
    has_article_ancestor = [False] * len(parents)
    for path in paths:
        has_article_ancestor[path] = (
            has_article_ancestor[parents[path]] or tags[parents[path]] == "article"
        )

    smoothed = [scores.get(path, 0.0) for path in range(len(parents))]
    for path in reversed(paths):
        parent = parents[path]
        skip_decay = has_article_ancestor[path] or (
            tags[path] in _STRUCTURAL_TAGS and parent > 0
        )
        paragraph_score = 0.0 if path in container_paths else scores.get(path, 0.0)
        smoothed[parent] = max(
            smoothed[parent],
            paragraph_score,
            smoothed[path] * (1 if skip_decay else _PROPAGATION_DECAY),
        )
    for path in paths:
        is_page_region = parents[path] == 0 and tags[path] in _CONTAINER_TAGS
        smoothed[path] = max(
            smoothed[path], 0.0 if is_page_region else smoothed[parents[path]]
        )
    return smoothed


def extract_main_blocks(html: str, threshold: float = 0.5) -> list[str]:
    """Return the blocks, in page order, whose smoothed path score is at least ``threshold`` times the page maximum.

    Boilerplate marked up as a menu, advert, comment or similar is excluded. A heading immediately before a
    selected block is also selected.
    """
    page = parse_page(html)
    candidates = [block for block in page.blocks if not block.element.is_furniture]
    scores = _score_paths(page, candidates)
    smoothed = _smooth_scores(page, scores)
    min_score = threshold * max(smoothed)

    selected, next_is_selected = [], False
    for block in reversed(candidates):
        path = block.element.path
        is_content_heading = (
            next_is_selected
            and block.element.tag in HEADINGS
            and selected[-1].element.tag != "h1"
        )
        if next_is_selected := is_content_heading or (
            path in scores and smoothed[path] >= min_score
        ):
            selected.append(block)
    return [block.text for block in reversed(selected)]


def extract_main_text(
    pages: DataFrame, separator: str = "\n", threshold: float = 0.5
) -> DataFrame:
    """Add ``text``, the main blocks of the full ``html`` joined by ``separator``, and their count ``n_blocks``.

    Each page is processed independently by ``extract_main_blocks``, so there is no shuffle. Null, empty and
    boilerplate-only pages produce empty text. Paths with tied scores are all selected. All rows are preserved,
    including duplicates, and existing ``text`` and ``n_blocks`` columns are overwritten.
    """

    @F.arrow_udf("text string, n_blocks long")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct({"text": pa.string(), "n_blocks": pa.int64()})
        for batch in batches:
            for chunk in chunk_texts(batch):
                articles = (
                    extract_main_blocks(html, threshold)
                    for html in decode_texts(batch[chunk])
                )
                yield pa.array(
                    [(separator.join(blocks), len(blocks)) for blocks in articles],
                    result_type,
                )

    return with_fields(pages, extract(F.col("html").cast("string")))
