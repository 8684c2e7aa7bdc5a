"""Locates the article in a page's element tree, using markup and text density.

The result is a per-block feature for the classifier in :mod:`forecourt.llm.extraction`.
"""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

from forecourt.llm.html_blocks import (
    ARTICLE,
    HEADINGS,
    MAIN,
    UNMARKED,
    Block,
    Element,
    with_ancestors,
)

# Weight multiplier for prose that shares a parent with a headline.
HEADLINE_PROSE_WEIGHT = 4
# Maximum number of tree levels between an article section and its paragraphs.
SECTION_DEPTH = 3
# Maximum length of a line treated as a comment's byline (author and date).
BYLINE_LENGTH = 48


def select_markup_level(prose: list[Block]) -> int:
    """Return the page's strongest markup level, unless it only covers teasers or comments."""
    max_level = max((block.element.marked for block in prose), default=UNMARKED)
    marked_chars = sum(
        len(block.text) for block in prose if block.element.marked == max_level
    )
    if headline := max(
        _elements_with_tag(prose, "h1"),
        key=lambda element: element.marked,
        default=None,
    ):
        sibling_paragraphs = (
            b
            for b in prose
            if b.element.parent is headline.parent and b.element.tag == "p"
        )
        if (
            HEADLINE_PROSE_WEIGHT * sum(len(block.text) for block in sibling_paragraphs)
            > marked_chars
        ):
            return headline.marked
        if headline.marked == max_level:
            return max_level
    is_spurious_markup = max_level < MAIN and 10 * marked_chars < sum(
        len(block.text) for block in prose
    )
    return UNMARKED if is_spurious_markup else max_level


def article_region_mask(blocks: list[Block], prose: list[Block]) -> list[bool]:
    """Flag the ``blocks`` in the region where ``prose`` is densest, excluding trailing comments."""
    if not prose:
        return [False] * len(blocks)
    comments = _find_comment_elements(prose)
    densest = _find_densest_element(prose, comments)
    if densest in comments:
        densest, comments = densest.parent, set()
    in_article = _descendant_mask({_expand_to_article(densest, prose, blocks)}, blocks)
    if comments:
        in_comment = _descendant_mask(comments, blocks)
        for index in reversed(range(len(blocks))):
            element = blocks[index].element
            if in_comment[index]:
                in_article[index] = False
            elif in_article[index] and element.tag == "p" and not element.furniture:
                break
    return in_article


def _elements_with_tag(blocks: list[Block], tag: str) -> list[Element]:
    return [block.element for block in blocks if block.element.tag == tag]


def _find_comment_elements(prose: list[Block]) -> set[Element]:
    """Find likely comments: sibling divs with the same classes that each start with a byline."""
    candidates, seen = [], set()
    for block, next_block in pairwise(prose):
        container = next_block.element.parent
        is_byline = (
            len(block.text) <= BYLINE_LENGTH
            and not block.is_sentence
            and block.element.tag not in HEADINGS
            and container in (block.element, block.element.parent)
        )
        if is_byline and container and container.tag == "div" and container not in seen:
            candidates.append(container)
        seen.update((block.element, block.element.parent))
    group_sizes = Counter(map(_sibling_group_key, candidates))
    return {
        candidate
        for candidate in candidates
        if group_sizes[_sibling_group_key(candidate)] > 1
    }


def _find_densest_element(prose: list[Block], comments: set[Element]) -> Element:
    """Return the element whose children and grandchildren contain the most ``prose``.

    A comment thread can be longer than its article, so prose next to a headline is weighted higher
    and the scores of ``comments`` do not propagate to their parent.
    """
    block_counts = Counter(block.element for block in prose)
    headlines = set(_elements_with_tag(prose, "h1") or _elements_with_tag(prose, "h2"))
    headline_parents = {headline.parent for headline in headlines}
    scores: Counter[Element] = Counter()
    for block in prose:
        element = block.element
        container = (
            element
            if block_counts[element] > 1
            or element.parent is None
            or element in comments
            else element.parent
        )
        score = len(block.text) * (1 - block.link_share) + 25
        is_near_headline = container in headline_parents and element not in headlines
        scores[container] += score * (HEADLINE_PROSE_WEIGHT if is_near_headline else 1)
        if container.parent and container not in comments:
            scores[container.parent] += score / 2
    return max(scores, key=scores.get)


def _expand_to_article(
    densest: Element, prose: list[Block], blocks: list[Block]
) -> Element:
    """Expand ``densest`` to the parent of its headline or of its matching sibling sections.

    Neither signal is sufficient alone: a headline in a page-level wrapper may be the site title,
    and matching children of an unmarked element may be layout containers.
    """
    headlines = _elements_with_tag(prose, "h1")
    headline_ancestors = with_ancestors(headlines)
    headline_containers = {
        h.parent.parent if h.parent.tag == "header" else h.parent for h in headlines
    }
    page_wrappers = with_ancestors([blocks[0].element]) & with_ancestors(
        [blocks[-1].element]
    )
    sections = (
        e
        for e in with_ancestors(_elements_with_tag(prose, "p"))
        if e.tag == "section" or e.classes
    )
    group_sizes = Counter(map(_sibling_group_key, sections))

    article = current = densest.parent if densest.tag == "header" else densest
    while (
        current.parent
        and current not in headline_ancestors
        and article.depth - current.depth < SECTION_DEPTH
    ):
        parent = current.parent
        is_section = group_sizes[_sibling_group_key(current)] > 1
        if parent in headline_containers:
            should_expand = (
                is_section or parent.marked >= MAIN or parent not in page_wrappers
            )
        else:
            should_expand = is_section and parent.marked
        article = parent if should_expand else article
        current = parent
    while article.parent and article.parent.marked == ARTICLE:
        article = article.parent
    return article


def _sibling_group_key(element: Element) -> tuple:
    return (
        element.parent,
        element.tag,
        "" if element.tag == "section" else element.classes,
    )


def _descendant_mask(ancestors: set[Element], blocks: list[Block]) -> list[bool]:
    in_subtree = {**dict.fromkeys(ancestors, True), None: False}
    for block in blocks:
        path = [block.element]
        while path[-1] not in in_subtree:
            path.append(path[-1].parent)
        in_subtree.update(dict.fromkeys(path, in_subtree[path[-1]]))
    return [in_subtree[block.element] for block in blocks]
