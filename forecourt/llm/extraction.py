"""Extracts the main text of web pages by minimum-cut labelling of their blocks.

A classifier gives each block log odds of being content, based on its shape, wording and position in
the markup. These become its edge capacity to the source or the sink. Smoothness edges connect it to
its neighbours on the page and in the element tree, and the minimum cut labels all blocks jointly.
This keeps a short line inside the article and drops a long sentence inside the navigation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from operator import mul

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.article_region import article_region_mask, select_markup_level
from forecourt.llm.batches import with_batch_columns
from forecourt.llm.html_blocks import (
    ARTICLE,
    HEADINGS,
    MAIN,
    Block,
    Element,
    parse_blocks,
)
from forecourt.llm.min_cut import solve_min_cut

PROSE_TAGS = HEADINGS | {"p", "pre", "blockquote"}

# Initial weights for training, as log odds: intercept, each doubling of block length, each quarter
# of link density, sentence ending, and paragraph or heading tag.
PRIOR_SHAPE_WEIGHTS = (-1.5, 0.5, -2.0, 0.7, 0.7)

# Log odds for a block's position on the page.
BOILERPLATE_LOG_ODDS = -14.0
ARTICLE_LOG_ODDS = 5.5
MAIN_AREA_LOG_ODDS = 1.0
OUTSIDE_MARKED_AREA_LOG_ODDS = -4.0
DENSEST_ELEMENT_LOG_ODDS = 2.0
OUTSIDE_DENSEST_ELEMENT_LOG_ODDS = -4.0
HEADLINE_LOG_ODDS = 12.0

# Log odds for phrases in blocks up to this length: advert labels in English, Spanish, French and
# German, and boilerplate phrases from notices and footers.
BOILERPLATE_TEXT_LENGTH = 200
ADVERT_LABEL_LOG_ODDS = -14.0
BOILERPLATE_PHRASE_LOG_ODDS = -4.5
_ADVERT_LABEL = re.compile(
    r"\W*(?:advertisement|sponsored|publicidad|publicité|anzeige)\W*"
)
_BOILERPLATE_PHRASE = re.compile(r"uses? cookies|all rights reserved|our newsletter|©")

# The cost of separating adjacent sibling blocks, and the scale factor for integer capacities.
SMOOTHNESS = 2.0
CAPACITY_SCALE = 20


def fit_shape_weights(
    pages: DataFrame, *, sample_pages: int = 2_000, html_column: str = "html"
) -> tuple[float, ...]:
    """Fit the logistic shape classifier on a hash-based sample of about ``sample_pages`` pages.

    Pages with article markup provide weak labels: blocks in the article are content, and those in
    navigation and other boilerplate are not. Only counts for at most 240 feature and label
    combinations are collected. The weights are regularized towards the prior, which is returned
    if there are no such pages.
    """

    def label_batch(batch: list[bytes]) -> list[list]:
        return [
            [
                _weakly_labelled_examples(parse_blocks(page.decode(errors="replace")))
                for page in batch
            ]
        ]

    html = pages.select(F.col(html_column).alias("html"))
    sample = html.filter(
        F.pmod(F.xxhash64("html"), F.lit(max(html.count(), 1))) < sample_pages
    )
    labelled = with_batch_columns(
        sample, label_batch, "blocks array<array<int>>", "html"
    )
    example_counts = sorted(
        labelled.select(F.explode("blocks")).groupBy("col").count().collect()
    )
    prior = weights = np.array(PRIOR_SHAPE_WEIGHTS)
    if example_counts:
        examples, counts = map(np.array, zip(*example_counts))
        features = examples[:, :-1]
        labels = examples[:, -1]
        frequencies = counts / counts.sum()
        l2_penalty = 0.25
        for _ in range(25):
            probabilities = 1 / (1 + np.exp(-features @ weights))
            gradient = features.T @ (
                frequencies * (probabilities - labels)
            ) + l2_penalty * (weights - prior)
            # The logistic curvature is at most 1/4, so steps using this bound never overshoot.
            hessian_bound = (
                features.T * frequencies
            ) @ features / 4 + l2_penalty * np.eye(len(prior))
            weights = weights - np.linalg.solve(hessian_bound, gradient)
    return tuple(weights.tolist())


def extract_main_text(
    pages: DataFrame,
    shape_weights: Sequence[float] = PRIOR_SHAPE_WEIGHTS,
    *,
    html_column: str = "html",
) -> DataFrame:
    """Add each page's main ``text``, one line per block, and its code point count as ``n_chars``.

    Character references are decoded and whitespace within a block is collapsed to one space. A null
    or empty page, or one without content, yields an empty string. Malformed HTML is parsed on a
    best-effort basis. No shuffle is required.
    """

    def extract_batch(batch: list[bytes]) -> tuple[list[str], list[int]]:
        texts = [
            extract_page_text(page.decode(errors="replace"), shape_weights)
            for page in batch
        ]
        return texts, [len(text) for text in texts]

    return with_batch_columns(
        pages, extract_batch, "text string, n_chars bigint", html_column
    )


def extract_page_text(
    html: str, shape_weights: Sequence[float] = PRIOR_SHAPE_WEIGHTS
) -> str:
    """Return the text of the page's blocks that the minimum cut labels as content."""
    blocks = parse_blocks(html)
    terminal_capacities = [
        round(
            CAPACITY_SCALE
            * (context_score + sum(map(mul, shape_weights, _shape_features(block))))
        )
        for block, context_score in zip(blocks, _context_log_odds(blocks))
    ]
    labels = solve_min_cut(terminal_capacities, _smoothness_edges(blocks))
    return "\n".join(
        block.text for block, is_content in zip(blocks, labels) if is_content
    )


def _shape_features(block: Block) -> tuple[int, ...]:
    return (
        1,
        min((len(block.text) // 16).bit_length(), 5),
        round(4 * block.link_share),
        int(block.is_sentence),
        int(block.element.tag in PROSE_TAGS),
    )


def _weakly_labelled_examples(blocks: list[Block]) -> list[tuple[int, ...]]:
    labelled_blocks = [
        b for b in blocks if b.element.furniture or b.element.marked >= MAIN
    ]
    if all(block.element.furniture for block in labelled_blocks):
        return []
    return [
        (*_shape_features(block), int(not block.element.furniture))
        for block in labelled_blocks
    ]


def _phrase_log_odds(block: Block) -> float:
    """Return the log odds penalty for an advert label or a boilerplate phrase.

    Boilerplate phrases are ignored in a marked main area, where an article may quote them.
    """
    if len(block.text) > BOILERPLATE_TEXT_LENGTH or block.element.furniture:
        return 0.0
    text = block.text.lower()
    if _ADVERT_LABEL.fullmatch(text):
        return ADVERT_LABEL_LOG_ODDS
    return (
        BOILERPLATE_PHRASE_LOG_ODDS
        if block.element.marked < MAIN and _BOILERPLATE_PHRASE.search(text)
        else 0.0
    )


def _context_log_odds(blocks: list[Block]) -> list[float]:
    """Compute each block's log odds from its wording, the markup and the distribution of prose."""
    phrase_scores = [_phrase_log_odds(block) for block in blocks]
    prose = [
        block
        for block, penalty in zip(blocks, phrase_scores)
        if not penalty and not block.element.furniture and block.link_share < 0.5
    ]
    markup_level = select_markup_level(prose)
    region_mask = article_region_mask(
        blocks, [block for block in prose if block.element.marked >= markup_level]
    )

    def score_position(element: Element, in_region: bool) -> float:
        if element.furniture:
            return BOILERPLATE_LOG_ODDS
        if element.marked < markup_level:
            area_score = OUTSIDE_MARKED_AREA_LOG_ODDS
        else:
            area_score = (
                ARTICLE_LOG_ODDS
                if markup_level == ARTICLE and in_region
                else MAIN_AREA_LOG_ODDS if markup_level else 0.0
            )
        return area_score + (
            DENSEST_ELEMENT_LOG_ODDS if in_region else OUTSIDE_DENSEST_ELEMENT_LOG_ODDS
        )

    log_odds = [
        penalty + score_position(b.element, in_region)
        for b, in_region, penalty in zip(blocks, region_mask, phrase_scores)
    ]
    # The headline is often outside the element that contains the paragraphs, just before it.
    body_start = region_mask.index(True) if any(region_mask) else -1
    for index in range(body_start, max(body_start - 4, -1), -1):
        if blocks[index].element.tag == "h1" and not blocks[index].element.furniture:
            log_odds[index] += HEADLINE_LOG_ODDS
        if blocks[index].element.tag in HEADINGS and log_odds[index] > 0:
            break
    return log_odds


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges to the previous block, decaying with tree distance, and to the previous sibling.

    Edges between boilerplate and non-boilerplate elements have low capacity, so are cheap to cut.
    """

    def make_edge(a: int, b: int, weight: float) -> tuple[int, int, int]:
        same_category = blocks[a].element.furniture == blocks[b].element.furniture
        return (
            a,
            b,
            round(CAPACITY_SCALE * SMOOTHNESS * weight * (1 if same_category else 0.1)),
        )

    last_child: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            distance = _tree_distance(blocks[index - 1].element, block.element)
            yield make_edge(index - 1, index, 1 / max(distance - 1, 1))
        if (sibling := last_child.get(block.element.parent, index)) < index - 1:
            yield make_edge(sibling, index, 0.5)
        last_child[block.element.parent] = index


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance
