"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A classifier gives each block the log odds of being content, which become its capacity to the source
or the sink. Adjacent and sibling blocks are connected by edges that penalise giving them different
labels. The minimum cut is the labelling with the lowest total cost (Greig, Porteous and Seheult,
1989), so a short line surrounded by prose is kept and a long one surrounded by menus is dropped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cartstrata.llm.batches import Columns, flat_map_texts, map_texts
from cartstrata.llm.corpus import sample_by_hash, read_table
from cartstrata.llm.html_blocks import (
    ARTICLE,
    MIN_PROSE_RATIO,
    MAIN,
    PLAIN,
    Block,
    Element,
    extract_text_blocks,
)
from cartstrata.llm.min_cut import find_source_partition

MAX_TRAINING_PAGES = 2_000

# Initial classifier weights, in the order returned by `_extract_features`.
PRIOR_WEIGHTS = (-0.5, 1.2, -6.0, 1.0, 1.0, 2.0)

# Adjustments to a block's log odds based on its markup.
_ZONE_LOG_ODDS = {PLAIN: 0, MAIN: 4, ARTICLE: 7}
_BOILERPLATE_LOG_ODDS = -12
_OUTSIDE_ARTICLE_LOG_ODDS = -5

_NEIGHBOUR_TIE, _SIBLING_TIE = 2.0, 1.0
_CAPACITY_SCALE = 20
_PROSE_TAGS = frozenset(["p", "blockquote", "pre"])
_HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])


def train_block_classifier(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES, reg_param: float = 0.02
) -> tuple[float, ...]:
    """Fit a logistic regression on blocks clearly labelled by markup in up to ``max_pages`` pages.

    Features use only a block's text and tag, so the model generalises to pages without such markup.
    ``reg_param`` regularises towards the prior weights, which are returned if there is no training
    data. Spark counts blocks by their features, rounded to one decimal place, and only those counts
    are collected to the driver: fewer than 40,000 rows, regardless of page length.
    """

    def extract_examples(htmls: pa.Array) -> tuple[np.ndarray, Columns]:
        blocks = [
            block for html in htmls.to_pylist() for block in extract_text_blocks(html)
        ]
        labelled = [
            block for block in blocks if block.element.zone not in (PLAIN, MAIN)
        ]
        rows = [
            [*_extract_features(block), float(block.element.zone == ARTICLE)]
            for block in labelled
        ]
        return np.zeros(len(rows), int), [np.round(rows, 1).tolist()]

    sample = sample_by_hash(pages.select("page_id", "html"), "page_id", max_pages)
    blocks = flat_map_texts(sample, extract_examples, "row array<double>", [], "html")
    row_counts = blocks.groupBy("row").count().toArrow()
    prior = weights = np.array(PRIOR_WEIGHTS)
    rows = (
        row_counts["row"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(prior) + 1)
    )
    features = rows[:, :-1]
    labels = rows[:, -1]
    counts = row_counts["count"].to_numpy()
    weighted_features = features.T * counts
    l2 = 10 + reg_param * counts.sum()
    # The logistic loss has curvature at most 1/4, so steps based on this bound never overshoot.
    inv_hessian = np.linalg.inv(
        weighted_features @ features / 4 + l2 * np.eye(len(prior))
    )
    for _ in range(60):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        weights = weights + inv_hessian @ (
            weighted_features @ (labels - probs) - l2 * (weights - prior)
        )
    return tuple(weights.round(4).tolist())


def extract_main_text(
    pages: DataFrame,
    weights: Sequence[float] = PRIOR_WEIGHTS,
    keep_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``keep_cols`` (by default all but ``html``) plus ``text`` and ``n_chars`` per page.

    The text contains the content blocks in page order, one per line. It is empty if there are none
    or the page is null. Each page is parsed independently and in full, and malformed markup is
    tolerated. Existing ``text`` and ``n_chars`` columns are overwritten.
    """

    def extract(htmls: pa.Array) -> Columns:
        return [[main_text(html, weights) for html in htmls.to_pylist()]]

    keep_cols = (
        [name for name in pages.columns if name != "html"]
        if keep_cols is None
        else keep_cols
    )
    texts = map_texts(pages, extract, "text string", keep_cols, "html")
    return texts.withColumn("n_chars", length("text").cast("long"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Train a classifier on the pages table and use it to extract each page's main text."""
    pages = read_table(spark, location, "pages")
    return extract_main_text(pages, train_block_classifier(pages), ["page_id", "url"])


def main_text(html: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    blocks = extract_text_blocks(html)
    terminals = [
        round(_CAPACITY_SCALE * logit)
        for logit in _compute_content_log_odds(blocks, weights)
    ]
    edges = (
        (u, v, round(_CAPACITY_SCALE * weight))
        for u, v, weight in _build_block_edges(blocks)
    )
    return "\n".join(
        blocks[index].text for index in sorted(find_source_partition(terminals, edges))
    )


def _extract_features(block: Block) -> tuple[float, ...]:
    return (
        1.0,
        math.log(len(block.text) / 60),
        block.linked_share,
        float(block.text[-1] in '.!?…。”"'),
        float(block.element.tag in _PROSE_TAGS),
        float(block.element.tag in _HEADING_TAGS),
    )


def _compute_content_log_odds(
    blocks: list[Block], weights: Sequence[float]
) -> Iterator[float]:
    """Yield each block's log odds of being content: a text score plus a markup score.

    The text score is clipped so that it overrides the markup only for links. If an article or main
    element holds enough of the prose, blocks outside it are penalised. So are blocks outside the
    article inferred from the page structure, if there is one.
    """
    prose_by_zone = dict.fromkeys(_ZONE_LOG_ODDS, 0.0)
    for block in blocks:
        if block.element.zone in prose_by_zone:
            prose_by_zone[block.element.zone] += block.prose
    content_zone = max(
        zone
        for zone, size in prose_by_zone.items()
        if size >= 0.1 * sum(prose_by_zone.values())
    )
    article = _find_article_blocks(blocks, content_zone)
    for index, block in enumerate(blocks):
        zone = block.element.zone
        if zone < PLAIN:
            yield _BOILERPLATE_LOG_ODDS
            continue
        text_score = sum(
            weight * value for weight, value in zip(weights, _extract_features(block))
        )
        if zone < content_zone or article and index not in article:
            markup_score = _OUTSIDE_ARTICLE_LOG_ODDS
        else:
            markup_score = _ZONE_LOG_ODDS[max(zone, MAIN) if article else zone]
        yield min(4, max(text_score, -3 - 6 * block.linked_share)) + markup_score


def _find_article_blocks(blocks: list[Block], content_zone: int) -> set[int]:
    """Return the block indices of the smallest element with the longest prose run and its headline.

    An article element is never split, and elements that look like further sections are included.
    The result is empty if the structure is inconclusive: there is no headline, or the selection
    has too little prose or covers the whole page.
    """
    prose_runs, containers, headline = Counter(), {}, None
    for index, block in enumerate(blocks):
        if block.element.zone >= content_zone:
            headline = index if block.element.tag == "h1" else headline
            containers[index] = next(
                filter(_has_multiple_blocks, block.element.lineage()), block.element
            )
            prose_runs[containers[index], headline] += block.prose
    body, headline = max(prose_runs, key=prose_runs.get, default=(None, None))
    if headline is None:
        return set()
    article_root = next(
        element
        for element in body.lineage()
        if element.first <= headline
        and not (element.parent and element.parent.zone == ARTICLE)
    )

    def is_section(element: Element) -> bool:
        first_block = blocks[element.first]
        has_heading = first_block.element.tag in _HEADING_TAGS and first_block.prose > 0
        has_body = (
            element.tag == "article" or containers.get(element.first + 1) is element
        )
        matches_body = bool(body.names) and (element.tag, element.names) == (
            body.tag,
            body.names,
        )
        return element is article_root or matches_body or has_heading and has_body

    def find_section_end(index: int) -> int:
        candidates = takewhile(
            lambda element: element.first == index, blocks[index].element.lineage()
        )
        return max(
            (element.end for element in candidates if is_section(element)), default=0
        )

    section_ends = map(find_section_end, range(len(blocks)))
    article = {
        index for index, end in enumerate(accumulate(section_ends, max)) if index < end
    }
    prose = sum(
        blocks[index].prose
        for index in article
        if blocks[index].element.zone >= content_zone
    )
    return (
        article
        if prose >= MIN_PROSE_RATIO * prose_runs.total() and len(article) < len(blocks)
        else set()
    )


def _has_multiple_blocks(element: Element) -> bool:
    return element.end - element.first > 1


def _build_block_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges connecting each block to the previous block and its previous sibling.

    The weight of the edge to the previous block decreases with their distance in the DOM tree.
    """
    last_child: dict[int, int] = {}
    for index, block in enumerate(blocks):
        if index:
            distance = _tree_distance(blocks[index - 1].element, block.element)
            yield index - 1, index, _NEIGHBOUR_TIE / max(2, distance)
        parent_id = id(block.element.parent)
        if parent_id in last_child:
            yield last_child[parent_id], index, _SIBLING_TIE
        last_child[parent_id] = index


def _tree_distance(left: Element, right: Element, max_distance: int = 16) -> int:
    distance = 0
    while left is not right and distance < max_distance:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
