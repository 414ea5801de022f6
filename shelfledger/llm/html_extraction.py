"""Extract the main text of web pages, using a minimum cut to remove boilerplate.

Each text block is a graph node whose capacity to the source or sink is its log odds of being content. The log odds
combine a learned score for the block's features with a score for its position in the DOM. Smoothness edges penalize
giving adjacent or sibling blocks different labels, so a short line or link inside the article is kept, while a full
sentence inside a menu is dropped.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfledger.llm.frames import sample_training_rows
from shelfledger.llm.html_blocks import (
    ARTICLE,
    BOILERPLATE,
    MAIN,
    TEXT_TAGS,
    Block,
    Element,
    parse_blocks,
)
from shelfledger.llm.min_cut import solve_min_cut
from shelfledger.llm.runtime import Columns, map_batches
from shelfledger.llm.tables import sanitize_text

# Log odds by DOM position: inside boilerplate markup, outside or inside article markup, and (for pages without
# article markup) outside or inside the element with the most non-link text.
MARKED = -9.0
OUTSIDE_ARTICLE = -6.0
IN_ARTICLE = 6.0
OUTSIDE_DENSEST = -2.5
IN_DENSEST = 3.5

_MAX_FEATURE_LOG_ODDS = 3.0
_ADJACENT = 0.3
_CLOSE_IN_TREE = 1.4
_SAME_PARENT = 1.0
_MAX_TREE_DISTANCE = 8
_UNITS_PER_NAT = 100
_BLOCK_FEATURES = ("length", "link_share", "ends_sentence", "text_tag")


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression over block features. ``weights`` holds the intercept followed by one weight per feature."""

    weights: tuple[float, ...] = (-2.0, 3.0, -4.0, 0.5, 1.0)

    def log_odds(self, block: Block, position_score: float) -> float:
        """Return the log odds that ``block`` is content.

        The feature score is clipped so it cannot override explicit markup. A positive position score is discounted
        by the block's link density.
        """
        feature_score = self.weights[0] + sum(
            weight * value
            for weight, value in zip(self.weights[1:], _extract_block_features(block))
        )
        return max(
            -_MAX_FEATURE_LOG_ODDS, min(_MAX_FEATURE_LOG_ODDS, feature_score)
        ) + min(position_score, position_score * (1 - block.link_share))


def train_block_classifier(
    pages: DataFrame, max_pages: int = 1000, prior_strength: float = 0.02
) -> BlockClassifier:
    """Train a block classifier on at most ``max_pages`` pages, using labels derived from their markup.

    Spark aggregates the blocks into counts per feature combination, of which there are about a thousand. Classes are
    balanced and the weights are regularized towards the defaults. Returns the defaults if either class has no examples.
    """

    def extract_examples(batch: pa.RecordBatch) -> Columns:
        rows = []
        for page in batch["html"].to_pylist():
            blocks, elements = parse_blocks(page)
            scored = zip(blocks, _compute_position_log_odds(blocks, elements))
            rows += [
                (*_extract_block_features(block), score > 0)
                for block, score in scored
                if score in (MARKED, IN_ARTICLE)
            ]
        return dict(
            zip(
                [*_BLOCK_FEATURES, "content"],
                np.array(rows, float).reshape(-1, len(_BLOCK_FEATURES) + 1).T,
            )
        )

    sample = sample_training_rows(_select_page_columns(pages), "page_id", max_pages)
    examples = map_batches(
        sample,
        extract_examples,
        ", ".join(f"{name} double" for name in [*_BLOCK_FEATURES, "content"]),
        by="html",
    )
    table = np.array(
        sorted(examples.groupBy(*examples.columns).count().collect()), float
    ).reshape(-1, len(_BLOCK_FEATURES) + 2)
    features = np.insert(table[:, :-2], 0, 1.0, axis=1)
    is_content = table[:, -2] > 0
    counts = table[:, -1]
    if is_content.all() or not is_content.any():
        return BlockClassifier()
    sample_weights = counts / np.where(
        is_content, counts[is_content].sum(), counts[~is_content].sum()
    )
    prior = weights = np.array(BlockClassifier().weights)
    # Using a fixed upper bound on the Hessian guarantees that every step reduces the loss.
    hessian_bound = (
        features.T * sample_weights
    ) @ features / 4 + prior_strength * np.eye(len(prior))
    for _ in range(200):
        errors = 1 / (1 + np.exp(-features @ weights)) - is_content
        gradient = features.T @ (sample_weights * errors) + prior_strength * (
            weights - prior
        )
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return BlockClassifier(tuple(weights.round(4).tolist()))


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text``, ``n_chars`` and block counts.

    ``text`` contains the content blocks in document order, one per line. It is empty if the page is null, empty or has
    no content. Null ids and URLs pass through, duplicate rows are preserved, and other input columns are ignored.
    Pages are parsed in full regardless of length or nesting depth. No shuffle is required.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts, block_counts, content_counts = [], [], []
        for page in batch["html"].to_pylist():
            blocks, elements = parse_blocks(page)
            log_odds = map(
                classifier.log_odds,
                blocks,
                _compute_position_log_odds(blocks, elements),
            )
            labels = solve_min_cut(
                [round(value * _UNITS_PER_NAT) for value in log_odds],
                _build_smoothness_edges(blocks),
            )
            texts.append(
                "\n".join(
                    block.text
                    for block, is_content in zip(blocks, labels)
                    if is_content
                )
            )
            block_counts.append(len(blocks))
            content_counts.append(sum(labels))
        counts = {
            "n_chars": [len(text) for text in texts],
            "n_blocks": block_counts,
            "n_content_blocks": content_counts,
        }
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            **counts,
        }

    schema = "page_id bigint, url string, text string, n_chars bigint, n_blocks bigint, n_content_blocks bigint"
    return map_batches(_select_page_columns(pages), extract_batch, schema, by="html")


def _select_page_columns(pages: DataFrame) -> DataFrame:
    return pages.selectExpr(
        "CAST(page_id AS bigint) page_id",
        "CAST(url AS string) url",
        f"{sanitize_text('html')} html",
    )


def _extract_block_features(block: Block) -> tuple[float, float, bool, bool]:
    length = min(len(block.text).bit_length(), 10) / 10
    return (
        length,
        round(block.link_share * 10) / 10,
        block.text[-1] in ".!?…。",
        block.element.tag in TEXT_TAGS,
    )


def _compute_position_log_odds(
    blocks: list[Block], elements: list[Element]
) -> list[float]:
    """Return each block's log odds of being content, based on its DOM position."""
    boilerplate = _find_boilerplate_elements(blocks, elements)
    prose_chars = _sum_prose_by_subtree(
        [block for block in blocks if block.element not in boilerplate], elements
    )
    max_chars = {
        category: max(
            (prose_chars[element] for element in elements if element.mark == category),
            default=0,
        )
        for category in (ARTICLE, MAIN)
    }
    if any(max_chars.values()):
        # Treat articles that are much smaller than the main element or the largest article as teasers.
        category = ARTICLE if 3 * max_chars[ARTICLE] >= max_chars[MAIN] else MAIN
        roots = {
            element
            for element in elements
            if element.mark == category
            and 4 * prose_chars[element] >= max_chars[category]
        }
        inside, outside = IN_ARTICLE, OUTSIDE_ARTICLE
    else:
        roots, inside, outside = (
            _find_main_content_elements(blocks, boilerplate, prose_chars),
            IN_DENSEST,
            OUTSIDE_DENSEST,
        )
    content = _with_descendants(roots, elements)
    return [
        (
            MARKED
            if block.element in boilerplate
            else inside if block.element in content else outside
        )
        for block in blocks
    ]


def _find_boilerplate_elements(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Return boilerplate elements and their descendants, ignoring boilerplate markup on article wrappers."""
    prose_chars = _sum_prose_by_subtree(blocks, elements)
    main_ancestors = _with_ancestors(
        {element for element in elements if element.mark == MAIN}, elements
    )
    title_ancestors = _with_ancestors(
        {element for element in elements if element.tag == "h1"}, elements
    )
    article_elements = _with_descendants(
        {element for element in elements if element.mark == ARTICLE}, elements
    )

    def wraps_article(element: Element) -> bool:
        has_most_prose = (
            element.tag != "header"
            and 2 * prose_chars[element] > prose_chars[elements[0]]
        )
        return element in main_ancestors or (
            element in title_ancestors
            and (has_most_prose or element in article_elements)
        )

    roots = {
        element
        for element in elements
        if element.mark == BOILERPLATE and not wraps_article(element)
    }
    return _with_descendants(roots, elements)


def _find_main_content_elements(
    blocks: list[Block], boilerplate: set[Element], prose_chars: dict[Element, float]
) -> set[Element]:
    """Return the element with the most direct non-link text, plus siblings with at least a third of its subtree total."""
    direct_chars: Counter[Element] = Counter()
    for block in blocks:
        if block.element not in boilerplate:
            is_line = block.element.tag in TEXT_TAGS and block.element.tag != "td"
            direct_chars[block.element.parent if is_line else block.element] += len(
                block.text
            ) * (1 - block.link_share)
    if not direct_chars:
        return set()
    best = max(direct_chars, key=direct_chars.get)
    return {
        element
        for element in prose_chars
        if element.parent is best.parent
        and 3 * prose_chars[element] >= prose_chars[best]
    }


def _sum_prose_by_subtree(
    blocks: list[Block], elements: list[Element]
) -> dict[Element, float]:
    prose_chars = dict.fromkeys(elements, 0.0)
    for block in blocks:
        prose_chars[block.element] += len(block.text) * (1 - block.link_share)
    for element in reversed(elements[1:]):
        prose_chars[element.parent] += prose_chars[element]
    return prose_chars


def _with_descendants(roots: set[Element], elements: list[Element]) -> set[Element]:
    result = set(roots)
    for element in elements:
        if element.parent in result:
            result.add(element)
    return result


def _with_ancestors(leaves: set[Element], elements: list[Element]) -> set[Element]:
    result = set(leaves)
    for element in reversed(elements[1:]):
        if element in result:
            result.add(element.parent)
    return result


def _build_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges linking each block to the previous block and, if different, to its previous sibling."""
    last_index_by_parent: dict[Element | None, int] = {}
    for i, block in enumerate(blocks):
        if i:
            distance = _tree_distance(blocks[i - 1].element, block.element)
            yield i - 1, i, round(
                (_ADJACENT + _CLOSE_IN_TREE / 2 ** max(0, distance - 2))
                * _UNITS_PER_NAT
            )
        if (sibling := last_index_by_parent.get(block.element.parent, i)) < i - 1:
            yield sibling, i, round(_SAME_PARENT * _UNITS_PER_NAT)
        last_index_by_parent[block.element.parent] = i


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right and distance < _MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
