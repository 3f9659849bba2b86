"""Separate a page's main content from boilerplate using a minimum graph cut.

Each text block is a node. The classifier's log-odds that the block is content sets its capacity
from the source, or to the sink if negative. Edges connect blocks that are adjacent or close in the
DOM, and their capacity is the penalty for assigning different labels. The minimum cut gives the
lowest-cost labelling of the whole page, so a short line within an article is kept while an isolated
sentence among menus is dropped.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.html_blocks import ARTICLE, NAMED_CONTENT, Block, Element, split_page
from lanewise.llm.logistic import fit_logistic
from lanewise.llm.min_cut import find_min_cut_source_side

# Prior log-odds weights for `_extract_block_features`: intercept, length, link density, terminal
# punctuation, copyright symbol.
DEFAULT_WEIGHTS = (-2.0, 0.5, -6.0, 0.75, -3.0)
_SAMPLE_WEIGHT = 20.0

# Log-odds adjustments based on markup.
_BOILERPLATE_LOG_ODDS = -12.0
_IN_ARTICLE, _BESIDE_ARTICLE = 5.0, -5.0
_IN_DENSEST, _BESIDE_DENSEST = 2.0, -2.0
_TITLE_LOG_ODDS = 4.5
_WRAPPED_SHARE = 0.3
_NEVER_WRAPPERS = ("aside", "footer", "header", "nav")
_TEASER_LENGTH_RATIO = 0.25

# Penalties for assigning different labels to two blocks.
_ADJACENT_EDGE_WEIGHT = 0.3
_SIBLING_EDGE_WEIGHT = 0.9
_MAX_NEIGHBOUR_DISTANCE = 3
_CAPACITY_PER_LOG_ODDS = 100

_SENTENCE_TERMINATORS = tuple('.!?…。！？"”»')


def fit_block_weights(pages: DataFrame, sample_size: int = 1000) -> tuple[float, ...]:
    """Fit the block classifier on pages with semantic markup, for use on pages without it.

    Blocks in articles and in boilerplate (menus, footers, etc.) serve as labelled examples. They
    come from at most `sample_size` pages, sampled by a hash of `page_id`, and are aggregated by
    feature vector on the executors. Returns `DEFAULT_WEIGHTS` if there are no labelled blocks.
    """
    sampled_ids = (
        pages.select("page_id").orderBy(F.xxhash64("page_id")).limit(sample_size)
    )
    sample = pages.select("page_id", "html").join(
        F.broadcast(sampled_ids), "page_id", "left_semi"
    )

    @F.arrow_udf("array<array<double>>")
    def extract_examples(htmls: pa.Array) -> pa.Array:
        examples = [
            list(_extract_labelled_blocks(html.as_py() or "")) for html in htmls
        ]
        return pa.array(examples, pa.list_(pa.list_(pa.float64())))

    examples = sample.select(F.explode_outer(extract_examples("html")).alias("block"))
    example_counts = sorted(
        (*block, n) for block, n in examples.groupBy("block").count().collect() if block
    )
    if not example_counts:
        return DEFAULT_WEIGHTS
    training_data = np.array(example_counts)
    labels = training_data[:, 0]
    features = training_data[:, 1:-1]
    counts = training_data[:, -1]
    balanced_weights = (
        counts / np.bincount(labels.astype(int), counts)[labels.astype(int)]
    )
    prior = np.array(DEFAULT_WEIGHTS)
    return tuple(
        fit_logistic(
            features, labels, balanced_weights * _SAMPLE_WEIGHT, prior, 1.0
        ).tolist()
    )


def with_main_text(
    pages: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add a `text` column with the main content extracted from each page's full `html`.

    Character references are decoded, whitespace within blocks is collapsed, and blocks are joined
    in document order with blank lines. Null, empty and boilerplate-only pages produce an empty
    string. A block is dropped if both labels have equal cost. An unterminated tag or comment is
    treated as markup through the end of the page. Rows are processed independently, including
    duplicates. Other columns are preserved; an existing `text` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html.as_py() or "", weights) for html in htmls],
            pa.string(),
        )

    return pages.withColumn("text", extract("html"))


def extract_main_text(html: str, weights: Sequence[float] = DEFAULT_WEIGHTS) -> str:
    blocks, elements = split_page(html)
    terminal_capacities = [
        round(
            _CAPACITY_PER_LOG_ODDS
            * (markup_log_odds + sum(map(mul, weights, _extract_block_features(block))))
        )
        for block, markup_log_odds in zip(
            blocks, _compute_markup_log_odds(blocks, elements)
        )
    ]
    content_mask = find_min_cut_source_side(
        terminal_capacities, _build_smoothness_edges(blocks, elements)
    )
    return "\n\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _extract_block_features(block: Block) -> tuple[float, ...]:
    """Return text-only features, discretized so blocks can be aggregated by feature vector."""
    return (
        1.0,
        float(min(7, round(math.log2(1 + len(block.text) / 6)))),
        round(4 * block.link_share) / 4,
        float(block.text.endswith(_SENTENCE_TERMINATORS)),
        float("©" in block.text),
    )


def _extract_labelled_blocks(html: str) -> Iterator[tuple[float, ...]]:
    """Yield the label and features of each block with unambiguous markup.

    Link-heavy blocks in an article are skipped: they may be citations or links to other articles.
    """
    blocks, elements = split_page(html)
    for block, log_odds in zip(blocks, _compute_markup_log_odds(blocks, elements)):
        if (
            log_odds == _BOILERPLATE_LOG_ODDS
            or log_odds == _IN_ARTICLE
            and block.link_share < 0.5
        ):
            yield (float(log_odds > 0), *_extract_block_features(block))


def _compute_markup_log_odds(
    blocks: list[Block], elements: list[Element]
) -> list[float]:
    """Return each block's log-odds of being content, based on its position in the DOM."""
    text_lengths = [0.0] * len(elements)
    for block in blocks:
        text_lengths[block.element] += len(block.text) * (1 - block.link_share)
    is_boilerplate = _flag_boilerplate(elements, text_lengths)
    main_idx = _find_main_element(
        elements,
        [
            0.0 if flagged else length
            for length, flagged in zip(text_lengths, is_boilerplate)
        ],
    )
    in_main = [False] * len(elements)
    for idx, element in enumerate(elements):
        # An article may continue after an ad, in a sibling element with identical markup.
        is_continuation = (
            element.claim == NAMED_CONTENT
            and element.classes
            and element == elements[main_idx]
        )
        in_main[idx] = (
            idx == main_idx or bool(is_continuation) or in_main[element.parent]
        )

    is_article = elements[main_idx].claim == ARTICLE
    inside_log_odds, outside_log_odds = (
        (_IN_ARTICLE, _BESIDE_ARTICLE) if is_article else (_IN_DENSEST, _BESIDE_DENSEST)
    )
    return [
        (
            _BOILERPLATE_LOG_ODDS
            if is_boilerplate[block.element]
            else (inside_log_odds if in_main[block.element] else outside_log_odds)
            + _TITLE_LOG_ODDS * (elements[block.element].tag == "h1")
        )
        for block in blocks
    ]


def _flag_boilerplate(elements: list[Element], text_lengths: list[float]) -> list[bool]:
    """Flag elements within boilerplate such as menus, ads and comment sections.

    A form or div containing a title and much of the text is treated as a page wrapper regardless
    of its name. If no title or marked content remains, retry using article `h2`s as titles.
    """
    is_title = [element.tag in ("h1", "main") for element in elements]
    is_boilerplate = _flag_boilerplate_except_wrappers(elements, text_lengths, is_title)
    if any(
        element.claim or element.tag == "h1"
        for element, flagged in zip(elements, is_boilerplate)
        if not flagged
    ):
        return is_boilerplate
    is_title = [
        element.tag == "h2" and elements[element.parent].claim == ARTICLE
        for element in elements
    ]
    return _flag_boilerplate_except_wrappers(elements, text_lengths, is_title)


def _flag_boilerplate_except_wrappers(
    elements: list[Element], text_lengths: list[float], is_title: list[bool]
) -> list[bool]:
    subtree_lengths = list(text_lengths)
    has_title = list(is_title)
    for idx in range(len(elements) - 1, 0, -1):
        subtree_lengths[elements[idx].parent] += subtree_lengths[idx]
        has_title[elements[idx].parent] |= has_title[idx]
    is_boilerplate = [False] * len(elements)
    for idx, element in enumerate(elements):
        wraps_page = (
            has_title[idx]
            and subtree_lengths[idx] > _WRAPPED_SHARE * subtree_lengths[0]
        )
        wraps_page = wraps_page and element.tag not in _NEVER_WRAPPERS
        is_boilerplate[idx] = (
            is_boilerplate[element.parent] or element.furniture and not wraps_page
        )
    return is_boilerplate


def _find_main_element(elements: list[Element], text_lengths: list[float]) -> int:
    """Return the index of the most likely article element, ranked by `claim`, then text length.

    Untitled elements that are much shorter than a titled one are excluded as teasers.
    """
    content_roots = [0] * len(elements)
    titled_indices = set()
    scores: Counter[int] = Counter()
    for idx, element in enumerate(elements):
        parent_root = content_roots[element.parent]
        content_roots[idx] = (
            idx if element.claim > elements[parent_root].claim else parent_root
        )
        if text_lengths[idx] and content_roots[idx]:
            scores[content_roots[idx]] += text_lengths[idx]
        elif text_lengths[idx]:
            scores[element.parent] += text_lengths[idx]
            scores[elements[element.parent].parent] += text_lengths[idx] / 2
        if text_lengths[idx] and element.tag == "h1":
            titled_indices.add(content_roots[idx] or element.parent)
    min_score = _TEASER_LENGTH_RATIO * max(
        (scores[idx] for idx in titled_indices), default=0
    )
    candidates = (
        idx
        for idx, score in scores.items()
        if idx in titled_indices or score >= min_score
    )
    return max(
        candidates, key=lambda idx: (elements[idx].claim, scores[idx]), default=0
    )


def _build_smoothness_edges(
    blocks: list[Block], elements: list[Element]
) -> Iterator[tuple[int, int, int]]:
    """Yield edges between adjacent blocks and nearby blocks that share a parent or grandparent."""
    parents = [elements[block.element].parent for block in blocks]
    grandparents = [elements[parent].parent for parent in parents]
    for distance in range(1, _MAX_NEIGHBOUR_DISTANCE + 1):
        for i, j in zip(range(len(blocks)), range(distance, len(blocks))):
            shared_ancestors = (parents[i] == parents[j]) + (
                grandparents[i] == grandparents[j]
            )
            if (
                cost := _ADJACENT_EDGE_WEIGHT * (distance == 1)
                + _SIBLING_EDGE_WEIGHT * (shared_ancestors / 2 / distance) ** 2
            ):
                yield i, j, round(_CAPACITY_PER_LOG_ODDS * cost)
