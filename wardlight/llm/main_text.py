"""Main text extraction from web pages by maximum subsequence segmentation.

Words get positive scores and tags negative scores, based on their log-odds of being content on
labelled pages. A single linear scan finds the highest-scoring contiguous region. See Pasternack and
Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation" (2009).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.blocks import add_columns, map_blocks
from wardlight.llm.html_tokens import (
    BLOCK_TAGS,
    PHRASING_TAGS,
    TEXT_BLOCK_TAGS,
    TokenizedPage,
)

# Weights are keyed by (location, token kind). The location is INSIDE or OUTSIDE the element marked
# up as the article, or ANYWHERE if the page has no article markup.
Weights = Mapping[tuple[str, str], float]
INSIDE = "inside"
OUTSIDE = "outside"
ANYWHERE = "anywhere"
WORD = "word"
LINK_WORD = "link word"
INLINE = "inline"
OTHER = "other"

_TAG_KINDS = {tag: tag for tag in (*BLOCK_TAGS, "a", "br")} | dict.fromkeys(
    PHRASING_TAGS, INLINE
)
_WEAKEST, _STRONGEST = 0.001, 3.0
_MIN_OCCURRENCES = 20


def default_weights() -> Weights:
    """Return untrained default weights, which rely on a page's article markup when present.

    Training uses only the ``ANYWHERE`` weights, as a fallback for token kinds with too few examples.
    """
    tag_weights = dict.fromkeys(BLOCK_TAGS, -_STRONGEST) | dict.fromkeys(
        [*TEXT_BLOCK_TAGS, INLINE, "br"], -0.1
    )
    tag_weights |= {"a": -1.0, OTHER: -1.0}
    by_location = {
        ANYWHERE: tag_weights | {WORD: 1.0, LINK_WORD: _WEAKEST},
        OUTSIDE: tag_weights | {WORD: _WEAKEST, LINK_WORD: _WEAKEST},
        INSIDE: dict.fromkeys(tag_weights, -_WEAKEST) | {WORD: 1.0, LINK_WORD: 1.0},
    }
    return {
        (location, kind): w
        for location, by_kind in by_location.items()
        for kind, w in by_kind.items()
    }


def train_weights(
    pages: DataFrame, html: str = "html", label: str | None = None
) -> Weights:
    """Estimate the naive Bayes log-odds of each token kind from all labelled pages.

    The ``label`` column holds the ground-truth main text. Pages without it are labelled from their
    article markup, or skipped if they have none. The markup is used only for labelling: each token
    kind gets the same weight in every location, so the markup does not determine the extracted
    region. Weights are clamped so that words stay positive and tags negative.
    """

    def count_tokens(html_batch: pa.Array, label_batch: pa.Array) -> list:
        counts: Counter[tuple[str, bool]] = Counter()
        for page_html, ground_truth in zip(
            html_batch.to_pylist(), label_batch.to_pylist()
        ):
            page = TokenizedPage(page_html)
            for (_, kind, count), is_content in zip(
                _extract_token_features(page), _label_tokens(page, ground_truth)
            ):
                counts[kind, is_content] += count
        return [*([key[i] for key in counts] for i in range(2)), list(counts.values())]

    ground_truth = F.col(label) if label else F.lit(None)
    labelled_df = pages.select(
        F.col(html).alias("html"), ground_truth.cast("string").alias("truth")
    )
    partial_df = map_blocks(
        labelled_df, count_tokens, "kind string, content boolean, n bigint"
    )
    counts: Counter[tuple[str, bool]] = Counter()
    class_totals: Counter[bool] = Counter()
    # Safe to collect: there are at most a few hundred groups.
    for kind, is_content, n in partial_df.groupBy("kind", "content").sum("n").collect():
        class_totals[is_content] += n
        counts[kind, is_content] += n

    defaults = default_weights()
    weights = {
        kind: w for (location, kind), w in defaults.items() if location == ANYWHERE
    }
    prior = (class_totals[True] + 1) / (class_totals.total() + 2)
    for kind in weights:
        n_content = counts[kind, True]
        n_other = counts[kind, False]
        if n_content + n_other >= _MIN_OCCURRENCES:
            log_odds = math.log((n_content / prior + 1) / (n_other / (1 - prior) + 1))
            sign = 1 if kind in (WORD, LINK_WORD) else -1
            weights[kind] = sign * min(max(sign * log_odds, _WEAKEST), _STRONGEST)
    return {(location, kind): weights[kind] for location, kind in defaults}


def extract_main_text(
    pages: DataFrame, weights: Weights, html: str = "html"
) -> DataFrame:
    """Add or replace ``text`` with the blocks in each page's best region, joined by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Boilerplate such as
    ads and comments is excluded even inside the region. Null pages and pages with only boilerplate
    produce an empty string.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        return [
            [
                extract_page_text(page_html, weights)
                for page_html in html_batch.to_pylist()
            ]
        ]

    return add_columns(pages, html, extract_batch, "text string")


def extract_page_text(page_html: str, weights: Weights) -> str:
    """Extract one page's main text. Blocks that overlap the best region are included in full."""
    page = TokenizedPage(page_html)
    start, end = find_best_region(
        0.0 if token.element.furniture else weights[location, kind] * count
        for token, (location, kind, count) in zip(
            page.tokens, _extract_token_features(page)
        )
    )
    return "\n\n".join(
        text
        for block_start, block_end, text in _blocks(page)
        if block_start < end and block_end > start
    )


def find_best_region(scores: Iterable[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum subarray, or (0, 0) if no sum is positive."""
    best_sum = 0.0
    best_region = (0, 0)
    current_sum = 0.0
    start = 0
    for position, score in enumerate(scores):
        if current_sum <= 0:
            current_sum, start = 0.0, position
        current_sum += score
        if current_sum > best_sum:
            best_sum = current_sum
            best_region = (start, position + 1)
    return best_region


def _extract_token_features(page: TokenizedPage) -> Iterator[tuple[str, str, int]]:
    """Yield each token's location, kind and count (1 for a tag, otherwise its word count)."""
    default_location = OUTSIDE if page.is_marked else ANYWHERE
    for tag, _, n_words, element in page.tokens:
        location = (
            INSIDE if element.marked and not element.furniture else default_location
        )
        if tag:
            yield location, _TAG_KINDS.get(tag, OTHER), 1
        else:
            yield location, LINK_WORD if element.link else WORD, n_words


def _blocks(page: TokenizedPage) -> Iterator[tuple[int, int, str]]:
    """Yield each block's token range and text. Two consecutive ``<br>`` tags also end a block."""
    start, fragments, after_break = 0, [], False
    for position, (tag, text, n_words, element) in enumerate(page.tokens):
        if tag in BLOCK_TAGS or (tag == "br" and after_break):
            if fragments and (block := " ".join("".join(fragments).split())):
                yield start, position, block
            start = position
            fragments = []
            after_break = False
        elif not element.furniture:
            fragments.append(" " if tag == "br" else text)
            after_break = tag == "br" or (after_break and not n_words)
    if block := " ".join("".join(fragments).split()):
        yield start, len(page.tokens), block


def _label_tokens(page: TokenizedPage, ground_truth: str | None) -> list[bool]:
    """Return whether each token is content, or an empty list if the page has no label."""
    if ground_truth is not None:
        ground_truth = " ".join(ground_truth.split())
        matches = [
            " ".join(token.text.split()) in ground_truth for token in page.tokens
        ]
    elif page.is_marked:
        matches = [token.element.marked for token in page.tokens]
    else:
        return []
    start, end = find_best_region(
        0 if token.element.furniture else token.words if is_match else -token.words
        for token, is_match in zip(page.tokens, matches)
    )
    # Extend the region to include the formatting tags around its first and last words.
    while start > 0 and _is_text_formatting_tag(page.tokens[start - 1].tag):
        start -= 1
    while 0 < end < len(page.tokens) and _is_text_formatting_tag(page.tokens[end].tag):
        end += 1
    return [
        start <= i < end and not token.element.furniture
        for i, token in enumerate(page.tokens)
    ]


def _is_text_formatting_tag(tag: str) -> bool:
    return tag in TEXT_BLOCK_TAGS or tag in PHRASING_TAGS or tag in ("a", "br")
