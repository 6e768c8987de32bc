"""Main content extraction from web pages using text-to-tag ratios (based on Weninger, Hsu and Han 2010).

Each line is scored by its ratio of non-link characters to tags, or 0 if the markup identifies it as boilerplate such
as a menu, advert or comment. The ratios are Gaussian-smoothed, and a two-means threshold classifies lines as dense or
sparse. The block that directly contains the most dense text determines the content region. The whole region is kept,
so an article's headings and short paragraphs are not dropped with the surrounding sparse lines. If there is no
article markup, the region is extended to adjacent dense blocks under the same headline.
"""

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallyfit.functions.columns import ColumnOrName
from tallyfit.llm.arrays import map_texts, offsets_of
from tallyfit.llm.page_lines import HEADINGS, Block, Line, parse_page

# Tags for body text elements, as opposed to their containers.
_PROSE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl figure li ol p pre table tbody tfoot thead tr ul".split()
)
# Tags that count as content in dense regions even if they are mostly link text.
_LINK_TOLERANT_TAGS = frozenset("blockquote p pre td th".split())
# The suffix that distinguishes names in a series, such as "part-1" and "part-2".
_NAME_SUFFIX = re.compile(r"(?:[-_][^-_\s]+|(?<![0-9])[0-9]+)$")
# Names that look like a series but denote side-by-side layout columns.
_COLUMN_NAME = re.compile(r"\b(?:col|column|grid|span)(?![a-z])")
_HEADLINE_REACH = 4
_ARTICLE_BONUS = 8


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius : radius + len(values)
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the smallest value of the upper cluster in the two-way split that minimises within-cluster variance."""
    ordered = np.sort(values)
    if ordered[0] == ordered[-1]:
        return ordered[0]
    n_lower = np.arange(1, len(ordered))
    between_variance = np.cumsum(ordered - ordered.mean())[:-1] ** 2 / (
        n_lower * (len(ordered) - n_lower)
    )
    return ordered[between_variance.argmax() + 1]


def extract_page(html: str, sigma: float = 1.0) -> str:
    """Extract a page's main text, one block per line in document order, with whitespace collapsed."""
    lines, blocks = parse_page(html)
    non_link_chars = np.array(
        [max(0, len(line.text) - line.n_linked) for line in lines], int
    )
    is_boilerplate = _boilerplate_mask(blocks, non_link_chars)
    non_link_chars[is_boilerplate] = 0
    if not non_link_chars.any():
        return ""

    # Use a log scale so that one very long paragraph cannot push ordinary ones into the sparse cluster.
    ratios = np.log1p(
        non_link_chars / np.array([max(1, line.n_tags) for line in lines])
    )
    smoothed = gaussian_smooth(ratios, sigma)
    is_dense = np.maximum(smoothed, ratios) >= min(
        two_means_threshold(smoothed), ratios.max()
    )
    is_text = ~is_boilerplate & [
        _is_content_line(line, dense)
        for line, dense in zip(lines, is_dense, strict=True)
    ]
    region = _Regions(lines, blocks, is_text).around(
        non_link_chars * (is_dense & is_text)
    )
    return "\n".join(lines[i].text for i in region if is_text[i])


def main_text(html: ColumnOrName, sigma: float = 1.0) -> Column:
    """Return the main text of each full page (empty if none), smoothing ratios over about ``sigma`` lines."""
    if sigma <= 0:
        raise ValueError(f"sigma must be positive, got {sigma}")

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page(page, sigma) for page in pages.to_pylist()], pa.string()
        )

    return map_texts(html, extract, "string")


def extract_main_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Set ``text_col`` to the :func:`main_text` of each row of ``pages``, without a shuffle.

    Null and empty pages produce an empty string, and malformed HTML is parsed on a best-effort basis. Other columns
    pass through, duplicate rows get identical results, and empty input returns an empty DataFrame.
    """
    return pages.withColumn(text_col, main_text(html_col))


def _boilerplate_mask(blocks: list[Block], non_link_chars: np.ndarray) -> np.ndarray:
    """Flag the lines marked up as boilerplate. Name-based hints are ignored on blocks that wrap the main content."""
    is_main_start = np.zeros(len(non_link_chars), bool)
    main_blocks = (
        block
        for block in blocks
        if block.tag in ("h1", "main", "article") and not block.seems_surrounding
    )
    is_main_start[[block.first for block in main_blocks if block.first < block.end]] = (
        True
    )
    char_cumsum = offsets_of(non_link_chars)
    main_cumsum = offsets_of(is_main_start)
    depth_deltas = np.zeros(len(non_link_chars) + 1, int)
    for block in blocks:
        if block.is_surrounding or block.seems_surrounding:
            has_most_text = (
                2 * (char_cumsum[block.end] - char_cumsum[block.first])
                > char_cumsum[-1]
            )
            if block.is_surrounding or not (
                has_most_text and main_cumsum[block.end] > main_cumsum[block.first]
            ):
                depth_deltas[block.first] += 1
                depth_deltas[block.end] -= 1
    return np.cumsum(depth_deltas[:-1]) > 0


def _is_content_line(line: Line, is_dense: bool) -> bool:
    if 2 * line.n_linked <= len(line.text) or line.block.tag in HEADINGS:
        return True
    return is_dense and line.block.tag in _LINK_TOLERANT_TAGS


def _is_same_series(block: Block, other: Block) -> bool:
    stem, other_stem = (
        _NAME_SUFFIX.sub("", names) for names in (block.names, other.names)
    )
    return bool(stem) and stem == other_stem and not _COLUMN_NAME.search(stem)


def _contains(outer: Block, inner: Block) -> bool:
    return outer.first <= inner.first and inner.end <= outer.end


class _Regions:
    """Maps each line of a page to its container and the element within it, such as a paragraph, list or wrapper."""

    def __init__(self, lines: list[Line], blocks: list[Block], is_text: np.ndarray):
        self._lines = lines
        self._blocks = blocks
        self._is_text = is_text
        locations = {}
        for block in blocks:
            if (
                block.parent
                and block.article is not block
                and (block.tag in _PROSE_TAGS or block.end == block.first + 1)
            ):
                container, outer_tag = locations[block.parent]
                locations[block] = container, outer_tag or block.tag
            else:
                locations[block] = block, None
        self._containers, self._parts = zip(
            *(locations[line.block] for line in lines), strict=True
        )

    def around(self, dense_chars: np.ndarray) -> range:
        """Return the line range of the article whose container directly holds the most dense text."""
        scores = Counter()
        for i in np.flatnonzero(dense_chars):
            scores[self._containers[i]] += dense_chars[i]
        if not scores:
            return range(0)
        best = max(
            scores,
            key=lambda block: scores[block]
            * _ARTICLE_BONUS ** self._count_signs_of_article(block),
        )
        first, end = (
            (best.article.first, best.article.end)
            if best.article
            else self._running_text(best, dense_chars)
        )
        return range(min([first, *self._headlines_near(first)[-1:]]), end)

    def _count_signs_of_article(self, block: Block) -> int:
        """Count article signals: an article element, and a nearby headline that is not in a preceding container."""
        has_headline = any(
            self._containers[i].end > block.first
            for i in self._headlines_near(block.first)
        )
        return bool(block.article) + has_headline

    def _headlines_near(self, first: int) -> list[int]:
        nearby = range(
            max(0, first - _HEADLINE_REACH), min(len(self._lines), first + 2)
        )
        return [i for i in nearby if self._is_text[i] and self._lines[i].is_headline]

    def _opens_with_own_headline(self, block: Block) -> bool:
        return (
            self._lines[block.first].is_headline
            and self._containers[block.first] is block
        )

    def _running_text(self, seed: Block, dense_chars: np.ndarray) -> tuple[int, int]:
        """Return the line span of the paragraphs in ``seed``, its matching siblings and their continuation blocks."""
        containers = {seed}
        if seed.parent and (
            seed.names
            or seed.tag == "section"
            or self._opens_with_own_headline(seed.parent)
        ):
            siblings = (block for block in self._blocks if block.parent is seed.parent)
            containers = {
                block
                for block in siblings
                if (block.tag, block.names) == (seed.tag, seed.names)
            }
        text_lines = [
            i
            for i in np.flatnonzero(self._is_text)
            if self._containers[i] in containers
        ]
        body_tags = _PROSE_TAGS | {
            self._parts[max(text_lines, key=dense_chars.__getitem__)]
        }
        paragraphs = [i for i in text_lines if self._parts[i] in body_tags]
        first, last = paragraphs[0], paragraphs[-1]
        earlier = self._continuations(self._containers[first], dense_chars, step=-1)
        later = self._continuations(self._containers[last], dense_chars, step=1)
        return min([first, *(block.first for block in earlier)]), max(
            [last + 1, *(block.end for block in later)]
        )

    def _continuations(
        self, start: Block, dense_chars: np.ndarray, step: int
    ) -> Iterator[Block]:
        """Yield the dense siblings on one side of ``start``, stopping at a headline or a container of unrelated text.

        A sibling is related to ``start`` if they share a name series or an article wrapper. Otherwise it needs several
        dense paragraphs, and neither block may contain a headline, since that would apply to its own block only.
        """
        while start.parent and _contains(start, start.parent):
            start = start.parent
        parent = start.parent
        start_has_headline = self._holds_headline(start)
        if parent is None or (start_has_headline and step < 0):
            return
        is_root = parent.tag in ("", "html", "body")
        is_wrapped = not is_root and (
            parent.seems_content
            or (not start_has_headline and self._lines[parent.first].is_headline)
        )
        siblings = [block for block in self._blocks if block.parent is parent]
        for block in siblings[siblings.index(start) :: step][1:]:
            has_headline = self._holds_headline(block)
            if has_headline and step > 0:
                return
            dense_lines = block.first + np.flatnonzero(
                dense_chars[block.first : block.end]
            )
            n_direct = sum(_contains(self._containers[i], block) for i in dense_lines)
            is_related = (
                is_wrapped and not _COLUMN_NAME.search(block.names)
            ) or _is_same_series(start, block)
            is_prose = n_direct > 1 or (
                n_direct == 1
                and any(self._lines[i].block.tag in _PROSE_TAGS for i in dense_lines)
            )
            if (is_related and is_prose) or (
                n_direct > 1 and not start_has_headline and not has_headline
            ):
                yield block
            elif (
                block.tag not in _PROSE_TAGS
                and self._is_text[block.first : block.end].any()
            ):
                return
            if has_headline:
                return

    def _holds_headline(self, block: Block) -> bool:
        line_indices = range(block.first, block.end)
        return any(
            self._is_text[i] and self._lines[i].is_headline for i in line_indices
        )
