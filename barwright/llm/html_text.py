"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each page is parsed into lines, one per block. A line's ratio is its number of prose characters per
tag. The ratios are smoothed and split into dense and sparse clusters, and the elements containing
the dense lines are selected as the content.
"""

from collections import Counter
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barwright.llm.frames import with_arrow_columns, sanitize_text
from barwright.llm.html_lines import (
    HEADING_TAGS,
    LISTING_TAGS,
    PROSE_TAGS,
    BoilerplateHint,
    Element,
    Line,
    parse_page,
)

SIGMA_LINES, RADIUS_LINES = 1.0, 3
KERNEL = np.exp(-0.5 * (np.arange(-RADIUS_LINES, RADIUS_LINES + 1) / SIGMA_LINES) ** 2)
# Score multipliers for <article> regions and for regions with the title, respectively.
MARKED_FAVOUR, TITLED_FAVOUR = 10, 5


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column containing the article's blocks in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed. Menus, page
    headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are removed.
    Null pages and pages without main text produce an empty string. Malformed HTML is parsed on a
    best-effort basis, long pages are not truncated, and ties between regions go to the first.
    Rows are processed independently, so duplicates get identical results and empty input gives
    empty output. An existing ``text`` column is replaced and all other columns are preserved.
    No shuffle is required.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        return [[extract_page_text(page_html) for page_html in html_batch.to_pylist()]]

    return with_arrow_columns(pages, sanitize_text(html), "text string", extract_batch)


def extract_page_text(html: str) -> str:
    """Extract the main text of a single page.

    If no article is found, and a container with only a weak boilerplate hint holds the title and
    more text than was extracted, the page is parsed again with that container treated as content.
    """
    lines, candidate = parse_page(html)
    content = _select_content_lines(lines)
    body_chars = sum(line.prose_chars for line in content if _is_body(line))
    is_article = body_chars and any(
        _is_title(line) or _is_article_element(line.block.region) for line in content
    )
    if candidate and not is_article and candidate.prose_chars > body_chars:
        exempt_indices = (
            marker.number
            for marker in candidate.outwards()
            if marker.claim is BoilerplateHint.DOUBTFUL
        )
        content = _select_content_lines(
            parse_page(html, frozenset(exempt_indices)).lines
        )
    return "\n".join(line.text for line in content)


def find_dense_lines(ratios: np.ndarray) -> np.ndarray:
    """Return a mask of the prose lines in the upper of two clusters of smoothed log ratios."""
    smoothed = np.convolve(np.log1p(ratios), KERNEL / KERNEL.sum())[
        RADIUS_LINES:-RADIUS_LINES
    ]
    # Add a zero (a markup-only line) to anchor the lower cluster in case the page is all content.
    values = np.sort(np.append(smoothed, 0.0))
    lower_sizes = np.arange(1, len(values))
    lower_sums = np.cumsum(values)[:-1]
    mean_diffs = (values.sum() - lower_sums) / lower_sizes[
        ::-1
    ] - lower_sums / lower_sizes
    threshold = values[1 + np.argmax(lower_sizes * lower_sizes[::-1] * mean_diffs**2)]
    return (ratios > 0) & (smoothed >= min(threshold, smoothed[ratios > 0].max()))


def _is_title(line: Line) -> bool:
    return line.block.tag == "h1" and line.prose_chars > 0


def _is_body(line: Line) -> bool:
    return line.block.tag not in HEADING_TAGS and line.prose_chars > 0


def _is_article_element(region: Element | None) -> bool:
    return region is not None and region.tag == "article"


def _select_content_lines(lines: list[Line]) -> list[Line]:
    """Return the content lines, prepending a title from just before them if they lack one."""
    ratios = np.array([line.prose_chars / max(line.tags, 1) for line in lines])
    if not ratios.any():
        return []
    dense_lines = list(compress(lines, find_dense_lines(ratios)))
    best_region = _select_best_region(lines, dense_lines)
    content_mask = np.zeros(len(lines), np.bool_)
    for element in (
        _collect_article_parts(best_region, lines, dense_lines)
        if best_region
        else _find_top_level_blocks(lines, dense_lines)
    ):
        content_mask[element.first_line : element.end_line] = True
    content = [line for line in compress(lines, content_mask) if line.text]
    if not any(map(_is_title, content)):
        start = content_mask.argmax()
        content[:0] = list(
            filter(_is_title, lines[max(start - RADIUS_LINES, 0) : start])
        )[-1:]
    return content


def _select_best_region(lines: list[Line], dense_lines: list[Line]) -> Element | None:
    """Return the dense region with the highest weighted prose length, or None for the page root.

    An ``<article>`` is a candidate even if it is too short to be dense. If a title is followed by
    dense text, however, untitled articles are treated as teasers or comments and get no boost.
    """
    dense_regions = {line.block.region for line in dense_lines}
    regions_after_title = _find_regions_after_title(lines)
    titled_regions = regions_after_title | {
        line.block.region for line in lines if _is_title(line)
    }
    has_titled_body = any(
        line.block.region in regions_after_title
        for line in dense_lines
        if _is_body(line)
    )
    scores = Counter()
    for line in lines:
        region = line.block.region
        if region in dense_regions or _is_article_element(region):
            is_main = _is_article_element(region) and (
                region in titled_regions or not has_titled_body
            )
            boost = MARKED_FAVOUR**is_main * TITLED_FAVOUR ** (region in titled_regions)
            scores[region] += line.prose_chars * boost
    return max(scores, key=scores.get)


def _find_regions_after_title(lines: list[Line]) -> set[Element]:
    """Return the regions of the first body text after each title, within the title's container."""
    prose_lines = [
        (i, line) for i, line in enumerate(lines) if _is_title(line) or _is_body(line)
    ]
    return {
        line.block.region
        for (_, title), (i, line) in pairwise(prose_lines)
        if _is_title(title) and title.block.region and i < title.block.region.end_line
    }


def _collect_article_parts(
    best_region: Element, lines: list[Line], dense_lines: list[Line]
) -> list[Element]:
    """Return the best region, its matching siblings and their parent's prose and list blocks.

    The parent's blocks are included from the title to the end of the last region. Selecting whole
    elements preserves short lines at the article's edges, whose density is reduced by smoothing.
    """
    has_title = any(
        map(_is_title, lines[best_region.first_line : best_region.end_line])
    )
    candidates = {line.block.region for line in dense_lines}
    if best_region.classes and not has_title:
        candidates |= {
            line.block.region
            for line in lines
            if line.text and line.block.tag in PROSE_TAGS
        }
    parts = [
        best_region,
        *(
            region
            for region in candidates
            if region and _is_continuation(best_region, region, has_title)
        ),
    ]
    start, end = min(part.first_line for part in parts), max(
        part.end_line for part in parts
    )
    sibling_lines = [
        (i, line)
        for i, line in enumerate(lines[:end])
        if line.block.region is best_region.region
    ]
    if best_region.region and not has_title:
        start = max(
            (i for i, line in sibling_lines if i < start and _is_title(line)),
            default=start,
        )
    sibling_blocks = (line.block for i, line in sibling_lines if i >= start)
    return parts + [
        block
        for block in sibling_blocks
        if block.tag in PROSE_TAGS or block.tag in LISTING_TAGS
    ]


def _is_continuation(best_region: Element, candidate: Element, has_title: bool) -> bool:
    """Return whether ``candidate`` continues the article in ``best_region``.

    A region containing the title is considered complete unless a shared class or a ``section`` tag
    indicates otherwise.
    """
    if candidate.parent is not best_region.parent or candidate.tag != best_region.tag:
        return False
    is_section = best_region.tag == "section"
    if candidate.classes != best_region.classes:
        return is_section and not has_title
    return is_section or bool(best_region.classes) or not has_title


def _find_top_level_blocks(lines: list[Line], dense_lines: list[Line]) -> list[Element]:
    """Return the content blocks directly under the page root, with no enclosing container."""
    tags = (
        PROSE_TAGS
        | LISTING_TAGS
        | {line.block.tag for line in dense_lines if line.block.region is None}
    )
    return [
        line.block
        for line in lines
        if line.block.region is None and line.block.tag in tags
    ]
