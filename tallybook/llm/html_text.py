"""Extract the main text of web pages by text-to-tag ratio. This is a map-only transformation with no shuffle.

Each line's text-to-tag ratio is smoothed with a Gaussian kernel, and the smoothed values are clustered into
dense and sparse. The content region is the element that contains the most dense text, and its short lines,
such as headings, are kept too. Text that the markup identifies as a link or boilerplate does not count.
See Weninger et al., "CETR: Content Extraction via Tag Ratios" (WWW 2010).
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tallybook.llm.batches import slice_texts_by_size
from tallybook.llm.expressions import text_or_empty
from tallybook.llm.html_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Line,
    extract_visible_lines,
)

# Standard deviation of the Gaussian kernel, in lines.
SIGMA = 1.0
# Weight of dense text in the headline's region, so that a long comment does not outweigh a short article.
HEADLINE_WEIGHT = 4
# Weight applied to text within an article element, and applied again within the main element.
DECLARED_WEIGHT = 4
# Elements that structure text, as opposed to those used for page layout.
TEXT_STRUCTURE = PROSE_TAGS | {"ul", "ol", "dl", "figure"}
TABLE_STRUCTURE = {"table", "thead", "tbody", "tfoot", "tr", "td", "th"}


def extract_main_text(pages: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Add ``text``, the article extracted from the full ``html``, with one block per line.

    The text is empty if the page is null, empty or has no content. Malformed markup is parsed on a best-effort
    basis, and plain text is treated as one block. Duplicate rows are processed independently, empty input gives
    empty output, and output columns overwrite existing columns of the same name.
    """

    @arrow_udf("string")
    def extract_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_texts_by_size(batch):
                yield pa.array(
                    [
                        extract_article_text(html, sigma)
                        for html in batch[chunk].to_pylist()
                    ],
                    pa.string(),
                )

    return pages.withColumn(
        "text", extract_text_udf(make_valid_utf8(text_or_empty("html")))
    )


def extract_article_text(html: str, sigma: float = SIGMA) -> str:
    lines = extract_visible_lines(html)
    eligible = np.array([not line.block.furniture for line in lines], bool)
    ratios = eligible * [
        max(len(line.text) - line.link_chars, 0) / max(line.n_tags, 1) for line in lines
    ]
    ratios[[line.is_links and line.block.tag != "p" for line in lines]] = 0
    if not ratios.any():
        return ""
    # Cap at the raw ratio so that a sparse line cannot select a region on its neighbours' density alone.
    density = np.minimum(_gaussian_smooth(ratios, sigma), ratios)
    eligible &= _select_dominant_region(lines, eligible, density)
    density *= eligible
    dense_indices = np.flatnonzero(density >= _kmeans_threshold(density)).tolist()
    if articles := {lines[i].block.article for i in dense_indices} - {None}:
        region = [i for i, line in enumerate(lines) if line.block.article in articles]
    else:
        region = _expand_region(
            lines, eligible, _select_article_lines(lines, eligible, dense_indices)
        )
    return "\n".join(
        lines[i].text for i in region if eligible[i] and not _is_menu(lines[i])
    )


def _select_dominant_region(
    lines: Sequence[Line], eligible: np.ndarray, density: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines whose scope (in main, in article) matches the top-scoring dense region's."""
    scopes = [(line.block.in_main, line.block.article is not None) for line in lines]
    regions = [
        (scope, line.block.article or _find_container(line.block))
        for scope, line in zip(scopes, lines)
    ]
    h1_regions = [
        region
        for region, line, ok in zip(regions, lines, eligible)
        if ok and line.block.tag == "h1"
    ]
    boosted = {region for region in h1_regions if any(region[0])} or set(
        h1_regions[-1:]
    )
    weights = [
        DECLARED_WEIGHT ** sum(region[0]) * HEADLINE_WEIGHT ** (region in boosted)
        for region in regions
    ]
    scores = Counter()
    for i in np.flatnonzero(density * weights >= _kmeans_threshold(density)).tolist():
        scores[regions[i]] += len(lines[i].text) * weights[i]
    best_scope, _ = max(scores, key=scores.get)
    return np.array([scope == best_scope for scope in scopes], bool)


def _gaussian_smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def _kmeans_threshold(density: np.ndarray) -> float:
    """Return the threshold between two k-means clusters, with the sparse cluster's centroid fixed at 0."""
    threshold = density[density > 0].mean() / 2
    while (new_threshold := density[density >= threshold].mean() / 2) > threshold:
        threshold = new_threshold
    return threshold


def _select_article_lines(
    lines: Sequence[Line], eligible: np.ndarray, dense_indices: list[int]
) -> list[int]:
    """Return the indices of the article's lines, based on the container with the most dense text.

    Includes the dense lines of that container and of its same-class siblings, plus its classless sections.
    """
    containers = {i: _find_container(lines[i].block) for i in dense_indices}
    h1_containers = [
        _find_container(line.block)
        for line, ok in zip(lines, eligible)
        if ok and line.block.tag == "h1"
    ]
    scores = Counter()
    for i, container in containers.items():
        scores[container] += len(lines[i].text) * (
            HEADLINE_WEIGHT if container in h1_containers[-1:] else 1
        )
    best = max(scores, key=scores.get)

    def is_matching_sibling(container: Block) -> bool:
        return bool(container.classes) and (container.parent, container.classes) == (
            best.parent,
            best.classes,
        )

    def is_section_line(line: Line) -> bool:
        container = _find_container(line.block)
        root = best.parent if best.tag == "section" else best
        return (container.tag, container.classes, container.parent) == (
            "section",
            None,
            root,
        ) and not line.is_links

    section_indices = [
        i for i in np.flatnonzero(eligible).tolist() if is_section_line(lines[i])
    ]
    return sorted(
        [
            *section_indices,
            *(i for i, c in containers.items() if c is best or is_matching_sibling(c)),
        ]
    )


def _expand_region(
    lines: Sequence[Line], eligible: np.ndarray, dense_indices: list[int]
) -> range:
    """Return the range from the first to the last dense line, extended over adjacent text in their containers."""

    def extend_boundary(boundary: int, step: int) -> int:
        container = _find_container(lines[boundary].block)
        boundary_wrappers = _get_wrappers(lines[boundary].block, container)

        def can_extend_to(i: int) -> bool:
            is_text = _get_wrappers(lines[i].block, container) in (
                [],
                boundary_wrappers,
            ) and not _is_menu(lines[i])
            return is_text or not eligible[i]

        candidates = range(
            boundary + step,
            container.end_line if step > 0 else container.first_line - 1,
            step,
        )
        return [boundary, *takewhile(can_extend_to, candidates)][-1]

    start = extend_boundary(dense_indices[0], -1)
    has_headline_above = (
        start > 0 and lines[start - 1].block.tag == "h1" != lines[start].block.tag
    )
    return range(start - has_headline_above, extend_boundary(dense_indices[-1], 1) + 1)


def _find_container(block: Block) -> Block:
    """Return the nearest enclosing element that spans multiple lines and is not in ``TEXT_STRUCTURE``."""
    while block.parent and (
        block.end_line - block.first_line < 2 or block.tag in TEXT_STRUCTURE
    ):
        block = block.parent
    return block


def _get_wrappers(block: Block, container: Block) -> list[tuple[str, str | None, bool]]:
    """Return the layout elements between a line and ``container``, each flagged with whether the line is prose."""
    wrappers, is_prose = [], block.tag in PROSE_TAGS
    while block is not container:
        if block.tag not in TEXT_STRUCTURE and block.tag not in TABLE_STRUCTURE:
            wrappers.append((block.tag, block.classes, is_prose))
        block = block.parent
    return wrappers


def _is_menu(line: Line) -> bool:
    return (
        line.is_links and line.block.tag != "p" and line.block.tag not in HEADING_TAGS
    )
