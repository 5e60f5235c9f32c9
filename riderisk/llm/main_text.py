"""Main content extraction from web pages using tag-path ratios.

Article paragraphs share a tag path with long, heavily punctuated blocks. Boilerplate such as menus
and notices has separate paths with short, unpunctuated or linked text. A text length ratio and a
punctuation ratio are computed per path and smoothed over the path tree, so that headings are
boosted by neighbouring paragraphs. The product of the two ratios is the path's score, which is
compared with the highest score on the page.
"""

import re
from collections.abc import Iterable, Iterator
from math import sqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.llm.arrays import split_batches_by_size
from riderisk.llm.html_blocks import Element, parse_page
from riderisk.llm.page_regions import PAGE_TAGS, find_regions

_PUNCTUATION = re.compile("[.,;:!?،؟।、。！，？]")
# Decay factor applied for each level a ratio propagates above its container.
_SMOOTHING_DECAY = 0.3
# Paths whose link density reaches this threshold are treated as link lists.
_LINK_DENSITY_THRESHOLD = 0.7


class TagPath(NamedTuple):
    """The last node of a tag path. Elements with different region weights get separate paths."""

    parent: int
    tag: str
    names: frozenset[str]
    weight: float


def extract_main_text(pages: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Extract the main content from each row's full ``html``; return ``page_id, url, text``.

    Blocks are joined with a single line feed, with HTML entities decoded and whitespace collapsed.
    A path is content if its score is at least ``threshold`` times the highest score, so tied paths
    are all kept. The text is empty for null or empty HTML and for pages with no content. Rows are
    processed independently regardless of id, so duplicates are preserved. Other columns are ignored.
    """

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "html"):
            texts = [
                extract_page_text(page or "", threshold)
                for page in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    input_df = pages.select(F.col("page_id").cast("long"), "url", "html")
    return input_df.mapInArrow(extract_batches, "page_id long, url string, text string")


def extract_page_text(page: str, threshold: float = 0.2) -> str:
    """Return the main content blocks of one HTML page, joined with line feeds."""
    parsed = parse_page(page)
    regions = find_regions(parsed)
    paths, element_to_path = _build_tag_paths(parsed.elements, regions.weights)
    plain_chars, link_chars, punctuation_counts, block_counts = (
        [0.0] * len(paths) for _ in range(4)
    )
    for block in parsed.blocks:
        path_idx = element_to_path[block.element]
        plain_chars[path_idx] += block.plain_chars
        link_chars[path_idx] += block.link_chars
        punctuation_counts[path_idx] += len(_PUNCTUATION.findall(block.text))
        block_counts[path_idx] += 1
    weights = [
        path.weight * (link_len < _LINK_DENSITY_THRESHOLD * (link_len + plain_len))
        for path, link_len, plain_len in zip(paths, link_chars, plain_chars)
    ]

    def compute_smoothed_ratios(totals: list[float]) -> list[float]:
        # Divide by sqrt(count) so that many paragraphs outweigh one long notice.
        ratios = [
            weight * (total + 1) / sqrt(count) if count else 0.0
            for weight, total, count in zip(weights, totals, block_counts)
        ]
        return _smooth_ratios(paths, ratios)

    scores = [
        a * b
        for a, b in zip(
            compute_smoothed_ratios(plain_chars),
            compute_smoothed_ratios(punctuation_counts),
        )
    ]
    min_score = threshold * max(scores)
    is_content = [
        weight > 0 and score >= min_score for weight, score in zip(weights, scores)
    ]
    # Always keep the headline: it is often a level above the paragraphs and too short to qualify.
    return "\n".join(
        block.text
        for block in parsed.blocks
        if is_content[element_to_path[block.element]]
        or block.element == regions.headline
    )


def _build_tag_paths(
    elements: list[Element], weights: list[float]
) -> tuple[list[TagPath], list[int]]:
    """Return the distinct tag paths from the root, parents first, and each element's path index."""
    paths: dict[TagPath, int] = {}
    element_to_path: list[int] = []
    for (parent, tag, names), weight in zip(elements, weights):
        path = TagPath(
            element_to_path[parent] if element_to_path else 0, tag, names, weight
        )
        element_to_path.append(paths.setdefault(path, len(paths)))
    return list(paths), element_to_path


def _smooth_ratios(paths: list[TagPath], ratios: list[float]) -> list[float]:
    """Smooth ratios by propagating the maximum to nearby paths in the tree.

    A ratio propagates in full within its container and decays with each enclosing level. The page
    body contains unrelated content, so its layout children (div, table) inherit a decayed ratio.
    """
    descendant_max = [0.0] * len(paths)
    for idx in range(len(paths) - 1, 0, -1):
        path = paths[idx]
        propagated = descendant_max[idx] * (
            1.0 if _is_structural_element(paths, path) else _SMOOTHING_DECAY
        )
        descendant_max[path.parent] = max(
            descendant_max[path.parent], ratios[idx], propagated
        )
    smoothed = [max(pair) for pair in zip(ratios, descendant_max)]
    for idx, path in enumerate(paths[1:], start=1):
        is_layout = paths[path.parent].tag in PAGE_TAGS and path.tag in ("div", "table")
        inherited = smoothed[path.parent] * (_SMOOTHING_DECAY if is_layout else 1.0)
        smoothed[idx] = max(smoothed[idx], inherited)
    return smoothed


def _is_structural_element(paths: list[TagPath], path: TagPath) -> bool:
    """Return whether an element only structures its surrounding text, e.g. a list or section."""
    parent = paths[path.parent]
    is_subsection = (
        path.tag == "section" and parent.weight == 1 and parent.tag not in PAGE_TAGS
    )
    return (
        is_subsection
        or path.tag in ("blockquote", "dl", "ol", "ul")
        or parent.tag == "article"
    )
