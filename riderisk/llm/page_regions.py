"""Locate a page's main content from its HTML structure.

Many pages identify their regions with semantic tags or class names. When class names are generated
or missing, the headline is used instead: the article is the smallest element containing the
headline and a sufficient share of the text after it. The result is a per-element weight used to
scale the tag-path ratios.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple

from riderisk.llm.html_blocks import HEADING_TAGS, Block, Page

# Tags, and tokens in class, id or role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer head menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright disclaimer footer invisible"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo related"
    " replies reply share sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
PAGE_TAGS = ("", "html", "body")

# Common patterns for comment section headings, per-comment labels and copyright notices.
_COMMENT_HEADING = re.compile(
    r"(\d+ |no )?(reader |user )?(comments?|kommentare?|commentaires?|comentarios?)( \(?\d+\)?)?:?"
    r"|\d+ (responses?|repl(y|ies)|thoughts?)( (to|on) .*)?|leave a (comment|reply)",
    re.IGNORECASE,
)
_COMMENT_LABEL = re.compile(r"\b(reply|says|said|wrote|ago)\W*$", re.IGNORECASE)
_COPYRIGHT = re.compile(r"©|copyright (©|\d{4})", re.IGNORECASE)

_SENTENCE_ENDS = tuple('.!?…؟।。！？"”»')
_RECORD_TAGS = ("article", "div", "li", "section")
# Short text in these tags is article content rather than a label.
_CAPTION_TAGS = HEADING_TAGS | {"caption", "dt", "figcaption", "pre", "td", "th"}
_MAX_LABEL_CHARS = 60
_MIN_CONTENT_SHARE = 0.2
_MIN_SIDEBAR_LINKS = 3
# Weights for text outside the detected article: "unlikely" if the article has multiple paragraphs,
# "possible" if it may be only the lead.
_UNLIKELY_CONTENT_WEIGHT = 0.2
_POSSIBLE_CONTENT_WEIGHT = 0.5


class Regions(NamedTuple):
    """Per-element weights, from 0 (boilerplate) to 1 (article), and the headline's element index.

    ``headline`` is None if the page has no headline.
    """

    weights: list[float]
    headline: int | None


def find_regions(page: Page) -> Regions:
    """Weight each page element by its markup and its position relative to the headline."""
    tree = _PageTree(page)
    in_article = tree.within(tree.tagged("article", "main"))
    boilerplate = _find_boilerplate_by_markup(tree, in_article)
    headline = _find_headline(tree, in_article, tree.within(boilerplate))
    headline_path = tree.lineage(headline or 0)
    records, comments = _find_labelled_records(tree)
    excluded = tree.within(
        (boilerplate | comments | _find_comment_sections(tree, headline_path))
        - set(headline_path)
    )
    if headline is None:
        has_article = any(
            in_article[b.element] and not excluded[b.element] for b in page.blocks
        )
        weights = [
            1.0 if inside or not has_article else _UNLIKELY_CONTENT_WEIGHT
            for inside in in_article
        ]
    else:
        weights = _weight_by_headline_position(
            tree, headline_path, excluded, records - set(headline_path)
        )
        if in_article[headline]:
            weights = [weight * inside for weight, inside in zip(weights, in_article)]
    return Regions(
        [
            0.0 if is_excluded else weight
            for is_excluded, weight in zip(excluded, weights)
        ],
        headline,
    )


class _PageTree:
    """Subtree aggregates and masks over a page's elements, indexed in document order."""

    def __init__(self, page: Page):
        self.title, self.elements, self.blocks = page
        self.parents = [element.parent for element in page.elements]
        self.tags = [element.tag for element in page.elements]

    def tagged(self, *tags: str) -> set[int]:
        return {index for index, tag in enumerate(self.tags) if tag in tags}

    def lineage(self, index: int) -> list[int]:
        """Return an element followed by its ancestors, up to the root."""
        path = [index]
        while path[-1]:
            path.append(self.parents[path[-1]])
        return path

    def within(self, indices: Iterable[int]) -> list[bool]:
        """Return a mask of the given elements and their descendants."""
        mask = [False] * len(self.parents)
        for index in indices:
            mask[index] = True
        for index, parent in enumerate(self.parents):
            mask[index] = mask[index] or mask[parent]
        return mask

    def totals(self, metric: Callable[[Block], int]) -> list[int]:
        """Sum ``metric`` over the blocks in each element's subtree."""
        sums = [0] * len(self.parents)
        for block in self.blocks:
            sums[block.element] += metric(block)
        for index in range(len(sums) - 1, 0, -1):
            sums[self.parents[index]] += sums[index]
        return sums

    def is_prose(self, block: Block) -> bool:
        is_sentence_like = len(block.text) > _MAX_LABEL_CHARS or block.text.endswith(
            _SENTENCE_ENDS
        )
        return (
            is_sentence_like
            and block.plain_chars > 0
            and self.tags[block.element] not in HEADING_TAGS
        )

    def is_label(self, block: Block) -> bool:
        """Return whether a block looks like a name, a date or a button."""
        return (
            not self.is_prose(block) and self.tags[block.element] not in _CAPTION_TAGS
        )


def _find_boilerplate_by_markup(tree: _PageTree, in_article: list[bool]) -> set[int]:
    in_main_or_h1 = tree.within(tree.tagged("main", "h1"))
    main_block_counts = tree.totals(lambda block: in_main_or_h1[block.element])
    char_counts = tree.totals(lambda block: block.plain_chars)

    def is_boilerplate(index: int) -> bool:
        parent, tag, names = tree.elements[index]
        # An article wrapper may be named after adjacent boilerplate, e.g. "has-sidebar".
        wraps_article = main_block_counts[index] and (
            2 * char_counts[index] > char_counts[0] or tag == "main"
        )
        is_header = (tag == "header" or "header" in names) and not in_article[parent]
        has_boilerplate_hint = (
            is_header or tag == "form" or not BOILERPLATE_NAMES.isdisjoint(names)
        )
        return tag in BOILERPLATE_TAGS or (
            has_boilerplate_hint and not wraps_article and tag not in PAGE_TAGS
        )

    return set(filter(is_boilerplate, range(len(tree.elements))))


def _find_headline(
    tree: _PageTree, in_article: list[bool], in_boilerplate: list[bool]
) -> int | None:
    """Select the headline, preferring a heading in article markup, then a title match, then ``h1``.

    A title match overrides a boilerplate name such as "post-header", but requires at least three
    words to avoid matching the site name.
    """
    hidden = {
        index
        for index, element in enumerate(tree.elements)
        if "invisible" in element.names
    }
    excluded = tree.within(tree.tagged(*BOILERPLATE_TAGS) | hidden)
    candidates = []
    for index, text, link_chars in tree.blocks:
        if tree.tags[index] in HEADING_TAGS and not excluded[index]:
            title_match_chars = (
                len(text) if text.count(" ") >= 2 and text in tree.title else 0
            )
            is_content_h1 = tree.tags[index] == "h1" and not in_boilerplate[index]
            if title_match_chars or (
                is_content_h1 and (in_article[index] or link_chars < len(text))
            ):
                candidates.append(
                    (in_article[index], title_match_chars, is_content_h1, -index)
                )
    return -max(candidates)[-1] if candidates else None


def _find_labelled_records(tree: _PageTree) -> tuple[set[int], set[int]]:
    """Return repeated siblings that all have a label and prose, and the subset that are comments."""
    label_counts = tree.totals(tree.is_label)
    prose_counts = tree.totals(tree.is_prose)
    siblings = defaultdict(list)
    for index, element in enumerate(tree.elements):
        if element.tag in _RECORD_TAGS and prose_counts[index]:
            siblings[element].append(index)
    groups = [
        group
        for element, group in siblings.items()
        if len(group) > 1 and tree.tags[element.parent] not in PAGE_TAGS
        if all(label_counts[index] for index in group)
    ]
    if not groups:
        return set(), set()
    comment_label_counts = tree.totals(
        lambda block: tree.is_label(block) and bool(_COMMENT_LABEL.search(block.text))
    )
    comment_groups = [
        group for group in groups if all(comment_label_counts[index] for index in group)
    ]
    return set().union(*groups), set().union(*comment_groups)


def _find_comment_sections(tree: _PageTree, headline_path: list[int]) -> set[int]:
    """Find the elements from a heading such as "3 comments" up to the next sibling heading.

    Within the article body, such a heading may instead start a section about comments. There, a
    paragraph ends the comment section, and the heading is not flagged if the section is empty.
    """
    headings = {
        block.element
        for block in tree.blocks
        if tree.tags[block.element] in HEADING_TAGS
        and _COMMENT_HEADING.fullmatch(block.text)
    }
    comment_elements = set()
    heading_by_parent = {}
    headline_ancestors = set(headline_path)
    for index in range(min(headings, default=len(tree.tags)), len(tree.tags)):
        parent = tree.parents[index]
        tag = tree.tags[index]
        if index in headings:
            heading_by_parent[parent] = index
        elif tag in HEADING_TAGS or (
            tag in ("p", "pre") and parent in headline_ancestors
        ):
            heading_by_parent.pop(parent, None)
        elif parent in heading_by_parent:
            comment_elements |= {index, heading_by_parent[parent]}
    return comment_elements


def _weight_by_headline_position(
    tree: _PageTree, headline_path: list[int], excluded: list[bool], records: set[int]
) -> list[float]:
    """Weight each element by whether it is before, inside or after the headline's container."""
    headline = headline_path[0]
    start = next(i for i, block in enumerate(tree.blocks) if block.element == headline)
    following = [
        block for block in tree.blocks[start + 1 :] if not excluded[block.element]
    ]
    first_prose = next(
        (block.element for block in following if tree.is_prose(block)), 0
    )
    # Treat sibling records as article content if one of them contains the first prose block.
    content_parents = {
        tree.parents[index] for index in records.intersection(tree.lineage(first_prose))
    }
    in_record = tree.within(
        i for i in records if i > first_prose and tree.parents[i] not in content_parents
    )
    candidates = {
        block.element for block in following if not in_record[block.element]
    } - {headline}
    char_counts = tree.totals(
        lambda block: block.plain_chars * (block.element in candidates)
    )

    article_ancestors = [
        index for index in headline_path if tree.tags[index] == "article"
    ]
    container = (
        article_ancestors
        or [
            i
            for i in headline_path[1:]
            if char_counts[i] >= _MIN_CONTENT_SHARE * char_counts[0]
        ]
    )[0]
    in_container = tree.within([container])
    prose_counts = tree.totals(
        lambda block: block.element in candidates and tree.is_prose(block)
    )
    in_boilerplate = tree.within(
        _find_sidebars_and_copyright(tree, prose_counts) - set(headline_path)
    )
    is_whole_page = tree.tags[container] in PAGE_TAGS

    def get_weight(index: int) -> float:
        if in_container[index] and not is_whole_page:
            return _POSSIBLE_CONTENT_WEIGHT if in_record[index] else 1.0
        if article_ancestors or in_boilerplate[index] or in_record[index]:
            return 0.0
        if index < headline and not char_counts[index]:
            return _UNLIKELY_CONTENT_WEIGHT if is_whole_page else 0.0
        return (
            1.0
            if is_whole_page
            else (
                _UNLIKELY_CONTENT_WEIGHT
                if prose_counts[container] > 1
                else _POSSIBLE_CONTENT_WEIGHT
            )
        )

    return list(map(get_weight, range(len(in_container))))


def _find_sidebars_and_copyright(tree: _PageTree, prose_counts: list[int]) -> set[int]:
    """Find copyright notices, and link-heavy elements with at most one prose block."""
    link_counts = tree.totals(lambda block: block.plain_chars == 0)
    sidebars = {
        i
        for i, count in enumerate(link_counts)
        if count >= _MIN_SIDEBAR_LINKS and prose_counts[i] <= 1
    }
    return sidebars | {
        block.element for block in tree.blocks if _COPYRIGHT.match(block.text)
    }
