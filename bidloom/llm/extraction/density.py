"""Content extraction by composite text density (Sun, Song and Liao, 2011).

Each element is scored by its text density: characters per tag, penalized for links. The element with the highest
sum of child densities is the core content block. The minimum density on the path from the body to the core is the
threshold, and each subtree that meets it contributes its best-scoring element, if that is a continuation of the
core. Siblings of the core that meet the threshold are kept in full, even if their tag or class differs.

Semantic markup is also used. Text marked as boilerplate counts as link text. An ``<article>`` is a hint: the search
for the core covers the article and its container, and its text is kept even when it is too short to qualify by
density. Its remaining blocks, those that are mostly links, must be inside the core or meet the threshold.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from bidloom.llm.extraction.dom import HEADINGS, Element, Page

# Tags, and words in ids, classes and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply respond share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split()
)
# Modifier classes like "has-sidebar" or "tag-cookies" describe an element's contents or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_A-Z]\S*"
)
# Tags and words that identify a "header" as part of the content.
_CONTENT_HEADER_NAMES = frozenset("article entry post story td th thead tr".split())
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Minimum link count and link text ratio for a block to be treated as a menu, regardless of its name.
_MENU_LINKS, _MENU_SHARE = 3, 0.8

# Minimum fraction of the core's density sum for a block without a matching name to count as a continuation.
_PART_SHARE = 0.25

_PROSE_TAGS = HEADINGS | {"blockquote", "p", "pre"}


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a factor that approaches 0 as links dominate the text and tags."""
    if chars <= link_chars:
        return 0.0
    tags = max(tags, links, 1)
    base = math.log(
        chars / (chars - link_chars) * link_chars + page_link_ratio * chars + math.e
    )
    # Clamp the log base, which would be 1 on a page without links.
    return (
        chars
        / tags
        * math.log(
            1 + chars / max(link_chars, 1) * tags / max(links, 1), max(base, 2.0)
        )
    )


def _has_boilerplate_name(element: Element) -> bool:
    """Check the element's tag, id, class and role for boilerplate markers.

    Inline elements in code are exempt, since names like "comment" are used there for syntax highlighting.
    """
    if element.in_code and not element.is_block:
        return False
    words = {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", element.names)
        )
    }
    markers = (words & _BOILERPLATE_NAMES) | ({element.tag} & _BOILERPLATE_TAGS)
    if markers != {"header"}:
        return bool(markers)
    is_main_header = element.parent.in_main and element.holds_title
    return not (
        element.parent.article
        or is_main_header
        or _CONTENT_HEADER_NAMES & {element.tag, *words}
    )


def _mark_boilerplate(elements: list[Element]) -> None:
    """Aggregate character and tag counts, and set the ``furniture`` flag on elements named as boilerplate."""
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.tags += element.tags + 1
        element.parent.is_block |= element.is_block
        element.parent.holds_title |= (
            element.holds_title or element.is_main or element.tag == "h1"
        )
    for element in elements[1:]:
        parent = element.parent
        # A form or a "sidebar-left" layout may wrap the whole page.
        wraps_page = (
            element.is_main
            or element.holds_title
            and 2 * element.chars > elements[0].chars
        )
        element.furniture = (
            parent.furniture or _has_boilerplate_name(element) and not wraps_page
        )
        element.article = parent.article or (
            element if element.tag == "article" else None
        )
        element.in_main = parent.in_main or element.is_main


def _is_menu(element: Element) -> bool:
    is_list = (
        element.is_block
        and element.tag not in ("p", "article", "main")
        and not element.holds_title
    )
    return (
        is_list
        and element.links >= _MENU_LINKS
        and element.link_chars >= _MENU_SHARE * element.chars
    )


def _count_links(elements: list[Element]) -> None:
    """Aggregate link counts outside boilerplate, and flag link-heavy menus as boilerplate."""
    for element in reversed(elements[1:]):
        if element.tag == "a" and element.links:
            element.link_chars = element.chars
        element.mostly_links = 2 * element.link_chars > element.chars
        element.furniture |= _is_menu(element)
        if not element.furniture:
            element.parent.link_chars += element.link_chars
            element.parent.links += element.links


def _count_boilerplate_as_links(elements: list[Element]) -> None:
    for element in elements[1:]:
        element.furniture |= element.parent.furniture
    boilerplate_chars = Counter()
    boilerplate_tags = Counter()
    for element in reversed(elements):
        if element.furniture:
            boilerplate_chars[element], boilerplate_tags[element] = (
                element.chars,
                element.tags + 1,
            )
            element.link_chars = element.links = 0
        element.link_chars += boilerplate_chars[element]
        element.links += boilerplate_tags[element]
        boilerplate_chars[element.parent] += boilerplate_chars[element]
        boilerplate_tags[element.parent] += boilerplate_tags[element]


def _sum_densities(blocks: list[Element]) -> None:
    """Compute each block's density and the sum of its children's densities.

    A block's direct text, including inline markup, counts as an additional child.
    """
    link_ratio = blocks[0].link_chars / max(blocks[0].chars, 1)
    direct_counts = {
        block: (block.chars, block.tags, block.link_chars, block.links)
        for block in blocks
    }
    for block in reversed(blocks):
        block.density = composite_density(
            block.chars, block.tags, block.link_chars, block.links, link_ratio
        )
        block.density_sum += composite_density(*direct_counts[block], link_ratio)
        if block.parent:
            block.parent.density_sum += block.density
            counts = (block.chars, block.tags + 1, block.link_chars, block.links)
            direct_counts[block.parent] = tuple(
                total - count
                for total, count in zip(direct_counts[block.parent], counts)
            )


def _path_to_body(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _with_descendants(roots: set[Element], blocks: Iterable[Element]) -> set[Element]:
    """Return ``roots`` and their non-boilerplate descendants reachable through ``blocks``."""
    reachable = set(roots)
    for block in blocks:
        if block.parent in reachable and not block.furniture:
            reachable.add(block)
    return reachable


def _title_container_blocks(text_blocks: list[Element]) -> list[Element]:
    """Return the blocks in the title's container, unless it contains an article.

    These are candidates because articles elsewhere on the page may only be teasers.
    """
    title = next((block for block in text_blocks if block.tag == "h1"), None)
    container = next(
        (block for block in _path_to_body(title) if block.chars > 2 * title.chars), None
    )
    article_by_block = {}
    for block in text_blocks:
        if block is container or block.parent in article_by_block:
            article_by_block[block] = block.article
    return [] if any(article_by_block.values()) else list(article_by_block)


def _candidate_blocks(blocks: list[Element]) -> list[Element]:
    """Return the text blocks in the part of the page that the markup suggests is the main content."""
    text_blocks = [
        block for block in blocks if block.density_sum and not block.furniture
    ]
    article_blocks = [block for block in text_blocks if block.article]
    if not article_blocks:
        return [block for block in text_blocks if block.in_main] or text_blocks
    if titled_articles := {
        block.article for block in article_blocks if block.article.holds_title
    }:
        container_blocks = _with_descendants(
            {article.parent for article in titled_articles} - {blocks[0]}, blocks
        )
        return [
            block
            for block in text_blocks
            if block.article in titled_articles
            or block in container_blocks
            and not block.article
        ]
    title_candidates = set(_title_container_blocks(text_blocks))
    return [
        block for block in text_blocks if block.article or block in title_candidates
    ]


def _is_continuation(core: Element, block: Element) -> bool:
    """Return whether a dense block is a prose sibling of the core or another container of the same kind."""
    if (
        block.tag in _PROSE_TAGS
        and block.parent is core.parent
        and block.parent.tag != "body"
    ):
        return True
    is_same_kind = (block.tag, block.kind) == (core.tag, core.kind)
    is_named = bool(core.kind or core.names and block.names == core.names)
    return is_same_kind and (
        is_named or block.density_sum >= _PART_SHARE * core.density_sum
    )


def _is_sibling_article(core: Element, block: Element) -> bool:
    """Return whether ``block`` has the same parent and article as the core. Adjacent articles are separate texts."""
    return block.parent is core.parent and block.article is core.article


def _is_text(block: Element) -> bool:
    return block.tag in _PROSE_TAGS or block.holds_title or not block.mostly_links


def _select_content_blocks(blocks: list[Element]) -> set[Element]:
    candidates = _candidate_blocks(blocks)
    if not candidates:
        return set()
    best = {block: block for block in candidates}
    for block in reversed(blocks[1:]):
        if block in best:
            best[block.parent] = max(
                best.get(block.parent, best[block]),
                best[block],
                key=lambda b: b.density_sum,
            )

    core = best[blocks[0]]
    threshold = min(element.density for element in _path_to_body(core))
    siblings = {block for block in candidates if _is_sibling_article(core, block)}
    dense_blocks, roots = {None}, set()
    for block in blocks:
        if (
            block.parent in dense_blocks
            and block.density >= threshold
            and block in best
        ):
            dense_blocks.add(block)
            if block in siblings:
                roots.add(block)
            if _is_continuation(core, best[block]):
                roots.add(best[block])
    # Titles are too short to qualify by density. Outside an <article>, use the last title before the core.
    titles = [
        block for block in candidates[: candidates.index(core)] if block.tag == "h1"
    ]
    if not (core.article or core.holds_title):
        roots.update(titles[-1:])
    articles = {root.article for root in roots if root.article}
    if not core.article:
        articles.update(
            block.article
            for block in candidates
            if block.article and block.article.holds_title
        )
    eligible_blocks = (
        block for block in blocks if block.density >= threshold or _is_text(block)
    )
    return _with_descendants(roots, blocks) | _with_descendants(
        articles, eligible_blocks
    )


def main_text(html: str | None) -> str:
    page = Page(html or "")
    _mark_boilerplate(page.elements)
    _count_links(page.elements)
    _count_boilerplate_as_links(page.elements)
    blocks = [element for element in page.elements if element.is_block]
    _sum_densities(blocks)
    content = _select_content_blocks(blocks)
    for element in page.elements:
        if element.parent in content and not (element.is_block or element.furniture):
            content.add(element)
    by_block = groupby(
        (text for text in page.texts if text.parent in content), lambda text: text.block
    )
    paragraphs = (
        " ".join("".join(text.value for text in texts).split()) for _, texts in by_block
    )
    return "\n\n".join(filter(None, paragraphs))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text extracted from each row's full ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. A single ``<br>`` is whitespace and two in a row end a block. A page that is null, empty or contains only
    boilerplate and links yields an empty string. Ties in density sum go to the outer element. Time and memory are
    linear in page size, regardless of nesting depth. Returns one row per input row, without a shuffle.
    """

    @arrow_udf("string")
    def main_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py()) for html in html_batch], pa.string())

    return pages.withColumn("text", main_text_udf("html")).withColumn(
        "n_chars", length("text").cast("bigint")
    )
