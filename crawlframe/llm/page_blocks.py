"""Split a page's visible text into blocks and classify them by their markup."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

from crawlframe.functions.markup import Element, parse_html

# Page zones, ordered from least to most likely to be content. FURNITURE is boilerplate.
FURNITURE, BODY, MAIN, ARTICLE = range(4)

# Block kinds: plain text, the page title, or text inside a repeated sibling container.
PLAIN, TITLE, ITEM = range(3)

# Standard HTML elements that render no page text, followed by the inline elements.
_NON_TEXT_TAGS = set(
    """audio canvas datalist embed iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr
    picture q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
_ROOT_TAGS = ("html", "body")
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set("aside button dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = set(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies share sidebar social sponsor sponsored subscribe
    widget""".split()
)
_COMMENT_WORDS = {"comment", "comments", "replies"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A block of whitespace-normalised `text` and its location in the page.

    `box` is the block index range of the innermost container that is unique among its siblings.
    Unlike a repeated section, such a container marks a distinct region of the page.
    """

    text: str
    zone: int
    kind: int
    box: list[int]


def extract_visible_blocks(html: str) -> list[Block]:
    """Return the page's visible text blocks in document order."""
    document = parse_html(html)
    blocks, fragments, link_chars = [], [], 0
    wrappers, (unique_containers, repeated_divs), teasers = (
        _find_page_wrappers(document),
        _classify_containers(document),
        _find_teasers(document),
    )

    def flush_block(
        element: Element, zone: int, block_range: list[int], in_repeated: bool
    ) -> None:
        nonlocal link_chars
        if text := " ".join("".join(fragments).split()):
            is_title = element.tag == "h1"
            is_menu = (
                zone < ARTICLE
                and not is_title
                and link_chars > 0.8 * len(text.replace(" ", ""))
            )
            kind = TITLE if is_title else ITEM if in_repeated else PLAIN
            blocks.append(
                Block(text, FURNITURE if is_menu else zone, kind, block_range)
            )
        fragments.clear()
        link_chars = 0

    stack = [(document, iter(document.children), BODY, [0], False, False, True)]
    while stack:
        element, children, zone, block_range, in_repeated, in_link, is_block = stack[-1]
        for node in children:
            if isinstance(node, str):
                fragments.append(node)
                link_chars += sum(map(len, node.split())) if in_link else 0
            elif node.tag == "br":
                fragments.append(" ")
            elif node.tag not in _NON_TEXT_TAGS and not _is_hidden(node):
                child_zone = (
                    FURNITURE
                    if node in teasers
                    else _classify_zone(node, zone, wrappers)
                )
                starts_block = node.tag not in _INLINE_TAGS or child_zone != zone
                if starts_block and fragments:
                    flush_block(element, zone, block_range, in_repeated)
                context = (
                    child_zone,
                    [len(blocks)] if node in unique_containers else block_range,
                    in_repeated or node in repeated_divs,
                )
                flags = in_link or node.tag == "a", starts_block
                stack.append((node, iter(node.children), *context, *flags))
                break
        else:
            if is_block and fragments:
                flush_block(element, zone, block_range, in_repeated)
            if element in unique_containers:
                block_range.append(len(blocks))
            stack.pop()
    return blocks


def _classify_containers(document: Element) -> tuple[set[Element], set[Element]]:
    """Return the containers that are unique among their siblings, and the repeated divs."""
    signatures = {
        element: (element.parent, tag, element.attribute("class") or _id_stem(element))
        for tag in ("div", "section")
        for element in document.descendants(tag)
    }
    counts = Counter(signatures.values())
    unique = {
        document,
        *(element for element, key in signatures.items() if counts[key] == 1),
    }
    return unique, {
        element for element in signatures.keys() - unique if element.tag == "div"
    }


def _find_teasers(document: Element) -> set[Element]:
    """Return the articles alongside the page's main element that have fewer words than it."""
    if not (mains := document.descendants("main")):
        return set()
    main_word_count = sum(len(main.text().split()) for main in mains)
    main_ancestors = _get_enclosing_elements(mains[0])
    candidates = (
        a
        for a in document.descendants("article")
        if _get_enclosing_elements(a).isdisjoint(mains)
    )
    return {
        a
        for a in candidates
        if a not in main_ancestors and len(a.text().split()) < main_word_count
    }


def _id_stem(element: Element) -> str:
    """Return a div's id without trailing digits. Ignore section ids, which come from headings."""
    return (
        (element.attribute("id") or "").rstrip("0123456789")
        if element.tag == "div"
        else ""
    )


def _find_page_wrappers(document: Element) -> set[Element]:
    """Return the elements enclosing both the title and the middle or longest paragraph.

    Their tags and classes are ignored, as sites wrap whole pages in a form or in a class such as
    'has-sidebar'.
    """
    paragraphs = document.descendants("p")
    titles = document.descendants("main") or document.descendants("h1")
    if not (paragraphs and titles):
        return set()
    longest = max(
        paragraphs, key=lambda p: sum(len(c) for c in p.children if isinstance(c, str))
    )
    return _get_enclosing_elements(titles[-1]) & (
        _get_enclosing_elements(paragraphs[len(paragraphs) // 2])
        | _get_enclosing_elements(longest)
    )


def _get_enclosing_elements(element: Element) -> set[Element]:
    enclosing = {element}
    while element := element.parent:
        enclosing.add(element)
    return enclosing


def _is_hidden(element: Element) -> bool:
    return bool(element.attribute_text) and (
        element.attribute("hidden") is not None
        or bool(_HIDDEN_STYLE_PATTERN.search(element.attribute("style") or ""))
    )


def _split_name_words(name: str | None) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name or "")]


def _is_heading_anchor(element: Element, id_words: list[str], parent_zone: int) -> bool:
    """Return whether an id such as 'related-work' is just a heading anchor in prose content."""
    if (
        not id_words
        or element.tag not in (*_HEADING_TAGS, "section")
        or _COMMENT_WORDS & set(id_words)
    ):
        return False
    link_chars = sum(len(link.text()) for link in element.descendants("a"))
    is_prose = 3 * link_chars < len(element.text()) and not element.descendants("form")
    return (
        is_prose and not _BOILERPLATE_WORDS.issuperset(id_words) and parent_zone > BODY
    )


def _classify_zone(element: Element, parent_zone: int, wrappers: set[Element]) -> int:
    """Return the page zone of an element's contents."""
    tag, role, name_words = element.tag, "", ()
    if parent_zone == FURNITURE or tag in _ROOT_TAGS:
        return parent_zone
    if element.attribute_text:
        role = (element.attribute("role") or "").lower()
        # On inline elements, names such as 'comment' indicate styling rather than a page region.
        if tag not in _INLINE_TAGS:
            name_words, id_words = (
                _split_name_words(element.attribute(name)) for name in ("class", "id")
            )
            name_words += (
                [] if _is_heading_anchor(element, id_words, parent_zone) else id_words
            )
    boilerplate_markers = _BOILERPLATE_WORDS.intersection(
        name_words
    ) | _BOILERPLATE_TAGS.intersection([tag])
    if (boilerplate_markers or role in _BOILERPLATE_ROLES) and element not in wrappers:
        # Within the content, a header containing a heading belongs to the article, not the site.
        in_content = (
            parent_zone > BODY
            or element.parent in wrappers
            and element.parent.tag not in _ROOT_TAGS
        )
        is_heading = in_content and (
            tag in _HEADING_TAGS or any(map(element.descendants, _HEADING_TAGS))
        )
        if not (boilerplate_markers == {"header"} and (tag == "h1" or is_heading)):
            return FURNITURE
    if (
        "article" in (tag, role)
        or name_words
        and element.attribute("itemprop") == "articleBody"
    ):
        return ARTICLE
    return max(parent_zone, MAIN) if "main" in (tag, role) else parent_zone
