"""Parses HTML into text blocks, each linked to its element in the DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
HEADINGS = SUBHEADINGS | {"h1"}
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Maps a start tag to the elements it implicitly closes, whose end tags are optional.
IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in class, id and role attributes that indicate boilerplate or article content.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer discussion foot footer gdpr header masthead menu menubar
    modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion
    rail recommended related replies reply respond search share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar topnav widget""".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())

SENTENCE_ENDS = tuple('.!?…"”»。！？')

# How strongly the markup indicates article content, from weakest to strongest.
UNMARKED, NAMED, MAIN, ARTICLE = range(4)
# Maximum depth searched for layout wrappers, matching the nesting limit in browsers.
WRAPPER_DEPTH = 512

_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's own role.
_MODIFIER_CLASSES = re.compile(r"(?<![a-z])(?:has|no|with|tag|category)[-_]\S+")
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Headings of comment or related-article sections, in English, Spanish, French and German.
_APPENDIX_HEADING = re.compile(
    r"(?:(?:\d+ |reader |user )?(?:comments|comentarios|commentaires|kommentare)"
    r"|\d+ (?:comment|repl(?:y|ies)|responses?)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories))(?: \(\d+\))?:?",
    re.IGNORECASE,
)


@dataclass(eq=False, slots=True)
class Element:
    """A DOM node. ``marked`` and the three flags include values inherited from ancestors."""

    tag: str
    parent: Element | None = None
    depth: int = 0
    marked: int = UNMARKED
    furniture: bool = False
    unseen: bool = False
    link: bool = False
    classes: str = ""


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, with its block element and link density."""

    text: str
    element: Element
    link_share: float

    @property
    def is_sentence(self) -> bool:
        """Whether the text ends with sentence-final punctuation."""
        return self.text.endswith(SENTENCE_ENDS)


def parse_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed.

    As in a browser, an unclosed tag or comment extends to the end of the page.
    """
    parser = _BlockParser()
    # HTMLParser may reject marked sections and very long numeric references. Browsers treat the
    # former as comments, and any number of eight or more digits as the replacement character.
    html = (
        html.removeprefix("\ufeff").replace("<![", "<! [").replace("<!-->", "<!---->")
    )
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.blocks


def with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the elements and all their ancestors."""
    visited: set[Element] = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._elements: list[Element] = []
        self._open = [Element("")]
        self._open_blocks = self._open[:]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_length = 0
        self._article_began = False
        self._appendices: dict[Element, str] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self._end_block()
        if tag in BLOCK_TAGS and self._open_blocks[-1].tag == "p":
            self._close("p")
        while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open[-1].tag)
        if tag in VOID_TAGS:
            return
        element = _build_element(tag, dict(attrs), self._open[-1])
        if not self._article_began and tag in ("main", "h1"):
            self._pardon_wrappers(element)
        elif self._article_began and tag == "article":
            # Per the HTML standard, nested articles represent comments on the outer article.
            element.furniture |= self._open_tags[tag] > 0
        if element.parent in self._appendices:
            self._continue_appendix(element)
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS or tag in INVISIBLE_TAGS:
            self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            if tag in BLOCK_TAGS:
                self._end_block()
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        is_inline_boilerplate = element.furniture and element.tag not in BLOCK_TAGS
        if not element.unseen and not is_inline_boilerplate:
            self._pieces.append(data)
            self._link_length += len(data.strip()) if element.link else 0

    def close(self) -> None:
        # HTMLParser would emit unterminated markup as text, and take quadratic time to do so.
        if _MARKUP_START.match(self.rawdata):
            self.reset()
        super().close()
        self._end_block()
        self._pardon_misnamed()
        for element in self._elements:
            element.furniture |= element.parent.furniture

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            element = self._open.pop()
            closed_tag = element.tag
            self._open_tags[closed_tag] -= 1
            if element is self._open_blocks[-1]:
                self._open_blocks.pop()

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._open_blocks[-1]
            link_density = min(self._link_length / len(text), 1.0)
            self.blocks.append(Block(text, element, link_density))
            if element.tag in SUBHEADINGS and _APPENDIX_HEADING.fullmatch(text):
                element.furniture = True
                self._appendices.setdefault(element.parent, element.tag)
        self._pieces, self._link_length = [], 0

    def _continue_appendix(self, element: Element) -> None:
        """Flag a section such as "3 comments" as boilerplate, up to an equal or higher heading."""
        if element.tag in HEADINGS and element.tag <= self._appendices[element.parent]:
            del self._appendices[element.parent]
        elif element.tag != "main":
            element.furniture = True

    def _pardon_wrappers(self, content_element: Element) -> None:
        """Clear the boilerplate flag on layout wrappers of <main> or the first article with an h1.

        Also clear it on a form around an h1, since some sites wrap the whole page in a form.
        """
        is_marked = content_element.marked >= MAIN
        if self._open_tags["aside"] or not (is_marked or self._open_tags["form"]):
            return
        self._article_began = is_marked and content_element.tag == "h1"
        for element in self._open[:WRAPPER_DEPTH]:
            if (
                element.tag == "form"
                or is_marked
                and element.marked < content_element.marked
            ):
                element.furniture = False

    def _pardon_misnamed(self) -> None:
        """Clear class- or id-based boilerplate flags on elements with an h1 and most paragraphs."""
        h1_ancestors = with_ancestors(
            block.element for block in self.blocks if block.element.tag == "h1"
        )
        candidates = {
            el for el in h1_ancestors if el.furniture and el.tag not in BOILERPLATE_TAGS
        }
        if not candidates:
            return
        paragraph_counts = Counter(
            block.element for block in self.blocks if block.element.tag == "p"
        )
        for element in reversed(self._elements):
            if element in candidates or not element.furniture:
                paragraph_counts[element.parent] += paragraph_counts[element]
        for element in candidates:
            # A single paragraph under an h1 may just be the site's tagline.
            has_content = paragraph_counts[element] > 1 or element.tag == "article"
            if (
                has_content
                and 2 * paragraph_counts[element] > paragraph_counts[self._open[0]]
            ):
                element.furniture = False


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    content_level = ARTICLE if tag == "article" else MAIN if tag == "main" else UNMARKED
    boilerplate_hints = {tag} & BOILERPLATE_TAGS
    is_hidden = parent.unseen or tag in INVISIBLE_TAGS
    if attributes and tag not in ("html", "body"):
        attr_text = " ".join(attributes.get(name) or "" for name in ("class", "role"))
        # Heading ids repeat the heading text, and syntax highlighters use classes like "comment".
        attr_text += "" if tag in HEADINGS else f" {attributes.get('id') or ''}"
        if parent.tag not in ("code", "pre") and not attr_text.isspace():
            words = {
                word.lower()
                for word in _NAME_WORDS.findall(_MODIFIER_CLASSES.sub("", attr_text))
            }
            boilerplate_hints |= words & BOILERPLATE_WORDS
            content_level = max(
                content_level, NAMED if words & ARTICLE_WORDS else UNMARKED
            )
        content_level = max(
            content_level, MAIN if attributes.get("role") == "main" else UNMARKED
        )
        style = attributes.get("style") or ""
        is_hidden |= "hidden" in attributes or bool(_HIDING_STYLE.search(style))
    if parent.marked:
        boilerplate_hints -= {"header"}
    is_link = parent.link or tag == "a" and "href" in attributes
    content_level = max(content_level, parent.marked)
    is_boilerplate = bool(boilerplate_hints) and tag != "main"
    classes = attributes.get("class") or ""
    return Element(
        tag,
        parent,
        parent.depth + 1,
        content_level,
        is_boilerplate,
        is_hidden,
        is_link,
        classes,
    )
