"""Parse HTML, including malformed markup, into visible text blocks and their containing elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

BOILERPLATE, NEUTRAL, MAIN, ARTICLE = range(-1, 3)

# HTML tags grouped by rendering behavior.
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dd dt td th caption figcaption blockquote pre summary".split()
)
_BLOCK_TAGS = TEXT_TAGS | frozenset(
    """address article aside body center details dialog div dl fieldset figure footer form header hgroup hr html
    legend main menu nav ol section table tbody tfoot thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
# Tags and class/id/role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adv advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr header login
    masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo recommended
    related replies reply responses share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*+)?(?:>|\Z)", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level or hidden element. ``mark`` is its content category, based only on its own tag and attributes."""

    tag: str
    parent: "Element | None"
    depth: int
    mark: int
    hidden: bool


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, with character references decoded and whitespace collapsed."""

    text: str
    link_share: float
    element: Element


def parse_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Return the page's non-empty blocks and its elements in document order. The first element is a synthetic root."""
    parser, pos = _BlockParser(), 0
    while match := _MARKUP_PATTERN.search(page, pos):
        if match.start() > pos:
            parser.add_text(page[pos : match.start()])
        pos = match.end()
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(page, pos)
            pos = end_match.end() if end_match else len(page)
    parser.add_text(page[pos:])
    parser.end_block()
    return parser.blocks, parser.elements


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("", None, 0, NEUTRAL, False)]
        self._current = self.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._link_in: Element | None = None
        self._parts: list[str] = []
        self._link_chars = 0

    def add_text(self, raw: str) -> None:
        if not self._current.hidden:
            self._parts.append(_decode_references(raw))
            if self._link_in:
                self._link_chars += len(self._parts[-1].strip())

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                container = self._current
                while container.hidden:
                    container = container.parent
                self.blocks.append(
                    Block(text, min(1.0, self._link_chars / len(text)), container)
                )
            self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.close(self._current.tag)
            if not self._current.hidden:
                self.end_block()
        elif tag == "br":
            self.add_text(" ")
        elif tag == "a" and "href" in attributes.lower():
            self._link_in = self._current
        category, hidden = _classify_tag(tag, attributes)
        if tag not in _VOID_TAGS and (
            is_block or hidden and not attributes.endswith("/")
        ):
            parent = self._current
            self._current = Element(
                tag, parent, parent.depth + 1, category, hidden or parent.hidden
            )
            self.elements.append(self._current)
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_in = None
        elif tag in _BLOCK_TAGS and not self._current.hidden:
            self.end_block()
        open_count = self._open_tags.get(tag, 0)
        while open_count and self._open_tags[tag] == open_count:
            self._open_tags[self._current.tag] -= 1
            if self._link_in is self._current:
                self._link_in = None
            self._current = self._current.parent


def _decode_references(raw: str) -> str:
    if "&" not in raw:
        return raw
    # Truncate numeric references to stay under Python's int parsing limit. Valid code points have at most seven digits.
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw))


@lru_cache(maxsize=4096)
def _classify_tag(tag: str, attributes: str) -> tuple[int, bool]:
    """Return a start tag's content category and whether it hides its content."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    has_boilerplate_name = not _BOILERPLATE_WORDS.isdisjoint(
        part.lower() for part in _NAME_PART_PATTERN.findall(names)
    )
    if tag == "main" or attrs.get("role") == "main":
        return MAIN, hidden
    if tag in _BOILERPLATE_TAGS or (
        has_boilerplate_name and tag not in ("html", "body")
    ):
        return BOILERPLATE, hidden
    is_article = (
        "article" in (tag, attrs.get("role")) or attrs.get("itemprop") == "articleBody"
    )
    return (ARTICLE if is_article else NEUTRAL), hidden
