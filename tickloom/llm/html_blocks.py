"""Parse an HTML page into a flat list of text blocks, splitting at every non-inline tag.

Any string parses in linear time. Unclosed elements close with their parent, and unmatched end tags are ignored.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

# Inline (no line break), void (no end tag), raw text (not parsed as markup) and non-text (not displayed) elements.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike
    strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Elements whose end tag is optional before a sibling.
_TERMS, _CELLS = ("dt", "dd"), ("td", "th")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": (*_CELLS, "tr"),
}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_PATTERN = re.compile(
    r"""(?<![a-z0-9])(?:ads?|adsense|advert[a-z]*|alert|banner|breadcrumbs?|byline|comments?|commentlist|complementary
    |consent|contentinfo|cookies?|copyright|crumbs|dialog|discussion|foot|footer|gdpr|legal|login|masthead|menu|modal
    |nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo[a-z]*|related|replies|reply|respond|responses
    |search|share|sharing|side|sidebar|signup|social|sponsor[a-z]*|subscribe|tags|teaser|toolbar|topbar|widget
    |(?<!article.)(?<!entry.)(?<!post.)(?<!story.)header)(?![0-9]*+[a-z])""",
    re.VERBOSE,
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    |!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_HIDDEN_PREFILTER_PATTERN = re.compile("hidden|none", re.IGNORECASE)
_CAMEL_CASE_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z])")
_LONG_NUMERIC_REFERENCE_PATTERN = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``furniture`` is true if its own tag, class, id or role marks it as boilerplate."""

    tag: str
    parent: "Element | None"
    css_class: str = ""
    furniture: bool = False
    hidden: bool = False
    # The element contains the blocks in the half-open index range [first, end).
    first: int = 0
    end: int = 0

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True, eq=False)
class Block:
    """A text block with HTML entities decoded and whitespace collapsed to single spaces."""

    text: str
    words: int
    link_density: float
    element: Element


class Page:
    """A parsed page with its block-level ``elements`` (parents first), text ``blocks`` and ``title``."""

    def __init__(self, markup: str) -> None:
        self.elements = [Element("", None)]
        self.blocks = []
        self.title = ""
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._pieces = []
        self._link_words = 0
        self._in_link = False
        self._read(markup)

    def _read(self, markup: str) -> None:
        pos = 0
        while match := _MARKUP_PATTERN.search(markup, pos):
            if match.start() > pos:
                self._text(markup[pos : match.start()])
            pos = match.end()
            closing, tag, attributes = match.groups("")
            tag = tag.lower()
            if tag == "a":
                self._in_link = not closing and "href" in attributes.lower()
            if tag in _RAW_TEXT_TAGS and not closing:
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(markup, pos)
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        _decode_entities(markup[pos : end_match.start()]).split()
                    )
                pos = end_match.end()
            elif tag in _INLINE_TAGS and not self._current.hidden:
                if (
                    tag not in _VOID_TAGS
                    and _HIDDEN_PREFILTER_PATTERN.search(attributes)
                    and _parse_start_tag(tag, attributes).hidden
                ):
                    self._enter(Element(tag, None, hidden=True))
            elif closing:
                self._end(tag)
            elif tag:
                self._start(tag, attributes)
        self._text(markup[pos:])
        self._end_block()
        while self._current:
            self._leave()

    def _text(self, text: str) -> None:
        if self._current.hidden:
            return
        text = _decode_entities(text)
        self._pieces.append(text)
        if self._in_link:
            self._link_words += len(text.split())

    def _end_block(self) -> None:
        if self._pieces:
            if words := "".join(self._pieces).split():
                link_density = min(self._link_words / len(words), 1)
                self.blocks.append(
                    Block(" ".join(words), len(words), link_density, self._current)
                )
            self._pieces, self._link_words = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in _NON_TEXT_TAGS and not self._current.hidden:
            self._end_block()
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and (tag in _NON_TEXT_TAGS or self._current.hidden)
        ):
            return
        if tag not in _NON_TEXT_TAGS and tag not in _INLINE_TAGS:
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
        self._enter(_parse_start_tag(tag, attributes))

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._leave() != tag:
                pass
            # A link may contain a heading, but an unclosed link ends with its enclosing list item or table cell.
            self._in_link &= (
                tag in HEADING_TAGS
                or tag in _NON_TEXT_TAGS
                or tag in _INLINE_TAGS
                or self._current.hidden
            )
        elif not self._current.hidden:
            self._end_block()

    def _enter(self, element: Element) -> None:
        element.parent, element.first = self._current, len(self.blocks)
        element.hidden |= self._current.hidden
        self.elements.append(element)
        self._current = element
        self._open_tags[element.tag] += 1

    def _leave(self) -> str:
        if not self._current.hidden:
            self._end_block()
        closed_element, self._current = self._current, self._current.parent
        closed_element.end = len(self.blocks)
        self._open_tags[closed_element.tag] -= 1
        return closed_element.tag


def _decode_entities(text: str) -> str:
    # Truncate long numeric references to avoid Python's int parsing limit. Eight digits already exceed Unicode's range.
    return (
        html.unescape(_LONG_NUMERIC_REFERENCE_PATTERN.sub(r"&#0\1", text))
        if "&" in text
        else text
    )


def _parse_start_tag(tag: str, attributes: str) -> Element:
    """Build an element from its start tag alone, without any state inherited from its ancestors."""
    element = Element(
        tag, None, furniture=tag in _BOILERPLATE_TAGS, hidden=tag in _NON_TEXT_TAGS
    )
    for name, value in (
        _ATTRIBUTE_PATTERN.findall(attributes)
        if attributes and tag not in ("html", "body")
        else ()
    ):
        name = name.lower()
        if name == "class":
            element.css_class = value
        if name in ("class", "id", "role"):
            element.furniture |= bool(
                _BOILERPLATE_PATTERN.search(
                    _CAMEL_CASE_BOUNDARY_PATTERN.sub(" ", value).lower()
                )
            )
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            element.hidden = True
    return element
