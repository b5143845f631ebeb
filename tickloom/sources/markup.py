"""Find elements in an HTML page. Spark has no built-in HTML parser, so this runs in Python workers."""

import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import islice
from xml.etree.ElementTree import Element, TreeBuilder

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Void elements have no end tag. Script and style content is excluded from extracted text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CODE_TAGS = frozenset(("script", "style"))
# Used to truncate character references: eight digits already exceed the Unicode range, and thousands make int() fail.
_LONG_NUMERIC_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")


@dataclass(frozen=True)
class Selector:
    """Matches elements by tag and, optionally, by CSS class and exact attribute value."""

    tag: str
    css_class: str | None = None
    attribute: tuple[str, str] | None = None

    def find_in(self, parent: Element) -> Iterator[Element]:
        """Yield matching elements in document order."""
        for element in parent.iter(self.tag):
            has_class = (
                self.css_class is None
                or self.css_class in element.get("class", "").split()
            )
            if has_class and (
                self.attribute is None or self.attribute in element.items()
            ):
                yield element


@dataclass(frozen=True)
class Layout:
    """Selectors that locate the stories on a page.

    ``items`` is matched within the first ``container`` if set, otherwise across the whole page.
    An item's link is its first ``link`` match if set, otherwise the item itself.
    """

    items: Selector
    container: Selector | None = None
    link: Selector | None = None

    def links_in(self, page: Element, limit: int) -> list[tuple[str, str]]:
        """Return ``(text, href)`` for the first ``limit`` items. Both are empty for an item without a link."""
        scope = (
            next(self.container.find_in(page), Element("")) if self.container else page
        )
        links = islice(self.items.find_in(scope), limit)
        if self.link:
            links = (next(self.link.find_in(item), Element("")) for item in links)
        return [("".join(link.itertext()), link.get("href", "")) for link in links]


def extract_links_by_layout(
    html: str, layouts: Sequence[Layout], limit: int
) -> list[list[tuple[str, str]]]:
    """Parse the whole page, tolerating malformed HTML, and return the links matched by each layout."""
    parser = _PageParser()
    parser.feed(_LONG_NUMERIC_REFERENCE.sub(r"&#0\1", html))
    parser.close()
    page = parser.finish()
    return [layout.links_in(page, limit) for layout in layouts]


class _PageParser(HTMLParser):
    """Builds an element tree, implicitly closing open elements at the end of their parent or the page."""

    def __init__(self) -> None:
        super().__init__()
        self._tree = TreeBuilder()
        self._open: list[str] = []
        self.handle_starttag("#page", [])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tree.start(tag, {name: value or "" for name, value in attrs})
        if tag in _VOID_TAGS:
            self._tree.end(tag)
        else:
            self._open.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in reversed(self._open):
            while self._tree.end(self._open.pop()).tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._open[-1] not in _CODE_TAGS:
            self._tree.data(data)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip unknown marked sections as browsers do, instead of failing like the standard parser."""
        try:
            end = super().parse_marked_section(start, report)
        except AssertionError:
            end = -1
        return end if end >= 0 else self.parse_bogus_comment(start)

    def finish(self) -> Element:
        self.handle_endtag("#page")
        return self._tree.close()
