"""Extract numeric features for each text block of an HTML page.

Features cover the word counts and link densities of a block and its neighbours, and the page region it is in:
*furniture* (boilerplate identified by markup), a *thread* of labelled posts, or the *core* (main content container).
"""

from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

from tickloom.llm.html_blocks import HEADING_TAGS, Block, Element, Page

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading",
    "paragraph",
    "is_title",
    "in_furniture",
    "in_thread",
    "in_core",
    "next_in_core",
    "under_title",
    "boxed",
    "like_core",
)

# Maximum word count of a block that may be just a label, such as a name or a date.
_MAX_LABEL_WORDS = 8
# Score multipliers for body text that follows the title, and for body text inside an article element.
_TITLE_BONUS = 4
_ARTICLE_BONUS = 2


def page_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """Return the page's block texts in document order, and a matrix with one row of ``FEATURES`` per block."""
    page = Page(html)
    layout = _Layout(page)
    blocks = page.blocks
    empty_block = Block("", 0, 0.0, Element("", None))
    rows = [
        (
            *(
                value
                for b in (block, prev_block, next_block)
                for value in (b.words, b.link_density)
            ),
            block.element.tag in HEADING_TAGS,
            block.element.tag == "p",
            block is layout.title,
            block.element in layout.furniture,
            block.element in layout.threads,
            block.element in layout.core,
            next_block.element in layout.core,
            block.element in layout.under_title,
            block.element in layout.boxed,
            _get_markup_signature(block) == layout.core_markup,
        )
        for prev_block, block, next_block in zip(
            [empty_block, *blocks], blocks, [*blocks[1:], empty_block]
        )
    ]
    return [block.text for block in blocks], np.array(rows, float).reshape(
        -1, len(FEATURES)
    )


class _Layout:
    """The regions of a page, each a set of elements, and the block most likely to be the article title."""

    def __init__(self, page: Page) -> None:
        self._page, self._root = page, page.elements[0]
        self._titled = {
            element.parent for element in page.elements if element.tag in ("h1", "main")
        }
        for element in reversed(page.elements):
            if element in self._titled:
                self._titled.add(element.parent)
        self._articles = self._within(
            element for element in page.elements if element.tag in ("article", "main")
        )
        self.furniture, self.threads = self._furniture(), self._threads()
        excluded = self.furniture | self.threads
        content_blocks = [
            block
            for block in page.blocks
            if block.element not in excluded and block.link_density <= 0.5
        ]
        headings = (
            block
            for block in content_blocks
            if block.element.tag in ("h1", "h2") or self._is_named_in_head(block)
        )
        self.title = max(headings, key=self._likeness_to_title, default=None)
        self._find_core(content_blocks)

    def _within(self, roots: Iterable[Element]) -> set[Element]:
        """Return the given elements and all their descendants."""
        region = set(roots)
        for element in self._page.elements if region else ():
            if element.parent in region:
                region.add(element)
        return region

    def _is_named_in_head(self, block: Block) -> bool:
        page_title = self._page.title
        return block.element.tag in HEADING_TAGS and (
            page_title.startswith(block.text) or page_title.endswith(block.text)
        )

    def _likeness_to_title(self, heading: Block) -> tuple[int, bool]:
        return (
            len(heading.text) * self._is_named_in_head(heading),
            heading.element.tag == "h1",
        )

    def _furniture(self) -> set[Element]:
        """Return the elements marked up as boilerplate, excluding whole-article wrappers and the article title."""
        blocks = self._page.blocks
        word_offsets = np.cumulative_sum(
            [block.words for block in blocks], include_initial=True
        )

        def is_wrapper(element: Element) -> bool:
            has_all_blocks = (
                element.tag in ("div", "form")
                and element.end - element.first == len(blocks) > 2
            )
            has_most_words = (
                2 * (word_offsets[element.end] - word_offsets[element.first])
                > word_offsets[-1]
            )
            return has_all_blocks or has_most_words and element in self._titled

        def is_article_title(block: Block) -> bool:
            return (
                block.element in self._articles
                or block.words > 2
                and self._is_named_in_head(block)
            )

        region = self._within(
            el for el in self._page.elements if el.furniture and not is_wrapper(el)
        )
        return region - {
            block.element
            for block in blocks
            if block.element.tag == "h1" and is_article_title(block)
        }

    def _threads(self) -> set[Element]:
        """Find threads: containers of mostly similar siblings, each a few blocks starting or ending with a label."""
        blocks = self._page.blocks
        post_sizes = defaultdict(list)
        for element in self._page.elements:
            if (
                element.tag in ("article", "div", "li")
                and 2 <= element.end - element.first <= 5
            ):
                if _is_label(blocks[element.first]) or _is_label(
                    blocks[element.end - 1]
                ):
                    post_sizes[element.parent, element.tag, element.css_class].append(
                        element.end - element.first
                    )
        return self._within(
            parent
            for (parent, _, _), sizes in post_sizes.items()
            if len(sizes) > 1 and parent.end - parent.first <= sum(sizes) + 2
            if parent.first > 0 and parent not in self._titled
        )

    def _find_core(self, content_blocks: list[Block]) -> None:
        # A block's container is the innermost enclosing element that also contains another block.
        containers = {self._root: self._root}
        for element in self._page.elements[1:]:
            containers[element] = (
                element
                if element.end - element.first > 1
                else containers[element.parent]
            )
        scores = Counter()
        for block in content_blocks:
            bonus = _ARTICLE_BONUS if block.element in self._articles else 1
            scores[containers[block.element]] += bonus * max(
                block.words - _MAX_LABEL_WORDS, 1
            )
        after_title = (
            content_blocks[content_blocks.index(self.title) + 1 :] if self.title else []
        )
        if lead_block := next(
            (block for block in after_title if block.words > _MAX_LABEL_WORDS), None
        ):
            scores[containers[lead_block.element]] *= _TITLE_BONUS
        path = list(max(scores, key=scores.get, default=self._root).lineage())

        words_by_markup = Counter()
        for block in content_blocks:
            words_by_markup[_get_markup_signature(block)] += block.words * (
                containers[block.element] is path[0]
            )
        self.core_markup = max(words_by_markup, key=words_by_markup.get, default=None)
        self.core = self._within(
            [next((element for element in path if element.tag == "article"), path[0])]
        )
        title_container = containers[self.title.element] if self.title else None
        children = (
            el
            for el in self._page.elements[1:]
            if el.parent is title_container and title_container.tag not in ("", "body")
        )
        self.under_title = self._within(
            el for el in children if el.first >= self.title.element.first
        )
        on_path = set(path)
        self.boxed = self._within(
            el for el in self._page.elements if el.tag == "div" and el not in on_path
        )


def _is_label(block: Block) -> bool:
    is_plain_paragraph = (
        block.element.tag == "p"
        and not block.element.css_class
        and not block.link_density
    )
    return (
        block.words <= _MAX_LABEL_WORDS
        and block.element.tag not in ("h1", "h2", "h3")
        and not is_plain_paragraph
    )


def _get_markup_signature(block: Block) -> tuple[str, ...]:
    """Return the tag and CSS class of a block's element and of its parent."""
    element = block.element
    parent = block.element.parent or block.element
    return element.tag, element.css_class, parent.tag, parent.css_class
