"""Parse possibly malformed HTML into elements and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Paragraph tags hold a single text block; container tags hold other blocks.
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
_CONTAINER_TAGS = set(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header"
    " hgroup hr html main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | _CONTAINER_TAGS
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never rendered as body text.
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# For elements with optional end tags, maps each start tag to the open tags it implicitly closes.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Numeric character references are truncated because Python rejects integers with thousands of
# digits. Eight digits already exceed the largest code point.
_NUMERIC_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element with its text lengths and nearest ``block`` (itself or an ancestor)."""

    tag: str
    parent: "Element | None" = None
    names: str = ""
    unread: bool = False
    in_link: bool = False
    block: "Element | None" = None
    chars: int = 0
    link_chars: int = 0

    @property
    def link_density(self) -> float:
        """The fraction of the element's text that is inside links."""
        return self.link_chars / max(self.chars, 1)


class Page(HTMLParser):
    """A parsed page: ``elements`` in document order and ``blocks`` of (element, text) pairs."""

    def __init__(self, html: str):
        super().__init__()
        root = Element("html")
        root.block = root
        self.elements, self.blocks = [root], [[]]
        self._current = root
        self._open = Counter()
        self._after_break = False
        html = _NUMERIC_REFERENCE.sub(r"&#\1", html)
        # Browsers treat marked sections as comments, but HTMLParser would reject most of them.
        self.feed(html.replace("<![", "<!("))
        # Like browsers, drop an unterminated tag or comment instead of emitting it as text.
        if not self.rawdata.startswith("<"):
            self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._current.block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                if self._current.unread and not self._current.block.unread:
                    break
                self.handle_endtag(open_tag)
        if tag == "br":
            self._break_line()
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._open_element(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        closes_blocks = tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS
        while self._open[tag] and (
            closes_blocks or self._current.tag not in _BLOCK_TAGS
        ):
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._current.unread:
            self.blocks[-1].append((self._current, data))
            self._after_break &= data.isspace()

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._current
        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        element = Element(
            tag, parent, unread=parent.unread or tag in _SKIPPED_TAGS or bool(hidden)
        )
        element.in_link = parent.in_link or tag == "a" and "href" in attributes
        element.block = element if tag in _BLOCK_TAGS else parent.block
        # Skip classes inside source code and ids on headings: they describe content, not layout.
        if (
            attributes
            and tag not in HEADING_TAGS
            and not (self._open["pre"] or self._open["code"])
        ):
            element.names = " ".join(
                filter(None, map(attributes.get, ("class", "id", "role")))
            )
        self.elements.append(element)
        self._current = element
        self._open[tag] += 1

    def _break_line(self) -> None:
        """Treat one line break as whitespace and two consecutive ones as the end of the block."""
        if self._after_break:
            self._end_block()
        self.handle_data(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if self.blocks[-1] and not self._current.unread:
            self.blocks.append([])
