"""Parse an HTML page into visible text blocks, each linked to its element in the DOM tree."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Standard HTML tag groups: block-level, void (no end tag) and non-text elements.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search"
    " section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to `<p>`.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_FRAGMENT = re.compile(r"#\w")

# These patterns never backtrack. Python's built-in parser takes quadratic time on unclosed tags.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/\Z""")
# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.ASCII | re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Eight digits already exceed the Unicode range, and thousands would make `unescape` raise.
_LONG_NUMERIC_CHARREF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Legacy charsets that pages still declare.
_CHARSET = re.compile(
    rb"""charset\s*+=\s*+["']?(iso-8859-(?:1[013-6]|[1-9])|windows-125[0-8]|koi8-[ru]|shift_jis"""
    rb"|euc-jp|euc-kr|gb2312|gbk|gb18030|big5)\b",
    re.IGNORECASE,
)
# Browsers decode these two charsets as their supersets.
_CHARSET_SUPERSETS = {"iso-8859-1": "windows-1252", "gb2312": "gb18030"}


class Element:
    """A DOM element spanning blocks `[start, end)`. `names` joins class, id, role and itemprop."""

    def __init__(
        self, tag: str, attributes: dict, parent: "Element | None", start: int
    ):
        self.tag = tag
        self.parent = parent
        self.start = start
        self.end = start
        self.style_class = self.names = ""
        self.is_hidden = tag in _NON_TEXT_TAGS
        self.is_link = tag == "a" and "href" in attributes
        self.depth, self.container = 0, self
        if attributes:
            self.style_class = attributes.get("class") or ""
            self.names = " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES)))
            has_hidden_style = (
                _HIDDEN_STYLE.search(attributes.get("style") or "") is not None
            )
            if tag not in ("html", "body"):
                self.is_hidden |= "hidden" in attributes or has_hidden_style
        if parent:
            self.depth = parent.depth + 1
            self.container = self if tag in _BLOCK_TAGS else parent.container
            self.is_hidden |= parent.is_hidden
            # A heading's permalink anchor stays on the page, so it does not count as a link.
            if self.is_link and self.container.tag in HEADINGS:
                self.is_link = not _FRAGMENT.match(attributes["href"])
            self.is_link |= parent.is_link

    def distance(self, other: "Element") -> int:
        """Return the number of edges on the tree path to `other`."""
        node, steps = self, 0
        while node is not other:
            node, other = (
                (node.parent, other)
                if node.depth >= other.depth
                else (node, other.parent)
            )
            steps += 1
        return steps


class Block(NamedTuple):
    """Whitespace-normalised text with its enclosing block-level element and its link density."""

    text: str
    element: Element
    link_share: float


class Page(NamedTuple):
    """A page's text blocks and the elements that contain them, both in document order."""

    blocks: list[Block]
    elements: list[Element]


def decode_page(html: bytes) -> str:
    """Decode as UTF-8, falling back to the declared charset. Invalid bytes become U+FFFD."""
    try:
        return html.decode("utf-8-sig")
    except UnicodeDecodeError:
        charset_match = _CHARSET.search(html)
        charset = charset_match[1].decode().lower() if charset_match else "utf-8-sig"
        return html.decode(_CHARSET_SUPERSETS.get(charset, charset), errors="replace")


def parse_page(html: str) -> Page:
    """Parse HTML, even if malformed. Character references are decoded; `<br>` becomes a space."""
    html, builder, position = (
        _LONG_NUMERIC_CHARREF.sub(r"&#\1", html),
        _PageBuilder(),
        0,
    )
    while markup := _MARKUP.search(html, position):
        if position < markup.start():
            builder.add_text(unescape(html[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["closing"]:
            builder.end_tag(tag)
        elif tag:
            attr_pairs = _ATTRIBUTE.findall(markup["attributes"])
            builder.start_tag(
                tag, {name.lower(): value.strip("\"'") for name, value in attr_pairs}
            )
            if _SELF_CLOSING.search(markup["attributes"][-2:]):
                builder.end_tag(tag)
            elif tag in _RAW_TEXT_ENDS:
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
    builder.add_text(unescape(html[position:]))
    return builder.finish()


class _PageBuilder:
    def __init__(self):
        self.blocks: list[Block] = []
        self.elements = [Element("", {}, None, 0)]
        self._current = self.elements[0]
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked: list[str] = []

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
            while (
                container := self._current.container
            ).tag == "p" or container.tag in tags_to_close:
                if self._current.is_hidden and not container.is_hidden:
                    break
                self._end(container)
            self._end_block()
        if tag == "br":
            self.add_text(" ")
        if tag not in _VOID_TAGS:
            self._current = Element(tag, attributes, self._current, len(self.blocks))
            self._open[tag].append(self._current)
            self.elements.append(self._current)

    def end_tag(self, tag: str) -> None:
        if not self._open[tag]:
            return
        element = self._open[tag][-1]
        is_formatting = not (tag in _BLOCK_TAGS or element.is_link or element.is_hidden)
        # As in a browser, the `</b>` in `<b><p>one</b> two` does not close the paragraph.
        if not is_formatting or element.container is self._current.container:
            self._end(element)

    def add_text(self, text: str) -> None:
        if not self._current.is_hidden:
            self._pieces.append(text)
            if self._current.is_link:
                self._linked.append(text)

    def finish(self) -> Page:
        while self._current.parent:
            self._end(self._current)
        self._end_block()
        self._current.end = len(self.blocks)
        return Page(
            self.blocks,
            [element for element in self.elements if element.start < element.end],
        )

    def _end(self, element: Element) -> None:
        while self._current is not element.parent:
            if self._current.container is self._current:
                self._end_block()
            self._current.end = len(self.blocks)
            self._open[self._current.tag].pop()
            self._current = self._current.parent

    def _end_block(self) -> None:
        if not self._pieces or self._current.is_hidden:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_chars = len(" ".join(" ".join(self._linked).split()))
            self.blocks.append(
                Block(text, self._current.container, min(link_chars / len(text), 1))
            )
        self._pieces, self._linked = [], []
