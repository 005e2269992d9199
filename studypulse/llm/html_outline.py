"""Parse an HTML page into block-level elements and text blocks, tolerating common markup errors."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
# Truncate numeric character references: eight digits are already out of range, and thousands make int() raise.
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_BOUNDARY = re.compile(r"_|(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
_NAME_WORD = re.compile(r"\b([a-z]+)\d{0,2}\b")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d{2,}|\d{3,}")

# HTML element categories.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCKS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
_IGNORED_TAGS = frozenset("body head html".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Start tag -> (open elements it implicitly closes, ancestors that bound the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad adbox ads adsbygoogle adslot advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookiebar cookies copyright disqus foot footer gdpr login mainmenu masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar topnav widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-", "without-")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``step`` is a selector made of the tag and its normalised classes.

    ``is_furniture`` marks boilerplate. ``is_suspect`` marks a match by name only, which may be a false positive.
    """

    tag: str
    step: str
    parent: Element | None = field(repr=False)
    is_furniture: bool = False
    is_suspect: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, with character references decoded and whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[str, bool, bool]:
    """Return an element's selector, whether it is boilerplate, and whether it is suspected boilerplate."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes, ids = attrs.get("class", "").split(), attrs.get("id", "").split()
    classes = [name for name in classes if not name.startswith(_MODIFIER_PREFIXES)]
    words = set(
        _NAME_WORD.findall(
            _NAME_WORD_BOUNDARY.sub(" ", " ".join(classes + ids)).lower()
        )
    )
    is_hidden = (
        "hidden" in attrs or _INVISIBLE_STYLE.search(attrs.get("style", "")) is not None
    )
    is_page_header = (
        (tag == "header" or "header" in words)
        and not in_article
        and words.isdisjoint(_ARTICLE_WORDS)
    )
    has_boilerplate_role = (
        tag in _BOILERPLATE_TAGS or attrs.get("role") in _BOILERPLATE_ROLES
    )
    return (
        ".".join(
            [tag, *sorted({_SERIAL_NUMBER.sub("#", name) for name in classes or ids})]
        ),
        is_hidden or has_boilerplate_role or (is_page_header and tag == "header"),
        is_page_header or tag == "form" or not words.isdisjoint(_BOILERPLATE_WORDS),
    )


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield ``(preceding text, slash, tag, attributes)``, skipping comments and raw text elements such as scripts."""
    position = 0
    while match := _MARKUP.search(html, position):
        text = html[position : match.start()]
        position = match.end()
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _RAW_TEXT_TAGS and not slash:
            if not attributes.endswith("/"):
                end_match = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                    html, position
                )
                position = end_match.start() if end_match else len(html)
            tag = ""
        yield text, slash, tag, attributes
    yield html[position:], "", "", ""


class Outline:
    """A page's block-level ``elements`` (body first, parents before children) and text ``blocks`` in document order."""

    def __init__(self, html: str):
        self.elements = [Element("body", "body", None)]
        self.blocks: list[Block] = []
        # Stack of open tags: (tag, element that receives its text, whether that text is excluded).
        self._open: list[tuple[str, Element, bool]] = [
            ("body", self.elements[0], False)
        ]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0
        for text, slash, tag, attributes in _tokenize_html(
            _LONG_NUMBER.sub(r"&#\1", html)
        ):
            if text and not self._open[-1][2]:
                self._parts.append(unescape(text))
                self._link_chars += len(text.strip()) if self._depths["a"] else 0
            if tag == "br":
                self._parts.append(" ")
            elif slash:
                self._end(tag)
            elif tag and tag not in _IGNORED_TAGS:
                self._start(tag, attributes)
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCKS
        if is_block:
            self._end("p")
        if tag in _IMPLIED_END_TAGS:
            self._end_sibling(*_IMPLIED_END_TAGS[tag])
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and not is_block and tag != "a"
        ):
            return
        _, element, is_excluded = self._open[-1]
        if is_block:
            selector, is_boilerplate, is_suspect = _classify_element(
                tag, attributes, bool(self._depths["article"])
            )
            element = Element(tag, selector, element, is_boilerplate, is_suspect)
            self.elements.append(element)
        elif tag != "a" or "class" in attributes:
            _, is_boilerplate, is_suspect = _classify_element(tag, attributes, True)
            in_code = self._depths["pre"] or self._depths["code"]
            is_excluded = is_excluded or is_boilerplate or (is_suspect and not in_code)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element, is_excluded))

    def _end_sibling(self, siblings: tuple[str, ...], parents: tuple[str, ...]) -> None:
        depth = max(
            (depths[-1] for tag in siblings + parents if (depths := self._depths[tag])),
            default=0,
        )
        if (nearest := self._open[depth][0]) in siblings:
            self._end(nearest)

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        if tag in _BLOCKS:
            self._end_block()
            if tag in HEADINGS and self._open[-1][1].tag in HEADINGS:
                tag = self._open[-1][1].tag
        while self._depths[tag]:
            if tag not in _BLOCKS and self._open[-1][0] in _BLOCKS:
                self._end_block()
            closed_tag = self._open.pop()[0]
            self._depths[closed_tag].pop()
            if closed_tag == tag:
                return

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(self._open[-1][1], text, min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0
