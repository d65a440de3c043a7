"""Parse possibly malformed HTML into well-nested block elements and text nodes, stripping inline markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum
from functools import lru_cache

TEXT = "#text"

# Standard HTML tags, grouped into prose, layout and void elements.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | set(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header hgroup main menu nav section table tbody "
    "td tfoot th thead tr".split()
)
_BLOCK_TAGS = PROSE_TAGS | _LAYOUT_TAGS
_EMPTY_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)

# Open tags that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags, ARIA roles and common class names that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer label menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright foot footer masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)

# Tags that do not indicate a purpose. Without a class or id, they are distinguished by first child or link density.
_GENERIC_TAGS = frozenset("center div ol section table td tr ul".split())

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
      | (iframe|noscript|script|select|style|svg|template|textarea|title)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_STATE_NAME = re.compile("(?:author|category|has|is|no|tag|with)[-_]")
_SERIAL_NUMBER = re.compile(
    r"(article|comment|id|item|node|page|post)[-_]?\d+|[-_](?:[0-9a-f]{8,}|\d{3,})"
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class ContentHint(Enum):
    """Markup-based classification of an element: definite boilerplate, likely boilerplate, or a header."""

    FURNITURE = 1
    SUSPECT = 2
    HEADER = 3


@dataclass(slots=True, eq=False)
class Element:
    """A block element with ``children``, or a ``text`` node. Elements with the same ``key`` share a template role.

    ``chars`` and ``link_chars`` count the text in its subtree, and ``landmarks`` holds its h1, article and main tags.
    """

    tag: str
    key: str
    hint: ContentHint | None = None
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    landmarks: frozenset[str] = frozenset()
    children: list["Element"] = field(default_factory=list)


@lru_cache(4096)
def _classify_element(tag: str, attribute_text: str) -> tuple[str, ContentHint | None]:
    """Return an element's key and hint, ignoring serial numbers and state classes because they vary by page."""
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    raw_names = (
        f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
        if tag != "body"
        else []
    )
    names = sorted(
        {
            _SERIAL_NUMBER.sub(r"\1", name)
            for name in raw_names
            if not _STATE_NAME.match(name)
        }
        - {""}
    )
    words = {word.lower() for name in names for word in _NAME_WORD.findall(name)}
    is_hidden = "hidden" in attributes or _INVISIBLE.search(attributes.get("style", ""))
    hint = None
    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
    ):
        hint = ContentHint.FURNITURE
    elif tag == "form" or words & _BOILERPLATE_NAMES:
        hint = ContentHint.SUSPECT
    elif tag == "header" or ("header" in words and tag in _LAYOUT_TAGS):
        hint = ContentHint.HEADER
    return ".".join([tag, *names])[:200], hint


class _TreeBuilder:
    """Builds an element tree, inferring missing end tags and ignoring unmatched ones."""

    def __init__(self):
        self.root = Element("html", "html")
        self._open = [("html", self.root)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._muted_tag, self._muted_depth = None, 0

    def text(self, raw: str) -> None:
        if not self._muted_depth:
            self._pieces.append(
                html.unescape(
                    re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw) if "&#" in raw else raw
                )
            )
            self._link_chars += len(self._pieces[-1]) if self._in_link else 0

    def tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
            self._muted_depth = 0
            if is_end:
                self._end(tag)
            else:
                self._start(tag, attributes)
        elif tag in ("br", "hr"):
            self._end_text()
        elif self._muted_depth:
            self._muted_depth += (tag == self._muted_tag) * (-1 if is_end else 1)
        elif (
            not is_end
            and tag not in _EMPTY_TAGS
            and _classify_element(tag, attributes)[1]
            and attributes[-1:] != "/"
        ):
            self._muted_tag, self._muted_depth = tag, 1
        elif tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()

    def finish(self) -> Element:
        self._end_text()
        while len(self._open) > 1:
            self._close()
        return self.root

    def _start(self, tag: str, attributes: str) -> None:
        while (
            (current := self._open[-1][0]) == "p"
            or current in HEADINGS
            or current in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close()
        self._open.append((tag, Element(tag, *_classify_element(tag, attributes))))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        remaining, self._in_link = self._open_tags[tag] - 1, False
        while self._open_tags[tag] > max(remaining, 0):
            self._close()

    def _close(self) -> None:
        tag, element = self._open.pop()
        self._open_tags[tag] -= 1
        if tag in ("h1", "article", "main"):
            element.landmarks |= {tag}
        if element.key in _GENERIC_TAGS and element.children:
            element.key += (
                ":links"
                if 2 * element.link_chars > element.chars
                else f":{element.children[0].tag}"
            )
        self._append(element)

    def _end_text(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._append(
                Element(
                    TEXT, TEXT, None, text, len(text), min(self._link_chars, len(text))
                )
            )
        self._pieces, self._link_chars = [], 0

    def _append(self, element: Element) -> None:
        parent = self._open[-1][1]
        parent.children.append(element)
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        if element.landmarks:
            parent.landmarks |= element.landmarks


def parse_page(page: str) -> Element:
    """Parse a page into a tree of block elements, decoding character references and collapsing whitespace."""
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            builder.text(page[position : match.start()])
        _, slash, tag, attributes = match.groups()
        if tag:
            builder.tag(tag.lower(), bool(slash), attributes)
        position = match.end()
    builder.text(page[position:])
    return builder.finish()
