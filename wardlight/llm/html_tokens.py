"""Tokenize an HTML page into tags and text runs, each annotated with its DOM context."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Standard HTML element names, grouped by their effect on text layout.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | frozenset(
    """address article aside body center details dialog div dl fieldset figure footer form header
    hgroup hr html main menu nav ol section summary table tbody tfoot thead tr ul""".split()
)
PHRASING_TAGS = frozenset(
    "abbr b cite code del em font i ins kbd mark q s small span strong sub sup time u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form iframe menu nav object select svg template
    video""".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes a paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate rather than article content.
_BOILERPLATE_HINTS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:(?<=--)>|\Z)
      | (?P<raw>script|style|title|textarea|noscript)(?=[\s/>])
        .*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)
      | (?P<slash>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with totals aggregated over its subtree and flags inherited from ancestors.

    ``container`` is 2 for an article, 1 for the page's main content area and 0 otherwise.
    """

    name: str
    parent: Element | None
    block: str = ""
    furniture: bool = False
    container: int = 0
    in_container: bool = False
    link: bool = False
    code: bool = False
    marked: bool = False
    headline: bool = False
    words: int = 0


class Token(NamedTuple):
    """A tag, or a run of decoded text if ``tag`` is empty, and the element that it belongs to."""

    tag: str
    text: str
    words: int
    element: Element


class TokenizedPage:
    """A page's tokens in document order, excluding comments, scripts, styles and the title.

    Malformed HTML is tolerated: unclosed elements are closed with their parent, and unmatched end
    tags close nothing. Elements whose tag or attributes indicate boilerplate (menus, ads, comments
    and so on) are flagged as ``furniture``. If the markup identifies an article container,
    ``is_marked`` is true, and the container and its descendants are flagged as ``marked``.
    """

    def __init__(self, source: str):
        self.tokens: list[Token] = []
        self._current = Element("", None)
        self._elements = [self._current]
        self._open: Counter[str] = Counter()
        position = 0
        for match in _MARKUP_PATTERN.finditer(source):
            if match.start() > position:
                self._add_text(source[position : match.start()])
            position = match.end()
            _, slash, name, attributes = match.groups()
            if slash:
                self._close(name.lower())
            elif name:
                self._start(name.lower(), attributes)
        self._add_text(source[position:])
        self._spread_furniture()
        self.is_marked = self._mark_article()

    def _add_text(self, raw: str) -> None:
        text = (
            html.unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", raw))
            if "&" in raw
            else raw
        )
        word_count = len(text.split())
        self._current.words += word_count
        self.tokens.append(Token("", text, word_count, self._current))

    def _start(self, name: str, attributes: str) -> None:
        while name in BLOCK_TAGS and self._current.block in (
            "p",
            *_IMPLICITLY_CLOSED_TAGS.get(name, ()),
        ):
            self._pop(self._current.block)
        element = _create_element(
            name, attributes, self._current, self._open["article"] > 0
        )
        self._elements.append(element)
        self.tokens.append(Token(name, "", 0, element))
        if name not in _VOID_TAGS and not f" {attributes}".endswith((" /", '"/', "'/")):
            self._open[name] += 1
            self._current = element

    def _close(self, name: str) -> None:
        element = self._pop(name) if self._open[name] else self._current
        self.tokens.append(Token(name, "", 0, element))

    def _pop(self, name: str) -> Element:
        while True:
            element, self._current = self._current, self._current.parent
            self._open[element.name] -= 1
            if element.name == name:
                return element

    def _spread_furniture(self) -> None:
        root, *elements = self._elements
        for element in reversed(elements):
            element.parent.words += element.words
            element.parent.headline |= element.headline
        for element in elements:
            # An element containing the headline and most of the words is an article wrapper, even
            # if its tag or attributes suggest boilerplate.
            is_wrapper = element.headline and 2 * element.words > root.words
            element.furniture = element.parent.furniture or (
                element.furniture and not is_wrapper
            )

    def _mark_article(self) -> bool:
        containers = [
            e for e in self._elements if e.container and e.words and not e.furniture
        ]
        article = max(
            containers, key=lambda e: (e.headline, e.container, e.words), default=None
        )
        for element in self._elements[1:]:
            element.marked = element is article or element.parent.marked
        return article is not None


def _create_element(
    name: str, attributes: str, parent: Element, in_article: bool
) -> Element:
    hints, is_hidden = (
        _parse_attributes(name, attributes) if attributes else (frozenset(), False)
    )
    element = Element(name, parent, name if name in BLOCK_TAGS else parent.block)
    element.container = (
        2 if name == "article" else int(name == "main" or "role=main" in hints)
    )
    element.in_container = parent.in_container or element.container > 0
    element.link = parent.link or name == "a"
    element.code = parent.code or name in ("pre", "code")
    element.headline = name == "h1"
    element.furniture = name not in ("html", "body", "main") and (
        is_hidden
        or name in _BOILERPLATE_TAGS
        or (name == "article" and in_article)
        or ((name == "header" or "header" in hints) and not parent.in_container)
        or not (element.code or hints.isdisjoint(_BOILERPLATE_HINTS))
    )
    return element


def _parse_attributes(name: str, attributes: str) -> tuple[frozenset[str], bool]:
    """Return the keywords in an element's class, role and id, and whether it is hidden."""
    values = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ignore the id of a heading, since it only repeats the heading text.
    keys = ("class", "role") if name in _HEADING_TAGS else ("class", "role", "id")
    labels = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(values[key] for key in keys if key in values)
    )
    hints = frozenset(
        [
            *map(str.lower, _NAME_PART_PATTERN.findall(labels)),
            f"role={values.get('role')}",
        ]
    )
    return hints, "hidden" in values or "display:none" in values.get(
        "style", ""
    ).replace(" ", "")
