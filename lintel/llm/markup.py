"""Parse a possibly malformed HTML page into block elements and their text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

# HTML tags by role: containers that can hold a whole article, boilerplate around the article,
# other block elements, inline elements with no readable text, and void elements.
CONTAINER_TAGS = frozenset("article body center div main section td".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BLOCK_TAGS = CONTAINER_TAGS.union(
    BOILERPLATE_TAGS,
    """address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    hgroup li ol p pre summary table th tr ul""".split(),
)
IGNORED_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed head hr html img input link meta source track wbr".split()
)

# Open elements that a start tag implicitly closes, innermost first, after closing any open <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe toolbar widget""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Class names such as page-with-sidebar or comments-open describe an element's state, not its role.
_STATE_CLASS_PATTERN = re.compile(
    r"""(?<!\S)(?: (?:has|is|no|with|tag|category)[-_]\S*
                 | \S*[-_](?:open|closed)(?!\S))
        | [-_](?:has|with|without)[-_]\S*""",
    re.VERBOSE,
)


@dataclass(eq=False)
class Element:
    """A block element. `token` hashes the host and the tags and names along its DOM path."""

    tag: str
    token: int
    parent: Element | None
    place: int
    first_block: int
    end_block: int = 0
    article: Element | None = None
    box: Element | None = None


@dataclass(eq=False)
class TextBlock:
    """A contiguous run of text. `prose` counts its characters outside links and boilerplate."""

    text: str
    token: int
    element: Element
    place: int
    prose: int
    is_furniture: bool


class Page:
    """A parsed page with its `elements` and `blocks` in document order.

    `place` is a position index shared by both lists.
    """

    def __init__(self, html: str, host: str):
        root = Element("body", _hash_path_token(host, 0), None, 0, 0)
        root.box = root
        self.elements: list[Element] = [root]
        self.blocks: list[TextBlock] = []
        # Stack of open tags as (tag name, enclosing block element, boilerplate reason).
        self._open: list[tuple[str, Element, str]] = [("", root, "")]
        self._depths: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_linked = 0
        self._block_cause = {root: ""}
        pos = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            pos = match.end()
            _, is_end_tag, tag, attributes = match.groups()
            if is_end_tag:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[pos:])
        self._end_block()
        for _, element, _ in self._open:
            element.end_block = len(self.blocks)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or (tag in IGNORED_TAGS and attributes.endswith("/")):
            if tag in ("br", "hr"):
                self._end_block()
            return
        if tag in BLOCK_TAGS:
            self._end_block()
            for implied_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self._open[-1][1].tag == implied_tag:
                    self._close(implied_tag)
        _, element, boilerplate_reason = self._open[-1]
        names, is_hidden = _parse_attributes(attributes) if attributes else ([], False)
        # Some sites wrap the whole page in a form or a layout container with a boilerplate name.
        if tag == "main" or (tag == "article" and boilerplate_reason == "form"):
            boilerplate_reason = ""
        markers = [name for name in names if name in BOILERPLATE_KEYWORDS]
        markers += (
            [tag] if tag in BOILERPLATE_TAGS or tag in IGNORED_TAGS or is_hidden else []
        )
        is_article_header = element.article and set(markers) == {"header"}
        if markers and not is_article_header and tag not in ("body", "main"):
            boilerplate_reason = markers[0]
        if tag in BLOCK_TAGS:
            parent = element
            token = _hash_path_token(" ".join([tag, *names]), element.token)
            element = Element(tag, token, parent, self._place(), len(self.blocks))
            element.article = parent.article or (element if tag == "article" else None)
            element.box = element if tag in CONTAINER_TAGS else parent.box
            self.elements.append(element)
            self._block_cause[element] = boilerplate_reason
        self._open.append((tag, element, boilerplate_reason))
        self._depths[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._depths[tag]:
            closed_tag, element, _ = self._open[-1]
            if closed_tag in BLOCK_TAGS:
                self._end_block()
                element.end_block = len(self.blocks)
            self._open.pop()
            self._depths[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _add_text(self, raw_text: str) -> None:
        _, element, boilerplate_reason = self._open[-1]
        if not boilerplate_reason or self._block_cause[element]:
            self._parts.append(_decode_entities(raw_text))
            self._n_linked += len(self._parts[-1]) if self._depths["a"] else 0

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1][1]
            is_boilerplate = bool(self._block_cause[element])
            prose_length = 0 if is_boilerplate else max(len(text) - self._n_linked, 0)
            token = _hash_path_token(f">{text}", element.token)
            self.blocks.append(
                TextBlock(
                    text, token, element, self._place(), prose_length, is_boilerplate
                )
            )
        self._parts, self._n_linked = [], 0

    def _place(self) -> int:
        return len(self.elements) + len(self.blocks)


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the words in an element's id, class and role, and whether the element is hidden.

    Numbers and state class names are excluded.
    """
    values = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
    names = " ".join(
        values[key].strip("\"'") for key in ("id", "class", "role") if key in values
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        re.findall("[a-z]+", _STATE_CLASS_PATTERN.sub("", names)) if names else []
    ), is_hidden


def _decode_entities(raw_text: str) -> str:
    # Truncate numeric character references, as Python rejects integers with thousands of digits.
    # Eight digits are already outside the Unicode range.
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw_text) if "&#" in raw_text else raw_text
    )


def _hash_path_token(label: str, parent_token: int) -> int:
    return xxh3_64_intdigest(label.encode(), parent_token) >> 1
