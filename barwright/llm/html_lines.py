"""Parse HTML into lines of text, one per block, using the standard library parser.

Boilerplate (see ``Furniture``) is non-article content identified by an element's tag or attributes.
Its text is dropped, but its lines are kept empty so that they lower the nearby text density.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum, auto
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in a page.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
LISTING_TAGS = set(
    "blockquote dd dl dt figure li ol table tbody tfoot thead tr ul".split()
)
ROOT_TAGS = {"", "html", "body"}
BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
NON_CONTENT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
BLOCK_TAGS = (PROSE_TAGS | LISTING_TAGS | ROOT_TAGS | BOILERPLATE_TAGS) | set(
    "address article caption center details div fieldset figcaption form header hr main section"
    " summary td th".split()
)
# ARIA roles that indicate boilerplate.
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
    " toolbar".split()
)
# Class and id tokens that indicate boilerplate, headers and article content, respectively.
BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts breadcrumb breadcrumbs comment"
    " commentlist comments consent cookie cookies disqus footer gdpr menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies reply share sidebar"
    " social sponsor sponsored subscribe widget".split()
)
HEADER_WORDS = {"banner", "header", "masthead"}
ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Modifier classes such as "has-sidebar" or "tag-social" do not make the element boilerplate.
MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Link density above which a non-prose line is treated as a menu entry.
MENU_LINK_DENSITY = 0.8


class BoilerplateHint(Enum):
    """The type of boilerplate signal found in an element's markup."""

    CERTAIN = auto()
    # Some pages wrap all their content in a form or a container such as "post comments-open".
    DOUBTFUL = auto()
    # The article's own header; only its headings are kept.
    HEADLINE = auto()


@dataclass(eq=False, slots=True)
class Furniture:
    """A boilerplate marker: the element's index, its hint and the length of the excluded prose."""

    number: int
    claim: BoilerplateHint
    outer: "Furniture | None"
    prose_chars: int = 0

    def outwards(self) -> Iterator["Furniture"]:
        """Yield this marker and its ancestors, innermost first."""
        marker = self
        while marker:
            yield marker
            marker = marker.outer


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its line range and the state inherited from its ancestors.

    ``region`` is the enclosing article or, failing that, the nearest block ancestor that is not
    in ``ROOT_TAGS`` or ``LISTING_TAGS``.
    """

    tag: str
    first_line: int
    parent: "Element | None" = None
    classes: str = ""
    end_line: int = 0
    block: "Element | None" = None
    region: "Element | None" = None
    furniture: Furniture | None = None
    linked: bool = False


class Line(NamedTuple):
    """A block's text, its non-link character count and the tag count since the previous line."""

    text: str
    prose_chars: int
    tags: int
    block: Element


class Page(NamedTuple):
    """A page's lines and the boilerplate element most likely to contain its article.

    ``suspect`` has the most body text of those enclosing an ``h1`` or an article inside a form.
    """

    lines: list[Line]
    suspect: Furniture | None


def parse_page(html: str, exempt_indices: frozenset[int] = frozenset()) -> Page:
    """Parse a page, ignoring boilerplate hints on the elements at ``exempt_indices``."""
    parser = _LineParser(exempt_indices)
    # Browsers read "<![" as the start of a comment; some versions of this parser raise on it.
    parser.feed(html.replace("<![", "<!_["))
    parser.close()
    return Page(
        parser.lines,
        max(parser.suspects, key=lambda marker: marker.prose_chars, default=None),
    )


def _get_boilerplate_hint(
    tag: str, attributes: dict[str, str], open_tags: Counter
) -> BoilerplateHint | None:
    if tag in BOILERPLATE_TAGS or tag in NON_CONTENT_TAGS:
        return BoilerplateHint.CERTAIN
    words = set()
    if attributes and tag not in ROOT_TAGS and tag != "main":
        if (
            _is_hidden(attributes)
            or attributes.get("role", "").lower() in BOILERPLATE_ROLES
        ):
            return BoilerplateHint.CERTAIN
        # Ignore a heading's id, which is usually just a slug of its text.
        keys = ("class",) if tag in HEADING_TAGS else ("class", "id")
        names = MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(attributes.get(key, "") for key in keys)
        )
        words = set(map(str.lower, NAME_TOKEN_PATTERN.findall(names)))
    if tag == "header" or words & HEADER_WORDS:
        in_article = open_tags["article"] or open_tags["main"] or words & ARTICLE_WORDS
        is_headline = (
            in_article and "header" in words | {tag} and not words & BOILERPLATE_WORDS
        )
        return BoilerplateHint.HEADLINE if is_headline else BoilerplateHint.CERTAIN
    # A nested article is treated as a comment on the enclosing one.
    if (
        words & BOILERPLATE_WORDS
        or tag == "form"
        or tag == "article"
        and open_tags["article"]
    ):
        return BoilerplateHint.DOUBTFUL
    return None


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )


class _LineParser(HTMLParser):
    """Converts parser events into lines, maintaining a stack of open elements."""

    def __init__(self, exempt_indices: frozenset[int]):
        super().__init__(convert_charrefs=True)
        root = Element("", 0)
        root.block = root
        self.overruled = exempt_indices
        self.open = [root]
        self.open_tags = Counter()
        self.lines: list[Line] = []
        self.suspects: list[Furniture] = []
        self.parts: list[str] = []
        self.elements = self.tags = self.link_chars = 0
        self.passed_over = False

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self.open:
            element.end_line = len(self.lines)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            if self.open[-1].block.tag == "p":
                self._close("p")
            if tag in ("li", "dd", "dt", "td", "th") and self.open[-1].block.tag == tag:
                self._close(tag)
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        elif tag not in VOID_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if self.open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if element.furniture is None:
            self.parts.append(data)
            self.link_chars += len(data.strip()) if element.linked else 0
        elif not data.isspace():
            self.passed_over = True
            if not element.linked and element.block.tag not in HEADING_TAGS:
                element.furniture.prose_chars += len(data)

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self.open[-1]
        parent_block = parent.block
        element = Element(tag, len(self.lines), parent, attributes.get("class", ""))
        element.block = element if tag in BLOCK_TAGS else parent_block
        if self.open_tags["article"]:
            element.region = parent.region
        elif tag == "article":
            element.region = element
        else:
            element.region = (
                parent_block.region
                if parent_block.tag in LISTING_TAGS or parent_block.tag in ROOT_TAGS
                else parent_block
            )
        element.furniture = self._furniture(tag, attributes, parent.furniture)
        element.linked = parent.linked or tag == "a" and "href" in attributes
        if element.furniture and (
            tag == "h1" or tag == "article" and self.open_tags["form"]
        ):
            self.suspects.append(element.furniture)
        self.open.append(element)
        self.open_tags[tag] += 1
        self.elements += 1

    def _furniture(
        self, tag: str, attributes: dict[str, str], inherited: Furniture | None
    ) -> Furniture | None:
        if tag == "main":
            return None
        while (
            inherited
            and inherited.claim is BoilerplateHint.HEADLINE
            and tag in HEADING_TAGS
        ):
            inherited = inherited.outer
        hint = _get_boilerplate_hint(tag, attributes, self.open_tags)
        if hint is None or self.elements in self.overruled:
            return inherited
        return Furniture(self.elements, hint, inherited)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed descendants."""
        while True:
            if self.open[-1].tag in BLOCK_TAGS:
                self._end_line()
            element = self.open.pop()
            element.end_line = len(self.lines)
            self.open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text or self.passed_over:
            block = self.open[-1].block
            if (
                block.tag not in PROSE_TAGS
                and self.link_chars > MENU_LINK_DENSITY * len(text)
            ):
                text = ""
            self.lines.append(
                Line(text, max(len(text) - self.link_chars, 0), self.tags, block)
            )
            self.tags = 0
        self.parts, self.link_chars, self.passed_over = [], 0, False
