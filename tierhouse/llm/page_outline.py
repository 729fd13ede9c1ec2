"""Parse a web page into containers and text blocks in a single pass that tolerates malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by category.
VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
INLINE_TAGS = _word_set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp small span "
    "strike strong sub sup time tt u var wbr"
)
DOCUMENT_TAGS = _word_set("html head body")
HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _word_set("dl ol ul")
CONTAINER_TAGS = _word_set("article body center div form main section td")
LANDMARK_TAGS = _word_set("h1 main")
NON_CONTENT_TAGS = _word_set(
    "aside audio button canvas datalist dialog footer label menu nav object select svg template video"
)

# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

# Keywords in a class, id or role that indicate user comments or other boilerplate.
COMMENT_WORDS = _word_set(
    "comment commentlist comments discussion disqus replies reply responses"
)
BOILERPLATE_WORDS = _word_set(
    "ad adbox ads adsbygoogle adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice notification pager pagination popup promo related share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)

# Keywords that distinguish an article header from a site header.
ARTICLE_WORDS = _word_set("article entry post story")

# Prefixes of classes, such as has-sidebar, that describe the page's state or topic rather than the element.
MODIFIERS = _word_set(
    "has no with without is tag category active current selected first last odd even"
)

# Prefixes of grid classes, such as col-md-8, where the number is a width rather than a serial number.
GRID_WORDS = _word_set("col column columns grid span small medium large")

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(?P<raw>script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)"
    rf"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])[0-9]+|[0-9]{3,}")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# A list or container with a link density above this threshold is treated as a menu.
_MENU_LINK_DENSITY = 0.7

# Expand to the enclosing container if it adds only headings and at most this fraction of extra prose.
_SURROUNDING_RATIO = 0.2


class Role(IntEnum):
    """Classification of an element based on its tag and attributes."""

    PLAIN = auto()
    HEADER = auto()
    SUSPECT = auto()
    COMMENTS = auto()
    EXCLUDED = auto()


@dataclass(slots=True, eq=False)
class Element:
    """A non-inline element and the range of text blocks it contains.

    `path` is a hash of the generalised selector steps from the body to this element. Text metrics are character
    counts: `all_text` excludes only comments and non-content elements, while the others exclude all boilerplate.
    `prose` counts text outside links and headings, and `own_prose` also excludes nested containers.
    """

    tag: str
    step: str
    path: int
    role: Role
    parent: Element | None
    first_block: int
    end_block: int = 0
    has_landmark: bool = False
    has_article: bool = False
    boilerplate: bool = False
    all_text: int = 0
    link_text: int = 0
    prose: int = 0
    own_prose: int = 0
    score: float = 0

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent

    def selector(self) -> str:
        """Return the generalised path as a CSS-style selector."""
        return " > ".join(reversed([element.step for element in self.lineage()]))


class Outline:
    """A parsed page: `elements` in document order, and text `blocks` paired with their innermost element."""

    def __init__(self, html: str):
        parser = _OutlineParser(html)
        self.elements = parser.elements
        self.blocks = parser.blocks
        self._n_articles = parser.n_articles
        for element in self.elements[:0:-1]:
            self._measure(element)
        for element in self.elements[1:]:
            element.boilerplate |= element.parent.boilerplate

    def containers(self) -> list[Element]:
        """Return the candidate article containers, starting with the page root."""
        return [
            element
            for element in self.elements
            if element.tag in CONTAINER_TAGS and not element.boilerplate
        ]

    def best_container(self) -> Element:
        """Return the most likely article container, based on this page alone.

        Prose counts fully towards its own container's score and half towards the enclosing container's. A landmark
        triples the score. The top-scoring container is then expanded to the enclosing article.
        """
        best = max(
            self.containers(),
            key=lambda el: (el.score + el.own_prose + 1) * (1 + 2 * el.has_landmark),
        )
        lineage = [
            element for element in best.lineage() if element.tag in CONTAINER_TAGS
        ]
        if article := next(
            (element for element in lineage if element.tag == "article"), None
        ):
            return article
        selected_prose = sum(element.prose for element in self._on_path(best.path))
        for ancestor in lineage[1:-1]:
            if (
                ancestor.prose - ancestor.own_prose
                > selected_prose * (1 + _SURROUNDING_RATIO)
                or best.has_landmark
            ):
                break
            if ancestor.has_landmark or ancestor.prose > best.prose:
                best, selected_prose = ancestor, ancestor.prose
        return best

    def text_of(self, path: int) -> str:
        """Return the non-boilerplate blocks in the containers matching `path`, space-joined in document order."""
        containers = self._on_path(path)
        blocks = (
            block
            for element in containers
            for block in self.blocks[element.first_block : element.end_block]
        )
        return " ".join(text for text, element in blocks if not element.boilerplate)

    def _on_path(self, path: int) -> list[Element]:
        """Return containers matching `path`. A bare div or td can match by chance, so prefer those with a landmark."""
        matches = [element for element in self.containers() if element.path == path]
        return [
            element
            for element in matches
            if element.has_landmark and element.step in ("div", "td")
        ] or matches

    def _measure(self, element: Element) -> None:
        """Flag an element as boilerplate or add its metrics to its parent. Its children must be measured first."""
        parent = element.parent
        page_chars = self.elements[0].all_text
        element.has_article |= element.tag == "article"
        if element.role in (Role.SUSPECT, Role.COMMENTS):
            # Some sites wrap the whole article in a form, or in a class such as content-sidebar. An <article> tag
            # alone is not enough to detect this, because comments and teasers often use it too.
            has_sole_article = (
                element.has_article
                and element.role is Role.SUSPECT
                and self._n_articles == 1
            )
            wraps_article = (
                element.has_landmark or has_sole_article
            ) and 2 * element.all_text > page_chars
            element.boilerplate = not (
                wraps_article
                or element.tag == "form"
                and element.all_text == page_chars
            )
        elif element.tag in CONTAINER_TAGS or element.tag in LIST_TAGS:
            is_menu = element.link_text > _MENU_LINK_DENSITY * (
                element.link_text + element.prose
            )
            element.boilerplate = (
                is_menu and not element.has_landmark and element.tag != "article"
            )
        element.boilerplate |= element.role is Role.EXCLUDED
        if element.boilerplate:
            return
        parent.has_landmark |= element.has_landmark
        parent.has_article |= element.has_article
        parent.link_text += element.link_text
        parent.prose += element.prose
        if element.tag in CONTAINER_TAGS:
            parent.score += element.own_prose / 2
        else:
            parent.score += element.score
            parent.own_prose += element.own_prose


class _OutlineParser:
    """Parses HTML into elements and text blocks, ignoring unmatched end tags and inferring missing ones."""

    def __init__(self, html: str):
        self._current = Element("body", "body", 0, Role.PLAIN, None, 0)
        self.elements = [self._current]
        self.blocks: list[tuple[str, Element]] = []
        # Excludes <article> elements inside comment sections.
        self.n_articles = 0
        self._open: Counter[str | Role] = Counter()
        self._pending: list[str] = []
        self._pending_links = 0
        # The elements containing the currently open link and the currently suppressed inline element.
        self._link_owner = self._mute_owner = None
        self._muting: list[str] = []

        parts = _MARKUP.split(
            _OVERLONG_REFERENCE.sub(
                "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BOM}")
            )
        )
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        while self._current:
            self._close()

    def _add_text(self, text: str) -> None:
        if not self._muting:
            self._pending.append(unescape(text))
            if self._link_owner:
                self._pending_links += len(" ".join(self._pending[-1].split()))

    def _start(self, tag: str, attributes: str) -> None:
        if (
            tag in VOID_TAGS
            or tag in DOCUMENT_TAGS
            or tag in NON_CONTENT_TAGS
            and attributes.endswith("/")
        ):
            self._add_text("" if tag in INLINE_TAGS else " ")
            return
        step, role = _describe_element(tag, attributes)
        if tag in INLINE_TAGS:
            self._start_inline(tag, attributes, role)
            return
        self._end_block()
        while (
            self._current.tag in IMPLIED_END_TAGS.get(tag, ())
            or self._current.tag == "p"
            and role is not Role.EXCLUDED
        ):
            self._close()
        if role is Role.HEADER:
            role = (
                Role.PLAIN
                if self._open["article"] or self._open["main"]
                else Role.EXCLUDED
            )
        path = xxh3_64_intdigest(step, self._current.path) >> 1
        self._current = Element(
            tag,
            step,
            path,
            role,
            self._current,
            len(self.blocks),
            has_landmark=tag in LANDMARK_TAGS,
        )
        self.elements.append(self._current)
        self._open[tag] += 1
        self._open[role] += 1
        self.n_articles += tag == "article" and not self._open[Role.COMMENTS]

    def _start_inline(self, tag: str, attributes: str, role: Role) -> None:
        if self._muting:
            self._muting += [tag] * (tag == self._muting[0])
        elif (
            role is Role.EXCLUDED
            or role in (Role.SUSPECT, Role.COMMENTS)
            and not self._open["pre"]
        ):
            self._muting, self._mute_owner = [tag], self._current
        elif tag == "a" and "href" in attributes.lower():
            self._link_owner = self._current

    def _end(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            if self._muting and tag == self._muting[0]:
                self._muting.pop()
            if tag == "a":
                self._link_owner = None
            return
        self._end_block()
        if self._open[tag]:
            while self._current.tag != tag:
                self._close()
            self._close()

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            element = self._current
            self.blocks.append((text, element))
            prose_chars = (
                0
                if element.tag in HEADING_TAGS
                else max(len(text) - self._pending_links, 0)
            )
            element.all_text += len(text)
            element.link_text += self._pending_links
            element.prose += prose_chars
            element.own_prose += prose_chars
        self._pending, self._pending_links = [], 0

    def _close(self) -> None:
        element = self._current
        element.end_block = len(self.blocks)
        self._open[element.tag] -= 1
        self._open[element.role] -= 1
        self._current = element.parent
        if element.parent and element.role not in (Role.EXCLUDED, Role.COMMENTS):
            element.parent.all_text += element.all_text
        if element is self._link_owner:
            self._link_owner = None
        if element is self._mute_owner:
            self._muting = []


def _describe_element(tag: str, attributes: str) -> tuple[str, Role]:
    """Return an element's selector step and role."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    step, role = _generalise_element(
        tag, attrs.get("class", ""), attrs.get("id", ""), attrs.get("role", "")
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDING_STYLE.search(attrs.get("style", ""))
    )
    return step, Role.EXCLUDED if is_hidden else role


@lru_cache(maxsize=4096)
def _generalise_element(
    tag: str, classes: str, element_id: str, aria_role: str
) -> tuple[str, Role]:
    """Return an element's generalised selector step and role.

    The step is the tag plus its sorted classes, falling back to its id, without modifiers or serial numbers.
    """
    class_names = [
        name for name in classes.split() if _first_word(name) not in MODIFIERS
    ]
    names = map(str.lower, class_names or element_id.split())
    generalised_names = {
        name if _first_word(name) in GRID_WORDS else _SERIAL_NUMBER.sub("*", name)
        for name in names
    }
    words = {
        word.lower()
        for word in _NAME_WORD.findall(" ".join([*class_names, element_id, aria_role]))
    }
    if tag in NON_CONTENT_TAGS:
        role = Role.EXCLUDED
    elif words & COMMENT_WORDS and tag not in HEADING_TAGS:
        role = Role.COMMENTS
    elif tag == "form" or words & BOILERPLATE_WORDS and tag not in HEADING_TAGS:
        role = Role.SUSPECT
    elif (
        (tag == "header" or "header" in words)
        and not words & ARTICLE_WORDS
        and tag not in HEADING_TAGS
    ):
        role = Role.HEADER
    else:
        role = Role.PLAIN
    return ".".join([tag, *sorted(generalised_names)]), role


def _first_word(name: str) -> str:
    return re.split("[-_]", name.lower())[0]
