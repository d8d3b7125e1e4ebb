"""Parse an HTML page into text blocks, each with its tag path from the root."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tag names, grouped by their role in the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
NON_TEXT_TAGS = frozenset(
    "audio button canvas head iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)

# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Boilerplate tags, and keywords that indicate boilerplate in a class, id or role attribute.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
AD_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_KEYWORDS = AD_KEYWORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice
    pagination popup related replies reply respond share sharing side sidebar signup social subscribe toolbar
    topbar widget""".split()
)

# Boilerplate keywords that can also name a layout wrapper, as in "sidebar-right".
LAYOUT_KEYWORDS = frozenset("menu nav side sidebar".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_MODIFIER_PATTERN = re.compile(
    r"(?:\b(?:has|no|with|without)|(?<!\S)(?:tag|category))[-_]\S*|\bcomments[-_](?:open|closed|enabled|disabled)"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A parsed HTML element. ``is_furniture`` (boilerplate) and ``in_article`` are inherited from ancestors.

    ``looks_like_furniture`` is the element's own boilerplate hint. If ``may_be_layout`` is set, that hint
    could instead describe a layout wrapper around the article. ``blocks``, ``chars`` and ``link_chars``
    are totals over the element's subtree.
    """

    tag: str
    parent: "Element | None"
    name: tuple = ()
    is_unseen: bool = False
    is_furniture: bool = False
    looks_like_furniture: bool = False
    may_be_layout: bool = False
    holds_furniture: bool = False
    in_article: bool = False
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    path: int = 0


@dataclass(slots=True)
class Block:
    element: Element
    text: str
    link_chars: int


@dataclass(frozen=True)
class Page:
    """A page's ``blocks`` in document order. Path ids start at 0 for the root, and parents precede children."""

    blocks: list[Block]
    path_parents: list[int]


def parse_page(html: str) -> Page:
    """Parse ``html`` leniently, like a browser: malformed input never raises.

    Each path segment is a block element's tag, class, id and role. Anonymous regions with multiple blocks
    are distinguished by position. Inline elements do not split a block, and line breaks become whitespace.
    """
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    return parser.page()


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._elements = [Element("", None)]
        self._current = self._elements[0]
        self._open = Counter()
        self._blocks: list[Block] = []
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

    def page(self) -> Page:
        self._end_block()
        for element in reversed(self._elements[1:]):
            element.parent.blocks += element.blocks
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.holds_furniture |= (
                element.holds_furniture
                or element.is_furniture
                or element.looks_like_furniture
            )

        wrappers, path_ids = self._wrappers(), {}
        for position, element in enumerate(self._elements[1:]):
            has_boilerplate_hint = (
                element.looks_like_furniture and element not in wrappers
            )
            element.is_furniture |= has_boilerplate_hint or element.parent.is_furniture
            is_region = (
                element.tag in ("div", "td")
                and element.blocks > 1
                and not any(element.name)
            )
            path_key = (
                element.parent.path,
                element.tag,
                position if is_region else element.name,
            )
            element.path = path_ids.setdefault(path_key, len(path_ids) + 1)
        return Page(self._blocks, [0, *(parent for parent, _, _ in path_ids)])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._current.tag == "head" and tag not in HEAD_TAGS:
            self._leave()
        if tag in BLOCK_TAGS:
            while self._current.tag == "p" or self._current.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave()
            self._end_visible_block()
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag == "br":
            self.handle_data(" ")
        elif tag not in VOID_TAGS:
            attributes = dict(attrs)
            # Track an inline element only if it hides text or its end tag could wrongly close one that does.
            if (
                tag in BLOCK_TAGS
                or tag in NON_TEXT_TAGS
                or self._open[tag]
                or _is_skipped(tag, attributes)
            ):
                self._enter(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open[tag] and tag not in ("body", "html"):
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base implementation raises on most of these."""
        return self.parse_bogus_comment(start, report)

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._current
        tokens = _tokenize_attributes(attributes)
        is_article = tag in ("article", "main") or attributes.get("role") == "main"
        is_page_header = not parent.in_article and (
            tag == "header" or "header" in tokens
        )
        matched_keywords = BOILERPLATE_KEYWORDS.intersection(tokens)
        has_boilerplate_hint = tag == "form" or is_page_header or bool(matched_keywords)
        self._current = Element(
            tag,
            parent,
            name=(attributes.get("class"), tokens),
            is_unseen=parent.is_unseen
            or tag in NON_TEXT_TAGS
            or _is_skipped(tag, attributes),
            is_furniture=parent.is_furniture or tag in BOILERPLATE_TAGS,
            looks_like_furniture=has_boilerplate_hint
            and tag not in ("html", "body", "main", "h1"),
            may_be_layout=has_boilerplate_hint
            and not is_page_header
            and matched_keywords <= LAYOUT_KEYWORDS,
            in_article=parent.in_article or is_article,
        )
        self._elements.append(self._current)
        self._open[tag] += 1

    def _leave(self) -> str:
        element = self._current
        if element.tag in BLOCK_TAGS:
            self._end_visible_block()
            self._in_link = False
        self._open[element.tag] -= 1
        self._current = element.parent
        return element.tag

    def _end_visible_block(self) -> None:
        if not self._current.is_unseen:
            self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            self._blocks.append(Block(self._current, text, link_chars))
            self._current.blocks += 1
            self._current.chars += len(text)
            self._current.link_chars += link_chars
        self._pieces, self._link_chars = [], 0

    def _wrappers(self) -> set[Element]:
        """Return the wrappers around the main content, whose boilerplate hints only describe the page layout.

        A wrapper contains the ``main`` element, an article's ``h1``, or an ``h1`` and most of the page's text.
        """
        wrappers = set()
        half_page_chars = self._elements[0].chars / 2
        for element in self._elements:
            if element.tag in ("main", "h1") and not element.is_furniture:
                ancestor = element.parent
                while ancestor and ancestor not in wrappers:
                    if element.in_article or ancestor.chars > half_page_chars:
                        wrappers.add(ancestor)
                    ancestor = ancestor.parent
        return wrappers or self._layouts()

    def _layouts(self) -> set[Element]:
        """If the hints would remove all prose, return layout candidates containing boilerplate and most of the text."""
        flagged = set()
        half_page_chars = self._elements[0].chars / 2
        for element in self._elements:
            if (
                element.is_furniture
                or element.looks_like_furniture
                or element.parent in flagged
            ):
                flagged.add(element)
        if any(
            block.element not in flagged and 2 * block.link_chars < len(block.text)
            for block in self._blocks
        ):
            return set()
        return {
            node
            for node in flagged
            if node.may_be_layout
            and node.holds_furniture
            and node.chars > half_page_chars
        }


def _tokenize_attributes(attributes: dict[str, str | None]) -> tuple[str, ...]:
    if not attributes:
        return ()
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    return tuple(
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(_STATE_MODIFIER_PATTERN.sub("", names))
    )


def _is_skipped(tag: str, attributes: dict[str, str | None]) -> bool:
    """Return whether an element is hidden or is an inline ad."""
    if tag in ("html", "body"):
        return False
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
    return is_hidden or (
        tag not in BLOCK_TAGS
        and not AD_KEYWORDS.isdisjoint(_tokenize_attributes(attributes))
    )
