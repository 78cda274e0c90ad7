"""Parse HTML into blocks of visible text, each linked to its position in the element tree.

Tags are matched with a single non-backtracking regex. The standard library parser raises on some
malformed pages and takes quadratic time on others, and web crawls contain both.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html import unescape

SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
HEADINGS = SUBHEADINGS | {"h1"}
CONTENT_TAGS = frozenset(("article", "main"))
# Elements that are part of the body text rather than containers for it.
_TEXT_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_SENTENCE_ENDS = tuple(".!?…。\"”'’)")
_MAX_NAME_LENGTH = 60
# From the HTML standard: block-level elements, void elements, and elements that render no body text.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot
    th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label noscript object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes script style textarea title".split()
}
# Maps a start tag to the elements it implicitly closes when one of them is the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Inline adverts don't form their own blocks, so they are dropped during parsing.
_INLINE_ADVERT_TAGS = frozenset(("ins", "small", "span"))
_ADVERT_NAME = re.compile(
    r"(?<![^\s_-])(?:ad|ads[a-z]*|advert[a-z]*|sponsored)(?![^\s_-])", re.IGNORECASE
)
_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)\s*+(?:=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
# Eight digits already exceed the Unicode range, and Python rejects integer strings with thousands of digits.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `names` holds semantic hints; `box` is the nearest block-level element, possibly itself."""

    tag: str
    names: str
    parent: "Element | None"
    box: "Element | None" = None
    depth: int = 0
    hidden: bool = False
    linked: bool = False
    classes: str = ""

    @property
    def is_page(self) -> bool:
        """Whether the element represents the whole page."""
        return self.tag in ("", "html", "body")

    def lineage(self) -> Iterator["Element"]:
        """Yield this element followed by its ancestors."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags. `element` is the innermost element containing all of it."""

    text: str
    linked_share: float
    element: Element

    @property
    def tag(self) -> str:
        """The tag of the enclosing block-level element."""
        return self.element.box.tag

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.linked_share)

    @property
    def is_link(self) -> bool:
        """Whether most of the text is link text."""
        return self.linked_share > 0.5

    @property
    def is_sentence(self) -> bool:
        """Whether the text ends with sentence-ending punctuation."""
        return self.text.endswith(_SENTENCE_ENDS)

    @property
    def may_open_a_text(self) -> bool:
        """Whether the block is a heading, a sentence or long text, and therefore not a byline."""
        return (
            self.tag in HEADINGS
            or self.is_sentence
            or len(self.text) > _MAX_NAME_LENGTH
        )


class PageTree:
    """A parsed page's `elements` and `blocks`, with `containers` mapping each element to its nearest container.

    A container holds multiple blocks; an element with only one is treated as a paragraph.
    """

    def __init__(self, html: str):
        self.elements, self.blocks = parse_page_blocks(html)
        self.sizes = self.totals(lambda _: 1)
        self.containers = {self.elements[0]: self.elements[0]}
        for element in self.elements[1:]:
            is_multi_block = (
                element.box is element
                and element.tag not in _TEXT_TAGS
                and self.sizes[element] > 1
            )
            is_container = is_multi_block or element.tag in CONTENT_TAGS
            self.containers[element] = (
                element if is_container else self.containers[element.parent]
            )

    def totals(self, metric: Callable[[Block], float]) -> dict[Element, float]:
        """Sum `metric` over the blocks in each element's subtree."""
        totals = dict.fromkeys(self.elements, 0.0)
        for block in self.blocks:
            totals[block.element] += metric(block)
        for element in reversed(self.elements[1:]):
            totals[element.parent] += totals[element]
        return totals

    def within(self, roots: set[Element]) -> set[Element]:
        """Return `roots` and all their descendants."""
        subtree_elements = set(roots)
        for element in self.elements:
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements


def parse_page_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements (parents first) and blocks (in document order). Tolerates any input or nesting."""
    parser = _BlockParser()
    for text, is_end_tag, tag, attributes in _tokenize_html(
        _NUMERIC_CHAR_REF.sub(r"&#\1", html)
    ):
        if text:
            parser.add_text(unescape(text))
        if is_end_tag:
            parser.close(tag)
        elif tag:
            parser.open(tag, attributes)
    parser.end_block()
    return parser.elements, parser.blocks


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, tag name if any, attributes) for each markup token."""
    position = 0
    while markup := _MARKUP.search(html, position):
        slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        yield html[position : markup.start()], bool(slash), tag, attributes
        position = markup.end()
        if tag in _RAW_TEXT_END_PATTERNS and not slash and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    yield html[position:], False, "", ""


def _names(tag: str, attributes: dict[str, str], in_heading: bool) -> str:
    """Join an element's semantic hints, such as its custom tag, id, classes, roles and advert slots.

    Ids in headings and multi-word ARIA labels are skipped because they describe a topic rather than a purpose.
    """
    label = attributes.get("aria-label", "")
    identifiers = [
        "-" in tag and tag,
        not in_heading and attributes.get("id"),
        " " not in label and label,
    ]
    ad_slots = (name for name in attributes if name.startswith("data-ad-"))
    return " ".join(
        filter(
            None,
            [
                *identifiers,
                *ad_slots,
                *map(attributes.get, ("class", "role", "itemprop")),
            ],
        )
    )


def _should_skip_element(element: Element, attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
        or (
            element.tag in _INLINE_ADVERT_TAGS
            and _ADVERT_NAME.search(element.names) is not None
        )
    )


class _BlockParser:
    def __init__(self) -> None:
        self._current = Element("", "", None)
        self._current.box = self._current
        self.elements, self.blocks = [self._current], []
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._holder: Element | None = None
        self._outermost = self._current
        self._linked = 0
        self._after_break = False

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # A single <br> is whitespace; two in a row are a paragraph break.
            if self._after_break:
                self.end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            self.close("a")
        elif tag in _BLOCK_TAGS and not self._is_unseen():
            self.end_block()
            while (
                innermost := self._current.box.tag
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(innermost)
        if (
            tag not in _VOID_TAGS
            and tag not in _RAW_TEXT_END_PATTERNS
            and not (tag in _IGNORED_TAGS and attributes.endswith("/"))
        ):
            self._enter(
                tag,
                {
                    name.lower(): value.strip("\"'")
                    for name, value in _ATTRIBUTE.findall(attributes)
                },
            )

    def close(self, tag: str) -> None:
        if not self._open[tag]:
            return
        while True:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed.tag in _BLOCK_TAGS and not closed.hidden:
                self.end_block()
            if closed is self._outermost:
                self._outermost = self._current
            if closed.tag == tag:
                return

    def add_text(self, data: str) -> None:
        if self._current.hidden:
            return
        self._pieces.append(data)
        if visible_length := len(data.strip()):
            if self._holder is None:
                self._outermost = self._current
            self._holder, self._after_break = self._outermost, False
            self._linked += visible_length * self._current.linked

    def end_block(self) -> None:
        if self._holder is not None:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                Block(text, min(1.0, self._linked / len(text)), self._holder)
            )
        self._pieces, self._holder, self._linked, self._after_break = [], None, 0, False

    def _is_unseen(self) -> bool:
        """Return whether the parser is inside a hidden inline element, where block tags don't split the text."""
        return self._current.hidden and not self._current.box.hidden

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._current
        in_heading = tag in HEADINGS or parent.box.tag in HEADINGS
        names = _names(tag, attributes, in_heading) if attributes or "-" in tag else ""
        element = Element(
            tag,
            names,
            parent,
            parent.box,
            parent.depth,
            parent.hidden or tag in _IGNORED_TAGS,
            parent.linked,
        )
        if tag in _BLOCK_TAGS:
            element.box, element.depth = element, parent.depth + 1
        if attributes and tag not in ("html", "body"):
            is_heading_anchor = parent.box.tag in HEADINGS and attributes.get(
                "href", ""
            ).startswith("#")
            element.linked |= (
                tag == "a" and "href" in attributes and not is_heading_anchor
            )
            element.hidden |= _should_skip_element(element, attributes)
            element.classes = attributes.get("class", "")
        self._open[tag] += 1
        self.elements.append(element)
        self._current = element
