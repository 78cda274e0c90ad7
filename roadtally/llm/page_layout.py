"""Page layout analysis: per-block features, markup labels, and weighted edges between related blocks."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise, takewhile

import numpy as np

from roadtally.llm.html_blocks import HEADINGS, SUBHEADINGS, Block, Element, PageTree
from roadtally.llm.page_markup import CONTENT, FURNITURE, MAX_NOTICE_LENGTH, PageMarkup

FEATURES = tuple(
    "bias log_words linked_share sentence paragraph heading headline in_body legal in_comments signpost".split()
)
_LEGAL = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)",
    re.IGNORECASE,
)
_COMMENTS_TITLE = re.compile(
    r"(?:\d+ |reader |leave a )?(?:comments?|repl(?:y|ies)|kommentare|commentaires|comentarios)[ :(\d)]*"
    r"|\d+ (?:comments?|repl(?:y|ies)|responses?|thoughts?)(?: (?:on|to) [\"“].*)?",
    re.IGNORECASE,
)
_ADVERT_LABEL = re.compile(
    r"\W{0,3}(?:advertisement|sponsored|anzeige|publicité|publicidad)\W{0,3}",
    re.IGNORECASE,
)
_TABLE_TAGS = frozenset("table tbody tfoot thead tr".split())
# Containers that subdivide a single text rather than separate it from other content.
_DIVISION_TAGS = _TABLE_TAGS | {"section"}
# Minimum number of link blocks that count as a menu.
_MIN_MENU_LINKS = 3
# Prose score multiplier for body selection, applied once per hint: a headline, a CONTENT label, an enclosing article.
_HINT = 4
# Minimum fraction of a container's text that must be its own prose for it to be added to the body.
_OWN_SHARE = 0.7
_MAX_EDGE_DISTANCE = 6


class PageLayout:
    """A page's blocks, with one row in `features` and one markup label in `marks` per block."""

    def __init__(self, html: str):
        self._page = page = PageTree(html)
        markup = PageMarkup(page)
        self._elements = page.elements
        self.blocks = page.blocks
        self._containers = page.containers
        self._articles = markup.articles
        self._marks = markup.marks
        self.marks = [self._marks[block.element] for block in self.blocks]
        (body, headline), comment_flags = (
            self._find_body(),
            self._after_comment_titles(),
        )
        rows = [
            _extract_block_features(
                block,
                block is headline,
                block.element in body,
                in_comments,
                is_link_heading,
            )
            for block, in_comments, is_link_heading in zip(
                self.blocks, comment_flags, self._link_titles(), strict=True
            )
        ]
        self.features = np.array(rows, float).reshape(-1, len(FEATURES))

    def ties(self) -> Iterator[tuple[int, int, float]]:
        """Yield proximity-weighted edges from each block to the next block, and to the next in the same container.

        Blocks labelled as boilerplate get no edges, so a short paragraph between two adverts is not dropped with them.
        """
        last_index: dict[Element, int] = {}
        for index, block in enumerate(self.blocks):
            if self.marks[index] == FURNITURE:
                continue
            has_predecessor = index and self.marks[index - 1] != FURNITURE
            if (
                has_predecessor
                and (
                    distance := _tree_distance(
                        self.blocks[index - 1].element.box, block.element.box
                    )
                )
                <= _MAX_EDGE_DISTANCE
            ):
                yield index - 1, index, 0.5 ** max(0, distance - 2)
            container = self._containers[block.element]
            if last_index.get(container, index) < index - 1:
                yield last_index[container], index, 0.5
            last_index[container] = index

    def _find_body(self) -> tuple[set[Element], Block | None]:
        """Return the elements of the page's body text, and its headline.

        The core is the container with the most prose of its own, preferring one inside an article with a headline.
        Comments and teasers can be longer in total, but each has a separate container. The body is the core's
        enclosing article if it has one, and otherwise the core plus related containers.
        """
        prose_lengths: Counter[Element] = Counter()
        headlines: dict[Element, Block | None] = {}
        lead_containers = set()
        headline = None
        awaiting_lead = False
        for block in (
            block for block in self.blocks if self._marks[block.element] != FURNITURE
        ):
            container = self._containers[block.element]
            if block.tag == "h1":
                headline, awaiting_lead = block, True
            elif awaiting_lead and block.is_sentence:
                lead_containers.add(container)
                awaiting_lead = False
            prose_lengths[container] += block.prose
            headlines[container] = headlines.get(container) or headline
        if not prose_lengths:
            return set(), None
        hints = {
            box: (box in lead_containers)
            + (self._marks[box] == CONTENT)
            + (box in self._articles)
            for box in prose_lengths
        }
        titled_articles = self._headed_articles()
        core = max(
            prose_lengths,
            key=lambda box: (
                self._articles.get(box) in titled_articles,
                prose_lengths[box] * _HINT ** hints[box],
            ),
        )
        if core in self._articles:
            return self._page.within({self._articles[core]}), headlines[core]
        return (
            self._core_and_its_like(core, prose_lengths, headlines[core]),
            headlines[core],
        )

    def _headed_articles(self) -> set[Element]:
        """Return articles with their own headline and other text. Linked headlines indicate teasers and are ignored."""
        with_headline, with_text = set(), set()
        for block in self.blocks:
            if (
                block.element in self._articles
                and self._marks[block.element] != FURNITURE
                and not block.is_link
            ):
                (with_headline if block.tag == "h1" else with_text).add(
                    self._articles[block.element]
                )
        return with_headline & with_text

    def _core_and_its_like(
        self, core: Element, prose_lengths: Counter[Element], headline: Block | None
    ) -> set[Element]:
        """Expand the core to siblings with the same tag and classes, and to other text under the same headline."""
        body_roots = {core}
        prose_containers = self._running_texts(prose_lengths)
        if core.classes or core.tag == "section":
            sibling_key = (core.parent, core.tag, core.classes)
            body_roots.update(
                box
                for box in prose_containers
                if (box.parent, box.tag, box.classes) == sibling_key
            )
        ancestors, parent = (
            self._up_to_headline(core, prose_lengths, headline),
            self._containers[core.parent or core],
        )
        if ancestors:
            section_parents = {
                ancestors[-1],
                *(box for box in ancestors if box.tag in _DIVISION_TAGS),
            }
            children = (
                box
                for box in self._elements[1:]
                if self._containers[box.parent] in section_parents
            )
            body_roots.update(
                box
                for box in children
                if box in prose_containers or box.tag in _DIVISION_TAGS
            )
        elif (
            headline
            and self._containers[headline.element] is parent
            and not parent.is_page
        ):
            ancestors = [parent]
        ancestor_set = set(ancestors)
        return self._page.within(body_roots) | {
            element for element, box in self._containers.items() if box in ancestor_set
        }

    def _running_texts(self, prose_lengths: Counter[Element]) -> set[Element]:
        """Return containers that are mostly their own prose and start with a heading or sentence, not a byline."""
        text_lengths = self._page.totals(
            lambda block: len(block.text) * (self._marks[block.element] != FURNITURE)
        )
        non_boilerplate = (
            block
            for block in reversed(self.blocks)
            if self._marks[block.element] != FURNITURE
        )
        first_blocks = {
            self._containers[block.element]: block for block in non_boilerplate
        }
        return {
            box
            for box in prose_lengths
            if prose_lengths[box] >= _OWN_SHARE * text_lengths[box]
            and first_blocks[box].may_open_a_text
        }

    def _up_to_headline(
        self, core: Element, prose_lengths: Counter[Element], headline: Block | None
    ) -> list[Element]:
        """Return the core's ancestor containers, up to the first that also contains its headline.

        The result is empty if the headline looks like the site name, that is, if that ancestor is the whole page,
        is a layout table, or has a menu before the core.
        """
        if headline is None:
            return []
        headline_counts = self._page.totals(lambda block: block is headline)
        sizes = self._page.sizes
        # A headline followed by one short block is only the article's header.
        is_header = (
            sizes[core] == 2
            and prose_lengths[core] <= MAX_NOTICE_LENGTH
            and headline_counts[core]
            and core.parent
        )
        path = [core, self._containers[core.parent]] if is_header else [core]
        while not headline_counts[path[-1]]:
            path.append(self._containers[path[-1].parent])
        article_root = path[-1]
        is_page = (
            sizes[article_root] == len(self.blocks)
            and self._marks[article_root] != CONTENT
        )
        if (
            article_root is core
            or is_page
            or article_root.is_page
            or article_root.tag in _TABLE_TAGS
        ):
            return []
        article_elements = self._page.within({article_root})
        preceding_blocks = takewhile(
            lambda block: self._containers[block.element] is not core, self.blocks
        )
        n_links = sum(
            block.element in article_elements and block.is_link
            for block in preceding_blocks
        )
        return path[1:] if n_links < _MIN_MENU_LINKS else []

    def _after_comment_titles(self) -> list[bool]:
        """Flag the first comments heading, such as "3 comments", and the blocks that follow it in its container."""
        start = next(
            (
                index
                for index, block in enumerate(self.blocks)
                if _is_comments_title(block)
            ),
            None,
        )
        if start is None:
            return [False] * len(self.blocks)
        section = self._page.within({self._containers[self.blocks[start].element]})
        return [
            index >= start and block.element in section
            for index, block in enumerate(self.blocks)
        ]

    def _link_titles(self) -> list[bool]:
        """Flag subheadings, such as "See also", that introduce only links or only boilerplate."""
        flags = [False] * len(self.blocks)
        non_boilerplate_counts = self._page.totals(
            lambda block: self._marks[block.element] != FURNITURE
        )
        heading_indices = [
            index for index, block in enumerate(self.blocks) if block.tag in HEADINGS
        ]
        for index, next_index in pairwise([*heading_indices, len(self.blocks)]):
            heading, *section_blocks = self.blocks[index:next_index]
            container = self._containers[heading.element]
            n_links = sum(
                1 for _ in takewhile(lambda block: block.is_link, section_blocks)
            )
            only_links = n_links == len(section_blocks) or not self._lies_in(
                section_blocks[n_links], container
            )
            only_boilerplate = (
                non_boilerplate_counts[container] == 1 < self._page.sizes[container]
            )
            flags[index] = heading.tag in SUBHEADINGS and (
                (n_links > 1 and only_links) or only_boilerplate
            )
        return flags

    def _lies_in(self, block: Block, container: Element) -> bool:
        """Return whether the block is inside the container, at most `_MAX_EDGE_DISTANCE` levels deep."""
        return (
            _tree_distance(block.element.box, container)
            == block.element.box.depth - container.depth
            <= _MAX_EDGE_DISTANCE
        )


def _tokenize_element_names(element: Element) -> set[str]:
    if not element.names or element.tag in ("html", "body"):
        return set()
    return {
        word.lower() for word in _NAME_WORDS.findall(_NOT_A_ROLE.sub("", element.names))
    }


def _is_comments_title(block: Block) -> bool:
    return (
        block.tag in SUBHEADINGS and _COMMENTS_TITLE.fullmatch(block.text) is not None
    )


def _extract_block_features(
    block: Block,
    is_headline: bool,
    in_body: bool,
    in_comments: bool,
    is_link_heading: bool,
) -> tuple[float, ...]:
    text, tag = block.text, block.tag
    return (
        1,
        math.log1p(len(text) / 6),
        block.linked_share**2,
        block.is_sentence,
        tag in ("p", "pre", "blockquote"),
        tag in HEADINGS,
        is_headline,
        in_body,
        len(text) <= MAX_NOTICE_LENGTH and _LEGAL.search(text) is not None,
        in_comments,
        is_link_heading or _ADVERT_LABEL.fullmatch(text) is not None,
    )


def _tree_distance(node_a: Element, node_b: Element) -> int:
    """Return the path length between two nodes in the block-element tree, capped at `_MAX_EDGE_DISTANCE` + 1."""
    distance = 0
    while node_a is not node_b and distance <= _MAX_EDGE_DISTANCE:
        if node_a.depth < node_b.depth:
            node_a, node_b = node_b, node_a
        node_a, distance = node_a.parent.box, distance + 1
    return distance
