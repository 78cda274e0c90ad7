"""Label page elements as content or boilerplate (`FURNITURE`) from their tags, ids, classes and roles."""

import re

from roadtally.llm.html_blocks import (
    CONTENT_TAGS,
    HEADINGS,
    SUBHEADINGS,
    Element,
    PageTree,
)

CONTENT, UNMARKED, FURNITURE = 1, 0, -1
MAX_NOTICE_LENGTH = 300

# Tags and id, class or role tokens that commonly identify an article or the boilerplate around it.
_ARTICLE_NAMES = frozenset("article entry post story".split())
_CONTENT_NAMES = _ARTICLE_NAMES | {"content", "main"}
_LANDMARK_TAGS = frozenset("aside dialog footer header menu nav search".split())
_BOILERPLATE_TAGS = _LANDMARK_TAGS | {"form"}
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising alert alertdialog anzeige banner bio breadcrumb byline
    complementary consent contentinfo cookie copyright crumbs cta dialog disclaimer foot footer gdpr header legal login
    masthead menu modal nav navigation newsletter notice notification pager pagination paywall popup promo promotion
    publicidad publicite recommended related search share sharing side sidebar signup skip social sponsor sponsored
    subscribe subscription tags toolbar topbar trending werbung widget""".split()
)
_COMMENT_NAMES = frozenset(
    """comentario comment commentaire discussion disqus feedback kommentar kommentare replies reply respond
    responses""".split()
)
# Matches these tokens in the plural or with a position prefix or container suffix, like `pagefooter` or `adslot`.
_COMPOUND_NAME = re.compile(
    "(?:bottom|left|main|page|reader|right|site|sub|top|user)?"
    f"({'|'.join(sorted(_BOILERPLATE_NAMES | _COMMENT_NAMES | {'content'}))})"
    "s?(?:area|bar|block|box|container|list|section|slot|unit|wrap|wrapper)?"
)
# Classes that describe a state or a topic rather than the element's role, like `has-sidebar` or `tag-social`.
_NOT_A_ROLE = re.compile(
    r"(?:(?<!\S)(?:is|tag|category)|(?<![^\s_-])(?:has|no|with|without|and))[-_]\S*"
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_REPLY_LINKS = frozenset("antworten reply responder répondre".split())
# On these tags, the `header` token refers to a section or table header.
_CAPTION_TAGS = SUBHEADINGS | {"caption", "th", "thead"}
_DOMINANT_SHARE_THRESHOLD = 0.95


class PageMarkup:
    """Maps each element to its label (`marks`) and to its innermost enclosing article, if any (`articles`)."""

    def __init__(self, page: PageTree):
        self._page = page
        self._prose = page.totals(lambda block: block.prose)
        self._headlines = page.totals(lambda block: block.tag == "h1")
        self._names = {
            element: _tokenize_element_names(element) for element in page.elements
        }
        self.articles: dict[Element, Element] = {}
        for element in page.elements[1:]:
            if article := (
                element
                if element.tag == "article"
                else self.articles.get(element.parent)
            ):
                self.articles[element] = article
        boilerplate = self._furniture()
        self.marks = self._inherit(boilerplate)
        if mislabelled_content := self._buried_story():
            self.marks = self._inherit(boilerplate - set(mislabelled_content.lineage()))

    def _inherit(self, boilerplate: set[Element]) -> dict[Element, int]:
        """Propagate labels down the tree. Descendants of boilerplate are always boilerplate."""
        labels = {self._page.elements[0]: UNMARKED}
        for element in self._page.elements[1:]:
            if labels[element.parent] == FURNITURE or element in boilerplate:
                labels[element] = FURNITURE
            else:
                labels[element] = (
                    CONTENT if self._is_content(element) else labels[element.parent]
                )
        return labels

    def _is_content(self, element: Element) -> bool:
        return element.tag in CONTENT_TAGS or bool(
            self._names[element] & _CONTENT_NAMES
        )

    def _furniture(self) -> set[Element]:
        """Return comments and the elements whose own tag or name tokens identify them as boilerplate."""
        boilerplate = self._nested_articles() | self._answerable()
        exempt = self._frames() | self._chapters()
        content_headers = self._heads_of_text()
        for element, tokens in self._names.items():
            roles = (tokens & _BOILERPLATE_NAMES) | ({element.tag} & _BOILERPLATE_TAGS)
            if "header" in roles and (
                element in content_headers or self._heads_an_article(element)
            ):
                roles -= {"header"}
            if tokens & _COMMENT_NAMES or (roles and element not in exempt):
                boilerplate.add(element)
        return boilerplate

    def _nested_articles(self) -> set[Element]:
        """Return likely comments and teasers: articles with no headline, nested in one that has its own sentences."""
        with_text = {
            self.articles.get(block.element)
            for block in self._page.blocks
            if block.is_sentence
        }
        nested = (
            inner
            for inner in set(self.articles.values())
            if inner.parent in self.articles
        )
        return {
            inner
            for inner in nested
            if self.articles[inner.parent] in with_text and not self._headlines[inner]
        }

    def _answerable(self) -> set[Element]:
        """Return comment containers, which start with a byline and contain a reply link."""
        blocks = self._page.blocks
        containers = self._page.containers
        candidates = {
            containers[block.element]
            for block in blocks
            if block.is_link and block.text.lower() in _REPLY_LINKS
        }
        first_blocks = {containers[block.element]: block for block in reversed(blocks)}
        return {
            box
            for box in candidates
            if box.parent
            and not (first_blocks[box].may_open_a_text or self._headlines[box])
        }

    def _chapters(self) -> set[Element]:
        """Return sections named after their heading rather than their role, like `search-methods`."""
        sections = set()
        for block in self._page.blocks:
            if (
                block.tag in HEADINGS
                and ((section := block.element.box.parent).classes or section.tag)
                == "section"
            ):
                name_tokens = self._names[section] - {"section"}
                heading_tokens = set(map(_stem, block.text.lower().split()))
                if name_tokens - _BOILERPLATE_NAMES and name_tokens == heading_tokens:
                    sections.add(section)
        return sections

    def _frames(self) -> set[Element]:
        """Return the elements that wrap the main content regardless of their names, such as a page-wide form."""
        prose_lengths = self._prose
        total_prose = self._prose[self._page.elements[0]]
        wrappers = set()
        for element in reversed(self._page.elements[1:]):
            is_page_form = (
                element.tag == "form"
                and prose_lengths[element]
                >= _DOMINANT_SHARE_THRESHOLD * total_prose
                > MAX_NOTICE_LENGTH
            )
            if (
                element in wrappers
                or element.tag == "h1"
                or element.tag in CONTENT_TAGS
                or is_page_form
            ):
                wrappers.update((element, element.parent))
        return {
            element
            for element in wrappers
            if 2 * prose_lengths[element] > total_prose
            and element.tag not in _LANDMARK_TAGS
        }

    def _heads_of_text(self) -> set[Element]:
        """Return table header rows, and elements that contain a headline and have sibling paragraphs."""
        blocks = self._page.blocks
        header_rows = {
            block.element.box.parent for block in blocks if block.tag == "th"
        }
        paragraph_parents = {
            block.element.box.parent
            for block in blocks
            if block.tag == "p" and block.is_sentence
        }
        headers = (
            element
            for element in self._page.elements
            if self._headlines[element] and element.parent in paragraph_parents
        )
        return header_rows | {
            element for element in headers if not element.parent.is_page
        }

    def _heads_an_article(self, header: Element) -> bool:
        """Return whether the markup identifies this as an article or section header rather than the site header."""
        content_tokens = (
            self._names[header] & (_CONTENT_NAMES - {"main"})
            or self._names[header.parent] & _ARTICLE_NAMES
        )
        return (
            header in self.articles
            or header.parent.tag == "main"
            or header.tag in _CAPTION_TAGS
            or bool(content_tokens)
        )

    def _buried_story(self) -> Element | None:
        """Return a content element with a headline that was mislabelled as boilerplate, if there is one.

        This applies only if the non-boilerplate blocks have less prose and no headline. Typical causes are an
        unclosed header or a wrapper named `content-sidebar-wrap`.
        """
        non_boilerplate = [
            block
            for block in self._page.blocks
            if self.marks[block.element] != FURNITURE
        ]
        if any(block.tag == "h1" for block in non_boilerplate):
            return None
        headline_counts = self._page.totals(
            lambda block: block.tag == "h1" and not block.is_link
        )
        sentence_counts = self._page.totals(
            lambda block: block.tag != "h1" and block.is_sentence
        )
        in_landmarks = self._page.within(
            {
                element
                for element in self._page.elements
                if element.tag in _LANDMARK_TAGS
            }
        )
        candidates = [
            element
            for element in filter(self._is_content, self._page.elements)
            if headline_counts[element] and sentence_counts[element]
            if element.tag in CONTENT_TAGS or element not in in_landmarks
        ]
        best = max(reversed(candidates), key=self._prose.get, default=None)
        return (
            best
            if best
            and self._prose[best] > sum(block.prose for block in non_boilerplate)
            else None
        )


def _tokenize_element_names(element: Element) -> set[str]:
    if not element.names or element.is_page:
        return set()
    return {
        _stem(word.lower())
        for word in _NAME_WORDS.findall(_NOT_A_ROLE.sub("", element.names))
    }


def _stem(word: str) -> str:
    match = _COMPOUND_NAME.fullmatch(word)
    return match[1] if match else word
