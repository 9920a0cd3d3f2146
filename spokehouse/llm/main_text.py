"""Extract the main text from web pages by scoring DOM elements.

1. Remove boilerplate elements, identified by tag, ARIA role, class, id or heading.
2. Score each paragraph by length and comma count, and propagate the score to its ancestors with
   decreasing weights. Each element's score is discounted by its link density.
3. Keep the top-scoring container and any siblings that appear to be part of the same article.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import filterfalse

from pyspark.sql import DataFrame

from spokehouse.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Element, parse_html
from spokehouse.llm.rows import text_bytes, make_text_udf

# Tags, ARIA roles and class/id keywords used to classify elements as boilerplate or content.
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe label noembed noframes noscript object select svg
    template video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments consent cookie cookies copyright disclaimer discussion disqus foot footer gdpr
    header login masthead menu modal nav navbar navigation newsletter notice overlay pager
    pagination popup promo recommended related replies reply respond share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
_CONTENT_WORDS = frozenset(
    "article articlebody body content entry main post story text".split()
)
_WRAPPER_WORDS = frozenset("container layout page site wrap wrapper".split())
_COMMENT_WORDS = frozenset(
    "comment comments discussion disqus replies reply respond".split()
)
# Generic words that can accompany a boilerplate keyword, as in "Related posts" or "Share this".
_FILLER_WORDS = _CONTENT_WORDS | frozenset(
    "articles links news now posts stories this".split()
)
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING_RE = re.compile(
    r"(?:\d+ |all |reader |user |(?:leave|add|post) a )?"
    r"(?:comments?|repl(?:y|ies)|kommentare?|commentaires?|comentarios?)(?: \(?\d+\)?)?:?",
    re.I,
)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's purpose.
_MODIFIER_CLASS_RE = re.compile(
    r"(?<!\S)(?:has|no|with|without|is|tag|category)[-_]\S*"
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# Elements that contain paragraphs. Text directly inside one counts as a separate paragraph.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_GROUP_TAGS = _CONTAINER_TAGS - {"td"} | {"ul", "ol", "table"}
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MIN_PROSE_CHARS = 80
_MAX_LINK_DENSITY = 0.5


def extract_main_text(
    pages: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Add the main text of each full page, as blocks in document order separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed. Unclosed and
    unmatched tags are tolerated. Null or boilerplate-only pages produce an empty string. Ties
    between containers are broken by document order. Rows are processed independently, without a
    shuffle. An existing ``text_column`` is overwritten.
    """
    extract_udf = make_text_udf(_extract_texts, "text string")
    return pages.withColumn(text_column, extract_udf(text_bytes(html_column))["text"])


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    return "\n\n".join(block.text for block in _Page(parse_html(html)).article())


def _extract_texts(pages: Sequence[bytes]) -> dict:
    return {
        "text": [
            main_text(page.decode("utf-8-sig", errors="replace")) for page in pages
        ]
    }


@dataclass(eq=False)
class _Block:
    """A block of text and its nearest enclosing block-level element."""

    element: Element
    text: str
    link_chars: int

    def points(self) -> float:
        """Score the block: up to one base point, one per comma, and up to three for length."""
        comma_count = sum(map(self.text.count, ",，、،"))
        return min(len(self.text) / 25, 1) + comma_count + min(len(self.text) / 100, 3)


class _Page:
    """A page's non-boilerplate text blocks and the scores of their containers."""

    def __init__(self, elements: list[Element]):
        self.elements = elements
        self.blocks = list(_iter_text_blocks(elements[0], _find_boilerplate(elements)))
        self.chars, self.link_chars = Counter(), Counter()
        for block in self.blocks:
            self.chars[block.element] += len(block.text)
            self.link_chars[block.element] += block.link_chars
        _accumulate_subtree_totals(elements, self.chars)
        _accumulate_subtree_totals(elements, self.link_chars)
        self.scores = self._scores()

    def article(self) -> list[_Block]:
        """Return the blocks of the top-scoring container and its related siblings."""
        best = max(self.scores, key=self.scores.get, default=None)
        if best is None or self.scores[best] <= 0:
            return []
        best = self._whole_article(best)
        selected = {best, *self._siblings(best)}
        for element in self.elements:
            if element.parent in selected and not self._is_link_list(element):
                selected.add(element)
        return [block for block in self.blocks if block.element in selected]

    def _scores(self) -> dict[Element, float]:
        nearest_container = {None: None}
        for element in self.elements:
            is_container = element.tag in _CONTAINER_TAGS and not _is_paragraph(element)
            nearest_container[element] = (
                element if is_container else nearest_container[element.parent]
            )
        raw_scores = Counter()
        for block in self.blocks:
            ancestor = nearest_container[block.element]
            block_score = block.points()
            for weight in _ANCESTOR_WEIGHTS:
                if ancestor is not None:
                    raw_scores[ancestor] += weight * block_score
                    ancestor = nearest_container[ancestor.parent]
        return {
            element: (
                raw_scores[element] + _content_score_bonus(element, raw_scores[element])
            )
            * (1 - self._link_density(element))
            for element in self.elements
            if element in raw_scores
        }

    def _whole_article(self, best: Element) -> Element:
        """Expand the selection to its enclosing ``article``, if any, and then to its wrappers."""
        ancestor = best
        while ancestor is not None and ancestor.tag != "article":
            ancestor = ancestor.parent
        best = ancestor or best
        while best.parent is not None and self.chars[best.parent] == self.chars[best]:
            self.scores[best.parent] = self.scores.get(best, 0)
            if best.tag in ("article", "main"):
                break
            best = best.parent
        return best

    def _siblings(self, best: Element) -> Iterator[Element]:
        """Yield the siblings to include: leading headings, prose and similar containers."""
        if best.parent is None or best.tag == "main":
            return
        precedes_best = True
        for sibling in best.parent.children:
            precedes_best = precedes_best and sibling is not best
            if (
                isinstance(sibling, str)
                or self._link_density(sibling) > _MAX_LINK_DENSITY / 2
            ):
                continue
            same_tag_and_class = sibling.tag == best.tag and _get_class_attribute(
                sibling
            ) == _get_class_attribute(best)
            if best.tag == "article":
                include = same_tag_and_class and self._is_strong(sibling, best)
            elif sibling.tag in HEADING_TAGS:
                include = precedes_best or best.parent.tag != "body"
            elif sibling.tag in _CONTAINER_TAGS:
                is_similar = same_tag_and_class and (
                    _get_class_attribute(best) or best.tag == "section"
                )
                include = is_similar or self._is_strong(sibling, best)
            else:
                include = (
                    self.chars[sibling] >= _MIN_PROSE_CHARS or best.parent.tag != "body"
                )
            if include or (precedes_best and sibling.tag == "h1"):
                yield sibling

    def _is_strong(self, sibling: Element, best: Element) -> bool:
        return self.scores.get(sibling, 0) >= max(
            10, _SIBLING_SCORE_RATIO * self.scores.get(best, 0)
        )

    def _is_link_list(self, element: Element) -> bool:
        return (
            element.tag in _GROUP_TAGS
            and self._link_density(element) > _MAX_LINK_DENSITY
        )

    def _link_density(self, element: Element) -> float:
        return min(self.link_chars[element] / max(self.chars[element], 1), 1)


def _iter_text_blocks(root: Element, excluded: set[Element]) -> Iterator[_Block]:
    """Yield text blocks in document order, splitting at block elements and double line breaks."""
    parts, link_chars, after_break = [], 0, False
    stack: list[tuple[Element | str | None, Element, bool]] = [(root, root, False)]
    while stack:
        node, block_element, in_link = stack.pop()
        if isinstance(node, str):
            parts.append(node)
            link_chars += (
                len(" ".join(node.split())) + 1 if in_link and node.strip() else 0
            )
            after_break = after_break and node.isspace()
            continue
        is_break = node is not None and node.tag == "br"
        if node is None or node.tag in BLOCK_TAGS or (is_break and after_break):
            if text := " ".join("".join(parts).split()):
                yield _Block(block_element, text, link_chars)
            parts, link_chars, after_break = [], 0, False
        if is_break:
            parts.append(" ")
            after_break = True
        elif node is not None and node not in excluded:
            if node.tag in BLOCK_TAGS:
                block_element = node
                stack.append((None, block_element, False))
            in_link = in_link or (node.tag == "a" and "href" in node.attributes)
            stack += [
                (child, block_element, in_link) for child in reversed(node.children)
            ]


def _find_boilerplate(elements: list[Element]) -> set[Element]:
    """Return the elements whose subtrees should be excluded.

    A form or a wrapper with a boilerplate-like name is exempt if it contains the page's headline
    and most of its text, as is the part of an article that contains its headline. If the page has
    no headline, such a wrapper must contain every element marked as content.
    """
    ignored = {element for element in elements if _is_hidden_or_non_text(element)}
    candidates = {element for element in elements if _is_boilerplate(element)}
    char_counts = Counter()
    landmark_counts = Counter()
    in_article = set()
    in_candidate = set(candidates)
    for element in elements:
        if element not in ignored:
            char_counts[element] = sum(
                len(text) for text in element.children if isinstance(text, str)
            )
        if element.tag in ("h1", "main"):
            landmark_counts[element] = 1
        if element.tag in ("article", "main") or element.parent in in_article:
            in_article.add(element)
        if element.parent in in_candidate:
            in_candidate.add(element)
    has_headline = not in_candidate.issuperset(landmark_counts)
    content_counts = Counter(() if has_headline else filter(_is_content, elements))
    for counts in (char_counts, landmark_counts, content_counts):
        _accumulate_subtree_totals(elements, counts)

    def is_exempt(element: Element) -> bool:
        has_most_text = (
            2 * char_counts[element] > char_counts[elements[0]]
            and element.tag in _CONTAINER_TAGS
        )
        if landmark_counts[element]:
            return has_most_text or element in in_article
        return (
            has_most_text
            and 0 < content_counts[element] == content_counts[elements[0]]
            and _is_wrapper_candidate(element)
        )

    return {
        *ignored,
        *_find_comment_threads(elements, landmark_counts),
        *filterfalse(is_exempt, candidates),
    }


def _find_comment_threads(
    elements: list[Element], landmark_counts: Counter
) -> Iterator[Element]:
    """Yield headings like "3 comments" and the lists or containers after them, up to any headline.

    A heading followed by paragraphs is treated as an article section about comments instead.
    """
    headings = {
        element
        for element in elements
        if element.tag in HEADING_TAGS
        and element.tag != "h1"
        and _COMMENTS_HEADING_RE.fullmatch(_get_heading_text(element))
    }
    for parent in {heading.parent for heading in headings}:
        current_heading = None
        for child in _child_elements(parent):
            if (
                current_heading
                and child.tag in _GROUP_TAGS
                and not landmark_counts[child]
            ):
                yield from (current_heading, child)
            elif child.tag not in ("br", "hr"):
                current_heading = child if child in headings else None


def _is_hidden_or_non_text(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or (
            "style" in attributes
            and _HIDDEN_STYLE_RE.search(attributes["style"]) is not None
        )
    )


def _is_boilerplate(element: Element) -> bool:
    in_code = element.parent is not None and element.parent.tag in ("code", "pre")
    return (
        element.tag in _BOILERPLATE_TAGS
        or element.attributes.get("role") in _BOILERPLATE_ROLES
        or not (in_code or _BOILERPLATE_WORDS.isdisjoint(_get_name_words(element)))
    )


def _is_content(element: Element) -> bool:
    return element.tag in ("article", "main") or not _CONTENT_WORDS.isdisjoint(
        _get_name_words(element)
    )


def _is_wrapper_candidate(element: Element) -> bool:
    words = _get_name_words(element)
    is_wrapper = element.tag in ("article", "form") or not _WRAPPER_WORDS.isdisjoint(
        words
    )
    return is_wrapper and _COMMENT_WORDS.isdisjoint(words)


def _has_anchor_id(element: Element) -> bool:
    """Return whether the id is just the slug of a section heading, such as "social-effects"."""
    heading = (
        element
        if element.tag in HEADING_TAGS
        else next(_child_elements(element), element)
    )
    if heading.tag not in HEADING_TAGS or (
        heading is not element and element.tag != "section"
    ):
        return False
    words = _split_names(element.attributes.get("id", ""))
    has_topic = bool(set(words) - _BOILERPLATE_WORDS - _FILLER_WORDS)
    return (
        has_topic
        and _COMMENT_WORDS.isdisjoint(words)
        and words == _split_names(_get_heading_text(heading))
    )


def _is_paragraph(element: Element) -> bool:
    """Return whether a ``div`` acts as a paragraph: inline text only, and not marked as content."""
    child_tags = (child.tag for child in _child_elements(element))
    return (
        element.tag == "div"
        and not any(tag in BLOCK_TAGS or tag == "br" for tag in child_tags)
        and _CONTENT_WORDS.isdisjoint(_get_name_words(element))
    )


def _content_score_bonus(element: Element, raw_score: float) -> float:
    """Return the score bonus for being marked as content and for containing the headline."""
    has_headline = any(child.tag == "h1" for child in _child_elements(element))
    return (_is_content(element) + has_headline) * min(
        _CONTENT_BONUS + raw_score / 2, 10 * raw_score
    )


def _get_name_words(element: Element) -> list[str]:
    if not element.attributes:
        return []
    names = [element.attributes.get(key, "") for key in ("class", "role", "itemprop")]
    if "id" in element.attributes and not _has_anchor_id(element):
        names.append(element.attributes["id"])
    return _split_names(_MODIFIER_CLASS_RE.sub("", " ".join(names)))


def _split_names(names: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_RE.findall(names)]


def _get_heading_text(heading: Element) -> str:
    """Return the text of a heading and its direct child elements."""
    node_lists = (
        [child] if isinstance(child, str) else child.children
        for child in heading.children
    )
    texts = (node for nodes in node_lists for node in nodes if isinstance(node, str))
    return " ".join("".join(texts).split())


def _child_elements(element: Element) -> Iterator[Element]:
    return (child for child in element.children if not isinstance(child, str))


def _get_class_attribute(element: Element) -> str:
    return element.attributes.get("class", "")


def _accumulate_subtree_totals(elements: list[Element], counts: Counter) -> None:
    """Convert per-element counts to subtree totals, in place."""
    for element in elements[:0:-1]:
        if element in counts:
            counts[element.parent] += counts[element]
