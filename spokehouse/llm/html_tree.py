"""A lenient HTML tree parser. It is iterative, so it handles arbitrarily deep nesting."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# Groups of element names from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# A start tag implicitly closes the listed open elements, unless a nested list or table intervenes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
    "a": {"a"},
    "option": {"option"},
}
_SCOPE_TAGS = frozenset("ul ol dl menu table select".split())

# Matches a comment, declaration or tag; an unterminated one extends to the end of the page. The
# stdlib parser is avoided because some versions fail or are very slow on such malformed markup.
_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"""
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Raw text elements contain no markup, so only their own end tag closes them.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea")
} | {"title": re.compile(r"</title[\s/>]|</head|<body|\Z", re.IGNORECASE)}
_OVERLONG_CHAR_REF_RE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element, with its text and child elements in document order."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    children: list["Element | str"] = field(default_factory=list)


def parse_html(html: str) -> list[Element]:
    """Return elements in document order, root first, skipping raw text elements such as scripts."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_RE.search(html, position):
        builder.text(html[position : markup.start()])
        position = markup.end()
        is_end_tag = markup[1]
        tag = (markup[2] or "").lower()
        attributes = markup[3]
        if is_end_tag:
            builder.end(tag)
        elif tag:
            is_self_closing = attributes == "/" or attributes.endswith(
                (" /", '"/', "'/")
            )
            if tag in _RAW_TEXT_END_PATTERNS:
                position = (
                    position
                    if is_self_closing
                    else _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                )
            elif tag not in ("html", "head", "body"):
                builder.start(tag, attributes, is_self_closing or tag in _VOID_TAGS)
    builder.text(html[position:])
    return builder.elements


class _TreeBuilder:
    def __init__(self):
        self._current = Element("body", {}, None)
        # Maps each tag to a stack of the document-order positions of its open elements.
        self._open = defaultdict(list)
        self.elements = [self._current]

    def start(self, tag: str, attributes: str, is_empty: bool) -> None:
        if tag in BLOCK_TAGS:
            self._close("p")
        if tag in HEADING_TAGS and self._current.tag in HEADING_TAGS:
            self._close(self._current.tag)
        if tag in _IMPLIED_END_TAGS:
            self._close_in_scope(_IMPLIED_END_TAGS[tag])
        pairs = _ATTRIBUTE_RE.findall(attributes)
        element = self._add(
            tag, {name.lower(): value.strip("\"'") for name, value in pairs}
        )
        if not is_empty:
            self._current = element
            self._open[tag].append(len(self.elements))

    def end(self, tag: str) -> None:
        if tag in HEADING_TAGS:
            tag = next(
                (level for level in sorted(HEADING_TAGS) if self._open[level]), tag
            )
        self._close(tag)

    def text(self, text: str) -> None:
        if text:
            decoded = unescape(
                _OVERLONG_CHAR_REF_RE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
            self._current.children.append(decoded)

    def _add(self, tag: str, attributes: dict[str, str]) -> Element:
        element = Element(tag, attributes, self._current)
        self._current.children.append(element)
        self.elements.append(element)
        return element

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        remaining = len(self._open[tag]) - 1
        while 0 <= remaining < len(self._open[tag]):
            self._open[self._current.tag].pop()
            self._current = self._current.parent

    def _close_in_scope(self, tags: set[str]) -> None:
        if any(self._open[tag] for tag in tags):
            candidates = (tag for tag in tags | _SCOPE_TAGS if self._open[tag])
            innermost = max(candidates, key=lambda tag: self._open[tag][-1])
            if innermost in tags:
                self._close(innermost)
