"""Transducers that deobfuscate identifiers while tracking offsets into the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from html import unescape
from typing import NamedTuple
from urllib.parse import unquote

# Maps Cyrillic and Greek letters and some symbols to their ASCII look-alikes.
_HOMOGLYPHS = dict(
    zip(
        "авекмнорстухѕіјԁӏԛԝАВЕКМНОРСТУХЅІЈαεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧıɡ‐‒–—−。·•",
        "abekmhopctyxsijdlqwABEKMHOPCTYXSIJaeikvoptuxABEZHIKMNOPTYXig-----...",
        strict=True,
    )
)
# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_WORDS = (
    "zero one two three four five six seven eight nine".split(),
    "null eins zwei drei vier fünf sechs sieben acht neun".split(),
    "zéro un deux trois quatre cinq six sept huit neuf".split(),
    "cero uno dos tres cuatro cinco seis siete ocho nueve".split(),
)
_NUMBER_WORDS = {
    **{word: str(digit) for words in _DIGIT_WORDS for digit, word in enumerate(words)},
    **{
        f"{repeat} {word}": str(digit) * times
        for repeat, times in (("double", 2), ("triple", 3))
        for digit, word in [*enumerate(_DIGIT_WORDS[0]), (0, "oh")]
    },
    **{"oh": "0", "plus": "+", "dash": "-", "dot": ".", "point": "."},
}
# These appear next to digits in normal prose, so convert them only alongside other number words.
_AMBIGUOUS_NUMBER_WORDS = frozenset({"one", "oh", "un", "uno"})
# German, French and Spanish words for "@" and ".".
_SYMBOL_NAMES = {
    **dict.fromkeys(("ät", "arobase", "arroba"), "at"),
    **dict.fromkeys(("punkt", "point", "punto"), "dot"),
}
# Words that follow "at" in normal prose, and the TLDs accepted in a spelled-out domain.
_DETERMINERS = (
    "a|an|any|each|every|her|his|its|my|one|our|some|that|the|their|this|your"
)
_TOP_LEVEL_DOMAINS = (
    "[a-z]{2}|app|biz|com|dev|edu|example|gov|info|int|mil|name|net|org|test|xyz"
)

# Accented Latin letters are common in normal text, so they are normalised only in email addresses.
_UNUSUAL_CHAR_RE = re.compile(r"[^\x00-\x7f\xc0-\xff]")
# Combining accents, overlays and enclosing marks, and variation selectors.
_COMBINING_MARK_RE = re.compile(r"[̀-ͯ⃐-⃿︀-️]")
_EMAIL_RE = re.compile(r"(?<![\w.%+-])[\w.%+-]++@[\w.-]++")
_ESCAPED_CHAR_RE = re.compile(
    r"&(?:#[0-9]{2,7}|#[xX][0-9a-fA-F]{2,6}|commat|period|plus);|%40(?!\d)"
)
_SYMBOL_NAME_RE = re.compile(
    rf"(?<![^\W_])(?a:{'|'.join(_SYMBOL_NAMES)})(?![^\W_])", re.I
)
_BRACKETED_SYMBOL_RE = re.compile(
    r"[\[({<] ?(at|dot|point|@|\.) ?[\])}>] {0,3}", re.I | re.A
)
_SPACED_DOMAIN_RE = re.compile(
    r"(?:@(?<=[a-z0-9] @) |@(?<=[a-z0-9]@))(?=[a-z])"
    rf"(?:[a-z0-9-]{{1,63}}+(?: \. |\.)){{1,8}}?(?:{_TOP_LEVEL_DOMAINS})\b",
    re.I | re.A,
)
_SPACED_SYMBOL_RE = re.compile(r" ([@.]) ")
_SPELLED_DOT_RE = re.compile(r"(?<=[a-z0-9])([ _-])dot\1(?=[a-z0-9])", re.I | re.A)
_SPELLED_AT_RE = re.compile(
    rf"(?<=[a-z0-9])([ _-])at\1(?!(?:{_DETERMINERS})\1dot)(?=[a-z])"
    r"(?=[a-z0-9.-]{1,253}+ ?[\[({<] ?(?:dot|\.)"
    r"|(?:(?:(?!\1dot\1)[a-z0-9.-]){1,253}+\1dot\1){1,8}"
    rf"(?:{_TOP_LEVEL_DOMAINS})(?![a-z0-9]))",
    re.I | re.A,
)
_NUMBER_WORD_PATTERN = rf"(?<![^\W\d])(?a:{'|'.join(_NUMBER_WORDS)})(?![^\W\d])"
_NUMBER_PART_RE = re.compile(rf"{_NUMBER_WORD_PATTERN}|[0-9]++", re.I)
_NUMBER_RE = re.compile(
    rf"(?:(?:{_NUMBER_PART_RE.pattern})[ ().,-]{{0,3}}+){{2,}}+", re.I
)
_ASCII_LETTERS_TABLE = (
    bytes(code if chr(code).isalpha() else 0x20 for code in range(128)) + b" " * 128
)


class Edit(NamedTuple):
    """A replacement of the characters from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    replacement: str


# A transducer takes a text and yields ordered, non-overlapping edits.
Transducer = Callable[[str], Iterable[Edit]]


class RewrittenText:
    """Text with one transducer's edits applied, plus an offset mapping back to the source."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        self._edits, self._starts = [Edit(0, 0, "")], [0]
        parts, length = [], 0
        for edit in edits:
            unchanged = source[self._edits[-1].end : edit.start]
            parts += (unchanged, edit.replacement)
            self._edits.append(edit)
            self._starts.append(length + len(unchanged))
            length += len(unchanged) + len(edit.replacement)
        self.text = "".join([*parts, source[self._edits[-1].end :]])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the rewritten text back to its span in the source."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        edit_index = bisect_right(self._starts, position) - 1
        edit = self._edits[edit_index]
        offset = position - self._starts[edit_index] - len(edit.replacement)
        return (
            (edit.start, edit.end)
            if offset < 0
            else (edit.end + offset, edit.end + offset + 1)
        )


class DeobfuscatedText:
    """Text with a sequence of transducers applied in order."""

    def __init__(self, source: str, transducers: Sequence[Transducer]):
        self.text, self._rewrites = source, []
        for transducer in transducers:
            if edits := list(transducer(self.text)):
                self._rewrites.append(RewrittenText(self.text, edits))
                self.text = self._rewrites[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span back through all rewrites to its span in the original text."""
        for rewrite in reversed(self._rewrites):
            start, end = rewrite.source_span(start, end)
        return start, end


def escaped_characters(text: str) -> Iterator[Edit]:
    """Decode HTML character references such as ``&#64;``, and the URL escape ``%40``."""
    if "&" in text or "%40" in text:
        for match in _ESCAPED_CHAR_RE.finditer(text):
            yield Edit(*match.span(), unquote(unescape(match[0])))


def plain_characters(text: str) -> Iterator[Edit]:
    """Normalise homoglyphs, full-width and decorated characters to ASCII; drop invisible ones."""
    if text.isascii():
        return
    replacements = {
        char: _normalise_character(char) for char in set(_UNUSUAL_CHAR_RE.findall(text))
    }
    if chars_to_replace := "".join(
        char for char, replacement in replacements.items() if replacement != char
    ):
        for match in _UNUSUAL_CHAR_RE.finditer(text):
            if match[0] in chars_to_replace:
                yield Edit(*match.span(), replacements[match[0]])


def english_sign_names(text: str) -> Iterator[Edit]:
    """Translate non-English symbol names to "at" and "dot" for downstream transducers.

    "Point" is a common word, so it is translated only if the text also contains "arobase".
    """
    lower_text = text.lower()
    if any(name in lower_text for name in _SYMBOL_NAMES if name != "point"):
        is_french = "arobase" in lower_text
        for match in _SYMBOL_NAME_RE.finditer(text):
            if (name := match[0].lower()) != "point" or is_french:
                yield Edit(*match.span(), _SYMBOL_NAMES[name])


def bracketed_signs(text: str) -> Iterator[Edit]:
    """Replace ``[at]``, ``(dot)``, ``{.}`` etc. and their surrounding spaces with the symbol."""
    if not any(bracket in text for bracket in "[({<"):
        return
    last_end = 0
    for match in _BRACKETED_SYMBOL_RE.finditer(text):
        start = last_end + len(text[last_end : match.start()].rstrip(" "))
        last_end = match.end()
        yield Edit(start, last_end, "@" if match[1].lower() in ("at", "@") else ".")


def spelled_at(text: str) -> Iterator[Edit]:
    """Replace a bare "at" with "@", but only before a domain with a spelled-out "dot".

    This avoids false positives such as "visit us at example.com" or "look at the dot product".
    """
    if "dot" in text.lower():
        yield from (Edit(*match.span(), "@") for match in _SPELLED_AT_RE.finditer(text))


def spelled_dots(text: str) -> Iterator[Edit]:
    """Replace "dot" between two words or numbers with a period."""
    if "dot" in text.lower():
        yield from (
            Edit(*match.span(), ".") for match in _SPELLED_DOT_RE.finditer(text)
        )


def spaced_signs(text: str) -> Iterator[Edit]:
    """Close up an address such as "ann @ docks . example"."""
    if "@" not in text:
        return
    for domain in _SPACED_DOMAIN_RE.finditer(text):
        for match in _SPACED_SYMBOL_RE.finditer(text, domain.start() - 1, domain.end()):
            yield Edit(*match.span(), match[1])


def unaccented_addresses(text: str) -> Iterator[Edit]:
    """Strip accents from email addresses, where they would otherwise truncate the match."""
    if "@" not in text or text.isascii():
        return
    for address in _EMAIL_RE.finditer(text):
        for position, char in enumerate(address[0], address.start()):
            base_char = unicodedata.normalize("NFD", char.casefold())[0]
            if base_char.isascii() and not char.isascii():
                yield Edit(position, position + 1, base_char)


def spelled_digits(text: str) -> Iterator[Edit]:
    """Convert number words within a digit sequence to digits: "one nine 2" becomes 192."""
    if _NUMBER_KEYWORDS.isdisjoint(_split_ascii_words(text)):
        return
    for number in _NUMBER_RE.finditer(text):
        parts = list(_NUMBER_PART_RE.finditer(text, *number.span()))
        if all(
            part[0].isdigit() or part[0].lower() in _AMBIGUOUS_NUMBER_WORDS
            for part in parts
        ):
            continue
        for previous, part in zip([None, *parts], parts):
            pair_has_word = previous and not (previous[0] + part[0]).isdigit()
            if pair_has_word and text[previous.end() : part.start()] in (
                " ",
                "-",
                ", ",
            ):
                yield Edit(previous.end(), part.start(), "")
            if not part[0].isdigit():
                yield Edit(*part.span(), _NUMBER_WORDS[part[0].lower()])


TRANSDUCERS = (
    escaped_characters,
    plain_characters,
    english_sign_names,
    spelled_at,
    bracketed_signs,
    spelled_digits,
    spelled_dots,
    spaced_signs,
    unaccented_addresses,
)


def _split_ascii_words(text: str) -> list[bytes]:
    return text.encode().lower().translate(_ASCII_LETTERS_TABLE).split()


# Prefilter, much cheaper than the regex: text with none of these words has no spelled-out number.
_NUMBER_KEYWORDS = frozenset(
    max(_split_ascii_words(word), key=len)
    for word in _NUMBER_WORDS.keys() - _AMBIGUOUS_NUMBER_WORDS
)


def _normalise_character(char: str) -> str:
    category = unicodedata.category(char)
    if category == "Cf" or _COMBINING_MARK_RE.match(char):
        return ""
    if category == "Nd":
        return str(unicodedata.digit(char))
    normalised = unicodedata.normalize("NFKC", char)
    return _HOMOGLYPHS.get(
        normalised,
        normalised if normalised.isascii() and len(normalised) == 1 else char,
    )
