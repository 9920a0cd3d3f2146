"""Detect and redact plain or obfuscated PII: emails, IP addresses, card numbers and phone numbers.

The detectors run on the original text, and again on the output of ``deobfuscation``. Matches from
the second pass are mapped back to character offsets in the original text.
"""

import re
import string
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from spokehouse.functions.columns import exactly
from spokehouse.llm.deobfuscation import TRANSDUCERS, DeobfuscatedText, Transducer
from spokehouse.llm.rows import text_bytes, make_text_udf, with_struct_fields

PII_TYPES = ("email", "ip", "card", "phone")

# PII patterns, written to avoid excessive backtracking on any input.
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPANS_SCHEMA = (
    "spans array<struct<kind string, start long, end long, disguised boolean>>"
)


class Span(NamedTuple):
    """A PII match covering the code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(
    docs: DataFrame,
    transducers: Sequence[Transducer] = TRANSDUCERS,
    text_column: str = "text",
) -> DataFrame:
    """Add the PII ``spans`` found in each full text, ordered by start, kind and end.

    Spans of different kinds may overlap, and an obfuscated (``disguised``) span may contain a plain
    one. A null text has no spans. Rows are processed independently, without a shuffle. An existing
    ``spans`` column is overwritten.
    """
    find_spans_udf = make_text_udf(
        partial(_find_spans_in_texts, transducers=transducers), _SPANS_SCHEMA
    )
    return with_struct_fields(docs, find_spans_udf(text_bytes(text_column)))


def redact_personal_data(
    docs: DataFrame,
    transducers: Sequence[Transducer] = TRANSDUCERS,
    text_column: str = "text",
) -> DataFrame:
    """Replace the spans detected by ``find_personal_data`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. All other characters, null
    texts and other columns are unchanged.
    """
    redact_udf = make_text_udf(
        partial(_redact_texts, transducers=transducers), "changed string"
    )
    redacted_text = redact_udf(text_bytes(text_column))["changed"]
    return docs.withColumn(text_column, coalesce(redacted_text, exactly(text_column)))


def find_pii_spans(
    text: str, transducers: Sequence[Transducer] = TRANSDUCERS
) -> list[Span]:
    """Return the PII spans in a text, including those detected only after deobfuscation."""
    spans = set(_detect_pii(text))
    deobfuscated = DeobfuscatedText(text, transducers)
    if deobfuscated.text != text:
        for kind, start, end, _ in _detect_pii(deobfuscated.text):
            source_span = Span(kind, *deobfuscated.source_span(start, end))
            if (
                source_span not in spans
                and text[source_span.start : source_span.end]
                != deobfuscated.text[start:end]
            ):
                spans.add(source_span._replace(disguised=True))
    return sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


def _find_spans_in_texts(
    texts: Sequence[bytes], transducers: Sequence[Transducer]
) -> dict:
    return {
        "spans": [
            find_pii_spans(text.decode(errors="replace"), transducers) for text in texts
        ]
    }


def _redact_texts(texts: Sequence[bytes], transducers: Sequence[Transducer]) -> dict:
    decoded = (text.decode(errors="replace") for text in texts)
    return {
        "changed": [
            _redact_spans(text, find_pii_spans(text, transducers)) for text in decoded
        ]
    }


def _redact_spans(text: str, spans: Sequence[Span]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += (text[cursor : span.start], f"[{span.kind.upper()}]")
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else None


def _detect_pii(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII pattern that pass validation."""
    yield from _find_emails(text)
    if not any(digit in text for digit in string.digits):
        return
    for kind, pattern, is_valid in (
        ("ip", _IP_RE, _is_ip),
        ("card", _CARD_RE, _is_card),
        ("phone", _PHONE_RE, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails in linear time by matching each domain, then scanning back for the local part."""
    cursor = 0
    for domain in _DOMAIN_RE.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        has_local_part = start < domain.start()
        if has_local_part:
            yield Span("email", start, domain.end())
        cursor = domain.end() if has_local_part else domain.start()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15
