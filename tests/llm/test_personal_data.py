"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re
import time

import pytest

from spokehouse.llm.deobfuscation import TRANSDUCERS, DeobfuscatedText, Edit
from spokehouse.llm.jobs import personal_data_report
from spokehouse.llm.personal_data import (
    PII_TYPES,
    find_personal_data,
    redact_personal_data,
    find_pii_spans,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df
from tests.support import column, read_rows


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(digits):
    weighted = (
        digit * (1 + position % 2) for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_unobfuscated_spans_match_reference_regexes_on_random_text():
    rng = random.Random(1)
    fragments = [
        *"a_@@..+-  (é😀0",
        "1.2",
        "255.",
        "256",
        "4111 1111 ",
        "11111111",
        "b.c",
        " one ",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        spans = find_pii_spans(text)
        assert [
            span[:3] for span in spans if not span.disguised
        ] == reference_pii_spans(text)
        assert all(0 <= span.start < span.end <= len(text) for span in spans)
        seen_kinds.update(span.kind for span in spans)
    assert seen_kinds == set(PII_TYPES)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "ann [at] docks [dot] example"),
        ("email", "ann.lee(AT)docks.example"),
        ("email", "ann dot lee at mail dot docks dot example"),
        ("email", "ann at docks {dot} example"),
        ("email", "ann_at_docks_dot_example"),
        ("email", "ａｎｎ＠ｄｏｃｋｓ．ｅｘａｍｐｌｅ"),
        ("email", "аnnа@dоcks.example"),
        ("email", "ann​@​docks.example"),
        ("email", "a\u0336n\u0336n@do\u0336cks.example"),
        ("email", "ann @ docks.example"),
        ("email", "ann @ mail . docks . example"),
        ("email", "ann  [ at ]  docks  [dot]  example"),
        ("email", "&#97;nn&#x40;docks&period;example"),
        ("email", "ann%40docks.example"),
        ("email", "josé@docks.example"),
        ("email", "ana arroba docks punto example"),
        ("email", "anne point lee arobase docks point example"),
        ("email", "jürgen (ät) docks (punkt) example"),
        ("ip", "un neuf deux point zéro point deux point sept"),
        ("ip", "192[.]0[.]2[.]7"),
        ("ip", "192 dot 0 dot 2 dot 7"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("ip", "١٩٢.٠.٢.٧"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "𝟒111 1111 1111 111𝟏"),
        ("phone", "plus one (two zero two) Five Five Five oh one four three"),
        ("phone", "plus one two oh two triple five oh one double four"),
        ("phone", "+1 zwei null zwei fünf fünf fünf 0143"),
        ("phone", "+1 dos cero dos 555 cero uno cuatro tres"),
        ("phone", "＋1 202–555–0143"),
    ],
)
def test_obfuscated_pii_maps_to_source_offsets(kind, disguise):
    text = f"😀 ﬁrst​ (at) ｗrite: {disguise}; thanks"
    (span,) = find_pii_spans(text)
    assert (span.kind, text[span.start : span.end], span.disguised) == (
        kind,
        disguise,
        True,
    )


@pytest.mark.parametrize(
    "text",
    [
        "Visit us at docks.example or at noon.",
        "One or two of the three, at a point.",
        "four one one one 1111 1111 1112",
        "The dot com years, someone at home",
        "Look at the dot product, then at the dot in the middle, or at red dot sights.",
        "Buy 3 @ 4.50 and meet @ noon. It is at this point in time.",
        "Voici un 4111 1111 1111 1110, and one 4111 1111 1111 1110.",
        "Сосна растет на горе.",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert find_pii_spans(text) == []


def test_spans_map_to_source_through_expansions_and_deletions():
    def first_transducer(text):
        return [Edit(0, 1, ""), Edit(2, 3, "XYZ"), Edit(3, 5, "")]

    deobfuscated = DeobfuscatedText(
        "abcdefg", [first_transducer, lambda text: [Edit(0, 2, "_")]]
    )
    assert deobfuscated.text == "_YZfg"
    source_spans = [deobfuscated.source_span(i, i + 1) for i in range(5)]
    assert source_spans == [(1, 3), (2, 3), (2, 3), (5, 6), (6, 7)]


def test_detects_full_email_address_with_accented_character():
    text = "Write to müller@docks.example . It is read daily."
    matches = [
        (text[span.start : span.end], span.disguised) for span in find_pii_spans(text)
    ]
    assert matches == [("müller@docks.example", True), ("ller@docks.example", False)]


@pytest.mark.parametrize("transducer", TRANSDUCERS)
def test_edits_are_sorted_and_non_overlapping(transducer):
    rng, n_bounds = random.Random(2), 0
    fragments = [
        *" @.-éİſ１\u0336",
        " @ ",
        " . ",
        " at ",
        " dot ",
        "[at]",
        "(.)",
        "&#64;",
        "&#00;",
    ]
    fragments += [
        "bo",
        "ly",
        "%40",
        " ÄT ",
        " punto ",
        "arobase",
        " point ",
        "fünf",
        "double ",
        "two",
    ]
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=30))
        bounds = [bound for edit in transducer(text) for bound in edit[:2]]
        assert [0, *bounds, len(text)] == sorted([0, *bounds, len(text)])
        n_bounds += len(bounds)
    assert n_bounds


@pytest.mark.parametrize(
    "unit",
    [
        *("a", "1", "a@", "@a.b", "1 ", "+1(", "one ", "a at dot ", "о"),
        *("two ", "é@", "b @ b . ", "-at-b-dot-b", " [at]"),
    ],
)
def test_long_repetitive_input_takes_linear_time(unit):
    start_time = time.process_time()
    find_pii_spans(unit * 50_000)
    assert time.process_time() - start_time < 5


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        "é ann@192.0.2.7, bo [dot] li@docks.example\n+1 202 555 0143.",
        *EDGE_CASE_TEXTS,
    ]
    redacted_df = redact_personal_data(create_documents_df(spark, texts))
    expected = ["é [EMAIL], [EMAIL]\n[PHONE].", *EDGE_CASE_TEXTS]
    assert column(redacted_df.orderBy("doc_id"), "text") == expected
    assert not any(column(find_personal_data(redacted_df), "spans"))


def test_report_lists_pii_spans_for_all_documents(spark, medium_data):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_data, "documents")}
    rows = personal_data_report(spark, medium_data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_pii_spans(texts[row.doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_TYPES]
        assert list(row[1:7]) == [
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        ]
