"""Column expressions that separate a message's original text from its quoted passages.

A line starting with ``>`` is quoted, and the number of markers gives its nesting depth. Lines
inside a closed code fence are never treated as quotes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    concat,
    get,
    isnotnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

_QUOTE_MARKER_PATTERN = r"[ \t]{0,3}>"
# Matches "On Monday, Ann wrote:" or its German, French or Spanish form directly before a quote.
_ATTRIBUTION_PATTERN = (
    r"(?=[^\n]{0,300}:[ \t]*+\n)[^\n]{0,300}?\b(?:wrote|writes|schrieb|a écrit|escribió)[^\n]*+"
    rf"\n(?:[ \t]*+\n)?(?={_QUOTE_MARKER_PATTERN})"
)
_QUOTED_LINE_PATTERN = rf"{_QUOTE_MARKER_PATTERN}[^\n]*+(?:\n[ \t\n]*\n|\n|\z)"
_CODE_FENCE_PATTERN = r"```[^\n]*+\n(?:(?!```)[^\n]*+\n)*+```[ \t]*+$"
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+|(?<=[。！？])|\n\s*\n"


def has_quote_marker(text: Column) -> Column:
    """Return whether any line of the text starts with a quote marker."""
    return text.contains(">") & text.rlike(rf"(?md)^{_QUOTE_MARKER_PATTERN}")


def strip_quoted_lines(text: Column) -> Column:
    """Remove quoted lines and their attributions. Texts without quote markers are unchanged."""
    normalised = _normalise_newlines(text)
    stripped = regexp_replace(
        normalised,
        rf"(?md)^(?:({_CODE_FENCE_PATTERN})|{_ATTRIBUTION_PATTERN}|{_QUOTED_LINE_PATTERN})",
        "$1",
    )
    return when(has_quote_marker(text), btrim(stripped, lit("\n"))).otherwise(text)


def extract_quoted_passages(text: Column) -> Column:
    """Group consecutive quoted lines of equal depth into (``depth``, ``text``) structs."""
    lines = split(
        regexp_replace(_normalise_newlines(text), rf"(?md)^{_CODE_FENCE_PATTERN}", ""),
        "\n",
    )

    def parse_line(line: Column) -> Column:
        quote_prefix = regexp_extract(line, rf"^{_QUOTE_MARKER_PATTERN}[ \t>]*", 0)
        return struct(
            regexp_count(quote_prefix, lit(">")).alias("depth"),
            substr(line, length(quote_prefix) + 1).alias("text"),
        )

    def group_passages(parsed_lines: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            def get_boundary_index(line: Column, index: Column) -> Column:
                adjacent_depth = get(parsed_lines, index + step)["depth"]
                return when(
                    (line["depth"] > 0) & ~adjacent_depth.eqNullSafe(line["depth"]),
                    index,
                )

            return F.filter(transform(parsed_lines, get_boundary_index), isnotnull)

        def build_passage(first: Column, last: Column) -> Column:
            passage_lines = F.slice(parsed_lines, first + 1, last - first + 1)["text"]
            depth = get(parsed_lines, first)["depth"]
            return struct(
                depth.alias("depth"), array_join(passage_lines, "\n").alias("text")
            )

        return zip_with(find_boundaries(-1), find_boundaries(1), build_passage)

    # Wrap the parsed lines in a one-element array so they are evaluated once, not at each use.
    passages = transform(array(transform(lines, parse_line)), group_passages)[0]
    return when(has_quote_marker(text), passages).otherwise(array())


def sentence_fingerprints(text: Column) -> Column:
    """Return a ``hash`` and ``weight`` for each sentence and each line fragment of a sentence.

    Segments are normalised to lowercase letters and digits, and the weight is the resulting length.
    A quote therefore still matches after being rewrapped or trimmed to some sentences or lines.
    """
    segments = concat(
        split(text, _SENTENCE_END_PATTERN), split(text, rf"{_SENTENCE_END_PATTERN}|\n")
    )
    normalised = transform(
        array_distinct(segments),
        lambda segment: lower(regexp_replace(segment, r"[^\pL\pN]+", "")),
    )
    return transform(
        array_remove(array_distinct(normalised), ""),
        lambda segment: struct(
            xxhash64(segment).alias("hash"), length(segment).alias("weight")
        ),
    )


def _normalise_newlines(text: Column) -> Column:
    return replace(text, lit("\r\n"), lit("\n"))
