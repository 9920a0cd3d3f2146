"""Build JSON objects from columns, and extract typed values from JSON with an unknown schema.

Paths look like ``$.trips[0].userDetails.userName`` and are case-sensitive. A missing path, a JSON
null and a type mismatch all return null.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    udf,
    when,
    xxhash64,
)

from spokehouse.functions.columns import ColumnOrName, as_column
from spokehouse.functions.conversions import parse_date_or_timestamp, parse_whole_number

# Maps each object key to a column or to the shape of a nested object.
Shape = Mapping[str, "ColumnOrName | Shape"]

JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def build_object(shape: Shape) -> Column:
    """Build a struct with the keys and nesting of ``shape``."""
    fields = (
        (build_object(value) if isinstance(value, Mapping) else as_column(value)).alias(
            key
        )
        for key, value in shape.items()
    )
    return struct(*fields)


def to_json_string(value: ColumnOrName) -> Column:
    """Serialize a struct or array to JSON, omitting null fields."""
    return to_json(value, JSON_OPTIONS)


def parse_json_variant(text: ColumnOrName) -> Column:
    """Parse exactly one JSON value into a variant; return null if invalid or over Spark's limits.

    Spark also rejects valid JSON with duplicate keys, excessive nesting, or a very long key,
    number or string. Callers must fall back to ``rewrite_json_in_python`` for rejected input.

    ``try_parse_json`` stops after the first value and ignores trailing content. To detect this,
    the text is wrapped in an array with its own hash appended as a sentinel. The sentinel is the
    second element only if the parser consumed the entire text as one value.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    # Bind the parsed value in a lambda so that both lookups share a single parse.
    return transform(
        array(wrapped),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            try_variant_get(pair, "$[0]", "variant"),
        ),
    )[0]


def rewrite_json_in_python(text: ColumnOrName, rewrite: Callable[[str], str]) -> Column:
    """Apply a ``json_tokens`` rewrite function in a Python UDF, returning null for invalid JSON."""

    def try_rewrite(raw_json: str | None) -> str | None:
        try:
            return rewrite(raw_json or "")
        except ValueError:
            return None

    return udf(try_rewrite, "string", useArrow=True)(text)


def extract_string(document: ColumnOrName, path: str) -> Column:
    """Extract the string at a path unchanged. Other value types are returned as JSON text."""
    return try_variant_get(document, path, "string")


def extract_integer(document: ColumnOrName, path: str) -> Column:
    """Extract a number or numeric string as an integer, rounding half away from zero."""
    return parse_whole_number(extract_string(document, path))


def extract_timestamp(document: ColumnOrName, path: str) -> Column:
    """Extract the date and optional time at a path as a timestamp without time zone."""
    return parse_date_or_timestamp(extract_string(document, path))


def extract_array(document: ColumnOrName, path: str) -> Column:
    """Extract the array at a path as an array of variants."""
    return try_variant_get(document, path, "array<variant>")
