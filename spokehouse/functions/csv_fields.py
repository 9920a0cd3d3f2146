"""Split CSV lines into fields. Used for both files and tables of raw lines.

Spark's built-in parser fails on lines with too many fields, and ``from_csv`` truncates at U+FFFF.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    when,
)

from spokehouse.csv_format import CsvFormat

# Error column added when ``strict_columns`` is set, and its two error values.
COUNT_ERROR = "count_error"
TOO_FEW = "(too few fields)"
TOO_MANY = "(too many fields)"

_FIELDS_COLUMN = "_fields"


def with_csv_fields(df: DataFrame, line: Column, csv_format: CsvFormat) -> DataFrame:
    """Add the format's columns as strings. Fields with malformed quoting are kept as is."""
    names = csv_format.schema.names
    count = size(_FIELDS_COLUMN)
    fields = {
        name: _parse_field(get(_FIELDS_COLUMN, index), csv_format)
        for index, name in enumerate(names)
    }
    if csv_format.strict_columns:
        fields[COUNT_ERROR] = when(count < len(names), TOO_FEW).when(
            count > len(names), TOO_MANY
        )
    # Use explode to split each line once; with a plain projection, every filter would re-split it.
    split_df = df.withColumn(
        _FIELDS_COLUMN, explode(array(_split_raw_fields(line, csv_format)))
    )
    return split_df.withColumns(fields).drop(_FIELDS_COLUMN)


def _split_raw_fields(line: Column, csv_format: CsvFormat) -> Column:
    """Split a line, preserving quotes. Unquoted lines are split at most once per schema column."""
    quote = _escape_regex(csv_format.quote)
    delimiter = _escape_regex(csv_format.delimiter)
    pattern = f"(?s)({quote}(?:[^{quote}]++|{quote}{quote})*+{quote}|.*?){delimiter}"
    quoted = regexp_extract_all(concat(line, lit(csv_format.delimiter)), lit(pattern))
    unquoted = split(line, delimiter, len(csv_format.schema) + 1)
    return when(line.contains(csv_format.quote), quoted).otherwise(unquoted)


def _parse_field(field: Column, csv_format: CsvFormat) -> Column:
    quote = csv_format.quote
    null_marker = csv_format.null_marker
    unquoted = substr(field, lit(2), length(field) - 2)
    unescaped = replace(unquoted, lit(2 * quote), lit(quote))
    return (
        when(field.isin(null_marker, f"{quote}{null_marker}{quote}", ""), None)
        .when(
            field.startswith(quote) & field.endswith(quote) & (field != quote),
            unescaped,
        )
        .otherwise(field)
    )


def _escape_regex(text: str) -> str:
    """Return a regex that matches the text literally."""
    return "".join(char if char.isalnum() else f"\\{char}" for char in text)
