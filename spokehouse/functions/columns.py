"""Small helpers for referencing and combining columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def exactly(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col(quote_identifier(name))


def quote_identifier(name: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_string_literal(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true. A null condition counts as false."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
