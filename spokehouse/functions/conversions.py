"""Parsers that return null for invalid values, strict storage casts, and exact averages."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, raise_error, try_divide, when
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

from spokehouse.functions.columns import ColumnOrName, as_column
from spokehouse.schemas import NUMBER, TIME

_DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})? *\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d(\.\d+)?\z"
_DATE_OR_TIMESTAMP_PATTERN = _DATE_PATTERN + r"([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)?\z"


def parse_whole_number(text: Column, data_type: DataType = NUMBER) -> Column:
    """Parse a decimal string as an integer, rounding half away from zero."""
    return when(
        text.rlike(_DECIMAL_PATTERN), text.try_cast("decimal(38,0)").try_cast(data_type)
    )


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fraction]``, returning null for an invalid timestamp."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIME))


def parse_date_or_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time of day and no time zone."""
    return when(text.rlike(_DATE_OR_TIMESTAMP_PATTERN), text.try_cast(TIME))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a raw string field as the given type."""
    if isinstance(data_type, IntegralType):
        return parse_whole_number(text, data_type)
    if data_type == TIME:
        return parse_time(text)
    return text.try_cast(data_type)


def cast_for_storage(value: Column, source: DataType, target: DataType) -> Column:
    """Cast a value to a table column's type, failing the job if the cast is invalid.

    Casts to integral types round fractional values, which a plain cast would truncate.
    """
    if source == target:
        return value
    needs_rounding = isinstance(target, IntegralType) and isinstance(
        source, (FractionalType, StringType)
    )
    converted = (value.try_cast("decimal(38,0)") if needs_rounding else value).try_cast(
        target
    )
    error_msg = concat(
        lit(f"Cannot store as {target.simpleString()}: "), value.cast("string")
    )
    return when(value.isNotNull(), coalesce(converted, raise_error(error_msg)))


def exact_mean(total: ColumnOrName, count: ColumnOrName, scale: int = 2) -> Column:
    """Return ``total / count`` rounded half away from zero, or null if ``count`` is 0.

    The quotient keeps 19 decimal places, so only the final rounding affects the result.
    ``round(avg(x), 2)`` on decimals rounds twice and turns 99 / 20000 into 0.01.
    """
    operand_type = "decimal(19,0)"
    quotient = try_divide(
        as_column(total).cast(operand_type), as_column(count).cast(operand_type)
    )
    return quotient.cast(f"decimal(38,{scale})")
