"""Reusable CSV file format definitions."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from spokehouse.schemas import CONTACTS, TEXT, TRIPS, columns


@dataclass(frozen=True)
class CsvFormat:
    """Schema and dialect of a CSV file format.

    Fields may be enclosed in ``quote``, which is escaped by doubling; a backslash is a literal
    character. Blank lines are ignored. Short records are padded with nulls and long ones are
    truncated; with ``strict_columns`` both count as errors. If ``line_end`` is unset, lines may end
    in LF, CRLF or CR. ``multi_line`` allows line breaks in quoted fields, but makes files
    non-splittable (one task per file) and limits each record to 20,480 fields.
    """

    schema: StructType
    delimiter: str = ","
    quote: str = '"'
    null_marker: str = ""
    header_lines: int = 0
    line_end: str | None = None
    multi_line: bool = False
    strict_columns: bool = False

    def __post_init__(self):
        if self.header_lines not in (0, 1):
            raise ValueError("A CSV file can have 0 or 1 header lines")
        if self.multi_line and self.strict_columns:
            raise ValueError("The fields of records that span lines cannot be counted")

    @property
    def text_schema(self) -> StructType:
        """All-string schema, used to distinguish field count mismatches from invalid values."""
        return columns(**dict.fromkeys(self.schema.names, TEXT))

    @property
    def reader_options(self) -> dict[str, str]:
        """Spark CSV reader options for this format."""
        return {
            "sep": self.delimiter,
            "quote": self.quote,
            "escape": self.quote,
            "nullValue": self.null_marker,
            "header": str(bool(self.header_lines)),
            "multiLine": str(self.multi_line),
            **({"lineSep": self.line_end} if self.line_end else {}),
        }


TRIP_CSV = CsvFormat(TRIPS)
CONTACT_CSV = CsvFormat(CONTACTS, header_lines=1)
