"""Parsing for CSV content stored in a string column.

``from_csv`` parses one record with a fixed schema, but a source file has many records and its own
header. Fields are comma-delimited. A field that starts with a double quote extends to its closing
quote and may contain commas, line breaks and doubled quotes. Records end in LF or CRLF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching to linear time and constant stack space on long input.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = r"(?:\A\uFEFF)?+"
_NEXT_RECORD = rf"\G{_BYTE_ORDER_MARK}(?:\r?\n)*+(?!\z)({_RECORD})(?:\r?\n|\z)"


def split_csv_records(text: Column) -> Column:
    """Split CSV text into complete records, header first, skipping blank lines and any BOM."""
    return regexp_extract_all(text, lit(_NEXT_RECORD), 1)


def parse_csv_header(text: Column) -> Column:
    """Parse only the header and return its column names, or null if it is missing or incomplete."""
    header = regexp_extract(text, rf"\A{_NEXT_RECORD}", 1)
    return when(header != "", csv_fields(header))


def csv_fields(record: Column) -> Column:
    """Split a CSV record into fields and unquote them."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    split_fields = split(record, ",")
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split_fields
    )


def is_single_record(text: Column, max_fields: int | None = None) -> Column:
    """Check that the text is one record with no unclosed quotes and at most ``max_fields`` fields."""
    quantifier = "*" if max_fields is None else f"{{0,{max_fields - 1}}}"
    return text.rlike(rf"\A{_FIELD}(?:,{_FIELD}){quantifier}+\z")


def ends_inside_quotes(text: Column) -> Column:
    """Check whether the text ends inside a quoted field, which may indicate a truncated file."""
    return ~text.rlike(rf"\A{_BYTE_ORDER_MARK}{_RECORD}(?:\r?\n{_RECORD})*+\z")


def _unquote(field: Column) -> Column:
    """Unquote and unescape a field, preserving any text after the closing quote."""
    quoted_pattern = rf'\A"({_INSIDE_QUOTES})"'
    unescaped = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_replace(field, quoted_pattern, ""))
    return when(field.startswith('"'), unquoted).otherwise(field)
