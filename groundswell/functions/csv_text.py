"""Parse records and fields from CSV text stored in a column.

Spark's CSV reader applies one header to all files and reads only from storage. Uploads each have
their own header and may be stored in a table, so they are parsed with regular expressions instead.
The patterns never backtrack: matching takes linear time and constant stack space for any field length.
"""

from codecs import BOM_UTF8

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    when,
)

_QUOTED = r'"[^"]*(?:""[^"]*)*+"?'
_UNQUOTED = r"[^,\r\n]*(?:\r(?!\n)[^,\r\n]*)*+"
_FIELD = f"(?>(?:{_QUOTED})?{_UNQUOTED})"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8 bytes, stripping the byte order mark and replacing invalid sequences with U+FFFD."""
    bom_length = len(BOM_UTF8)
    has_bom = substring(content, 1, bom_length) == lit(BOM_UTF8)
    payload = when(has_bom, substr(content, lit(bom_length + 1))).otherwise(content)
    return make_valid_utf8(payload.cast("string"))


def records(text: Column) -> Column:
    """Split CSV text into LF- or CRLF-delimited records, including the header and skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD})"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def field_value(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    is_quoted = field.startswith('"') & field.endswith('"')
    unquoted = substring(field, lit(2), length(field) - 2)
    return (
        when(field.isin("", '""'), None)
        .when(is_quoted, replace(unquoted, lit('""'), lit('"')))
        .otherwise(field)
    )


def quote_field(value: Column) -> Column:
    """Quote a value as a CSV field, escaping embedded quotes."""
    return concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
