"""Column expressions for parsing and formatting RFC 4180 CSV text.

``spark.read.csv`` reads files and ``from_csv`` parses one record with a known schema. Each CRM result is
an entire file in a single column value, with its own column order, so it is parsed with regexes instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+")++'
_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'


def split_csv_records(file_text: Column) -> Column:
    """Split CSV text into records, preserving line breaks inside quoted fields."""
    return regexp_extract_all(file_text, lit(_RECORD_PATTERN), 0)


def parse_csv_header(file_text: Column) -> Column:
    """Return the column names from the header row."""
    return transform(
        split_csv_fields(regexp_extract(file_text, _RECORD_PATTERN, 0)), unquoted
    )


def split_csv_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)


def unquoted(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def csv_line(*values: Column) -> Column:
    """Format values as a CSV record with minimal quoting. Nulls become empty fields."""

    def format_field(value: Column) -> Column:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike(r'[",\r\n]'), quoted).otherwise(
            coalesce(value, lit(""))
        )

    return concat_ws(",", *map(format_field, values))
