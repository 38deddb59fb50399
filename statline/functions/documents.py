"""Helpers for JSON and CSV documents stored in a string column."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    concat,
    from_json,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# A field is quoted only if its first character is a quote.
_CSV_FIELD = r'(?:"(?:[^"]+|"")*+")?+(?:[^,\r\n]+|\r(?!\n))*+'
_CSV_RECORD = rf"({_CSV_FIELD}(?:,{_CSV_FIELD})*+)(?:\r?\n|\z)"


def parse_json(text: Column, ddl: str) -> Column:
    """Strictly parse JSON with the given DDL schema, returning null if it is malformed.

    Plain `from_json` returns partial results for truncated documents and ignores trailing
    content. Wrapping the text in an outer object makes both cases detectable.
    """
    wrapped = concat(lit('{"document":'), text, lit(',"closed":true}'))
    parsed = from_json(
        wrapped, f"document {ddl}, closed boolean, broken string", _STRICT_JSON
    )
    valid = F.filter(
        array(parsed), lambda outer: outer["closed"] & outer["broken"].isNull()
    )
    return get(valid, 0)["document"]


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, preserving quoted line breaks and skipping blank lines."""
    return array_remove(regexp_extract_all(text, lit(_CSV_RECORD), 1), "")


def has_csv_field_count(record: Column, num_fields: int) -> Column:
    """Check whether a record has exactly `num_fields` fields."""
    return record.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{num_fields - 1}}}\z")


def csv_fields(record: Column) -> Column:
    """Split a record into any number of unquoted fields. Empty fields become null."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_CSV_FIELD}),"), 1)
    return transform(fields, lambda field: nullif(_unquote(field), lit("")))


def csv_record(fields: Column) -> Column:
    """Serialize an array of strings as a CSV record; the inverse of `csv_fields`."""
    return array_join(transform(fields, _quote), ",", "")


def _unquote(field: Column) -> Column:
    inner = regexp_replace(field, r'\A"|"\z', "")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _quote(field: Column) -> Column:
    quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(field.rlike('[,"\r\n]'), quoted).otherwise(field)
