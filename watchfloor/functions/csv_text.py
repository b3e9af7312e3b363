"""Split CSV text into records and fields.

A field that starts with a quote may contain commas and line breaks, and escapes quotes by doubling them.
Anywhere else, a quote is a literal character. Both CSV readers follow these rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Maximum length of a field value in code points, followed by the parse error codes.
MAX_FIELD_LENGTH = 131_072
OVERSIZED_FIELD = "oversized_field"
BAD_QUOTE = "bad_quote"
UNCLOSED_QUOTE = "unclosed_quote"

# All quantifiers are possessive: matching never backtracks and uses no stack, regardless of field length.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_VALID_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")[^,]*+)'
_VALID_RECORD = rf"\A(?:{_VALID_FIELD},)*+{_VALID_FIELD}\r?\z"
_UNCLOSED_RECORD = rf'\A(?:{_VALID_FIELD},)*+"({_QUOTED_CONTENT})\z'


def first_record(text: Column) -> Column:
    """Return the first record of a file, or an empty string if there is none."""
    return regexp_extract(text, _RECORD, 0)


def split_records(text: Column) -> Column:
    """Split file contents into LF- or CRLF-delimited records, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_parse_error(
    record: Column, max_field_length: int = MAX_FIELD_LENGTH
) -> Column:
    """Return a record's first parse error, or null if it is valid.

    A record is invalid if a field value exceeds ``max_field_length`` code points, a closing quote is followed by
    neither a comma nor the end of the record, or a quote is left unclosed.
    """
    over_limit_quantifier = f"{{{max_field_length + 1}}}+"
    oversized_pattern = rf'(?:"(?:[^"]|""){over_limit_quantifier}|(?!")(?:[^,\r]|\r(?!\z)){over_limit_quantifier})'
    has_oversized_field = record.rlike(
        rf"\A(?:(?!{oversized_pattern}){_VALID_FIELD},)*+{oversized_pattern}"
    )
    quote_error = when(record.rlike(_UNCLOSED_RECORD), UNCLOSED_QUOTE).otherwise(
        BAD_QUOTE
    )
    has_quote_error = record.contains('"') & ~record.rlike(_VALID_RECORD)
    return when(
        (octet_length(record) > max_field_length) & has_oversized_field, OVERSIZED_FIELD
    ).when(has_quote_error, quote_error)


def as_quoted_continuation(line: Column) -> Column:
    """Prepend a quote so the line parses as the continuation of a multiline quoted field."""
    return concat(lit('"'), line)


def can_end_in_quotes(line: Column) -> Column:
    """Check whether a line opens a quoted field and leaves it unclosed, as a record's first or continuation line."""
    reopens_quote = (before_closing_quote(line) != line) & as_quoted_continuation(
        line
    ).rlike(_UNCLOSED_RECORD)
    return line.contains('"') & (line.rlike(_UNCLOSED_RECORD) | reopens_quote)


def unclosed_quote_content(record: Column) -> Column:
    """Return the text after a record's unclosed opening quote."""
    return regexp_extract(record, _UNCLOSED_RECORD, 1)


def before_closing_quote(quoted_text: Column) -> Column:
    """Return the content before the closing quote, for text that starts inside a quoted field."""
    return regexp_extract(quoted_text, rf"\A{_QUOTED_CONTENT}", 0)


def quoted_length(quoted_text: Column) -> Column:
    """Return the length of quoted content in code points, after unescaping doubled quotes."""
    return length(replace(quoted_text, lit('""'), lit('"')))


def strip_carriage_return(record: Column) -> Column:
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD}),"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)
