"""Strict CSV parsing of a `line` column with built-in expressions: comma-delimited, with quotes escaped by doubling."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    substr,
    transform,
    when,
)

# Possessive quantifiers never backtrack, so matching runs in linear time and cannot overflow the stack on long lines.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'"{_QUOTED_TEXT}"|[^",]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_OPEN_RECORD = rf'\A(?:(?:{_FIELD}),)*+"{_QUOTED_TEXT}\z'
_RECORD_MIDDLE = rf'\A{_QUOTED_TEXT}(?:",(?:(?:{_FIELD}),)*+"{_QUOTED_TEXT})?\z'
_RECORD_END = rf'\A{_QUOTED_TEXT}"(?:,(?:{_FIELD}))*+\r?\z'


def split_csv_fields(line: str = "line") -> Column:
    """Split a line into raw fields, preserving quotes. Return an empty array if the quoting is malformed."""
    return expr(f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {line} RLIKE r'{_RECORD}' THEN regexp_extract_all({line} || ',', r'({_FIELD}),')
             ELSE array() END
        """)


def unquoted(field: Column) -> Column:
    """Remove the enclosing quotes and unescape doubled quotes in a field from `split_csv_fields`."""
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_header_names() -> Column:
    """Parse the column names from a header line, ignoring any leading byte-order mark."""
    return transform(split_csv_fields("trim(LEADING '\ufeff' FROM line)"), unquoted)


def strip_carriage_return(line: str = "line") -> Column:
    """Remove the trailing carriage return left by splitting CRLF text on line feeds."""
    return regexp_replace(line, r"\r\z", "")


def opens_record() -> Column:
    """Check whether the line is a valid start of a multiline record, ending inside a quoted field."""
    return col("line").rlike(_OPEN_RECORD)


def continues_record() -> Column:
    """Check whether the line, assumed to start inside a quoted field, is a valid continuation that also ends in one."""
    return ~col("line").contains('"') | col("line").rlike(_RECORD_MIDDLE)


def closes_record() -> Column:
    """Check whether the line, assumed to start inside a quoted field, is a valid end of a multiline record."""
    return col("line").rlike(_RECORD_END)
