"""Parse raw CSV invoice exports line by line, so that every malformed record can be located and quarantined.

Spark's CSV reader silently tolerates stray quotes and does not report line numbers, so lines are validated and split
with built-in expressions. Multiline records are supported only in a `HeaderedFolder`.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    assert_true,
    col,
    expr,
    format_string,
    get,
    greatest,
    inline,
    isnull,
    lit,
    regexp_replace,
    size,
    struct,
    when,
)

from tallyhawk.functions.csv_syntax import (
    parse_header_names,
    split_csv_fields,
    unquoted,
)
from tallyhawk.operators.sizing import repartition_if_small
from tallyhawk.schemas import INVOICE, INVOICE_FIELDS
from tallyhawk.sources.export_files import (
    IS_HEADER,
    ExportFolder,
    count_lines,
    add_line_numbers,
)
from tallyhawk.sources.headered_files import HeaderedFolder
from tallyhawk.sources.scratch import materialize

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null", "None")
LOCATION_COLUMNS = ("file_name", "line_no")
ACCEPTED_COLUMNS = (*LOCATION_COLUMNS, *INVOICE)
REJECTED_COLUMNS = (*LOCATION_COLUMNS, "line", "problem")

_TYPE_PATTERNS = {
    "double": r"\A-?\d++(\.\d++)?\z",
    "date": r"\A(?!0000)\d{4}-\d\d-\d\d\z",
    "int": r"\A[01]\z",
}
# Files read by header name may come from other tools, which write scientific notation and may use other label codes.
_TYPE_PATTERNS_BY_HEADER = {
    **_TYPE_PATTERNS,
    "double": r"\A-?\d++(\.\d++)?([eE][+-]?\d++)?\z",
    "int": r"\A-?\d++\z",
}
_TIME_SUFFIX_PATTERN = r"(?<=\d)[ T]\d\d:\d\d[\d:.Z+-]*\z"
_PROBLEM_BY_COLUMN = {
    "amount_czk": "amount",
    "issued_on": "date",
    "due_on": "date",
    "is_anomaly": "label",
}


def read_exports(
    spark: SparkSession, path: str, *, strict: bool = False, by_name: bool = False
) -> DataFrame:
    """Read the valid records of a CSV file or folder of CSV files. See `get_accepted_records`.

    Fields are read by position, so strict mode also fails on a header with different or reordered columns. With
    `by_name`, the files are read as a `HeaderedFolder`, and a file missing an invoice column raises an error.
    """
    lines_df = (HeaderedFolder if by_name else ExportFolder)(spark, path).read()
    parsed_df = materialize(parse_for_storage(lines_df))
    if by_name or strict:
        is_invalid = (
            size(missing_columns(parse_header_names())) > 0
            if by_name
            else ~is_standard_header()
        )
        _raise_on_invalid_headers(parsed_df.filter(IS_HEADER), is_invalid)
    return get_accepted_records(
        add_line_numbers(parsed_df, count_lines(parsed_df)).filter("is_record"),
        strict=strict,
    )


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Apply `parse_lines` to numbered lines, skipping each file's header and empty lines."""
    return parse_lines(
        repartition_if_small(lines_df, "line_no")
        .filter("line_no != 1 AND line != ''")
        .select(*LOCATION_COLUMNS, "line")
    )


def parse_for_storage(lines_df: DataFrame) -> DataFrame:
    """Apply `parse_lines` to all lines of `Exports`, add `is_record`, and null out the raw text of valid records."""
    is_record = expr(f"NOT ({IS_HEADER}) AND line != ''")
    parsed_df = parse_lines(
        repartition_if_small(lines_df, "position").withColumn("is_record", is_record)
    )
    return parsed_df.withColumn(
        "line", expr("if(is_record AND problem IS NULL, NULL, line)")
    ).drop("header")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each `line` into typed invoice columns and add its first `problem`, if any. Supports streaming DataFrames.

    The problem codes are "shape" (stray quotes, or neither 9 nor 11 fields), "id", "amount", "date" and "label". If the
    input has a `header` column, its names determine the number and order of the fields, and all records whose header
    is missing an invoice field get the problem code "header".
    """
    by_name = "header" in lines_df.columns
    null_tokens_sql = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    cast_failure_cases = " ".join(
        f"WHEN {name}_text IS NOT NULL AND {name} IS NULL THEN '{problem}'"
        for name, problem in _PROBLEM_BY_COLUMN.items()
    )
    valid_field_counts = (
        "size(header)" if by_name else f"{len(INVOICE_FIELDS)}, {len(INVOICE)}"
    )
    has_invalid_header = (
        size(missing_columns(col("header"))) > 0 if by_name else lit(False)
    )
    problem = f"""
        CASE WHEN is_refused THEN 'header'
             WHEN n_fields NOT IN ({valid_field_counts}) THEN 'shape'
             WHEN invoice_id IS NULL THEN 'id'
             {cast_failure_cases} END"""
    fields = {
        name: _get_field_by_name(name) if by_name else _get_field_by_position(i)
        for i, name in enumerate(INVOICE)
    }
    parsed_df = (
        lines_df.withColumn("fields", split_csv_fields())
        .withColumns(
            {"is_refused": has_invalid_header, "n_fields": size("fields"), **fields}
        )
        .withColumns(
            {
                f"{name}_text": expr(f"if({name} IN ({null_tokens_sql}), NULL, {name})")
                for name in INVOICE
            }
        )
        .withColumns(
            {
                name: _cast_if_valid(f"{name}_text", sql_type, by_name)
                for name, sql_type in INVOICE.items()
            }
        )
    )
    # The generator blocks predicate pushdown, so filtering the result does not parse each line a second time.
    return parsed_df.select(
        *lines_df.columns,
        inline(array(struct(*INVOICE, expr(problem).alias("problem")))),
    )


def get_accepted_records(records_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return valid records with their location. In strict mode, fail on a malformed record and report its location."""
    is_valid = isnull("problem")
    if strict:
        error_message = format_string(
            "unreadable record (%s) in %s, line %d", "problem", *LOCATION_COLUMNS
        )
        is_valid = assert_true(is_valid, error_message).isNull()
    return records_df.filter(is_valid).select(*ACCEPTED_COLUMNS)


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the raw text of malformed records with their location and problem code."""
    return records_df.filter("problem IS NOT NULL").select(*REJECTED_COLUMNS)


def missing_columns(header: Column) -> Column:
    """Return the invoice fields missing from a header. Label columns are optional."""
    return array_except(lit(list(INVOICE_FIELDS)), header)


def is_standard_header() -> Column:
    """Check whether `line` lists exactly the invoice columns in order, with or without the labels."""
    return array_join(parse_header_names(), ",").isin(
        ",".join(INVOICE), ",".join(INVOICE_FIELDS)
    )


def is_reordered_header() -> Column:
    """Check whether `line` lists any invoice column outside its expected position."""
    is_misplaced = (
        ~array_position(parse_header_names(), name).isin(0, position)
        for position, name in enumerate(INVOICE, 1)
    )
    return greatest(*is_misplaced)


def validate_header_order(headers_df: DataFrame) -> None:
    """Raise `ValueError` if any header line matches `is_reordered_header`."""
    _raise_on_invalid_headers(headers_df, is_reordered_header())


def _raise_on_invalid_headers(headers_df: DataFrame, is_invalid: Column) -> None:
    if (
        invalid_header := headers_df.filter(is_invalid)
        .select("file_name")
        .orderBy("file_name")
        .first()
    ):
        raise ValueError(
            f"the header of {invalid_header.file_name} does not name the invoice columns as expected"
        )


def _get_field_by_name(name: str) -> Column:
    field = _get_field_by_position(array_position("header", name).cast("int") - 1)
    return (
        regexp_replace(field, _TIME_SUFFIX_PATTERN, "")
        if INVOICE[name] == "date"
        else field
    )


def _get_field_by_position(position: int | Column) -> Column:
    return unquoted(get("fields", position))


def _cast_if_valid(text_column: str, sql_type: str, by_name: bool) -> Column:
    if sql_type == "string":
        return col(text_column)
    value = col(text_column).try_cast(sql_type)
    is_valid = col(text_column).rlike(
        (_TYPE_PATTERNS_BY_HEADER if by_name else _TYPE_PATTERNS)[sql_type]
    )
    if by_name and sql_type == "double":
        is_valid &= F.abs(value) < math.inf
    return when(is_valid, value)
