"""Locale-independent whitespace trimming and number formatting. All functions propagate nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, concat, expr, length, lit, repeat

# The characters that have the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_MAX_FRACTION_DIGITS = 325


def strip_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including line breaks and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def format_id(prefix: str, number: Column | str, min_digits: int = 1) -> Column:
    """Format a zero-padded id such as INV-000042. Numbers longer than `min_digits` are not truncated."""
    digits = (col(number) if isinstance(number, str) else number).cast("string")
    return concat(lit(prefix), repeat(lit("0"), min_digits - length(digits)), digits)


def format_fixed_decimals(number: str, places: int) -> Column:
    """Format a SQL expression's value to `places` decimal places, rounding half-even. Zero is unsigned."""
    return expr(
        f"replace(format_number(bround({number}, {places}) + 0D, {places}), ',', '')"
    )


def format_grouped_integer(number: str) -> Column:
    """Format a SQL expression's value as an integer, rounding half-even, with spaces as thousands separators."""
    return expr(f"replace(format_number(rint({number}) + 0D, 0), ',', ' ')")


def format_plain_decimal(number: str) -> Column:
    """Format a double as the shortest decimal that round-trips, without scientific notation: 250000.0, 0.00001."""
    as_string = f"cast({number} AS string)"
    expanded = rf"regexp_extract(format_string('%.{_MAX_FRACTION_DIGITS}f', {number}), r'^[^.]+\.(\d*[1-9]|0)', 0)"
    # From 1e16 up, the JVM may print more digits than needed, so try increasing precisions until one round-trips.
    candidates = [
        f"format_string('%.{precision}e', {number})" for precision in (14, 15, 16)
    ]
    large_value_cases = " ".join(
        f"WHEN cast({candidate} AS double) = {number} THEN {_expand_scientific_notation(candidate)}"
        for candidate in candidates
    )
    return expr(f"""
        CASE WHEN NOT contains({as_string}, 'E') THEN {as_string}
             WHEN abs({number}) < 1e16D THEN {expanded}
             WHEN {number} IS NULL THEN NULL
             {large_value_cases} END
        """)


def _expand_scientific_notation(scientific: str) -> str:
    digits = f"replace(substring_index({scientific}, 'e', 1), '.', '')"
    width = f"cast(substring_index({scientific}, 'e', -1) AS int) + instr({scientific}, '.') - 1"
    return f"rpad({digits}, {width}, '0') || '.0'"
