"""Grounding checks: an explanation must be one short paragraph and use only numbers found in its prompt.

Numbers are compared as strings of digits, so the check is exact for ids and amounts of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MAX_SENTENCES = 3

# Digits with optional space-separated thousands groups and an optional fraction after a decimal point or comma.
_NUMBER = r"\d++(?: \d{3}(?!\d))*+(?:[.,]\d++)?"
_SENTENCE_BREAK = r"[.!?]\p{IsWhite_Space}++\p{Lu}"


def check_grounding(
    explanation: str = "explanation", prompt: str = "user_message"
) -> Column:
    """Validate an explanation and return a struct of `n_numbers`, `unsupported`, `n_sentences` and `passes`.

    A number is supported if it equals a prompt number rounded half-up to the same number of decimal places. Signs and
    adjacent letters are ignored. Unsupported numbers are listed verbatim and in order, including duplicates.
    """
    # Bind values as lambda arguments to evaluate them once; a column used inside a lambda is recomputed per element.
    numbers = f"struct({_extract_numbers(explanation)} AS stated, {_extract_numbers(prompt)} AS known)"
    unmatched = "array_except(numbers.stated, numbers.known)"
    precisions = f"array_distinct(transform({unmatched}, stated -> {_count_decimal_places('stated')}))"
    rounded = f"flatten(transform({precisions}, n -> transform(numbers.known, known -> {_round_half_up('known', 'n')})))"
    matches_rounded = f"array_contains(rounded, {_round_half_up('stated', _count_decimal_places('stated'))})"
    is_unsupported = (
        f"stated -> NOT (array_contains(numbers.known, stated) OR {matches_rounded})"
    )
    metrics = f"""struct(
        size(numbers.stated) AS n_numbers,
        transform(array({rounded}), rounded -> filter(numbers.stated, {is_unsupported}))[0] AS unsupported,
        regexp_count({explanation}, r'{_SENTENCE_BREAK}') + 1 AS n_sentences)"""
    result = rf"""struct(
        found.n_numbers AS n_numbers, found.unsupported AS unsupported, found.n_sentences AS n_sentences,
        size(found.unsupported) = 0 AND found.n_sentences <= {MAX_SENTENCES} AND NOT contains({explanation}, '\n')
            AS passes)"""
    return expr(
        f"transform(transform(array({numbers}), numbers -> {metrics}), found -> {result})[0]"
    )


def _extract_numbers(text: str) -> str:
    return f"regexp_extract_all({text}, r'{_NUMBER}', 0)"


def _fraction_digits(number: str) -> str:
    return f"substr(trim(LEADING '0123456789 ' FROM {number}), 2)"


def _count_decimal_places(number: str) -> str:
    return f"length({_fraction_digits(number)})"


def _round_half_up(number: str, places: str) -> str:
    """Build SQL that rounds a numeric string half-up to a canonical form: "1 204,56" to 1 place gives "12046e-1"."""
    integer_part = f"substring_index(translate({number}, ', ', '.'), '.', 1)"
    digits = (
        f"concat('0', {integer_part}, rpad({_fraction_digits(number)}, {places}, '0'))"
    )
    rounded = f"if(substr({_fraction_digits(number)}, {places} + 1, 1) >= '5', {_increment_digits(digits)}, {digits})"
    return f"concat(trim(LEADING '0' FROM {rounded}), 'e-', string({places}))"


def _increment_digits(digits: str) -> str:
    """Build SQL that adds 1 to a digit string, carrying through trailing nines. The string must start with 0."""
    prefix_length = f"(length(trim(TRAILING '9' FROM {digits})) - 1)"
    incremented_suffix = (
        f"translate(substr({digits}, {prefix_length} + 1), '0123456789', '1234567890')"
    )
    return f"concat(substr({digits}, 1, {prefix_length}), {incremented_suffix})"
