"""Rule-based reason codes and phrases that tell a reviewer why an invoice may be suspicious."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    expr,
    greatest,
    lit,
    split,
    transform,
    when,
)

from tallyhawk.functions.signals import is_high_amount
from tallyhawk.functions.text import strip_white_space

OUTLIER_DEVIATIONS = 3
FALLBACK_CODE = "combined"

# The Czech wording of each reason code.
CZECH_PHRASES: Mapping[str, str] = {
    "high_no_po": "vysoká částka bez PO",
    "round_sum": "podezřele kulatá částka",
    "off_day": "zaúčtováno o víkendu / svátku",
    "category_outlier": "částka mimo obvyklý rozsah kategorie",
    "new_vendor_high": "nový dodavatel s vysokou částkou",
    "combined": "kombinace signálů (viz feature attribution)",
}


def reason_codes() -> Column:
    """Return the codes of the rules matching a row's amount and features, or only the fallback code if none match."""
    return _matched_rule_labels({code: code for code in CZECH_PHRASES})


def reason_text(phrases: Mapping[str, str] = CZECH_PHRASES) -> Column:
    """Join the phrases for `reason_codes` with semicolons. Pass `phrases` to use another language."""
    return array_join(_matched_rule_labels(phrases), "; ")


def split_reasons(reason_col: str = "reason") -> Column:
    """Split semicolon-separated reasons into trimmed, non-empty strings. Null or blank input gives an empty array."""
    reasons = transform(split(coalesce(reason_col, lit("")), ";"), strip_white_space)
    return array_remove(reasons, "")


def _matched_rule_labels(labels: Mapping[str, str]) -> Column:
    rules = {
        "high_no_po": expr("missing_po = 1") & is_high_amount(),
        "round_sum": expr("round_sum_flag = 1"),
        "off_day": expr("is_weekend = 1 OR is_holiday = 1"),
        "category_outlier": expr(
            f"abs(amount_zscore_in_category) > {OUTLIER_DEVIATIONS}"
        ),
        "new_vendor_high": expr("vendor_frequency <= 1") & is_high_amount(),
    }
    empty_array = array()
    matched = concat(
        *(
            when(rule, array(lit(labels[code]))).otherwise(empty_array)
            for code, rule in rules.items()
        )
    )
    return when(greatest(*rules.values()), matched).otherwise(
        array(lit(labels[FALLBACK_CODE]))
    )
