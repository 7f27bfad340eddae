"""Risk signals computed from a single invoice. Nulls never trigger a flag, except for a missing purchase order."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr, greatest, lit, log1p

from tallyhawk.functions.holidays import HOLIDAYS_2025

HIGH_AMOUNT_CZK = 100_000
ROUND_SUM_CZK = 10_000


def log_amount() -> Column:
    """Return ln(1 + amount), or null where it is undefined."""
    return log1p("amount_czk")


def days_to_due() -> Column:
    """Return the payment term in days, which is negative if the due date precedes the issue date."""
    return datediff("due_on", "issued_on")


def issue_day_name() -> Column:
    """Return the full English weekday name of the issue date."""
    day_names = (
        "'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'"
    )
    return expr(f"elt(weekday(issued_on) + 1, {day_names})")


def issued_on_weekend() -> Column:
    """Check whether the invoice was issued on a Saturday or Sunday."""
    return expr("coalesce(weekday(issued_on) >= 5, false)")


def issued_on_holiday(holidays: Collection[date] = HOLIDAYS_2025) -> Column:
    """Check whether the invoice was issued on one of the given holidays."""
    if not holidays:
        return lit(False)
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in holidays)
    return expr(f"coalesce(issued_on IN ({date_literals}), false)")


def lacks_order() -> Column:
    """Check whether the purchase order number is null or empty. Whitespace and placeholders count as present."""
    return expr("coalesce(po_number, '') = ''")


def is_high_amount(threshold: float = HIGH_AMOUNT_CZK) -> Column:
    """Check whether the amount exceeds the threshold."""
    return expr(f"coalesce(amount_czk > {float(threshold)}D, false)")


def is_round_multiple() -> Column:
    """Check whether the amount is an exact multiple of 10,000, including zero and negative multiples (credit notes)."""
    return expr(f"coalesce(amount_czk % {ROUND_SUM_CZK} = 0, false)")


def is_round_sum(*, to_the_cent: bool) -> Column:
    """Check whether the amount is at least 10,000 and a multiple of it, either exactly or after rounding to cents."""
    remainder = f"amount_czk % {ROUND_SUM_CZK}"
    is_multiple = (
        f"least({remainder}, {ROUND_SUM_CZK} - {remainder}) < 0.005D"
        if to_the_cent
        else f"{remainder} = 0"
    )
    return expr(f"coalesce(amount_czk >= {ROUND_SUM_CZK} AND {is_multiple}, false)")


def red_flags() -> dict[str, Column]:
    """Return the three heuristic rules that flag an invoice without a model, keyed by name."""
    return {
        "high_no_po": lacks_order() & is_high_amount(),
        "round_sum": is_round_multiple(),
        "weekend": issued_on_weekend(),
    }


def has_red_flag() -> Column:
    """Check whether any rule in `red_flags` matches."""
    return greatest(*red_flags().values())
