"""Czech public holiday calendars. A model uses the same calendar for training and scoring."""

from datetime import date, timedelta

# The default calendar: the Czech public holidays of 2025.
HOLIDAYS_2025 = (
    date(2025, 1, 1),
    date(2025, 4, 18),
    date(2025, 4, 21),
    date(2025, 5, 1),
    date(2025, 5, 8),
    date(2025, 7, 5),
    date(2025, 7, 6),
    date(2025, 9, 28),
    date(2025, 10, 28),
    date(2025, 11, 17),
    date(2025, 12, 24),
    date(2025, 12, 25),
    date(2025, 12, 26),
)

# The public holidays that fall on the same month and day every year.
FIXED_HOLIDAYS = (
    (1, 1),
    (5, 1),
    (5, 8),
    (7, 5),
    (7, 6),
    (9, 28),
    (10, 28),
    (11, 17),
    (12, 24),
    (12, 25),
    (12, 26),
)
GOOD_FRIDAY_SINCE = 2016


def czech_holidays(*years: int) -> tuple[date, ...]:
    """Return the sorted public holidays for the given years: fixed dates, Good Friday and Easter Monday."""
    holidays = {
        date(year, month, day) for year in years for month, day in FIXED_HOLIDAYS
    }
    holidays |= {easter_sunday(year) + timedelta(days=1) for year in years}
    holidays |= {
        easter_sunday(year) - timedelta(days=2)
        for year in years
        if year >= GOOD_FRIDAY_SINCE
    }
    return tuple(sorted(holidays))


def easter_sunday(year: int) -> date:
    """Compute the date of Easter Sunday in the Gregorian calendar using Gauss's algorithm."""
    century, lunar_year = year // 100, year % 19
    lunar_shift = 15 + (3 * century + 3) // 4 - (8 * century + 13) // 25
    days_to_full_moon = (19 * lunar_year + lunar_shift) % 30
    full_moon = date(year, 3, 21) + timedelta(
        days=days_to_full_moon - (days_to_full_moon + lunar_year // 11) // 29
    )
    return full_moon + timedelta(days=7 - full_moon.isoweekday() % 7)
