"""Exact, linearly interpolated quantiles computed as ordinary aggregates over ranked rows.

Spark's built-in `percentile` buffers all of a group's values in one task. With ranks from
`ordering.add_running_aggregates`, a quantile needs only two conditional maxima, which aggregate in constant memory.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull, when

MAX_DENOMINATOR = 1_000_000


def as_fraction(proportion: float) -> Fraction:
    """Convert a proportion such as 0.97 to a `Fraction`, so that positions are computed without rounding error."""
    if not 0 <= proportion <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {proportion}")
    return Fraction(proportion).limit_denominator(MAX_DENOMINATOR)


@dataclass(frozen=True)
class RankedValues:
    """SQL expressions for a row's value, its first 0-based position in ascending order, and its group's size."""

    value: str
    position: str
    size: str

    def quantile(self, q: float) -> Column:
        """Return an aggregate for the value at position `q * (size - 1)`. It is null for a group without values."""
        lower_pos = _floor_position(q, self.size)
        return _interpolate(
            self._at(lower_pos),
            self._at(f"{lower_pos} + 1"),
            _weight(q, f"max({self.size})"),
        )

    def is_above(self, q: float) -> Column:
        """Return whether a row is strictly above the quantile, assuming one row per distinct value."""
        return expr(f"{self.position} > {_floor_position(q, self.size)}")

    def neighbours(self, q: float, prefix: str) -> list[Column]:
        """Return the per-group aggregates required by `leave_one_out_quantile(prefix, ...)`.

        With one value removed, the quantile is interpolated by `<prefix>_weight` between two of the three consecutive
        values `<prefix>_low`, `<prefix>_middle` and `<prefix>_high`. The weight is null if no values would remain.
        """
        lower_pos = _floor_position(q, f"{self.size} - 1")
        n_remaining = f"(max({self.size}) - 1)"
        return [
            expr(f"{self._at(lower_pos)} AS {prefix}_low"),
            expr(f"{self._at(f'{lower_pos} + 1')} AS {prefix}_middle"),
            expr(f"{self._at(f'{lower_pos} + 2')} AS {prefix}_high"),
            expr(
                f"if({n_remaining} > 0, {_weight(q, n_remaining)}, NULL) AS {prefix}_weight"
            ),
        ]

    def _at(self, position: str) -> str:
        return f"max(if({self.position} <= {position}, {self.value}, NULL))"


def leave_one_out_quantile(prefix: str, excluded: str) -> Column:
    """Compute a group's quantile from its `neighbours` columns with one value `excluded`. Null if no values remain.

    Removing a value shifts all later values down one position, so comparing it with each neighbour is enough.
    """
    lower = f"if({prefix}_low < {excluded}, {prefix}_low, {prefix}_middle)"
    upper = f"if({prefix}_middle < {excluded}, {prefix}_middle, {prefix}_high)"
    return when(
        isnotnull(f"{prefix}_weight"), _interpolate(lower, upper, f"{prefix}_weight")
    )


def _floor_position(q: float, size: str) -> str:
    """Return SQL for the integer part of `q * (size - 1)`."""
    fraction = as_fraction(q)
    return f"(({size} - 1) * {fraction.numerator} DIV {fraction.denominator})"


def _weight(q: float, size: str) -> str:
    """Return SQL for the fractional part of `q * (size - 1)`."""
    fraction = as_fraction(q)
    return f"(({size} - 1) * {fraction.numerator} % {fraction.denominator} / {fraction.denominator})"


def _interpolate(lower: str, upper: str, weight: str) -> Column:
    return expr(
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )
