"""Aggregation, ratio and formatting expressions that follow the reports' semantics.

Reports show a blank rather than 0 when no rows match. Blanks are represented as nulls, but unlike SQL nulls they
are treated as 0 when combined with a number.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    format_number,
    greatest,
    lit,
    nullif,
    try_divide,
    when,
)

from duebook.schemas import TOTAL


def total(amount: Column | str) -> Column:
    """Return the exact sum of a monetary column, or null if there are no values."""
    return F.sum(amount).cast(TOTAL)


def sum_where(condition: Column, amount: str) -> Column:
    return total(when(condition, col(amount)))


def count_where(condition: Column) -> Column:
    """Count the rows that match the condition, returning null instead of 0."""
    return F.sum(when(condition, 1))


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def clip_at_zero(value: Column | str) -> Column:
    return greatest(value, lit(0))


def null_safe_subtract(left: Column, right: Column) -> Column:
    """Return ``left - right``, treating a single null operand as 0. Return null if both are null."""
    return coalesce(left - right, left, -right).cast(TOTAL)


def format_currency(amount: Column | str) -> Column:
    """Format as whole currency units ('$12,345', '-$60'), rounding half away from zero. Null becomes ''."""
    rounded = F.round(amount, 0)
    prefix = when(rounded < 0, "-$").otherwise("$")
    return coalesce(concat(prefix, format_number(F.abs(rounded), 0)), lit(""))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if either operand is null or the denominator is 0."""
    # Adding 0.0 normalizes the -0.0 that a negative denominator can produce.
    return try_divide(numerator.cast("double"), denominator.cast("double")) + 0.0


@dataclass(frozen=True, eq=False)
class Ratio:
    """An exact ratio, stored as a numerator and denominator until it is displayed.

    Thresholds are compared by cross-multiplying decimals, so floating-point error never puts a rate of
    exactly 85% in the wrong band. An undefined ratio compares as 0.
    """

    numerator: Column
    denominator: Column

    @property
    def value(self) -> Column:
        return safe_divide(self.numerator, self.denominator)

    def at_least(self, threshold: str) -> Column:
        return self._excess_over(threshold) >= 0

    def above(self, threshold: str) -> Column:
        return self._excess_over(threshold) > 0

    def below(self, threshold: str) -> Column:
        return self._excess_over(threshold) < 0

    def percent(self) -> Column:
        """Return a non-negative ratio as an integer percentage, rounded half up, or null if undefined."""
        divisor = nullif(self.denominator * 2, lit(0))
        return call_function(
            "div", self.numerator * 200 + self.denominator, divisor
        ).cast("int")

    def _excess_over(self, threshold: str) -> Column:
        """Return a value with the same sign as ``ratio - threshold``."""
        threshold_col = lit(Decimal(threshold))
        diff = self.numerator - self.denominator * threshold_col
        return coalesce(
            when(self.denominator > 0, diff).when(self.denominator < 0, -diff),
            -threshold_col,
        )
