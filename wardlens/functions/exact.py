"""Deterministic sums, ratios and rounding that do not depend on row order.

Floating-point sums vary in their last digits with partitioning, which can change a rounded value
or a KPI status. Money and temperatures are therefore summed as fixed-point integers, and each
metric is computed with a single division of two exact totals.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    nanvl,
    rint,
    signum,
    sqrt,
    try_divide,
    when,
)

from wardlens.functions.columns import ColumnOrName, as_column, null_to_zero

CENTS = 100
MAX_EXACT_CENTS = 2.0**53
# Thermometers report tenths of a degree; the extra precision covers values converted from Celsius.
TEMPERATURE_SCALE = 10_000

_MAX_SCALED_VALUE = 10**10
_LARGEST_FRACTIONAL = 2.0**52


def split_fixed_point(value: ColumnOrName, units: int) -> tuple[Column, Column]:
    """Split a number into a fixed-point integer scaled by ``units`` and a remainder (usually 0).

    A value large enough to risk overflowing the integer sum goes entirely into the remainder.
    """
    number = as_column(value)
    may_overflow = F.abs(number) >= _MAX_SCALED_VALUE / units
    scaled = when(may_overflow, 0).otherwise(rint(number * units).try_cast("long"))
    return scaled, number - scaled / units


@dataclass(frozen=True)
class PartialMean:
    """Partial aggregates for a mean, which can be stored and merged.

    The fixed-point part (``steps``) is summed exactly. Only the remainder (``rest``) is summed as
    doubles, and integer inputs have no remainder.
    """

    units: int
    count: Column
    steps: Column
    rest: Column | None = None

    @classmethod
    def of(cls, value: ColumnOrName, units: int = 1) -> PartialMean:
        """Build partial aggregates over the non-null values."""
        if units == 1:
            return cls(units, F.count(value), F.sum(value))
        return cls(units, F.count(value), *map(F.sum, split_fixed_point(value, units)))

    @classmethod
    def stored(
        cls, prefix: str, units: int = 1, read: Callable[[str], Column] = col
    ) -> PartialMean:
        """Load partial aggregates from :meth:`as_columns` output; ``read=F.sum`` merges rows."""
        return cls(units, *map(read, _partial_column_names(prefix, units)))

    def as_columns(self, prefix: str) -> dict[str, Column]:
        """Return the partial aggregates, keyed by column names that start with ``prefix``."""
        return dict(
            zip(
                _partial_column_names(prefix, self.units),
                (self.count, self.steps, self.rest),
            )
        )

    def mean(self) -> Column:
        """Return the unrounded mean, or null if there are no values."""
        return self._mean_times(1.0)

    def rounded_mean(self, places: int) -> Column:
        """Return the mean, rounded half away from zero."""
        scaled = self._mean_times(10.0**places)
        rounded = signum(scaled) * floor(F.abs(scaled) + 0.5) / 10**places + 0.0
        return when(F.abs(scaled) < _LARGEST_FRACTIONAL, rounded).otherwise(self.mean())

    def _mean_times(self, factor: float) -> Column:
        exact_part = try_divide(self.steps * factor, self.count * self.units)
        return (
            exact_part
            if self.rest is None
            else exact_part + try_divide(self.rest, self.count) * factor
        )


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a monetary amount to whole cents, mapping NaN to null.

    Cents are stored as doubles, which sum exactly up to ``MAX_EXACT_CENTS`` (about 90 trillion
    dollars). Larger totals can lose precision, but no amount is dropped and no sum overflows.
    """
    return nanvl(rint(as_column(amount) * CENTS) + 0.0, lit(None))


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate: return the exact sum of monetary amounts, or null if there are no values."""
    return F.sum(to_cents(amount)) / CENTS


def divide_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return null_to_zero(try_divide(numerator, denominator))


def exact_mean(value: ColumnOrName, units: int) -> Column:
    """Aggregate: return the unrounded mean, which is exact for multiples of ``1 / units``."""
    return PartialMean.of(value, units).mean()


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    """Divide two integers, rounding half away from zero; return null if the denominator is 0.

    Scaling before dividing turns every tie into ``k + 0.5``, which a double represents exactly.
    """
    scaled = try_divide(as_column(numerator) * float(10**places), denominator)
    return _round_to_integer(scaled) / 10**places


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 1
) -> Column:
    """Return the ratio of two integers as a rounded percentage, or null if the denominator is 0."""
    return rounded_ratio(as_column(numerator) * 100.0, denominator, places)


def rounded_mean(value: ColumnOrName, places: int, units: int = 1) -> Column:
    """Aggregate: return :func:`exact_mean`, rounded half away from zero."""
    return PartialMean.of(value, units).rounded_mean(places)


def sample_variance(
    count: Column, total: Column, sum_of_squares: Column, factor: float = 1.0
) -> Column:
    """Compute ``factor`` times the sample variance of integers from count, sum and sum of squares.

    The subtraction uses decimal arithmetic, so identical values give exactly 0. The result is null
    for a single value.
    """
    total = total.cast("decimal(19,0)")
    numerator = (
        count.cast("decimal(19,0)") * sum_of_squares.cast("decimal(38,0)")
        - total * total
    )
    return try_divide(
        numerator.cast("double") * factor, count.cast("double") * (count - 1)
    )


def rounded_stddev(value: ColumnOrName, places: int) -> Column:
    """Aggregate: return the sample standard deviation of integers, rounded half up."""
    long_value = as_column(value).cast("long")
    variance = sample_variance(
        F.count(long_value),
        F.sum(long_value),
        F.sum(long_value * long_value),
        100.0**places,
    )
    return _round_to_integer(sqrt(variance)) / 10**places


def _round_to_integer(value: Column) -> Column:
    rounded = signum(value) * floor(F.abs(value) + 0.5) + 0.0
    return when(F.abs(value) < _LARGEST_FRACTIONAL, rounded).otherwise(value)


def _partial_column_names(prefix: str, units: int) -> list[str]:
    return [
        f"{prefix}_{suffix}"
        for suffix in ("count", "steps", "rest")[: 2 if units == 1 else 3]
    ]
