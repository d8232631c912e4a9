"""Decimal arithmetic for metrics that are rounded or compared.

Floating-point sums depend on task completion order, and floating-point division can fall on the wrong
side of a rounding tie. Prices and alerts depend on these metrics, so they stay decimals end to end.
Values that overflow the decimal type are tracked separately as doubles, so no value is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    col,
    lit,
    nullifzero,
    signum,
    try_divide,
    when,
    zeroifnull,
)

# Holds values below 10^12, leaving headroom to sum 10^8 maximum-size values.
DECIMAL_TYPE = "decimal(30,18)"
DECIMAL_SUM_TYPE = "decimal(38,18)"

# Leaves enough precision for Spark to multiply or divide without reducing the scale.
_OPERAND_TYPE = "decimal(32,18)"


@dataclass(frozen=True)
class ExactNumber:
    """A number held as a ``double`` and an ``exact`` decimal (null on overflow). Both are null for a missing value."""

    exact: Column
    double: Column

    @classmethod
    def of(cls, value: ExactNumber | Column | int) -> ExactNumber:
        """Create an instance from a number or numeric string, using its printed decimal representation."""
        if isinstance(value, ExactNumber):
            return value
        return cls(lit(value).try_cast(_OPERAND_TYPE), lit(value).try_cast("double"))

    @classmethod
    def summed(cls, name: str) -> ExactNumber:
        """Combine the two columns produced by :func:`partial_sum_aggregates` into a single sum."""
        decimal_sum = col(name)
        overflow_sum = col(f"{name}_excess")
        double = coalesce(
            overflow_sum + zeroifnull(decimal_sum), decimal_sum.cast("double")
        )
        return cls(
            when(overflow_sum.isNull(), decimal_sum.try_cast(_OPERAND_TYPE)), double
        )

    def __sub__(self, other: ExactNumber) -> ExactNumber:
        return ExactNumber(
            (self.exact - other.exact).try_cast(_OPERAND_TYPE),
            self.double - other.double,
        )

    def is_missing(self) -> Column:
        return self.double.isNull()

    def unless(self, condition: Column, other: ExactNumber | int) -> ExactNumber:
        """Return ``other`` where ``condition`` is true, and this value otherwise."""
        other = ExactNumber.of(other)
        pairs = (other.exact, self.exact), (other.double, self.double)
        return ExactNumber(
            *(
                when(condition, replacement).otherwise(original)
                for replacement, original in pairs
            )
        )

    def or_zero(self) -> ExactNumber:
        return self.unless(self.is_missing(), 0)

    def mean(self, count: Column) -> ExactNumber:
        """Divide this sum by ``count``. Equal fractions give equal results, so means are safe to compare and rank."""
        exact = try_divide(self.exact, count)
        return ExactNumber(
            exact, coalesce(exact.cast("double"), ratio(self.double, count))
        )


def partial_sum_aggregates(name: str, value: Column) -> dict[str, Column]:
    """Return two mergeable partial sums: one of the values that fit the decimal type, and one of the rest."""
    decimal_value = value.try_cast(DECIMAL_TYPE)
    return {
        name: F.sum(decimal_value),
        f"{name}_excess": F.sum(when(decimal_value.isNull(), value.try_cast("double"))),
    }


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def round_ratio(
    numerator: ExactNumber | Column,
    denominator: ExactNumber | Column | int,
    digits: int,
    *,
    half_even: bool,
    percent: bool = False,
) -> Column:
    """Round the exact quotient, optionally as a percentage, to ``digits`` places; return null on division by zero.

    Ties use HALF_EVEN if ``half_even`` is set and HALF_UP (away from zero) otherwise. Rounding is based on the
    division remainder to avoid double rounding. Operands that overflow the decimal type are divided as doubles.
    """
    numerator = ExactNumber.of(numerator)
    denominator = ExactNumber.of(denominator)
    scale_factor = 10**digits * (100 if percent else 1)
    dividend = F.abs(numerator.exact) * lit(scale_factor).cast("decimal(5,0)")
    divisor = nullifzero(F.abs(denominator.exact))
    integer_part = call_function("div", dividend, divisor)
    # Proxy for the fractional part: 0.25 if it is below one half, 0.5 on a tie and 0.75 if above.
    fraction_proxy = 0.5 + signum(dividend % divisor * 2 - divisor) / 4
    approx_quotient = ratio(numerator.double, denominator.double) * scale_factor
    proxy_quotient = when(
        F.abs(approx_quotient) < 1e15,
        (integer_part + fraction_proxy) * signum(approx_quotient),
    )
    scaled = coalesce(proxy_quotient, approx_quotient)
    return (bround(scaled) if half_even else F.round(scaled)) / 10**digits
