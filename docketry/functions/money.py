"""Exact arithmetic on amounts that are published as doubles.

Floating-point sums depend on the order of addition, so a difference of exactly one dollar could be flagged in one
run and pass in the next. Reports therefore add, compare and round in decimal, then cast back to double at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_DECIMAL_TYPE = "decimal(30, 9)"
TOTAL_DECIMAL_TYPE = "decimal(37, 9)"


@dataclass(frozen=True)
class Amount:
    """A decimal plus an `excess` double for values the decimal cannot represent. Both are null for a null amount.

    This lets misread values of 22 or more digits, infinities and NaN propagate into sums and fail the relevant checks.
    """

    decimal: Column
    excess: Column

    @classmethod
    def stored(cls, struct_col: Column | str) -> Amount:
        """Read an amount from a struct column created by `pair` or `alias`."""
        struct_col = F.col(struct_col) if isinstance(struct_col, str) else struct_col
        return cls(struct_col["decimal"], struct_col["excess"])

    def pair(self) -> Column:
        return F.struct(
            self.decimal.cast(TOTAL_DECIMAL_TYPE).alias("decimal"),
            self.excess.alias("excess"),
        )

    def alias(self, name: str) -> Column:
        return self.pair().alias(name)

    def __add__(self, other: Amount) -> Amount:
        return Amount(self.decimal + other.decimal, self.excess + other.excess)

    def __sub__(self, other: Amount) -> Amount:
        return Amount(self.decimal - other.decimal, self.excess - other.excess)

    def __mul__(self, factor: Column) -> Amount:
        return Amount(self.decimal * factor, self.excess * factor)

    def sum(self) -> Amount:
        """Return the aggregate sum of the non-null amounts."""
        return Amount(F.sum(self.decimal), F.sum(self.excess))

    def or_zero(self) -> Amount:
        return Amount(or_zero(self.decimal), or_zero(self.excess))

    def exceeds(self, tolerance: float) -> Column:
        """Return whether the absolute amount is strictly greater than `tolerance`."""
        decimal_exceeds = F.abs(self.decimal) > F.lit(tolerance).cast(
            AMOUNT_DECIMAL_TYPE
        )
        return F.when(self.excess == 0, decimal_exceeds).otherwise(
            F.abs(self.double()) > tolerance
        )

    def double(self) -> Column:
        return self.decimal.cast("double") + self.excess

    def rounded(self, scale: int = 2) -> Column:
        """Round half away from zero and return a double."""
        return Amount(F.round(self.decimal, scale), self.excess).double()


def exact(number: Column | str) -> Amount:
    """Convert a double or numeric string column to an `Amount`."""
    number = F.col(number) if isinstance(number, str) else number
    decimal = number.try_cast(AMOUNT_DECIMAL_TYPE)
    excess = F.when(decimal.isNull(), number.try_cast("double")).otherwise(0.0)
    return Amount(F.coalesce(decimal, F.when(number.isNotNull(), 0)), excess)


def exact_sum(number: Column | str) -> Amount:
    """Return the aggregate sum of the non-null numbers, or null if there are none."""
    return exact(number).sum()


def array_sum(numbers: Column) -> Column:
    """Sum an array's non-null numbers into an `Amount.pair`. The amount is null if there are none."""

    def add(acc: Column, number: Column) -> Column:
        return (Amount.stored(acc).or_zero() + exact(number)).pair()

    return F.aggregate(F.array_compact(numbers), exact(F.lit(None)).pair(), add)


def or_zero(number: Column | str) -> Column:
    return F.coalesce(number, F.lit(0))


def ratio(numerator: Amount, denominator: Amount) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.double(), denominator.double())


def total_matches_condition(
    total_col: str,
    add_cols: Sequence[str],
    subtract_cols: Sequence[str] = (),
    tolerance: float = 1,
) -> str:
    """Build a SQL condition checking that `add_cols` minus `subtract_cols` equals `total_col` within `tolerance`.

    Uses decimal arithmetic, falling back to double if a value overflows the decimal type or is not a number.
    """

    def build_condition(data_type: str) -> str:
        added_sql = " + ".join(f"try_cast({name} AS {data_type})" for name in add_cols)
        subtracted_sql = " - ".join(
            f"try_cast({name} AS {data_type})" for name in (*subtract_cols, total_col)
        )
        return f"abs({added_sql} - {subtracted_sql}) <= {tolerance}"

    return (
        f"coalesce({build_condition(AMOUNT_DECIMAL_TYPE)}, {build_condition('double')})"
    )
