"""Numeric parsing and arithmetic helpers shared across features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A *[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"
_INTEGER_PATTERN = r"\A *([+-]?\d+)(\.0*)? *\z"


def parse_measure(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``nan``, ``12d`` and hex floats."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_whole_number(text: Column) -> Column:
    """Parse ``12`` or ``12.0`` as a bigint, or return null. Avoids doubles so that long ids do not lose precision."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")


def parse_whole_measure(text: Column) -> Column:
    """Parse an integer-valued number in any decimal notation, such as ``1e3``, as a bigint, or return null."""
    value = parse_measure(text)
    return F.coalesce(
        parse_whole_number(text),
        F.when(value == F.rint(value), value.try_cast("bigint")),
    )


def to_hundredths(value: Column) -> Column:
    """Round to two decimal places as NumPy does: scale, round half to even, and scale back.

    Adding 0.0 normalizes negative zero.
    """
    return F.rint(value * 100) / 100 + 0.0


def floor_divide(value: Column, divisor: int) -> Column:
    """Floor-divide by a positive divisor like Python's ``//``, using only integer arithmetic."""
    return F.call_function("div", value - F.pmod(value, divisor), F.lit(divisor))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null unless the denominator is positive."""
    return F.when(denominator > 0, numerator / denominator)


def signed_log(value: Column) -> Column:
    """Return ``sign(x) * ln(1 + |x|)``, which compresses heavy tails on both sides of zero. Null is treated as 0."""
    return F.coalesce(F.signum(value) * F.log1p(F.abs(value)), F.lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
