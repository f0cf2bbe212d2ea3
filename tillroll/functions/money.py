"""Exact money arithmetic.

Money is decimal(10,2); sums stay exact decimals. Means and percentages are
rounded half up exactly once, in integer arithmetic, because Spark's decimal
``avg`` and ``/`` first round to a fixed scale and a second ``round`` can then
move the last digit (0.004999995 would become 0.01 instead of 0.00).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def money(col: Column | str, digits: int = 2) -> Column:
    """An exact decimal sum presented as decimal(38, digits)."""
    return F.col(col).cast(T.DecimalType(38, digits)) if isinstance(col, str) else col.cast(
        T.DecimalType(38, digits)
    )


def _unscaled(col: Column, scale: int) -> Column:
    """The integer col * 10**scale as decimal(38,0); col must have at most `scale` decimals."""
    widened = col.cast(T.DecimalType(38, scale))
    if scale:
        widened = widened * F.lit(Decimal(10**scale))
    return widened.cast(T.DecimalType(38, 0))


def round_ratio(
    num: Column, den: Column, digits: int, num_scale: int = 0, den_scale: int = 0
) -> Column:
    """num / den rounded half up (away from zero) to `digits`, exactly.

    `num_scale` and `den_scale` are the number of decimals the operands carry.
    NULL when either operand is NULL or the denominator is 0.
    """
    a = _unscaled(num, num_scale) * F.lit(Decimal(10 ** (den_scale + digits)))
    b = _unscaled(den, den_scale) * F.lit(Decimal(10**num_scale))
    a = a.cast(T.DecimalType(38, 0))
    b = b.cast(T.DecimalType(38, 0))
    # A zero denominator becomes NULL before dividing, so ANSI mode never raises.
    nonzero = F.when(b != 0, F.abs(b))
    quotient = F.call_function("div", F.lit(2) * F.abs(a) + nonzero, F.lit(2) * nonzero)
    signed = F.when((a < 0) != (b < 0), -quotient).otherwise(quotient)
    scaled = signed.cast(T.DecimalType(38, 0)) * F.lit(Decimal(1).scaleb(-digits))
    return scaled.cast(T.DecimalType(38, digits))


def mean_money(total: Column, count: Column, digits: int = 2) -> Column:
    """Mean of money values from their exact sum and count."""
    return round_ratio(total, count, digits, num_scale=2, den_scale=0)


def percent(num: Column, den: Column, digits: int = 1, scale: int = 2) -> Column:
    """100 * num / den rounded half up; both operands carry `scale` decimals."""
    return round_ratio(num * F.lit(100), den, digits, num_scale=scale, den_scale=scale)


def line_amount(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity * unit_price, exact; NULL when a factor is NULL."""
    return F.col(quantity).cast(T.DecimalType(20, 0)) * F.col(unit_price)


def round_ratio_sql(num: str, den: str, digits: int, num_scale: int = 0, den_scale: int = 0) -> str:
    """The same exact half-up ratio as SQL text (128-bit integers, ``//`` division)."""
    a = f"(CAST(({num}) * {10**num_scale} AS HUGEINT) * {10 ** (den_scale + digits)})"
    b = f"(CAST(({den}) * {10**den_scale} AS HUGEINT) * {10**num_scale})"
    q = f"((2 * abs({a}) + abs({b})) // (2 * abs(NULLIF({b}, 0))))"
    unit = f"CAST({Decimal(1).scaleb(-digits)} AS DECIMAL({digits + 1},{digits}))"
    return f"(CAST(CASE WHEN ({a} < 0) <> ({b} < 0) THEN -{q} ELSE {q} END AS DECIMAL(38,0)) * {unit})"
