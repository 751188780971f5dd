"""Exact money arithmetic.

Amounts arrive as doubles holding two-decimal values.  Sums are taken on
``DECIMAL(24,6)`` so that they are exact and do not depend on how rows are
partitioned; means and ratios divide exact sums as doubles; results are
rounded half away from zero after passing through ``DECIMAL(38,9)``, which
absorbs binary noise such as ``1.00499999...`` for 1.005.

Decimals of this size are slow, so rows for which whole hundredths in a long
give the same result take that way, and only the others become decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT = T.DecimalType(24, 6)
TOTAL = T.DecimalType(34, 6)
ROUNDING = T.DecimalType(38, 9)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """The value as an exact decimal; null for NaN or infinity, an error if it is too large."""
    return F.when(F.abs(_col(c)) < F.lit(float("inf")), _col(c)).cast(EXACT)


def rounded(c: Column | str, places: int = 2) -> Column:
    """Round half away from zero to ``places`` decimals and return a double."""
    return F.round(_col(c).try_cast(ROUNDING), places).cast(T.DoubleType())


def _hundredths(c: Column | str) -> Column:
    """The value as a whole number of hundredths; null if it is none, or not below ten million."""
    value = _col(c).cast(T.DoubleType())
    number = F.rint(value * 100)
    return F.when((F.abs(value) < F.lit(1e7)) & (number / 100 == value), number.cast(T.LongType()))


def exact_sum(c: Column | str, less: Column | str | None = None) -> Column:
    """Exact sum of an amount column, or of what is left of it after ``less`` (null when every value is null)."""
    number = _hundredths(c) if less is None else _hundredths(c) - _hundredths(less)
    amount = exact(c) if less is None else exact(c) - exact(less)
    whole = (F.sum(number).cast(T.DecimalType(28, 2)) * F.lit(Decimal("0.01"))).cast(TOTAL)
    others = F.sum(F.when(number.isNull(), amount)).cast(TOTAL)
    return F.coalesce((whole + others).cast(TOTAL), whole, others)


def as_double(c: Column | str) -> Column:
    return _col(c).cast(T.DoubleType())


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as doubles; null for a zero or null denominator."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def mean(c: Column | str) -> Column:
    """Mean of the values that the exact sum holds."""
    held = _hundredths(c).isNotNull() | exact(c).isNotNull()
    return ratio(exact_sum(c), F.count_if(held))


def percent(part: Column | str, whole: Column | str) -> Column:
    """part * 100 / whole as a double; null when whole is zero or null."""
    return F.try_multiply(ratio(part, whole), F.lit(100.0))


def row_profit(total: Column | str = "total_sale", cogs: Column | str = "cogs") -> Column:
    """Profit of one row: total minus cost; may be negative."""
    return _col(total) - _col(cogs)


def row_margin(total: Column | str = "total_sale", cogs: Column | str = "cogs") -> Column:
    """Margin of one row in percent, rounded to 2 places; 0 for a zero total, null for a null one."""
    t, c = _col(total), _col(cogs)
    margin = F.try_multiply(F.try_divide(t - c, t), F.lit(100.0))
    # Only next to a tie can the way of rounding matter.
    apart = F.abs(F.pmod(margin * 100, F.lit(1.0)) - 0.5) > F.lit(1e-6)
    return (
        F.when(t.isNull(), F.lit(None).cast(T.DoubleType()))
        .when(t == 0, F.lit(0.0))
        .when((F.abs(margin) < F.lit(1e6)) & apart, F.floor(margin * 100 + 0.5) / 100)
        .otherwise(rounded(margin, 2))
    )
