"""Money and quantity expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Brazilian amount after its thousands dots are removed and the comma is made a
# decimal point: optional sign, digits, optional fraction.
_PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def parse_br_amount(col: Column | str, precision: int = 38, scale: int = 4) -> Column:
    """Parse text such as ``1.234,56`` into a decimal; NULL when it does not parse.

    Every '.' is removed and ',' becomes '.', then the whole (trimmed) text must be
    a plain number: ``'1.234,56'`` -> 1234.56, ``'10,5'`` -> 10.5, ``'1.5'`` -> 15;
    ``'abc'``, ``''``, ``'12,3,4'``, ``'R$ 10,00'`` and NULL give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    plain = F.replace(F.replace(F.trim(c), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    valid = plain.rlike(_PLAIN_NUMBER)
    return F.when(valid, plain.try_cast(f"decimal({precision},{scale})"))


def round_half_up(col: Column, scale: int) -> Column:
    """Decimal rounding with halves away from zero (Spark's ``round``)."""
    return F.round(col, scale)


def rounded_ratio(total: Column, divisor: Column, scale: int) -> Column:
    """``total / divisor`` rounded to ``scale`` places, halves away from zero, computed exactly.

    Decimal division in Spark first rounds the quotient to a fixed scale (6 places
    once precision runs out), so rounding that again can move a value such as
    4733.9349999 up to 4733.94. Instead the rounded value is an integral
    quotient: units = floor((2 |t| 10^scale + |d|) / (2 |d|)), where the floor is
    taken exactly as (n - pmod(n, m)) / m. NULL when the divisor is 0 or NULL.
    """
    factor = 10 ** scale
    t, d = F.abs(total), F.abs(divisor)
    n = t * F.lit(2 * factor) + d
    m = d * F.lit(2)
    units = F.try_divide(n - F.pmod(n, m), m)
    sign = F.when((total < 0) != (divisor < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (sign * units.cast("decimal(38,0)")) / F.lit(factor)
    return F.when(divisor.isNotNull() & (divisor != F.lit(0)) & total.isNotNull(),
                  value.cast(f"decimal(38,{max(scale, 4)})"))


def safe_ratio(total: Column, divisor: Column, scale: int, default=None) -> Column:
    """``round(total / divisor, scale)`` exactly; ``default`` when the divisor is 0 or NULL."""
    ok = divisor.isNotNull() & (divisor != F.lit(0))
    return F.when(ok, rounded_ratio(total, divisor, scale)).otherwise(F.lit(default))
