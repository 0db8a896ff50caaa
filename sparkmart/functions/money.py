"""Exact money arithmetic.

Amounts arrive as doubles. They are taken rounded half-up to cents as decimals, and
every sum, mean and ratio is computed on those decimals, so results depend neither on
floating-point noise nor on the order in which rows are added. Results are returned
as doubles rounded half-up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"
_INT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A double amount as a cents-exact decimal, rounded half-up. NaN, infinities and
    out-of-range values become null instead of failing the query."""
    return _col(c).try_cast(MONEY)


def money_double(c: Column) -> Column:
    """A decimal amount rounded half-up to cents, as a double."""
    return F.round(c, 2).cast("double")


def net_revenue(qty: Column | str, price: Column | str, pct: Column | str) -> Column:
    """Quantity x unit price less the percent discount, rounded half-up to cents, as a
    decimal. Null when any input is null (a null discount gives null revenue)."""
    q = _col(qty).cast("decimal(10,0)")
    keep = F.lit(100).cast("decimal(3,0)") - _col(pct).cast("decimal(11,0)")
    return F.round(q * money(price) * keep * F.lit("0.01").cast("decimal(2,2)"), 2)


def revenue_mismatch(source: Column | str, computed: Column, tolerance: str = "0.01") -> Column:
    """True when the till amount differs from the recomputed one by more than the
    tolerance (exactly one cent is not a mismatch); null when either is missing."""
    return F.abs(money(source) - computed) > F.lit(tolerance).cast("decimal(4,2)")


def _int_quotient(a: Column, b: Column) -> Column:
    """Integer quotient of two non-negative integer-valued decimals. The remainder is
    taken first, so the division itself is exact."""
    return ((a - a % b) / b).cast(_INT)


def ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half-up (away from zero) to ``places`` decimals, exactly,
    as a decimal. ``num`` and ``den`` must be integer-valued. Null when ``den`` is
    null or zero."""
    a = num.cast(_INT) * F.lit(10 ** places).cast(_INT)
    b = den.cast(_INT)
    two = F.lit(2).cast("decimal(1,0)")
    q = _int_quotient(two * F.abs(a) + F.abs(b), two * F.abs(b))
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q)
    unit = F.lit(f"{10.0 ** -places:.{places}f}").cast(f"decimal({places + 1},{places})")
    return F.when(b != 0, signed * unit)


def exact_mean(total: Column, n: Column, places: int = 2, scale: int = 2) -> Column:
    """Mean of ``n`` values whose exact sum ``total`` has ``scale`` decimals, rounded
    half-up to ``places``, as a double. Null when ``n`` is 0."""
    factor = F.lit(10 ** scale).cast(_INT)
    return ratio_half_up(total * factor, n * factor, places).cast("double")
