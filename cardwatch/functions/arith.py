"""Exact rounding of ratios and money.

Reports round half away from zero on the exact value. Doubles cannot
hold 175.955 exactly, so counts are rounded with integer arithmetic and
money is summed and averaged as decimals; only an amount that no decimal
holds (infinite, or 1e28 and more) makes a result fall back to doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,10)"


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


BIG = "decimal(38,0)"


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative whole decimals."""
    return ((a - F.pmod(a, b)) / b).cast(BIG)


def ratio_half_up(part, whole, places: int, scale: int = 1) -> Column:
    """``scale * part / whole`` rounded half away from zero to ``places``.

    ``part`` and ``whole`` are whole-number columns (counts, sums of
    counts); the arithmetic is done in 38-digit decimals so large products
    such as positives x negatives do not overflow. NULL when ``whole`` is 0
    or NULL.
    """
    p, w = _as_column(part).cast(BIG), _as_column(whole).cast(BIG)
    unit = 10 ** places
    num = F.abs(p) * F.lit(2 * scale * unit).cast(BIG) + w
    q = _floor_div(num, F.lit(2).cast(BIG) * w)
    return F.when(w > 0, (F.signum(p) * q.cast("double")) / F.lit(float(unit)))


def percent(part, whole, places: int) -> Column:
    """100 * part / whole, exactly rounded; NULL when whole is 0."""
    return ratio_half_up(part, whole, places, scale=100)


def _exact_or_double(c: Column, exact: Column, as_double: Column, places: int) -> Column:
    """The decimal result if every amount fits a decimal, else the rounded double one."""
    all_fit = F.count(c.try_cast(MONEY)) == F.count(c)
    return F.when(all_fit, F.coalesce(exact, F.round(as_double, places))).otherwise(F.round(as_double, places))


def money_sum(c, places: int = 2) -> Column:
    """Aggregate: exact decimal sum rounded to ``places``; infinite if any
    amount is."""
    c = _as_column(c)
    as_double = F.sum(c)
    exact = F.round(F.try_sum(c.try_cast(MONEY)), places).cast("double")
    return _exact_or_double(c, exact, as_double, places)


def money_avg(c, places: int = 2) -> Column:
    """Aggregate: exact decimal mean rounded to ``places``; NULL over no
    rows; infinite if any amount is."""
    c = _as_column(c)
    as_double = F.avg(c)
    exact = F.round(F.try_avg(c.try_cast(MONEY)), places).cast("double")
    return _exact_or_double(c, exact, as_double, places)


def mean_half_up(c, places: int) -> Column:
    """Aggregate: mean of an integer column, exactly rounded; NULLs ignored."""
    c = _as_column(c)
    return ratio_half_up(F.sum(c), F.count(c), places)
