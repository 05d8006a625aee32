"""Measures of the hospital model as Spark column expressions.

All ratios are computed in exact decimal arithmetic and rounded once, half
away from zero.  Spark's decimal division rounds its quotient to a fixed
scale first, so ``round(a / b, k)`` can round twice (…49999996 becomes …5 and
then rounds up).  ``ratio`` avoids that: it takes the floor of an exact
quotient and corrects it with an exact multiplication, so the result is the
correctly rounded value for any operands.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, places: int, factor: int = 1) -> Column:
    """``factor * numerator / denominator`` rounded half away from zero to ``places``.

    Operands are integers or decimals with at most 4 decimal places (counts,
    days, money).  Returns ``decimal(38, places)``; null when either side is
    null or the denominator is zero (an empty group has no ratio).
    """
    num = _col(numerator)
    den = _col(denominator)
    scale = factor * 10**places
    big = T.DecimalType(38, 4)
    n_abs = F.abs(num).cast(big) * F.lit(scale)
    d_abs = F.abs(den).cast(big)
    twice_d = d_abs * F.lit(2)
    target = n_abs * F.lit(2) + d_abs
    approx = F.floor(target / twice_d)
    exact = F.when(approx * twice_d > target, approx - F.lit(1)).otherwise(approx)
    signed = F.when(F.signum(num) * F.signum(den) < 0, -exact).otherwise(exact)
    unit = F.lit(Decimal(1).scaleb(-places)) if places else F.lit(Decimal(1))
    out = (signed.cast(T.DecimalType(38, 0)) * unit).cast(T.DecimalType(38, places))
    return F.when(den.isNull() | num.isNull() | (den == 0), F.lit(None).cast(T.DecimalType(38, places))).otherwise(out)


def pct(part: ColumnOrName, whole: ColumnOrName, places: int) -> Column:
    """Percentage ``100 * part / whole``, exact and rounded once (see ``ratio``)."""
    return ratio(part, whole, places, factor=100)


def round_whole(amount: ColumnOrName) -> Column:
    """Money rounded half away from zero to a whole unit, as ``decimal(22,0)``.

    Spark's ``round`` on a decimal is a single exact HALF_UP rounding.
    """
    return F.round(_col(amount), 0).cast(T.DecimalType(22, 0))


def los_days(admit: ColumnOrName = "admit_date", discharge: ColumnOrName = "discharge_date") -> Column:
    """Length of stay in days: 0 for a same-day stay, negative if discharge precedes
    admit, null while the patient is still admitted."""
    return F.datediff(_col(discharge), _col(admit))


def month_start(d: ColumnOrName) -> Column:
    """First day of the calendar month of a date (stays a ``date``)."""
    return F.trunc(_col(d), "month")


def completed_years(birth: ColumnOrName, as_of: dt.date) -> Column:
    """Completed calendar years from ``birth`` to ``as_of``.

    A year is complete once its month and day are reached; a 29 February
    birth completes it on 1 March in common years.  Births after ``as_of``
    give negative ages.
    """
    b = _col(birth)
    not_yet = (F.month(b) > as_of.month) | ((F.month(b) == as_of.month) & (F.dayofmonth(b) > as_of.day))
    return F.lit(as_of.year) - F.year(b) - F.when(not_yet, 1).otherwise(0)


def elapsed_years(birth: ColumnOrName, as_of: dt.date) -> Column:
    """Elapsed days over 365.25, truncated toward zero (exact integer arithmetic:
    days * 4 div 1461)."""
    days = F.datediff(F.lit(as_of), _col(birth))
    # A non-integral quotient of days * 4 / 1461 is at least 1/1461 away from
    # an integer, so the double division cannot cross a truncation boundary.
    whole = F.floor(F.abs(days * 4) / F.lit(1461)).cast("int")
    return F.when(days < 0, -whole).otherwise(whole)


def person_name(first: ColumnOrName = "first_name", last: ColumnOrName = "last_name") -> Column:
    """``first last`` with one space; null if either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))
