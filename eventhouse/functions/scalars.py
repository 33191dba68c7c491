"""Column expressions used by the jobs, all built from Spark's own functions.

Every function returns a :class:`~pyspark.sql.Column`, so it stays inside whole-stage
code generation and can be pushed or folded by the optimizer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventhouse.schemas import GOLDSTEIN_TYPE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_substring(month) -> Column:
    """``YYYYMM`` to ``MM``: the last two characters, keeping the leading zero."""
    return F.substring(_col(month), -2, 2)


def cast_integer(c, strict: bool = True) -> Column:
    """A 32-bit integer. Strict casts fail the job on text such as ``UNKWN``."""
    return _col(c).cast("int") if strict else _col(c).try_cast("int")


def cast_compact_date(c, strict: bool = True) -> Column:
    """A ``yyyyMMdd`` string as a date (a plain cast would reject this format)."""
    return F.to_date(_col(c), "yyyyMMdd") if strict else F.try_to_date(_col(c), "yyyyMMdd")


def cast_decimal(c, strict: bool = True, dtype=GOLDSTEIN_TYPE) -> Column:
    """A score as ``decimal(3,1)``; the cast rounds half away from zero (3.45 -> 3.5)."""
    return _col(c).cast(dtype) if strict else _col(c).try_cast(dtype)


def tenths(c) -> Column:
    """A ``decimal(3,1)`` score as an exact integer count of tenths."""
    return (_col(c) * F.lit(10)).cast("long")


def rounded_mean(sum_tenths, count) -> Column:
    """The exact mean of tenth-valued scores, rounded once to two places, half away from zero.

    With ``t`` the summed tenths and ``n`` the count, the mean in hundredths is ``10t/n``;
    rounding half away from zero is ``sign(t) * floor((20|t| + n) / 2n)``, done in integer
    arithmetic so no intermediate decimal scale can round twice. Null when ``n`` is 0.
    """
    t, n = _col(sum_tenths), _col(count)
    hundredths = F.signum(t).cast("long") * F.call_function("div", F.abs(t) * 20 + n, n * 2)
    hundredths = F.when(n > 0, hundredths)
    return (hundredths.cast("decimal(12,0)") * F.lit(Decimal("0.01"))).cast("decimal(10,2)")


def date_key(d) -> Column:
    """A date as the integer ``YYYYMMDD``."""
    return F.date_format(_col(d), "yyyyMMdd").cast("int")


def date_key_bounds_of_month(year: int, month: int) -> tuple[int, int]:
    """The smallest and largest ``YYYYMMDD`` keys a calendar month can hold."""
    return year * 10000 + month * 100 + 1, year * 10000 + month * 100 + 31


def day_name(d) -> Column:
    """Full English weekday name, blank-padded to 9 characters."""
    return F.rpad(F.date_format(_col(d), "EEEE"), 9, " ")


def month_name(d) -> Column:
    """Full English month name, blank-padded to 9 characters."""
    return F.rpad(F.date_format(_col(d), "MMMM"), 9, " ")


def day_of_week(d) -> Column:
    """Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(_col(d)) - 1).cast("int")


def iso_week(d) -> Column:
    """ISO week number (2018-12-31 is week 1)."""
    return F.weekofyear(_col(d)).cast("int")


def days_between(end, start) -> Column:
    return F.datediff(_col(end), _col(start))


def next_day(d) -> Column:
    return F.date_add(_col(d), 1)


def lower_host(c) -> Column:
    """An outlet host name compared without case."""
    return F.lower(_col(c))
