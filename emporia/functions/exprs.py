"""Native Spark column expressions for parsing, exact money and dates.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so
it stays inside whole-stage code generation. Money is carried as exact
decimals and rounded half away from zero (``round`` on a decimal), then cast
to double only at the edge of an output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Exact decimal type for money amounts and unit prices.
MONEY = "decimal(18,4)"
#: Exact decimal type for rounded money amounts.
CENTS = "decimal(18,2)"
#: Exact decimal type for exchange rates (units of currency per US dollar).
RATE = "decimal(12,6)"

#: Month/day/four-digit-year text, one or two digits for month and day.
MDY_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy(c) -> Column:
    """``M/d/yyyy`` text to a date; anything else (ISO text, junk) is NULL."""
    c = col(c)
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def parse_money(c, dtype: str = MONEY) -> Column:
    """Dollar text such as ``'$1,299.00 '`` to an exact decimal, else NULL."""
    return F.regexp_replace(col(c), r"[$,\s]", "").try_cast(dtype)


def parse_number(c, dtype: str = "decimal(38,6)") -> Column:
    """Trimmed text read as a number, NULL if not numeric."""
    return F.trim(col(c)).try_cast(dtype)


def parse_int_half_up(c) -> Column:
    """Text to an integer, rounding half away from zero (``'2.5'`` gives 3)."""
    return F.round(parse_number(c), 0).try_cast("int")


def money_sum(c, scale: int = 2) -> Column:
    """Exact sum of a money column, rounded half away from zero, as double."""
    return F.round(F.sum(col(c).cast(CENTS)), scale).cast("double")


def unrounded_avg(c) -> Column:
    """Mean as a double: exact sum, divided last, so no decimal place is cut."""
    return F.try_divide(F.sum(col(c)).cast("double"), F.count(col(c)))


def exact_avg(c, scale: int = 2) -> Column:
    """Mean of a 2-place column, divided to 12 places and then rounded half away from zero."""
    total, n = F.sum(col(c).cast(CENTS)).cast("decimal(38,12)"), F.count(col(c)).cast("decimal(15,0)")
    return F.round(F.try_divide(total, n), scale).cast("double")


def month_start(c) -> Column:
    return F.trunc(col(c), "month")


def quarter_start(c) -> Column:
    return F.trunc(col(c), "quarter")


def day_of_week_sun0(c) -> Column:
    """Weekday number with Sunday = 0 and Saturday = 6."""
    return (F.dayofweek(col(c)) - 1).cast("int")


def fmt_money_whole(c) -> Column:
    """``$1,234`` style text: whole dollars with thousands separators."""
    return F.concat(F.lit("$"), F.format_number(F.round(col(c), 0), 0))


def fmt_signed_pct(c, places: int = 1) -> Column:
    """``+1.2%`` style text with an explicit sign."""
    return F.format_string(f"%+.{places}f%%", col(c))
