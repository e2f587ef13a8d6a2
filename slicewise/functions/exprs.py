"""Column expressions shared by the reports.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation. Money stays decimal and
every rounding is exact: ``round_div`` rounds a quotient half away from zero
from the exact integer ratio, never from a pre-rounded double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only order-time text form accepted: zero-padded year, month, day, hour,
# minute and second, with nothing around it.
ORDER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ORDER_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unscaled(c: Column, scale: int) -> Column:
    """``c * 10^scale`` as an integral decimal(38,0)."""
    if scale:
        c = col(c) * F.lit(Decimal(10**scale))
    return col(c).cast("decimal(38,0)")


def _int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative integral decimals."""
    return ((a - a % b) / b).cast("decimal(38,0)")


def round_div(n: str | Column, d: str | Column, places: int, scale: int = 0) -> Column:
    """``n / d`` rounded half away from zero to ``places`` decimals, exactly.

    ``n`` and ``d`` must be exact multiples of ``10^-scale`` (integers for the
    default scale 0). The result is ``decimal(38, places)``; it is null when
    either side is null or ``d`` is zero. Uses ``q = (2|n|10^k + |d|) div 2|d|``
    on integers, so no intermediate quotient is rounded.
    """
    num = _unscaled(n, scale)
    den = _unscaled(d, scale)
    top = (F.abs(num) * F.lit(2 * 10**places) + F.abs(den)).cast("decimal(38,0)")
    bottom = (F.abs(den) * F.lit(2)).cast("decimal(38,0)")
    quotient = _int_div(top, bottom)
    signed = F.when((num < 0) != (den < 0), -quotient).otherwise(quotient)
    # Narrow the integer first so that multiplying by 10^-places keeps every digit
    # (Spark trims the scale of products wider than 38 digits).
    # 10^-places is a decimal(places, places) literal: narrow the integer so the
    # product stays within 38 digits and keeps its full scale.
    if places:
        out = signed.cast(f"decimal({37 - places},0)") * F.lit(Decimal(1).scaleb(-places))
    else:
        out = signed
    out = out.cast(f"decimal(38,{places})")
    return F.when(den != 0, out)


def unit_cost_9(price: str | Column, weight: str | Column) -> Column:
    """Price of one unit of a package, ``price / weight`` truncated to 9 places.

    Computed on integers: ``(cents * 10^7) div weight`` billionths, so the
    value is exact for any package size. Null for a zero weight.
    """
    cents = (col(price) * F.lit(100)).cast("decimal(38,0)")
    w = col(weight).cast("decimal(38,0)")
    billionths = _int_div((cents * F.lit(10**7)).cast("decimal(38,0)"), w)
    return F.when(w > 0, (billionths.cast("decimal(28,0)") * F.lit(Decimal("1e-9"))).cast("decimal(20,9)"))


def order_time_ok(c: str | Column = "created_at") -> Column:
    """True when the text is a real ``yyyy-MM-dd HH:mm:ss`` time: exact shape, a
    real calendar date (no 30 February) and a real clock time (no hour 24).

    The pattern fixes the shape; the cast to ``timestamp_ntz`` rejects dates and
    times that do not exist. Both are built-in expressions, so the check stays
    inside generated code and involves no session time zone.
    """
    text = col(c)
    ok = text.rlike(ORDER_TIME_PATTERN) & text.try_cast("timestamp_ntz").isNotNull()
    return F.coalesce(ok, F.lit(False))


def order_date_of(c: str | Column = "created_at") -> Column:
    """The calendar date of a valid order-time text (null otherwise)."""
    return F.to_date(valid_order_time(c))


def valid_order_time(c: str | Column = "created_at") -> Column:
    """The order time as ``timestamp_ntz``; null when the text is not a real
    ``yyyy-MM-dd HH:mm:ss`` time (blank, padded, 30 February, hour 24...)."""
    text = col(c)
    return F.when(text.rlike(ORDER_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def norm_flag(c: str | Column) -> Column:
    """A Y/N or type flag compared ignoring case and surrounding blanks."""
    return F.upper(F.trim(col(c)))


def month_key(c: str | Column) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(col(c), "yyyy-MM")


def month_index(c: str | Column) -> Column:
    """Months since year 0 (12 x year + month), for whole calendar-month ages."""
    return F.year(col(c)) * 12 + F.month(col(c))


def iso_year_week(c: str | Column) -> Column:
    """ISO week-numbering year x 100 + ISO week (2023-01-01 gives 202252)."""
    d = col(c)
    return (F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)).cast("int")


def sunday_week_start(c: str | Column) -> Column:
    """The Sunday that starts the Sunday-to-Saturday week of a date."""
    d = col(c)
    return F.date_sub(d, F.dayofweek(d) - 1)


def sunday_week_number(c: str | Column) -> Column:
    """Week of the year, 0-53, with weeks starting on Sunday."""
    d = col(c)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def iso_weekday(c: str | Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(col(c)) + 1).cast("int")
