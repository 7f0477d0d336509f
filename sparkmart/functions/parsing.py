"""Parsing of raw export text: days, money, ids and order statuses.

Exports arrive as text.  Every parser here is total: text that does not
read cleanly becomes NULL instead of failing the job (ANSI mode stays on for
everything else).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses that count as a paid order (exact, case-sensitive, after trimming).
PAID_STATUSES = ("paid", "completed", "shipped", "已支付", "已发货", "已完成", "交易成功")

# Paid statuses that also mean the goods left the shop (fulfilled orders).
FULFILLED_STATUSES = ("completed", "shipped", "已发货", "已完成", "交易成功")

# A day written YYYY-MM-DD or YYYY/MM/DD, optionally followed by one space and hh:mm:ss.
DAY_TEXT_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
)

# A plain decimal: optional minus, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c) -> Column:
    """Calendar day of a raw day text, NULL when it is not a real date.

    The text is trimmed; the day part must be ``YYYY-MM-DD`` or ``YYYY/MM/DD``
    (one separator style), optionally followed by a space and ``hh:mm:ss``.
    Impossible dates such as ``2026-13-45`` give NULL.
    """
    t = F.trim(_col(c))
    day = F.regexp_replace(F.substring(t, 1, 10), "/", "-")
    return F.when(t.rlike(DAY_TEXT_PATTERN), F.try_to_date(day, "yyyy-MM-dd"))


def parse_money(c) -> Column:
    """Number in a money text when it is a plain decimal, else NULL.

    Thousands separators, currency signs, ``NaN``, words and blanks are not
    plain decimals and give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.cast("double"))


def money_or_zero(c) -> Column:
    """:func:`parse_money` with unreadable amounts counted as 0."""
    return F.coalesce(parse_money(c), F.lit(0.0))


def blank_to_null(c) -> Column:
    """Trimmed text, NULL when empty."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def status_is_paid(c) -> Column:
    """True when the trimmed status is one of :data:`PAID_STATUSES` (NULL → false)."""
    return F.coalesce(F.trim(_col(c)).isin(*PAID_STATUSES), F.lit(False))


def status_is_fulfilled(c) -> Column:
    """True when the trimmed status is one of :data:`FULFILLED_STATUSES`."""
    return F.coalesce(F.trim(_col(c)).isin(*FULFILLED_STATUSES), F.lit(False))


def channel_key(c) -> Column:
    """Sales channel folded to one spelling: trimmed, lower case, NULL → ``unknown``."""
    return F.coalesce(F.lower(F.trim(_col(c))), F.lit("unknown"))


def excel_serial_day(c) -> Column:
    """Day from a spreadsheet serial day number (day 1 = 1899-12-31; origin 1899-12-30)."""
    n = _col(c).try_cast("double")
    return F.when((n >= 1) & (n <= 2958465) & (n == F.floor(n)), F.date_add(F.lit("1899-12-30").cast("date"),
                                                                               n.cast("int")))
