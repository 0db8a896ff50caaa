"""Text and date rules used when cleaning landed rows.

Each function returns a Column built from Spark built-ins, so the rules stay inside
whole-stage code generation and are identical in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.schemas import ANONYMOUS

# A business date is accepted only in this exact shape (ASCII digits, no spaces).
ORDER_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else, or an impossible date, is null."""
    c = _col(c)
    return F.when(c.rlike(ORDER_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def valid_order_date(c: Column | str) -> Column:
    """True when the text parses as a business date (null input is not valid)."""
    return parse_order_date(c).isNotNull()


def weekday_name(d: Column | str) -> Column:
    """Full English day name, e.g. ``Monday``."""
    return F.date_format(_col(d), "EEEE")


def is_weekend(d: Column | str) -> Column:
    """Saturday or Sunday; null for a null date."""
    return F.dayofweek(_col(d)).isin(1, 7)


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only (tabs are kept)."""
    return F.trim(_col(c))


def normalize_region(c: Column | str) -> Column:
    """Strip outer spaces, then upper-case the first character of each space-separated
    word and lower-case the rest. Only spaces split words: ``pine-hollow`` becomes
    ``Pine-hollow`` and a leading tab stays in front of its word."""
    words = F.split(trim_spaces(c), " ", -1)
    titled = F.transform(
        words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))))
    return F.array_join(titled, " ")


def fill_anonymous(c: Column | str) -> Column:
    """A missing customer becomes ``ANONYMOUS``."""
    return F.coalesce(_col(c), F.lit(ANONYMOUS))


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(d), "month")


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Whole calendar months from ``start`` to ``end``."""
    s, e = _col(start), _col(end)
    return ((F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))
