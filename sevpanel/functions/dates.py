"""Week keys stored as ``yyyyMMdd`` integers, and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_date(key: Column, fmt: str) -> Column:
    """The date of an eight-digit key, NULL when it has none.

    Keys in the usual format are taken apart as numbers, which is far cheaper than reading them as text.
    """
    eight_digits = key.between(10_000_000, 99_999_999)
    if fmt != "yyyyMMdd":
        return F.when(eight_digits, F.try_to_date(key.cast("string"), fmt))
    year, month, day = F.floor(key / 10_000).cast("int"), F.floor(key / 100).cast("int") % 100, key % 100
    first = F.when(eight_digits & month.between(1, 12), F.make_date(year, month, F.lit(1)))
    date = F.date_add(first, (day - 1).cast("int"))
    return F.when((day > 0) & (F.month(date) == month), date)


def valid_date_key(key: Column, fmt: str = "yyyyMMdd") -> Column:
    """True when an integer key is eight digits forming a real calendar date."""
    return key.between(10_000_000, 99_999_999) & _to_date(key, fmt).isNotNull()


def parse_date_key(key: Column, fmt: str = "yyyyMMdd", strict: bool = False) -> Column:
    """Read an integer ``yyyyMMdd`` key as a date.

    Lenient parsing turns a malformed key (day 32, month 13, seven digits) into
    NULL. Strict parsing raises an error for any malformed non-NULL key when the
    plan runs, so a job fails before it writes or returns anything.
    """
    parsed = _to_date(key, fmt)
    if not strict:
        return parsed
    return F.when(key.isNull(), F.lit(None).cast("date")).when(
        parsed.isNotNull(), parsed
    ).otherwise(
        F.raise_error(F.concat(F.lit("malformed date key: "), key.cast("string"))).cast("date")
    )


def year_month_label(year: Column, month: Column) -> Column:
    """``YYYY-MM`` with the month zero-padded; NULL when either part is NULL."""
    return F.concat(year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))
