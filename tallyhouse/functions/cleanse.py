"""Column rules that turn raw extract values into silver values.

Every rule is a plain Column expression, so it runs inside whole-stage code
generation and never raises on dirty input, whatever the session's ANSI mode.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_, decode, decode_any, remove_all, strip_prefix

# Marital status codes and their labels.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
# CRM gender codes and their labels (single letters only).
CRM_GENDER = {"M": "Male", "F": "Female"}
# Product line codes and their labels.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# ERP gender: each label with the codes and words that mean it.
ERP_GENDER = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}
# Country spellings that are standardised, by label.
COUNTRY = {"United States": ("US", "USA", "UNITED STATES"), "Germany": ("DE",)}


def decode_marital_status(c: Column | str) -> Column:
    return decode(c, MARITAL_STATUS)


def decode_crm_gender(c: Column | str) -> Column:
    return decode(c, CRM_GENDER)


def decode_product_line(c: Column | str) -> Column:
    return decode(c, PRODUCT_LINE)


def decode_erp_gender(c: Column | str) -> Column:
    return decode_any(c, ERP_GENDER)


def standardize_country(c: Column | str) -> Column:
    """Known codes to country names; blank or NULL to ``N/A``; else trimmed, case kept."""
    c = col_(c)
    n = F.upper(F.trim(c))
    out = F.when(c.isNull() | (n == F.lit("")), F.lit("N/A"))
    for label, codes in COUNTRY.items():
        out = out.when(n.isin(*codes), F.lit(label))
    return out.otherwise(F.trim(c))


def extract_category_id(c: Column | str) -> Column:
    """First five characters of the raw product key, ``-`` changed to ``_``."""
    return F.translate(F.substring(col_(c), 1, 5), "-", "_")


def extract_product_number(c: Column | str) -> Column:
    """The raw product key from its seventh character on; ``''`` when shorter."""
    return F.substring(col_(c), 7, 1 << 30)


def default_cost(c: Column | str) -> Column:
    """Cost stays text; NULL becomes ``'0'``."""
    return F.coalesce(col_(c), F.lit("0"))


def parse_int_date(c: Column | str, strict: bool = False) -> Column:
    """A ``yyyyMMdd`` integer as a date.

    NULL unless the decimal text has exactly eight characters and names a
    calendar date: 0, negatives, short or long values and 20230231 give NULL.
    An eight-character negative such as -1234567 can never spell a date.
    With ``strict``, an eight-character value that is not on the calendar
    raises instead (``raise_error``, whatever the session's ANSI mode).
    """
    c = col_(c)
    text = c.cast("string")
    # Integer arithmetic instead of text parsing: split yyyyMMdd, check the
    # month and the day against that month's length, then build the date.
    # Each step runs only where the previous one held, so nothing can raise.
    year, month, day = F.floor(c / 10000).cast("int"), (F.floor(c / 100) % 100).cast("int"), (c % 100).cast("int")
    eight_digits = (c >= 10000000) & (c <= 99999999)
    month_ok = eight_digits & month.between(1, 12)
    month_len = F.when(month_ok, F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1)))))
    day_ok = month_ok & (day >= 1) & (day <= month_len)
    parsed = F.when(day_ok, F.make_date(year, month, day))
    if not strict:
        return parsed
    bad = (F.length(text) == 8) & parsed.isNull()
    message = F.concat(F.lit("not a calendar date: "), text)
    return F.when(bad, F.raise_error(message).cast("date")).otherwise(parsed)


def is_bad_calendar_date(c: Column | str) -> Column:
    """True when the value has eight characters but spells no calendar date."""
    c = col_(c)
    text = c.cast("string")
    return F.coalesce((F.length(text) == 8) & parse_int_date(c).isNull(), F.lit(False))


def repair_sales(s: Column | str, q: Column | str, p: Column | str) -> Column:
    """Sales become ``q * |p|`` when missing, not positive, or inconsistent.

    A positive amount survives a NULL quantity or price.  The product is
    computed in 64 bits and narrowed with ``try_cast``, so it cannot raise.
    """
    s, q, p = col_(s), col_(q), col_(p)
    expected = (q.cast("bigint") * F.abs(p.cast("bigint"))).try_cast("int")
    return (F.when(s.isNull() | (s <= 0) | (s.cast("bigint") != q.cast("bigint") * F.abs(p.cast("bigint"))), expected)
            .otherwise(s))


def repair_price(s: Column | str, q: Column | str, p: Column | str) -> Column:
    """A positive price stays; otherwise raw sales / quantity, truncated toward zero.

    Zero or NULL quantity, or NULL sales, gives NULL.
    """
    s, q, p = col_(s), col_(q), col_(p)
    sb, qb = s.cast("bigint"), q.cast("bigint")
    # s - s % q is an exact multiple of q (the remainder takes the sign of s),
    # so the division below is exact and truncates toward zero.
    truncated = F.when(qb != 0, ((sb - sb % qb) / qb).cast("bigint"))
    return F.when(p > 0, p).otherwise(truncated.try_cast("int"))


def strip_nas_prefix(c: Column | str) -> Column:
    """Remove one leading ``NAS`` (any case) so ERP ids match CRM customer numbers."""
    return strip_prefix(c, "NAS")


def strip_hyphens(c: Column | str) -> Column:
    """Remove every hyphen so location ids match CRM customer numbers."""
    return remove_all(c, "-")


def run_time(as_of: _dt.datetime) -> Column:
    """The run time as a ``timestamp_ntz`` literal, built from text so that no
    session or process time zone can shift it."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def null_future_date(c: Column | str, as_of: _dt.datetime) -> Column:
    """A date later than the run time becomes NULL; the run's own day is kept."""
    c = col_(c)
    return F.when(c.cast("timestamp_ntz") <= run_time(as_of), c)


def prefer_master(master: Column | str, fallback: Column | str) -> Column:
    """The master value unless it is ``N/A`` or NULL; then the fallback; then ``N/A``."""
    return F.coalesce(F.nullif(col_(master), F.lit("N/A")), col_(fallback), F.lit("N/A"))


def audit_stamp(as_of: _dt.datetime) -> Column:
    """The load time stamped on every silver row."""
    return run_time(as_of)
