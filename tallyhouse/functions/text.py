"""Text rules shared by cleansing, joins and checks.

Trimming removes U+0020 spaces only: tabs, carriage returns and other white
space are data and stay.  Spark's ``trim``/``rtrim`` behave exactly so.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Code normalisation: leading and trailing spaces removed, upper-cased."""
    return F.upper(F.trim(col_(c)))


def match_key(c: Column | str) -> Column:
    """Comparison form of a text key: case and trailing spaces ignored.

    Joins, groupings and partitions on business keys all use this form, so
    ``'cs1 '`` and ``'CS1'`` are one key.  NULL stays NULL and so matches nothing.
    """
    return F.upper(F.rtrim(col_(c)))


def is_padded(c: Column | str) -> Column:
    """True when the value has a leading or trailing space; NULL for NULL."""
    c = col_(c)
    return c != F.trim(c)


def decode(c: Column | str, mapping: Mapping[str, str], default: str = "N/A") -> Column:
    """Map normalised codes to labels; anything else, NULL included, gets ``default``.

    ``mapping`` keys are the normalised (upper-case) codes.  The value is
    normalised once and compared with each key.
    """
    n = norm(c)
    out = None
    for code, label in mapping.items():
        cond = n == F.lit(code)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def decode_any(c: Column | str, mapping: Mapping[str, tuple[str, ...]], default: str = "N/A") -> Column:
    """Like :func:`decode`, but each label lists several accepted codes."""
    n = norm(c)
    out = None
    for label, codes in mapping.items():
        cond = n.isin(*codes)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched in any letter case."""
    c = col_(c)
    return F.when(F.upper(F.substring(c, 1, len(prefix))) == F.lit(prefix.upper()),
                  F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def remove_all(c: Column | str, text: str) -> Column:
    """Remove every occurrence of ``text``; NULL stays NULL."""
    return F.replace(col_(c), F.lit(text), F.lit(""))


def is_number(c: Column | str) -> Column:
    """Whether text holds an optional sign, digits and an optional fraction, surrounding
    spaces ignored.

    ``\\z`` anchors at the very end (``$`` would also accept a final line break).
    """
    return F.trim(col_(c)).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z")


def is_negative_number(c: Column | str) -> Column:
    """Whether text is a number below zero, however many digits it has."""
    t = F.trim(col_(c))
    return is_number(c) & t.startswith("-") & t.rlike("[1-9]")


def is_number_below(c: Column | str, bound: int) -> Column:
    """Whether text is a number below a positive whole ``bound``, however many digits it has."""
    digits = F.regexp_extract(F.trim(col_(c)), r"^[+]?0*([0-9]*)", 1)
    small = F.length(digits) <= len(str(bound))
    whole = F.when(small, F.coalesce(digits.try_cast("bigint"), F.lit(0)))
    return is_negative_number(c) | (is_number(c) & small & (whole < bound))
