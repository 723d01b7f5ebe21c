"""Parsing of spreadsheet text into typed values.

Sheet exports hold every cell as text, padded with spaces or tabs, in several
date formats, and with money written by hand. These helpers turn such text into
typed columns with built-in Spark expressions only, so they stay inside
whole-stage code generation. Unparseable text becomes NULL, never an error,
because ANSI mode would otherwise fail the whole job on one bad cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money is kept as exact decimals with cents.
MONEY = DecimalType(18, 2)

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# All patterns end in \z, as $ would let a final line break pass.
# A plain decimal number: optional minus, digits, optional decimals.
_PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
# Calendar dates as ISO text and as day-month abbreviation-year text.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_MON_YEAR = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}\z"
# Entry times as the sheets write them.
_TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_ASCII_SPACE = "\t\n\u000b\u000c\r "


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, tabs and line breaks included.

    Character-set trims, not a regular expression: ASCII white space first, and
    the full Unicode set only when a non-ASCII character is left at either end.
    """
    s = F.btrim(_col(c), F.lit(_ASCII_SPACE))
    non_ascii_edge = (F.substring(s, 1, 1) > F.lit("\u007f")) | (F.substring(s, -1, 1) > F.lit("\u007f"))
    return F.when(non_ascii_edge, F.btrim(s, F.lit(WHITE_SPACE))).otherwise(s)


def money(c: Column | str) -> Column:
    """Money text as decimal(18,2); anything but a plain number is NULL.

    ``1,200.00``, ``RM 80`` and ``abc`` are junk; ``' 45 '`` is 45.00.
    """
    s = strip(c)
    return F.when(s.rlike(_PLAIN_NUMBER), s.try_cast(MONEY))


def plain_number(c: Column | str) -> Column:
    """Number text as a double with all its decimals; anything but a plain number is NULL."""
    s = strip(c)
    return F.when(s.rlike(_PLAIN_NUMBER), s.try_cast("double"))


def plain_decimal(c: Column | str) -> Column:
    """Number text as an exact decimal with up to six decimals; anything but a plain number is NULL."""
    s = strip(c)
    return F.when(s.rlike(_PLAIN_NUMBER), s.try_cast("decimal(30,6)"))


def _iso_date(s: Column) -> Column:
    return F.when(s.rlike(_ISO_DATE), s.try_cast("date"))


def plain_date(c: Column | str) -> Column:
    """Stripped ``yyyy-MM-dd`` text as a date, else NULL."""
    return _iso_date(strip(c))


def sheet_date(c: Column | str) -> Column:
    """Stripped text in ``yyyy-MM-dd`` or ``d-MMM-yyyy`` (any case) as a date.

    Each row is parsed on its own, so one format in a column never nulls
    another. Slash dates and words such as ``tbc`` give NULL.
    """
    s = strip(c)
    return F.coalesce(_iso_date(s), F.when(s.rlike(_DAY_MON_YEAR), F.try_to_date(s, "d-MMM-yyyy")))


def sheet_ts(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text (not stripped) as timestamp_ntz, else NULL."""
    x = _col(c)
    return F.when(x.rlike(_TS_TEXT), x.try_cast("timestamp_ntz"))


def split_list(c: Column | str, drop_empty: bool) -> Column:
    """Comma-separated text as an array of stripped tokens.

    Account lists drop empty tokens; item lists keep them. A NULL or blank cell
    gives an empty array either way.
    """
    x = _col(c)
    tokens = F.transform(F.split(x, ","), lambda t: strip(t))
    if drop_empty:
        tokens = F.filter(tokens, lambda t: t != "")
    blank = x.isNull() | (strip(x) == "")
    return F.when(blank, F.array().cast("array<string>")).otherwise(tokens)
