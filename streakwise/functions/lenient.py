"""Lenient text casts and id printing, as JVM-side column expressions.

Till files carry every field as text.  Units and dates are read leniently:
text that does not follow the expected form becomes NULL instead of failing
the job, whatever the session's ANSI setting is (``try_cast`` never throws).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Printed customer ids are seven characters wide, left-padded with zeros.
CUSTOMER_ID_WIDTH = 7

# A whole number with an optional sign and an optional fraction: "12", "-3.7", "+2.0".
_UNITS_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]+)?$"
# A calendar day written YYYY-MM-DD, alone or followed by a space or "T" and a time.
_DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$"
# The same with a time of day and nothing else after it.
_DAY_AND_TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"
# Leading or trailing white space.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_empty(text: Column | str) -> Column:
    """The text, or NULL when it is the empty string."""
    t = _col(text)
    return F.when(t != F.lit(""), t)


def lenient_units(text: Column | str) -> Column:
    """Whole units from text: trimmed, sign and digits with an optional fraction.

    The fraction is truncated toward zero ("3.7" -> 3, "-3.7" -> -3).  Anything
    else ("abc", "1e2", "3 units", "--") and values outside the INT range give NULL.
    """
    trimmed = F.regexp_replace(_col(text), _EDGE_SPACE, "")
    whole = F.regexp_extract(trimmed, _UNITS_PATTERN, 1)
    return F.when(whole != F.lit(""), whole.try_cast("int"))


def lenient_date(text: Column | str) -> Column:
    """The calendar day of text that starts, after white space, with a valid YYYY-MM-DD.

    The day may stand alone or be followed by a space or "T" and anything (a
    time, which is dropped without any time-zone shift).  Other forms such as
    "10/08/2011" and impossible days such as "2024-02-30" give NULL.
    """
    trimmed = F.regexp_replace(_col(text), _EDGE_SPACE, "")
    ymd = F.regexp_extract(trimmed, _DATE_PATTERN, 1)
    return F.when(ymd != F.lit(""), ymd.try_cast("date"))


def strict_date(text: Column | str) -> Column:
    """Like ``lenient_date``, but only a time of day may follow the day."""
    trimmed = F.regexp_replace(_col(text), _EDGE_SPACE, "")
    ymd = F.regexp_extract(trimmed, _DAY_AND_TIME_PATTERN, 1)
    return F.when(ymd != F.lit(""), ymd.try_cast("date"))


def pad_customer_text(text: Column | str) -> Column:
    """Print a customer text as seven characters.

    Shorter texts are left-padded with "0"; longer ones keep their first seven
    characters.  Characters are Unicode code points and nothing is trimmed.
    """
    return F.lpad(_col(text), CUSTOMER_ID_WIDTH, "0")


def pad_customer_number(number: Column | str) -> Column:
    """Print a numeric customer number as its decimal text is printed.

    Longer numbers keep their first seven digits and may then print alike, so pad
    last: reports group by the number, never by the printed id.
    """
    return pad_customer_text(_col(number).cast("string"))


def sale_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp without time-zone shift."""
    return F.to_date(_col(ts))
