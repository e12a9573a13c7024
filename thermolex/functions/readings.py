"""Parsing the text fields of delivered readings.

Spark's casts from text skip surrounding white space themselves, so no trimming
pass is needed. Temperatures are also checked against a pattern before the cast, so
that only plain decimal notation counts as a number (the cast alone would accept
``NaN``, ``Infinity`` or a trailing ``d``); integer casts already reject anything but
whole numbers. Nothing here throws on bad input, whatever the ANSI setting:
unparsable text becomes null. These expressions are cheap on purpose: Catalyst may
inline a parsed column into both a filter and a projection above it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The value delivered for a missing day.
SENTINEL = -99.0
# First field of a header line; files are concatenated, so headers occur anywhere.
HEADER_REGION = "Region"
# Plain decimal notation, optionally signed, with an optional exponent, allowing
# surrounding white space.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_number(text: Column) -> Column:
    """A double from text without its surrounding white space; null if null, empty or
    not a number."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_int(text: Column) -> Column:
    """An integer from text without its surrounding white space; null if null, empty,
    not a whole number or out of range."""
    return text.try_cast("int")


def is_header(region: Column) -> Column:
    """True on header lines; null-safe, so a null region is not a header."""
    return region.eqNullSafe(F.lit(HEADER_REGION))


def reading_date(year: Column, month: Column, day: Column) -> Column:
    """The calendar date of the three text fields, or null.

    Null unless all three are whole numbers, the year has four digits and the day
    exists in that month (so 30 February is null). The date is built from the first
    of the month and checked to stay in it, which needs no exception handling.
    """
    y, m, d = parse_int(year), parse_int(month), parse_int(day)
    in_range = y.between(1000, 9999) & m.between(1, 12) & d.between(1, 31)
    candidate = F.date_add(F.make_date(y, m, F.lit(1)), d - 1)
    # The inner test only runs on in-range fields, so make_date never sees a bad month.
    return F.when(in_range, F.when(F.month(candidate) == m, candidate))
